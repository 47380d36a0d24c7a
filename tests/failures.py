"""Fault injection that simulates a job crashing at a chosen point."""

from contextlib import contextmanager
from unittest.mock import patch

from airtally.sinks.versioned import VersionedTable


class SimulatedFailure(Exception):
    pass


@contextmanager
def stop_before_writing(folder_name: str):
    """Raise ``SimulatedFailure`` instead of writing a version to a table under ``folder_name``."""
    original_write = VersionedTable.write

    def write_or_fail(table, rows, version):
        if folder_name in table.path.split("/"):
            raise SimulatedFailure
        original_write(table, rows, version)

    with patch.object(VersionedTable, "write", write_or_fail):
        yield
