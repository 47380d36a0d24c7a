"""Report input directory: flight extracts by size, the airline list and the aircraft registry."""

from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.session import run_concurrently
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import (
    AIRCRAFT_FIELDS,
    AIRLINE_FIELDS,
    FLIGHT_FIELDS,
    ColumnMask,
)
from airtally.sources.line_tables import unpack_lines
from airtally.sources.tables import Tables

DEFAULT_SIZE = "tiny"

# Input file names. Each may be a single file or a directory of files with headers.
_FLIGHTS_FILE = "ontimeperformance_flights_{size}.csv"
_AIRLINES_FILE = "ontimeperformance_airlines.csv"
_AIRCRAFTS_FILE = "ontimeperformance_aircrafts.csv"


@dataclass(frozen=True)
class ExtractFolder:
    """Paths of the CSV inputs under ``root``, which is a path or any Hadoop URI."""

    root: str

    def flights(self, size: str = DEFAULT_SIZE) -> str:
        return f"{self.root}/{_FLIGHTS_FILE.format(size=quote(size, safe=''))}"

    @property
    def airlines(self) -> str:
        return f"{self.root}/{_AIRLINES_FILE}"

    @property
    def aircrafts(self) -> str:
        return f"{self.root}/{_AIRCRAFTS_FILE}"

    def scan_flights(
        self, spark: SparkSession, mask: ColumnMask, size: str = DEFAULT_SIZE
    ) -> DataFrame:
        """Scan the flight extract for ``size`` without reading the other extracts."""
        return scan_csv(spark, self.flights(size), mask)


def list_archived_sizes(tables: Tables) -> list[str]:
    """Return the sorted size labels of the extracts in the flight archive."""
    size_rows = tables.flight_lines.select("size_label").distinct().collect()
    return sorted(row.size_label for row in size_rows)


def unpack_extracts(tables: Tables, root: str, sizes: list[str]) -> ExtractFolder:
    """Unpack the three line tables into a new input directory, with one extract per size."""
    folder = ExtractFolder(root)
    unpack_args = [
        (tables.airline_lines, folder.airlines, AIRLINE_FIELDS),
        (tables.aircraft_lines, folder.aircrafts, AIRCRAFT_FIELDS),
    ]
    for size in sizes:
        extract = tables.flight_lines.filter(F.col("size_label") == size)
        unpack_args.append((extract, folder.flights(size), FLIGHT_FIELDS))
    run_concurrently(
        tables.spark, (partial(unpack_lines, *args) for args in unpack_args)
    )
    return folder
