"""Expand each row into several in a single pass, avoiding the repeated scans of a union."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_rows(*rows: Mapping[str, Column]) -> Column:
    """Build a generator for ``select`` that emits ``rows``, which must share the same columns."""
    structs = (
        F.struct(*(value.alias(name) for name, value in row.items())) for row in rows
    )
    return F.inline(F.array(*structs))
