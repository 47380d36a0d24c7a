"""Expressions for raw strings. Values are never trimmed, and null or empty means missing."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(name: str) -> Column:
    """Coalesce null to an empty string so that missing keys group and join as a single value."""
    return F.coalesce(name, F.lit("")).alias(name)


def all_present(*col_names: str) -> Column:
    """Match rows where all the columns are non-null and non-empty. Supports predicate pushdown."""
    return reduce(and_, (F.col(name) != "" for name in col_names))


def any_missing(*col_names: str) -> Column:
    """Check whether any column is null or empty. Unlike ``~all_present(...)``, it is never null."""
    return reduce(or_, (or_empty(name) == "" for name in col_names))


def miles(name: str = "distance") -> Column:
    """Parse a positive distance of one to five digits; null for ``NA``, ``-1``, ``412.0`` etc."""
    distance_str = F.col(name)
    return F.when(
        distance_str.rlike(r"^(?!0+\z)\d{1,5}\z"), distance_str.try_cast("int")
    )


def percent_decoded(path: Column) -> Column:
    """Decode percent escapes such as ``%20`` in a file URL, preserving literal plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
