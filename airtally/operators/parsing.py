"""Parse the string fields of flight records into typed columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    arrival_difference,
    clock_digits,
    clock_seconds,
    departure_difference,
    total_delay,
)
from airtally.functions.dates import parse_strict_date
from airtally.functions.text import or_empty
from airtally.operators.reshaping import explode_rows
from airtally.sources.layouts import CLOCKS


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that
    references it. Wrapping the expressions in a single-row generator prevents this, while filters
    on other columns are still pushed down to the scan.
    """
    return df.select("*", explode_rows(columns))


def nulls_as_empty(df: DataFrame) -> DataFrame:
    """Replace nulls with empty strings in all string columns."""
    return df.select(
        *(or_empty(name) if dtype == "string" else name for name, dtype in df.dtypes)
    )


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Keep flights with a valid ``yyyy-MM-dd`` date and add the parsed date as ``flight_day``."""
    parsed = with_columns_once(flights, flight_day=parse_strict_date("flight_date"))
    return parsed.filter(F.col("flight_day").isNotNull())


def with_parsed_times(
    flights: DataFrame, time_cols: Sequence[str] = CLOCKS
) -> DataFrame:
    """Add ``<name>_s`` for each time column: seconds since midnight, or null if unparseable."""
    digits = {f"{name}_digits": clock_digits(name) for name in time_cols}
    seconds = {f"{name}_s": clock_seconds(name, f"{name}_digits") for name in time_cols}
    return with_columns_once(flights.withColumns(digits), **seconds).drop(*digits)


def filter_valid_times(
    flights: DataFrame, time_cols: Sequence[str] = CLOCKS
) -> DataFrame:
    """Apply ``with_parsed_times`` and keep only flights where all ``time_cols`` are parseable."""
    return with_parsed_times(flights, time_cols).dropna(
        subset=[f"{name}_s" for name in time_cols]
    )


def with_delay(flights: DataFrame) -> DataFrame:
    """Add the four parsed times and ``delay_s``, which is null unless all four are parseable.

    The delay is the sum of the departure and arrival delays. Midnight rollover is not handled: a
    flight scheduled for 23:50 that departs at 00:10 counts as early.
    """
    delay = total_delay(departure_difference(), arrival_difference())
    return with_columns_once(with_parsed_times(flights), delay_s=delay)


def filter_known_delay(flights: DataFrame) -> DataFrame:
    """Apply ``with_delay`` and keep only flights with a non-null delay, including zero."""
    return with_delay(flights).filter(F.col("delay_s").isNotNull())
