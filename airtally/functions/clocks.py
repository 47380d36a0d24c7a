"""Clock time arithmetic. Times have no date or time zone and are represented as whole seconds."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.text import or_empty

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# A departure or arrival is late if it is delayed by 15 minutes or more.
LATE_SECONDS = 15 * MINUTE

CLOCK_PATTERN = r"^\s*(\d+):(\d+):(\d+)"

# Prefixing 1 and replacing each colon with 001 turns HH:mm:ss into one integer; subtracting those
# sentinels leaves HH000mm000ss. No other eight-byte string produces a number of that form.
_DIGITS_SQL = """
    CASE WHEN octet_length({text}) = 8
         THEN TRY_CAST(concat('1', replace({text}, ':', '001')) AS BIGINT) - 1000010000100 END
"""
_SECONDS_SQL = """
    CASE WHEN {digits} >= 0 AND {digits} < 1000000000000
          AND {digits} % 10000000000 < 10000000 AND {digits} % 100000 < 100
         THEN {digits} DIV 10000000000 * 3600 + {digits} DIV 100000 % 100 * 60 + {digits} % 100
         WHEN {text} RLIKE {pattern}
         THEN try_add(
           try_add(
             try_multiply(TRY_CAST(substring_index({text}, ':', 1) AS BIGINT), 3600000L),
             try_multiply(
               TRY_CAST(substring_index(substring_index({text}, ':', 2), ':', -1) AS BIGINT),
               60000L)),
           try_multiply(TRY_CAST(regexp_extract({text}, {pattern}, 3) AS BIGINT), 1000L)
         ) DIV 1000 END
"""


def any_invalid_clock(*col_names: str) -> Column:
    """Check whether any column holds a non-empty, malformed time such as ``NA`` or ``08:05``."""
    valid_or_empty_pattern = rf"{CLOCK_PATTERN}|^\z"
    return reduce(
        or_, (~or_empty(name).rlike(valid_or_empty_pattern) for name in col_names)
    )


def clock_digits(col_name: str) -> Column:
    """Encode an ``HH:mm:ss`` string as an integer column for the ``clock_seconds`` fast path."""
    return F.expr(_DIGITS_SQL.format(text=f"`{col_name}`"))


def clock_seconds(col_name: str, digits_col: str) -> Column:
    """Parse an ``hours:minutes:seconds`` string into seconds since midnight, or null if malformed.

    Parsing is lenient: ``8:5:0``, ``25:10:00``, leading whitespace and trailing text are accepted,
    and components are not range-checked. A time whose milliseconds overflow 64 bits is also null.

    This is the hot path of most jobs. Nearly every value is plain ``HH:mm:ss``, and decoding it
    from its ``clock_digits`` is several times faster than using the regular expression.
    """
    return F.expr(
        _SECONDS_SQL.format(
            text=f"`{col_name}`",
            digits=f"`{digits_col}`",
            pattern=f"r'{CLOCK_PATTERN}'",
        )
    )


def to_millis(seconds: Column) -> Column:
    return seconds * 1000


def to_minutes(seconds: Column) -> Column:
    return seconds / MINUTE


def departure_difference() -> Column:
    """Return actual minus scheduled departure in seconds, assuming both are on the same day."""
    return F.col("actual_dep_s") - F.col("sched_dep_s")


def arrival_difference() -> Column:
    """Return actual minus scheduled arrival in seconds, assuming both are on the same day."""
    return F.col("actual_arr_s") - F.col("sched_arr_s")


def clamp_early(difference: Column) -> Column:
    """Clamp negative delays to zero. Unlike ``greatest``, this preserves nulls."""
    return F.when(difference < 0, 0).otherwise(difference)


def total_delay(departure_diff: Column, arrival_diff: Column) -> Column:
    """Sum departure and arrival delay, clamping each at zero so neither offsets the other."""
    return clamp_early(departure_diff) + clamp_early(arrival_diff)


def wrap_clock_difference(difference: Column) -> Column:
    """Wrap a time difference into [-12h, 12h), so that 23:50 to 00:10 is 20 minutes."""
    return F.pmod(difference + DAY // 2, DAY) - DAY // 2


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return the seconds from the start time to the end time, modulo one day."""
    return F.pmod(F.col(end_col) - F.col(start_col), DAY)


def hour_of_day(seconds: Column) -> Column:
    """Return the hour from 0 to 23; ``24:00:00`` and ``25:10:00`` wrap to hours 0 and 1."""
    return (F.pmod(seconds, DAY) / HOUR).cast("int")


def mean_minutes(total_seconds: Column, flight_count: Column) -> Column:
    """Compute mean minutes per flight from an exact integer total; null if there are no flights.

    Reports print unrounded means, so the order of the divisions affects the last digit.
    """
    return F.try_divide(to_millis(total_seconds.cast("double")), flight_count) / 60000.0
