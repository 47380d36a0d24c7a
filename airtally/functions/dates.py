"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.functions.clocks import DAY

# The maximum supported date, 9999-12-31, in days since the Unix epoch.
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def parse_strict_date(col_name: str) -> Column:
    """Parse a string in exactly ``yyyy-MM-dd`` format; null if malformed or not a valid date."""
    date_str = F.col(col_name)
    return F.when(
        date_str.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), date_str.try_cast("date")
    )


def flight_year() -> Column:
    return F.year("flight_day").alias("flight_year")


def month_number() -> Column:
    """Return ``flight_day`` as months since year 0, so consecutive months differ by one."""
    return F.year("flight_day") * 12 + F.month("flight_day") - 1


def year_of_month(month: Column) -> Column:
    """Extract the year from a ``month_number``."""
    return (month / 12).cast("int")


def month_label(month: Column) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year_of_month(month), month % 12 + 1)


def scheduled_departure() -> Column:
    """Return scheduled departure in epoch seconds. Times from ``24:00:00`` roll into later days."""
    return F.unix_date("flight_day").cast("bigint") * DAY + F.col("sched_dep_s")


def epoch_period(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains an epoch timestamp."""
    return F.floor(epoch_seconds / period_seconds)
