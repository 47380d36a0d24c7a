"""Reconcile input flights against those counted in the yearly delay report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import any_invalid_clock
from airtally.functions.text import any_missing, or_empty
from airtally.operators.filters import DEFAULT_YEAR, DEFAULT_COUNTRY
from airtally.sources.layouts import CLOCKS


def delay_report_coverage(
    flights: DataFrame,
    airlines: DataFrame,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Count included and excluded flights per carrier, by the first matching exclusion reason."""
    reject_reason = (
        F.when(~or_empty("flight_date").contains(year), "other_year")
        .when(any_missing(*CLOCKS), "missing_clock")
        .when(any_invalid_clock(*CLOCKS), "unreadable_clock")
    )
    counts = flights.groupBy(or_empty("carrier_code"), reject_reason.alias("flaw")).agg(
        F.count("*").alias("flights")
    )
    carriers = airlines.groupBy(or_empty("carrier_code")).agg(
        F.bool_or(or_empty("country") == country).alias("of_country")
    )
    carrier_status = (
        F.when(F.col("of_country").isNull(), "unknown_carrier")
        .when(F.col("of_country"), "counted")
        .otherwise("other_country")
    )
    carrier_total = F.sum("flights").over(Window.partitionBy("carrier_code"))
    return counts.join(carriers, "carrier_code", "left").select(
        "carrier_code",
        F.coalesce("flaw", carrier_status).alias("outcome"),
        "flights",
        (F.col("flights") / carrier_total).alias("share"),
    )
