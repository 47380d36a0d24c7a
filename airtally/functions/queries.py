"""Queries that apply each of the reports' column expressions to full tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    arrival_difference,
    clamp_early,
    departure_difference,
    to_millis,
    to_minutes,
)
from airtally.functions.formatting import tab_line
from airtally.operators.aggregates import count_by_airport
from airtally.operators.parsing import with_parsed_times, with_delay
from airtally.plans.aircraft_report import format_ranked_lists, popular_aircraft
from airtally.sources.layouts import CLOCKS
from airtally.sources.tables import Tables


def clock_to_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's four times to milliseconds since midnight; null if unparseable."""
    millis_cols = (to_millis(F.col(f"{name}_s")).alias(f"{name}_ms") for name in CLOCKS)
    return with_parsed_times(Tables(spark, data_dir).flights).select(
        "flight_id", *millis_cols
    )


def clock_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's actual minus scheduled departure and arrival, in signed milliseconds."""
    return with_parsed_times(Tables(spark, data_dir).flights).select(
        "flight_id",
        to_millis(departure_difference()).alias("dep_diff_ms"),
        to_millis(arrival_difference()).alias("arr_diff_ms"),
    )


def clamp_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's departure and arrival delay in milliseconds, clamped at zero."""
    return with_parsed_times(Tables(spark, data_dir).flights).select(
        "flight_id",
        to_millis(clamp_early(departure_difference())).alias("dep_delay_ms"),
        to_millis(clamp_early(arrival_difference())).alias("arr_delay_ms"),
    )


def total_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's departure plus arrival delay; null unless all four times parse."""
    return with_delay(Tables(spark, data_dir).flights).select(
        "flight_id",
        to_millis(F.col("delay_s")).alias("delay_ms"),
        to_minutes(F.col("delay_s")).alias("delay_minutes"),
    )


def format_tab_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each airport's departure count as a tab-separated line."""
    counts = count_by_airport(Tables(spark, data_dir).flights)
    return counts.select(tab_line("origin", "departures").alias("line"))


def format_aircraft_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each US airline's most used models as a bracketed list."""
    tables = Tables(spark, data_dir)
    return format_ranked_lists(
        popular_aircraft(tables.flights, tables.airlines, tables.aircrafts)
    )


def format_aircraft_list_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each US airline's busiest aircraft as a bracketed list with their flight counts."""
    tables = Tables(spark, data_dir)
    ranked_lists = popular_aircraft(
        tables.flights, tables.airlines, tables.aircrafts, repeat_models=True
    )
    return format_ranked_lists(ranked_lists, with_counts=True)
