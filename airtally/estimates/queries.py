"""Approximate queries over the stored flights."""

from pyspark.sql import DataFrame, SparkSession

from airtally.estimates import samples, sketches
from airtally.sinks.files import write_table
from airtally.sources.extracts import ExtractFolder
from airtally.sources.tables import Tables
from airtally.workspace import materialize_as_table, new_scratch_folder


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches per airport and use them to estimate distinct aircraft per period."""
    monthly_sketches = sketches.monthly_fleet_sketches(Tables(spark, data_dir).flights)
    return sketches.estimate_distinct_aircraft(
        write_table(monthly_sketches, new_scratch_folder(spark, "fleet-sketches"))
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delay percentiles per airport."""
    return sketches.delay_quantiles(Tables(spark, data_dir).flights)


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which routes account for at least 0.2% of departures."""
    return sketches.busiest_routes(Tables(spark, data_dir).flights)


def sample_flight_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the small and tiny flight extracts and return the sampled rows."""
    sampled_flights = materialize_as_table(
        samples.sample_extracts(Tables(spark, data_dir).flights)
    )
    samples.write_extracts(
        sampled_flights, ExtractFolder(new_scratch_folder(spark, "extracts"))
    )
    return sampled_flights.select("flight_id", "carrier_code", "flight_date", "in_tiny")


def estimate_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's mean delay for the default year from a 10% sample."""
    return samples.estimate_mean_delay(Tables(spark, data_dir).flights)
