"""Fleet queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.fleet import missing_tails, rotations, usage
from airtally.sources.tables import Tables


def popular_models_by_total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US airline's top five aircraft models by total flight count."""
    tables = Tables(spark, data_dir)
    return usage.models_by_total_flights(
        tables.flights, tables.airlines, tables.aircrafts
    )


def delay_by_model_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delay by aircraft model and age."""
    tables = Tables(spark, data_dir)
    return usage.delay_by_model_and_age(tables.flights, tables.aircrafts)


def aircraft_monthly_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's flight count, active days and block hours by month."""
    return usage.monthly_utilisation(Tables(spark, data_dir).flights)


def aircraft_operator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's operating carriers with their effective date ranges."""
    return usage.operator_history(Tables(spark, data_dir).flights)


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise turnaround times and invalid leg sequences per airport."""
    return rotations.turnarounds(Tables(spark, data_dir).flights)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departure delays that propagated to an aircraft's subsequent legs on the same day."""
    return rotations.delay_chains(Tables(spark, data_dir).flights)


def inherited_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each airport's departure delay caused by late inbound aircraft."""
    return rotations.inherited_delay(Tables(spark, data_dir).flights)


def recover_missing_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing tail numbers from gaps in aircraft rotations."""
    return missing_tails.recover_tails(Tables(spark, data_dir).flights)
