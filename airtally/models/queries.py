"""Queries that fit the models and apply them to the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.models import late_arrivals
from airtally.models.adjusted_delay import compute_adjusted_delay
from airtally.models.airport_types import cluster_airports
from airtally.models.anomalies import score_records
from airtally.models.forecast import forecast_departures
from airtally.models.recovery import fit_arrival_regression
from airtally.sources.tables import Tables


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent flight's probability of arriving late, training on earlier years."""
    tables = Tables(spark, data_dir)
    return late_arrivals.backtest(tables.flights, tables.aircrafts)


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance for each carrier."""
    return fit_arrival_regression(Tables(spark, data_dir).flights)


def airport_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delays for carriers and airports, each controlling for the other."""
    return compute_adjusted_delay(Tables(spark, data_dir).flights)


def cluster_airports_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their hourly distribution of scheduled departures."""
    return cluster_airports(Tables(spark, data_dir).flights)


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's forecast and actual monthly departures for one year."""
    return forecast_departures(Tables(spark, data_dir).flights)


def unusual_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every flight record for anomalies in its distance or times."""
    tables = Tables(spark, data_dir)
    return score_records(tables.flights, tables.aircrafts)
