"""Traffic analysis queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.tables import Tables
from airtally.traffic import airports, routes, timetable


def airport_ranking_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airports by departures per year, including the previous year's rank."""
    return airports.rank_airports_by_year(Tables(spark, data_dir).flights)


def airport_carrier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's top carrier and the carrier concentration of its departures."""
    tables = Tables(spark, data_dir)
    return airports.compute_carrier_concentration(tables.flights, tables.airlines)


def route_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, competition, distance, cancellation and delay statistics per route."""
    return routes.route_statistics(Tables(spark, data_dir).flights)


def route_changes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes each carrier opened, kept and dropped year over year."""
    return routes.compute_yearly_changes(Tables(spark, data_dir).flights)


def airline_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route network overlap for each pair of competing carriers."""
    return routes.compute_network_overlap(Tables(spark, data_dir).flights)


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and carrier."""
    return timetable.missed_connections(Tables(spark, data_dir).flights)


def peak_flights_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's daily peak number of concurrent scheduled flights."""
    return timetable.compute_daily_peaks(Tables(spark, data_dir).flights)
