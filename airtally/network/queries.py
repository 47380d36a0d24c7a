"""Entry points for running the graph analyses on the flights table."""

from pyspark.sql import DataFrame, SparkSession

from airtally.network import communities, components, journeys, pagerank, paths
from airtally.sources.tables import Tables


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the network of operated routes."""
    return pagerank.compute_airport_pagerank(Tables(spark, data_dir).flights)


def fewest_legs_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs between any two airports without changing carrier."""
    return paths.find_fewest_legs(Tables(spark, data_dir).flights)


def shortest_route_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest mileage between any two airports across all carriers."""
    return paths.find_shortest_miles(Tables(spark, data_dir).flights)


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's earliest arrival at every airport from the busiest hub."""
    return journeys.find_earliest_arrivals(Tables(spark, data_dir).flights)


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's network per month."""
    return components.find_monthly_components(Tables(spark, data_dir).flights)


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports with more flights between them than expected by chance."""
    return communities.detect_airport_communities(Tables(spark, data_dir).flights)
