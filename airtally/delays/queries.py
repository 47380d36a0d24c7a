"""Delay queries over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from airtally.delays import airports, breakdowns, carriers, routes
from airtally.sources.tables import Tables


def airline_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US carrier's flights, cancellations, diversions and punctuality per year."""
    tables = Tables(spark, data_dir)
    return carriers.carrier_scorecard(tables.flights, tables.airlines)


def airline_monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's monthly mean delay with prior-period comparisons."""
    return carriers.monthly_trend(Tables(spark, data_dir).flights)


def airline_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact delay percentiles per carrier and year."""
    return carriers.delay_percentiles(Tables(spark, data_dir).flights)


def worst_delays_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's ten most delayed flights per year, corrected for midnight rollover."""
    return carriers.most_delayed_flights(Tables(spark, data_dir).flights)


def midnight_corrected_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each US carrier's default-year mean delay with and without midnight correction."""
    tables = Tables(spark, data_dir)
    return carriers.compare_midnight_correction(tables.flights, tables.airlines)


def airport_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's trailing 7-day mean delay as a gap-filled daily series."""
    return airports.rolling_delay(Tables(spark, data_dir).flights)


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when an airport's mean delay exceeded twice its trailing four-week baseline."""
    return airports.disruption_days(Tables(spark, data_dir).flights)


def departure_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay by airport and number of other departures scheduled within 30 minutes."""
    return airports.delay_by_congestion(Tables(spark, data_dir).flights)


def delay_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flights, delay and aircraft by year, carrier and airport, with all subtotals."""
    return breakdowns.delay_cube(Tables(spark, data_dir).flights)


def delay_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay by weekday and scheduled departure hour."""
    return breakdowns.weekday_hour_delay(Tables(spark, data_dir).flights)


def chronic_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier routes above the network's mean delay for two or more consecutive months."""
    return routes.find_chronic_late_routes(Tables(spark, data_dir).flights)


def schedule_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return schedule padding (scheduled minus actual duration) per carrier, route and year."""
    return routes.schedule_padding(Tables(spark, data_dir).flights)
