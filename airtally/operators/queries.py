"""Queries that expose each step of the three reports, for tracing how a result is derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.clocks import to_millis
from airtally.functions.text import or_empty
from airtally.operators import aggregates, filters
from airtally.operators.joins import join_aircrafts, join_airlines
from airtally.operators.parsing import nulls_as_empty, filter_known_delay
from airtally.plans import aircraft_report, airport_report, delay_report
from airtally.sources.layouts import CLOCKS
from airtally.sources.tables import Tables


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights whose date string contains the report year, regardless of format."""
    return filters.filter_by_year(Tables(spark, data_dir).flights)


def filter_departed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights that have an actual departure time."""
    return filters.drop_cancelled(Tables(spark, data_dir).flights)


def filter_complete_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with all four time columns populated."""
    return filters.drop_missing_times(Tables(spark, data_dir).flights)


def filter_airlines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US airline record with the number of flights matching its carrier code."""
    tables = Tables(spark, data_dir)
    us_airlines = nulls_as_empty(filters.of_country(tables.airlines).drop("country"))
    counts = tables.flights.groupBy(or_empty("carrier_code")).agg(
        F.count("*").alias("flights")
    )
    return us_airlines.join(counts, "carrier_code", "left").fillna(0)


def filter_report_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the aircraft report over all countries and return the US rows."""
    tables = Tables(spark, data_dir)
    rankings = aircraft_report.popular_aircraft(
        tables.flights, tables.airlines, tables.aircrafts, count_all_countries=True
    )
    return aircraft_report.format_ranked_lists(rankings)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the date and origin of the departures counted in the airport report."""
    flights = filters.drop_cancelled(
        filters.filter_by_year(Tables(spark, data_dir).flights)
    )
    return nulls_as_empty(flights.select("flight_date", "origin"))


def join_airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the report year's flight delays, in milliseconds, to US airline names."""
    tables = Tables(spark, data_dir)
    joined = _with_us_airline(
        filter_known_delay(filters.filter_by_year(tables.flights)), tables
    )
    delay = to_millis(F.col("delay_s")).alias("delay_ms")
    return joined.select("carrier_code", "airline_name", delay)


def join_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline, date and time columns of each US airline flight."""
    tables = Tables(spark, data_dir)
    joined = _with_us_airline(tables.flights, tables)
    return nulls_as_empty(
        joined.select("carrier_code", "airline_name", "flight_date", *CLOCKS)
    )


def join_airline_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline name and tail number of each US airline flight."""
    tables = Tables(spark, data_dir)
    joined = _with_us_airline(tables.flights, tables)
    return nulls_as_empty(joined.select("airline_name", "tail_number"))


def join_aircraft_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline name and aircraft details for US airline flights on registered aircraft."""
    tables = Tables(spark, data_dir)
    enriched = join_aircrafts(
        _with_us_airline(tables.flights, tables), tables.aircrafts
    )
    return enriched.select("airline_name", "tail_number", "manufacturer", "model")


def join_all_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return airline, country and aircraft details for flights, with no country filter."""
    tables = Tables(spark, data_dir)
    enriched = join_aircrafts(
        join_airlines(tables.flights, tables.airlines), tables.aircrafts
    )
    return enriched.select(
        "airline_name", "country", "tail_number", "manufacturer", "model"
    )


def count_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flights per airport across all dates."""
    return aggregates.count_by_airport(Tables(spark, data_dir).flights)


def avg_delay_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per US carrier code for the report year."""
    tables = Tables(spark, data_dir)
    return delay_report.delay_by_carrier(tables.flights, tables.airlines)


def avg_delay_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average delay per US airline name for the report year."""
    tables = Tables(spark, data_dir)
    return delay_report.delay_by_name(tables.flights, tables.airlines)


def count_by_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count US airline flights per tail number, with the airline each tail is attributed to."""
    return _load_us_tails(spark, data_dir).drop("country")


def collect_ranked_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per entry in each US airline's ranked model list, with its rank."""
    rankings = aircraft_report.collect_ranked_lists(
        aircraft_report.top_models(_load_us_tails(spark, data_dir))
    )
    entries = rankings.select(
        "airline_name", F.posexplode("aircraft").alias("index", "entry")
    )
    return entries.select(
        "airline_name", (F.col("index") + 1).alias("place"), "entry.*"
    )


def distinct_model_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail number with the most flights for each US airline and model."""
    return aircraft_report.busiest_tail_per_model(_load_us_tails(spark, data_dir)).drop(
        "country"
    )


def top_k_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US airline's top five tail numbers by flight count."""
    return aircraft_report.top_tails(_load_us_tails(spark, data_dir)).drop("country")


def sort_by_count_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort airports by departure count in the report year, descending."""
    departures = airport_report.count_yearly_departures(Tables(spark, data_dir).flights)
    return departures.orderBy(*airport_report.busiest_first())


def limit_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three airports by departure count in the report year."""
    departures = airport_report.count_yearly_departures(Tables(spark, data_dir).flights)
    return airport_report.top_airports(departures)


def sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort US carriers' average delays by airline name, uppercase before lowercase."""
    return avg_delay_by_code(spark, data_dir).orderBy("airline_name", "carrier_code")


def sort_by_name_then_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort US airlines' tail numbers by airline name, then by flight count descending."""
    return count_by_tail(spark, data_dir).orderBy(
        "airline_name", *aircraft_report.ranking_order()
    )


def _with_us_airline(flights: DataFrame, tables: Tables) -> DataFrame:
    return join_airlines(flights, filters.of_country(tables.airlines))


def _load_us_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return aircraft_report.get_tails_for_country(
        tables.flights, tables.airlines, tables.aircrafts
    )
