"""Task 3: the most used aircraft models for each airline in a country.

Models are ranked by the flight count of their busiest aircraft: a model with one aircraft at 100
flights outranks one with ten at 50 each. ``airtally.fleet.usage`` ranks by model totals instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.formatting import aircraft_list, tab_line
from airtally.operators.aggregates import count_by_tail, count_by_carrier_and_tail
from airtally.operators.filters import DEFAULT_COUNTRY, of_country
from airtally.operators.ranking import SortOrder, collect_by_rank, top_per_group
from airtally.sinks.files import write_report
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import AIRCRAFT_MASK, AIRLINE_MASK, TAIL_MASK
from airtally.workspace import materialize

TOP_AIRCRAFT = 5

# Airlines in different countries can share a name.
_AIRLINE_KEYS = ("airline_name", "country")


def ranking_order() -> SortOrder:
    return [F.desc("flights"), "tail_number"]


def get_tails_for_country(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return the airline and flight count of each registered tail the country's airlines fly."""
    return count_by_tail(
        count_by_carrier_and_tail(flights), of_country(airlines, country), aircrafts
    )


def busiest_tail_per_model(tail_counts: DataFrame) -> DataFrame:
    """Keep the busiest tail number per airline and model, regardless of manufacturer spelling."""
    return top_per_group(
        tail_counts, [*_AIRLINE_KEYS, "model"], ranking_order(), 1
    ).drop("place")


def top_tails(tail_counts: DataFrame, k: int = TOP_AIRCRAFT) -> DataFrame:
    """Return each airline's ``k`` busiest tails, ranked in ``place``. Models can repeat."""
    return top_per_group(tail_counts, _AIRLINE_KEYS, ranking_order(), k)


def top_models(tail_counts: DataFrame, k: int = TOP_AIRCRAFT) -> DataFrame:
    """Deduplicate by model and return each airline's ``k`` busiest tails, ranked in ``place``."""
    return top_tails(busiest_tail_per_model(tail_counts), k)


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """Collect (manufacturer, model, flights) into a rank-ordered ``aircraft`` array per airline."""
    return collect_by_rank(
        ranked, _AIRLINE_KEYS, ["manufacturer", "model", "flights"], "aircraft"
    )


def format_ranked_lists(rankings: DataFrame, with_counts: bool = False) -> DataFrame:
    """Return each airline's name and its aircraft list, formatted for the report."""
    return rankings.select(
        "airline_name", aircraft_list("aircraft", with_counts).alias("aircraft")
    )


def popular_aircraft(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
    k: int = TOP_AIRCRAFT,
    repeat_models: bool = False,
    count_all_countries: bool = False,
) -> DataFrame:
    """Return the ``collect_ranked_lists`` result for the country's airlines, across all years.

    ``repeat_models`` skips deduplication by model. ``count_all_countries`` applies the country
    filter last, so foreign carriers contribute to a shared tail number's flight count and the tail
    can be attributed to them.
    """
    included_airlines = (
        airlines if count_all_countries else of_country(airlines, country)
    )
    tail_counts = count_by_tail(
        count_by_carrier_and_tail(flights), included_airlines, aircrafts
    )
    ranked = top_tails(tail_counts, k) if repeat_models else top_models(tail_counts, k)
    return of_country(collect_ranked_lists(ranked), country).drop("country")


def publish(report: DataFrame, output: str) -> None:
    """Write ``name<TAB>[list]`` lines sorted by name, overwriting any existing report."""
    write_report(report, output, tab_line("airline_name", "aircraft"), ["airline_name"])


def run(
    spark: SparkSession,
    flights_csv: str,
    airlines_csv: str,
    aircrafts_csv: str,
    output: str,
    country: str = DEFAULT_COUNTRY,
    k: int = TOP_AIRCRAFT,
    repeat_models: bool = False,
    count_all_countries: bool = False,
    with_counts: bool = False,
) -> DataFrame:
    """Build the report from raw files, write it and return its rows.

    ``with_counts`` appends the flight count of each entry's tail number in parentheses.
    """
    rankings = popular_aircraft(
        scan_csv(spark, flights_csv, TAIL_MASK),
        scan_csv(spark, airlines_csv, AIRLINE_MASK),
        scan_csv(spark, aircrafts_csv, AIRCRAFT_MASK),
        country,
        k,
        repeat_models,
        count_all_countries,
    )
    report = materialize(format_ranked_lists(rankings, with_counts))
    publish(report, output)
    return report
