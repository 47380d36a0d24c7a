"""Task 1: the airports with the most departures in a year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.formatting import tab_line
from airtally.operators.aggregates import count_by_airport
from airtally.operators.filters import DEFAULT_YEAR, drop_cancelled, filter_by_year
from airtally.operators.ranking import SortOrder, top_overall
from airtally.sinks.files import write_report
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import DEPARTURE_MASK
from airtally.workspace import materialize

TOP_AIRPORTS = 3


def busiest_first() -> SortOrder:
    return [F.desc("departures"), "origin"]


def count_yearly_departures(flights: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Count departures per airport in ``year`` across all carriers. Supports streaming input."""
    return count_by_airport(drop_cancelled(filter_by_year(flights, year)))


def top_airports(departures: DataFrame, n: int = TOP_AIRPORTS) -> DataFrame:
    """Return the ``n`` busiest airports with their ranks, breaking ties by ascending code."""
    return top_overall(departures, busiest_first(), n)


def publish(report: DataFrame, output: str) -> None:
    """Write ``origin<TAB>departures`` lines sorted by rank, overwriting any existing report."""
    write_report(report, output, tab_line("origin", "departures"), ["place"])


def run(
    spark: SparkSession,
    flights_csv: str,
    output: str,
    year: str = DEFAULT_YEAR,
    n: int = TOP_AIRPORTS,
) -> DataFrame:
    """Build the report from raw flight files, write it and return its rows."""
    flights = scan_csv(spark, flights_csv, DEPARTURE_MASK, containing=year)
    report = materialize(top_airports(count_yearly_departures(flights, year), n))
    publish(report, output)
    return report
