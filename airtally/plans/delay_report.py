"""Task 2: the average delay of a country's airlines in a year.

A flight's delay is the sum of its departure and arrival delays, and on-time flights are included
in the average. Times are compared without handling midnight rollover; ``airtally.delays.carriers``
shows the effect on flights around midnight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.formatting import tab_line
from airtally.functions.text import or_empty
from airtally.operators.aggregates import (
    avg_delay_by_code,
    avg_delay_by_name,
    aggregate_delays,
)
from airtally.operators.filters import (
    DEFAULT_YEAR,
    DEFAULT_COUNTRY,
    filter_by_year,
    of_country,
    drop_missing_times,
)
from airtally.operators.parsing import with_delay
from airtally.sinks.files import write_csv_report, write_report
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import AIRLINE_MASK, CLOCKS, DELAY_MASK
from airtally.workspace import materialize


def aggregate_carrier_delays(
    flights: DataFrame, year: str = DEFAULT_YEAR, strict: bool = False
) -> DataFrame:
    """Apply ``aggregate_delays`` per carrier to the flights in ``year``. Supports streaming input.

    Flights with a missing time are excluded. Flights with an unparseable time are also excluded,
    unless ``strict`` is set, in which case the first one fails the job.
    """
    delays = with_delay(drop_missing_times(filter_by_year(flights, year)))
    if strict:
        error_message = F.concat(
            F.lit("unreadable clock among "), F.concat_ws(", ", *CLOCKS)
        )
        delays = delays.withColumn(
            "delay_s", F.coalesce("delay_s", F.raise_error(error_message))
        )
    return aggregate_delays(delays, or_empty("carrier_code"))


def delay_by_carrier(
    flights: DataFrame,
    airlines: DataFrame,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
    strict: bool = False,
) -> DataFrame:
    """Compute the average delay per carrier code, even when codes share an airline name.

    ``strict`` validates the flights of all carriers.
    """
    totals = aggregate_carrier_delays(flights, year, strict)
    return avg_delay_by_code(totals, of_country(airlines, country)).drop("pairs")


def delay_by_name(
    flights: DataFrame,
    airlines: DataFrame,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
    strict: bool = False,
) -> DataFrame:
    """Compute the average delay per airline name, across all of its carrier codes.

    ``strict`` validates only the flights of the country's airlines.
    """
    airlines = of_country(airlines, country)
    if strict:
        codes = airlines.select(or_empty("carrier_code").alias("listed_code"))
        flights = flights.join(
            codes, or_empty("carrier_code") == F.col("listed_code"), "left_semi"
        )
    return avg_delay_by_name(aggregate_carrier_delays(flights, year, strict), airlines)


def publish(report: DataFrame, output: str) -> None:
    """Write a ``name<TAB>mean`` line per carrier in name order, overwriting any existing report."""
    line = tab_line("airline_name", "avg_delay_minutes")
    write_report(report, output, line, ["airline_name", "carrier_code"])


def run(
    spark: SparkSession,
    flights_csv: str,
    airlines_csv: str,
    output: str,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
    strict: bool = False,
    by_name: bool = False,
) -> DataFrame:
    """Build the report from raw files, write it sorted by name and return its rows.

    The output is a text file with one ``name<TAB>mean`` line per carrier or, if ``by_name`` is set,
    a CSV file with one row per airline name.
    """
    flights = scan_csv(spark, flights_csv, DELAY_MASK, containing=year)
    airlines = scan_csv(spark, airlines_csv, AIRLINE_MASK)
    if by_name:
        report = materialize(delay_by_name(flights, airlines, year, country, strict))
        write_csv_report(report, output, ["airline_name"])
    else:
        report = materialize(delay_by_carrier(flights, airlines, year, country, strict))
        publish(report, output)
    return report
