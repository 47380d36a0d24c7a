"""Detail-level exports for validating or extending the reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    arrival_difference,
    departure_difference,
    to_millis,
    to_minutes,
)
from airtally.functions.text import or_empty
from airtally.operators.filters import DEFAULT_COUNTRY, of_country
from airtally.operators.joins import join_aircrafts, join_airlines
from airtally.operators.ordering import number_rows
from airtally.operators.parsing import filter_known_delay
from airtally.plans.aircraft_report import ranking_order, get_tails_for_country


def delay_facts(
    flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Return flight delays and their components for the country's airlines.

    Each flight with a known delay appears once per matching airline record.
    """
    return join_airlines(
        filter_known_delay(flights), of_country(airlines, country)
    ).select(
        "flight_id",
        "carrier_code",
        "airline_name",
        or_empty("flight_date"),
        to_millis(departure_difference()).alias("dep_diff_ms"),
        to_millis(arrival_difference()).alias("arr_diff_ms"),
        to_minutes(F.col("delay_s")).alias("delay_minutes"),
    )


def enriched_flights(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Enrich flights from all countries with airline and aircraft details.

    Each flight appears once per matching pair of airline and aircraft records.
    """
    return join_aircrafts(join_airlines(flights, airlines), aircrafts).select(
        "flight_id",
        or_empty("flight_date"),
        or_empty("origin"),
        "carrier_code",
        "airline_name",
        "country",
        "tail_number",
        "manufacturer",
        "model",
    )


def tail_list(
    flights: DataFrame,
    airlines: DataFrame,
    aircrafts: DataFrame,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Return the per-tail flight counts underlying the aircraft report.

    Rows are numbered and sorted by airline name, then by flight count descending.
    """
    tail_counts = get_tails_for_country(flights, airlines, aircrafts, country).drop(
        "country"
    )
    numbered = number_rows(
        tail_counts, ["airline_name", *ranking_order()], "list_position"
    )
    return numbered.select("list_position", *tail_counts.columns)
