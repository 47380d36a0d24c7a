"""Join flights to the airline and aircraft lookup tables.

Neither table has unique keys. A flight joins to every listing (lookup row) with its key, missing
keys match each other, and unmatched flights are dropped. Jobs that only need counts avoid the
fan-out by using ``deduplicate_airlines`` and ``deduplicate_aircrafts`` and scaling by ``listings``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import or_empty
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.parsing import nulls_as_empty
from airtally.operators.ranking import keep_max_per_group


def join_airlines(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` and ``country``, producing one row per matching airline listing."""
    return _join_lookup(flights, _select_airline_details(airlines), "carrier_code")


def join_aircrafts(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Add ``manufacturer`` and ``model``, producing one row per matching aircraft listing."""
    return _join_lookup(flights, _select_aircraft_details(aircrafts), "tail_number")


def deduplicate_airlines(airlines: DataFrame) -> DataFrame:
    """Return one row per carrier with its ``listings`` count and maximum (name, country)."""
    details = _select_airline_details(airlines)
    return keep_max_per_group(
        details, ["carrier_code"], ["airline_name", "country"], "listings"
    )


def deduplicate_aircrafts(aircrafts: DataFrame) -> DataFrame:
    """Return one row per tail with its ``listings`` count and maximum (manufacturer, model)."""
    details = _select_aircraft_details(aircrafts)
    return keep_max_per_group(
        details, ["tail_number"], ["manufacturer", "model"], "listings"
    )


def deduplicate_airline_names(airlines: DataFrame) -> DataFrame:
    """Return the distinct (carrier_code, airline_name) pairs with their ``listings`` counts."""
    grouped = _select_airline_details(airlines).groupBy("carrier_code", "airline_name")
    return grouped.agg(F.count("*").alias("listings"))


def _select_airline_details(airlines: DataFrame) -> DataFrame:
    return nulls_as_empty(airlines.select("carrier_code", "airline_name", "country"))


def _select_aircraft_details(aircrafts: DataFrame) -> DataFrame:
    return nulls_as_empty(aircrafts.select("tail_number", "manufacturer", "model"))


def _join_lookup(flights: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    return flights.withColumn(join_key, or_empty(join_key)).join(
        broadcast_if_small(lookup), join_key
    )
