"""Join key checks for the carrier codes and tail numbers used by the reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.text import all_present, or_empty
from airtally.operators.aggregates import (
    count_by_carrier_and_tail,
    sum_columns,
    usage_by_airline_name,
)
from airtally.operators.filters import DEFAULT_COUNTRY, of_country


def compute_key_usage(
    flights: DataFrame, airlines: DataFrame, aircrafts: DataFrame
) -> DataFrame:
    """Count the fact and dimension rows for each carrier code and tail number.

    ``flights`` counts fact rows, ``listed_rows`` counts dimension rows, and ``variants`` counts
    distinct combinations of dimension attributes.
    """
    keys = flights.select(
        or_empty("carrier_code").alias("carrier"), or_empty("tail_number").alias("tail")
    )
    flight_counts = (
        keys.unpivot([], ["carrier", "tail"], "key_kind", "key_value")
        .groupBy("key_kind", "key_value")
        .agg(F.count("*").alias("flights"))
    )
    dimension_counts = (
        _count_variants(airlines, "carrier", "carrier_code", "airline_name", "country")
        .unionByName(
            _count_variants(aircrafts, "tail", "tail_number", "manufacturer", "model")
        )
        .groupBy("key_kind", "key_value")
        .agg(*sum_columns("listed_rows"), F.count("*").alias("variants"))
    )
    return dimension_counts.join(
        flight_counts, ["key_kind", "key_value"], "full"
    ).fillna(0)


def unmatched_keys(usage: DataFrame) -> DataFrame:
    """Return the keys found only in the flights or only in a dimension, with their row counts.

    ``usage`` is the output of ``compute_key_usage``.
    """
    flight_count = F.col("flights")
    dimension_count = F.col("listed_rows")
    return usage.filter((flight_count == 0) | (dimension_count == 0)).select(
        "key_kind",
        "key_value",
        F.when(flight_count == 0, "never_flown")
        .otherwise("not_listed")
        .alias("problem"),
        (flight_count + dimension_count).alias("row_count"),
    )


def find_duplicate_keys(usage: DataFrame) -> DataFrame:
    """Return duplicate dimension keys and the number of extra rows each adds through join fan-out.

    ``usage`` is the output of ``compute_key_usage``.
    """
    duplicate_count = F.col("listed_rows") - 1
    return usage.filter(duplicate_count > 0).withColumn(
        "extra_rows", F.col("flights") * duplicate_count
    )


def shared_tails(
    flights: DataFrame, airlines: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Find tails used under multiple airline names, flagging the name the aircraft report credits."""
    usage = count_by_carrier_and_tail(flights.filter(all_present("tail_number")))
    tail_window = Window.partitionBy("tail_number")
    return (
        usage_by_airline_name(usage, of_country(airlines, country))
        .withColumns(
            {
                "share": F.col("flights") / F.sum("flights").over(tail_window),
                "credited": F.col("airline_name")
                == F.max("airline_name").over(tail_window),
                "names": F.count("*").over(tail_window),
            }
        )
        .filter(F.col("names") > 1)
        .drop("names")
    )


def _count_variants(
    dimension: DataFrame, key_kind: str, key: str, *attributes: str
) -> DataFrame:
    variants = dimension.groupBy(
        or_empty(key).alias("key_value"), *map(or_empty, attributes)
    ).count()
    return variants.select(
        F.lit(key_kind).alias("key_kind"),
        "key_value",
        F.col("count").alias("listed_rows"),
    )
