"""Data quality metrics for the gate event and flight correction feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import mean_minutes
from airtally.functions.text import or_empty
from airtally.ingest.corrections import upserted_records, get_latest_changes
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.filters import DEFAULT_YEAR, filter_by_year
from airtally.operators.parsing import filter_known_delay
from airtally.streaming.gate_feed import (
    MAX_LATENESS,
    is_within_lateness_limit,
    to_micros,
    micros_between,
)
from airtally.workspace import materialize


def gate_feed_health(events: DataFrame) -> DataFrame:
    """Count, per airport, the messages the streaming jobs accept and those they drop, by reason."""
    airport = or_empty("airport")
    messages = events.groupBy(airport, "event_id", "event_time", "received_at").count()
    lateness = micros_between("event_time", "received_at")
    return messages.groupBy("airport").agg(
        F.count("*").alias("messages"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(is_within_lateness_limit()).alias("timely"),
        F.count_if(lateness > to_micros(MAX_LATENESS)).alias("too_late"),
        F.count_if(lateness < 0).alias("clock_ahead"),
        F.count_if(lateness.isNull()).alias("untimed"),
    )


def correction_impact(
    flights: DataFrame, corrections: DataFrame, year: str = DEFAULT_YEAR
) -> DataFrame:
    """Compare each carrier's flight count and mean delay in ``year`` before and after corrections.

    Only flights with a known delay are counted. The result shows whether an already published
    delay report has to be restated.
    """
    latest_changes = materialize(get_latest_changes(corrections))
    changed_ids = broadcast_if_small(
        latest_changes.select("flight_id", F.lit(False).alias("corrected"))
    )
    # Flag the versions each row belongs to, so a single scan can aggregate both.
    original = flights.join(changed_ids, "flight_id", "left").fillna(True, "corrected")
    upserted = (
        upserted_records(latest_changes)
        .drop("change_id")
        .withColumn("corrected", F.lit(True))
    )
    records = original.withColumn("filed", F.lit(True)).unionByName(
        upserted.withColumn("filed", F.lit(False))
    )

    def build_delay_metrics(version: str) -> list[Column]:
        count = F.count_if(version)
        total_delay = F.sum(F.when(F.col(version), F.col("delay_s")))
        mean_delay = mean_minutes(total_delay, count)
        return [
            count.alias(f"{version}_flights"),
            mean_delay.alias(f"{version}_minutes"),
        ]

    by_carrier = filter_known_delay(filter_by_year(records, year)).groupBy(
        or_empty("carrier_code")
    )
    return by_carrier.agg(
        *build_delay_metrics("filed"), *build_delay_metrics("corrected")
    )
