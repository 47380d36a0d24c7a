"""Helpers for the live gate event feed, where events can be late, duplicated or out of order."""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPARTURE = "departure"
ARRIVAL = "arrival"
CANCELLATION = "cancellation"

MAX_LATENESS = timedelta(hours=2)
# In a feed ordered by received_at, no accepted event lags the latest event time by more than
# MAX_LATENESS. Spark drops a row that falls exactly on the watermark, hence the extra minute.
WATERMARK_DELAY = MAX_LATENESS + timedelta(minutes=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds. Direct timestamp subtraction is wrong across DST changes."""
    return F.unix_micros(end) - F.unix_micros(start)


def is_within_lateness_limit() -> Column:
    """Return whether an event's lateness is between zero and ``MAX_LATENESS``; never null."""
    lateness = micros_between("event_time", "received_at")
    return F.coalesce(lateness.between(0, to_micros(MAX_LATENESS)), F.lit(False))


def filter_by_event_type(events: DataFrame, *event_types: str) -> DataFrame:
    return events.filter(F.col("event_type").isin(*event_types))


def deduplicate_timely_events(events: DataFrame, *columns: str) -> DataFrame:
    """Keep the events within the lateness limit and deduplicate them with a watermark.

    The result has ``event_id``, ``event_time`` and ``columns``. Lateness is computed from the
    event's own timestamps rather than the watermark, so it does not depend on how the feed is
    batched, and a gate clock that runs ahead cannot advance the watermark.
    """
    accepted = events.filter(is_within_lateness_limit()).select(
        "event_id", "event_time", *columns
    )
    return (
        _deduplicate_within_batches(accepted)
        .withWatermark("event_time", f"{to_micros(WATERMARK_DELAY)} microseconds")
        .dropDuplicates(["event_id", "event_time"])
    )


def _deduplicate_within_batches(events: DataFrame) -> DataFrame:
    """Deduplicate by ``event_id`` within each Arrow batch, before the shuffle.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates from a gate that keeps
    resending one event would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["event_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return events.mapInArrow(deduplicate_batches, events.schema)
