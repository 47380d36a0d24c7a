"""Sessionization of gate events into duty periods per aircraft."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.text import all_present
from airtally.operators.aggregates import sum_columns
from airtally.sinks.versioned import VersionedTable
from airtally.streaming.gate_feed import (
    ARRIVAL,
    DEPARTURE,
    WATERMARK_DELAY,
    to_micros,
    micros_between,
    filter_by_event_type,
    deduplicate_timely_events,
)
from airtally.streaming.job import StreamingJob
from airtally.workspace import materialize

_SCHEMA = (
    "tail_number string, session_start timestamp, session_end timestamp, "
    "departures bigint, arrivals bigint"
)


def aggregate_message_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events by tail number and fixed time bucket of length ``gap``.

    Events in one bucket always share a session, so a busy aircraft reduces to one row per bucket.
    """
    time_bucket = F.floor(F.unix_micros("event_time") / to_micros(gap))
    event_spans = events.select(
        "tail_number",
        time_bucket.alias("part"),
        F.col("event_time").alias("session_start"),
        F.col("event_time").alias("session_end"),
        (F.col("event_type") == DEPARTURE).cast("int").alias("departures"),
        (F.col("event_type") == ARRIVAL).cast("int").alias("arrivals"),
    )
    return _aggregate_spans(event_spans, F.col("part"))


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each aircraft's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("tail_number").orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = micros_between(previous_max_end, "session_start") > to_micros(gap)
    flagged_spans = spans.withColumn("after_silence", is_new_session)
    return _aggregate_spans(flagged_spans, F.count_if("after_silence").over(window))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    aggregated = (
        spans.withColumn("part", group_key)
        .groupBy("tail_number", "part")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("departures", "arrivals"),
        )
    )
    return aggregated.drop("part")


class DutySessions(StreamingJob):
    """Groups each aircraft's events into sessions separated by more than ``gap`` of inactivity.

    Spark's session windows either emit a session only after it closes or keep all sessions in
    state indefinitely. Instead, each batch is merged with a snapshot of the open sessions, and
    sessions that no event within the lateness limit can extend move to an append-only table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(hours=6)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self._finished = VersionedTable(spark, f"{folder}/finished", _SCHEMA)
        self._open = VersionedTable(spark, f"{folder}/open", _SCHEMA)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        movements = filter_by_event_type(stream, DEPARTURE, ARRIVAL).filter(
            all_present("tail_number")
        )
        events = deduplicate_timely_events(movements, "tail_number", "event_type")
        return {"sessions": events.writeStream.foreachBatch(self._extend)}

    def result(self) -> DataFrame:
        # Open sessions are written last, so their version determines which batches are complete.
        num_batches = self._open.next_version()
        return self._finished.log(before=num_batches).unionByName(
            self._open.at(num_batches - 1)
        )

    def _extend(self, events: DataFrame, batch_id: int) -> None:
        spans = aggregate_message_spans(events, self.gap).unionByName(
            self._open.at(batch_id - 1)
        )
        sessions = materialize(merge_spans(spans, self.gap))
        end_micros = F.unix_micros("session_end")
        max_end_micros = sessions.agg(F.max(end_micros)).first()[0] or 0
        is_closed = end_micros < max_end_micros - to_micros(WATERMARK_DELAY + self.gap)
        self._finished.write(sessions.filter(is_closed), batch_id)
        self._open.write(sessions.filter(~is_closed), batch_id)
