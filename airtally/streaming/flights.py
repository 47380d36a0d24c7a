"""Per-flight status tracking and arrival matching from gate events."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.operators.ranking import keep_max_per_group
from airtally.sinks.versioned import UpsertTable, VersionedTable
from airtally.streaming.gate_feed import (
    ARRIVAL,
    CANCELLATION,
    DEPARTURE,
    WATERMARK_DELAY,
    to_micros,
    micros_between,
    filter_by_event_type,
    deduplicate_timely_events,
)
from airtally.streaming.job import StreamingJob
from airtally.workspace import materialize


class FlightStatus(StreamingJob):
    """Tracks the latest event for each flight, regardless of how late events arrive.

    With unbounded lateness, streaming state could never be evicted. The query is therefore
    stateless and relies on the table's upsert to keep the newer of two events.
    """

    _NEWEST_BY = ("event_time", "event_id")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._status = UpsertTable(
            spark,
            f"{folder}/status",
            "flight_id bigint, event_id bigint, event_type string, event_time timestamp, "
            "carrier_code string, airport string",
            key=["flight_id"],
            newest_by=self._NEWEST_BY,
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        events = (
            filter_by_event_type(stream, DEPARTURE, ARRIVAL, CANCELLATION)
            .dropna(subset="event_time")
            .select(
                "flight_id",
                "event_id",
                "event_type",
                "event_time",
                "carrier_code",
                "airport",
            )
        )
        return {"status": events.writeStream.foreachBatch(self._upsert)}

    def result(self) -> DataFrame:
        return self._status.read()

    def _upsert(self, events: DataFrame, batch_id: int) -> None:
        self._status.upsert(
            keep_max_per_group(events, ["flight_id"], self._NEWEST_BY), batch_id
        )


class ArrivalMatches(StreamingJob):
    """Joins departure events to the same flight's arrivals that follow within ``longest_flight``.

    An outer join would emit an unmatched departure only after the watermark expires it. Here it is
    visible immediately, in the small ``waiting`` snapshot. The append-only ``finished`` table
    receives every match, plus unmatched departures once no arrival within the lateness limit can
    match them.
    """

    _SCHEMA = (
        "flight_id bigint, departure_id bigint, origin string, departed_at timestamp, "
        "arrival_id bigint, destination string, arrived_at timestamp, block_minutes double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        longest_flight: timedelta = timedelta(hours=12),
    ):
        super().__init__(spark, folder)
        self.longest_flight = longest_flight
        self._finished = VersionedTable(spark, f"{folder}/finished", self._SCHEMA)
        self._waiting = VersionedTable(spark, f"{folder}/waiting", self._SCHEMA)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        # A reused DataFrame loses its watermark in the copy, whose state then grows without bound.
        def events_of(kind: str) -> DataFrame:
            return deduplicate_timely_events(
                filter_by_event_type(stream, kind), "flight_id", "airport"
            )

        matches = self._match(
            _as_departures(events_of(DEPARTURE)), _as_arrivals(events_of(ARRIVAL))
        )
        updates = matches.unionByName(
            _as_departures(events_of(DEPARTURE)), allowMissingColumns=True
        )
        return {"matches": updates.writeStream.foreachBatch(self._settle)}

    def result(self) -> DataFrame:
        # The waiting table is written last, so its version determines which batches are complete.
        num_batches = self._waiting.next_version()
        return self._finished.log(before=num_batches).unionByName(
            self._waiting.at(num_batches - 1)
        )

    def _settle(self, updates: DataFrame, batch_id: int) -> None:
        """Merge a batch's new departures and matches into the finished and waiting tables."""
        rows = materialize(updates).unionByName(self._waiting.at(batch_id - 1))
        is_match = F.col("arrival_id").isNotNull()
        matches = rows.filter(is_match)
        matched_ids = matches.select("departure_id").distinct()
        unmatched = rows.filter(~is_match).join(
            matched_ids, "departure_id", "left_anti"
        )
        (max_ts,) = rows.agg(
            F.max(F.unix_micros(F.greatest("departed_at", "arrived_at")))
        ).first()
        cutoff_ts = (max_ts or 0) - to_micros(WATERMARK_DELAY + self.longest_flight)
        is_expired = F.unix_micros("departed_at") < cutoff_ts
        self._finished.write(
            matches.unionByName(unmatched.filter(is_expired)), batch_id
        )
        self._waiting.write(unmatched.filter(~is_expired).hint("rebalance"), batch_id)

    def _match(self, departures: DataFrame, arrivals: DataFrame) -> DataFrame:
        # A time bucket in the join key spreads a skewed flight ID across tasks and narrows lookups.
        def bucket(timestamp: Column) -> Column:
            return F.floor(F.unix_micros(timestamp) / to_micros(self.longest_flight))

        dep_ts = F.col("departed_at")
        arr_ts = F.col("arrived_at")
        block_minutes = micros_between(dep_ts, arr_ts) / to_micros(timedelta(minutes=1))
        return (
            departures.withColumn(
                "period", F.explode(F.array(bucket(dep_ts), bucket(dep_ts) + 1))
            )
            .join(
                arrivals.withColumn("period", bucket(arr_ts)), ["flight_id", "period"]
            )
            .filter((arr_ts > dep_ts) & (arr_ts <= dep_ts + F.lit(self.longest_flight)))
            .withColumn("block_minutes", block_minutes)
            .drop("period")
        )


def _as_departures(events: DataFrame) -> DataFrame:
    selected = events.select("flight_id", "event_id", "airport", "event_time")
    return selected.toDF("flight_id", "departure_id", "origin", "departed_at")


def _as_arrivals(events: DataFrame) -> DataFrame:
    selected = events.select("flight_id", "event_id", "airport", "event_time")
    return selected.toDF("flight_id", "arrival_id", "destination", "arrived_at")
