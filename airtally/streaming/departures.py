"""Event-time window aggregations over departure events."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.clocks import LATE_SECONDS, clamp_early
from airtally.functions.text import or_empty
from airtally.sinks.versioned import UpsertTable
from airtally.sources.tables import GATE_EVENT_SCHEMA
from airtally.streaming.gate_feed import (
    DEPARTURE,
    is_within_lateness_limit,
    to_micros,
    micros_between,
    filter_by_event_type,
    deduplicate_timely_events,
)
from airtally.streaming.job import StreamingJob


class HourlyDepartures(StreamingJob):
    """Counts departures per airport and UTC hour.

    Departure events outside the lateness limit are written to a side table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = UpsertTable(
            spark,
            f"{folder}/hours",
            "airport string, hour_start timestamp, departures bigint, delayed_departures bigint",
            key=["hour_start", "airport"],
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        departures = filter_by_event_type(stream, DEPARTURE)
        counts = (
            deduplicate_timely_events(departures, "airport", "scheduled_at")
            .groupBy(or_empty("airport"), F.window("event_time", "1 hour"))
            .agg(*_departure_counts())
            .withColumn("hour_start", F.col("window.start"))
            .drop("window")
        )
        return {
            "hours": counts.writeStream.outputMode("update").foreachBatch(
                self._hours.upsert
            ),
            "untimely": self._append_to(
                "untimely", departures.filter(~is_within_lateness_limit())
            ),
        }

    def result(self) -> DataFrame:
        return self._hours.read()

    def untimely(self) -> DataFrame:
        """Return the events outside the lateness limit, including duplicate deliveries."""
        return self._read_appended("untimely", GATE_EVENT_SCHEMA)


class DelayAlerts(StreamingJob):
    """Aggregates departure delays per carrier in three-hour windows that slide every UTC hour.

    A window raises an alert if it has at least ``min_departures`` and more than half are delayed.
    """

    def __init__(self, spark: SparkSession, folder: str, min_departures: int = 3):
        super().__init__(spark, folder)
        self.min_departures = min_departures
        self._windows = UpsertTable(
            spark,
            f"{folder}/windows",
            "carrier_code string, window_start timestamp, departures bigint, "
            "delayed_departures bigint, avg_delay_minutes double, alert boolean",
            key=["window_start", "carrier_code"],
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        scheduled = filter_by_event_type(stream, DEPARTURE).dropna(
            subset="scheduled_at"
        )
        mean_delay = F.avg(clamp_early(_delay_micros())) / to_micros(
            timedelta(minutes=1)
        )
        departures = F.col("departures")
        delayed = F.col("delayed_departures")
        window_stats = (
            deduplicate_timely_events(scheduled, "carrier_code", "scheduled_at")
            .groupBy(
                or_empty("carrier_code"), F.window("event_time", "3 hours", "1 hour")
            )
            .agg(*_departure_counts(), mean_delay.alias("avg_delay_minutes"))
            .withColumn("window_start", F.col("window.start"))
            .withColumn(
                "alert",
                (departures >= self.min_departures) & (delayed * 2 > departures),
            )
            .drop("window")
        )
        writer = window_stats.writeStream.outputMode("update").foreachBatch(
            self._windows.upsert
        )
        return {"windows": writer}

    def result(self) -> DataFrame:
        return self._windows.read()


def _delay_micros() -> Column:
    return micros_between("scheduled_at", "event_time")


def _departure_counts() -> list[Column]:
    is_delayed = _delay_micros() >= to_micros(timedelta(seconds=LATE_SECONDS))
    return [
        F.count("*").alias("departures"),
        F.count_if(is_delayed).alias("delayed_departures"),
    ]
