"""SCD Type 2 history of flight records, for reproducing reports as of any point in time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.ingest.corrections import split_by_ids, is_not_deleted, get_latest_changes
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.hot_keys import (
    HOT_KEY_THRESHOLD,
    pair_consecutive_rows,
    mark_hot_keys,
)
from airtally.operators.sifting import split_by_bloom_filter
from airtally.sinks.ranged import ROWS_PER_RANGE, RangePartitionedTable
from airtally.sources.layouts import FLIGHT_FIELDS
from airtally.sources.tables import CORRECTION_SCHEMA
from airtally.workspace import materialize

_SCHEMA = f"{CORRECTION_SCHEMA}, valid_to timestamp, ended_by string"

# In microseconds: a sentinel timestamp before any change, and the time bucket size for hot keys.
_INITIAL_VERSION = -(2**62)
_SLICE = 60_000_000


def extend_history(
    existing: DataFrame, corrections: DataFrame, hot_above: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Add corrections as new versions and close each version at its flight id's next change.

    For changes with the same flight id and timestamp, the highest ``change_id`` takes precedence.
    Only the ids present in ``corrections`` have their changes re-sorted.
    """
    changed_ids = materialize(corrections.select("flight_id").distinct())
    is_original = F.col("change_id").isNull()
    unmatched, matched = split_by_ids(existing.filter(~is_original), changed_ids)
    combined_changes = matched.select(*corrections.columns).unionByName(corrections)
    changes = materialize(get_latest_changes(combined_changes, "changed_at"))
    valid_from_micros = F.coalesce(F.unix_micros("changed_at"), F.lit(_INITIAL_VERSION))

    version_starts = changes.unionByName(changed_ids, allowMissingColumns=True)
    version_starts = version_starts.select(
        "flight_id", valid_from_micros.alias("since"), "change_type"
    )
    version_pairs = pair_consecutive_rows(
        mark_hot_keys(version_starts, "flight_id", hot_above),
        keys=["flight_id"],
        order=["since", "change_type"],
        slice_of=F.floor(F.col("since") / _SLICE),
    )
    version_ends = version_pairs.select(
        "flight_id",
        "previous.since",
        F.timestamp_micros("current.since").alias("next_at"),
        F.col("current.change_type").alias("next_type"),
    )
    versions = existing.filter(is_original).unionByName(
        changes, allowMissingColumns=True
    )
    updated_versions = (
        versions.withColumn("since", valid_from_micros)
        .join(
            broadcast_if_small(materialize(version_ends)),
            ["flight_id", "since"],
            "left",
        )
        .withColumn("valid_to", F.coalesce("next_at", "valid_to"))
        .withColumn("ended_by", F.coalesce("next_type", "ended_by"))
    )
    return unmatched.unionByName(updated_versions.select(*existing.columns))


class FlightHistory:
    """A history table range-partitioned by id. Each batch rewrites only the affected ranges.

    Deletes are retained as tombstones so that late-arriving changes are ordered correctly.
    Batches can be applied in any order, and applying a batch is idempotent.
    """

    def __init__(
        self, flights: DataFrame, store: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self._filed = flights
        self._table = RangePartitionedTable(
            flights.sparkSession, store, _SCHEMA, "flight_id", rows_per_range
        )

    def accept(self, corrections: DataFrame) -> None:
        """Apply a batch of corrections. The first batch also writes the source flights.

        Rows ruled out by a Bloom filter are copied as is; only the rest are joined with the batch.
        """
        if snapshot := self._table.latest():
            affected_ranges = snapshot.ranges_of(corrections)
            unaffected, candidates = split_by_bloom_filter(
                snapshot.read(affected_ranges), corrections, "flight_id"
            )
            snapshot.replace(
                affected_ranges,
                extend_history(candidates, corrections),
                snapshot.version + 1,
                unaffected,
            )
        else:
            source_flights = self._table.read().unionByName(
                self._filed, allowMissingColumns=True
            )
            unaffected, candidates = split_by_bloom_filter(
                source_flights, corrections, "flight_id"
            )
            updated_history = extend_history(candidates, corrections)
            self._table.create(updated_history, 0, like=self._filed, kept=unaffected)

    def read(self) -> DataFrame:
        """Return every record version with its validity interval [``valid_from``, ``valid_to``).

        A null bound is open-ended. ``ended_by`` is the type of change that closed the version.
        """
        valid_from = F.col("changed_at").alias("valid_from")
        versions = self._table.read().filter(is_not_deleted())
        return versions.select(
            *FLIGHT_FIELDS, "change_id", valid_from, "valid_to", "ended_by"
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the flight records that were valid at ``timestamp``."""
        has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
        not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > timestamp)
        return self.read().filter(has_started & not_expired).select(*FLIGHT_FIELDS)
