"""Apply a CDC feed of upserts and deletes to flights, handling out-of-order and duplicate changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.ranking import keep_max_per_group
from airtally.operators.sifting import split_by_bloom_filter
from airtally.sinks.ranged import ROWS_PER_RANGE, RangePartitionedTable
from airtally.sinks.versioned import VersionedTable
from airtally.sources.layouts import FLIGHT_FIELDS
from airtally.sources.tables import CORRECTION_SCHEMA
from airtally.workspace import materialize

UPSERT, DELETE = "upsert", "delete"

# Changes to a flight are ordered by these columns; the highest takes precedence.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(corrections: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest upsert or delete for each combination of flight id and ``extra_keys``."""
    valid_changes = corrections.filter(F.col("change_type").isin(UPSERT, DELETE))
    order_cols = [name for name in CHANGE_ORDER_COLUMNS if name not in extra_keys]
    return keep_max_per_group(valid_changes, ["flight_id", *extra_keys], order_cols)


def upserted_records(changes: DataFrame) -> DataFrame:
    """Return the flight record and ``change_id`` of each upsert."""
    return changes.filter(F.col("change_type") == UPSERT).select(
        *FLIGHT_FIELDS, "change_id"
    )


def is_not_deleted() -> Column:
    """Match stored rows that are not tombstones."""
    return ~F.col("change_type").eqNullSafe(DELETE)


def split_by_ids(
    existing: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) by flight id. ``changes`` should be materialized."""
    changed_ids = broadcast_if_small(changes.select("flight_id"))
    return existing.join(changed_ids, "flight_id", "left_anti"), existing.join(
        changed_ids, "flight_id", "left_semi"
    )


def apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace all rows of each changed id with its latest change, whether existing or incoming.

    Deletes are retained as tombstones so that an older, late-arriving upsert cannot undo them.
    Uncorrected source rows have a null ``change_type``.
    """
    changes = materialize(changes)
    unmatched, matched = split_by_ids(existing, changes)
    latest_changes = get_latest_changes(
        matched.unionByName(changes, allowMissingColumns=True)
    )
    return unmatched.unionByName(latest_changes, allowMissingColumns=True)


class CorrectedFlights:
    """The source flights merged with all corrections published so far.

    Accepting a batch only logs it. The first publish writes the flights range-partitioned by id,
    and later ones rewrite only the ranges affected by new batches. Readers see the previous
    snapshot until the next one is complete.
    """

    def __init__(
        self, flights: DataFrame, store: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        spark = flights.sparkSession
        self._filed = flights
        self._accepted = VersionedTable(spark, f"{store}/accepted", CORRECTION_SCHEMA)
        self._merged = RangePartitionedTable(
            spark, f"{store}/flights", CORRECTION_SCHEMA, "flight_id", rows_per_range
        )

    def accept(self, corrections: DataFrame) -> None:
        self._accepted.write(corrections, self._accepted.next_version())

    def publish(self) -> None:
        """Merge pending batches into a snapshot whose version is the total number of batches."""
        batch_count = self._accepted.next_version()
        snapshot = self._merged.latest()
        if snapshot and snapshot.version == batch_count:
            return
        pending = self._accepted.read(
            range(snapshot.version if snapshot else 0, batch_count)
        )
        latest_changes = get_latest_changes(pending.drop("version"))
        if snapshot is None:
            unaffected, candidates = split_by_bloom_filter(
                self._filed, pending, "flight_id"
            )
            self._merged.create(
                apply_changes(candidates, latest_changes),
                batch_count,
                self._filed,
                unaffected,
            )
        else:
            affected_ranges = snapshot.ranges_of(pending)
            unaffected, candidates = split_by_bloom_filter(
                snapshot.read(affected_ranges), pending, "flight_id"
            )
            snapshot.replace(
                affected_ranges,
                apply_changes(candidates, latest_changes),
                batch_count,
                unaffected,
            )

    def read(self) -> DataFrame:
        """Read the latest published snapshot. ``change_id`` is null for uncorrected rows."""
        return (
            self._merged.read()
            .filter(is_not_deleted())
            .select(*FLIGHT_FIELDS, "change_id")
        )
