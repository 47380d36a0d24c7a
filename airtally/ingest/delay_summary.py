"""A persisted monthly delay summary per carrier, updated incrementally from corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import month_label, month_number, parse_strict_date
from airtally.functions.text import or_empty
from airtally.ingest.corrections import split_by_ids, is_not_deleted, get_latest_changes
from airtally.operators.aggregates import (
    avg_delay_minutes,
    aggregate_delays,
    sum_columns,
)
from airtally.operators.parsing import with_columns_once, with_delay
from airtally.operators.sifting import split_by_bloom_filter
from airtally.sinks.ranged import ROWS_PER_RANGE, RangePartitionedTable
from airtally.sinks.versioned import UpsertTable
from airtally.workspace import materialize

_KEY = ["carrier_code", "flight_month"]
_TOTALS = ("flights", "timed_flights", "delay_s")
_SCHEMA = "carrier_code string, flight_month string, flights bigint, timed_flights bigint, delay_s bigint"
_CONTRIBUTION_SCHEMA = (
    "flight_id bigint, carrier_code string, month int, delay_s bigint, "
    "change_id bigint, change_type string, changed_at timestamp"
)


class DelaySummary:
    """Stores counts and sums, so a correction subtracts the old values and adds the new ones.

    A narrow side table, range-partitioned by id, tracks each record's contribution and the change
    that produced it. A refresh reads and rewrites only the ranges affected by its batch. It reads
    both tables as of the last committed version and writes the summary last. An interrupted
    refresh is therefore safe to retry, and applying corrections is idempotent.
    """

    def __init__(
        self, flights: DataFrame, store: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        spark = flights.sparkSession
        self._filed = flights
        self._summary = UpsertTable(spark, f"{store}/summary", _SCHEMA, _KEY)
        self._shares = RangePartitionedTable(
            spark, f"{store}/shares", _CONTRIBUTION_SCHEMA, "flight_id", rows_per_range
        )

    def build(self) -> None:
        """Build the initial summary from the source flights, unless one already exists."""
        if self._summary.next_version() == 0:
            self._shares.create(
                _compute_contributions(self._filed), version=0, like=self._filed
            )
            self._summary.upsert(_monthly_totals(self._shares.read()), version=0)

    def refresh(self, corrections: DataFrame) -> None:
        """Upsert the groups changed by a batch of corrections and delete any left empty."""
        self.build()
        version = self._summary.next_version()
        contributions = self._shares.latest(before=version)
        latest_changes = get_latest_changes(corrections)
        changes = materialize(
            _compute_contributions(
                latest_changes, "change_id", "change_type", "changed_at"
            )
        )
        affected_ranges = contributions.ranges_of(changes)
        unaffected, candidates = split_by_bloom_filter(
            contributions.read(affected_ranges), changes, "flight_id"
        )
        unmatched, matched = split_by_ids(candidates, changes)
        old_rows = materialize(matched)
        new_rows = get_latest_changes(old_rows.unionByName(changes))
        contributions.replace(
            affected_ranges, unmatched.unionByName(new_rows), version, unaffected
        )
        changed_groups = self._changed_groups(
            _monthly_totals(old_rows), _monthly_totals(new_rows), version
        )
        self._summary.upsert(
            changed_groups, version, remove_where=F.col("flights") == 0
        )

    def read(self) -> DataFrame:
        return self._summary.read().select(
            *_KEY, "flights", "timed_flights", avg_delay_minutes()
        )

    def _changed_groups(
        self, old_totals: DataFrame, new_totals: DataFrame, version: int
    ) -> DataFrame:
        deltas = (
            new_totals.unionByName(
                old_totals.withColumns({name: -F.col(name) for name in _TOTALS})
            )
            .groupBy(*_KEY)
            .agg(*sum_columns(*_TOTALS))
            .withColumn("changed", F.greatest(*map(F.abs, _TOTALS)) > 0)
        )
        return (
            deltas.unionByName(
                self._summary.read(before=version), allowMissingColumns=True
            )
            .groupBy(*_KEY)
            .agg(*sum_columns(*_TOTALS), F.bool_or("changed").alias("changed"))
            .filter("changed")
            .drop("changed")
        )


def _compute_contributions(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each record's carrier, ``month`` and delay. The month is null for invalid dates."""
    parsed = with_delay(
        with_columns_once(records, flight_day=parse_strict_date("flight_date"))
    )
    month = month_number().alias("month")
    return parsed.select(
        "flight_id", or_empty("carrier_code"), month, "delay_s", *extra_cols
    )


def _monthly_totals(contributions: DataFrame) -> DataFrame:
    valid_rows = contributions.filter(is_not_deleted() & F.col("month").isNotNull())
    totals = aggregate_delays(valid_rows, "carrier_code", "month")
    return totals.withColumn("flight_month", month_label(F.col("month"))).drop("month")
