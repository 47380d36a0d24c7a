"""Incrementally updated Parquet tables that stay readable if a run fails partway through.

Each batch is written to its own folder and is committed once Spark adds the ``_SUCCESS`` marker.
Writing the same version again overwrites it, so replaying a batch is idempotent.
Cleanup of superseded folders is left to the storage retention policy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob, glob
from airtally.operators.ranking import keep_max_per_group
from airtally.sinks.files import SUCCESS_MARKER_OPTIONS


class VersionedTable:
    """A table with one folder per version, read as an append log or as successive snapshots."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def versions(self, before: int | None = None) -> list[int]:
        """List committed versions in ascending order, optionally only those below ``before``."""
        markers = glob(self.spark, f"{escape_glob(self.path)}/version=*/_SUCCESS")
        committed = (
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )
        return sorted(
            version for version in committed if before is None or version < before
        )

    def next_version(self) -> int:
        return max(self.versions(), default=-1) + 1

    def write(self, df: DataFrame, version: int) -> None:
        writer = df.write.mode("overwrite").options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(f"{self.path}/version={version}")

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including a ``version`` column."""
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        if versions:
            reader = reader.option("basePath", self.path)
        return reader.parquet(
            *(f"{escape_glob(self.path)}/version={v}" for v in versions)
        )

    def at(self, version: int) -> DataFrame:
        """Read one version without listing the others. A negative version returns no rows."""
        return self.read([version] if version >= 0 else []).drop("version")

    def log(self, before: int | None = None) -> DataFrame:
        """Read the union of all committed versions, optionally only those below ``before``."""
        return self.read(self.versions(before)).drop("version")

    def snapshot(self) -> DataFrame:
        """Read only the latest version."""
        return self.at(self.next_version() - 1)


class UpsertTable:
    """A merge-on-read table with one row per key, where each write stores only the changed rows.

    Reads keep the row with the greatest ``newest_by`` values per key; the latest write wins ties.
    Every ``compact_every`` versions, the changes are compacted into a snapshot, which keeps
    read cost proportional to the size of the table rather than its history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_every: int = 50,
    ):
        self.key = key
        self.newest_by = newest_by
        self.compact_every = compact_every
        self._changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, removed boolean"
        )
        self._compacted = VersionedTable(
            spark, f"{path}/compacted", self._changes.schema
        )

    def next_version(self) -> int:
        return self._changes.next_version()

    def upsert(
        self, df: DataFrame, version: int, remove_where: Column | None = None
    ) -> None:
        """Upsert ``df`` by key. Rows matching ``remove_where`` are written as delete tombstones."""
        # Compact only earlier versions, since this one may still be overwritten by a retry.
        if version > 0 and version % self.compact_every == 0:
            self._compacted.write(self._current(before=version), version - 1)
        is_deleted = F.lit(False) if remove_where is None else remove_where
        self._changes.write(df.withColumn("removed", is_deleted), version)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to version ``before``."""
        return self._current(before).drop("removed")

    def _current(self, before: int | None) -> DataFrame:
        snapshot_versions = self._compacted.versions(before)[-1:]
        last_compacted = max(snapshot_versions, default=-1)
        history = self._changes.read(
            [v for v in self._changes.versions(before) if v > last_compacted]
        )
        if snapshot_versions:
            history = history.unionByName(self._compacted.read(snapshot_versions))
        latest_records = keep_max_per_group(
            history, self.key, [*self.newest_by, "version", "removed"]
        )
        return latest_records.filter(~F.col("removed")).drop("version")
