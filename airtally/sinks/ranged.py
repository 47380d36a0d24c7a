"""A large Parquet table, range-partitioned by id so that updates rewrite only affected ranges.

Each version writes new folders for the ranges it changes, then a manifest with the current
location of every range. Readers see the previous version until that manifest is committed.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob, glob
from airtally.session import limit_rows_per_task
from airtally.sinks.versioned import VersionedTable

ROWS_PER_RANGE = 5_000_000
# Caps the size of the manifest, which is read in full. Past this limit, ranges get larger instead.
MAX_RANGES = 100_000
# Shuffle rows by range first if they would produce more files per range than this. Below the
# threshold, the small files from a few out-of-order ids are cheaper than a full shuffle.
MAX_FILES_PER_RANGE = 256


class RangePartitionedTable:
    """A table whose key ranges are fixed at creation; the first and last are open-ended."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        rows_per_range: int = ROWS_PER_RANGE,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key
        self.rows_per_range = rows_per_range
        self.lists = VersionedTable(
            spark, f"{path}/ranges", "lowest double, folder string"
        )

    def create(
        self,
        df: DataFrame,
        version: int,
        like: DataFrame,
        kept: DataFrame | None = None,
    ) -> None:
        """Write the first version, using key quantiles of the stored table ``like`` as boundaries.

        The version contains ``df`` and ``kept``, as in ``RangeVersion.replace``.
        """
        num_ranges = min(1 + like.count() // self.rows_per_range, MAX_RANGES)
        probabilities = [index / num_ranges for index in range(1, num_ranges)]
        quantiles = (
            like.approxQuantile(self.key, probabilities, 0.1 / num_ranges)
            if probabilities
            else []
        )
        lower_bounds = [float("-inf"), *sorted(set(quantiles))]
        empty_version = RangeVersion(self, -1, lower_bounds, [None] * len(lower_bounds))
        empty_version.replace(range(len(lower_bounds)), df, version, kept)

    def latest(self, before: int | None = None) -> "RangeVersion | None":
        """Return the latest committed version, optionally limited to those below ``before``."""
        if not (versions := self.lists.versions(before)):
            return None
        manifest = self.lists.at(versions[-1]).toArrow().sort_by("lowest")
        return RangeVersion(self, versions[-1], **manifest.to_pydict())

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return (self.latest() or RangeVersion(self, -1, [], [])).read()


@dataclass(frozen=True)
class RangeVersion:
    """The manifest of one table version.

    For each range, ``lowest`` holds its lower bound and ``folder`` holds the folder it was last
    written to, or None if the range is empty.
    """

    table: RangePartitionedTable
    version: int
    lowest: Sequence[float]
    folder: Sequence[str | None]

    def ranges_of(self, df: DataFrame) -> list[int]:
        """Return the sorted ids of the ranges that contain the keys in ``df``."""
        return sorted(
            row.range for row in self._ranged(df).select("range").distinct().collect()
        )

    def read(self, range_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given ranges (all by default) without listing the files of any others."""
        selected_ids = range(len(self.lowest)) if range_ids is None else range_ids
        paths = [
            escape_glob(f"{self.table.path}/{self.folder[range_id]}/range={range_id}")
            for range_id in selected_ids
            if self.folder[range_id]
        ]
        return self.table.spark.read.schema(self.table.schema).parquet(*paths)

    def replace(
        self,
        range_ids: Collection[int],
        df: DataFrame,
        version: int,
        kept: DataFrame | None = None,
    ) -> None:
        """Commit a new version that overwrites only the given ranges, with ``df`` and ``kept``.

        ``df`` is shuffled by range. ``kept`` is for rows read directly from storage: they are
        written without a shuffle, unless that would produce too many small files.
        """
        folder_name = f"rows-{version}-{uuid.uuid4().hex}"
        kept = df.limit(0) if kept is None else kept
        with limit_rows_per_task(kept):
            partitioned = self._arranged(df, kept, len(range_ids))
            partitioned.write.partitionBy("range").parquet(
                f"{self.table.path}/{folder_name}"
            )
        written_paths = glob(
            self.table.spark, f"{escape_glob(self.table.path)}/{folder_name}/range=*"
        )
        folders = dict(enumerate(self.folder)) | dict.fromkeys(range_ids)
        folders |= {int(path.rpartition("=")[2]): folder_name for path in written_paths}
        manifest = {
            "lowest": self.lowest,
            "folder": pa.array(folders.values(), pa.string()),
        }
        manifest_df = self.table.spark.createDataFrame(pa.table(manifest)).coalesce(1)
        self.table.lists.write(manifest_df, version)

    def _arranged(self, df: DataFrame, kept: DataFrame, num_ranges: int) -> DataFrame:
        """Union ``df`` and ``kept`` with a ``range`` column added, partitioned for writing."""
        to_shuffle = self._ranged(df)
        kept = self._ranged(kept)
        if num_ranges > 1:
            num_files = kept.select(F.spark_partition_id(), "range").distinct().count()
            if num_files > MAX_FILES_PER_RANGE * num_ranges:
                to_shuffle = to_shuffle.unionByName(kept, allowMissingColumns=True)
                kept = kept.limit(0)
            to_shuffle = to_shuffle.hint("rebalance", "range")
        return to_shuffle.unionByName(kept, allowMissingColumns=True)

    def _ranged(self, df: DataFrame) -> DataFrame:
        if len(self.lowest) == 1:
            return df.withColumn("range", F.lit(0))
        boundaries = [*self.lowest, float("inf")]
        bucketizer = Bucketizer(
            splits=boundaries, inputCol=self.table.key, outputCol="range"
        )
        return bucketizer.transform(df).withColumn("range", F.col("range").cast("int"))
