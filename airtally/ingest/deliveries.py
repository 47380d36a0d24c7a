"""Append newly delivered flight files to a table exactly once."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import absolute_path, escape_glob
from airtally.functions.text import percent_decoded
from airtally.ingest.flight_files import (
    LOADED_SCHEMA,
    find_short_lines,
    parse_flight_lines,
)
from airtally.session import run_concurrently
from airtally.sinks.versioned import VersionedTable
from airtally.sources.csv_files import read_numbered_lines
from airtally.sources.tables import LINE_SCHEMA
from airtally.workspace import intermediate_tables, materialize


@dataclass(frozen=True)
class Batch:
    """A batch of files whose lines have been written but not yet committed."""

    version: int
    files: DataFrame


class DeliveryLoader:
    """Loads the CSV files under a delivery folder in batches and tracks them in a ledger.

    A batch writes its valid and rejected lines, then commits by writing its ledger entry. Only
    committed batches are visible. If a run stops before committing, the next run reloads the files
    and overwrites the uncommitted version. Files are identified by their path relative to the
    folder and must not change once delivered. Run one loader per store at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        delivery_folder: str,
        store: str,
        files_per_batch: int = 10_000,
    ):
        self.spark = spark
        self.delivery_folder = delivery_folder
        self.files_per_batch = files_per_batch
        self._flights = VersionedTable(spark, f"{store}/flights", LOADED_SCHEMA)
        self._rejects = VersionedTable(spark, f"{store}/rejects", LINE_SCHEMA)
        self._ledger = VersionedTable(spark, f"{store}/ledger", "file_name string")

    def run(self) -> None:
        """Load every file that is not in the ledger."""
        while batch := self.write_batch():
            self.record(batch)

    def write_batch(self) -> Batch | None:
        """Write the next batch of new files without committing; return None if there are none."""
        new_files = materialize(
            self._new_files().orderBy("path").limit(self.files_per_batch)
        )
        paths = [escape_glob(row.path) for row in new_files.collect()]
        if not paths:
            return None
        version = self._ledger.next_version()
        with intermediate_tables(self.spark) as store:
            lines = read_numbered_lines(self.spark, paths, self._within_folder, store)
            run_concurrently(
                self.spark,
                [
                    lambda: self._flights.write(parse_flight_lines(lines), version),
                    lambda: self._rejects.write(find_short_lines(lines), version),
                ],
            )
        return Batch(version, new_files.select("file_name"))

    def record(self, batch: Batch) -> None:
        """Commit a written batch to the ledger, making its lines visible to readers."""
        self._ledger.write(batch.files, batch.version)

    def files(self) -> DataFrame:
        return self._ledger.log()

    def flights(self) -> DataFrame:
        return self._flights.log(before=self._ledger.next_version())

    def rejects(self) -> DataFrame:
        return self._rejects.log(before=self._ledger.next_version())

    def summary(self) -> DataFrame:
        """Count loaded lines, rejected lines and distinct flight ids in the stored tables.

        Returns one row per top-level entry in the delivery folder: a file or a folder of parts.
        """
        top_level_name = F.substring_index("file_name", "/", 1).alias("file_name")
        loaded_counts = (
            self.flights()
            .groupBy(top_level_name)
            .agg(
                F.count("*").alias("loaded_lines"),
                F.count_distinct("flight_id").alias("distinct_ids"),
            )
        )
        rejected_counts = (
            self.rejects()
            .groupBy(top_level_name)
            .agg(F.count("*").alias("rejected_lines"))
        )
        entries = self.files().select(top_level_name).distinct()
        return (
            entries.join(loaded_counts, "file_name", "left")
            .join(rejected_counts, "file_name", "left")
            .select("file_name", "loaded_lines", "rejected_lines", "distinct_ids")
            .fillna(0)
        )

    def _new_files(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(escape_glob(self.delivery_folder))
        relative_path = self._within_folder(F.col("_metadata.file_path")).alias(
            "file_name"
        )
        return listing.select("path", relative_path).join(
            self.files(), "file_name", "left_anti"
        )

    def _within_folder(self, url: Column) -> Column:
        folder_pattern = re.escape(
            absolute_path(self.spark, self.delivery_folder).rstrip("/")
        )
        return F.regexp_extract(
            percent_decoded(url), rf"(?s)^[^/]*(?://[^/]*)?{folder_pattern}/(.*)", 1
        )
