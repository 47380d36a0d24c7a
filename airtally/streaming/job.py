"""Base class for streaming jobs: output directory, checkpointing and run modes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airtally.filesystem import glob, move
from airtally.operators.ordering import build_range_filters
from airtally.session import temporary_settings

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_PARTITIONS_PER_SCAN_TASK = 4


def estimate_state_partitions(table: DataFrame) -> int:
    """Estimate the number of state partitions for a job whose entire input is this stored table.

    AQE does not coalesce state partitions, and each writes files in every batch, so a table with
    few scan tasks gets fewer than the session's configured shuffle partitions.
    """
    limit = int(table.sparkSession.conf.get(_SHUFFLE_PARTITIONS))
    return min(
        limit, _STATE_PARTITIONS_PER_SCAN_TASK * max(table.rdd.getNumPartitions(), 1)
    )


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``folder``.

    A job can be stopped at any time and restarted from the same directory. Spark then replays the
    unfinished batch with the same batch ID, which the tables use as their version, so no data is
    lost or duplicated. Results never wait for the watermark: after each batch the tables reflect
    all data received, including open windows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries. ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        return [
            (writer.trigger(**trigger) if trigger else writer)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .start()
            for name, writer in self.writers(stream).items()
        ]

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop.

        ``state_partitions`` is fixed by the first run and defaults to the session's number of
        shuffle partitions.
        """
        # A final no-data micro-batch would only evict old state, which the next run does anyway.
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
        if state_partitions:
            settings[_SHUFFLE_PARTITIONS] = str(state_partitions)
        with temporary_settings(self.spark, settings):
            queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def backfill(
        self,
        table: DataFrame,
        order_key: Column,
        num_batches: int = 3,
        state_partitions: int | None = None,
    ) -> DataFrame:
        """Replay a stored table in order of the numeric ``order_key`` and return the result.

        The table is staged in range partitions, which are moved to the job's input directory one
        at a time. The job runs once per partition.
        """
        filters = enumerate(build_range_filters(table, order_key, num_batches))
        batch_label = F.coalesce(
            *(F.when(in_range, f"{index:06}") for index, in_range in filters)
        )
        replay_id = uuid.uuid4().hex
        staging_dir = f"{self.folder}/staged/{replay_id}"
        input_dir = f"{self.folder}/inbox"
        table.withColumn("delivery", batch_label).write.partitionBy("delivery").parquet(
            staging_dir
        )
        reader = self.spark.readStream.schema(table.schema).option(
            "recursiveFileLookup", True
        )
        for index, batch_dir in enumerate(
            sorted(glob(self.spark, f"{staging_dir}/delivery=*"))
        ):
            move(self.spark, batch_dir, f"{input_dir}/{replay_id}-{index}")
            self.catch_up(reader.parquet(input_dir), state_partitions)
        return self.result()

    def _append_to(self, name: str, stream: DataFrame) -> DataStreamWriter:
        """Return a writer for an append-only table, using Spark's exactly-once file sink."""
        return stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )

    def _read_appended(self, name: str, schema: str) -> DataFrame:
        """Read the rows committed by ``_append_to``. The result is empty before the first run."""
        return self.spark.read.schema(schema).parquet(
            *glob(self.spark, f"{self.folder}/{name}")
        )
