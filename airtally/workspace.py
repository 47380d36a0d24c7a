"""Materialize intermediate results on durable storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from airtally.filesystem import escape_glob, passing_folder

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and is then given a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="airtally-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def temporary_scratch_folder(
    spark: SparkSession, prefix: str
) -> AbstractContextManager[str]:
    """Like ``new_scratch_folder``, but as a context manager that deletes the folder on exit."""
    return passing_folder(spark, get_shared_folder(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` eagerly to truncate their lineage; the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a Parquet table: slower to start, but compact and fast to scan.

    The planner also gets accurate size statistics, whereas a checkpoint inherits an estimate that
    every self-join squares. Iterative algorithms that self-join their state must use this variant.
    """
    return _materialize_to_parquet(rows, new_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize_as_table`` whose tables are deleted on exit.

    Any result needed after the block must be written or materialized before it ends.
    """
    with temporary_scratch_folder(spark, "intermediate") as folder:
        yield lambda rows: _materialize_to_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
