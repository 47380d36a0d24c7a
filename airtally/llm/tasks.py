"""Helpers for running vectorized Arrow functions in Spark tasks."""

import io
import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtally.filesystem import write_bytes
from airtally.llm.arrays import SLICE_BYTES, slice_by_text_bytes
from airtally.llm.worker_state import enter_step
from airtally.workspace import new_scratch_folder

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]
# One array or list per schema field.
Columns = Sequence

# Parquet options for multi-megabyte rows, which the writer would otherwise buffer 100 at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def split_batches(batches: Batches, max_bytes: int = SLICE_BYTES) -> Batches:
    """Split batches to at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through ``func``, which yields columns matching ``schema``."""
    build_batch = _batch_builder(df.sparkSession, schema)
    task_func = prepare_for_executors(df.sparkSession, func)
    return df.mapInArrow(lambda batches: map(build_batch, task_func(batches)), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    build_batch = _batch_builder(df.sparkSession, schema)
    task_func = prepare_for_executors(df.sparkSession, func)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(build_batch(task_func(group))), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by key. Either side may be empty."""
    build_batch = _batch_builder(left.sparkSession, schema)
    task_func = prepare_for_executors(left.sparkSession, func)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(build_batch(task_func(lhs, rhs))), schema
    )


def prepare_for_executors(
    spark: SparkSession, func: Callable[..., T]
) -> Callable[..., T]:
    """Prepare ``func`` to run on executors without inheriting worker state from earlier steps."""
    _ship_package(spark)
    _limit_arrow_batch_size(spark)
    step_id = uuid.uuid4()

    def run_step(*args) -> T:
        enter_step(step_id)
        return func(*args)

    return run_step


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless a limit is already configured.

    Spark's default of 10,000 rows means tens of megabytes of documents, and each task holds several
    off-heap copies of a batch. The setting is read at query execution time, so it is not restored.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    A package imported from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = f"{new_scratch_folder(spark, 'library')}/{uuid.uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def _batch_builder(
    spark: SparkSession, schema: str | StructType
) -> Callable[[Columns], pa.RecordBatch]:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)
    return lambda columns: pa.record_batch(list(columns), schema=arrow_schema)
