"""The Spark configuration the jobs expect, and helpers for sharing a session between jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import lru_cache
from math import ceil
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

T = TypeVar("T")

ROWS_PER_TASK_KEY = "spark.airtally.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down planning in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "airtally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Cluster size and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block, in one thread at a time."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def limit_rows_per_task(df: DataFrame, copies: int = 1) -> AbstractContextManager[None]:
    """Size scan and shuffle partitions by the row count of ``df`` within a ``with`` block.

    Spark sizes partitions by core count and compressed bytes, so a task that sorts or groups a
    highly compressed table can hold gigabytes. This counts the rows and gives each task roughly
    the number configured by ``ROWS_PER_TASK_KEY``, or one Parquet row group if that is larger. If
    the job holds multiple ``copies`` of each row after a shuffle, the shuffle partition count is
    scaled by that factor.
    """
    spark = df.sparkSession
    estimated_tasks = df.count() / int(
        spark.conf.get(ROWS_PER_TASK_KEY, str(DEFAULT_ROWS_PER_TASK))
    )
    scan_partitions = ceil(estimated_tasks)
    shuffle_partitions = ceil(estimated_tasks * copies)
    cores = spark.sparkContext.defaultParallelism
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if shuffle_partitions <= min(cores, configured_partitions):
        return nullcontext()
    settings = {
        "spark.sql.files.minPartitionNum": str(max(scan_partitions, cores)),
        # Keep the open cost low so that small files do not take tasks away from large ones.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": str(
            max(shuffle_partitions, configured_partitions)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return temporary_settings(spark, settings)


def scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    scan: Callable[[DataFrameReader], DataFrame],
) -> DataFrame:
    """Build a file scan whose partitioning settings differ from the rest of its query.

    A scan always uses the settings of the session that defined it. It is therefore defined in a
    cloned session, then bound to the original session through a union with an empty DataFrame.
    """
    df = scan(
        _clone_session(spark, frozenset({**spark.conf.getAll, **settings}.items())).read
    )
    null_columns = ", ".join(f"NULL AS `{name}`" for name in df.columns)
    return spark.sql(f"SELECT {null_columns} LIMIT 0").union(df)


@lru_cache(maxsize=4)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for key, value in settings - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
