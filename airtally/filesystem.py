"""Path and file utilities for Hadoop-compatible file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern``, or an empty list if its folder does not exist."""
    file_system, path = _resolve(spark, pattern)
    return [match.getPath().toString() for match in file_system.globStatus(path) or []]


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file or a non-empty folder."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path) and len(file_system.listStatus(path)) > 0


def get_capped_size(spark: SparkSession, pattern: str, max_bytes: int) -> int:
    """Return the total size in bytes of matching files and folders, capped at ``max_bytes``."""
    file_system, path = _resolve(spark, pattern)
    size = 0
    for match in file_system.globStatus(path) or []:
        size += file_system.getContentSummary(match.getPath()).getLength()
        if size >= max_bytes:
            return max_bytes
    return size


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of ``location``, without scheme or host."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, overwriting an existing file but never a non-empty folder."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, target_path = _resolve(spark, target)
    file_system.mkdirs(target_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(hadoop.Path(source), target_path, options)


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique temporary folder path under ``parent`` and delete the folder on exit."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, folder)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def staging_folder(spark: SparkSession, beside: str) -> AbstractContextManager[str]:
    """Return a hidden ``passing_folder`` next to ``beside``, so both share a file system."""
    file_system, path = _resolve(spark, beside)
    return passing_folder(
        spark, file_system.makeQualified(path).getParent().toString(), ".staging"
    )


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
