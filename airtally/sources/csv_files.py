"""Lenient readers for raw CSV files.

The files use a minimal dialect: one header line, comma-delimited fields, no quoting and no
trimming. A line is dropped only if it ends before the last field that the job reads.
None of Spark's CSV parser modes supports this, because the parser cannot distinguish an empty
field from a missing one and treats the first non-blank line as the header. Instead, the files are
read as text, exactly the first line of each is skipped, and a column expression splits the fields.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.filesystem import get_capped_size
from airtally.functions.text import percent_decoded
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.ordering import index_in_partition
from airtally.operators.parsing import with_columns_once
from airtally.session import scan_with_settings
from airtally.sources.layouts import ColumnMask
from airtally.workspace import Materializer, materialize, materialize_as_table

_SMALLEST_SPLIT = 4 << 20
_LARGEST_SPLIT = 128 << 20


def scan_csv(
    spark: SparkSession,
    path: str,
    mask: ColumnMask,
    containing: str = "",
    split_bytes: int | None = None,
) -> DataFrame:
    """Read the fields selected by ``mask`` as strings from a CSV file, folder or glob.

    Lines without the substring ``containing`` are filtered out first to avoid parsing them. Each
    task reads ``split_bytes`` of one file; the default of 4 to 128 MiB is sized to use every core.
    """
    # Setting the open cost to the maximum partition size limits each task to one split. A header
    # is then the first row of a task whose split starts at file offset 0.
    split_bytes = str(split_bytes or _compute_split_bytes(spark, path))
    one_split_per_task = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    is_header = (F.col("_metadata.file_block_start") == 0) & (index_in_partition() == 0)
    lines = scan_with_settings(
        spark,
        one_split_per_task,
        lambda reader: reader.text(path, lineSep="\n").select(
            "value", is_header.alias("header")
        ),
    )
    matching_lines = lines.filter(
        ~F.col("header") & F.col("value").contains(containing)
    )
    return parse_lines(matching_lines.select(_line_text()), mask)


def stream_csv(
    spark: SparkSession,
    folder: str,
    mask: ColumnMask,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like ``scan_csv``, but stream the files as they arrive in ``folder``."""

    # Streaming rows cannot be numbered, so detect headers by where the source file changes.
    def skip_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_split_id = None
        for batch in batches:
            split_ids = batch["split"].to_numpy()
            is_split_start = np.append(
                split_ids[0] != last_split_id, split_ids[1:] != split_ids[:-1]
            )
            last_split_id = split_ids[-1]
            yield batch.select(["value"]).filter(
                ~is_split_start | (batch["start"].to_numpy() > 0)
            )

    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    split_start = F.col("_metadata.file_block_start")
    lines = reader.text(folder, lineSep="\n").select(
        "value",
        split_start.alias("start"),
        F.xxhash64("_metadata.file_path", split_start).alias("split"),
    )
    return parse_lines(
        lines.mapInArrow(skip_headers, "value string").select(_line_text()), mask
    )


def with_fields(lines: DataFrame, max_fields: int) -> DataFrame:
    """Split ``line_text`` into ``fields``: up to ``max_fields``, plus one for any remainder."""
    return with_columns_once(lines, fields=F.split("line_text", ",", max_fields + 1))


def masked_fields(mask: ColumnMask) -> list[Column]:
    """Return the selected ``fields`` as named columns, null for positions past the end of the line."""
    return [
        F.get("fields", position).alias(name)
        for name, position in mask.positions.items()
    ]


def parse_lines(
    lines: DataFrame, mask: ColumnMask, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into the mask's columns, silently dropping lines with too few fields."""
    split_lines = with_fields(lines, mask.required_fields)
    return split_lines.filter(F.size("fields") >= mask.required_fields).select(
        *keep, *masked_fields(mask)
    )


def read_numbered_lines(
    spark: SparkSession,
    paths: str | list[str],
    name_from_url: Callable[[Column], Column] = percent_decoded,
    store: Materializer = materialize_as_table,
) -> DataFrame:
    """Read text files into ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    Headers and blank lines are kept. Large files are still read in parallel: each task numbers its
    own split, and offsets are derived from the per-split line counts. The lines are materialized
    between the two steps, because a second scan may use different split boundaries.
    """
    url = F.col("_metadata.file_path")
    split_start = F.col("_metadata.file_block_start")
    lines = store(
        spark.read.text(paths, lineSep="\n", recursiveFileLookup=True).select(
            url.alias("url"),
            split_start.alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            _line_text(),
        )
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("url").orderBy("split_start")
    )
    splits = materialize(
        lines.groupBy("url", "split_start")
        .agg(F.count("*").alias("lines"), F.max("row_id").alias("last_id"))
        .withColumn("offset", cumulative_lines - F.col("last_id"))
        .withColumn("file_name", name_from_url(F.col("url")))
    )
    return lines.join(broadcast_if_small(splits), ["url", "split_start"]).select(
        "file_name", (F.col("row_id") + F.col("offset")).alias("line_no"), "line_text"
    )


def _compute_split_bytes(spark: SparkSession, path: str) -> int:
    """Return the input bytes per core, rounded up to a power of two so scans can share settings."""
    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = max(
        get_capped_size(spark, path, cores * _LARGEST_SPLIT) // cores, _SMALLEST_SPLIT
    )
    return 1 << (bytes_per_core - 1).bit_length()


def _line_text() -> Column:
    """Strip the trailing carriage return that a CRLF line ending leaves in ``value``."""
    line = F.col("value")
    stripped = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return stripped.alias("line_text")
