"""Line tables: raw CSV files archived as rows of (file_name, line_no, line_text).

Jobs that read CSV files can run on an archive after it is unpacked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from airtally.functions.text import percent_decoded
from airtally.operators.ordering import split_by_range, index_in_partition
from airtally.workspace import new_scratch_folder

LINES_PER_PART = 250_000

# Spark's placeholder for an empty value in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file. A header repeated mid-file is treated as data."""
    return lines.filter(F.col("line_no") != 1)


def split_by_file(lines: DataFrame, max_splits: int) -> list[DataFrame]:
    """Split an archive into at most ``max_splits`` DataFrames without splitting any file."""
    return split_by_range(lines, F.hash("file_name"), max_splits)


def unpack_lines(lines: DataFrame, folder: str, layout: Sequence[str]) -> None:
    """Append the data lines to ``folder`` as CSV files with a header, one file per task.

    There is no shuffle, so partitioning and line order depend on how the input is stored.
    """
    line = F.col("line_text")
    header = F.lit(",".join(layout))
    line_array = F.when(index_in_partition() == 0, F.array(header, line)).otherwise(
        F.array(line)
    )
    text = (
        drop_header_lines(lines)
        .select(line_array.alias("headed"))
        .select(F.explode("headed"))
    )
    _whole_file_append_writer(text).text(folder)


def unpack_to_scratch(lines: DataFrame, layout: Sequence[str]) -> str:
    """Unpack the lines into a new scratch directory and return its path."""
    folder = new_scratch_folder(lines.sparkSession, "csv")
    unpack_lines(lines, folder, layout)
    return folder


def unpack_files(
    lines: DataFrame,
    folder: str,
    layout: Sequence[str],
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append each archived file to ``folder``, preserving its name and line order.

    Each file becomes a partition directory of parts, each with a header, so that a large file can
    be written in parallel. ``parse_archived_name`` recovers the file name from the directory name.
    """
    part = F.floor(F.col("line_no") / lines_per_part).alias("part")
    lines_with_part = lines.select("file_name", part, "line_no", "line_text")
    headers = (
        lines_with_part.select("file_name", "part")
        .distinct()
        .withColumn("line_text", F.lit(",".join(layout)))
    )
    text = (
        drop_header_lines(lines_with_part)
        .unionByName(headers, allowMissingColumns=True)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", F.asc_nulls_first("line_no"))
        .drop("line_no")
    )
    _whole_file_append_writer(text).partitionBy("file_name", "part").text(folder)


def parse_archived_name(folder_column: str) -> Column:
    """Parse the original file name from a partition directory name written by ``unpack_files``."""
    escaped = F.regexp_replace(
        folder_column, rf"^file_name=({_EMPTY_PARTITION}\z)?", ""
    )
    return percent_decoded(escaped)


def restore_source_positions(
    lines: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Restore the source file names and line numbers of data lines written by ``unpack_files``."""
    path_segments = F.split("file_name", "/")
    part = F.substring_index(F.element_at(path_segments, -2), "=", -1).cast("bigint")
    # Only the first part includes the source header, and it has no line 0, so it needs no offset.
    line_offset = F.when(part > 0, part * lines_per_part - 2).otherwise(0)
    return drop_header_lines(
        lines.withColumn("folder", F.element_at(path_segments, -3))
    ).select(
        parse_archived_name("folder").alias("file_name"),
        (line_offset + F.col("line_no")).alias("line_no"),
        "line_text",
    )


def _whole_file_append_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append-mode writer with ``maxRecordsPerFile`` disabled.

    A cluster-wide limit would otherwise roll over to new files that have no header.
    """
    return df.write.mode("append").option("maxRecordsPerFile", 0)
