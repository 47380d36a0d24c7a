"""File writers that fully overwrite any previous output at the target path."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob, glob, has_data, move, staging_folder
from airtally.operators.ranking import SortOrder

# Completed output is identified by its _SUCCESS marker, which a cluster may have disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

# Use standard CSV quoting, quote only when needed, and preserve whitespace.
_CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(rows: DataFrame, path: str, line: Column, order: SortOrder) -> None:
    """Write a report sorted by ``order`` to a single UTF-8 file at ``path``, without a header.

    A single task writes the file, so use this for summaries such as one line per airline; upstream
    stages still run in parallel. The previous report stays readable until the new one is complete.
    """
    _save_as_one_file(
        rows.sparkSession,
        _sort_into_single_partition(rows, order).select(line).write,
        path,
        "text",
    )


def write_csv_report(rows: DataFrame, path: str, order: SortOrder) -> None:
    """Like ``write_report``, but write all columns as CSV."""
    writer = _sort_into_single_partition(rows, order).write.options(**_CSV_DIALECT)
    _save_as_one_file(rows.sparkSession, writer, path, "csv")


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_report`` as ``line_no`` (1-based) and ``line`` columns."""
    text = spark.read.text(escape_glob(path), wholetext=True)
    lines = text.select(F.posexplode(F.split("value", "\n")).alias("index", "line"))
    return lines.filter(F.col("line") != "").select(
        (F.col("index") + 1).alias("line_no"), "line"
    )


def write_text(rows: DataFrame, folder: str, line: Column) -> None:
    """Write one text line per row, keeping the existing partitioning."""
    _safe_overwrite_writer(rows.select(line), folder).text(folder)


def write_csv(rows: DataFrame, folder: str, header: bool = False) -> None:
    """Write CSV of any size. Reading the part files in name order preserves any sort order."""
    _safe_overwrite_writer(rows, folder).csv(folder, header=header, **_CSV_DIALECT)


def write_table(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    _safe_overwrite_writer(rows, folder).partitionBy(*partition_by).parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))
    return stored.select(*rows.columns)


def _safe_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if the folder has data that is not Spark output."""
    spark = rows.sparkSession
    pattern = escape_glob(folder)
    if has_data(spark, folder) and not glob(
        spark, f"{pattern}/{{_SUCCESS,_temporary}}"
    ):
        raise FileExistsError(f"{folder} holds something other than earlier output")
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS
    )


def _sort_into_single_partition(rows: DataFrame, order: SortOrder) -> DataFrame:
    return rows.repartition(1).sortWithinPartitions(*order)


def _save_as_one_file(
    spark: SparkSession, writer: DataFrameWriter, path: str, file_format: str
) -> None:
    with staging_folder(spark, beside=path) as staging_path:
        writer.save(staging_path, file_format, maxRecordsPerFile=0)
        (part_file,) = glob(spark, f"{escape_glob(staging_path)}/part-*")
        move(spark, part_file, path)
