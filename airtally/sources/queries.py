"""CSV scan queries over the archived raw files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.sources.csv_files import parse_lines, scan_csv
from airtally.sources.extracts import DEFAULT_SIZE, list_archived_sizes, unpack_extracts
from airtally.sources.layouts import (
    DELAY_MASK,
    DEPARTURE_MASK,
    FLIGHT_FIELDS,
    ID_AND_TAIL_MASK,
    WHOLE_FLIGHT_MASK,
)
from airtally.sources.line_tables import drop_header_lines, unpack_to_scratch
from airtally.sources.tables import Tables
from airtally.workspace import new_scratch_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all twelve fields of the raw flight files as strings."""
    csv_dir = unpack_to_scratch(Tables(spark, data_dir).flight_lines, FLIGHT_FIELDS)
    return scan_csv(spark, csv_dir, WHOLE_FLIGHT_MASK)


def csv_scan_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the six fields of the raw flight files selected by the delay report's mask."""
    csv_dir = unpack_to_scratch(Tables(spark, data_dir).flight_lines, FLIGHT_FIELDS)
    return scan_csv(spark, csv_dir, DELAY_MASK)


def csv_drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flight lines long enough for the airport report, keeping file name and line number."""
    lines = drop_header_lines(Tables(spark, data_dir).flight_lines)
    return parse_lines(lines, DEPARTURE_MASK, keep=["file_name", "line_no"])


def flights_scan_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read flight ID, carrier and tail number from each extract, tagged with its size label."""
    tables = Tables(spark, data_dir)
    sizes = list_archived_sizes(tables) or [DEFAULT_SIZE]
    inputs = unpack_extracts(tables, new_scratch_folder(spark, "extracts"), sizes)
    scans = (
        inputs.scan_flights(spark, ID_AND_TAIL_MASK, size).withColumn(
            "size_label", F.lit(size)
        )
        for size in sizes
    )
    return reduce(DataFrame.unionByName, scans)
