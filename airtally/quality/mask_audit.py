"""Count the raw lines that each report's column mask reads and drops."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.sources import layouts
from airtally.sources.csv_files import with_fields
from airtally.sources.layouts import ColumnMask

FLIGHT_MASKS = (
    layouts.DEPARTURE_MASK,
    layouts.DELAY_MASK,
    layouts.TAIL_MASK,
    layouts.ID_AND_TAIL_MASK,
)


def audit_masks(lines: DataFrame, masks: Sequence[ColumnMask]) -> DataFrame:
    """Count kept, dropped and overlong lines, and empty selected fields, per file and mask.

    Every line is split once and counted for all masks in the same pass.
    """
    split_lines = with_fields(lines, max(len(mask.layout) for mask in masks))
    per_file = split_lines.groupBy("file_name").agg(
        F.array(*map(_count_mask_lines, masks)).alias("masks")
    )
    return per_file.select("file_name", F.inline("masks"))


def audit_report_inputs(
    flight_lines: DataFrame, airline_lines: DataFrame, aircraft_lines: DataFrame
) -> DataFrame:
    """Run ``audit_masks`` on all three sources with every mask that the reports use."""
    audits = {
        "flights": audit_masks(flight_lines, FLIGHT_MASKS),
        "airlines": audit_masks(airline_lines, [layouts.AIRLINE_MASK]),
        "aircrafts": audit_masks(aircraft_lines, [layouts.AIRCRAFT_MASK]),
    }
    labelled = (
        audit.select(F.lit(name).alias("source"), "*") for name, audit in audits.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def _count_mask_lines(mask: ColumnMask) -> Column:
    # Keep headers in the input so that a header-only file still appears, with zero counts.
    is_data = F.col("line_no") != 1
    num_fields = F.size("fields")
    is_valid = is_data & (num_fields >= mask.required_fields)
    empty_flags = (
        (F.get("fields", position) == "").cast("int")
        for position in mask.positions.values()
    )
    return F.struct(
        F.lit(mask.bits).alias("mask"),
        F.count_if(is_valid).alias("kept_lines"),
        F.count_if(is_data & ~is_valid).alias("dropped_lines"),
        F.count_if(is_valid & (num_fields > len(mask.layout))).alias("long_lines"),
        F.sum(F.when(is_valid, reduce(add, empty_flags)).otherwise(0)).alias(
            "empty_fields"
        ),
    )
