"""Merge a new aircraft registry export into the stored registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.text import all_present
from airtally.operators.joins import deduplicate_aircrafts
from airtally.sinks.files import write_table
from airtally.sources.csv_files import scan_csv
from airtally.sources.layouts import AIRCRAFT_MASK


def merge_registry(existing: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per tail number in either input, tagged added, changed, unchanged or retired.

    A retired aircraft keeps its last known type, because historical flights still reference it.
    """
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
        .otherwise("changed")
    )
    current = F.coalesce(new, old)
    joined = _select_aircraft_types(existing, "old").join(
        _select_aircraft_types(export, "new"), "tail_number", "full"
    )
    return joined.select(
        "tail_number",
        change_kind.alias("change_kind"),
        current["manufacturer"].alias("manufacturer"),
        current["model"].alias("model"),
        old["manufacturer"].alias("old_manufacturer"),
        old["model"].alias("old_model"),
    )


def refresh_registry(
    spark: SparkSession, existing: DataFrame, export_csv: str, output_path: str
) -> DataFrame:
    """Merge a CSV export into the registry, then write and return the result."""
    return write_table(
        merge_registry(existing, scan_csv(spark, export_csv, AIRCRAFT_MASK)),
        output_path,
    )


def _select_aircraft_types(registry: DataFrame, alias: str) -> DataFrame:
    deduplicated = deduplicate_aircrafts(registry.filter(all_present("tail_number")))
    return deduplicated.select(
        "tail_number", F.struct("manufacturer", "model").alias(alias)
    )
