"""Data quality checks on the stored tables and the archived raw files."""

from pyspark.sql import DataFrame, SparkSession

from airtally.quality import coverage, feeds, keys
from airtally.quality.mask_audit import audit_report_inputs
from airtally.quality.profile import profile_text_columns
from airtally.quality.repair import repair_records
from airtally.quality.spellings import group_spellings
from airtally.quality.validation import validate
from airtally.sinks.files import write_table
from airtally.sources.layouts import FLIGHT_TEXT_FIELDS
from airtally.sources.tables import Tables
from airtally.workspace import new_scratch_folder


def csv_mask_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of every raw file that each report reads or silently drops."""
    tables = Tables(spark, data_dir)
    return audit_report_inputs(
        tables.flight_lines, tables.airline_lines, tables.aircraft_lines
    )


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each flight text column: missing and distinct counts, maximum length and mode."""
    return profile_text_columns(Tables(spark, data_dir).flights, FLIGHT_TEXT_FIELDS)


def validate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined flight records separately, and return the failure reasons."""
    quarantined = validate(
        Tables(spark, data_dir).flights, new_scratch_folder(spark, "validated")
    )
    return quarantined.select("flight_id", "reasons")


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier codes and tail numbers that occur only in the flights or only in a dimension."""
    return keys.unmatched_keys(_compute_key_usage(Tables(spark, data_dir)))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate carrier and tail dimension keys, and the extra rows they add to the reports."""
    return keys.find_duplicate_keys(_compute_key_usage(Tables(spark, data_dir)))


def delay_report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per carrier, the flights the delay report includes and those it excludes, by reason."""
    tables = Tables(spark, data_dir)
    return coverage.delay_report_coverage(tables.flights, tables.airlines)


def shared_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft flown by multiple US airlines, with each airline's share of the flights."""
    tables = Tables(spark, data_dir)
    return keys.shared_tails(tables.flights, tables.airlines)


def manufacturer_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the register's manufacturer spellings and propose a canonical name per cluster."""
    return group_spellings(Tables(spark, data_dir).aircrafts)


def repair_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flights with normalized codes, dates, times and distances."""
    repaired = repair_records(Tables(spark, data_dir).flights)
    return write_table(repaired, new_scratch_folder(spark, "repaired-flights"))


def gate_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's on-time, late, duplicate and incorrectly timestamped gate messages."""
    return feeds.gate_feed_health(Tables(spark, data_dir).gate_events)


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's mean delay for the year before and after corrections."""
    tables = Tables(spark, data_dir)
    return feeds.correction_impact(tables.flights, tables.flight_corrections)


def _compute_key_usage(tables: Tables) -> DataFrame:
    return keys.compute_key_usage(tables.flights, tables.airlines, tables.aircrafts)
