"""Validate flight records and quarantine the invalid ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import any_invalid_clock
from airtally.functions.dates import parse_strict_date
from airtally.functions.text import all_present, any_missing
from airtally.operators.broadcasts import broadcast_if_small
from airtally.session import limit_rows_per_task
from airtally.sinks.files import write_table
from airtally.sources.layouts import CLOCKS
from airtally.workspace import materialize

CLEAN, QUARANTINED = "clean", "quarantined"


def build_validation_checks() -> dict[str, Column]:
    """Return row-level failure conditions by name. Cancellation or diversion is not a failure."""
    return {
        "bad_date": parse_strict_date("flight_date").isNull(),
        "bad_clock": any_invalid_clock(*CLOCKS),
        "no_schedule": any_missing("sched_dep", "sched_arr"),
        "no_carrier": any_missing("carrier_code"),
        "no_airport": any_missing("origin", "destination"),
        "arrival_only": any_missing("actual_dep") & all_present("actual_arr"),
    }


def with_failure_reasons(flights: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed checks, empty for a valid record."""
    duplicate_ids = materialize(
        flights.groupBy("flight_id")
        .agg((F.count("*") > 1).alias("repeated_id"))
        .filter("repeated_id")
    )
    checks = {**build_validation_checks(), "repeated_id": F.col("repeated_id")}
    reasons = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in checks.items())
    )
    flagged = flights.join(broadcast_if_small(duplicate_ids), "flight_id", "left")
    return flagged.select(*flights.columns, reasons.alias("reasons"))


def validate(flights: DataFrame, output: str) -> DataFrame:
    """Write the tables ``status=clean`` and ``status=quarantined`` below ``output`` in one pass.

    Together they hold every record, whole. Returns the quarantined ones with their reasons.
    A task counts the ids of its records and sorts them by status, so more records get more tasks.
    """
    status = F.when(F.col("reasons") == "", CLEAN).otherwise(QUARANTINED)
    with limit_rows_per_task(flights):
        validated = with_failure_reasons(flights).withColumn("status", status)
        stored = write_table(validated, output, partition_by=["status"])
    return stored.filter(F.col("status") == QUARANTINED).drop("status")
