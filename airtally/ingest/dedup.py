"""Deduplicate source records to one per flight."""

from pyspark.sql import DataFrame

from airtally.operators.parsing import nulls_as_empty
from airtally.operators.ranking import keep_max_per_group
from airtally.session import limit_rows_per_task
from airtally.sinks.files import write_table

# Natural key: records that match on these columns are duplicates, regardless of id. The
# aggregation sorts by them, which is fastest with the highest-cardinality column first.
FLIGHT_KEY = (
    "tail_number",
    "flight_date",
    "sched_dep",
    "origin",
    "carrier_code",
    "flight_number",
)
# Prefer the latest record (highest id), then the one that shows the most flight progress.
TIEBREAK_COLUMNS = (
    "flight_id",
    "actual_arr",
    "actual_dep",
    "sched_arr",
    "destination",
    "distance",
)


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Return each flight's preferred record intact, with its source record count as ``copies``."""
    return keep_max_per_group(
        nulls_as_empty(flights), FLIGHT_KEY, TIEBREAK_COLUMNS, count_as="copies"
    )


def write_unique_flights(flights: DataFrame, output_path: str) -> DataFrame:
    """Write the result of ``deduplicate_flights`` and return the written table.

    Records are sorted on both sides of the shuffle, so the task count scales with the row count.
    """
    with limit_rows_per_task(flights):
        return write_table(deduplicate_flights(flights), output_path)
