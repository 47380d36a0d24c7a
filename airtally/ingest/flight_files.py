"""Load raw flight lines into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import to_millis
from airtally.functions.dates import parse_strict_date
from airtally.operators.parsing import with_parsed_times
from airtally.session import limit_rows_per_task, run_concurrently
from airtally.sinks.files import write_table
from airtally.sources.csv_files import masked_fields, with_fields
from airtally.sources.layouts import CLOCKS, FLIGHT_FIELDS, WHOLE_FLIGHT_MASK
from airtally.sources.line_tables import drop_header_lines

# The last field, distance, is optional because none of the standard reports use it.
REQUIRED_FIELDS = len(FLIGHT_FIELDS) - 1

LOADED_SCHEMA = ", ".join(
    [
        "file_name string, line_no bigint",
        *(
            f"{name}_ms bigint" if name in CLOCKS else f"{name} string"
            for name in FLIGHT_FIELDS
        ),
        "flight_year int",
    ]
)


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines with at least ``REQUIRED_FIELDS`` fields into ``LOADED_SCHEMA``.

    String fields keep their raw values. Unparseable times and years become null.
    """
    split_lines = with_fields(drop_header_lines(lines), len(FLIGHT_FIELDS))
    flights = split_lines.filter(F.size("fields") >= REQUIRED_FIELDS).select(
        "file_name", "line_no", *masked_fields(WHOLE_FLIGHT_MASK)
    )
    return with_parsed_times(flights).select(
        "file_name",
        "line_no",
        *(
            (
                to_millis(F.col(f"{name}_s")).alias(f"{name}_ms")
                if name in CLOCKS
                else name
            )
            for name in FLIGHT_FIELDS
        ),
        F.year(parse_strict_date("flight_date")).alias("flight_year"),
    )


def find_short_lines(lines: DataFrame) -> DataFrame:
    """Return data lines that ``parse_flight_lines`` drops for too few fields, including blanks."""
    comma_count = F.octet_length("line_text") - F.octet_length(
        F.replace("line_text", F.lit(","))
    )
    short_lines = drop_header_lines(lines).filter(comma_count + 1 < REQUIRED_FIELDS)
    return short_lines.select("file_name", "line_no", "line_text")


def load_flights(lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Overwrite the year-partitioned flights table and the quarantine table from raw lines.

    Use ``read_numbered_lines`` to read ``lines`` from files. Returns the written flights table.
    """
    with limit_rows_per_task(lines):
        loaded_flights, _ = run_concurrently(
            lines.sparkSession,
            [
                lambda: write_table(
                    parse_flight_lines(lines), table_path, partition_by=["flight_year"]
                ),
                lambda: write_table(find_short_lines(lines), quarantine_path),
            ],
        )
    return loaded_flights
