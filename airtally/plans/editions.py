"""Clean the raw flights and publish the three reports together with a row count audit.

Each run creates an edition, a versioned directory that supersedes the previous one:

- ``flights``: the repaired, deduplicated records, with their source file and line number;
- ``quarantine``: the lines with too few fields or an invalid date even after repair;
- ``task-1.txt`` to ``task-3.txt``: the reports, with flight counts in the aircraft report;
- ``task-0.txt``: audit counts of kept, duplicate and quarantined lines.

Output is written to a hidden staging directory and renamed when complete, so callers of
``find_latest_edition`` never see reports from different runs mixed together, and a failed run
leaves the published output unchanged.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob, glob, move, passing_folder
from airtally.functions.dates import parse_strict_date
from airtally.functions.formatting import tab_line
from airtally.ingest.dedup import FLIGHT_KEY
from airtally.ingest.flight_files import REQUIRED_FIELDS
from airtally.operators.filters import DEFAULT_YEAR
from airtally.operators.ranking import keep_max_per_group
from airtally.plans import aircraft_report, airport_report, delay_report, runner
from airtally.quality.repair import repair_records
from airtally.session import limit_rows_per_task, run_concurrently
from airtally.sinks.files import write_report, write_table
from airtally.sources.csv_files import (
    masked_fields,
    read_numbered_lines,
    scan_csv,
    with_fields,
)
from airtally.sources.layouts import (
    AIRCRAFT_MASK,
    AIRLINE_MASK,
    FLIGHT_FIELDS,
    WHOLE_FLIGHT_MASK,
)
from airtally.sources.line_tables import drop_header_lines
from airtally.workspace import intermediate_tables

AUDIT_TASK = 0

_LINEAGE_COLUMNS = ("file_name", "line_no")


def run(
    spark: SparkSession,
    flights_csv: str,
    airlines_csv: str,
    aircrafts_csv: str,
    root: str,
    year: str = DEFAULT_YEAR,
) -> str:
    """Publish a new edition under ``root`` from raw files and return its directory."""
    with intermediate_tables(spark) as store:
        lines = read_numbered_lines(spark, flights_csv, store=store)
        return publish(lines, airlines_csv, aircrafts_csv, root, year)


def publish(
    lines: DataFrame,
    airlines_csv: str,
    aircrafts_csv: str,
    root: str,
    year: str = DEFAULT_YEAR,
) -> str:
    """Publish a new edition from numbered flight file lines and return its directory."""
    spark = lines.sparkSession
    with passing_folder(spark, root, ".staging") as staging:
        flights = _validate_and_quarantine(lines, staging)
        airlines = scan_csv(spark, airlines_csv, AIRLINE_MASK)
        aircrafts = scan_csv(spark, aircrafts_csv, AIRCRAFT_MASK)
        airports = airport_report.top_airports(
            airport_report.count_yearly_departures(flights, year)
        )
        delays = delay_report.delay_by_carrier(flights, airlines, year)
        rankings = aircraft_report.popular_aircraft(flights, airlines, aircrafts)
        models = aircraft_report.format_ranked_lists(rankings, with_counts=True)
        run_concurrently(
            spark,
            [
                lambda: airport_report.publish(
                    airports, report_path(staging, runner.AIRPORT_TASK)
                ),
                lambda: delay_report.publish(
                    delays, report_path(staging, runner.DELAY_TASK)
                ),
                lambda: aircraft_report.publish(
                    models, report_path(staging, runner.AIRCRAFT_TASK)
                ),
            ],
        )
        latest_dir = find_latest_edition(spark, root)
        edition_dir = (
            f"{root}/edition-{int(latest_dir[-6:]) + 1 if latest_dir else 1:06}"
        )
        move(spark, staging, edition_dir)
    return edition_dir


def find_latest_edition(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest complete edition, or ``None`` if there is none."""
    return max(glob(spark, f"{escape_glob(root)}/edition-{'[0-9]' * 6}"), default=None)


def report_path(edition_dir: str, task: int) -> str:
    return f"{edition_dir}/task-{task}.txt"


def read_edition(spark: SparkSession, edition_dir: str) -> DataFrame:
    """Read the audit and the three reports with ``runner.read_report`` and union the results."""
    tasks = (AUDIT_TASK, *runner.TASKS)
    reports = (
        runner.read_report(spark, task, report_path(edition_dir, task))
        for task in tasks
    )
    return reduce(DataFrame.unionByName, reports)


def _validate_and_quarantine(lines: DataFrame, edition_dir: str) -> DataFrame:
    """Write the valid flights, quarantined lines and audit counts, and return the flights.

    Deduplication keeps the last source line for each flight.
    """
    spark = lines.sparkSession
    parsed = with_fields(drop_header_lines(lines), len(FLIGHT_FIELDS))
    records = repair_records(
        parsed.select(*_LINEAGE_COLUMNS, "line_text", *masked_fields(WHOLE_FLIGHT_MASK))
    )
    has_required_fields = F.col(FLIGHT_FIELDS[REQUIRED_FIELDS - 1]).isNotNull()
    is_valid = has_required_fields & parse_strict_date("flight_date").isNotNull()
    valid_records = records.filter(is_valid).drop("line_text")
    deduped = keep_max_per_group(
        valid_records, FLIGHT_KEY, _LINEAGE_COLUMNS, count_as="copies"
    )
    rejected = records.filter(~is_valid).select(*_LINEAGE_COLUMNS, "line_text")
    with limit_rows_per_task(lines):
        flights, quarantine = run_concurrently(
            spark,
            [
                lambda: write_table(deduped, f"{edition_dir}/flights"),
                lambda: write_table(rejected, f"{edition_dir}/quarantine"),
            ],
        )

    num_unique, num_valid = flights.agg(F.count("*"), F.sum("copies")).first()
    counts = {
        "kept": num_unique,
        "duplicate": (num_valid or 0) - num_unique,
        "quarantined": quarantine.count(),
    }
    rows = [(index, *item) for index, item in enumerate(counts.items())]
    audit = spark.createDataFrame(rows, "place int, fate string, lines bigint")
    write_report(
        audit,
        report_path(edition_dir, AUDIT_TASK),
        tab_line("fate", "lines"),
        ["place"],
    )
    return flights
