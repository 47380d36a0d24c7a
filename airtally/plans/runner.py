"""Entry point for running any of the three reports by task number and extract size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import glob
from airtally.operators.filters import DEFAULT_YEAR
from airtally.plans import aircraft_report, airport_report, delay_report
from airtally.sinks.files import read_report_lines
from airtally.sources.extracts import DEFAULT_SIZE, ExtractFolder

AIRPORT_TASK, DELAY_TASK, AIRCRAFT_TASK = TASKS = (1, 2, 3)
DEFAULT_NAME = "result"


def report_path(
    output_root: str, task: int, name: str = DEFAULT_NAME, ext: str = "txt"
) -> str:
    """Build a task's output path. It is overwritten, so ``name`` must not escape the directory."""
    if task not in TASKS:
        raise ValueError(f"the task must be one of {TASKS}, not {task!r}")
    if not output_root:
        raise ValueError("an output root is required")
    if not name or "/" in name:
        raise ValueError(f"the output name must be a plain file name, not {name!r}")
    return f"{output_root}/output-t{task}/{name}.{ext}"


def run_task(
    spark: SparkSession,
    task: int,
    input_root: str,
    output_root: str,
    year: str = DEFAULT_YEAR,
    size: str = DEFAULT_SIZE,
    name: str = DEFAULT_NAME,
    **options,
) -> str:
    """Run one report on one extract and return the output path.

    Task 3 covers all years. ``options`` are forwarded to the report's ``run`` function.
    """
    output = report_path(
        output_root, task, name, "csv" if options.get("by_name") else "txt"
    )
    inputs = ExtractFolder(input_root)
    flights_csv = inputs.flights(size)
    if not glob(spark, flights_csv):
        raise FileNotFoundError(f"there is no flight extract {flights_csv}")
    if task == AIRPORT_TASK:
        airport_report.run(spark, flights_csv, output, year, **options)
    elif task == DELAY_TASK:
        delay_report.run(spark, flights_csv, inputs.airlines, output, year, **options)
    else:
        aircraft_report.run(
            spark, flights_csv, inputs.airlines, inputs.aircrafts, output, **options
        )
    return output


def read_report(spark: SparkSession, task: int, path: str) -> DataFrame:
    """Parse each line of a report file into ``subject`` and either ``amount`` or ``aircraft``."""
    is_aircraft_task = task == AIRCRAFT_TASK
    pattern = r"(?s)^(.*?)\t(\[.*)" if is_aircraft_task else r"(?s)^(.*)\t(.*)"
    value = F.regexp_extract("line", pattern, 2)
    return read_report_lines(spark, path).select(
        F.lit(task).alias("task"),
        "line_no",
        F.regexp_extract("line", pattern, 1).alias("subject"),
        (F.lit(None) if is_aircraft_task else value).cast("double").alias("amount"),
        (value if is_aircraft_task else F.lit(None)).cast("string").alias("aircraft"),
    )
