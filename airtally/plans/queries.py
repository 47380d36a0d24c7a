"""Run the standard reports on archived raw files and build exports from the stored tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.functions.formatting import aircraft_list
from airtally.plans import (
    aircraft_report,
    airport_report,
    delay_report,
    editions,
    exports,
    runner,
)
from airtally.session import run_concurrently
from airtally.sinks.files import write_csv, write_table
from airtally.sources.csv_files import read_numbered_lines
from airtally.sources.extracts import DEFAULT_SIZE, list_archived_sizes, unpack_extracts
from airtally.sources.layouts import AIRCRAFT_FIELDS, AIRLINE_FIELDS, FLIGHT_FIELDS
from airtally.sources.line_tables import (
    restore_source_positions,
    unpack_files,
    unpack_lines,
)
from airtally.sources.tables import Tables
from airtally.workspace import (
    intermediate_tables,
    temporary_scratch_folder,
    new_scratch_folder,
)

_LAYOUTS = {
    "flight_lines": FLIGHT_FIELDS,
    "airline_lines": AIRLINE_FIELDS,
    "aircraft_lines": AIRCRAFT_FIELDS,
}


def top_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year's top three airports by departures, reading CSV and writing text."""
    with _unpacked_inputs(Tables(spark, data_dir), "flight_lines") as inputs:
        return airport_report.run(
            spark, *inputs, new_scratch_folder(spark, "airport-report")
        )


def airline_avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year's average delay per US carrier, reading CSV and writing text."""
    return _run_delay_report(spark, data_dir)


def airline_avg_delay_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the year's average delay per US airline name, reading and writing CSV."""
    return _run_delay_report(spark, data_dir, by_name=True)


def popular_aircraft_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each US airline's five most used models, reading CSV and writing text."""
    return _run_aircraft_report(spark, data_dir)


def popular_aircraft_types_late_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aircraft report, counting foreign carriers' flights before filtering to the US."""
    return _run_aircraft_report(spark, data_dir, count_all_countries=True)


def popular_aircraft_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the aircraft report on each airline's five busiest tails, allowing duplicate models."""
    return _run_aircraft_report(spark, data_dir, repeat_models=True)


def run_reports_by_task_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every task on every extract and return the lines of the written reports."""
    tables = Tables(spark, data_dir)
    output_root = new_scratch_folder(spark, "reports")
    sizes = list_archived_sizes(tables) or [DEFAULT_SIZE]

    def run_report(input_root: str, task: int, size: str) -> DataFrame:
        name = f"extract-{sizes.index(size)}"
        path = runner.run_task(
            spark, task, input_root, output_root, size=size, name=name
        )
        return runner.read_report(spark, task, path).select(
            F.lit(size).alias("size_label"), "*"
        )

    with temporary_scratch_folder(spark, "extracts") as extracts_dir:
        unpack_extracts(tables, extracts_dir, sizes)
        jobs = (
            partial(run_report, extracts_dir, *args)
            for args in product(runner.TASKS, sizes)
        )
        return reduce(DataFrame.unionByName, run_concurrently(spark, jobs))


def publish_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw flights and publish all three reports together with a row count audit."""
    tables = Tables(spark, data_dir)
    root = new_scratch_folder(spark, "editions")
    with (
        _unpacked_inputs(tables, "airline_lines", "aircraft_lines") as lookup_paths,
        temporary_scratch_folder(spark, "csv") as flights_csv,
        intermediate_tables(spark) as store,
    ):
        unpack_files(tables.flight_lines, flights_csv, FLIGHT_FIELDS)
        lines = restore_source_positions(
            read_numbered_lines(spark, flights_csv, store=store)
        )
        return editions.read_edition(
            spark, editions.publish(lines, *lookup_paths, root)
        )


def aircraft_types_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each US airline's top five models with the flight count of each one's busiest tail."""
    tables = Tables(spark, data_dir)
    rankings = aircraft_report.popular_aircraft(
        tables.flights, tables.airlines, tables.aircrafts
    )
    return rankings.select(
        "airline_name",
        aircraft_list("aircraft", with_counts=True).alias("aircraft"),
        F.size("aircraft").alias("models"),
    )


def flight_delay_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of every US flight's departure and arrival differences and its delay."""
    tables = Tables(spark, data_dir)
    facts = exports.delay_facts(tables.flights, tables.airlines)
    return write_table(facts, new_scratch_folder(spark, "delay-facts"))


def flights_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized table of flights with their airline and aircraft details."""
    tables = Tables(spark, data_dir)
    enriched = exports.enriched_flights(
        tables.flights, tables.airlines, tables.aircrafts
    )
    return write_table(enriched, new_scratch_folder(spark, "enriched-flights"))


def tail_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export US airlines' flight counts per tail number as sorted, numbered CSV rows."""
    tables = Tables(spark, data_dir)
    tail_counts = exports.tail_list(tables.flights, tables.airlines, tables.aircrafts)
    write_csv(tail_counts, new_scratch_folder(spark, "tail-list"), header=True)
    return tail_counts


def _run_delay_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    output = new_scratch_folder(spark, "delay-report")
    with _unpacked_inputs(
        Tables(spark, data_dir), "flight_lines", "airline_lines"
    ) as inputs:
        return delay_report.run(spark, *inputs, output, **options)


def _run_aircraft_report(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    output = new_scratch_folder(spark, "aircraft-report")
    with _unpacked_inputs(Tables(spark, data_dir), *_LAYOUTS) as inputs:
        return aircraft_report.run(spark, *inputs, output, **options)


@contextmanager
def _unpacked_inputs(tables: Tables, *archives: str) -> Iterator[list[str]]:
    """Unpack the given line tables into temporary CSV directories and yield their paths."""
    with temporary_scratch_folder(tables.spark, "csv") as root:
        unpack_args = [
            (getattr(tables, name), f"{root}/{name}", _LAYOUTS[name])
            for name in archives
        ]
        run_concurrently(
            tables.spark, (partial(unpack_lines, *args) for args in unpack_args)
        )
        yield [path for _, path, _ in unpack_args]
