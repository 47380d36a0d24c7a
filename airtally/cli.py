"""Command-line interface for running reports, ingesting files and running catalog queries."""

import argparse
import inspect
from collections.abc import Sequence

from airtally.catalog import all_queries
from airtally.ingest.deliveries import DeliveryLoader
from airtally.ingest.flight_files import load_flights
from airtally.operators.filters import DEFAULT_YEAR
from airtally.plans import editions, runner
from airtally.session import build_session
from airtally.sinks.files import write_csv, write_table
from airtally.sources.csv_files import read_numbered_lines
from airtally.sources.extracts import DEFAULT_SIZE, ExtractFolder
from airtally.workspace import intermediate_tables

# Maps each report option to the tasks that support it.
_REPORT_OPTIONS = {
    "country": (runner.DELAY_TASK, runner.AIRCRAFT_TASK),
    "strict": (runner.DELAY_TASK,),
    "by_name": (runner.DELAY_TASK,),
    "repeat_models": (runner.AIRCRAFT_TASK,),
    "count_all_countries": (runner.AIRCRAFT_TASK,),
    "with_counts": (runner.AIRCRAFT_TASK,),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"airtally: {error}") from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="airtally", description="Flight on-time jobs on Spark."
    )
    commands = parser.add_subparsers(required=True)

    report = commands.add_parser(
        "report", help="write one of the three reports from CSV files"
    )
    report.set_defaults(run=_report)
    report.add_argument(
        "task", type=int, choices=runner.TASKS, help="airports, delays or aircraft"
    )
    report.add_argument("--input", required=True, help="folder of the CSV files")
    report.add_argument(
        "--output-root", required=True, help="folder for output-t<task>/"
    )
    report.add_argument(
        "--year", default=DEFAULT_YEAR, help="tasks 1 and 2; default %(default)s"
    )
    report.add_argument(
        "--size", default=DEFAULT_SIZE, help="flight extract; default %(default)s"
    )
    report.add_argument(
        "--name", default=runner.DEFAULT_NAME, help="output; default %(default)s"
    )
    report.add_argument(
        "--country", help="tasks 2 and 3: report this country's airlines"
    )
    for flag, help_text in {
        "--strict": "task 2: fail on an unreadable clock",
        "--by-name": "task 2: pool carriers that share a name, and write CSV",
        "--repeat-models": "task 3: list the busiest aircraft whatever their models",
        "--count-all-countries": "task 3: count foreign carriers' flights on shared aircraft",
        "--with-counts": "task 3: put each listed aircraft's flights after it",
    }.items():
        report.add_argument(flag, action="store_true", help=help_text)

    publish = commands.add_parser(
        "publish", help="clean the flights and write all three reports"
    )
    publish.set_defaults(run=_publish)
    publish.add_argument("--input", required=True, help="folder of the CSV files")
    publish.add_argument(
        "--output-root", required=True, help="folder for edition-<number>/"
    )
    publish.add_argument("--year", default=DEFAULT_YEAR, help="default %(default)s")
    publish.add_argument(
        "--size", default=DEFAULT_SIZE, help="flight extract; default %(default)s"
    )

    load = commands.add_parser("load", help="load raw flight CSV files into Parquet")
    load.set_defaults(run=_load)
    load.add_argument("--input", required=True, help="folder of the flight CSV files")
    load.add_argument("--store", required=True, help="folder for the tables")
    load.add_argument(
        "--new-only", action="store_true", help="append the files not yet loaded"
    )

    query = commands.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query.set_defaults(run=_query)
    query.add_argument("name", help="see the list command")
    query.add_argument("--tables", required=True, help="folder of the Parquet tables")
    query.add_argument(
        "--output", help="write the result here instead of showing its first rows"
    )
    query.add_argument("--format", choices=("parquet", "csv"), default="parquet")

    commands.add_parser("list", help="list the queries").set_defaults(run=_list)
    return parser


def _report(arguments: argparse.Namespace) -> None:
    options = {
        name: value for name in _REPORT_OPTIONS if (value := getattr(arguments, name))
    }
    for name in options:
        if arguments.task not in _REPORT_OPTIONS[name]:
            raise ValueError(
                f"--{name.replace('_', '-')} does not apply to task {arguments.task}"
            )
    path = runner.run_task(
        build_session(),
        arguments.task,
        arguments.input,
        arguments.output_root,
        arguments.year,
        arguments.size,
        arguments.name,
        **options,
    )
    print(path)


def _publish(arguments: argparse.Namespace) -> None:
    inputs = ExtractFolder(arguments.input)
    files = inputs.flights(arguments.size), inputs.airlines, inputs.aircrafts
    print(editions.run(build_session(), *files, arguments.output_root, arguments.year))


def _load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    store_dir = arguments.store
    if arguments.new_only:
        DeliveryLoader(spark, arguments.input, store_dir).run()
    else:
        with intermediate_tables(spark) as write_intermediate:
            lines = read_numbered_lines(
                spark, arguments.input, store=write_intermediate
            )
            load_flights(
                lines, f"{store_dir}/flights_by_year", f"{store_dir}/quarantine"
            )


def _query(arguments: argparse.Namespace) -> None:
    query = all_queries().get(arguments.name)
    if query is None:
        raise ValueError(f"there is no query {arguments.name!r}; see the list command")
    result = query(build_session(), arguments.tables)
    if not arguments.output:
        result.show(truncate=False)
    elif arguments.format == "csv":
        write_csv(result, arguments.output, header=True)
    else:
        write_table(result, arguments.output)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:36}{inspect.getdoc(query)}")
