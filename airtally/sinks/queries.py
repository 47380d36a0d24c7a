"""Report sink queries. Each one writes a result and reads the output back."""

from pyspark.sql import DataFrame, SparkSession

from airtally.functions.formatting import tab_line
from airtally.operators.parsing import nulls_as_empty
from airtally.plans import aircraft_report, airport_report, delay_report
from airtally.sinks.files import read_report_lines, write_csv, write_report, write_text
from airtally.sources.tables import Tables
from airtally.workspace import new_scratch_folder


def sink_tab_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each airport's departure count for the year as tab-separated text."""
    output = new_scratch_folder(spark, "departures")
    departures = airport_report.count_yearly_departures(Tables(spark, data_dir).flights)
    write_text(departures, output, tab_line("origin", "departures"))
    return spark.read.text(output).toDF("line")


def sink_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each US airline's name and its list of most used models as text."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "aircraft-lists")
    top_models = aircraft_report.popular_aircraft(
        tables.flights, tables.airlines, tables.aircrafts
    )
    write_text(
        aircraft_report.format_ranked_lists(top_models),
        output,
        tab_line("airline_name", "aircraft"),
    )
    return spark.read.text(output).toDF("line")


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year's mean delay per US airline name as CSV."""
    tables = Tables(spark, data_dir)
    output = new_scratch_folder(spark, "delays")
    delays = delay_report.delay_by_name(tables.flights, tables.airlines)
    write_csv(delays, output)
    return nulls_as_empty(
        spark.read.csv(output, schema=delays.schema, escape='"', multiLine=True)
    )


def sink_single_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year's full airport ranking to a single sorted file."""
    output = new_scratch_folder(spark, "airport-ranking")
    departures = airport_report.count_yearly_departures(Tables(spark, data_dir).flights)
    line = tab_line("origin", "departures")
    write_report(departures, output, line, airport_report.busiest_first())
    return read_report_lines(spark, output)
