"""End-to-end load and refresh jobs, each run from empty storage to its final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.ingest.corrections import CorrectedFlights
from airtally.ingest.dedup import write_unique_flights
from airtally.ingest.delay_summary import DelaySummary
from airtally.ingest.deliveries import DeliveryLoader
from airtally.ingest.flight_files import load_flights
from airtally.ingest.gate_flights import assemble_flights, write_flight_files
from airtally.ingest.history import FlightHistory
from airtally.ingest.register import refresh_registry
from airtally.operators.ordering import split_by_range
from airtally.sources.layouts import AIRCRAFT_FIELDS, FLIGHT_FIELDS
from airtally.sources.line_tables import (
    parse_archived_name,
    split_by_file,
    unpack_files,
    unpack_to_scratch,
)
from airtally.sources.tables import Tables
from airtally.workspace import materialize, new_scratch_folder

_BATCHES = 2


def load_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw flight files into a table partitioned by year, quarantining short lines."""
    output_dir = new_scratch_folder(spark, "flight-load")
    lines = Tables(spark, data_dir).flight_lines
    return load_flights(lines, f"{output_dir}/flights", f"{output_dir}/quarantine")


def resume_flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two deliveries of raw files, resuming after a simulated failure; return per-file counts."""
    scratch_dir = new_scratch_folder(spark, "deliveries")
    loader = DeliveryLoader(spark, f"{scratch_dir}/delivered", f"{scratch_dir}/store")
    *earlier_deliveries, last_delivery = split_by_file(
        Tables(spark, data_dir).flight_lines, _BATCHES
    )
    for delivery in earlier_deliveries:
        unpack_files(delivery, loader.delivery_folder, FLIGHT_FIELDS)
        loader.run()
    unpack_files(last_delivery, loader.delivery_folder, FLIGHT_FIELDS)
    loader.write_batch()  # Simulate a run that fails before writing its ledger entry.
    loader.run()
    return loader.summary().withColumn("file_name", parse_archived_name("file_name"))


def merge_flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the corrections in batches and publish the corrected flights table."""
    tables = Tables(spark, data_dir)
    corrected = CorrectedFlights(
        tables.flights, new_scratch_folder(spark, "corrected-flights")
    )
    for batch in _correction_batches(tables):
        corrected.accept(batch)
    corrected.publish()
    return corrected.read()


def refresh_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly delay summary and refresh it with each batch of corrections."""
    tables = Tables(spark, data_dir)
    summary = DelaySummary(tables.flights, new_scratch_folder(spark, "delay-summary"))
    summary.build()
    for batch in _correction_batches(tables):
        summary.refresh(batch)
    return summary.read()


def flight_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each flight record with its validity period (SCD Type 2)."""
    tables = Tables(spark, data_dir)
    history = FlightHistory(tables.flights, new_scratch_folder(spark, "flight-history"))
    for batch in _correction_batches(tables):
        history.accept(batch)
    return history.read()


def flights_from_gate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble flight records from gate events and write them as flight CSV files."""
    records = materialize(assemble_flights(Tables(spark, data_dir).gate_events))
    write_flight_files(records, new_scratch_folder(spark, "gate-flights"))
    return records


def refresh_aircraft_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV export into the stored aircraft registry, tagging each row's change type."""
    tables = Tables(spark, data_dir)
    export_csv = unpack_to_scratch(tables.aircraft_lines, AIRCRAFT_FIELDS)
    return refresh_registry(
        spark, tables.aircrafts, export_csv, new_scratch_folder(spark, "register")
    )


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the flights table and write one record per flight."""
    flights = Tables(spark, data_dir).flights
    return write_unique_flights(flights, new_scratch_folder(spark, "unique-flights"))


def _correction_batches(tables: Tables) -> list[DataFrame]:
    return split_by_range(tables.flight_corrections, F.col("change_id"), _BATCHES)
