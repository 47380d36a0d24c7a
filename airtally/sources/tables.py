"""Parquet source tables, read with explicit schemas to avoid schema inference."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from airtally.sources.layouts import AIRCRAFT_FIELDS, AIRLINE_FIELDS, FLIGHT_TEXT_FIELDS


def build_string_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


FLIGHT_SCHEMA = f"flight_id bigint, {build_string_schema(FLIGHT_TEXT_FIELDS)}"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
CORRECTION_SCHEMA = (
    f"change_id bigint, change_type string, changed_at timestamp, {FLIGHT_SCHEMA}"
)
GATE_EVENT_SCHEMA = (
    "event_id bigint, flight_id bigint, event_type string, carrier_code string, "
    "tail_number string, airport string, "
    "scheduled_at timestamp, event_time timestamp, received_at timestamp"
)


@dataclass(frozen=True)
class Tables:
    """Reads tables stored in ``folder`` as ``<name>.parquet``, each a file or a directory."""

    spark: SparkSession
    folder: str

    @property
    def flights(self) -> DataFrame:
        return self._read("flights", FLIGHT_SCHEMA)

    @property
    def airlines(self) -> DataFrame:
        return self._read("airlines", build_string_schema(AIRLINE_FIELDS))

    @property
    def aircrafts(self) -> DataFrame:
        return self._read("aircrafts", build_string_schema(AIRCRAFT_FIELDS))

    @property
    def flight_lines(self) -> DataFrame:
        return self._read("flight_lines", f"{LINE_SCHEMA}, size_label string")

    @property
    def airline_lines(self) -> DataFrame:
        return self._read("airline_lines", LINE_SCHEMA)

    @property
    def aircraft_lines(self) -> DataFrame:
        return self._read("aircraft_lines", LINE_SCHEMA)

    @property
    def flight_corrections(self) -> DataFrame:
        return self._read("flight_corrections", CORRECTION_SCHEMA)

    @property
    def gate_events(self) -> DataFrame:
        return self._read("gate_events", GATE_EVENT_SCHEMA)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
