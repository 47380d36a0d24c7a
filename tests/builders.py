"""Builders for small test rows and tables. All carriers, airports and flights are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from airtally.sources.layouts import (
    AIRCRAFT_FIELDS,
    AIRLINE_FIELDS,
    CLOCKS,
    FLIGHT_TEXT_FIELDS,
)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def _string_fields(*names):
    return dict.fromkeys(names, pa.string())


_FLIGHT_SCHEMA = {"flight_id": pa.int64(), **_string_fields(*FLIGHT_TEXT_FIELDS)}
_LINE_SCHEMA = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
SCHEMAS = {
    "flights": _FLIGHT_SCHEMA,
    "airlines": _string_fields(*AIRLINE_FIELDS),
    "aircrafts": _string_fields(*AIRCRAFT_FIELDS),
    "flight_lines": {**_LINE_SCHEMA, **_string_fields("size_label")},
    "airline_lines": _LINE_SCHEMA,
    "aircraft_lines": _LINE_SCHEMA,
    "flight_corrections": {
        "change_id": pa.int64(),
        "change_type": pa.string(),
        "changed_at": _TIMESTAMP_TYPE,
        **_FLIGHT_SCHEMA,
    },
    "gate_events": {
        **dict.fromkeys(("event_id", "flight_id"), pa.int64()),
        **_string_fields("event_type", "carrier_code", "tail_number", "airport"),
        **dict.fromkeys(("scheduled_at", "event_time", "received_at"), _TIMESTAMP_TYPE),
    },
}


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write all tables to the folder as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def write_rows(path: Path, table_name: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def flight(
    flight_id=1, route="ORD-DFW", clocks="08:00 10:00 08:00 10:00", **fields
) -> dict:
    """Build a valid flight record. ``clocks`` lists scheduled and actual times in file order."""
    origin, destination = route.split("-")
    times = (time if time.count(":") == 2 else f"{time}:00" for time in clocks.split())
    return {
        "flight_id": flight_id,
        "carrier_code": "AA",
        "flight_number": "1",
        "flight_date": "1994-01-01",
        "origin": origin,
        "destination": destination,
        "tail_number": "N1",
        **dict(zip(CLOCKS, times)),
        "distance": "800",
        **fields,
    }


def airline(code, name, country="United States") -> dict:
    return {"carrier_code": code, "airline_name": name, "country": country}


def aircraft(tail_number, manufacturer="MAKER", model="M1", build_year="1990") -> dict:
    return {
        "tail_number": tail_number,
        "manufacturer": manufacturer,
        "model": model,
        "build_year": build_year,
    }


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 1996-01-01 00:00 UTC."""
    return datetime(1996, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def upsert(change_id, hours, record) -> dict:
    return {
        "change_id": change_id,
        "change_type": "upsert",
        "changed_at": at(hours),
        **record,
    }


def delete(change_id, hours, flight_id) -> dict:
    return {
        **upsert(change_id, hours, {"flight_id": flight_id}),
        "change_type": "delete",
    }


def message(event_id, event_type, hours, late_by=0.0, **fields) -> dict:
    """Build a gate event for an on-time flight, received ``late_by`` hours after its event time."""
    return {
        "event_id": event_id,
        "flight_id": 1,
        "event_type": event_type,
        "carrier_code": "AA",
        "tail_number": "N1",
        "airport": "ORD",
        "scheduled_at": at(hours),
        "event_time": at(hours),
        "received_at": at(hours + late_by),
        **fields,
    }


def to_csv_line(record: dict, layout) -> str:
    return ",".join(
        "" if record.get(name) is None else str(record[name]) for name in layout
    )


def make_line_rows(file_name: str, lines: list[str], **columns) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line, **columns}
        for line_no, line in enumerate(lines, start=1)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame, or the given columns, as sorted tuples with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = (tuple(row.values()) for row in table.to_pylist())
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def read_output_lines(path) -> list[str]:
    """Read the lines of an output file, or of an output folder's part files in name order."""
    path = Path(path)
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return [
        line
        for part_file in part_files
        for line in part_file.read_text("utf-8").splitlines()
    ]
