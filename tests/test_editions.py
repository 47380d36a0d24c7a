from pathlib import Path
from unittest.mock import patch

import pytest

from airtally.cli import main
from airtally.plans import delay_report, editions
from airtally.sources.extracts import ExtractFolder
from airtally.sources.layouts import FLIGHT_FIELDS
from tests.builders import to_csv_line, flight, rows, read_output_lines
from tests.failures import SimulatedFailure

# The first two records are the same flight. The second is unnormalized and has a 30-minute delay.
RECORDS = [
    flight(1),
    flight(
        2,
        clocks="8:0:0 10:00 08:30 10:00",
        carrier_code="aa ",
        flight_date="01/01/1994",
    ),
    flight(3, route="DFW-ORD"),
    flight(4, flight_date="1995-01-01", tail_number="N2"),
    flight(5, flight_date="1994-02-30"),
]
LINES = [*(to_csv_line(record, FLIGHT_FIELDS) for record in RECORDS), "6,AA"]


@pytest.fixture
def folders(spark, tmp_path):
    """Write input files with blank first lines and return the input and output CLI options."""
    inputs = ExtractFolder(str(tmp_path))
    Path(inputs.flights()).write_text("\n".join(["", *LINES]))
    Path(inputs.airlines).write_text("\nAA,Alpha,United States")
    Path(inputs.aircrafts).write_text("\nN1,,ACME,,M1\nN2,,BOLT,,M2")
    return ["--input", str(tmp_path), "--output-root", str(tmp_path / "out")]


def reports(spark, output_root):
    edition_dir = editions.find_latest_edition(spark, str(output_root)).removeprefix(
        "file:"
    )
    return [
        read_output_lines(editions.report_path(edition_dir, task)) for task in range(4)
    ]


def test_edition_reconciles_all_input_lines_and_is_replaced_atomically(
    spark, folders, tmp_path
):
    output_root = tmp_path / "out"
    line_counts = ["kept\t3", "duplicate\t1", "quarantined\t2"]
    models = "[ACME M1 (2), BOLT M2 (1)]"
    initial_reports = [
        line_counts,
        ["DFW\t1", "ORD\t1"],
        ["Alpha\t15.0"],
        [f"Alpha\t{models}"],
    ]
    main(["publish", *folders])
    assert reports(spark, output_root) == initial_reports
    valid_df = spark.read.parquet(f"{output_root}/edition-000001/flights")
    assert rows(valid_df, "flight_id", "line_no") == [("2", 3), ("3", 4), ("4", 5)]
    quarantine_df = spark.read.parquet(f"{output_root}/edition-000001/quarantine")
    assert rows(quarantine_df, "line_no", "line_text") == [(6, LINES[4]), (7, "6,AA")]

    with patch.object(
        delay_report, "publish", side_effect=SimulatedFailure
    ), pytest.raises(SimulatedFailure):
        main(["publish", *folders, "--year", "1995"])
    assert reports(spark, output_root) == initial_reports
    assert [path.name for path in output_root.iterdir()] == ["edition-000001"]

    main(["publish", *folders, "--year", "1995"])
    assert reports(spark, output_root) == [
        line_counts,
        ["ORD\t1"],
        ["Alpha\t0.0"],
        [f"Alpha\t{models}"],
    ]


def test_aircraft_report_on_raw_files_includes_counts_when_requested(folders, tmp_path):
    main(["report", "3", *folders, "--with-counts"])
    report_path = tmp_path / "out/output-t3/result.txt"
    assert read_output_lines(report_path) == ["Alpha\t[ACME M1 (3), BOLT M2 (1)]"]
