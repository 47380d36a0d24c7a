import gzip

import pytest

from airtally.plans import airport_report
from airtally.session import temporary_settings
from airtally.sources.csv_files import read_numbered_lines, scan_csv
from airtally.sources.layouts import FLIGHT_FIELDS, ColumnMask
from airtally.sources.line_tables import restore_source_positions, unpack_files
from tests.builders import to_csv_line, flight, make_line_rows, rows, read_output_lines

COLUMNS = ("a", "b", "c", "d")
FIRST_AND_THIRD_MASK = ColumnMask(COLUMNS, "1010")
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "1",
}


def test_column_mask_exposes_positions_and_required_field_count():
    assert FIRST_AND_THIRD_MASK.positions == {"a": 0, "c": 2}
    assert FIRST_AND_THIRD_MASK.required_fields == 3


@pytest.mark.parametrize("bits", ["101", "0000", "10x0"])
def test_column_mask_rejects_invalid_bits(bits):
    with pytest.raises(ValueError):
        ColumnMask(COLUMNS, bits)


def test_scan_csv_drops_only_lines_missing_required_fields(spark, tmp_path):
    header = "a,b,c,d"
    lines = [
        header,
        "1,2,3,4",
        "5,6,7",
        "8,9",
        "",
        ",,",
        " x ,, y ,,extra",
        '"p,q",r',
        header,
    ]
    (tmp_path / "file.csv").write_text("\n".join(lines))
    assert rows(scan_csv(spark, str(tmp_path), FIRST_AND_THIRD_MASK)) == sorted(
        [("1", "3"), ("5", "7"), ("", ""), (" x ", " y "), ('"p', "r"), ("a", "c")]
    )


def test_scan_csv_skips_headers_regardless_of_line_endings_or_compression(
    spark, tmp_path
):
    (tmp_path / "windows.csv").write_bytes(b"a,b,c\r\n1,2,3\r\n4,5,\r\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("a,b,c\né,7,8\n".encode()))
    (tmp_path / "headed.csv").write_text("a,b,c\n")
    scanned_df = scan_csv(spark, str(tmp_path), FIRST_AND_THIRD_MASK)
    assert rows(scanned_df) == [("1", "3"), ("4", ""), ("é", "8")]


@pytest.mark.parametrize("first_line", ["", "  ", "\r", "1,x,1"])
def test_scan_csv_skips_only_first_line_of_each_small_file(spark, tmp_path, first_line):
    for file_index in range(40):
        (tmp_path / f"{file_index}.csv").write_text(
            f"{first_line}\n1,x,1\n\n2,x,{file_index}\n"
        )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionNum": "2"}):
        scanned_rows = rows(scan_csv(spark, str(tmp_path), FIRST_AND_THIRD_MASK))
    assert scanned_rows == sorted(
        row for n in range(40) for row in [("1", "1"), ("2", str(n))]
    )


def test_airport_report_counts_all_flights_when_first_line_is_blank(spark, tmp_path):
    (tmp_path / "in.csv").write_text(f"\n{to_csv_line(flight(), FLIGHT_FIELDS)}" * 2)
    airport_report.run(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out.txt")
    assert read_output_lines(tmp_path / "out.txt") == ["ORD\t2"]


def test_scan_csv_skips_only_first_line_of_multi_split_file(spark, tmp_path):
    (tmp_path / "file.csv").write_text("".join(f"{n},x,{n}\n" for n in range(500)))
    scanned_df = scan_csv(spark, str(tmp_path), FIRST_AND_THIRD_MASK, split_bytes=700)
    assert scanned_df.rdd.getNumPartitions() > 4
    assert sorted(int(row.a) for row in scanned_df.collect()) == list(range(1, 500))


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        name: [name * (n % 7) for n in range(size)]
        for name, size in [("x", 900), ("y", 3)]
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with temporary_settings(spark, SMALL_SPLIT_CONF):
        numbered_lines = rows(read_numbered_lines(spark, str(tmp_path)))
    assert [(url[-1], number, text) for url, number, text in numbered_lines] == [
        (name, number, text)
        for name in files
        for number, text in enumerate(files[name], start=1)
    ]


def test_unpack_files_splits_large_file_into_ordered_parts_with_headers(
    tables_of, tmp_path
):
    lines = [str(number) for number in range(2, 9)]
    tables = tables_of(
        airline_lines=make_line_rows("big.csv", ["old header", *lines])[::-1]
    )
    unpack_files(tables.airline_lines, str(tmp_path), COLUMNS, lines_per_part=4)
    parts = sorted(tmp_path.glob("file_name=big.csv/*/part-*"))
    assert [part.read_text().split() for part in parts] == [
        ["a,b,c,d", "2", "3"],
        ["a,b,c,d", "4", "5", "6", "7"],
        ["a,b,c,d", "8"],
    ]
    restored_df = restore_source_positions(
        read_numbered_lines(tables.spark, str(tmp_path)), lines_per_part=4
    )
    assert rows(restored_df) == [("big.csv", int(line), line) for line in lines]
