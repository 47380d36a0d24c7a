import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from airtally.session import temporary_settings
from airtally.sinks.files import read_report_lines, write_csv, write_report, write_table
from airtally.sinks.versioned import UpsertTable, VersionedTable
from tests.builders import rows, read_output_lines

SCHEMA = "key string, value int"


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_write_report_overwrites_with_single_sorted_file(spark, tmp_path):
    line_col = F.col("id").cast("string")
    report_path = tmp_path / "report.txt"
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        for row_count in (80, 50):
            write_report(
                spark.range(0, row_count, 1, 8),
                str(report_path),
                line_col,
                [F.desc("id")],
            )
    assert report_path.read_text() == "".join(
        f"{number}\n" for number in range(49, -1, -1)
    )
    assert rows(read_report_lines(spark, str(report_path)))[:2] == [
        (1, "49"),
        (2, "48"),
    ]
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_writers_do_not_overwrite_unrelated_paths(frame, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(frame(a=1), str(path))
    with pytest.raises(Py4JJavaError):
        write_report(frame(a=1), str(tmp_path), F.col("key"), ["key"])
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_write_csv_preserves_whitespace_and_uses_standard_quoting(frame, tmp_path):
    values = {"": 0, " padded ": 1, "a, b": 2, 'say "c"': 3, "d\\e": 4}
    write_csv(frame(**values).orderBy("value"), str(tmp_path))
    actual = list(csv.reader(read_output_lines(tmp_path)))
    assert actual == [[key, str(value)] for key, value in values.items()]


def test_write_table_overwrites_all_partitions_even_in_dynamic_mode(
    spark, frame, tmp_path
):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        write_table(frame(a=1, b=2), str(tmp_path), partition_by=["key"])
        stored_df = write_table(frame(b=3), str(tmp_path), partition_by=["key"])
    assert rows(stored_df) == [("b", 3)]


def test_versioned_table_reads_ignore_failed_writes(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "odd [name]"), SCHEMA)
    assert rows(table.snapshot()) == []
    table.write(frame(a=1), 0)
    with pytest.raises(PySparkException):
        table.write(
            frame(b=2).withColumn("value", F.raise_error(F.lit("stop")).cast("int")), 1
        )
    assert (rows(table.snapshot()), table.next_version()) == ([("a", 1)], 1)
    table.write(frame(c=3), 1)
    assert (rows(table.snapshot()), rows(table.log())) == (
        [("c", 3)],
        [("a", 1), ("c", 3)],
    )


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_upserts_deletes_and_overwritten_versions(
    spark, frame, tmp_path, compact_every
):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=compact_every
    )
    table.upsert(frame(a=9, b=9, c=9), 0)
    table.upsert(frame(a=1, b=0), 1, remove_where=F.col("value") == 0)
    table.upsert(frame(c=7, abandoned=7), 2)
    table.upsert(frame(d=2), 2)
    assert rows(table.read()) == [("a", 1), ("c", 9), ("d", 2)]
    table.upsert(frame(b=3), 3)
    assert rows(table.read()) == [("a", 1), ("b", 3), ("c", 9), ("d", 2)]
    assert rows(table.read(before=1)) == [("a", 9), ("b", 9), ("c", 9)]


def test_compaction_limits_directories_scanned_per_read(spark, frame, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["value"], compact_every=3
    )
    for version, value in enumerate([4, 8, 1, 5, 2, 6, 3]):
        table.upsert(frame(a=value), version)
    assert rows(table.read()) == [("a", 8)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
