"""Test the three reports end to end, using synthetic CSV files and hand-computed text output."""

import pytest
from pyspark.errors import PySparkException

from airtally.cli import main
from airtally.plans import exports, runner
from airtally.sinks.files import write_csv
from airtally.sources.extracts import ExtractFolder
from airtally.sources.tables import Tables
from tests.builders import read_output_lines

AIRLINES_CSV = """\
carrier_code,airline_name,country
AA,Alpha Air,United States
A2,Alpha Air,United States
BB,Beta Air,Canada
UA,United Test,United States
US,US Test,United States
NF,No Flights,United States
QQ,"Quoted, Inc.",United States
SH,Short Row
"""
AIRCRAFTS_CSV = """\
tail_number,,manufacturer,,model,,,,
N1,,BOEING,,737,,,,
N2,,BOEING CO,,737,,,,
N3,,AIRBUS,,A320,,,,
N4,,EMBRAER,,E190,,,,
N5,,SAAB,,340B,,,,
N6,,CANADAIR,,CL600,,,,
N7,,PIPER,,PA28,,,,
N8,,BOEING,,757,,,,
N9,,,,,,,,
NB,,DEHAVILLAND,,DHC8,,,,
NS,,AIRBUS,,A319,,,,
NX
"""
FLIGHTS_CSV = """\
flight_id,carrier_code,,flight_date,origin,,tail_number,sched_dep,sched_arr,actual_dep,actual_arr,
1,AA,,1994-01-01,ORD,,N1,08:00:00,10:00:00,08:10:00,10:20:00,
2,AA,,1994-01-02,ORD,,N1,08:00:00,10:00:00,07:55:00,09:50:00,
3,AA,,1994-01-03,ORD,,N1,08:00:00,10:00:00,08:15:00,09:55:00,
4,AA,,1994-01-04,ORD,,N2,23:50:00,01:00:00,00:10:00,01:20:00,
5,AA,,1994-01-05,ORD,,N2,23:50:00,01:00:00,24:00:00,01:00:00,
6,AA,,1994-01-06,DFW,,N3,08:00:00,10:00:00,,,
7,AA,,1994-01-07,DFW,,N4,08:00:00,10:00:00,08:30:00,,
8,AA,,1995-01-01,DFW,,N5,08:00:00,10:00:00,09:00:00,11:00:00,
9,AA,,1995-01-02,DFW,,N6,08:00:00,10:00:00,09:00:00,11:00:00,
10,A2,,01/02/1994,DFW,,N7,08:00:00,10:00:00,08:20:00,10:25:00,
11,BB,,1994-03-01,ATL,,N8,08:00:00,10:00:00,09:00:00,11:00:00,
12,UA,,1994-04-01,ATL,,N8,22:00:00,00:05:00,22:00:00,23:55:00,
13,UA,,1995-04-02,ATL,,NS,08:00:00,10:00:00,08:00:00,10:00:00,
14,US,,1994-05-01,LAX,,NS,08:00:00,10:00:00,08:00:30,10:00:00,
15,US,,1994-05-02,LAX,,N9,08:00:00,10:00:00,08:00:00,10:00:00,,extra
16,US,,1995-05-03,LAX,,NX,08:00:00,10:00:00,08:00:00,10:00:00,
17,QQ,,1994-06-01,SFO,,N1,08:00:00,10:00:00,08:00:00,10:00:00,
18,ZZ,,1994-06-02,SEA,,N1,08:00:00,10:00:00,08:00:00,10:00:00,
19,AA,,1994-07-01,ORD
20,BB,,1995-03-02,ATL,,NB,08:00:00,10:00:00,08:00:00,10:00:00,
"""
INVALID_TIME_LINE_TEMPLATE = (
    "21,{carrier},,{year}-08-01,SEA,,N1,08:00:00,10:00:00,NA,10:00:00,\n"
)

EXPECTED_TOP_AIRPORTS = ["ORD\t5", "ATL\t2", "DFW\t2"]
EXPECTED_DELAYS = [
    "Alpha Air\t45.0",
    "Alpha Air\t15.0",
    "US Test\t0.25",
    "United Test\t1430.0",
]
EXPECTED_DELAYS_BY_NAME = ["Alpha Air,20.0", "US Test,0.25", "United Test,1430.0"]
EXPECTED_ALPHA_BY_MODEL = (
    "Alpha Air\t[BOEING 737, AIRBUS A320, EMBRAER E190, SAAB 340B, CANADAIR CL600]"
)
EXPECTED_ALPHA_BY_TAIL_NUMBER = (
    "Alpha Air\t[BOEING 737, BOEING CO 737, AIRBUS A320, EMBRAER E190, SAAB 340B]"
)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    folder = ExtractFolder(str(tmp_path_factory.mktemp("inputs")))
    files = {
        folder.airlines: AIRLINES_CSV,
        folder.aircrafts: AIRCRAFTS_CSV,
        folder.flights("tiny"): FLIGHTS_CSV,
        folder.flights("none"): FLIGHTS_CSV.splitlines()[0],
        folder.flights("bad"): FLIGHTS_CSV
        + INVALID_TIME_LINE_TEMPLATE.format(carrier="AA", year=1994),
        folder.flights("bad_abroad"): FLIGHTS_CSV
        + INVALID_TIME_LINE_TEMPLATE.format(carrier="BB", year=1994),
        folder.flights("bad_later"): FLIGHTS_CSV
        + INVALID_TIME_LINE_TEMPLATE.format(carrier="AA", year=1995),
    }
    for path, text in files.items():
        with open(path, "w", encoding="utf-8") as file:
            file.write(text)
    return folder.root


@pytest.fixture
def report(spark, inputs, tmp_path):
    def run_report(task, **options):
        return read_output_lines(
            runner.run_task(spark, task, inputs, str(tmp_path), **options)
        )

    return run_report


def test_top_airports_break_ties_by_code(report):
    assert report(1) == EXPECTED_TOP_AIRPORTS


def test_year_filter_matches_any_date_substring(report):
    assert report(1, year="1995", n=2) == ["ATL\t2", "DFW\t2"]
    assert report(1, year="199") == ["ORD\t5", "ATL\t4", "DFW\t4"]


def test_delays_group_by_carrier_code_and_sort_uppercase_first(report):
    assert report(2) == EXPECTED_DELAYS


def test_delays_by_name_aggregate_across_carrier_codes(report):
    assert report(2, by_name=True) == EXPECTED_DELAYS_BY_NAME


def test_delays_filter_by_country(report):
    assert report(2, country="Canada") == ["Beta Air\t120.0"]


def test_flight_with_unparseable_time_is_dropped(report):
    assert report(2, size="bad") == EXPECTED_DELAYS


@pytest.mark.parametrize(
    "size, by_name", [("bad", False), ("bad", True), ("bad_abroad", False)]
)
def test_strict_mode_raises_and_preserves_previous_report(
    report, tmp_path, size, by_name
):
    report(2)
    with pytest.raises(PySparkException, match="unreadable clock.*NA"):
        report(2, size=size, strict=True, by_name=by_name)
    assert read_output_lines(tmp_path / "output-t2/result.txt") == EXPECTED_DELAYS


def test_strict_mode_ignores_flights_filtered_out_before_parsing(report):
    assert report(2, size="bad_later", strict=True) == EXPECTED_DELAYS
    assert (
        report(2, size="bad_abroad", strict=True, by_name=True)
        == EXPECTED_DELAYS_BY_NAME
    )


def test_models_are_ranked_by_busiest_tail_number(report):
    assert report(3) == [
        EXPECTED_ALPHA_BY_MODEL,
        "US Test\t[ ]",
        "United Test\t[AIRBUS A319, BOEING 757]",
    ]


def test_counting_foreign_flights_on_shared_tail_number_changes_ranking(report):
    lines = report(3, count_all_countries=True)
    assert lines == [
        EXPECTED_ALPHA_BY_MODEL,
        "US Test\t[ ]",
        "United Test\t[BOEING 757, AIRBUS A319]",
    ]


def test_repeat_models_skips_model_deduplication(report):
    lines = report(3, repeat_models=True)
    assert lines == [
        EXPECTED_ALPHA_BY_TAIL_NUMBER,
        "US Test\t[ ]",
        "United Test\t[AIRBUS A319, BOEING 757]",
    ]


@pytest.mark.parametrize("task", runner.TASKS)
def test_run_overwrites_only_output_with_same_name(report, tmp_path, task):
    original_lines = report(task, name="kept")
    report(task)
    assert report(task, size="none") == []
    assert (
        original_lines
        and read_output_lines(tmp_path / f"output-t{task}/kept.txt") == original_lines
    )


@pytest.mark.parametrize(
    "arguments", [("", 1), (None, 1), ("out", 4), ("out", 1, "../other")]
)
def test_report_path_rejects_invalid_output_root_task_or_name(arguments):
    with pytest.raises(ValueError):
        runner.report_path(*arguments)


def test_cli_runs_report(spark, inputs, tmp_path, capsys):
    main(
        ["report", "2", "--input", inputs, "--output-root", str(tmp_path), "--by-name"]
    )
    assert read_output_lines(capsys.readouterr().out.strip()) == EXPECTED_DELAYS_BY_NAME


@pytest.mark.parametrize("more", [[], ["--output-root", "out", "--strict"]])
def test_cli_rejects_missing_and_inapplicable_options(inputs, more):
    with pytest.raises(SystemExit) as exc_info:
        main(["report", "1", "--input", inputs, *more])
    assert exc_info.value.code


def test_tail_list_preserves_order_across_part_files(
    spark, small_dir, tmp_path, many_tasks
):
    tables = Tables(spark, small_dir)
    write_csv(
        exports.tail_list(tables.flights, tables.airlines, tables.aircrafts),
        str(tmp_path),
    )
    positions = [int(line.partition(",")[0]) for line in read_output_lines(tmp_path)]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert positions == list(range(1, len(positions) + 1))
