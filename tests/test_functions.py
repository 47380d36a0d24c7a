import re
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airtally.functions import clocks, dates
from airtally.functions.draws import uniform_hash
from airtally.functions.text import miles, percent_decoded
from airtally.operators.parsing import with_parsed_times

EXPECTED_SECONDS_BY_TIME = {
    "00:00:00": 0,
    "08:05:09": 29109,
    "24:00:00": 86400,
    "25:10:00": 90600,
    "99:99:99": 362439,
    "8:5:0": 29100,
    "08:05:00.999": 29100,
    " 8:05:00": 29100,
    "\t08:05:00 pm": 29100,
    "08:05:000": 29100,
    "08:05:100": 29200,
    "08:05:0x": 29100,
    "08:05:00\n": 29100,
    "999999999999:0:0": 999999999999 * 3600,
    "08:00:1234567890123": 28800 + 1234567890123,
    "0:0:9223372036854775": 9223372036854775,
    f"{'0' * 30}8:00:00": 28800,
    "+8:05:00": None,
    "-8:05:00": None,
    "08: 5:00": None,
    "08::5:00": None,
    "٠٨:05:00": None,
    "08:05": None,
    "0805": None,
    "NA": None,
    "": None,
    None: None,
}


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates an expression on column ``x`` and maps inputs to results."""

    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
        return dict(df.select("x", expression).collect())

    return evaluate_expression


def parse_times(spark, time_strings):
    table = with_parsed_times(
        spark.createDataFrame(pa.table({"x": list(time_strings)})), ["x"]
    ).toArrow()
    return dict(zip(table["x"].to_pylist(), table["x_s"].to_pylist()))


def test_times_are_parsed_leniently(spark):
    assert parse_times(spark, EXPECTED_SECONDS_BY_TIME) == EXPECTED_SECONDS_BY_TIME


def test_time_parsing_fast_path_matches_regex_on_eight_character_strings(spark):
    def parse_with_regex(text):
        parts = re.match(r"\s*(\d+):(\d+):(\d+)", text)
        return parts and int(parts[1]) * 3600 + int(parts[2]) * 60 + int(parts[3])

    time_strings = ["".join(characters) for characters in product("019: ", repeat=8)]
    assert parse_times(spark, time_strings) == {
        text: parse_with_regex(text) for text in time_strings
    }


def test_time_is_invalid_only_if_non_empty_and_unparseable(evaluate):
    expected = {
        text: bool(text) and seconds is None
        for text, seconds in EXPECTED_SECONDS_BY_TIME.items()
    }
    assert evaluate(clocks.any_invalid_clock("x"), EXPECTED_SECONDS_BY_TIME) == expected


def test_time_overflowing_64_bits_is_valid_but_parses_to_null(spark, evaluate):
    time_strings = [
        "0:0:9223372036854776",
        "2562047788016:0:0",
        "1:0:9223372036854775",
        f"{10**30}:0:0",
    ]
    assert parse_times(spark, time_strings) == dict.fromkeys(time_strings)
    assert evaluate(clocks.any_invalid_clock("x"), time_strings) == dict.fromkeys(
        time_strings, False
    )


def test_negative_delays_are_clamped_to_zero_and_nulls_are_preserved(evaluate):
    expected = {-60: 0, 0: 0, 60: 60, None: None}
    assert evaluate(clocks.clamp_early(F.col("x")), expected, "bigint") == expected


def test_time_differences_wrap_to_within_12_hours(evaluate):
    expected = {
        -85200: 1200,
        85800: -600,
        43199: 43199,
        43200: -43200,
        -43200: -43200,
        172860: 60,
    }
    assert (
        evaluate(clocks.wrap_clock_difference(F.col("x")), expected, "bigint")
        == expected
    )


def test_strict_date_parsing_accepts_only_valid_iso_dates(evaluate):
    expected = {"1994-01-31": date(1994, 1, 31), "1992-02-29": date(1992, 2, 29)}
    expected |= dict.fromkeys(
        ["1994-02-29", "1994-1-1", "1994-01-01 ", "1994-01-01\n", "1994"]
    )
    expected |= dict.fromkeys(["0000-01-01", "01/02/1994", "1994-01-01T00", "", None])
    assert evaluate(dates.parse_strict_date("x"), expected) == expected


def test_miles_accepts_only_positive_integers_of_up_to_five_digits(evaluate):
    expected = {"1": 1, "00412": 412, "99999": 99999}
    expected |= dict.fromkeys(
        ["0", "000", "100000", "-1", "412.0", " 5", "5\n", "NA", "", None]
    )
    assert evaluate(miles("x"), expected) == expected


def test_percent_decoding_preserves_plus_signs(evaluate):
    expected = {"a%20b+c%2520%C3%A9": "a b+c%20é"}
    assert evaluate(percent_decoded(F.col("x")), expected) == expected


def test_hash_values_are_uniform_and_uncorrelated_across_seeds(spark):
    hashes_df = (
        spark.range(20_000)
        .select(uniform_hash(1, "id"), uniform_hash(2, "id"))
        .toDF("a", "b")
    )
    stats_df = hashes_df.agg(F.min("a"), F.max("a"), F.avg("a"), F.corr("a", "b"))
    minimum, maximum, mean, correlation = stats_df.first()
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert abs(correlation) < 0.03
