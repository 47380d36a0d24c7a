"""Test the physical plan properties that determine how jobs perform on a cluster."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from airtally.catalog import all_queries
from airtally.filesystem import glob
from airtally.fleet import missing_tails, rotations
from airtally.ingest.corrections import apply_changes, get_latest_changes
from airtally.plans import exports
from airtally.quality.validation import with_failure_reasons
from airtally.session import temporary_settings
from airtally.sources.tables import Tables
from airtally.specs import get_sql_spec
from airtally.workspace import materialize_as_table, get_shared_folder
from tests.builders import flight, rows
from tests.comparison import assert_matches_sql
from tests.plans import (
    get_executed_plan,
    get_explain_output,
    run_and_get_plan,
    watching_stored_plans,
)

QUERIES = all_queries()


def get_scan_details(df, field):
    return re.findall(
        rf"^{field}: (.*)$", get_explain_output(df, "formatted"), re.MULTILINE
    )


def find_flight_scans(*plans):
    return re.findall(r"FileScan parquet \[[^]]*flight_date#.*", "\n".join(plans))


def get_shuffle_partition_counts(*plans):
    counts = re.findall(
        r"Exchange hashpartitioning\(.*?, (\d+)\), [A-Z]", "\n".join(plans)
    )
    return set(map(int, counts))


def test_report_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    result_df = QUERIES["limit_top_n"](spark, small_dir)
    (filters,) = get_scan_details(result_df, "PushedFilters")
    assert (
        "StringContains(flight_date,1994)" in filters
        and "Not(EqualTo(actual_dep,))" in filters
    )
    expected_schema = "struct<flight_date:string,origin:string,actual_dep:string>"
    assert get_scan_details(result_df, "ReadSchema") == [expected_schema]
    assert "TakeOrderedAndProject" in run_and_get_plan(result_df)


def test_csv_line_is_split_once(spark, small_dir):
    assert (
        run_and_get_plan(QUERIES["csv_scan_masked"](spark, small_dir)).count("split(")
        == 1
    )


def test_reused_time_column_is_parsed_once(spark, small_dir):
    plan = run_and_get_plan(QUERIES["delay_by_weekday_hour"](spark, small_dir))
    assert plan.count("replace(actual_dep") == 1


@pytest.mark.parametrize("name", ["worst_delays_per_airline", "top_k_per_airline"])
def test_top_k_applies_partial_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", run_and_get_plan(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        lambda t, flights_df: exports.enriched_flights(
            flights_df, t.airlines, t.aircrafts
        ),
        lambda t, flights_df: apply_changes(
            flights_df, get_latest_changes(t.flight_corrections)
        ),
        lambda t, flights_df: with_failure_reasons(flights_df),
    ],
    ids=["enrich", "correct", "validate"],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, small_dir, no_broadcasts, job
):
    tables = Tables(spark, small_dir)
    copy_ids = F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    hot_key_df = tables.flights.limit(1).withColumn("copy", copy_ids)
    flights_df = materialize_as_table(
        tables.flights.union(hot_key_df.drop("copy")).repartition(8)
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with temporary_settings(spark, skew_settings):
        plan = run_and_get_plan(job(tables, flights_df))
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    "name, job",
    [
        ("aircraft_turnarounds", rotations.turnarounds),
        ("delay_propagation_chains", rotations.delay_chains),
        ("recover_missing_tails", missing_tails.recover_tails),
    ],
)
def test_splitting_hot_tail_number_preserves_results_and_scan_count(
    spark, odd_dir, name, job
):
    def verify_and_count_scans(hot_above):
        plans = []
        with watching_stored_plans(plans.append):
            result_df = job(Tables(spark, odd_dir).flights, hot_above=hot_above)
        assert_matches_sql(result_df, odd_dir, get_sql_spec(QUERIES[name]))
        return len(find_flight_scans(*plans, get_executed_plan(result_df)))

    assert (
        verify_and_count_scans(hot_above=200)
        == verify_and_count_scans(hot_above=10**9)
        > 0
    )


@pytest.mark.parametrize(
    "name, partitions", [("missed_connections", 160), ("delay_cube", 120)]
)
def test_shuffle_partitions_scale_with_input_size(
    spark, forty_tasks_of_flights, name, partitions
):
    plans = []
    with watching_stored_plans(plans.append):
        QUERIES[name](spark, forty_tasks_of_flights.folder)
    assert get_shuffle_partition_counts(*plans) == {partitions}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cube_counts_tail_numbers_with_three_sorts_and_no_expand(spark, small_dir):
    plans = []
    with watching_stored_plans(plans.append):
        cube_plan = run_and_get_plan(QUERIES["delay_cube"](spark, small_dir))
    assert "Expand" in cube_plan and "tail_number" not in cube_plan
    (count_plan,) = plans
    assert "Expand" not in count_plan and count_plan.count("Sort [") == 3


def test_tail_recovery_shuffle_partitions_scale_with_input_size(
    spark, forty_tasks_of_flights
):
    plans = []
    with watching_stored_plans(plans.append):
        missing_tails.recover_tails(forty_tasks_of_flights.flights)
    assert get_shuffle_partition_counts(plans[-1]) == {80}


def test_gap_search_is_limited_to_routes_with_missing_tail_numbers(tables_of):
    routes = ["A-B", "B-A"] * 10 + ["C-A"]
    legs = [
        flight(route=route, sched_dep=f"{hour}:00:00")
        for hour, route in enumerate(routes)
    ]
    null_tail_flight = flight(7, "A-C", sched_dep="19:30:00", tail_number=None)
    with patch.object(
        missing_tails, "_open_gaps", wraps=missing_tails._open_gaps
    ) as open_gaps_spy:
        recovered_df = missing_tails.recover_tails(
            tables_of(flights=[*legs, null_tail_flight]).flights
        )
    assert rows(recovered_df) == [(7, 1, "N1")]
    assert rows(open_gaps_spy.call_args.args[0], "origin", "destination") == [
        ("A", "C")
    ]


def test_training_and_prediction_scans_push_down_year_filters(spark, small_dir):
    plans = []
    with watching_stored_plans(plans.append):
        predictions_df = QUERIES["predict_late_arrival"](spark, small_dir)
    training_scan, prediction_scan = find_flight_scans(
        *plans, get_executed_plan(predictions_df)
    )
    assert "LessThan(flight_date,1995)" in training_scan
    assert "GreaterThanOrEqual(flight_date,1995)" in prediction_scan


@pytest.mark.parametrize(
    "name", ["top_airports", "shortest_route_miles", "publish_clean_reports"]
)
def test_job_removes_intermediate_files(spark, small_dir, name):
    assert QUERIES[name](spark, small_dir).collect()
    assert glob(spark, f"{get_shared_folder(spark)}/intermediate-*") == []
    assert (
        glob(spark, f"{get_shared_folder(spark)}/csv-*/{{flight_lines,file_name=*}}")
        == []
    )
