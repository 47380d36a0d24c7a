"""Test the models against reference solutions, injected anomalies and holdout years."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from airtally.models import late_arrivals, queries
from airtally.models.adjusted_delay import compute_adjusted_delay
from airtally.models.airport_types import cluster_airports
from airtally.models.anomalies import score_records
from airtally.models.forecast import forecast_departures
from airtally.models.recovery import fit_arrival_regression
from airtally.sources.tables import Tables
from tests.builders import aircraft, flight, rows
from tests.comparison import select

ARRIVED_FLIGHTS_SQL = "FROM dated WHERE sched_dep_s + arr_late_s IS NOT NULL"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_late_arrival_model_beats_base_rate_on_holdout_year(spark, medium_dir):
    predictions = queries.predict_late_arrival(spark, medium_dir).toPandas()
    is_late = predictions.was_late
    scores = predictions.probability
    base_rate_sql = f"SELECT avg((arr_late_s >= 900)::INT) {ARRIVED_FLIGHTS_SQL} AND flight_year < 1995"
    ((base_rate,),) = select(medium_dir, base_rate_sql)

    def log_loss(probability):
        return -np.log(np.where(is_late, probability, 1 - probability)).mean()

    roc_auc = (scores.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert roc_auc > 0.6
    assert log_loss(scores) < log_loss(base_rate)


def test_predictions_cover_all_holdout_flights_without_label_leakage(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    predictions = rows(late_arrivals.backtest(tables.flights, tables.aircrafts))
    expected_sql = f"SELECT flight_id, flight_day, arr_late_s >= 900 {ARRIVED_FLIGHTS_SQL} AND flight_year >= 1995"
    assert [row[:3] for row in predictions] == sorted(select(odd_dir, expected_sql))
    assert all(0 < row[3] < 1 for row in predictions)

    is_holdout = F.col("flight_date") >= "1995"
    perturbed_columns = {
        name: F.when(is_holdout, F.translate(name, "012", "120")).otherwise(F.col(name))
        for name in ("actual_dep", "actual_arr")
    }
    rerun_df = late_arrivals.backtest(
        tables.flights.withColumns(perturbed_columns), tables.aircrafts
    )
    assert rows(rerun_df, "flight_id", "probability") == sorted(
        (r[0], r[3]) for r in predictions
    )


@pytest.mark.parametrize("earlier, probability", [(0, 0.5), (8, 0.1)])
def test_prediction_is_smoothed_when_training_data_has_no_late_flights(
    tables_of, earlier, probability
):
    tables = tables_of(
        flights=[flight()] * earlier + [flight(flight_date="1995-01-01")]
    )
    (prediction,) = late_arrivals.backtest(tables.flights, tables.aircrafts).collect()
    assert prediction.probability == pytest.approx(probability)


def test_regression_matches_least_squares_and_handles_degenerate_inputs(tables_of):
    rng = random.Random(2)
    points = [
        (rng.randint(-20, 200), rng.randint(1, 3000), rng.randint(-40, 200))
        for _ in range(60)
    ]
    points_by_carrier = {
        "noisy": points,
        "exact": [
            (dep, miles % 50 * 10 + 10, dep - miles % 50 + 2)
            for dep, miles, _ in points
        ],
        "one distance": [(dep, 777, arr) for dep, _, arr in points],
        "in step": [(dep, 7 * dep + 333, arr) for dep, _, arr in points],
        "too few": points[:29],
    }
    records = [
        flight(
            carrier_code=code,
            clocks=f"23:00 01:00 22:{60 + dep} 00:{60 + arr}",
            distance=str(miles),
        )
        for code, carrier_points in points_by_carrier.items()
        for dep, miles, arr in carrier_points
    ]
    fits = {
        row[0]: row[2:]
        for row in rows(fit_arrival_regression(tables_of(flights=records).flights))
    }
    design_matrix = np.array([(1, dep, miles) for dep, miles, _ in points])
    coefficients, (rss,), *_ = np.linalg.lstsq(
        design_matrix, [point[2] for point in points]
    )
    assert fits == {
        "noisy": pytest.approx((*coefficients, np.sqrt(rss / 60)), rel=1e-9),
        "exact": pytest.approx((3, 1, -0.1, 0), abs=1e-9),
        "one distance": (None,) * 4,
        "in step": (None,) * 4,
    }


def assert_ridge_solution(result_df, data_dir):
    delay_totals = select(
        data_dir,
        """SELECT carrier_code, origin, count(*), sum(delay_s) / 60 FROM parsed
           WHERE '' NOT IN (carrier_code, origin) AND delay_s IS NOT NULL GROUP BY ALL""",
    )
    terms = sorted(
        {("carrier", r[0]) for r in delay_totals}
        | {("airport", r[1]) for r in delay_totals}
    )
    term_index = {term: i for i, term in enumerate(terms)}
    gram_matrix = np.zeros((len(terms), len(terms)))
    delay_minutes = np.zeros(len(terms))
    for carrier, origin, count, total in delay_totals:
        indices = [term_index["carrier", carrier], term_index["airport", origin]]
        gram_matrix[np.ix_(indices, indices)] += count
        delay_minutes[indices] += total
    counts = np.diag(gram_matrix)
    global_mean = delay_minutes.sum() / counts.sum()
    effects = np.linalg.solve(
        gram_matrix + 10 * np.eye(len(terms)), delay_minutes - global_mean * counts
    )

    actual = rows(result_df)
    assert [row[:3] for row in actual] == [
        (*term, count) for term, count in zip(terms, counts)
    ]
    expected = np.column_stack([delay_minutes / counts, global_mean + effects])
    np.testing.assert_allclose(
        [row[3:] for row in actual], expected, rtol=1e-7, atol=1e-9
    )


def test_adjusted_delays_match_ridge_solution(spark, data_dir):
    assert_ridge_solution(
        queries.airport_adjusted_airline_delay(spark, data_dir), data_dir
    )


@pytest.mark.parametrize("airports, longest_delay", [(5, 0), (4200, 90)])
def test_adjusted_delays_handle_zero_variance_and_high_airport_cardinality(
    tables_of, airports, longest_delay
):
    rng = random.Random(4)
    records = [
        flight(
            carrier_code=rng.choice("AAABC"),
            origin=f"P{n % airports}",
            actual_dep=f"08:{7 + rng.randint(0, longest_delay)}:01",
        )
        for n in range(3 * airports)
    ]
    tables = tables_of(flights=records)
    assert_ridge_solution(compute_adjusted_delay(tables.flights), tables.folder)


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    hours_sql = """SELECT origin, sched_dep_s // 3600 % 24 FROM parsed
               WHERE origin <> '' AND sched_dep_s IS NOT NULL"""
    flights = pd.DataFrame(select(data_dir, hours_sql))
    counts = pd.crosstab(flights[0], flights[1])
    counts = counts[counts.sum(axis=1) >= 20]
    actual = rows(queries.cluster_airports_by_hour(spark, data_dir))
    assert [row[:2] for row in actual] == list(counts.sum(axis=1).items())

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1)) == list(labels)
    np.testing.assert_allclose(
        [row[3] for row in actual], squared_distances.min(axis=1), atol=1e-12
    )

    repartitioned_rows = rows(
        cluster_airports(Tables(spark, data_dir).flights.repartition(5))
    )
    assert [row[:3] for row in repartitioned_rows] == [row[:3] for row in actual]


@pytest.mark.parametrize("hours", [[6], [6, 6, 20], [6] * 30 + [9, 12, 20]])
def test_up_to_k_distinct_profiles_get_separate_clusters(tables_of, hours):
    records = [
        flight(origin=f"P{n:02}", sched_dep=f"{hour}:0:0")
        for n, hour in enumerate(hours)
    ]
    actual = rows(cluster_airports(tables_of(flights=records * 20).flights))
    assert [row[2:] for row in actual] == [
        (sorted(set(hours)).index(hour), 0.0) for hour in hours
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, medium_dir):
    monthly_sql = """SELECT origin, flight_month, count(*) FROM dated
                 WHERE '' NOT IN (origin, actual_dep) GROUP BY ALL"""
    counts = {
        (origin, month): count
        for origin, month, count in select(medium_dir, monthly_sql)
    }
    training_origins = sorted({origin for origin, month in counts if month < "1995"})
    keys = [
        (origin, f"1995-{month:02}")
        for origin in training_origins
        for month in range(1, 13)
    ]
    forecasts = rows(queries.forecast_airport_departures(spark, medium_dir))
    assert [row[:3] for row in forecasts] == [
        (*key, counts.get(key, 0)) for key in keys
    ]
    forecast_error = sum(abs(actual - forecast) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(row[2] - counts.get((row[0], f"1994{row[1][4:]}"), 0)) for row in forecasts
    )
    assert forecast_error < 0.9 * baseline_error


def test_forecast_does_not_use_holdout_data(spark, odd_dir):
    flights_df = Tables(spark, odd_dir).flights
    columns = ("origin", "flight_month", "forecast")
    forecasts = rows(forecast_departures(flights_df), *columns)
    assert forecasts == rows(
        forecast_departures(flights_df.where("flight_date < '1995'")), *columns
    )
    assert forecasts and all(0 <= forecast < np.inf for *_, forecast in forecasts)


def test_flags_injected_anomalies_but_not_normal_delays(tables_of):
    normal_records = [
        flight(n, clocks=f"08:00 10:00 08:{n} 10:{n + n % 9}") for n in range(200)
    ]
    anomalies = {
        "miles": flight(-1, distance="8000", tail_number="unlisted"),
        "scheduled_minutes": flight(-2, sched_arr="22:00:00"),
        "actual_minutes": flight(-3, actual_dep="10:00:00", actual_arr="08:00:00"),
        "miles_per_hour": flight(-4, route="RARE-ROUTE", actual_arr="08:10:00"),
    }
    records = [*normal_records, *anomalies.values(), {"flight_id": 999}]
    tables = tables_of(flights=records, aircrafts=[aircraft("N1")] * 2)
    scored_df = score_records(tables.flights, tables.aircrafts)
    actual = rows(scored_df, "flight_id", "measure", "unusual")
    assert len(actual) == len(records) and actual[-1] == (999, None, None)
    assert {
        measure: flight_id for flight_id, measure, is_anomaly in actual if is_anomaly
    } == {measure: record["flight_id"] for measure, record in anomalies.items()}


def test_flags_negative_distance_but_not_decimal_format(tables_of):
    edge_cases = [flight(2, distance="-1"), flight(3, distance="800.0")]
    tables = tables_of(flights=[flight()] * 20 + edge_cases)
    anomalies_df = score_records(tables.flights, tables.aircrafts).where("unusual")
    assert rows(anomalies_df, "flight_id", "measure", "observed", "usual") == [
        (2, "miles", -1, 800)
    ]


def test_only_non_positive_distances_are_scored_without_peer_group(tables_of):
    tables = tables_of(
        flights=[flight(1), flight(2, distance="-1"), flight(3, distance="0")]
    )
    scored_df = score_records(tables.flights, tables.aircrafts)
    assert rows(scored_df, "flight_id", "measure", "usual", "score", "unusual") == [
        (1, None, None, None, None),
        (2, "miles", None, 10.0, True),
        (3, "miles", None, 10.0, True),
    ]


def test_anomaly_detection_has_high_recall_and_low_false_positive_rate(
    spark, medium_dir
):
    tables = Tables(spark, medium_dir)
    is_corrupted = F.col("flight_id") % 100 == 0
    distance = F.when(is_corrupted, F.concat("distance", F.lit("0"))).otherwise(
        F.col("distance")
    )
    scored_df = score_records(
        tables.flights.withColumn("distance", distance), tables.aircrafts
    )
    flag_rates = dict(
        scored_df.groupBy(is_corrupted)
        .agg(F.avg(F.col("unusual").cast("int")))
        .collect()
    )
    assert flag_rates[True] > 0.8 and flag_rates[False] < 0.01
