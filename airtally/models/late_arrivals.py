"""Predict the probability of a late arrival from features known before departure.

Each feature value, such as an origin or an hour, is target encoded: its score is the smoothed log
odds of a late arrival among the training flights with that value, relative to the overall log odds.
A logistic regression is then fitted on these scores. Values not seen in training score zero.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import (
    LATE_SECONDS,
    wrap_clock_difference,
    arrival_difference,
    hour_of_day,
)
from airtally.functions.text import all_present, or_empty
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.joins import deduplicate_aircrafts
from airtally.operators.parsing import (
    filter_valid_times,
    filter_valid_dates,
    with_columns_once,
)
from airtally.workspace import materialize

FIRST_PREDICTED_YEAR = 1995
FEATURES = (
    "dep_hour",
    "weekday",
    "month",
    "carrier_code",
    "origin",
    "destination",
    "model",
)

# Number of pseudo-observations used to smooth each value's late rate towards the overall rate.
_PRIOR_FLIGHTS = 100
# Keeps a probability strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class LateArrivalModel:
    """A lookup table of ``score`` by feature ``value``, and the regression fitted on the scores."""

    scores: DataFrame
    intercept: float
    weights: tuple[float, ...]

    def predict(self, flights: DataFrame) -> DataFrame:
        """Add the ``probability`` of a late arrival. Requires the ``FEATURES`` columns."""
        terms = (
            weight * F.col(f"{name}_score")
            for name, weight in zip(FEATURES, self.weights)
        )
        log_odds = sum(terms, F.lit(self.intercept))
        clipped = F.greatest(
            F.least(log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
        )
        scored = _with_scores(
            with_columns_once(flights, **_build_feature_keys()), self.scores
        )
        return scored.select(
            *flights.columns, (1 / (1 + F.exp(-clipped))).alias("probability")
        )


def label_flights(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Build the ``was_late`` label and schedule ``FEATURES`` for flights with a known arrival."""
    unique_aircrafts = deduplicate_aircrafts(
        aircrafts.filter(all_present("tail_number"))
    )
    model_lookup = broadcast_if_small(
        materialize(unique_aircrafts.select("tail_number", "model"))
    )
    valid_flights = filter_valid_times(
        filter_valid_dates(flights), ["sched_dep", "sched_arr", "actual_arr"]
    )
    return valid_flights.join(model_lookup, "tail_number", "left").select(
        "flight_id",
        "flight_day",
        (wrap_clock_difference(arrival_difference()) >= LATE_SECONDS).alias("was_late"),
        hour_of_day(F.col("sched_dep_s")).alias("dep_hour"),
        F.weekday("flight_day").alias("weekday"),
        F.month("flight_day").alias("month"),
        *map(or_empty, ("carrier_code", "origin", "destination", "model")),
    )


def train(labelled_df: DataFrame) -> LateArrivalModel:
    """Fit the model on the output of ``label_flights``, which is read and materialized once."""
    keys = _build_feature_keys()
    train_df = materialize(labelled_df.withColumns(keys).select("was_late", *keys))
    flight_count = F.count("*")
    late_count = F.count_if("was_late")
    total, total_late = train_df.agg(flight_count, late_count).first()
    overall_rate = (total_late + 1) / (total + 2)
    overall_log_odds = math.log(overall_rate / (1 - overall_rate))

    smoothed_rate = (late_count + _PRIOR_FLIGHTS * overall_rate) / (
        flight_count + _PRIOR_FLIGHTS
    )
    scores = materialize(
        train_df.withColumn("value", F.explode(F.array(*keys)))
        .groupBy("value")
        .agg(
            (F.log(smoothed_rate / (1 - smoothed_rate)) - overall_log_odds).alias(
                "score"
            )
        )
    )
    if total_late in (0, total):
        return LateArrivalModel(scores, overall_log_odds, (0.0,) * len(FEATURES))

    assembler = VectorAssembler(
        inputCols=[f"{n}_score" for n in FEATURES], outputCol="features"
    )
    label = F.col("was_late").cast("double").alias("label")
    scored = _with_scores(train_df, scores).select(*assembler.getInputCols(), label)
    lr_model = LogisticRegression(regParam=1 / total, tol=1e-10).fit(
        assembler.transform(scored)
    )
    # Round for reproducibility: the last digits depend on the order partial sums are merged in.
    weights = tuple(round(float(weight), 6) for weight in lr_model.coefficients)
    return LateArrivalModel(scores, round(lr_model.intercept, 6), weights)


def backtest(
    flights: DataFrame, aircrafts: DataFrame, first_year: int = FIRST_PREDICTED_YEAR
) -> DataFrame:
    """Train on the years before ``first_year``, and predict every flight from then on."""
    # Valid dates sort lexicographically, and a string predicate can be pushed down to the scan.
    is_train = F.col("flight_date") < f"{first_year:04}"
    train_df = label_flights(flights.filter(is_train), aircrafts)
    predictions = train(train_df).predict(
        label_flights(flights.filter(~is_train), aircrafts)
    )
    return predictions.select("flight_id", "flight_day", "was_late", "probability")


def _build_feature_keys() -> dict[str, Column]:
    """Hash the values of all features into one key space, so they can share a score table."""
    return {f"{name}_key": F.xxhash64(F.lit(name), name) for name in FEATURES}


def _with_scores(df: DataFrame, scores: DataFrame) -> DataFrame:
    scores = broadcast_if_small(scores)
    for name in FEATURES:
        df = df.join(scores.toDF(f"{name}_key", f"{name}_score"), f"{name}_key", "left")
    return df.fillna(0.0, [f"{name}_score" for name in FEATURES])
