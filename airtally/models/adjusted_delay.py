"""Separate the effect of a carrier on delay from the effect of its origin airports."""

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import all_present
from airtally.operators.aggregates import (
    avg_delay_minutes,
    aggregate_delays,
    sum_columns,
)
from airtally.operators.broadcasts import MAX_BROADCAST_BYTES_KEY, fits_broadcast
from airtally.operators.parsing import filter_known_delay
from airtally.workspace import materialize

_TOTAL_COLUMNS = ("timed_flights", "delay_s")


def compute_adjusted_delay(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Compute the raw and adjusted mean delay for each carrier and airport.

    Delay is modelled as the overall mean plus a carrier effect plus an airport effect, using ridge
    regression. Flights are aggregated to one weighted row per carrier and airport. The L2 penalty
    is applied by adding ``penalty`` pseudo-observations with zero excess delay for each effect.
    """
    valid_flights = filter_known_delay(
        flights.filter(all_present("carrier_code", "origin"))
    )
    terms = F.array(
        F.concat(F.lit("carrier:"), "carrier_code"),
        F.concat(F.lit("airport:"), "origin"),
    )
    pair_totals = materialize(
        aggregate_delays(valid_flights, "carrier_code", "origin").select(
            terms.alias("terms"), *_TOTAL_COLUMNS
        )
    )
    effects = materialize(
        pair_totals.select(F.explode("terms").alias("term"), *_TOTAL_COLUMNS)
        .groupBy("term")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .withColumn("terms", F.array("term"))
    )
    overall_mean = (
        pair_totals.agg(*sum_columns(*_TOTAL_COLUMNS))
        .select(avg_delay_minutes())
        .first()[0]
        or 0.0
    )
    train_df = pair_totals.select(
        "terms",
        F.col("timed_flights").alias("weight"),
        (avg_delay_minutes() - overall_mean).alias("label"),
    ).union(effects.select("terms", F.lit(penalty), F.lit(0.0)))

    kind_and_code = F.split("term", ":", 2)
    return _fit_and_predict(effects, train_df).select(
        kind_and_code[0].alias("kind"),
        kind_and_code[1].alias("code"),
        F.col("timed_flights").alias("flights"),
        avg_delay_minutes(),
        (F.col("prediction") + overall_mean).alias("adjusted_minutes"),
    )


def _fit_and_predict(effects: DataFrame, train_df: DataFrame) -> DataFrame:
    """Fit one coefficient per term, with normal equations up to 4,096 terms, else iteratively."""
    term_count = effects.count()
    if term_count == 0:
        return effects.withColumn("prediction", F.lit(0.0))
    if not fits_broadcast(effects.select("term")):
        raise ValueError(
            f"every task needs all carrier and airport codes; raise {MAX_BROADCAST_BYTES_KEY}"
        )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=term_count
    )
    encode = encoder.fit(effects).transform
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, maxIter=10_000, tol=1e-15
    )
    return regression.fit(encode(train_df)).transform(encode(effects))
