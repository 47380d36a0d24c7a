"""Detect anomalous flight records by comparing their distance and times with a peer group.

Distance, scheduled duration and actual duration are compared within a route. Speed is compared
within an aircraft model and scheduled duration bucket, which also covers rarely flown routes.
Baselines use medians and quartiles, which are robust to outliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.functions.clocks import HOUR, elapsed_seconds, to_minutes
from airtally.functions.text import all_present
from airtally.operators.aggregates import exact_percentiles
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.joins import deduplicate_aircrafts
from airtally.operators.parsing import with_parsed_times, with_columns_once
from airtally.operators.reshaping import explode_rows
from airtally.workspace import materialize

_ROUTE_KEYS = ("origin", "destination")
_MODEL_AND_LENGTH_KEYS = ("model", "length_band")

# Maps each measure to the columns that define its peer groups.
PEER_GROUP_KEYS = {
    "miles": _ROUTE_KEYS,
    "scheduled_minutes": _ROUTE_KEYS,
    "actual_minutes": _ROUTE_KEYS,
    "miles_per_hour": _MODEL_AND_LENGTH_KEYS,
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Peers often have identical values, so set a minimum spread to avoid flagging small deviations.
_MIN_RELATIVE_SPREAD = 0.05
_MIN_ABSOLUTE_SPREAD = 5.0


def score_records(
    flights: DataFrame,
    aircrafts: DataFrame,
    threshold: float = 5.0,
    min_peers: int = 10,
) -> DataFrame:
    """Return every record with its most anomalous ``measure`` and that measure's ``score``.

    The score is a robust z-score: the absolute difference between ``observed`` and ``usual`` in
    robust standard deviations. Records above the threshold are flagged ``unusual``. A non-positive
    distance is invalid regardless of peers and scores at least twice the threshold. Any other
    record without a parseable measure that has enough peers gets a null score and flag.
    """
    df = _with_measures(flights, aircrafts)
    peer_stats = broadcast_if_small(materialize(_compute_peer_stats(df, min_peers)))
    for name in PEER_GROUP_KEYS:
        measure_stats = peer_stats.toDF(
            f"{name}_peers", f"{name}_usual", f"{name}_spread"
        )
        df = df.join(measure_stats, f"{name}_peers", "left")
    top_anomaly = F.greatest(
        *map(_score_deviation, PEER_GROUP_KEYS), _score_invalid_distance(2 * threshold)
    )
    score = F.col("worst.score")
    return with_columns_once(df, worst=top_anomaly).select(
        "flight_id",
        "flight_date",
        *_ROUTE_KEYS,
        "model",
        "worst.measure",
        "worst.observed",
        "worst.usual",
        score.alias("score"),
        (score > threshold).alias("unusual"),
    )


def _with_measures(flights: DataFrame, aircrafts: DataFrame) -> DataFrame:
    """Add the aircraft model, the measures as integers, and a peer group key for each measure."""
    unique_aircrafts = deduplicate_aircrafts(
        aircrafts.filter(all_present("tail_number", "model"))
    )
    model_lookup = broadcast_if_small(
        materialize(unique_aircrafts.select("tail_number", "model"))
    )
    scheduled_seconds = elapsed_seconds("sched_dep_s", "sched_arr_s")
    actual_seconds = elapsed_seconds("actual_dep_s", "actual_arr_s")
    df = with_columns_once(
        with_columns_once(with_parsed_times(flights), miles=_parse_raw_miles()),
        scheduled_minutes=to_minutes(scheduled_seconds).cast("bigint"),
        actual_minutes=to_minutes(actual_seconds).cast("bigint"),
        miles_per_hour=F.try_divide(F.col("miles") * HOUR, actual_seconds).cast(
            "bigint"
        ),
        # Short flights have a lower gate-to-gate speed. Bucket by scheduled duration, so that a
        # bad distance or actual time does not move the record to another peer group.
        length_band=F.floor(F.log2(scheduled_seconds)).cast("string"),
    ).join(model_lookup, "tail_number", "left")
    peer_keys = {
        f"{name}_peers": _peer_key(name, columns)
        for name, columns in PEER_GROUP_KEYS.items()
    }
    return df.withColumns(peer_keys)


def _parse_raw_miles() -> Column:
    """Parse the distance, keeping invalid values such as -1 so that they can be flagged."""
    return F.regexp_substr("distance", F.lit(r"^-?\d{1,12}(?=(\.\d*)?\z)")).cast(
        "bigint"
    )


def _peer_key(measure: str, columns: Sequence[str]) -> Column:
    return F.when(all_present(*columns), F.xxhash64(F.lit(measure), *columns))


def _compute_peer_stats(df: DataFrame, min_peers: int) -> DataFrame:
    """Compute the median and robust spread per peer group with at least ``min_peers`` values."""
    observations = df.select(
        explode_rows(
            *(
                {"peers": F.col(f"{name}_peers"), "value": F.col(name)}
                for name in PEER_GROUP_KEYS
            )
        )
    ).dropna()
    quartiles = exact_percentiles(observations, ["peers"], "value", [25, 50, 75])
    spread = F.greatest(
        (F.col("p75") - F.col("p25")) / _IQR_PER_STDDEV,
        F.col("p50") * _MIN_RELATIVE_SPREAD,
        F.lit(_MIN_ABSOLUTE_SPREAD),
    )
    return quartiles.filter(F.col("observations") >= min_peers).select(
        "peers", F.col("p50").alias("usual"), spread.alias("spread")
    )


def _score_deviation(measure: str) -> Column:
    score = F.abs(F.col(measure) - F.col(f"{measure}_usual")) / F.col(
        f"{measure}_spread"
    )
    return F.when(score.isNotNull(), _build_anomaly_struct(measure, score))


def _score_invalid_distance(score: float) -> Column:
    return F.when(
        F.col("miles") <= 0, _build_anomaly_struct("miles", F.lit(float(score)))
    )


def _build_anomaly_struct(measure: str, score: Column) -> Column:
    return F.struct(
        score.alias("score"),
        F.lit(measure).alias("measure"),
        F.col(measure).alias("observed"),
        F.col(f"{measure}_usual").alias("usual"),
    )
