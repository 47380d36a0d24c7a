"""Infer the aircraft for flights with a missing or unknown tail number.

Such a flight leaves a gap in its aircraft's rotation: the aircraft arrives at the flight's origin
and next departs from its destination. Many gaps overlap on a busy route, so instead of a range
join with the flights, a sweep line over each day counts the gaps that are open at each second.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.clocks import DAY, HOUR
from airtally.functions.dates import epoch_period, scheduled_departure
from airtally.functions.text import all_present
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.hot_keys import (
    HOT_KEY_THRESHOLD,
    pair_consecutive_rows,
    mark_hot_keys,
)
from airtally.operators.parsing import filter_valid_times, filter_valid_dates
from airtally.operators.reshaping import explode_rows
from airtally.session import limit_rows_per_task
from airtally.workspace import materialize

MISSING_TAIL_VALUES = ("", "UNKNOWN")

_CARRIER_ROUTE_KEY = ("carrier_code", "origin", "destination")


def recover_tails(
    flights: DataFrame, longest_gap: int = DAY, hot_above: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Count ``candidates`` for each missing tail number, and recover it if the match is unique.

    An aircraft matches if the flight is scheduled strictly between two of its consecutive legs
    and connects their airports. Both legs must belong to the flight's carrier and be scheduled at
    most ``longest_gap`` seconds apart.
    """
    valid_flights = flights.filter(all_present(*_CARRIER_ROUTE_KEY))
    is_tail_missing = F.col("tail_number").isNull() | F.col("tail_number").isin(
        *MISSING_TAIL_VALUES
    )
    missing_tail_flights = materialize(
        _select_scheduled_departures(valid_flights.filter(is_tail_missing), "flight_id")
    )
    flagged_flights = mark_hot_keys(
        valid_flights.filter(~is_tail_missing), "tail_number", hot_above
    )
    # Most gaps start and end at the same airport. Only routes with a missing tail number can match.
    target_routes = broadcast_if_small(
        materialize(missing_tail_flights.select(*_CARRIER_ROUTE_KEY).distinct())
    )
    # The sweep expands each gap into two rows: a start event and an end event.
    with limit_rows_per_task(flights, copies=2):
        gaps = _find_rotation_gaps(
            _select_scheduled_departures(
                flagged_flights, "tail_number", "is_hot"
            ).distinct(),
            longest_gap,
        )
        matches = materialize(
            _open_gaps(
                gaps.join(target_routes, list(_CARRIER_ROUTE_KEY), "left_semi"),
                missing_tail_flights,
            )
        )
    return missing_tail_flights.join(
        broadcast_if_small(matches), [*_CARRIER_ROUTE_KEY, "due"], "left"
    ).select(
        "flight_id",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        "recovered_tail",
    )


def _select_scheduled_departures(flights: DataFrame, *keep: str) -> DataFrame:
    departure_time = scheduled_departure().alias("due")
    return filter_valid_times(filter_valid_dates(flights), ["sched_dep"]).select(
        *keep, *_CARRIER_ROUTE_KEY, departure_time
    )


def _find_rotation_gaps(legs: DataFrame, longest_gap: int) -> DataFrame:
    """Return the route and departure interval ``[opens, closes)`` linking consecutive legs."""
    order_cols = ["due", "origin", "destination", "carrier_code"]
    pairs = pair_consecutive_rows(
        legs, ["tail_number"], order_cols, epoch_period(F.col("due"), HOUR)
    )
    previous = F.col("previous")
    current = F.col("current")
    is_gap_in_range = (current.due - previous.due).between(2, longest_gap)
    return pairs.filter(
        is_gap_in_range & (previous.carrier_code == current.carrier_code)
    ).select(
        "tail_number",
        current.carrier_code.alias("carrier_code"),
        previous.destination.alias("origin"),
        current.origin.alias("destination"),
        (previous.due + 1).alias("opens"),
        current.due.alias("closes"),
    )


def _open_gaps(gaps: DataFrame, tailless: DataFrame) -> DataFrame:
    """Count the gaps open at the scheduled departure of each flight with a missing tail number.

    Window partitions hold at most one row per second. An aircraft's gaps never overlap, so the
    gap count equals the aircraft count. When only one gap is open, it has the latest end time of
    all gaps opened so far, so the running maximum gives its tail number.
    """
    gap_start = F.col("opens")
    gap_end = F.col("closes")
    days = F.explode(F.sequence(_epoch_day(gap_start), _epoch_day(gap_end - 1)))
    gap = F.struct("closes", "tail_number")
    start_event = {"due": gap_start, "change": F.lit(1), "gap": gap}
    end_event = {"due": gap_end, "change": F.lit(-1), "gap": gap}
    gap_events = gaps.withColumn("day", days).select(
        *_CARRIER_ROUTE_KEY, "day", explode_rows(start_event, end_event)
    )
    lookup_events = tailless.select(*_CARRIER_ROUTE_KEY, "due").withColumns(
        {"day": _epoch_day(F.col("due")), "asked": F.lit(True)}
    )
    per_second = (
        gap_events.unionByName(lookup_events, allowMissingColumns=True)
        .groupBy("due", "day", *_CARRIER_ROUTE_KEY)
        .agg(
            F.sum("change").alias("change"),
            *(F.max(name).alias(name) for name in ("gap", "asked"))
        )
    )
    running_window = Window.partitionBy("day", *_CARRIER_ROUTE_KEY).orderBy("due")
    candidate_count = F.sum("change").over(running_window)
    recovered_tail = F.when(
        candidate_count == 1, F.max("gap").over(running_window)["tail_number"]
    )
    running_counts = per_second.withColumns(
        {"candidates": candidate_count, "recovered_tail": recovered_tail}
    )
    matches = running_counts.filter(F.col("asked") & (F.col("candidates") > 0))
    return matches.select(*_CARRIER_ROUTE_KEY, "due", "candidates", "recovered_tail")


def _epoch_day(seconds: Column) -> Column:
    return epoch_period(seconds, DAY)
