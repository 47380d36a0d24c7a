"""Airport PageRank, weighted by flight count.

A dangling node (an airport without departures) distributes its score uniformly, as teleportation
does. The scores are therefore proportional to the solution of ``x = 1 + M x``, where ``M`` is the
damped transition matrix with dangling mass dropped, and no iteration needs a global sum.

Power iteration converges slowly when the graph is disconnected. Each round of iterations is
therefore extrapolated by least squares (restarted GMRES; Saad and Schultz, 1986), which needs about
a quarter as many iterations. Only the sums for that fit are collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.operators.aggregates import sum_columns
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.filters import drop_invalid_routes, drop_cancelled
from airtally.operators.reshaping import explode_rows
from airtally.workspace import materialize

_PASSES_PER_ROUND = 12
# Each airport's residual (inflow not yet added to its score or propagated), initially and per pass.
_INFLOW_COLUMNS = [f"inflow_{index}" for index in range(_PASSES_PER_ROUND + 1)]


def compute_airport_pagerank(
    flights: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each airport's departures, arrivals and PageRank ``score``. Scores sum to 1.

    Iterates until the relative error of every score is at most approximately ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"the damping must be at least 0 and below 1, not {damping}")
    operated = drop_cancelled(drop_invalid_routes(flights))
    routes = materialize(operated.groupBy("origin", "destination").count())
    zero, flight_count = F.lit(0), F.col("count")
    endpoints = explode_rows(
        {"airport": F.col("origin"), "departures": flight_count, "arrivals": zero},
        {"airport": F.col("destination"), "departures": zero, "arrivals": flight_count},
    )
    airports = materialize(
        routes.select(endpoints)
        .groupBy("airport")
        .agg(*sum_columns("departures", "arrivals"))
    )
    edges = routes.join(airports, F.col("origin") == F.col("airport")).select(
        "airport",
        "destination",
        (damping * flight_count / F.col("departures")).alias("share"),
    )
    return airports.join(
        _iterate_scores(airports.select("airport"), edges, tolerance), "airport"
    )


def _iterate_scores(
    airports: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    # Zero-weight self-loops preserve each airport's own columns across passes.
    self_loops = airports.withColumns(
        {"destination": F.col("airport"), "share": F.lit(0.0)}
    )
    transitions = broadcast_if_small(materialize(edges.unionByName(self_loops)))
    is_self_loop = F.col("airport") == F.col("destination")
    state_cols = [
        F.max(F.when(is_self_loop, F.col(name))).alias(name)
        for name in ["score", *_INFLOW_COLUMNS]
    ]

    state = airports.withColumns({"score": F.lit(0.0), _INFLOW_COLUMNS[0]: F.lit(1.0)})
    while True:
        for index in range(_PASSES_PER_ROUND):
            next_residual = F.sum(F.col(_INFLOW_COLUMNS[index]) * F.col("share")).alias(
                _INFLOW_COLUMNS[index + 1]
            )
            state = (
                state.join(transitions, "airport")
                .groupBy(F.col("destination").alias("airport"))
                .agg(*state_cols[: index + 2], next_residual)
            )
        state, max_residual, total_score = _settle(materialize(state))
        if max_residual <= tolerance:
            return state.select(
                "airport", (F.col("score") / total_score).alias("score")
            )


def _settle(pass_results: DataFrame) -> tuple[DataFrame, float, float]:
    """Add the residuals to the scores and return the new state, maximum residual and total score.

    The unweighted sum always converges, so extrapolation is used only if its residual is smaller.
    """
    candidates = [
        _apply_pass_weights(np.ones(_PASSES_PER_ROUND)),
        _apply_pass_weights(_fit_pass_weights(pass_results)),
    ]
    metrics = pass_results.agg(
        *(
            F.array(F.sum(F.abs(residual)), F.max(F.abs(residual)), F.sum(score))
            for score, residual in candidates
        )
    ).first()
    (_, max_residual, total_score), (score, residual) = min(
        zip(metrics, candidates), key=lambda pair: pair[0]
    )
    state = pass_results.select(
        "airport", score.alias("score"), residual.alias(_INFLOW_COLUMNS[0])
    )
    return state, max_residual or 0.0, total_score or 1.0


def _residual_reduction_exprs() -> list[str]:
    """Return SQL expressions for the reduction in the residual at each pass."""
    return [
        f"({before} - {after})"
        for before, after in zip(_INFLOW_COLUMNS, _INFLOW_COLUMNS[1:])
    ]


def _apply_pass_weights(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the score plus the weighted residual of each pass, and the remaining residual."""

    def weighted_sum(terms: list[str]) -> Column:
        return F.expr(
            " + ".join(
                f"{weight:.17e} * {term}" for weight, term in zip(weights, terms)
            )
        )

    return F.col("score") + weighted_sum(_INFLOW_COLUMNS), F.col(
        _INFLOW_COLUMNS[0]
    ) - weighted_sum(_residual_reduction_exprs())


def _fit_pass_weights(pass_results: DataFrame) -> np.ndarray:
    """Solve the normal equations for the weights that minimize the squared residual."""
    terms = pass_results.selectExpr(
        "*",
        f"posexplode(array({', '.join(_residual_reduction_exprs())})) AS (index, term)",
    )
    dot_products = (
        F.expr(f"sum(term * {other})")
        for other in [*_residual_reduction_exprs(), _INFLOW_COLUMNS[0]]
    )
    equations = np.zeros((_PASSES_PER_ROUND, _PASSES_PER_ROUND + 1))
    for index, *row in terms.groupBy("index").agg(*dot_products).collect():
        equations[index] = row
    gram, rhs = equations[:, :-1], equations[:, -1]
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1.0
    return (
        np.linalg.lstsq(gram / np.outer(norms, norms), rhs / norms, rcond=1e-14)[0]
        / norms
    )
