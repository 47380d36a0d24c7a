"""Community detection: find groups of airports whose flights mostly stay within the group.

The search optimizes modularity: the fraction of flights within communities, minus the fraction
expected in a random graph with the same weighted degrees. Like the Louvain method (Blondel et al.,
2008), it both merges communities and moves individual airports. Here all moves in an iteration are
applied simultaneously, so they can cancel out. Each iteration therefore evaluates several candidate
combinations of moves and keeps the one with the highest modularity.

Windows hold one aggregated row per airport and neighbouring community, regardless of flight volume.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtally.functions.draws import uniform_hash
from airtally.operators.aggregates import sum_columns
from airtally.operators.filters import drop_invalid_routes
from airtally.operators.ranking import argmax
from airtally.operators.reshaping import explode_rows
from airtally.workspace import Materializer, intermediate_tables, materialize


def detect_airport_communities(
    flights: DataFrame, min_gain: float = 0.003
) -> DataFrame:
    """Assign each airport to a ``community``, labelled by its busiest member.

    ``flights`` counts arrivals and departures, and ``inside_share`` is the fraction of them within
    the community. ``community_inside_share`` is the same fraction for the whole community. It
    always exceeds 0.5, because weaker communities are merged into their closest neighbours.
    Iteration stops when modularity improves by no more than ``min_gain``.
    """
    with intermediate_tables(flights.sparkSession) as store:
        search = _CommunitySearch(flights, min_gain, store)
        singletons = search.links.select(
            "airport", F.array("airport").alias("trials")
        ).distinct()
        assignment = search.climb(singletons)
        # Terminates because each iteration removes a community and climb() never creates one.
        while assignment.weakest is not None:
            assignment = search.climb(assignment.without_weakest())
        airports = materialize(assignment.airports)
    community_window = Window.partitionBy("community")
    return airports.select(
        "airport",
        argmax("airport", "flights", community_window).alias("community"),
        "flights",
        (F.col("inside") / F.col("flights")).alias("inside_share"),
        F.count("*").over(community_window).alias("community_airports"),
        "community_inside_share",
    )


@dataclass(frozen=True)
class _CommunityAssignment:
    # One row per airport: its community, its best individual move (``moved``), its community's best
    # positive-gain merge (``merged``), and the community ``closest`` to its own.
    airports: DataFrame
    modularity: float = 0.0
    # The community with the lowest share of internal flights, if that share is at most 0.5.
    weakest: str | None = None

    def trials(self, seed: int) -> DataFrame:
        """Build candidate assignments: all moves, half the moves, all merges, moves plus merges."""
        moved = F.col("moved")
        community = F.col("community")
        half_moved = F.when(uniform_hash(seed, "airport") < 0.5, moved).otherwise(
            community
        )
        # Look up each community's merge target from the airports that remain in it.
        combined = F.max(F.when(moved == community, F.col("merged"))).over(
            Window.partitionBy(moved)
        )
        candidates = F.array(moved, half_moved, "merged", F.coalesce(combined, moved))
        return self.airports.select("airport", candidates.alias("trials"))

    def without_weakest(self) -> DataFrame:
        """Merge the weakest community into its closest, and other weak ones if there is a gain."""
        community = (
            F.when(F.col("community") == self.weakest, F.col("closest"))
            .when(
                _is_weak_community() & (F.col("merged") != self.weakest),
                F.col("merged"),
            )
            .otherwise(F.col("community"))
        )
        return self.airports.select("airport", F.array(community).alias("trials"))


class _CommunitySearch:
    def __init__(self, flights: DataFrame, min_gain: float, store: Materializer):
        origin = F.col("origin")
        destination = F.col("destination")
        symmetric_edges = explode_rows(
            {"airport": origin, "partner": destination},
            {"airport": destination, "partner": origin},
        )
        routes = drop_invalid_routes(flights).groupBy(origin, destination).count()
        self.store = store
        self.links = store(
            routes.select(symmetric_edges, F.col("count").alias("flights"))
        )
        self.flight_ends = self.links.agg(F.sum("flights")).first()[0] or 1
        self.min_gain = min_gain

    def climb(self, initial_candidates: DataFrame) -> _CommunityAssignment:
        current = self._best_of(initial_candidates)
        for iteration in count():
            proposed = self._best_of(current.trials(seed=iteration))
            if proposed.modularity - current.modularity <= self.min_gain:
                return proposed if proposed.modularity > current.modularity else current
            current = proposed

    def _best_of(self, candidates: DataFrame) -> _CommunityAssignment:
        """Return the candidate assignment in ``trials`` with the highest modularity."""
        community_edges = (
            self.links.join(candidates.toDF("partner", "theirs"), "partner")
            .join(candidates, "airport")
            .select("*", F.posexplode("trials").alias("trial", "community"))
            .groupBy(
                "trial",
                "airport",
                "community",
                F.get("theirs", "trial").alias("target"),
            )
            .agg(*sum_columns("flights"))
        )
        airports = self.store(self._options(community_edges))
        # Decimal sums are order-independent, so the choice of trial is deterministic.
        null_model_term = F.sum(
            F.col("flights").cast("decimal(18, 0)") * F.col("home_size")
        )
        modularity = (
            F.sum("inside") - null_model_term / float(self.flight_ends)
        ) / self.flight_ends
        weak_community = F.when(_is_weak_community(), F.col("community"))
        scores = airports.groupBy("trial").agg(
            modularity.alias("modularity"),
            argmax(weak_community, -F.col("community_inside_share")),
        )
        best_trial, *metrics = scores.orderBy(
            F.desc("modularity"), "trial"
        ).first() or [0]
        return _CommunityAssignment(
            airports.filter(F.col("trial") == best_trial), *metrics
        )

    def _options(self, edges: DataFrame) -> DataFrame:
        """Compute each airport's totals and best move and merge from airport-to-community edges."""
        flights = F.col("flights")
        target = F.col("target")
        community = F.col("community")
        internal_flights = F.when(target == community, flights).otherwise(0)
        sum_specs = {
            "target_size": (flights, ["target"]),
            "own_size": (flights, ["community", "airport"]),
            "inside": (internal_flights, ["community", "airport"]),
            "home_size": (flights, ["community"]),
            "home_inside": (internal_flights, ["community"]),
            "exchanged": (flights, ["community", "target"]),
        }
        edges = edges.withColumns(
            {
                name: F.sum(value).over(Window.partitionBy("trial", *keys))
                for name, (value, keys) in sum_specs.items()
            }
        )
        target_size, own_size, inside, home_size, home_inside, exchanged = map(
            F.col, sum_specs
        )
        total_degree = self.flight_ends
        move_gain = (
            flights
            - inside
            - (target_size - home_size + own_size) / total_degree * own_size
        )
        merge_gain = exchanged - target_size / total_degree * home_size
        # Only merge the smaller community into the larger; otherwise they would just swap labels.
        is_larger = F.expr("(target_size, target) > (home_size, community)")

        def best_target(
            eligible: Column, score: Column, window: WindowSpec | None = None
        ) -> Column:
            return F.coalesce(
                argmax(F.when(eligible, target), score, window), community
            )

        community_window = Window.partitionBy("trial", "community")
        merge_cols = {
            "merged": best_target(
                (merge_gain > 0) & is_larger, merge_gain, community_window
            ),
            "closest": best_target(
                target != community, exchanged / target_size, community_window
            ),
        }
        by_airport = edges.withColumns(merge_cols).groupBy(
            "trial", community, "airport", *merge_cols
        )
        return by_airport.agg(
            *sum_columns("flights"),
            F.max(inside).alias("inside"),
            F.max(home_size).alias("home_size"),
            F.max(home_inside / home_size).alias("community_inside_share"),
            best_target(move_gain > 0, move_gain).alias("moved"),
        )


def _is_weak_community() -> Column:
    return F.col("community_inside_share") <= 0.5
