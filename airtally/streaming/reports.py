"""Streaming versions of the three standard reports.

They reuse the batch reports' transformations. Only the first aggregation is stateful, with one row
per airport, carrier or aircraft, so state does not grow with the number of flights and late
records are never dropped.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtally.functions.text import or_empty
from airtally.operators.aggregates import avg_delay_by_code
from airtally.operators.broadcasts import broadcast_if_small
from airtally.operators.filters import DEFAULT_YEAR, DEFAULT_COUNTRY, of_country
from airtally.operators.joins import deduplicate_aircrafts, deduplicate_airlines
from airtally.operators.ordering import number_rows
from airtally.plans import aircraft_report, airport_report, delay_report
from airtally.sinks.versioned import UpsertTable, VersionedTable
from airtally.streaming.job import StreamingJob
from airtally.workspace import materialize


class AirportRanking(StreamingJob):
    """Ranks airports by departures in ``year`` and publishes the top three to ``report_path``."""

    def __init__(self, spark: SparkSession, folder: str, year: str = DEFAULT_YEAR):
        super().__init__(spark, folder)
        self.year = year
        self.report_path = f"{folder}/top-airports.txt"
        schema = "origin string, departures bigint"
        self._departures = VersionedTable(spark, f"{folder}/departures", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        counts = airport_report.count_yearly_departures(stream, self.year)
        return {
            "departures": counts.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        ranked = number_rows(
            self._departures.snapshot(), airport_report.busiest_first(), "place"
        )
        return ranked.withColumn("place", F.col("place").cast("int"))

    def _publish(self, departures: DataFrame, batch_id: int) -> None:
        self._departures.write(departures, batch_id)
        top_airports = airport_report.top_airports(self._departures.at(batch_id))
        airport_report.publish(top_airports, self.report_path)


class AirlineDelays(StreamingJob):
    """Maintains the mean delay per carrier for the given year and country."""

    def __init__(
        self,
        airlines: DataFrame,
        folder: str,
        year: str = DEFAULT_YEAR,
        country: str = DEFAULT_COUNTRY,
    ):
        super().__init__(airlines.sparkSession, folder)
        self.year = year
        self._airlines = of_country(airlines, country)
        schema = "carrier_code string, airline_name string, pairs bigint, avg_delay_minutes double"
        self._delays = VersionedTable(self.spark, f"{folder}/delays", schema)

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        totals = delay_report.aggregate_carrier_delays(stream, self.year)
        return {
            "delays": totals.writeStream.outputMode("complete").foreachBatch(
                self._publish
            )
        }

    def result(self) -> DataFrame:
        return self._delays.snapshot()

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        # Materialize first: state is committed only if the whole batch is consumed, which a join
        # does not guarantee.
        self._delays.write(
            avg_delay_by_code(materialize(totals), self._airlines), batch_id
        )


class PopularAircraft(StreamingJob):
    """Maintains the most used aircraft models for each airline in ``country``, one row per rank.

    State holds one row per tail number these airlines fly, and each batch emits only changed rows.
    Counts never decrease, so the new top k can be computed from the previous top k and those rows.
    The exception is when a ranked aircraft moves to another airline: the previous airline's entire
    fleet is then re-ranked.
    """

    _TAIL = "tail_number string, manufacturer string, model string, flights bigint"

    def __init__(
        self,
        airlines: DataFrame,
        aircrafts: DataFrame,
        folder: str,
        country: str = DEFAULT_COUNTRY,
        k: int = aircraft_report.TOP_AIRCRAFT,
    ):
        super().__init__(airlines.sparkSession, folder)
        self.k = k
        self.country = country
        country_airlines = deduplicate_airlines(of_country(airlines, country))
        self._airlines = broadcast_if_small(materialize(country_airlines))
        self._register = materialize(deduplicate_aircrafts(aircrafts))
        self._tails = UpsertTable(
            self.spark,
            f"{folder}/tails",
            f"airline_name string, {self._TAIL}",
            ["tail_number"],
        )
        self._top = VersionedTable(
            self.spark,
            f"{folder}/top-models",
            f"airline_name string, place int, {self._TAIL}",
        )

    def writers(self, stream: DataFrame) -> Mapping[str, DataStreamWriter]:
        counts = (
            stream.select(or_empty("carrier_code"), or_empty("tail_number"))
            .join(self._airlines, "carrier_code")
            .groupBy("tail_number")
            .agg(
                F.max("airline_name").alias("airline_name"),
                F.sum("listings").alias("flights"),
            )
        )
        return {
            "tails": counts.writeStream.outputMode("update").foreachBatch(self._publish)
        }

    def result(self) -> DataFrame:
        return self._top.snapshot()

    def _publish(self, counts: DataFrame, batch_id: int) -> None:
        registered = self._register.join(
            broadcast_if_small(materialize(counts)), "tail_number"
        )
        weighted_flights = F.col("flights") * F.col("listings")
        changed = materialize(
            registered.withColumn("flights", weighted_flights).drop("listings")
        )
        self._tails.upsert(changed, batch_id)

        owners = changed.select("tail_number", F.col("airline_name").alias("owner"))
        prev_top = self._top.at(batch_id - 1).join(owners, "tail_number", "left")
        unchanged = prev_top.filter(F.col("owner").isNull()).drop("owner", "place")
        candidates = changed.unionByName(unchanged)
        to_rerank = prev_top.filter(F.col("owner") != F.col("airline_name")).select(
            "airline_name"
        )
        if not to_rerank.isEmpty():
            fleets = self._tails.read().join(
                broadcast_if_small(to_rerank), "airline_name", "semi"
            )
            candidates = candidates.unionByName(fleets)
        candidates = candidates.withColumn("country", F.lit(self.country))
        self._top.write(
            aircraft_report.top_models(candidates, self.k).drop("country"), batch_id
        )
