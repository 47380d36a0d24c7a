"""Airport traffic metrics. Window partitions hold one aggregated row per airport or per year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.dates import flight_year
from airtally.functions.text import all_present, or_empty
from airtally.operators.filters import drop_cancelled
from airtally.operators.joins import deduplicate_airlines
from airtally.operators.parsing import filter_valid_dates
from airtally.operators.ranking import argmax
from airtally.plans.airport_report import busiest_first


def rank_airports_by_year(flights: DataFrame) -> DataFrame:
    """Return yearly departures, share and rank per airport, with prior-year rank and departures."""
    departures = (
        filter_valid_dates(drop_cancelled(flights))
        .groupBy(flight_year(), or_empty("origin"))
        .agg(F.count("*").alias("departures"))
    )
    year_window = Window.partitionBy("flight_year")
    ranked = departures.withColumns(
        {
            "share": F.col("departures") / F.sum("departures").over(year_window),
            "place": F.row_number().over(year_window.orderBy(*busiest_first())),
        }
    )
    prev_year_window = (
        Window.partitionBy("origin").orderBy("flight_year").rangeBetween(-1, -1)
    )
    return ranked.withColumns(
        {
            f"previous_{name}": F.max(name).over(prev_year_window)
            for name in ("place", "departures")
        }
    )


def compute_carrier_concentration(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Return each airport's top carrier and the Herfindahl index of carrier departure shares."""
    by_airport_carrier = drop_cancelled(
        flights.filter(all_present("origin", "carrier_code"))
    ).groupBy("origin", "carrier_code")
    total_departures = F.sum("count")
    airport_stats = (
        by_airport_carrier.count()
        .groupBy("origin")
        .agg(
            total_departures.alias("departures"),
            F.count("*").alias("carriers"),
            argmax("carrier_code", "count").alias("carrier_code"),
            (F.max("count") / total_departures).alias("top_share"),
            (F.sum(F.pow("count", 2)) / F.pow(total_departures, 2)).alias(
                "concentration"
            ),
        )
    )
    return airport_stats.join(
        deduplicate_airlines(airlines), "carrier_code", "left"
    ).select(
        "origin",
        "departures",
        "carriers",
        F.col("carrier_code").alias("top_carrier"),
        F.col("airline_name").alias("top_airline_name"),
        "top_share",
        "concentration",
    )
