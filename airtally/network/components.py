"""Connected components of each carrier's route network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.dates import month_label, month_number
from airtally.functions.text import all_present
from airtally.operators.components import connected_components
from airtally.operators.filters import drop_invalid_routes, drop_cancelled
from airtally.operators.parsing import filter_valid_dates


def find_monthly_components(flights: DataFrame) -> DataFrame:
    """Find each airport's component per carrier and month, labelled by its lowest airport code."""
    graph_keys = ["carrier_code", "month"]
    operated = filter_valid_dates(
        drop_cancelled(drop_invalid_routes(flights)).filter(all_present("carrier_code"))
    )
    edges = operated.select("carrier_code", month_number(), "origin", "destination")
    members = connected_components(
        edges.toDF(*graph_keys, "node", "neighbour"), graph_keys
    )
    sizes = members.groupBy(*graph_keys, "component").agg(
        F.count("*").alias("component_airports")
    )
    return members.join(sizes, [*graph_keys, "component"]).select(
        "carrier_code",
        month_label(F.col("month")).alias("flight_month"),
        F.col("node").alias("airport"),
        "component",
        "component_airports",
    )
