"""Find spellings in the aircraft register that likely refer to the same manufacturer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.text import all_present
from airtally.operators.components import connected_components
from airtally.operators.ranking import argmax
from airtally.workspace import materialize


def group_spellings(aircrafts: DataFrame) -> DataFrame:
    """Cluster spellings linked by shared models, using the most frequent as the canonical name."""
    with_manufacturer = aircrafts.filter(all_present("manufacturer"))
    model_spellings = (
        with_manufacturer.filter(all_present("model"))
        .select("model", "manufacturer")
        .distinct()
    )
    # Linking a model's spellings to one representative gives the same components as pairwise edges.
    representatives = model_spellings.groupBy("model").agg(
        F.min("manufacturer").alias("neighbour")
    )
    edges = model_spellings.join(representatives, "model").withColumnRenamed(
        "manufacturer", "node"
    )
    components = connected_components(edges).withColumnRenamed("node", "manufacturer")
    spellings = materialize(
        with_manufacturer.groupBy("manufacturer")
        .agg(F.count("*").alias("register_rows"))
        .join(components, "manufacturer", "left")
        .withColumn("component", F.coalesce("component", "manufacturer"))
    )
    groups = spellings.groupBy("component").agg(
        argmax("manufacturer", "register_rows").alias("group_name"),
        F.count("*").alias("group_spellings"),
        F.sum("register_rows").alias("group_rows"),
    )
    return spellings.join(groups, "component").drop("component")
