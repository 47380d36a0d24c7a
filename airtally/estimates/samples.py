"""Deterministic sampling of flights."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.functions.draws import uniform_hash
from airtally.operators.aggregates import avg_delay_minutes
from airtally.operators.filters import DEFAULT_YEAR
from airtally.plans.delay_report import aggregate_carrier_delays
from airtally.session import run_concurrently
from airtally.sinks.files import write_csv
from airtally.sources.extracts import ExtractFolder
from airtally.sources.layouts import FLIGHT_FIELDS

DEFAULT_SEED = 1

# Uniquely identifies Parquet rows, including exact duplicates, regardless of scan partitioning.
ROW_ID_COLUMNS = ("flight_id", "_metadata.file_name", "_metadata.row_index")


def sample_extracts(
    flights: DataFrame,
    small_fraction: float = 0.1,
    tiny_fraction: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the small extract, flagging rows that are also in the tiny extract as ``in_tiny``.

    A single hash of the flight ID determines both, so the extracts are nested, rows with the same
    ID are sampled together, and membership is stable as the table grows.
    """
    sample_hash = uniform_hash(seed, "flight_id")
    return flights.filter(sample_hash < small_fraction).withColumn(
        "in_tiny", sample_hash < tiny_fraction
    )


def write_extracts(sampled_flights: DataFrame, folder: ExtractFolder) -> None:
    """Write both extracts as CSV to the paths the report runner expects for each size."""
    extracts = {"small": sampled_flights, "tiny": sampled_flights.filter("in_tiny")}
    writes = (
        partial(write_csv, df.select(*FLIGHT_FIELDS), folder.flights(size), header=True)
        for size, df in extracts.items()
    )
    run_concurrently(sampled_flights.sparkSession, writes)


def estimate_mean_delay(
    flights: DataFrame,
    year: str = DEFAULT_YEAR,
    fraction: float = 0.1,
    seed: int = DEFAULT_SEED,
    row_id_cols: Sequence[str] = ROW_ID_COLUMNS,
) -> DataFrame:
    """Estimate each carrier's mean delay for ``year``, sampling before any times are parsed."""
    totals = aggregate_carrier_delays(
        flights.filter(uniform_hash(seed, *row_id_cols) < fraction), year
    )
    sample_size = F.col("timed_flights")
    return totals.filter(sample_size > 0).select(
        "carrier_code", sample_size.alias("sampled_flights"), avg_delay_minutes()
    )
