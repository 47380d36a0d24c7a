"""Bin-pack documents into as few fixed-capacity shards as possible, keeping groups together."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.best_fit import (
    ShardAssignment,
    best_fit_decreasing,
    find_min_capacity,
)
from airtally.llm.skew import (
    SALT_BUCKETS,
    compute_block_offsets,
    bucket,
    exclusive_running_total,
)
from airtally.llm.tasks import unique_column_name
from airtally.operators.broadcasts import broadcast_if_small
from airtally.sinks.files import write_table
from airtally.workspace import Materializer, intermediate_tables, materialize_as_table

# Group sizes are rounded up to this many significant bits: exact up to 16 KiB, and at most 0.013%
# too high beyond that. This leaves fewer than 420,000 distinct sizes for any corpus, and only the
# count per size is collected to the driver for bin packing.
SIZE_BITS = 14

_BLOCKS = 1024


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: Sequence[str] = ("text",),
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing ones.

    A row's size is its text length in UTF-8 bytes plus one. Rows with the same ``group_by`` values
    share a shard, with null treated as an empty string. Groups are packed best-fit-decreasing into
    shards of ``capacity`` bytes; an oversized group gets its own shard. Pass ``shards`` instead to
    use the minimum capacity that fits that many shards; with few groups, some may stay unused.

    Slots are contiguous, zero-based row indices within a shard. Every row gets one, including
    duplicates and rows with a null id. The result is independent of input order and partitioning.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    group_col = unique_column_name(docs, "group")
    salt_col = unique_column_name(docs, "salt")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    salted = docs.withColumns(
        {
            group_col: _digest(group_by),
            salt_col: bucket(SALT_BUCKETS, "doc_id"),
            "size": size,
        }
    ).drop("shard", "slot")

    # Split each group into subgroups by salt, so no single task has to process a whole group.
    with intermediate_tables(docs.sparkSession) as materialize:
        subgroups = materialize(
            salted.groupBy(
                F.col(group_col).alias("group"), F.col(salt_col).alias("salt")
            ).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        )
        assigned = materialize(
            subgroups.join(
                _pack_groups(subgroups, capacity, shards, materialize), "group"
            )
        )
        slot_offsets = materialize_as_table(
            _compute_slot_offsets(assigned).toDF(group_col, salt_col, "shard", "slot")
        )

    row_index = (
        F.row_number().over(Window.partitionBy(group_col, salt_col).orderBy("doc_id"))
        - 1
    )
    with_slots = salted.join(slot_offsets, [group_col, salt_col]).withColumn(
        "slot", F.col("slot") + row_index
    )
    return with_slots.drop(group_col, salt_col)


def write_shards(assigned_docs: DataFrame, path: str) -> DataFrame:
    """Write the rows partitioned by ``shard`` and sorted by ``slot``."""
    return write_table(
        assigned_docs.orderBy("shard", "slot"), path, partition_by=["shard"]
    )


def _digest(columns: Sequence[str]) -> Column:
    hashes = [
        F.sha2(F.coalesce(F.col(name).cast("string"), F.lit("")), 256)
        for name in columns
    ]
    return F.unhex(F.concat(*hashes))


def _pack_groups(
    subgroups: DataFrame,
    capacity: int | None,
    shards: int | None,
    materialize: Materializer,
) -> DataFrame:
    """Return the ``block`` and ``shard`` assigned to each ``group``.

    Bin packing maps the n-th group of each size to a shard. Many groups can have the same size, so
    they are ranked block by block to avoid skew.
    """
    groups = materialize(
        subgroups.groupBy("group")
        .agg(_round_up(F.sum("bytes")).alias("size"))
        .withColumn("block", bucket(_BLOCKS, "group"))
    )
    size_counts = dict(
        zip(*groups.groupBy("size").count().toArrow().to_pydict().values())
    )
    assignments = best_fit_decreasing(
        size_counts, capacity or find_min_capacity(size_counts, shards)
    )
    columns = {
        n: pa.array([getattr(a, n) for a in assignments], pa.int64())
        for n in ShardAssignment._fields
    }
    assignments_df = materialize(
        subgroups.sparkSession.createDataFrame(pa.table(columns))
    )

    first_rank = F.col("first")
    stop_rank = F.col("stop")
    block_start = F.col("block_start")
    block_assignments = (
        compute_block_offsets(groups, ["size"], "block", F.lit(1))
        .join(broadcast_if_small(assignments_df), "size")
        .filter(
            (block_start < stop_rank)
            & (block_start + F.col("block_weight") > first_rank)
        )
    )
    return (
        groups.withColumn(
            "earlier", exclusive_running_total(F.lit(1), ["size", "block"], ["group"])
        )
        .join(block_assignments, ["size", "block"])
        .filter((block_start + F.col("earlier")).between(first_rank, stop_rank - 1))
        .select("group", "block", F.col("shard").cast("int"))
    )


def _round_up(size: Column) -> Column:
    unit = F.pow(2, F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))).cast(
        "long"
    )
    return size + F.pmod(-size, unit)


def _compute_slot_offsets(subgroups: DataFrame) -> DataFrame:
    """Return the first slot of each subgroup, keeping a group's subgroups contiguous."""
    row_count = F.col("rows")
    block_keys = ["shard", "block"]
    first_slot = F.col("block_start") + exclusive_running_total(
        row_count, block_keys, ["group", "salt"]
    )
    block_offsets = compute_block_offsets(subgroups, ["shard"], "block", row_count)
    return subgroups.join(block_offsets, block_keys).select(
        "group", "salt", "shard", first_slot
    )
