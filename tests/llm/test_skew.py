from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F

from airtally.llm.arrays import xxhash64
from airtally.llm.skew import (
    compute_block_offsets,
    join_lookup,
    exclusive_running_total,
)
from tests.builders import rows


def test_lookup_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, many_tasks
):
    lookup_df = spark.range(0, 100, 3).selectExpr("id AS key", "id + 1 AS value")
    skewed_df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 0, id) AS key")
    joined_df = join_lookup(skewed_df, lookup_df, "key", spread_by="id")
    actual = rows(
        joined_df.withColumn("task", F.spark_partition_id()),
        "id",
        "key",
        "value",
        "task",
    )
    lookup = dict(rows(lookup_df))
    assert [row[:3] for row in actual] == [
        (n, key, lookup.get(key)) for n, key in rows(skewed_df)
    ]
    assert (
        np.bincount([partition_id for *_, partition_id in actual]).max()
        < len(actual) / 5
    )


def test_running_totals_continue_across_blocks(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS scope", "id DIV 7 AS block")
    weight = F.col("id")
    block_keys = ["scope", "block"]
    running_total = F.col("block_start") + exclusive_running_total(
        weight, block_keys, ["id"]
    )
    with_offsets_df = df.join(
        compute_block_offsets(df, ["scope"], "block", weight), block_keys
    )
    assert rows(with_offsets_df.select("scope", "id", running_total)) == [
        (scope, *row)
        for scope in (0, 1)
        for row in zip(
            range(scope, 100, 2), accumulate(range(scope, 100, 2), initial=0)
        )
    ]


def test_numpy_xxhash64_matches_spark(spark):
    pairs_df = spark.range(-50, 50).selectExpr("id", "id * 99999999999999999 AS big")
    first, second, hashes = np.array(
        rows(pairs_df.withColumn("h", F.xxhash64("id", "big")))
    ).T.copy()
    np.testing.assert_array_equal(xxhash64(first, second), hashes)
