import pytest
from pyspark.sql import functions as F

from airtally.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONF, map_batches, map_groups
from airtally.session import temporary_settings
from tests.builders import rows


def texts(spark, n_rows, text_length):
    return spark.range(n_rows, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("x"), text_length)
    )


def collect_batch_lengths(docs):
    lengths_df = map_batches(
        docs, lambda batches: ([[len(batch)]] for batch in batches), "n long"
    )
    return [row.n for row in lengths_df.collect()]


@pytest.mark.parametrize(
    "size, expected",
    [(10, [9]), (BATCH_BYTES // 4, [4, 4, 1]), (BATCH_BYTES + 1, [1] * 9)],
)
def test_batches_respect_byte_limit_and_isolate_oversized_rows(spark, size, expected):
    assert collect_batch_lengths(texts(spark, 9, size)) == expected


def test_respects_batch_limit_from_session_config(spark):
    with temporary_settings(spark, {BATCH_BYTES_CONF: "2000"}):
        assert collect_batch_lengths(texts(spark, 5, 1000)) == [2, 2, 1]


def test_map_groups_passes_multi_batch_group_in_one_call(spark):
    docs = texts(spark, 9, BATCH_BYTES // 2).withColumn("group", F.col("id") % 2)
    assert rows(
        map_groups(docs, ["group"], lambda group: [[len(group)]], "n long")
    ) == [(4,), (5,)]
