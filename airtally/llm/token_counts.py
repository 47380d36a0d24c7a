"""Count tokens once per distinct text and cache the counts across runs."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob, has_data
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    sanitize_text,
)
from airtally.llm.tokenizer import TokenizerFile
from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import intermediate_tables, materialize_as_table

_CACHE_SCHEMA = "digest binary, n_tokens long"


class TokenCountCache:
    """A Parquet cache of token counts keyed by text SHA-256, partitioned by tokenizer version.

    The cache is append-only. Concurrent runs or a retry after a failure may write duplicate
    entries, which are harmless.
    """

    def __init__(self, spark: SparkSession, folder: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._tokenizer = tokenizer
        self._path = f"{folder}/tokenizer={tokenizer.version_digest}"

    def stored(self) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` entries for this tokenizer."""
        if not has_data(self._spark, self._path):
            return self._spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
        return self._spark.read.schema(_CACHE_SCHEMA).parquet(escape_glob(self._path))

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the cache-hit flag ``cached`` per row.

        Cache misses are deduplicated and tokenized, and their counts are appended to the cache. A
        null or empty text has zero bytes and zero tokens. Duplicate rows and rows with a null id
        are counted like any other.
        """
        texts = docs.select(
            F.struct(
                F.col("doc_id").cast("long").alias("id"), F.xxhash64("text")
            ).alias("row"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            sanitize_text(),
        )
        with intermediate_tables(self._spark) as materialize:
            row_digests = materialize(
                texts.select("row", "n_bytes", self._digest().alias("digest"))
            )
            cached_counts = (
                self.stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
            )
            distinct_digests = row_digests.groupBy("digest").agg(
                F.min("row").alias("row")
            )
            distinct_digests = materialize(
                distinct_digests.join(cached_counts, "digest", "left")
            )

            counts = distinct_digests.filter(F.col("n_tokens").isNotNull()).drop("row")
            counts = counts.withColumn("cached", F.lit(True))
            misses = distinct_digests.filter(F.col("n_tokens").isNull()).drop(
                "n_tokens"
            )
            if not misses.isEmpty():
                new_counts = materialize(
                    self._encode(texts.join(broadcast_if_small(misses), "row"))
                )
                new_counts.write.mode("append").parquet(self._path)
                counts = counts.unionByName(
                    new_counts.withColumn("cached", F.lit(False))
                )

            row_counts = join_lookup(row_digests, counts, "digest", spread_by="row")
            return materialize_as_table(
                row_counts.select(
                    F.col("row.id").alias("doc_id"), "n_bytes", "n_tokens", "cached"
                )
            )

    def _digest(self) -> Column:
        """Build the cache key, normalizing text only in ways that preserve its token count."""
        text = F.col("text")
        if self._tokenizer.drops_white_space:
            text = F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
        return F.unhex(F.sha2(text, 256))

    def _encode(self, misses: DataFrame) -> DataFrame:
        tokenizer = self._tokenizer

        def count_tokens(batches: Batches) -> Iterator[Columns]:
            for batch in split_batches(batches):
                yield batch["digest"], np.diff(tokenizer.encode(batch["text"])[1])

        return map_batches(
            misses.select("digest", "text"), count_tokens, _CACHE_SCHEMA
        ).distinct()
