"""Cluster exact and near duplicates within each language, using MinHash over three-word shingles."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    dictionary_encode,
    run_offsets,
    split_words,
    xxhash64,
)
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    sanitize_text,
)
from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import Materializer

BUCKETS, HASHES_PER_BUCKET = 16, 4
# Sketches differ in about 32 bits for unrelated texts, and about 21 at a Jaccard similarity of 1/3.
MAX_HAMMING_DISTANCE = 21

_MULTIPLIERS = xxhash64(np.arange(BUCKETS * HASHES_PER_BUCKET)).astype(np.uint32) | 1


def content_hash() -> Column:
    """Hash the language and text, to distinguish rows with duplicate or missing ids."""
    return F.xxhash64("lang", F.lit(0), "text").alias("content")


def find_duplicates(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the ``content`` hash of each duplicate, with ``leads`` marking cluster representatives.

    A text is superseded by the minimum sketch in any of its buckets if that sketch is within
    ``MAX_HAMMING_DISTANCE`` of its own. Every cluster therefore has a representative, and rarely
    more than one. A representative with only one row may be omitted.
    """
    texts = docs.select(
        content_hash(), F.xxhash64("lang").alias("language"), sanitize_text()
    )
    signatures = materialize(
        map_batches(
            texts, _compute_signatures, "content long, sketch long, buckets array<long>"
        )
    )
    sketches = materialize(
        signatures.groupBy("sketch").agg(
            F.min("content").alias("first"),
            F.min_by("buckets", "content").alias("buckets"),
            F.count("*").alias("rows"),
        )
    )
    duplicates = materialize(
        sketches.join(_find_duplicate_sketches(sketches, materialize), "sketch", "left")
        .filter((F.col("rows") > 1) | F.col("follows"))
        .select("sketch", "first", "follows")
    )
    is_representative = F.col("follows").isNull() & (F.col("content") == F.col("first"))
    return materialize(
        join_lookup(
            signatures.select("content", "sketch").distinct(),
            duplicates,
            "sketch",
            "content",
        )
        .filter(F.col("first").isNotNull())
        .select("content", is_representative.alias("leads"))
    )


def keep_cluster_representatives(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Keep one row per duplicate cluster. All other columns must be determined by ``content``."""
    non_duplicates = df.join(
        broadcast_if_small(duplicates.select("content")), "content", "left_anti"
    )
    representatives = broadcast_if_small(duplicates.filter("leads").select("content"))
    return non_duplicates.union(
        df.join(representatives, "content", "left_semi").distinct()
    )


def _find_duplicate_sketches(
    sketches: DataFrame, materialize: Materializer
) -> DataFrame:
    bucketed = sketches.select("sketch", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bucketed.groupBy("bucket")
        .agg(F.min("sketch").alias("lowest"), F.count("*").alias("sketches"))
        .filter(F.col("sketches") > 1)
        .drop("sketches")
    )
    distance = F.bit_count(F.col("sketch").bitwiseXOR(F.col("lowest")))
    return (
        join_lookup(bucketed, shared_buckets, "bucket", spread_by="sketch")
        .filter(distance.between(1, MAX_HAMMING_DISTANCE))
        .select("sketch", F.lit(True).alias("follows"))
        .distinct()
    )


def _compute_signatures(batches: Batches) -> Iterator[Columns]:
    """Compute each text's sketch (one bit per MinHash value) and LSH buckets."""
    for batch in split_batches(batches):
        min_hashes = xxhash64(batch["language"].to_numpy(), _min_hashes(batch["text"]))
        sketches = np.bitwise_or.reduce(
            (min_hashes & 1) << np.arange(len(min_hashes))[:, None]
        )
        buckets = xxhash64(
            *min_hashes.reshape(HASHES_PER_BUCKET, BUCKETS, -1)
        ).T.ravel()
        yield batch["content"], sketches, to_list_array(
            buckets, BUCKETS * np.arange(len(batch) + 1)
        )


def _min_hashes(texts: pa.Array) -> np.ndarray:
    """Return the MinHash matrix, with one row per hash function and one column per text.

    A shingle starts at every word and is truncated at the end of the text.
    """
    words, text_indices = split_words(texts)
    codes, vocabulary = dictionary_encode(words.cast(pa.large_binary()))
    hashes = map(xxh64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    words = np.fromiter(hashes, np.uint64, len(vocabulary))[codes]
    shingles = words * GOLDEN_RATIO_64
    for offset in (1, 2):
        shingles[:-offset] += words[offset:] * (
            text_indices[offset:] == text_indices[:-offset]
        )
        shingles *= GOLDEN_RATIO_64
    shingles = (shingles >> 32).astype(np.uint32)
    text_starts = run_offsets(text_indices)[:-1]
    min_hashes = np.zeros((len(_MULTIPLIERS), len(texts)), np.int64)
    for row, multiplier in zip(min_hashes, _MULTIPLIERS):
        row[text_indices[text_starts]] = np.minimum.reduceat(
            shingles * multiplier, text_starts
        )
    return min_hashes
