"""Detect near-duplicate documents by the Hamming distance between SimHash fingerprints."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtally.llm.arrays import bytes_of, lengths_to_offsets, split_words
from airtally.llm.components import connected_components
from airtally.llm.covering import find_hamming_links
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    select_texts,
)
from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import intermediate_tables, materialize_as_table

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    the XXH64 hash of more than half of the shingles, counting duplicates. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield batch["doc_id"], _simhash(batch["text"], shingle_words)

    return map_batches(
        select_texts(docs), fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints within Hamming distance ``radius`` are connected. They are deduplicated first, so
    exact duplicates add no search cost. Duplicate rows are preserved in the output. Rows with a
    null id create no edges and get a null component.
    """
    with intermediate_tables(fingerprints.sparkSession) as materialize:
        fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
        nodes = materialize(
            fingerprints.filter(F.col("doc_id").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        components = connected_components(
            find_hamming_links(nodes, radius, bucket_size, materialize), materialize
        )
        component_lookup = materialize(
            nodes.join(components, "node", "left")
            .filter((F.col("copies") > 1) | F.col("component").isNotNull())
            .select("fingerprint", F.coalesce("component", "node").alias("component"))
        )
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
        )
        return materialize_as_table(
            join_lookup(
                fingerprints, component_lookup, "fingerprint", spread_by="doc_id"
            ).select("doc_id", "fingerprint", component_id.alias("component_id"))
        )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Cluster documents and return each row's ``doc_id``, ``fingerprint`` and ``component_id``."""
    return cluster_fingerprints(compute_fingerprints(docs, shingle_words), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Deduplicate to one row per cluster, keeping the lowest id and preserving all columns.

    Texts with no words form a single cluster. Rows with a null id are always kept.
    """
    duplicates = materialize_as_table(
        find_near_duplicates(docs, shingle_words, radius)
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), F.min("component_id").alias("lowest"))
        .filter((F.col("rows") > 1) | (F.col("doc_id") != F.col("lowest")))
    )
    join_condition = docs["doc_id"] == duplicates["doc_id"]
    unique_docs = docs.join(
        broadcast_if_small(duplicates.select("doc_id")), join_condition, "left_anti"
    )
    repeated_canonical_ids = duplicates.filter(
        F.col("doc_id") == F.col("lowest")
    ).select("doc_id")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        broadcast_if_small(repeated_canonical_ids), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id"]))


def _simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    hashes, text_indices = _shingle_hashes(texts, shingle_words)
    # Build a per-text histogram of each hash byte, then derive the set-bit counts from it.
    histogram = partial(np.bincount, minlength=256 * len(texts))
    bit_counts = [
        histogram(text_indices * 256 + byte).reshape(-1, 256) @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(text_indices, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view(np.int64).ravel()


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's hash and the index of its source text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    word_bytes, offsets = bytes_of(pc.binary_join_element_wise(words, empty, space))
    bounds = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    positions = np.arange(len(words))
    first_words = np.flatnonzero(
        (positions + shingle_words <= bounds[text_indices + 1])
        | (positions == bounds[text_indices])
    )
    text_indices = text_indices[first_words]
    stops = (
        offsets[np.minimum(first_words + shingle_words, bounds[text_indices + 1])] - 1
    )
    data = word_bytes.tobytes()
    spans = zip(offsets[first_words].tolist(), stops.tolist())
    hashes = (xxh64_intdigest(data[start:stop], SEED) for start, stop in spans)
    return np.fromiter(hashes, np.uint64, len(first_words)), text_indices
