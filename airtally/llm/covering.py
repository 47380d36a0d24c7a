"""Find 64-bit fingerprints within a small Hamming distance of each other, with no false negatives.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit is
assigned a binary vector of length ``radius`` + 1. Every nonzero selector vector defines a mask of
the bits whose vectors have an odd dot product with it. Any ``radius`` vectors span a proper
subspace, so some selector is orthogonal to all of them. Its mask excludes all the differing bits,
so the pair collides under that mask.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import run_offsets, xxhash64
from airtally.llm.components import label_components
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import Batches, Columns, map_batches
from airtally.workspace import Materializer

ALL_BITS = (1 << 64) - 1

_ENTRY_SCHEMA = "node long, fingerprint long, mask long"


@lru_cache(maxsize=4096)
def covering_masks(radius: int, fixed: int = 0) -> np.ndarray:
    """Return int64 masks such that any ``radius`` bits outside ``fixed`` are cleared by some mask."""
    free_bits = np.array([bit for bit in range(64) if not fixed >> bit & 1], np.int64)
    shuffled_bits = free_bits[np.argsort(xxhash64(free_bits))].tolist()
    # Assign unit vectors first, so every mask keeps a free bit if at least radius + 1 are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bit_vectors = list(zip(shuffled_bits, cycle(vectors)))
    masks = {
        fixed
        | sum(
            1 << bit
            for bit, vector in bit_vectors
            if (vector & selector).bit_count() % 2
        )
        for selector in vectors
    }
    return np.array(sorted(masks), np.uint64).view(np.int64)


def find_hamming_links(
    fingerprints: DataFrame, radius: int, bucket_size: int, materialize: Materializer
) -> DataFrame:
    """Return a sparse edge list with the same connectivity as all pairs within ``radius`` bits.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values and their ``node``.
    Buckets larger than ``bucket_size`` are split by covering the bits in which their members may
    still differ. This loses no pairs and terminates because the free bits are eventually exhausted.
    """
    if not 0 <= radius <= 7 or bucket_size < 2 << radius:
        raise ValueError(
            "radius must be 0 to 7, and bucket_size at least 2 ** (radius + 1)"
        )
    masks = F.explode(F.lit(covering_masks(radius))).alias("mask")
    entries = fingerprints.select("node", "fingerprint", masks)
    searchable = []
    while True:
        masked_fingerprint = F.col("fingerprint").bitwiseAND(F.col("mask"))
        entries = entries.withColumn("bucket", F.xxhash64("mask", masked_fingerprint))
        oversized_buckets = materialize(
            entries.groupBy("bucket").count().filter(F.col("count") > bucket_size)
        )
        if oversized_buckets.isEmpty():
            break
        entries = join_lookup(entries, oversized_buckets, "bucket", spread_by="node")
        searchable.append(entries.filter(F.col("count").isNull()).drop("count"))
        to_refine = entries.filter(F.col("count").isNotNull())
        entries = materialize(
            map_batches(to_refine, partial(_refine_buckets, radius), _ENTRY_SCHEMA)
        )

    entries = reduce(DataFrame.unionByName, searchable, entries).drop("mask")
    buckets = entries.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        buckets, partial(_link_buckets, radius), "node long, neighbour long"
    )


def _refine_buckets(radius: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        nodes, fingerprints, masks = (
            batch[n].to_numpy() for n in ("node", "fingerprint", "mask")
        )
        for mask in np.unique(masks).tolist():
            refined_masks = covering_masks(radius, mask & ALL_BITS)
            members = np.flatnonzero(masks == mask)
            rows = np.repeat(members, len(refined_masks))
            yield nodes[rows], fingerprints[rows], np.tile(refined_masks, len(members))


def _link_buckets(radius: int, batches: Batches) -> Iterator[Columns]:
    """Compare all pairs in each bucket and emit a spanning forest of those within ``radius``."""
    for batch in _align_batches_to_buckets(batches):
        nodes = batch["node"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        fingerprints = fingerprints.view(np.uint64)
        bucket_offsets = run_offsets(batch["bucket"].to_numpy())
        bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
        rows = roots = np.arange(len(batch))
        for step in range(1, np.diff(bucket_offsets).max(initial=0)):
            rows = rows[rows + step < bucket_ends[rows]]
            matches = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + step])
                <= radius
            ]
            matches = matches[roots[matches] != roots[matches + step]]
            if len(matches):
                roots = label_components(
                    len(batch), roots[matches], roots[matches + step]
                )[roots]
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield nodes[non_roots], nodes[roots[non_roots]]


def _align_batches_to_buckets(batches: Batches) -> Batches:
    """Buffer each batch's last bucket, since it may continue in the next batch."""
    buffered = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        last_bucket_start = run_offsets(batch["bucket"].to_numpy())[-2]
        yield batch[:last_bucket_start]
        buffered = [batch[last_bucket_start:]]
    yield from buffered
