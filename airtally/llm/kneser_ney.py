"""Per-language interpolated modified Kneser-Ney models over UTF-8 byte n-grams.

Estimation follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). Bytes need no vocabulary, and their n-grams repeat so often that map-side
aggregation leaves very little data to shuffle.

The model is stored in additive form. The log probability of a byte is the uniform log probability,
plus the log back-off weight of each of its known contexts, plus a gain for each known n-gram that
ends in it. Entries contribute independently, so the model can be split. The most frequent entries,
which cover nearly every byte, are broadcast as sorted arrays of bounded size. The rest are joined
to the few texts that need them; because they are rare, none of them is a hot key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    SLICE_ROWS,
    to_list_array,
    bytes_of,
    lengths_to_offsets,
    run_offsets,
    xxhash64,
)
from airtally.llm.families import (
    content_hash,
    find_duplicates,
    keep_cluster_representatives,
)
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    sanitize_text,
)
from airtally.operators.aggregates import sum_columns
from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import intermediate_tables, materialize_as_table

# Text boundary markers: two bytes that never occur in UTF-8.
BEGIN, END = 0xFE, 0xFF
UNIFORM_BITS = 8

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_GRAMS_PER_STEP = 1 << 21
_DIRECTORY_BITS = 21


def select_language_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``text`` and a numeric ``language`` key. A null ``lang`` is a separate language."""
    return docs.select(
        F.xxhash64("lang").alias("language"), sanitize_text(), *extra_cols
    )


@dataclass(frozen=True)
class SortedEntries:
    """A lookup table of ascending 64-bit hashes and their weights in bits.

    ``complete`` is true if the table holds every entry of the model.
    """

    order: int
    hashes: np.ndarray
    weights: np.ndarray
    complete: bool

    def saved_bits(self, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        """Compute the bits that these entries save per text, relative to a uniform model.

        ``batch`` is a slice of the output of ``select_language_texts``. The result has two rows:
        one for the highest order and one for all lower orders combined. Also returns each text's
        hashes that are missing from the table, once per occurrence.
        """
        savings = np.zeros((2, len(batch)))
        misses = [np.empty((2, 0), np.int64)]
        for language, ngrams, row_idx in _extract_ngrams(batch, self.order):
            packed_keys = np.sort(ngrams << _ROW_BITS | row_idx)
            ngrams, row_idx = packed_keys >> _ROW_BITS, packed_keys & (SLICE_ROWS - 1)
            for group_idx, orders in enumerate(
                [[self.order], range(self.order - 1, 0, -1)]
            ):
                weights, group_misses = self._settle(
                    language, ngrams >> 8 * group_idx, orders
                )
                savings[group_idx] += np.bincount(row_idx, weights, len(batch))
                misses += [
                    np.stack([row_idx[positions], hashes])
                    for positions, hashes in group_misses
                ]
        row_idx, hashes = np.hstack(misses)
        offsets = lengths_to_offsets(np.bincount(row_idx, minlength=len(batch)))
        return savings, to_list_array(hashes[np.argsort(row_idx)], offsets)

    def _settle(
        self, language: np.ndarray, ngrams: np.ndarray, orders: Sequence[int]
    ) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return each n-gram's summed weights, and the positions and hashes of lookup misses."""
        weights = self._weigh(language, ngrams, orders)
        misses = []
        unresolved_idx = np.flatnonzero(np.isnan(weights))
        weights[unresolved_idx] = 0
        for byte_shift, order in enumerate(orders):
            for hashes in _hash_ngrams(
                language, ngrams[unresolved_idx] >> 8 * byte_shift, order
            ):
                entry_weights = self._look_up(hashes)
                weights[unresolved_idx] += np.nan_to_num(entry_weights)
                if not self.complete:
                    misses.append(
                        (
                            unresolved_idx[np.isnan(entry_weights)],
                            hashes[np.isnan(entry_weights)],
                        )
                    )
        return weights, misses

    def _weigh(
        self, language: np.ndarray, ngrams: np.ndarray, orders: Sequence[int]
    ) -> np.ndarray:
        """Sum the weights across ``orders``, looking up each distinct n-gram once.

        Expects sorted n-grams, whose suffixes are then sorted as well.
        """
        runs = run_offsets(ngrams)
        ngrams = ngrams[runs[:-1]]
        weights = (
            self._weigh(language, ngrams >> 8, orders[1:])
            if orders[1:]
            else np.float64(0)
        )
        weights = sum(
            map(self._look_up, _hash_ngrams(language, ngrams, orders[0])), weights
        )
        return np.repeat(weights, np.diff(runs))

    def _look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's weight, or NaN if it is missing.

        Probes linearly from an offset indexed by the leading bits; the first probe usually hits.
        """
        if not len(self.hashes):
            return np.full(len(hashes), np.nan)
        positions = self._starts.take(hashes >> (64 - _DIRECTORY_BITS))
        pending_idx = np.flatnonzero(self.hashes.take(positions, mode="clip") < hashes)
        while len(pending_idx):
            positions[pending_idx] += 1
            pending_idx = pending_idx[positions[pending_idx] < len(self.hashes)]
            pending_idx = pending_idx[
                self.hashes[positions[pending_idx]] < hashes[pending_idx]
            ]
        is_match = self.hashes.take(positions, mode="clip") == hashes
        return np.where(is_match, self.weights.take(positions, mode="clip"), np.nan)

    @cached_property
    def _starts(self) -> np.ndarray:
        prefixes = np.arange(1 << _DIRECTORY_BITS) << (64 - _DIRECTORY_BITS)
        return np.searchsorted(self.hashes, prefixes).astype(np.int32)


@dataclass(frozen=True)
class KneserNeyModel:
    """In-memory ``common`` entries, plus a ``rare`` table of ``hash``, ``weight`` and ``order``."""

    common: SortedEntries
    rare: DataFrame


def train(
    docs: DataFrame,
    order: int = 5,
    min_frequency: int = 2,
    common_entries: int = 1 << 21,
    copies: DataFrame | None = None,
) -> KneserNeyModel:
    """Count the n-grams in ``text`` per ``lang`` and estimate the model.

    An n-gram that occurs fewer than ``min_frequency`` times gives its whole count to the back-off
    weight. Otherwise gibberish would score as likely under a model trained on it. For the same
    reason, each cluster of exact or near duplicates is counted once. Pass the result of
    ``find_duplicates`` on ``docs`` as ``copies`` to avoid recomputing it.

    At most ``common_entries`` entries, of 12 bytes each, are collected to the driver. This limit
    does not affect scores.
    """
    if not 2 <= order <= 6:
        raise ValueError("order must be 2 to 6")
    schema = "language long, gram long, uses long"
    with intermediate_tables(docs.sparkSession) as materialize:
        copies = find_duplicates(docs, materialize) if copies is None else copies
        texts = keep_cluster_representatives(
            select_language_texts(docs, content_hash()), copies
        )
        partial_counts = map_batches(texts, partial(_count_ngrams, order), schema)
        counts = materialize(
            partial_counts.groupBy("language", "gram").agg(*sum_columns("uses"))
        )
        adjusted = materialize(_adjusted_counts(counts, order))
        discounts = broadcast_if_small(materialize(_compute_discounts(adjusted)))
        estimates = materialize(
            _estimate_probabilities(
                adjusted.join(discounts, ["language", "order"]), min_frequency
            )
        )
        entries = materialize_as_table(
            _build_entries(estimates, order).filter(F.col("weight") != 0)
        )

    # Bucket entries by the bit length of their frequency, and take whole buckets, highest first.
    freq_bucket = F.length(F.bin("uses"))
    remaining = common_entries
    max_rare_bucket = 0
    for bucket_id, bucket_size in sorted(
        entries.groupBy(freq_bucket).count().collect(), reverse=True
    ):
        if (remaining := remaining - bucket_size) < 0:
            max_rare_bucket = bucket_id
            break
    common = (
        entries.filter(freq_bucket > max_rare_bucket)
        .select("hash", "weight")
        .orderBy("hash")
        .toArrow()
    )
    hashes, weights = (column.to_numpy() for column in common.columns)
    rare = entries.filter(freq_bucket <= max_rare_bucket).drop("uses")
    return KneserNeyModel(
        SortedEntries(order, hashes, weights, max_rare_bucket == 0), rare
    )


def _extract_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of (language, n-grams, row indices), with one n-gram per byte and end marker.

    Each n-gram is packed into a little-endian integer.
    """
    languages = batch["language"].to_numpy()
    for language in np.unique(languages)[:, None]:
        row_idx = np.flatnonzero(languages == language)
        data, offsets = bytes_of(batch["text"].take(row_idx))
        markers = np.tile([END] + [BEGIN] * (order - 1), len(offsets))
        padded = np.pad(np.insert(data, np.repeat(offsets, order), markers)[1:], (0, 8))
        window_row_idx = np.repeat(row_idx.astype(np.int16), np.diff(offsets) + order)
        windows = np.ndarray(len(window_row_idx), "<i8", padded, strides=(1,))
        is_target = padded[order - 1 :][: len(window_row_idx)] != BEGIN
        for start in range(0, len(window_row_idx), _GRAMS_PER_STEP):
            chunk = slice(start, start + _GRAMS_PER_STEP)
            ngrams = windows[chunk] & ((1 << 8 * order) - 1)
            yield language, ngrams[is_target[chunk]], window_row_idx[chunk][
                is_target[chunk]
            ]


def _count_ngrams(order: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, _GRAMS_PER_STEP):
        for language, ngrams, _ in _extract_ngrams(batch, order):
            ngrams.sort()
            runs = run_offsets(ngrams)
            yield np.repeat(language, len(runs) - 1), ngrams[runs[:-1]], np.diff(runs)


def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Compute counts for all orders.

    Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    """
    counts_by_order = []
    counts = counts.withColumn("count", F.col("uses"))
    for length in range(order, 0, -1):
        counts_by_order.append(counts.withColumn("order", F.lit(length)))
        by_suffix = counts.groupBy("language", F.shiftright("gram", 8).alias("gram"))
        counts = by_suffix.agg(*sum_columns("uses"), F.count("*").alias("count"))
    return reduce(DataFrame.unionByName, counts_by_order)


def _compute_discounts(adjusted: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the counts of counts 1 to 4."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        is_valid = (estimate > 0) & (estimate < k)
        discounts.append(
            F.when(is_valid, estimate).otherwise(fallback).alias(f"discount_{k}")
        )
    return adjusted.groupBy("language", "order").agg(*discounts)


def _estimate_probabilities(adjusted: DataFrame, min_frequency: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``back_off``.

    At most 256 distinct bytes can follow a context, which bounds the window partition size.
    """
    count = F.col("count")
    discount = (
        F.when(F.col("uses") < min_frequency, count)
        .when(count == 1, F.col("discount_1"))
        .when(count == 2, F.col("discount_2"))
        .otherwise(F.col("discount_3"))
    )
    context_window = Window.partitionBy("language", "order", "context")
    total = F.sum(count).over(context_window)
    return adjusted.withColumn(
        "context", F.expr("gram % shiftleft(1L, 8 * (order - 1))")
    ).select(
        "language",
        "order",
        "gram",
        "context",
        "uses",
        F.sum("uses").over(context_window).alias("context_uses"),
        ((count - discount) / total).alias("share"),
        (F.sum(discount).over(context_window) / total).alias("back_off"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("first_of_context"),
    )


def _build_entries(estimates: DataFrame, order: int) -> DataFrame:
    """Convert estimates to additive entries with ``hash``, ``weight``, ``order`` and ``uses``."""

    def build_entry_columns(
        key: Column, factor: Column, frequency_col: str
    ) -> list[Column | str]:
        return [
            F.xxhash64("language", key),
            F.log2(factor).cast("float"),
            "order",
            frequency_col,
        ]

    entries, lower_order = [], None
    back_off_prob = F.col("back_off") * F.col("lower")
    probability = F.col("share") + back_off_prob
    for length in range(1, order + 1):
        ngrams, (gain_tag, back_off_tag) = estimates.filter(
            F.col("order") == length
        ), _key_tags(length)
        back_off_cols = build_entry_columns(
            back_off_tag + F.col("context"), F.col("back_off"), "context_uses"
        )
        entries.append(ngrams.filter("first_of_context").select(back_off_cols))
        if lower_order is None:
            ngrams = ngrams.withColumn("lower", F.lit(2.0**-UNIFORM_BITS))
        else:
            ngrams = ngrams.withColumn("ending", F.shiftright("gram", 8))
            ngrams = ngrams.join(lower_order, ["language", "ending"])
        gain_cols = build_entry_columns(
            gain_tag + F.col("gram"), probability / back_off_prob, "uses"
        )
        entries.append(ngrams.select(gain_cols))
        lower_order = ngrams.select("language", "gram", probability).toDF(
            "language", "ending", "lower"
        )
    return reduce(DataFrame.union, entries).toDF("hash", "weight", "order", "uses")


def _hash_ngrams(
    language: np.ndarray, ngrams: np.ndarray, order: int
) -> list[np.ndarray]:
    """Return the lookup hashes for the n-grams' gains and their contexts' back-off weights."""
    contexts = ngrams & ((1 << 8 * (order - 1)) - 1)
    return [
        xxhash64(language, tag + key)
        for tag, key in zip(_key_tags(order), (ngrams, contexts))
    ]


def _key_tags(order: int) -> tuple[int, int]:
    """Return the gain and back-off tags, which encode order and entry type in a key's top byte."""
    return 2 * order << 56, (2 * order + 1) << 56
