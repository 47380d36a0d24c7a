"""Filter out documents that are too short, repetitive, or perplexity outliers in their language."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm import kneser_ney
from airtally.llm.arrays import bytes_of, dictionary_encode, distinct, split_words
from airtally.llm.families import (
    content_hash,
    find_duplicates,
    keep_cluster_representatives,
)
from airtally.llm.kneser_ney import UNIFORM_BITS, KneserNeyModel, select_language_texts
from airtally.llm.skew import join_lookup
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    unique_column_name,
)
from airtally.operators.broadcasts import broadcast_if_small
from airtally.workspace import Materializer, intermediate_tables, materialize_as_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# With only two texts, there is no way to tell which is the outlier.
_MIN_TEXTS_FOR_MEDIAN = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = ", ".join(
    [
        "row struct<id: long, content: long>",
        "saved_longest double, saved_shorter double, missed array<long>",
        *(f"{name} long" for name in ("language", "n_bytes", "n_spoken", *COUNTS)),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text needs at least ``min_words`` words, at most ``max_repeat_percent`` percent of which may
    be in repeated trigrams.

    A language's bounds lie ``fence`` interquartile ranges beyond the quartiles of its texts' log
    perplexities. That distance is at least ``margin`` times the median, so nothing is dropped from
    a homogeneous corpus. A language with fewer than ``min_documents`` distinct valid texts uses its
    own median with quartile-to-median ratios pooled across all languages. A language with only one
    or two texts has no bounds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    margin: float = 0.2
    min_documents: int = 20


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Compute quality metrics for each row's ``text`` and apply the rules per ``lang``.

    If ``model`` is omitted, one is trained on ``docs``. Words are delimited by ASCII whitespace.
    In addition to ``doc_id``, the result has:

    - ``n_words``, ``word_chars`` (code points in those words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in any trigram that occurs more than once;
    - ``base_failed``: too few words, as in a null or empty text, or too many repeated ones;
    - ``log_perplexity``: the bits needed to encode the whole text, per word. Words made only of
      ASCII punctuation are not counted, so separators and markup are penalized;
    - ``continuation_log_perplexity``: the same without the highest-order n-grams. Lower orders use
      continuation counts rather than occurrences, so heavy duplication does not make a text more
      predictable;
    - ``upper_band`` for the former and ``lower_band`` for the latter: bounds computed from the
      language's texts that pass the base rules, after exact and near deduplication;
    - ``has_band``: false if the language has under three such texts, so only the base rules apply;
    - ``kept``: true if the text passes the base rules and is not out of bounds.

    Duplicate rows and rows with a null id each get their own result.
    """
    n_words = F.col("n_words")
    n_non_punct_words = F.greatest("n_spoken", F.lit(1))
    continuation_bits = UNIFORM_BITS * (F.col("n_bytes") + 1) - F.col("saved_shorter")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    in_bounds = (F.col("continuation_log_perplexity") >= F.col("lower_band")) & (
        F.col("log_perplexity") <= F.col("upper_band")
    )
    with intermediate_tables(docs.sparkSession) as materialize:
        duplicates = find_duplicates(docs, materialize)
        model = model or kneser_ney.train(docs, copies=duplicates)
        metrics = _compute_metrics(docs, model, materialize).withColumns(
            {
                "base_failed": (n_words < rules.min_words) | is_repetitive,
                "log_perplexity": (continuation_bits - F.col("saved_longest"))
                / n_non_punct_words,
                "continuation_log_perplexity": continuation_bits / n_non_punct_words,
            }
        )
        bounds = materialize(
            _compute_iqr_bounds(metrics, duplicates, rules, materialize)
        )
        metrics_with_bounds = join_lookup(metrics, bounds, "language", spread_by="row")
        return materialize_as_table(
            metrics_with_bounds.select(
                F.col("row.id").alias("doc_id"),
                *COUNTS,
                "base_failed",
                (~F.col("base_failed") & F.coalesce(in_bounds, F.lit(True))).alias(
                    "kept"
                ),
                "log_perplexity",
                "continuation_log_perplexity",
                "lower_band",
                "upper_band",
                F.col("upper_band").isNotNull().alias("has_band"),
                F.col("row.content").alias("content_hash"),
            )
        )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNeyModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    results = evaluate_quality(docs, rules, model)
    rejected = results.filter(~F.col("kept")).select("doc_id", "content_hash")
    hash_col = unique_column_name(docs, "content")
    hashed_docs = docs.withColumn(hash_col, content_hash())
    same_id = hashed_docs["doc_id"].eqNullSafe(rejected["doc_id"])
    join_condition = same_id & (hashed_docs[hash_col] == rejected["content_hash"])
    return hashed_docs.join(
        broadcast_if_small(rejected), join_condition, "left_anti"
    ).drop(hash_col)


def _compute_metrics(
    docs: DataFrame, model: KneserNeyModel, materialize: Materializer
) -> DataFrame:
    """Compute text counts and common-entry scores in one pass, then join in the rare entries."""
    row_key = F.struct(F.col("doc_id").cast("long").alias("id"), content_hash())
    texts = select_language_texts(docs, row_key.alias("row"))
    common = docs.sparkSession.sparkContext.broadcast(model.common)
    metrics = materialize(
        map_batches(texts, partial(_compute_batch_metrics, common), _METRICS_SCHEMA)
    )
    common.unpersist()
    if model.common.complete:
        return metrics

    unresolved = (
        metrics.filter(F.size("missed") > 0)
        .select("row", "missed")
        .dropDuplicates(["row"])
    )
    rare_matches = unresolved.select("row", F.explode("missed").alias("hash")).join(
        model.rare, "hash"
    )
    is_highest_order = F.col("order") == model.common.order
    order_filters = {
        "saved_longest": is_highest_order,
        "saved_shorter": ~is_highest_order,
    }
    weight_sums = (
        F.sum(F.when(order_filters[name], F.col("weight"))).alias(f"more_{name}")
        for name in order_filters
    )
    rare_weights = materialize(rare_matches.groupBy("row").agg(*weight_sums))
    return metrics.join(broadcast_if_small(rare_weights), "row", "left").withColumns(
        {
            name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
            for name in order_filters
        }
    )


def _compute_iqr_bounds(
    metrics: DataFrame,
    duplicates: DataFrame,
    rules: QualityRules,
    materialize: Materializer,
) -> DataFrame:
    """Compute the log perplexity outlier bounds for each language.

    Quartiles are exact over rounded values, so tasks shuffle only a count per distinct value.
    """
    metric_names = ("continuation_log_perplexity", "log_perplexity")
    quartiles = [0.25, 0.5, 0.75]
    rounded_cols = (F.round(name, 2).alias(name) for name in metric_names)
    valid_texts = metrics.filter(~F.col("base_failed")).select(
        "language", "row.content", *rounded_cols
    )
    deduplicated = materialize(keep_cluster_representatives(valid_texts, duplicates))
    quartile_aggs = (
        F.percentile(name, quartiles).alias(f"own_{name}") for name in metric_names
    )
    language_stats = deduplicated.groupBy("language").agg(
        *quartile_aggs, F.count("*").alias("texts")
    )
    language_stats = materialize(
        language_stats.filter(F.col("texts") >= _MIN_TEXTS_FOR_MEDIAN)
    )
    ratios = (
        F.round(F.try_divide(name, F.col(f"own_{name}")[1]), 3) for name in metric_names
    )
    pooled_ratios = (
        join_lookup(deduplicated, language_stats, "language", spread_by="content")
        .agg(
            *(
                F.percentile(ratio, quartiles).alias(name)
                for name, ratio in zip(metric_names, ratios)
            )
        )
        .first()
    )

    def compute_bounds(name: str) -> tuple[Column, Column]:
        language_quartiles = F.col(f"own_{name}")
        has_enough_texts = F.col("texts") >= rules.min_documents
        q1, median, q3 = (
            F.when(has_enough_texts, language_quartiles[i]).otherwise(
                language_quartiles[1] * ratio
            )
            for i, ratio in enumerate(pooled_ratios[name] or [1.0] * 3)
        )
        tolerance = F.greatest(rules.fence * (q3 - q1), rules.margin * median)
        return (q1 - tolerance).alias("lower_band"), (q3 + tolerance).alias(
            "upper_band"
        )

    (lower, _), (_, upper) = map(compute_bounds, metric_names)
    return language_stats.select("language", lower, upper)


def _compute_batch_metrics(common: Broadcast, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches):
        savings, misses = common.value.saved_bits(batch)
        yield batch["row"], *savings, misses, batch["language"], *_compute_text_counts(
            batch["text"]
        )


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    count_per_text = partial(np.bincount, minlength=len(texts))
    words, row_idx = split_words(texts)
    data, offsets = bytes_of(texts)
    has_non_punct = (
        pc.binary_length(pc.ascii_ltrim(words, string.punctuation)).to_numpy() > 0
    )
    return [
        np.diff(offsets),
        count_per_text(row_idx[has_non_punct]),
        count_per_text(row_idx),
        count_per_text(row_idx, pc.utf8_length(words).to_numpy()).astype(np.int64),
        np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets)),
        _count_duplicate_lines(texts),
        count_per_text(row_idx[_repeated_trigram_mask(words, row_idx)]),
    ]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_idx = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    codes, _ = dictionary_encode(lines.flatten().filter(is_non_blank))
    unique_line_row_idx = distinct(codes * len(texts) + row_idx) % len(texts)
    return np.bincount(row_idx, None, len(texts)) - np.bincount(
        unique_line_row_idx, None, len(texts)
    )


def _repeated_trigram_mask(words: pa.Array, row_idx: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    codes, vocabulary = dictionary_encode(words)
    vocab_size = len(vocabulary)
    starts = np.flatnonzero(row_idx[:-2] == row_idx[2:])
    duplicate_idx, bigram_ids = _find_duplicate_keys(
        (row_idx[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    starts = starts[duplicate_idx]
    starts = starts[
        _find_duplicate_keys(bigram_ids * vocab_size + codes[starts + 2])[0]
    ]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[starts[:, None] + np.arange(3)] = True
    return is_repeated


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of keys that occur more than once, and a dense id for each such key."""
    sorted_keys = np.sort(keys)
    duplicate_keys = distinct(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    key_ids = np.searchsorted(duplicate_keys, keys)
    positions = np.flatnonzero(np.append(duplicate_keys, -1)[key_ids] == keys)
    return positions, key_ids[positions]
