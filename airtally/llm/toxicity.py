"""A toxicity classifier: FTRL logistic regression over hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from airtally.llm.arrays import (
    GOLDEN_RATIO_64,
    bytes_of,
    dictionary_encode,
    distinct,
    gather,
    lengths_to_offsets,
    split_words,
    slice_by_text_bytes,
)
from airtally.llm.ftrl import Ftrl, sigmoid
from airtally.llm.skew import bucket
from airtally.llm.tasks import (
    Batches,
    Columns,
    prepare_for_executors,
    map_batches,
    map_groups,
    split_batches,
    select_texts,
    sanitize_text,
)
from airtally.workspace import intermediate_tables

# Features are hashed to this many bits, which caps a model at 32 MiB before L1 makes it sparse.
FEATURE_BITS = 22
# Index of the bias feature, which is present in every text.
BIAS = 0

# Offsets from a feature's first word to its remaining words: bigrams and skip-grams.
PHRASES = ((1,), (2,), (3,))
# Word prefixes of these lengths are also features, so inflected forms share an approximate stem.
STEMS = (4, 6)

MIN_LOG_LIKELIHOOD_RATIO = 5.0

# Each learner holds its texts in memory, plus features of up to about three times their size.
_BYTES_PER_LEARNER = 24 << 20
_FEATURES_PER_STEP = 1 << 18
_WEIGHT_SCHEMA = "feature int, weight double, uses long"

# Per-partition feature counts are aggregated in this many blocks of 32 KiB each.
_BLOCKS = 1 << 10
_BLOCK_SCHEMA = "block int, seen binary"


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature indices in ascending order and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        dense_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        dense_weights[self.features] = self.weights
        margins = np.zeros(len(texts))
        nonzero_mask = dense_weights != 0
        for row_slice in slice_by_text_bytes(texts):
            features, text_indices = _extract_features(texts[row_slice], nonzero_mask)
            margins[row_slice] = np.bincount(
                text_indices, dense_weights[features], row_slice.stop - row_slice.start
            )
        return sigmoid(margins)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    learner: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Up to ``max_examples`` labeled ids are sampled by lowest hash. Feature selection runs on the
    whole sample. The examples are then partitioned across learners to bound memory, and each
    feature's weights are averaged, weighted by how many of each learner's examples contain it.
    Labels are deduplicated by id, and an id is toxic if any of its labels is. Null ids and labels
    are ignored. With no training examples, every score is 0.5.
    """
    label = F.col("toxic").cast("int")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(label).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    with intermediate_tables(docs.sparkSession) as materialize:
        labeled_docs = select_texts(docs).join(
            F.broadcast(materialize(sampled_labels)), "doc_id"
        )
        examples = materialize(labeled_docs.distinct())
        total_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        num_learners = 1 + total_bytes // _BYTES_PER_LEARNER
        partitioned = examples.withColumn(
            "learner", bucket(num_learners, "doc_id", "text")
        )
        partitioned = partitioned.repartitionById(num_learners, "learner")
        features_bc = docs.sparkSession.sparkContext.broadcast(
            _select_features(_count_features(partitioned))
        )
        learner_weights = map_groups(
            partitioned,
            ["learner"],
            partial(_fit, learner, features_bc),
            _WEIGHT_SCHEMA,
        )
        weighted_mean = F.sum(F.col("weight") * F.col("uses")) / F.sum("uses")
        avg_weights = learner_weights.groupBy("feature").agg(
            weighted_mean.cast("float").alias("weight")
        )
        avg_weights = (
            avg_weights.filter(F.col("weight") != 0).toArrow().sort_by("feature")
        )
        features_bc.unpersist()
    return ToxicityModel(
        avg_weights["feature"].to_numpy(), avg_weights["weight"].to_numpy()
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` column from 0 to 1, replacing any existing one.

    The score depends only on the text. A null or empty text is scored by the bias term alone.
    """
    return docs.withColumn("score", _score(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs.sparkSession, model) < threshold)


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    score_texts = prepare_for_executors(
        spark, lambda texts: model_bc.value.score(texts)
    )

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(texts))

    return toxicity(sanitize_text())


def _count_features(examples: DataFrame) -> np.ndarray:
    """Return each feature's clean and toxic document frequencies (32 MiB for any sample size)."""
    partial_counts = map_batches(examples, _count_partition_features, _BLOCK_SCHEMA)
    doc_freqs = np.zeros((_BLOCKS, (2 << FEATURE_BITS) // _BLOCKS), np.uint32)
    for batch in (
        map_groups(partial_counts, ["block"], _merge_counts, _BLOCK_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        doc_freqs[batch["block"].to_numpy()] = _decode_count_blocks(batch["seen"])
    return doc_freqs.reshape(2, -1)


def _count_partition_features(batches: Batches) -> Iterator[Columns]:
    doc_freqs = np.zeros(2 << FEATURE_BITS, np.uint32)
    for batch in split_batches(batches):
        features, text_indices = _extract_features(batch["text"])
        np.add.at(
            doc_freqs,
            batch["toxic"].to_numpy()[text_indices] << FEATURE_BITS | features,
            np.uint32(1),
        )
    for block, counts in enumerate(doc_freqs.reshape(_BLOCKS, -1)):
        yield [block], [counts.tobytes()]


def _merge_counts(tallies: pa.Table) -> Columns:
    counts = _decode_count_blocks(tallies["seen"].combine_chunks()).sum(
        axis=0, dtype=np.uint32
    )
    return [tallies["block"][0].as_py()], [counts.tobytes()]


def _decode_count_blocks(blocks: pa.Array) -> np.ndarray:
    return (
        bytes_of(blocks)[0]
        .view(np.uint32)
        .reshape(len(blocks), (2 << FEATURE_BITS) // _BLOCKS)
    )


def _fit(learner: Ftrl, evidence: Broadcast, examples: pa.Table) -> Columns:
    """Fit one learner and return the selected features it saw, with weights and example counts."""
    (selected, feature_values), example_features = evidence.value, []
    feature_index = np.full(1 << FEATURE_BITS, -1, np.int32)
    feature_index[selected] = np.arange(len(selected))
    selected_mask = feature_index >= 0
    doc_freqs = np.zeros(len(selected), np.int64)
    for batch in split_batches(examples.to_batches()):
        features, text_indices = _extract_features(batch["text"], selected_mask)
        np.add.at(doc_freqs, feature_index[features], 1)
        example_features += np.split(
            feature_index[features], lengths_to_offsets(np.bincount(text_indices))[1:-1]
        )
    order = pc.sort_indices(
        examples, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    labels = examples["toxic"].to_numpy()[order]
    weights = (
        learner.fit([example_features[i] for i in order], labels, feature_values)
        * feature_values
    )
    return selected[doc_freqs > 0], weights[doc_freqs > 0], doc_freqs[doc_freqs > 0]


def _select_features(doc_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Select features and compute their values from clean and toxic document frequencies.

    A long text can contain one insult among thousands of benign features, so a feature's value
    grows with its specificity to toxic texts, and statistically insignificant features are dropped.
    Features associated with clean texts are excluded, so benign padding cannot mask an insult.
    """
    base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
    selected = [([BIAS], [1.0])]
    for start in range(BIAS + 1, doc_freqs.shape[1], _FEATURES_PER_STEP):
        features = start + np.flatnonzero(
            doc_freqs[1, start : start + _FEATURES_PER_STEP]
        )
        n_clean, n_toxic = doc_freqs[:, features].astype(float)
        toxic_rate = n_toxic / (n_clean + n_toxic)
        llr = n_toxic * np.log(toxic_rate / base_rate) + n_clean * np.log(
            (1 - toxic_rate + 1e-12) / (1 - base_rate)
        )
        is_predictive = (toxic_rate > base_rate) & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
        excess_rate = ((n_toxic + base_rate) / (n_clean + n_toxic + 1) - base_rate) / (
            1 - base_rate
        )
        selected.append((features[is_predictive], excess_rate[is_predictive] ** 2))
    return tuple(map(np.concatenate, zip(*selected)))


def _extract_features(
    texts: pa.Array, wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct features per text and their text indices, optionally masked by ``wanted``."""
    keys = [np.arange(len(texts)) << FEATURE_BITS | BIAS]
    for hashes, text_indices in _hash_ngrams(texts):
        features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        selection = (
            slice(None) if wanted is None else np.flatnonzero(wanted.take(features))
        )
        keys.append(text_indices[selection] << FEATURE_BITS | features[selection])
    keys = distinct(np.concatenate(keys))
    return keys & ((1 << FEATURE_BITS) - 1), keys >> FEATURE_BITS


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes, vocabulary, text_indices = _tokenize_words(texts)
    word_hashes = _hash_words(vocabulary)[codes]
    yield word_hashes, text_indices
    for prefix_len in STEMS:
        yield _hash_words(
            pc.utf8_slice_codeunits(vocabulary, 0, prefix_len), prefix_len
        )[codes], text_indices
    for offsets in PHRASES:
        starts = np.flatnonzero(
            text_indices[: -offsets[-1]] == text_indices[offsets[-1] :]
        )
        hashes = word_hashes[starts]
        for offset in offsets:
            hashes = (
                hashes * GOLDEN_RATIO_64
                + word_hashes[starts + offset]
                + np.uint64(offset)
            ) * GOLDEN_RATIO_64
        yield hashes, text_indices[starts]


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split into lowercase alphanumeric words; return their codes, vocabulary and text indices."""
    chunks, text_indices = split_words(texts)
    chunk_codes, chunks = dictionary_encode(chunks)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(chunks), r"[^\pL\pM\pN]+", " "
    )
    words, chunk_indices = split_words(normalized)
    codes, vocabulary = dictionary_encode(words)
    offsets = lengths_to_offsets(np.bincount(chunk_indices, minlength=len(chunks)))
    counts = np.diff(offsets)[chunk_codes]
    return (
        gather(codes, offsets[chunk_codes], counts),
        vocabulary,
        np.repeat(text_indices, counts),
    )


def _hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    codes, words = dictionary_encode(words.cast(pa.large_binary()))
    hashes = (
        xxh64_intdigest(word, seed) for word in words.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(words))[codes]
