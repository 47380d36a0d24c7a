"""Read and write shards of token ids, each compressed with a Re-Pair grammar.

A dataset consists of two Parquet tables, so Spark handles file commits on any file system:

``shards``
    One row per shard: consecutive whole documents totaling about ``shard_tokens`` tokens. The
    ``Grammar`` fields and ``doc_lengths`` are binary columns of little-endian unsigned integers,
    with a trailing byte giving the integer width in bytes. ``start_in_part`` is the shard's token
    offset within its ``part``, the range partition of documents written by one task.
``parts``
    One row per partition, with its global token offset as ``part_start``.
"""

from collections.abc import Collection, Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.filesystem import escape_glob
from airtally.llm.arrays import to_binary_array, lengths_to_offsets
from airtally.llm.grammar import Grammar
from airtally.llm.skew import compute_block_offsets
from airtally.llm.tasks import (
    LARGE_ROW_PARQUET_OPTIONS,
    Batches,
    Columns,
    map_batches,
    split_batches,
    select_texts,
)
from airtally.llm.tokenizer import TokenizerFile
from airtally.operators.broadcasts import broadcast_if_small

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
    "doc_ids array<long>, doc_lengths binary, "
    + ", ".join(f"{n} binary" for n in _GRAMMAR_FIELDS)
)
_PART_SCHEMA = "part int, part_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Write each document's token ids plus ``end_id`` to a new directory, ordered by ``doc_id``.

    A null or empty text is stored as just ``end_id``. Documents are never split, so a very long one
    produces an oversized shard. Null ids sort first, ties are broken by text, and duplicate rows
    are preserved.
    """
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    compress = partial(_compress_part, tokenizer, end_id, shard_tokens)
    shards = map_batches(sorted_docs, compress, _SHARD_SCHEMA)
    shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(f"{path}/shards")
    part_offsets = compute_block_offsets(
        read_raw_shards(docs.sparkSession, path), [], "part", F.col("n_tokens")
    )
    part_offsets.select("part", F.col("block_start").alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_raw_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``shards`` table without decoding the tokens."""
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{escape_glob(path)}/shards")


def read_token_shards(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian uint32 token
    ids. If ``doc_ids`` is given, only matching shards are read and only those documents decoded.
    """
    shards = read_raw_shards(spark, path)
    if doc_ids is not None:
        shards = shards.filter(
            (F.col("last_doc_id") >= min(doc_ids, default=0))
            & (F.col("first_doc_id") <= max(doc_ids, default=0))
            & F.exists("doc_ids", lambda doc_id: doc_id.isin(list(doc_ids)))
        )
    part_offsets = spark.read.schema(_PART_SCHEMA).parquet(f"{escape_glob(path)}/parts")
    shards_with_offsets = shards.join(broadcast_if_small(part_offsets), "part")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    return map_batches(
        shards_with_offsets, partial(_decode_shards, requested_ids), _DOCUMENT_SCHEMA
    )


def _compress_part(
    tokenizer: TokenizerFile, end_id: int, shard_tokens: int, batches: Batches
) -> Iterator[Columns]:
    doc_ids, token_arrays, start, stop = [], [], 0, 0
    for batch in split_batches(batches):
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        for doc_id, doc_tokens in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1])
        ):
            doc_ids.append(doc_id)
            token_arrays.append(doc_tokens)
            stop += len(doc_tokens)
            if stop - start >= shard_tokens:
                yield _encode_shard(doc_ids, token_arrays, start)
                doc_ids, token_arrays, start = [], [], stop
    if token_arrays:
        yield _encode_shard(doc_ids, token_arrays, start)


def _encode_shard(
    doc_ids: list[int | None], token_arrays: list[np.ndarray], start: int
) -> Columns:
    token_ids = np.concatenate(token_arrays)
    grammar = Grammar.of(token_ids)
    first_doc_id = next((doc_id for doc_id in doc_ids if doc_id is not None), None)
    arrays = [np.array([len(doc_tokens) for doc_tokens in token_arrays])]
    arrays += [getattr(grammar, name) for name in _GRAMMAR_FIELDS]
    row = (
        TaskContext.get().partitionId(),
        start,
        len(token_ids),
        first_doc_id,
        doc_ids[-1],
        doc_ids,
    )
    return [[value] for value in (*row, *map(_pack, arrays))]


def _decode_shards(
    wanted: frozenset[int] | None, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            grammar = Grammar(*(_unpack(shard[name]) for name in _GRAMMAR_FIELDS))
            doc_ids, offsets = shard["doc_ids"], lengths_to_offsets(
                _unpack(shard["doc_lengths"])
            )
            if wanted is None:
                doc_ranges = [(0, len(doc_ids))]
            else:
                doc_ranges = [
                    (i, i + 1) for i, doc_id in enumerate(doc_ids) if doc_id in wanted
                ]
            for start, stop in doc_ranges:
                bounds = offsets[start : stop + 1]
                yield (
                    pa.array(doc_ids[start:stop], pa.int64()),
                    shard["part_start"] + shard["start_in_part"] + bounds[:-1],
                    np.diff(bounds),
                    to_binary_array(
                        grammar.decode(bounds[0], bounds[-1]), bounds - bounds[0]
                    ),
                )


def _pack(values: np.ndarray) -> bytes:
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    return values.astype(f"<u{width}").tobytes() + bytes([width])


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(memoryview(packed)[:-1], f"<u{packed[-1]}")
