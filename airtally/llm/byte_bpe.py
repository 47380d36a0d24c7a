"""Byte-level BPE encoding and decoding in SQL, using an embedded DuckDB in each Spark task.

Each word is stored as one row per token. A recursive query joins these rows to the merges table
and merges each word's leftmost lowest-rank pair until no mergeable pairs remain.
Decoding is an ordered aggregation. Token ids match those produced by tiktoken.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import (
    to_list_array,
    bytes_of,
    dictionary_encode,
    gather,
    lengths_to_offsets,
    slice_by_size,
)
from airtally.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    split_batches,
    select_texts,
)
from airtally.llm.word_cache import WordCache
from airtally.llm.worker_state import kept

# Standard byte-level pre-tokenization: contractions, letters, digits, other characters, whitespace.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A merge drops the pair's left row and assigns the merged token to the right row, so no row
# needs to look ahead beyond its own next_token.
_MERGE_SQL = """
WITH RECURSIVE words(word, position, token, next_token, settled) AS (
    SELECT word, position, token, next_token, false FROM letters
    UNION ALL
    SELECT word,
           CASE WHEN position > pair THEN position - 1 ELSE position END,
           CASE WHEN position = pair + 1 THEN merged ELSE token END,
           CASE WHEN position = pair - 1 THEN merged ELSE next_token END,
           pair IS NULL
    FROM words LEFT JOIN (
        SELECT word, (lowest >> 32)::INT AS merged, (lowest & 4294967295)::INT AS pair
        FROM (SELECT word, min((rank::BIGINT << 32) + position) AS lowest
              FROM words JOIN merges USING (token, next_token)
              WHERE NOT settled GROUP BY word)
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM pair
)
SELECT word, token FROM words WHERE settled ORDER BY word, position
"""

_DECODE_SQL = """
SELECT document, unhex(string_agg(spelling, '' ORDER BY position)) AS decoded, count(*) AS known
FROM tokens JOIN vocabulary USING (token) GROUP BY document
"""

# The recursive query scans all of a word's rows for each merge, so its cost is quadratic in
# word length. Longer words use a heap-based implementation of the same merge rule.
MAX_SQL_WORD_LENGTH = 256

# A batch includes the text that exceeds its size limit; add headroom to avoid an extra query for it.
_TEXT_BYTES_PER_STEP = BATCH_BYTES + (256 << 10)
_ROWS_PER_QUERY = 400_000


@dataclass(frozen=True)
class Ranks:
    """A ``.tiktoken`` file (one base64 token and rank per line) and its pre-tokenization pattern."""

    content: bytes = field(repr=False)
    pattern: str = PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = PATTERN) -> "Ranks":
        return cls(Path(path).read_bytes(), pattern)


def encode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids``.

    Special tokens are treated as ordinary text. Null or empty text yields an empty array.
    """

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            yield batch["doc_id"], kept(Codec, ranks).encode(batch["text"])

    return map_batches(
        select_texts(docs), encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null array is treated as empty. The result is null if any id is null or out of vocabulary.
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], kept(Codec, ranks).decode(batch["ids"])

    rows = encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>"))
    return map_batches(rows, decode_batches, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Encode and then decode in the same Python worker, returning the columns of both steps."""

    def round_trip_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, _TEXT_BYTES_PER_STEP):
            ids = kept(Codec, ranks).encode(batch["text"])
            yield batch["doc_id"], ids, kept(Codec, ranks).decode(ids)

    return map_batches(
        select_texts(docs),
        round_trip_batches,
        "doc_id long, ids array<int>, decoded binary",
    )


class Codec:
    """A BPE codec backed by an in-memory database of one vocabulary's merges and token bytes."""

    def __init__(self, ranks: Ranks):
        lines = map(bytes.split, ranks.content.strip().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(ranks.pattern)
        self._encode = (
            WordCache(self._split) if ranks.pattern == PATTERN else self._split
        )

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        merges = [
            (self._ranks[token[:split_at]], self._ranks[token[split_at:]], rank)
            for token, rank in self._ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in self._ranks and token[split_at:] in self._ranks
        ]
        token, next_token, rank = np.array(merges, np.int32).reshape(-1, 3).T
        self._create("merges", token=token, next_token=next_token, rank=rank)
        hex_tokens = [token.hex() for token in self._ranks]
        self._create(
            "vocabulary",
            token=np.int32(list(self._ranks.values())),
            spelling=hex_tokens,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return to_list_array(*self._encode(texts))

    def decode(self, ids: pa.Array) -> list[bytes | None]:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [None if length else b"" for length in lengths]
        for chunk in slice_by_size(lengths, _ROWS_PER_QUERY):
            tokens = ids[chunk].flatten().cast(pa.int32())
            doc_indices = np.repeat(
                np.arange(chunk.start, chunk.stop, dtype=np.int32), lengths[chunk]
            )
            positions = np.arange(len(tokens), dtype=np.int32)
            self._create(
                "tokens", document=doc_indices, position=positions, token=tokens
            )
            for doc_index, content, num_matched in self._database.execute(
                _DECODE_SQL
            ).fetchall():
                decoded[doc_index] = (
                    content if num_matched == lengths[doc_index] else None
                )
        return decoded

    def _create(self, name: str, **columns) -> None:
        self._database.execute(f"DROP TABLE IF EXISTS {name}")
        self._database.from_arrow(pa.table(columns)).create(name)

    def _split(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokenize texts with the pattern and encode each distinct word once."""
        matches = [
            [m[0] for m in self._pattern.finditer(text)] for text in texts.to_pylist()
        ]
        matches = pa.array(matches, pa.large_list(pa.large_string()))
        codes, words = dictionary_encode(matches.flatten())
        ids, offsets = self._encode_words(words.cast(pa.large_binary()))
        counts = np.diff(offsets)[codes]
        return (
            gather(ids, offsets[codes], counts),
            lengths_to_offsets(counts)[matches.offsets.to_numpy()],
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as token ids and offsets.

        A word in the vocabulary maps directly to its token, even if no merge sequence produces it.
        """
        word_indices, tokens, pending = [], [], []
        for index, word in enumerate(words.to_pylist()):
            if word in self._ranks or len(word) > MAX_SQL_WORD_LENGTH:
                ids = (
                    [self._ranks[word]]
                    if word in self._ranks
                    else self._contract_long(word)
                )
                word_indices += [index] * len(ids)
                tokens += ids
            else:
                pending.append(index)
        results = [(np.int64(word_indices), np.int64(tokens))]
        pending = np.int64(pending)
        for chunk in slice_by_size(
            np.diff(bytes_of(words)[1])[pending], _ROWS_PER_QUERY
        ):
            merged = self._contract(words.take(pending[chunk]))
            results.append((pending[chunk][merged["word"]], merged["token"]))
        word_indices, tokens = map(np.concatenate, zip(*results))
        counts = np.bincount(word_indices, minlength=len(words))
        return tokens[np.argsort(word_indices, kind="stable")].astype(
            np.uint32
        ), lengths_to_offsets(counts)

    def _contract(self, words: pa.Array) -> dict[str, np.ndarray]:
        data, offsets = bytes_of(words)
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        position = (np.arange(len(data)) - offsets[word]).astype(np.int32)
        token = self._byte_tokens[data]
        next_token = np.roll(np.where(position > 0, token, np.int32(-1)), -1)
        self._create(
            "letters", word=word, position=position, token=token, next_token=next_token
        )
        return self._database.execute(_MERGE_SQL).fetchnumpy()

    def _contract_long(self, word: bytes) -> list[int]:
        stops = list(range(1, len(word) + 1))
        prev_starts = list(range(-1, len(word)))
        merge_heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and stops[start] < len(word):
                stop = stops[stops[start]]
                if (rank := self._ranks.get(word[start:stop])) is not None:
                    heapq.heappush(merge_heap, (rank, start, stop))

        for start in range(len(word)):
            push_candidate(start)
        while merge_heap:
            _, start, stop = heapq.heappop(merge_heap)
            middle = stops[start]
            if 0 < middle < stop and stops[middle] == stop:
                stops[start], stops[middle], prev_starts[stop] = stop, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [
            self._ranks[word[start:stop]] for start, stop in enumerate(stops) if stop
        ]
