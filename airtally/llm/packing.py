"""Pack tokenized documents into fixed-length training sequences, splitting only when necessary.

Placement follows Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). It keeps
the open sequences' gaps (remaining capacities) varied, so later pieces tend to find an exact fit.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.llm.arrays import to_binary_array, lengths_to_offsets
from airtally.llm.skew import bucket
from airtally.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    split_batches,
    select_texts,
)
from airtally.llm.tokenizer import TokenizerFile

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts per gap size.

    Ties go to the tightest fit, with a new bin as the last choice.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.bins = 0
        self._bins_by_gap: list[list[int]] = [[] for _ in range(capacity)]
        # Change in the sum when a gap size loses or gains a bin. Full and new bins are excluded.
        self._losing = np.append(np.full(capacity, np.inf), 0)
        self._gaining = np.append(0, np.ones(capacity))

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        new_gap = int(
            (self._losing[size:] + self._gaining[: self.capacity + 1 - size]).argmin()
        )
        gap = new_gap + size
        if gap == self.capacity:
            bin_id, self.bins = self.bins, self.bins + 1
        else:
            bin_id = self._bins_by_gap[gap].pop()
            self._recount(gap)
        if new_gap:
            self._bins_by_gap[new_gap].append(bin_id)
            self._recount(new_gap)
        return bin_id, self.capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._bins_by_gap[gap])
        self._losing[gap] = 1 - 2 * count if count else np.inf
        self._gaining[gap] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = 1024,
    documents_per_packer: int = 16_384,
) -> DataFrame:
    """Pack each document's token ids, plus ``end_id``, into sequences of at most ``capacity`` ids.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece with ``doc_id``, ``piece`` (0-based), ``start`` (offset
    in the document), ``length``, ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``
    (contiguous from 0).

    Pieces are hash-partitioned across independent packers, which process them longest first and
    keep only their open bins in memory. The result does not depend on the input's partitioning. An
    empty text yields a piece of one id. Duplicate rows and rows with a null id are all packed.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    packers = max(1, -(-docs.count() // documents_per_packer))
    pieces = map_batches(
        select_texts(docs),
        partial(_split_documents, tokenizer, end_id, capacity),
        _PIECE_SCHEMA,
    )
    partitioned = (
        pieces.withColumn("packer", bucket(packers, "doc_id", "piece", "length"))
        .repartitionById(packers, "packer")
        .sortWithinPartitions("packer", F.desc("length"), "doc_id", "piece", "ids")
    )
    schema = f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    return map_batches(partitioned, partial(_pack_pieces, capacity, packers), schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids`` and ``piece_starts``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.offset").alias("piece_starts"),
    )


def _split_documents(
    tokenizer: TokenizerFile, end_id: int, capacity: int, batches: Batches
) -> Iterator[Columns]:
    for batch in split_batches(batches):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
        stops = (
            doc_lengths[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(stops, capacity)
        piece_tokens = to_binary_array(ids, lengths_to_offsets(lengths))
        yield batch["doc_id"].take(
            row_idx
        ), piece_idx, stops - lengths, lengths, piece_tokens


def _pack_pieces(capacity: int, packers: int, batches: Batches) -> Iterator[Columns]:
    current_packer_id, packer = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for packer_id, length in zip(
            batch["packer"].to_pylist(), batch["length"].to_pylist()
        ):
            if packer_id != current_packer_id:
                current_packer_id = packer_id
                packer = SumOfSquaresPacker(capacity)
            bin_id, offset = packer.place(length)
            sequence_ids.append(bin_id * packers + packer_id)
            offsets.append(offset)
        yield *batch.drop_columns("packer").columns, sequence_ids, offsets
