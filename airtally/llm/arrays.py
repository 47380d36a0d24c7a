"""Utilities for ragged arrays stored as flat values and offsets, and their Arrow equivalents.

``offsets`` always starts at 0 and has one more entry than there are items.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Processing a slice of text uses tens of times its size in memory.
SLICE_BYTES = 512 << 10
SLICE_ROWS = 1 << 13

# The golden ratio as an odd 64-bit integer, and the five XXH64 primes.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def xxhash64(*columns: np.ndarray) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of 64-bit integer columns, so Python and SQL keys match."""
    state = np.array([42], np.uint64)
    for column in columns:
        lane = column.view(np.uint64) * _PRIME_2
        state = (state + _PRIME_5 + 8) ^ ((lane << 31 | lane >> 33) * _PRIME_1)
        state = (state << 27 | state >> 37) * _PRIME_1 + _PRIME_4
        state = (state ^ (state >> 33)) * _PRIME_2
        state = (state ^ (state >> 29)) * _PRIME_3
        state ^= state >> 32
    return state.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the slices ``values[start:start + length]``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return values.take(indices)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the zero-based indices and the dictionary."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array with no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item's values into one binary value, using their little-endian memory layout."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Apply ``slice_by_size`` to text byte lengths, so memory use is independent of batch size."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the non-empty words and each word's text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_non_empty),
        pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy(),
    )
