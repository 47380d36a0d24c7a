"""Cache token ids by word to avoid tokenizing repeated words again.

Tokenizers that split their input on whitespace and punctuation never merge across those boundaries.
Splitting there and concatenating the words' ids therefore gives exactly the ids of the full text.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from airtally.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    bytes_of,
    dictionary_encode,
    gather,
    lengths_to_offsets,
)

# Maps an array of texts to their token ids and offsets.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

BLANKS = " \n"
PUNCTUATION = ".,;:!?"

_KEY_BYTES = 23
_PROBES = 4


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_BLANK = _byte_mask(BLANKS.encode())
_IS_PUNCTUATION = _byte_mask(PUNCTUATION.encode())
_IS_LETTER = _byte_mask(bytes(code for code in range(128) if chr(code).isalpha()))
# Second-to-last UTF-8 byte of each non-ASCII whitespace character (the highest is U+3000).
_IS_UNICODE_SPACE_BYTE = _byte_mask(
    bytes(chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace())
)
# Row n keeps the first n bytes of a key.
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, k=-1, dtype=np.uint8) * np.uint8(255)).view(
    np.uint64
)


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries.

    Splits at every text boundary, before a space or newline that follows non-whitespace, and
    between a letter and a punctuation mark.
    """
    positions = np.flatnonzero(data <= max((BLANKS + PUNCTUATION).encode()))
    current = data[positions]
    prev = data[positions - 1]
    after_unicode_space = (prev >= 0x80) & _IS_UNICODE_SPACE_BYTE.take(
        data.take(positions - 2, mode="clip")
    )
    is_space_start = _IS_BLANK.take(current) & (prev > 0x20) & ~after_unicode_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = is_space_start | (
        _IS_PUNCTUATION.take(current) & _IS_LETTER.take(prev)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordCache:
    """An ``Encoder`` that calls ``encode_words`` only on cache misses.

    Uses 32 bytes per hash table slot and 4 per token id in the pool, and resets when the pool is
    nearly full. Each slot stores the word itself, so hash collisions cannot cause false hits.
    Words longer than 23 bytes are not cached.
    """

    def __init__(
        self, encode_words: Encoder, slot_bits: int = 21, pool_size: int = 1 << 23
    ):
        self._encode_words = encode_words
        self._slot_bits = slot_bits
        # Three columns for the key and one for its span in the pool, packed as start << 32 | count.
        self._slots = np.zeros(((1 << slot_bits) + _PROBES, 4), np.uint64)
        self._pool = np.empty(pool_size, np.uint32)
        self._used = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = bytes_of(texts)
        if self._used > 0.9 * len(self._pool):
            self._slots.fill(0)
            self._used = 0
        boundaries = word_offsets(data, text_offsets)
        keys, is_cacheable = _build_cache_keys(data, boundaries)
        home_slots = self._home_slots(keys)
        spans = self._find(keys, home_slots)
        misses = np.flatnonzero(spans == 0)
        if len(misses):
            codes, words = dictionary_encode(
                to_binary_array(data, boundaries).take(misses)
            )
            spans[misses] = self._learn(words.cast(pa.large_string()))[codes]
            to_insert = misses[is_cacheable[misses]]
            self._remember(keys[to_insert], home_slots[to_insert], spans[to_insert])
        counts, starts = (
            spans.view(np.uint32).reshape(-1, 2).T.astype(np.int64, order="C")
        )
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        return gather(self._pool, starts, counts), offsets

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = (
            (keys[:, 2] * GOLDEN_RATIO_64 + keys[:, 1]) * GOLDEN_RATIO_64 + keys[:, 0]
        ) * GOLDEN_RATIO_64
        hashes = (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64
        return (hashes >> (64 - self._slot_bits)).view(np.int64)

    def _find(
        self, keys: np.ndarray, slots: np.ndarray, probes: int = _PROBES
    ) -> np.ndarray:
        """Look up each key's span by linear probing, returning 0 for a cache miss."""
        entries = self._slots.take(slots, axis=0)
        key_diff = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        spans = entries[:, 3].copy()
        collisions = np.flatnonzero((key_diff != 0) & (spans != 0))
        spans[collisions] = (
            self._find(keys[collisions], slots[collisions] + 1, probes - 1)
            if probes > 1
            else 0
        )
        return spans

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode words into the pool and return their spans. Index 0 is unused, so no span is 0."""
        token_ids, offsets = self._encode_words(words)
        start = self._used + 1
        self._used = start + len(token_ids)
        if self._used > len(self._pool):
            self._pool = np.resize(self._pool, self._used)
        self._pool[start : self._used] = token_ids
        return ((start + offsets[:-1]) << 32 | np.diff(offsets)).view(np.uint64)

    def _remember(self, keys: np.ndarray, slots: np.ndarray, spans: np.ndarray) -> None:
        """Insert each key into the first free slot, or overwrite the last slot probed.

        If several keys resolve to the same slot, only one is stored.
        """
        for _ in range(_PROBES - 1):
            slots = slots + (self._slots[slots, 3] != 0)
        slots, first_indices = np.unique(slots, return_index=True)
        self._slots[slots] = np.column_stack(
            [keys[first_indices], spans[first_indices]]
        )


def _build_cache_keys(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each word's bytes and length into a key of three integers.

    Returns the keys and a mask of the words that fit. Longer words get an all-zero key.
    """
    lengths = np.diff(boundaries)
    is_cacheable = lengths <= _KEY_BYTES
    lengths *= is_cacheable
    padded = np.concatenate([data, np.zeros(_KEY_BYTES + 1, np.uint8)])
    windows = np.ndarray(len(data), f"V{_KEY_BYTES + 1}", padded, strides=(1,))
    keys = windows[boundaries[:-1]].view(np.uint64).reshape(-1, 3)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, _KEY_BYTES] = lengths
    return keys, is_cacheable
