"""Re-Pair grammar compression for one shard of token ids.

Re-Pair (Larsson and Moffat, "Off-Line Dictionary-Based Compression", 2000) repeatedly replaces the
most frequent adjacent pair with a new symbol. This variant replaces all frequent pairs in a single
pass, resolving overlaps in favour of the more frequent pair. Storing each rule's expansion length
allows any range of ids to be decoded without decompressing the rest.
"""

from dataclasses import dataclass

import numpy as np

from airtally.llm.arrays import lengths_to_offsets, run_offsets

# A rule takes about as much space as three symbols, so replacing rarer pairs saves nothing.
MIN_USES = 4
# Stop after the first pass that shortens the sequence by less than this fraction.
MIN_SAVING = 0.05
# Number of symbols between stored offsets into the uncompressed ids.
MARK_EVERY = 256

_NARROW_SYMBOLS = 1 << 16
_FIBONACCI_32 = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Terminal symbol ``s`` maps to the id ``alphabet[s]``. Higher symbols map to the rules, in order.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    symbols: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> "Grammar":
        """Compress ``ids``. Small alphabets use 16-bit symbols, which caps the number of rules."""
        is_present = np.bincount(ids) > 0
        alphabet = np.flatnonzero(is_present)
        dtype = np.uint16 if len(alphabet) <= 0.75 * _NARROW_SYMBOLS else np.uint32
        symbols = (np.cumsum(is_present) - 1).astype(dtype).take(ids)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(len(alphabet), np.int64)
        while len(symbols) > MIN_USES:
            previous_length = len(symbols)
            symbols, pairs = _replace_frequent_pairs(symbols, first_new=len(lengths))
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            if len(symbols) > (1 - MIN_SAVING) * previous_length:
                break
        seek_offsets = lengths_to_offsets(lengths.take(symbols))[::MARK_EVERY]
        return cls(
            alphabet,
            rules[:, 0],
            rules[:, 1],
            lengths[len(alphabet) :],
            symbols,
            seek_offsets,
        )

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in the range ``[start, stop)``, which must lie within the shard."""
        num_terminals = len(self.alphabet)
        lengths = np.concatenate(
            [np.ones(num_terminals, np.int64), self.expansion_lengths], dtype=int
        )
        start_block = int(np.searchsorted(self.marks, start, "right")) - 1
        stop_block = int(np.searchsorted(self.marks, stop))
        symbols = self.symbols[
            start_block * MARK_EVERY : stop_block * MARK_EVERY
        ].astype(np.int64)
        offsets = lengths_to_offsets(lengths[symbols]) + int(self.marks[start_block])
        overlap_idx = np.flatnonzero((offsets[:-1] < stop) & (offsets[1:] > start))
        if not len(overlap_idx):
            return np.empty(0, np.uint32)
        span_start = offsets[overlap_idx[0]]
        span_stop = offsets[overlap_idx[-1] + 1]
        symbols = symbols[overlap_idx]
        offsets = offsets[overlap_idx] - span_start

        # A rule's left child keeps its offset; the right child starts after the left's expansion.
        decoded = np.empty(span_stop - span_start, np.int64)
        while len(symbols):
            decoded[offsets] = symbols
            nonterminal_idx = np.flatnonzero(symbols >= num_terminals)
            rules = symbols[nonterminal_idx] - num_terminals
            offsets = offsets[nonterminal_idx]
            symbols = np.concatenate(
                [self.left[rules], self.right[rules]], dtype=np.int64
            )
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rules)]]]
            )
        return self.alphabet.astype(np.uint32)[
            decoded[start - span_start : stop - span_start]
        ]


def _replace_frequent_pairs(
    symbols: np.ndarray, first_new: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one pass and return the shortened sequence and the pair that each new symbol replaces."""
    # Read each adjacent pair as one integer of twice the width.
    width = symbols.itemsize
    pairs = np.ndarray(
        len(symbols) - 1, f"<u{2 * width}", symbols, strides=(width,)
    ).copy()
    sorted_pairs = np.sort(pairs)
    runs = run_offsets(sorted_pairs)
    counts = np.diff(runs)
    frequent_idx = np.flatnonzero(counts >= MIN_USES)
    candidates = sorted_pairs[
        runs[frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]]
    ]

    # All pairs in a run of one symbol have the same rank, so break ties by position parity.
    ranks = _ranks(pairs, candidates)
    padded_priority = np.pad(2 * ranks, 1, constant_values=2 * len(candidates))
    padded_priority[2::2] += 1
    priority = padded_priority[1:-1]
    is_local_min = (priority < padded_priority[:-2]) & (priority < padded_priority[2:])
    positions = np.flatnonzero(is_local_min & (ranks < len(candidates)))
    selected_ranks = ranks[positions].astype(np.int64)

    max_new_rules = np.iinfo(symbols.dtype).max + 1 - first_new
    rule_ranks = np.flatnonzero(np.bincount(selected_ranks) >= MIN_USES)[:max_new_rules]
    new_symbols = np.zeros(len(candidates), symbols.dtype)
    new_symbols[rule_ranks] = first_new + np.arange(len(rule_ranks))
    replacements = new_symbols[selected_ranks]
    replaced_idx = np.flatnonzero(replacements != 0)
    positions = positions[replaced_idx]
    symbols[positions] = replacements[replaced_idx]
    keep_mask = np.ones(len(symbols), bool)
    keep_mask[positions + 1] = False
    return symbols.compress(keep_mask), candidates[rule_ranks].view(
        symbols.dtype
    ).reshape(-1, 2)


def _ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``candidates``, or ``len(candidates)`` if it is not found.

    On a hash collision only the first candidate is found; the others are deferred to the next pass.
    """
    hash_bits = min(len(candidates).bit_length() + 4, 32)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        if values.itemsize > 4:
            values = (values + (values >> 32) * _FIBONACCI_32).astype(np.uint32)
        return (values * _FIBONACCI_32) >> (32 - hash_bits)

    hash_table = np.full(1 << hash_bits, len(candidates), np.int32)
    np.minimum.at(
        hash_table,
        hash_to_slots(candidates),
        np.arange(len(candidates), dtype=np.int32),
    )
    ranks = hash_table.take(hash_to_slots(pairs))
    is_mismatch = np.append(candidates, pairs[:1]).take(ranks) != pairs
    return np.maximum(ranks, is_mismatch * np.int32(len(candidates)))
