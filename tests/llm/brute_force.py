"""Brute-force reference implementations of the corpus operators."""

import base64
import re
import struct
from collections import Counter
from functools import cache

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from airtally.llm.byte_bpe import PATTERN
from airtally.llm.corpus import BYTE_RANKS, BYTE_TOKENIZER, END_ID, tokenizer_path

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@cache
def _tokenizer(name):
    return Tokenizer.from_file(str(tokenizer_path(name)))


@cache
def rank_encoder(name=BYTE_RANKS, pattern=PATTERN):
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_ids(text, name=BYTE_TOKENIZER):
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def document_bytes(text):
    """Serialize a document's token ids, followed by ``END_ID``, as little-endian uint32 values."""
    ids = [*reference_token_ids(text), END_ID]
    return struct.pack(f"<{len(ids)}I", *ids)


def simhash(text, shingle_words=3):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def fingerprint_groups(fingerprints, radius=3):
    """Map each id to its connected component by comparing all pairs of unsigned fingerprints."""
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = (
        (node, neighbour)
        for node, value in zip(ids.tolist(), values)
        for neighbour in ids[np.bitwise_count(values ^ value) <= radius].tolist()
    )
    return reference_components(fingerprints, edges)


def compute_text_stats(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def top_k_by_inner_product(ids, vectors, query_index, k):
    """Return the top ``k`` (id, inner product) pairs for the query row, excluding itself."""
    scores = np.cumsum(vectors * vectors[query_index], axis=1)[:, -1]
    top_rows = [
        row for row in np.lexsort((ids, -scores))[: k + 1] if row != query_index
    ][:k]
    return [(int(ids[row]), float(scores[row])) for row in top_rows]
