"""Load Hugging Face and SentencePiece tokenizer files for use in Spark tasks."""

import hashlib
import json
import os
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from airtally.llm.arrays import to_binary_array, bytes_of, lengths_to_offsets
from airtally.llm.word_cache import (
    BLANKS,
    PUNCTUATION,
    Encoder,
    WordCache,
    word_offsets,
)
from airtally.llm.worker_state import kept

# Pipeline steps of word tokenizers that discard all whitespace, as serialized in their JSON files.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
)

_TEXTS_PER_CALL = 512
_WORDS_PER_PHRASE = 32


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, serialized with the job so executors need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> "TokenizerFile":
        """Read a Hugging Face ``.json`` or SentencePiece ``.model`` tokenizer file."""
        library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if library is None:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        return cls(library, Path(path).read_bytes())

    @property
    def version_digest(self) -> str:
        """A SHA-256 digest that changes with the file contents or the library version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    @property
    def drops_white_space(self) -> bool:
        """Whether token ids are known to be independent of the type and amount of whitespace."""
        return self.library == "tokenizers" and _drops_white_space(
            json.loads(self.content)
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, without truncation or padding. Only ``end_id`` is added."""
        token_ids, offsets = kept(_load_encoder, self)(texts)
        if end_id is None:
            return token_ids, offsets
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def _load_encoder(file: TokenizerFile) -> Encoder:
    """Load the encoder, wrapped in a word cache when that is known not to change the token ids."""
    if file.library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=file.content)
        return lambda texts: _flatten(
            processor.encode(texts.to_pylist(), num_threads=1)
        )

    # Avoid CPU oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[i : i + _TEXTS_PER_CALL]
            for i in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
            for batch in batches
        )
        return _flatten([encoding.ids for encoding in encodings])

    config = json.loads(file.content)
    if _is_plain_byte_level(config):
        return WordCache(partial(_encode_in_phrases, encode, _bytes_per_id(tokenizer)))
    return WordCache(encode) if _drops_white_space(config) else encode


def _encode_in_phrases(
    encode: Encoder, bytes_per_id: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as concatenated phrases, recovering per-word offsets from token byte lengths.

    This costs half as much as encoding each word separately. Adjacent words share a phrase only if
    the tokenizer is guaranteed to split between them.
    """
    data, offsets = bytes_of(words)
    is_phrase_boundary = ~np.isin(
        offsets, word_offsets(data, offsets[:1]), kind="table"
    )
    is_phrase_boundary[::_WORDS_PER_PHRASE] = is_phrase_boundary[-1] = True
    token_ids, _ = encode(
        to_binary_array(data, offsets[is_phrase_boundary]).cast(pa.large_string())
    )
    return token_ids, np.searchsorted(
        lengths_to_offsets(bytes_per_id[token_ids]), offsets
    )


def _bytes_per_id(tokenizer: Tokenizer) -> np.ndarray:
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


def _flatten(id_lists: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets(
        np.fromiter(map(len, id_lists), np.int64, len(id_lists))
    )
    return np.fromiter(chain.from_iterable(id_lists), np.uint32, offsets[-1]), offsets


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE with the default regex, whose tokens match the raw bytes exactly."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and _added_tokens_are_split_safe(config)
    )


def _drops_white_space(config: dict) -> bool:
    pre_tokenizers = _get_pipeline_steps(config.get("pre_tokenizer"), "pretokenizers")
    normalizers = _get_pipeline_steps(config.get("normalizer"), "normalizers")
    return (
        pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(step in _WORD_NORMALIZERS for step in normalizers)
        and _added_tokens_are_split_safe(config)
    )


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []


def _added_tokens_are_split_safe(config: dict) -> bool:
    """Check that no added token contains a word delimiter or depends on adjacent characters."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(
            char.isspace() or char in BLANKS + PUNCTUATION for char in token["content"]
        )
        for token in config.get("added_tokens", ())
    )
