import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airtally.llm.arrays import to_list_array, bytes_of, slice_by_size
from airtally.llm.corpus import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from airtally.llm.tokenizer import TokenizerFile
from airtally.llm.word_cache import WordCache
from tests.llm.brute_force import reference_token_ids
from tests.llm.samples import EDGE_CASE_TEXTS, prose

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]
FRAGMENTS = [*" \n\t\r\x00.,!?'sA1é́  　、", "'ll", "  ", "<|endoftext|>", "x" * 22]
tricky_texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


def encode_texts(encode, texts):
    return to_list_array(*encode(pa.array(texts))).to_pylist()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(texts=tricky_texts)
@example(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer = TokenizerFile.read(tokenizer_path(name))
    assert encode_texts(tokenizer.encode, texts) == [
        reference_token_ids(text, name) for text in texts
    ]


def test_other_tokenizer_config_falls_back_to_full_text_encoding_without_truncation(
    tokenizer,
):
    config = json.loads(tokenizer.content)
    config["pre_tokenizer"]["add_prefix_space"] = True
    hf_tokenizer = Tokenizer.from_str(json.dumps(config))
    expected = [hf_tokenizer.encode(text).ids for text in TEXTS]
    hf_tokenizer.enable_truncation(2)
    assert (
        encode_texts(
            TokenizerFile("tokenizers", hf_tokenizer.to_str().encode()).encode, TEXTS
        )
        == expected
    )


def test_sentencepiece_encoding_matches_library():
    path = tokenizer_path("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=str(path)).encode(TEXTS)
    assert encode_texts(TokenizerFile.read(path).encode, TEXTS) == expected


def test_undersized_cache_encodes_correctly():
    cache = WordCache(bytes_of, slot_bits=3, pool_size=200)
    for seed in range(30):
        texts = [prose(seed, seed), *TEXTS[: seed % len(TEXTS)]]
        assert encode_texts(cache, texts) == [list(text.encode()) for text in texts]


def test_cached_words_are_not_reencoded():
    encode_calls = []

    def encode_words(words):
        encode_calls.append(words.to_pylist())
        return bytes_of(words)

    cache = WordCache(encode_words, slot_bits=16)
    for text in ("to be or not to be.", "to be, or not"):
        cache(pa.array([text]))
    assert encode_calls == [["to", " be", " or", " not", " to", "."], [","]]


def test_slices_respect_size_limit_and_isolate_oversized_items():
    slices = slice_by_size(np.array([4, 4, 4, 30, 0, 1]), limit=10)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 4), (4, 6)]
