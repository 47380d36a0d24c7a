import random

import pyarrow as pa
import pytest

from airtally.llm import byte_bpe
from airtally.llm.byte_bpe import MAX_SQL_WORD_LENGTH, PATTERN, Codec, Ranks
from airtally.llm.corpus import BYTE_RANKS, tokenizer_path
from tests.builders import rows
from tests.llm.brute_force import rank_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_nulls_first,
    make_edge_case_documents,
)


@pytest.fixture(scope="module")
def ranks():
    return Ranks.read(tokenizer_path(BYTE_RANKS))


@pytest.mark.parametrize(
    "name, pattern",
    [
        (BYTE_RANKS, PATTERN),
        ("byte_bpe_multi_50k.tiktoken", PATTERN),
        (BYTE_RANKS, r"(\S+) ?|\s"),
    ],
)
def test_token_ids_match_tiktoken_for_any_word_length(name, pattern):
    rng = random.Random(1)
    lengths = [*range(1, 30), MAX_SQL_WORD_LENGTH, MAX_SQL_WORD_LENGTH + 1, 2000]
    alphabets = ["a", "ab", "ethrin", "01", "-=.", " \n", "éß日🛫", "a 'sl.\n \x1c1"]
    texts = [
        "".join(rng.choices(alphabet, k=k)) for alphabet in alphabets for k in lengths
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    codec = Codec(Ranks.read(tokenizer_path(name), pattern))
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(rank_encoder(name, pattern).encode_ordinary, texts)
    )
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_encode_decode_round_trips_every_row(odd_docs, ranks):
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    expected = sort_nulls_first(
        (doc_id, rank_encoder().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    )
    assert rows(byte_bpe.round_trip(odd_docs, ranks)) == expected
    decoded = byte_bpe.decode(byte_bpe.encode(odd_docs, ranks), ranks)
    assert rows(decoded) == sort_nulls_first(
        (doc_id, text.encode()) for doc_id, text in texts
    )


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(
    spark, ranks
):
    lead_byte_id = rank_encoder().encode_single_token(b"\xc3")
    id_lists = [None, [], [64, 999_999], [64, None], [-1], [64, lead_byte_id]]
    encoded = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    decoded = [
        content for _, content in rows(byte_bpe.decode(encoded.coalesce(1), ranks))
    ]
    assert decoded == [b"", b"", None, None, None, b"a\xc3"]
