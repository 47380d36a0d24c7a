import pytest

from airtally.llm.corpus import WORD_TOKENIZER, tokenizer_path
from airtally.llm.token_counts import TokenCountCache
from airtally.llm.tokenizer import TokenizerFile
from tests.builders import rows
from tests.llm.brute_force import reference_token_ids
from tests.llm.samples import documents, sort_nulls_first, make_edge_case_documents


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(
        spark, str(tmp_path), TokenizerFile.read(tokenizer_path(WORD_TOKENIZER))
    )


def test_counts_match_reference_with_cold_and_warm_cache(
    odd_docs, cache, no_broadcasts
):
    expected = sort_nulls_first(
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(text, WORD_TOKENIZER)),
        )
        for doc_id, text in make_edge_case_documents()
    )
    assert rows(cache.count(odd_docs)) == [(*row, False) for row in expected]
    assert rows(cache.count(odd_docs)) == [(*row, True) for row in expected]


def test_encodes_and_appends_only_distinct_cache_misses(spark, cache, tmp_path):
    cache.count(documents(spark, [(1, "a b"), (2, " a\n\tb "), (3, "a b")]))
    assert rows(cache.stored(), "n_tokens") == [(2,)]

    # Insert a fake count to verify that cached text is not re-encoded.
    (cache_dir,) = tmp_path.glob("tokenizer=*")
    cache.stored().selectExpr("digest", "99L AS n_tokens").write.mode("append").parquet(
        str(cache_dir)
    )
    counts_df = cache.count(documents(spark, [(4, "a  b"), (5, "c"), (6, "c")]))
    assert rows(counts_df) == [(4, 4, 99, True), (5, 1, 1, False), (6, 1, 1, False)]
    assert rows(cache.stored(), "n_tokens") == [(1,), (2,), (99,)]


def test_cache_entries_and_whitespace_handling_are_per_tokenizer(
    spark, cache, tokenizer, tmp_path
):
    docs = documents(spark, [(1, "a b"), (2, "a  b\n")])
    cache.count(docs)
    counts_df = TokenCountCache(spark, str(tmp_path), tokenizer).count(docs)
    assert rows(counts_df) == [(1, 3, 2, False), (2, 5, 4, False)]
