from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from airtally.llm.corpus import END_ID
from airtally.llm.grammar import Grammar
from airtally.llm.token_shards import (
    read_token_shards,
    read_raw_shards,
    write_token_shards,
)
from tests.builders import rows
from tests.llm.brute_force import document_bytes, reference_token_ids
from tests.llm.samples import sort_nulls_first, make_edge_case_documents, prose

RNG = np.random.default_rng(3)
SEQUENCES = {
    "one id": [7],
    "one run": [5] * 10_001,
    "periodic": [1, 2, 3] * 3000,
    "few ids": RNG.integers(0, 3, 5120),
    "no repeats": np.arange(1024),
    "prose": reference_token_ids(prose(1, 5000)),
    "more ids than 16 bits": np.tile(RNG.permutation(70_000), 5),
    "more rules than 16 bits": np.tile(RNG.integers(0, 49_000, 200_000), 4),
}


@pytest.mark.parametrize("name", SEQUENCES)
def test_grammar_decodes_arbitrary_token_ranges(name):
    ids = np.array(SEQUENCES[name], np.uint32)
    grammar = Grammar.of(ids)
    for start, stop in [
        (0, len(ids)),
        *np.sort(RNG.integers(0, len(ids) + 1, (30, 2))),
    ]:
        np.testing.assert_array_equal(grammar.decode(start, stop), ids[start:stop])


def test_grammar_replaces_more_frequent_overlapping_pair_first():
    grammar = Grammar.of(np.array([0, 1, 2] * 4 + [3, 1, 2, 4, 1, 2], np.uint32))
    assert list(zip(grammar.left, grammar.right, grammar.expansion_lengths)) == [
        (1, 2, 2),
        (0, 5, 3),
    ]
    assert grammar.symbols.tolist() == [6, 6, 6, 6, 3, 5, 4, 5]


def test_grammar_compresses_repeated_sequences():
    grammar = Grammar.of(np.array(reference_token_ids(prose(1, 300)) * 50, np.uint32))
    assert len(grammar.symbols) < 150


def test_round_trip_preserves_document_order_and_offsets(
    spark, odd_docs, tokenizer, tmp_path, many_tasks
):
    output_dir = str(tmp_path / "shards [1]")
    write_token_shards(odd_docs, output_dir, tokenizer, END_ID, shard_tokens=300)
    sorted_docs = sort_nulls_first(
        (doc_id, text or "") for doc_id, text in make_edge_case_documents()
    )
    token_bytes = [document_bytes(text) for _, text in sorted_docs]
    token_counts = [len(content) // 4 for content in token_bytes]
    expected = list(
        zip(
            accumulate(token_counts, initial=0),
            (row[0] for row in sorted_docs),
            token_counts,
            token_bytes,
        )
    )
    columns = ("start", "doc_id", "n_tokens", "ids")
    assert rows(read_token_shards(spark, output_dir), *columns) == expected

    parts = rows(read_raw_shards(spark, output_dir), "part")
    assert 1 < len(set(parts)) < len(parts)
    for requested_ids in ([-2, 54, 131, 999], []):
        subset_df = read_token_shards(spark, output_dir, doc_ids=requested_ids)
        assert rows(subset_df, *columns) == [
            row for row in expected if row[1] in requested_ids
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(odd_docs, output_dir, tokenizer, END_ID)
