"""Tests for the built-in queries and the pipeline, on a stored corpus and an empty one."""

import base64
import hashlib
import inspect
import re
import zlib
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airtally.llm import queries
from airtally.llm.corpus import WORD_TOKENIZER, Corpus
from airtally.session import run_concurrently
from airtally.workspace import materialize_as_table
from tests.builders import rows
from tests.llm import brute_force
from tests.plans import watching_stored_plans

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
} | {"pipeline": corpus_pipeline.run}


def run_all_queries(spark, data_dir):
    def run(query):
        return materialize_as_table(query(spark, data_dir))

    return dict(
        zip(
            QUERIES,
            run_concurrently(spark, (partial(run, q) for q in QUERIES.values()), 4),
        )
    )


@pytest.fixture(scope="module")
def plans():
    return []


@pytest.fixture(scope="module")
def results(spark, medium_dir, plans):
    with watching_stored_plans(plans.append):
        return run_all_queries(spark, medium_dir)


@pytest.fixture(scope="module")
def texts(spark, medium_dir):
    return dict(rows(Corpus(spark, medium_dir).documents, "doc_id", "text"))


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return spark.read.parquet(f"{medium_dir}/labels.parquet")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_empty_input_returns_empty_results_with_same_schema(
    spark, medium_dir, results, tmp_path
):
    for name in ("documents", "labels", "pages", "embeddings"):
        empty_table = pq.read_table(f"{medium_dir}/{name}.parquet")[:0]
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    for name, result in run_all_queries(spark, str(tmp_path)).items():
        assert (result.dtypes, result.count()) == (results[name].dtypes, 0), name


def test_plans_have_no_cross_joins_or_row_at_a_time_udfs(results, plans):
    assert len(plans) > len(results)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    # The only single-partition stage aggregates one row per task that wrote token shards.
    (single_partition_plan,) = (
        plan for plan in plans if "SinglePartition, ENSURE_REQUIREMENTS" in plan
    )
    assert "partial_sum(n_tokens" in single_partition_plan


def test_token_shards(results, texts):
    token_bytes = list(map(brute_force.document_bytes, texts.values()))
    token_counts = [len(content) // 4 for content in token_bytes]
    expected = zip(
        texts,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, token_bytes),
    )
    assert rows(results["grammar_token_shards"]) == list(expected)


def test_simhash_groups(results, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.fingerprint_groups(fingerprints)
    assert rows(results["simhash_groups"]) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in texts
    ]


def test_packed_pieces(results, texts):
    token_bytes = {
        doc_id: brute_force.document_bytes(text) for doc_id, text in texts.items()
    }
    pieces = rows(results["packed_pieces"])
    total_tokens = sum(map(len, token_bytes.values())) // 4
    for doc_id, _, start, length, crc, _, _ in pieces:
        assert crc == zlib.crc32(token_bytes[doc_id][4 * start : 4 * (start + length)])
    assert sum(piece[3] for piece in pieces) == total_tokens
    assert len({piece[5] for piece in pieces}) < 1.02 * total_tokens / 1024


def test_bpe_round_trip(results, texts):
    ids = {
        n: brute_force.rank_encoder().encode_ordinary(text) for n, text in texts.items()
    }
    assert rows(results["bpe_round_trip"]) == [
        (n, len(ids[n]), sha256(" ".join(map(str, ids[n]))), sha256(texts[n]))
        for n in texts
    ]


def test_balanced_shards(results, texts):
    shards_df = results["balanced_shards"]
    assert rows(shards_df, "doc_id", "size", "text_crc32") == [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    shard_ids, loads = zip(*rows(shards_df.groupBy("shard").sum("size")))
    assert shard_ids == tuple(range(8)) and max(loads) < 1.001 * min(loads)


def test_token_counts(results, texts):
    counts = {
        n: len(brute_force.reference_token_ids(text, WORD_TOKENIZER))
        for n, text in texts.items()
    }
    expected = [
        (n, len(texts[n].encode()), count, count > 2048) for n, count in counts.items()
    ]
    assert rows(results["cached_token_counts"]) == expected


def test_perplexity_filter_agrees_with_labels_on_documents_passing_base_rules(
    results, labels
):
    labelled_df = (
        results["quality_verdicts"].filter("NOT base_failed").join(labels, "doc_id")
    )
    keep_rates = dict(
        rows(
            labelled_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_detects_toxicity_in_held_out_documents(results, labels, texts):
    scores_df = results["toxicity_scores"]
    expected_split = [(doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in texts]
    assert rows(scores_df, "doc_id", "held_out") == expected_split
    held_out_df = scores_df.filter("held_out").join(labels, "doc_id")
    positive_rates = dict(rows(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.7 and positive_rates[0] < 0.03


def test_warc_round_trip(spark, medium_dir, results):
    first_id_by_html, expected = {}, []
    for page_id, html in rows(Corpus(spark, medium_dir).pages, "page_id", "html"):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_ref))
    assert rows(results["warc_round_trip"]) == expected


def test_nearest_neighbours(spark, medium_dir, results):
    embedding_rows = rows(Corpus(spark, medium_dir).embeddings, "vec_id", "embedding")
    ids, vectors = map(np.array, zip(*embedding_rows))
    expected = {
        (ids[query_index], *neighbour)
        for query_index in np.flatnonzero(ids % 20 == 0)
        for neighbour in brute_force.top_k_by_inner_product(
            ids, vectors, query_index, 20
        )
    }
    actual = rows(results["nearest_neighbours"], "query_id", "vec_id", "score")
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, medium_dir, results):
    *filters, (_, pack) = corpus_pipeline.STAGES
    docs = Corpus(spark, medium_dir).documents
    rows_by_stage = [set(rows(docs))]
    for _, stage in filters:
        docs = materialize_as_table(stage(spark, docs, medium_dir))
        rows_by_stage.append(set(rows(docs)))
    raw, non_toxic, high_quality, deduplicated = rows_by_stage
    assert (
        raw > non_toxic > high_quality > deduplicated
        and len(deduplicated) > len(raw) / 2
    )

    non_toxic_ids = rows(results["toxicity_scores"].filter("predicted = 0"), "doc_id")
    assert sorted(row[:1] for row in non_toxic) == non_toxic_ids
    groups = brute_force.fingerprint_groups(
        {row[0]: brute_force.simhash(row[1]) for row in high_quality}
    )
    assert {row[0] for row in deduplicated} == set(groups.values())
    pieces = rows(pack(spark, docs, medium_dir))
    assert {piece[0] for piece in pieces} == {row[0] for row in deduplicated}
    assert pieces == rows(results["pipeline"])
