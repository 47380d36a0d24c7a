import random
from math import copysign, exp, sqrt

import numpy as np
import pytest

from airtally.llm import toxicity
from airtally.llm.ftrl import Ftrl
from tests.builders import rows
from tests.llm.samples import documents, make_edge_case_documents, prose

# Synthetic insults. "wet" and "sock" are toxic only when they appear close together, in that order.
INSULTS = ["Grumbleworm!", "snorkface", "wet sock", "wet {} sock"]


def make_labelled_text(seed):
    rng = random.Random(seed)
    is_toxic = rng.random() < 0.3
    phrase = rng.choice(INSULTS).format(prose(-seed, 1)) if is_toxic else "sock"
    return f"{prose(seed, 40)} {phrase} {prose(seed + 10**6, 40)} wet", int(is_toxic)


EXAMPLES = {doc_id: make_labelled_text(doc_id) for doc_id in range(900)}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, text) for doc_id, (text, _) in EXAMPLES.items()])


@pytest.fixture(scope="module")
def labels(spark):
    label_rows = [(doc_id, EXAMPLES[doc_id][1]) for doc_id in range(600)]
    edge_cases = [(None, 1), (700, None), (10**9, 1), *label_rows[:50]]
    return spark.createDataFrame(label_rows + edge_cases, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(docs, labels):
    return toxicity.train(docs, labels)


def test_ftrl_update_matches_published_algorithm():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.3, l2=0.1, epochs=20)
    values = [1.0, 0.5, 0.01]
    z, n = [0.0] * 3, [0.0] * 3

    def compute_weight(i):
        if abs(z[i]) <= 0.3:
            return 0.0
        return -(z[i] - copysign(0.3, z[i])) / ((1.0 + sqrt(n[i])) / 0.5 + 0.1)

    for _ in range(20):
        w = [compute_weight(i) for i in range(3)]
        error = 1 / (1 + exp(-np.dot(w, values))) - 1
        for i, value in enumerate(values):
            z[i] += (
                error * value
                - (sqrt(n[i] + (error * value) ** 2) - sqrt(n[i])) / 0.5 * w[i]
            )
            n[i] += (error * value) ** 2
    fitted_weights = learner.fit([np.arange(3)], np.ones(1), np.array(values))
    assert fitted_weights.tolist() == pytest.approx(
        [compute_weight(0), compute_weight(1), 0.0]
    )


def test_detects_toxic_unigrams_bigrams_and_skip_grams_in_held_out_documents(
    docs, model
):
    filtered_df = toxicity.drop_toxic(docs.filter("doc_id >= 600"), model, 0.7)
    assert filtered_df.columns == docs.columns
    non_toxic_ids = {(doc_id,) for doc_id in range(600, 900) if not EXAMPLES[doc_id][1]}
    assert len(non_toxic_ids ^ set(rows(filtered_df, "doc_id"))) <= 3
    assert len(model.features) < 100


def test_model_is_independent_of_partitioning_and_unlabelled_rows(docs, labels, model):
    retrained = toxicity.train(
        docs.filter("doc_id < 600").repartition(7), labels.repartition(2)
    )
    np.testing.assert_array_equal(retrained.features, model.features)
    np.testing.assert_array_equal(retrained.weights, model.weights)


def test_scores_every_row_and_detects_insult_in_long_document(spark, model):
    long_toxic_doc = (-99, "harmless filler " * 300_000 + "SNORKFACE.")
    scored_df = toxicity.score_toxicity(
        documents(spark, [*make_edge_case_documents(), long_toxic_doc]), model
    )
    scores = rows(scored_df, "doc_id", "score")
    assert len(scores) == len(make_edge_case_documents()) + 1 and all(
        0 <= s <= 1 for _, s in scores
    )
    assert dict(scores)[-99] > 0.7 > dict(scores)[-30] == dict(scores)[-23]


def test_scores_are_one_half_without_training_examples(docs, labels):
    scored_df = toxicity.score_toxicity(
        docs, toxicity.train(docs, labels, max_examples=0)
    )
    assert set(rows(scored_df, "score")) == {(0.5,)}


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(docs, labels, label):
    model = toxicity.train(docs, labels.filter(f"toxic = {label}"), max_examples=30)
    assert {
        round(score) for (score,) in rows(toxicity.score_toxicity(docs, model), "score")
    } == {label}


def test_detects_rare_insults_with_examples_split_across_learners(spark, monkeypatch):
    # Each synthetic insult appears in only four labelled documents.
    insults = [f"{letter * 3}blat" for letter in "bcfghjqwxz"]
    suffixes = insults * 4 + [""] * 560
    train_rows = [
        (doc_id, f"{prose(doc_id, 40)} {suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]
    label_rows = [(doc_id, int(bool(suffix))) for doc_id, suffix in enumerate(suffixes)]
    monkeypatch.setattr(
        toxicity, "_BYTES_PER_LEARNER", sum(len(text) for _, text in train_rows) // 6
    )
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = toxicity.train(documents(spark, train_rows), labels)

    held_out_rows = [
        (n, f"{prose(1000 + n, 40)} {word}")
        for n, word in enumerate(insults + [""] * 10)
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, held_out_rows), model, 0.7)
    assert rows(filtered_df, "doc_id") == [(doc_id,) for doc_id in range(10, 20)]
