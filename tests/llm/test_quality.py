import random
from collections import Counter, defaultdict
from math import log2
from string import ascii_letters, punctuation

import pytest

from airtally.llm import kneser_ney
from airtally.llm.kneser_ney import BEGIN, END, FALLBACK_DISCOUNTS
from airtally.llm.quality import COUNTS, drop_low_quality, evaluate_quality
from tests.builders import rows
from tests.llm.brute_force import WORD_PATTERN, compute_text_stats
from tests.llm.samples import (
    documents,
    sort_nulls_first,
    make_edge_case_documents,
    prose,
)

OTHER_LANGUAGE_TEXT = (
    "schwa zürn pfl üch ach tzig ung keit heit lich ber ver ein ßen ö ä"
)


class ReferenceKneserNeyModel:
    """Recursive implementation of interpolated modified Kneser-Ney with singleton pruning."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        counts = Counter(ngrams)
        for length in range(order, 0, -1):
            raw_counts = Counter(ngram[-length:] for ngram in ngrams)
            discounts = [0, *self.estimate_discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                discount = discounts[min(count, 3)] if raw_counts[ngram] > 1 else count
                self.followers[ngram[:-1]][ngram[-1]] = count, discount
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def estimate_discounts(n):
        for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
            value = (
                n[1]
                and n[k]
                and k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            )
            yield value if 0 < value < k else fallback

    def grams(self, text):
        padded = bytes([BEGIN] * (self.order - 1)) + text.encode() + bytes([END])
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (followers := self.followers.get(ngram[:-1])):
            return lower_order_prob
        count, discount = followers.get(ngram[-1], (0, 0))
        total_count, total_discount = map(sum, zip(*followers.values()))
        return (count - discount + total_discount * lower_order_prob) / total_count

    def bits_per_word(self, text):
        """Yield bits per word for the full model, then without its highest-order n-grams."""
        n_words = max(
            1, sum(bool(word.strip(punctuation)) for word in WORD_PATTERN.findall(text))
        )
        for start in (0, 1):
            yield -sum(
                log2(self.probability(ngram[start:])) for ngram in self.grams(text)
            ) / n_words


@pytest.mark.parametrize("order, common_entries", [(5, 1000), (3, 0), (2, 10**6)])
def test_perplexities_match_reference_model(spark, order, common_entries):
    corpus = {
        "a": [prose(seed, 100) for seed in range(4)] + [""],
        None: [prose(seed, 50, OTHER_LANGUAGE_TEXT) for seed in range(3)],
        "unseen": [],
    }
    train_rows = [(0, text, lang) for lang, texts in corpus.items() for text in texts]
    model = kneser_ney.train(
        documents(spark, train_rows), order, common_entries=common_entries
    )
    assert len(model.common.hashes) <= common_entries and model.common.complete == (
        order == 2
    )

    texts = [
        prose(0, 100),
        prose(9, 80),
        prose(9, 30, OTHER_LANGUAGE_TEXT),
        "",
        "| 日本 | \x00",
    ]
    cases = [(text, lang) for lang in corpus for text in texts]
    docs = documents(spark, [(doc_id, *case) for doc_id, case in enumerate(cases)] * 2)
    columns = ("doc_id", "log_perplexity", "continuation_log_perplexity")
    actual = rows(evaluate_quality(docs, model=model), *columns)
    assert actual[::2] == actual[1::2]
    assert actual[::2] == [
        pytest.approx(
            (doc_id, *ReferenceKneserNeyModel(corpus[lang], order).bits_per_word(text)),
            rel=1e-5,
        )
        for doc_id, (text, lang) in enumerate(cases)
    ]


def test_text_stats_and_base_rules_handle_edge_cases(spark):
    fifty_words = " ".join(f"w{i}" for i in range(50))
    half_repeated = f"{fifty_words} {'x ' * 50}"
    edge_cases = [
        fifty_words,
        fifty_words[3:],
        half_repeated,
        f"{half_repeated} x",
        "a b",
        "c a b c",
    ]
    input_rows = [
        *make_edge_case_documents(),
        *enumerate([*edge_cases, prose(1, 10**6)], start=1000),
    ]
    expected = []
    for doc_id, text in input_rows:
        counts = compute_text_stats(text)
        failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        expected.append((doc_id, *counts.values(), failed))
    quality_df = evaluate_quality(documents(spark, input_rows))
    assert rows(quality_df, "doc_id", *COUNTS, "base_failed") == sort_nulls_first(
        expected
    )
    assert quality_df.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_drops_per_language_perplexity_outliers_and_keeps_duplicated_clean_text(spark):
    rng = random.Random(1)
    clean = [(prose(seed, 150), "a") for seed in range(60)] + [
        (prose(0, 150), "a")
    ] * 30
    clean += [(prose(seed, 150, OTHER_LANGUAGE_TEXT), "b") for seed in range(60)]
    gibberish = " ".join("".join(rng.choices(ascii_letters, k=8)) for _ in range(80))
    repetitive_text = " ".join(
        rng.choices("ka lo mi ne su ta re vi do pa".split(), k=80)
    )
    low_quality = [(gibberish, "a"), (repetitive_text, "a"), ("short", "b")]
    without_band = [(gibberish, "rare")]
    docs = documents(
        spark, [(None, *row) for row in clean + low_quality + without_band]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df, "text", "lang") == sorted(clean + without_band)

    # The model also detects a wrong language label if the text was not in its training data.
    model = kneser_ney.train(filtered_df)
    with_mislabelled_df = filtered_df.union(
        documents(spark, [(1, prose(99, 60, OTHER_LANGUAGE_TEXT), "a")])
    )
    assert rows(drop_low_quality(with_mislabelled_df, model=model)) == rows(filtered_df)


def random_letters(seed):
    """Generate synthetic gibberish made of random three-letter words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_letters, k=3)) for _ in range(80))


def make_near_duplicates(text, count):
    """Yield synthetic near-duplicates of the text, each with two words replaced."""
    for seed in range(count):
        rng, words = random.Random(seed), text.split(" ")
        for i in rng.sample(range(len(words)), 2):
            words[i] = prose(rng.getrandbits(32), 1)
        yield " ".join(words)


def test_high_near_duplicate_ratio_does_not_skew_perplexity_band(spark):
    clean = [prose(seed, 150) for seed in range(87)]
    gibberish = list(map(random_letters, range(3)))
    input_rows = [
        (doc_id, text, lang)
        for lang, n_duplicates in [("40%", 60), ("85%", 510)]
        for doc_id, text in enumerate(
            [*clean, *gibberish, *make_near_duplicates(prose(99, 150), n_duplicates)]
        )
    ]
    actual = rows(evaluate_quality(documents(spark, input_rows)), "doc_id", "kept")
    assert actual == sorted(
        (doc_id, text not in gibberish) for doc_id, text, _ in input_rows
    )


def test_rejects_gibberish_with_many_exact_or_near_duplicates(spark):
    clean = [prose(seed, 150) for seed in range(60)]
    gibberish = random_letters(0)
    groups = {
        "once": [gibberish],
        "exact": [gibberish] * 1000,
        "near": make_near_duplicates(gibberish, 1000),
    }
    input_rows = [
        (*row, lang)
        for lang, copies in groups.items()
        for row in enumerate([*clean, *copies])
    ]
    quality_df = evaluate_quality(documents(spark, input_rows))
    assert rows(quality_df, "doc_id", "kept") == sorted(
        (row[0], row[0] < 60) for row in input_rows
    )


def test_rare_language_uses_pooled_spread_and_single_document_language_has_no_band(
    spark,
):
    common = [(prose(seed, 150), "common", True, True) for seed in range(60)]
    rare = [
        (prose(seed, 300, OTHER_LANGUAGE_TEXT), "rare", True, True) for seed in range(9)
    ]
    gibberish = [(random_letters(seed), "rare", False, True) for seed in range(4)]
    cases = list(
        enumerate([*common, *rare, *gibberish, (prose(0, 150), "lone", True, False)])
    )
    quality_df = evaluate_quality(
        documents(spark, [(doc_id, *row[:2]) for doc_id, row in cases])
    )
    assert rows(quality_df, "doc_id", "kept") == [
        (doc_id, row[2]) for doc_id, row in cases
    ]
    assert rows(quality_df, "doc_id", "has_band") == [
        (doc_id, row[3]) for doc_id, row in cases
    ]
