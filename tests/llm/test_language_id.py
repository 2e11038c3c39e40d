"""Tests for Kneser-Ney models against the textbook recursion and for language ID on unseen text."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from coursehouse.llm.kneser_ney import CODE_POINTS
from coursehouse.llm.language_id import (
    ENTRIES_PER_PARTITION,
    identify_language,
    train_language_model,
)
from tests.helpers import make_df
from tests.llm.corpus import documents, random_text

# Synthetic languages. The first two share most of their letters.
SYLLABLES = {
    "aa": "ka lo mi nu ta ri".split(),
    "bb": "ak ol im un ta ri".split(),
    "cc": "шо жи ля ду ве".split(),
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, text="string", lang="string")


def generate_language_samples(samples_per_lang, seed):
    rng = random.Random(seed)
    return [
        (random_text(rng, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(samples_per_lang)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_language_samples(900, seed=0)
    edge_cases = [(None, "aa"), ("", "bb"), ("123", "dd"), ("kalo", None), rows[0]]
    return train_language_model(
        make_labelled_df(spark, rows + edge_cases), rejection_rate=0.05
    )


def reference_surprisal_bits(training_texts, text, order):
    def get_ngrams(line):
        padded = f"{' ' * (order - 1)}{line} "
        return [padded[i : i + order] for i in range(len(line) + 1)]

    counts_by_order = {
        order: Counter(ngram for line in training_texts for ngram in get_ngrams(line))
    }
    for size in range(order - 1, 0, -1):
        counts_by_order[size] = Counter(
            ngram[1:] for ngram in counts_by_order[size + 1]
        )

    def probability(ngram):
        if not ngram:
            return 1 / CODE_POINTS
        counts = counts_by_order[len(ngram)]
        n1, n2 = (list(counts.values()).count(count) + 1 for count in (1, 2))
        discount = n1 / (n1 + 2 * n2)
        backoff_prob = probability(ngram[1:])
        context_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        discounted = max(counts[ngram] - discount, 0)
        return (
            (discounted + discount * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return -sum(math.log2(probability(ngram)) for ngram in get_ngrams(text))


@pytest.mark.parametrize("part_entries", [ENTRIES_PER_PARTITION, 70])
def test_cross_entropy_matches_reference_implementation(spark, part_entries):
    training_texts = [
        random_text(random.Random(seed), 12, SYLLABLES["aa"]) for seed in range(20)
    ]
    docs = make_labelled_df(spark, [(text, "aa") for text in training_texts])
    model = train_language_model(docs, part_entries=part_entries)
    text = "kalo mix nuriß ta"
    prediction = identify_language(documents(spark, [(1, text.title())]), model).first()
    assert prediction.cross_entropy == pytest.approx(
        reference_surprisal_bits(training_texts, text, 4) / (len(text) + 1)
    )


def test_partitioned_model_probabilities_sum_to_one(spark):
    rows = [(random_text(random.Random(0), 200, SYLLABLES["aa"]), "aa")]
    models = train_language_model(make_labelled_df(spark, rows), part_entries=60).models
    ngrams = np.tile(np.array([*map(ord, " ka"), 0], np.uint32), (CODE_POINTS - 1, 1))
    ngrams[:, -1] = np.arange(1, CODE_POINTS)
    bits = sum(
        models.load(partition).costs(ngrams) for partition in range(models.parts)
    )
    assert models.parts > 1 and np.exp2(-bits).sum() == pytest.approx(1, abs=1e-5)


def test_results_are_independent_of_partition_size(spark):
    training_df = make_labelled_df(
        spark, [*generate_language_samples(120, seed=3), ("𐌰𐌱 語ａ 𐌰語", "dd")]
    )
    texts = [text for text, _ in generate_language_samples(20, seed=4)]
    texts += ["𐌰𐌱ａ ka 語", "zzz", "", None]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'mine' AS earlier_bits")
    baseline, partitioned = (
        train_language_model(training_df, 4, size, 0.2)
        for size in (ENTRIES_PER_PARTITION, 300)
    )
    assert partitioned.models.parts > 2
    assert (
        baseline.calibration.limits and partitioned.calibration == baseline.calibration
    )
    expected = [
        pytest.approx(row)
        for row in sorted(identify_language(docs, baseline).collect())
    ]
    assert (
        sorted(map(tuple, identify_language(docs, partitioned).collect())) == expected
    )


def test_classifies_unseen_texts_with_low_rejection_rate(spark, model):
    rows = generate_language_samples(200, seed=1)
    predictions = identify_language(make_labelled_df(spark, rows), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.lang_score <= 1 for row in predictions
    )
    assert 0 < sum(row.lang_rejected for row in predictions) < 0.12 * len(rows)


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    texts = ["the quick brown fox jumps", "語", None, "", "12 + ٣ = ½", "\u0301"]
    predictions = identify_language(documents(spark, enumerate(texts)), model).collect()
    assert all(row.lang_rejected for row in predictions)
    assert all(row.lang_pred in SYLLABLES for row in predictions[:2])
    assert {row[2:5] for row in predictions[2:]} == {("und", 0, None)}


def test_long_text_is_scored_without_truncation(spark, model):
    aa_text, bb_text = (
        random_text(random.Random(2), 1_000, SYLLABLES[lang]) + " "
        for lang in ("aa", "bb")
    )
    docs = documents(
        spark, [(1, aa_text * 400 + bb_text * 1_000), (2, aa_text * 4 + bb_text * 10)]
    )
    long_row, short_row = identify_language(docs, model).drop("text").collect()
    assert long_row.lang_pred == "bb"
    assert long_row.cross_entropy == pytest.approx(short_row.cross_entropy, rel=1e-3)
