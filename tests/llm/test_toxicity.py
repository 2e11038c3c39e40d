"""Tests for training a toxicity model on document labels, evaluated on held-out text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coursehouse.llm import toxicity
from coursehouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import make_df
from tests.llm.corpus import documents, random_text

# Nonsense words used as placeholders for real insults.
INSULTS = ("grumblewort", "snarf", "blörk")


def random_sentences(rng, count):
    return [f"{random_text(rng, rng.randint(3, 12))}." for _ in range(count)]


def labels(spark, rows):
    return make_df(spark, rows, doc_id="bigint", toxic="int")


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels: 1 in 5 documents has an insult and 1 in 40 is mislabelled."""
    rng, docs, label_rows = random.Random(0), [], []
    for doc_id in range(600):
        sentences = random_sentences(rng, rng.randint(2, 30))
        if is_toxic := doc_id % 5 == 0:
            sentences[
                rng.randrange(len(sentences))
            ] += f" {random_text(rng, 3)} {rng.choice(INSULTS)}!"
        docs.append((doc_id, " ".join(sentences)))
        label_rows.append((doc_id, int(is_toxic != (doc_id % 40 == 1))))
    docs += [(600, None), (601, ""), (602, "..."), (None, "snarf"), docs[0]]
    label_rows += [
        (600, 1),
        (601, 1),
        (602, 1),
        (None, 1),
        (0, 0),
        (2, None),
        (9_999, 1),
    ]
    return documents(spark, docs), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity(*training)


def test_drops_unseen_toxic_documents_and_keeps_clean_ones(spark, model):
    rng = random.Random(1)
    clean = [" ".join(random_sentences(rng, 20)) for _ in range(100)]
    toxic = [f"{text} You “{rng.choice(INSULTS).upper()}”" for text in clean[:30]]
    filtered_df = drop_toxic(documents(spark, enumerate(clean + toxic)), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100))


def test_finds_offending_sentence_at_end_of_long_document(spark, model):
    long_text = "\n".join(random_sentences(random.Random(2), 40_000))
    docs_df = documents(
        spark, [(1, long_text), (2, f"{long_text}  What a snarf! The end.")]
    )
    clean, toxic = score_toxicity(docs_df, model).orderBy("doc_id").collect()
    assert clean.toxicity < 0.3 and clean.offending_sentences == []
    assert [sentence[:2] for sentence in toxic.offending_sentences] == [
        (40_000, "What a snarf!")
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    texts = ["ka snarf.", "lo blörk.", "ka snarf. lo blörk.", None, "?!"]
    docs_df = documents(spark, enumerate(texts))
    first, second, combined, *empty_scores = (
        row.toxicity for row in score_toxicity(docs_df, model).collect()
    )
    assert 1 - combined == pytest.approx((1 - first) * (1 - second))
    assert empty_scores == [0, 0]


def test_training_does_not_depend_on_partitioning(training, model):
    retrained = train_toxicity(*(df.repartition(3) for df in training))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.bias == model.bias
    )


def test_training_respects_max_occurrences(training, monkeypatch):
    monkeypatch.setattr(toxicity, "_fit", lambda bags, _: (bags["cues"].to_pylist(), 0))
    captured_cues = train_toxicity(*training, max_occurrences=50).weights
    assert 40 < sum(map(len, captured_cues)) <= 50


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_drops_nothing_when_labels_are_empty_or_single_class(spark, marks):
    docs_df = documents(spark, [(1, "ka lo.")])
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, labels(spark, marks))).count() == 1
    )
