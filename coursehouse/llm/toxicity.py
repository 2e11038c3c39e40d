"""Toxicity scoring with multiple-instance learning.

A document is a bag of sentences, and only the bag is labelled. A logistic model assigns each
sentence a probability from its features (``cues``): words and word stems. Noisy-OR pooling combines
the probabilities, so a document is toxic if any sentence is. Training on document labels thus
identifies toxic sentences, and a sentence's contribution is independent of document length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import HashSet, mix64, sizes_to_offsets, sizes_to_run_ids
from coursehouse.llm.columns import WorkingTable, annotate, map_batches
from coursehouse.llm.texts import (
    ALPHANUMERIC,
    NON_WHITESPACE,
    Texts,
    byte_class,
    to_list_array,
    records,
)
from coursehouse.operators.frames import summarize
from coursehouse.workspace import materialize, materialize_with_metrics

THRESHOLD = 0.3
MAX_EXAMPLES = 30_000
MAX_FEATURES = 5_000
MAX_OCCURRENCES = 1_000_000
OUTPUT_COLUMNS = (
    "toxicity double, "
    "offending_sentences array<struct<position: bigint, sentence: string, toxicity: double>>"
)

_STEM_BYTES = 5
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
# A feature gets a high prior weight once its G statistic exceeds _TRUSTED * sqrt(toxic examples).
_TRUSTED = 3.0
_TRUSTED_WEIGHT = 17.0
_PULL_UP, _PULL_DOWN = 0.05, 0.1
_TRAINING_STEPS = 300
_MIN_LOGIT = -25.0
# Low enough that a document of a million sentences without features stays below the threshold.
_MAX_BIAS = -15.0
_SENTENCE_END = byte_class(rb"[.!?]")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over ``cues``, a sorted array of feature hashes.

    A sentence's logit is ``bias`` plus the weights of its features.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_occurrences: int = MAX_OCCURRENCES,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``max_examples`` labelled documents by id hash. Spark selects the
    ``max_features`` features most associated with the label. The weights are fitted on the driver,
    using as many sampled documents as fit within ``max_occurrences`` feature occurrences.

    Null ids, labels and texts are ignored. Texts are deduplicated, and conflicting labels resolve
    to 1. Without examples of both classes, the model scores every text close to 0.
    """
    examples, metrics = materialize_with_metrics(
        _sample_examples(docs, labels, max_examples),
        "examples",
        n="count(*)",
        toxic="count_if(toxic)",
    )
    toxic_count = metrics["toxic"]
    clean_count = metrics["n"] - metrics["toxic"]
    cues, g_statistics = _select_features(
        examples, toxic_count, clean_count, max_features
    )
    schema = (
        "rank bigint, toxic boolean, size bigint, sentences array<int>, cues array<int>"
    )
    bags = map_batches(
        examples, lambda batch: [_build_feature_bags(batch, cues)], schema
    )
    sample = _collect_feature_bags(materialize(bags, "bags"), max_occurrences)
    return ToxicityModel(cues, *_fit(sample, g_statistics))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and the ``offending_sentences`` scoring at least ``threshold``.

    Reads only ``text``, without truncation. Every row is kept and scored independently of its
    id. Null, empty and wordless texts score 0. Other columns pass through unless overwritten.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        sentences = _Sentences(batch["text"])
        sentence_ids, feature_ids = sentences.occurrences(model.cues)
        logits = model.bias + np.bincount(
            sentence_ids, model.weights[feature_ids], len(sentences.documents)
        )
        hazards = np.logaddexp(0, logits)
        scores = -np.expm1(-hazards)
        offending_ids = np.flatnonzero(scores >= threshold)
        return {
            "toxicity": -np.expm1(
                -np.bincount(sentences.documents, hazards, len(batch))
            ),
            "offending_sentences": records(
                np.searchsorted(offending_ids, sentences.offsets),
                position=offending_ids
                - sentences.offsets[sentences.documents[offending_ids]],
                sentence=sentences.spelled(offending_ids),
                toxicity=scores[offending_ids],
            ),
        }

    return annotate(docs, score_batch, OUTPUT_COLUMNS)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``toxicity`` is below ``threshold``, with their original columns."""
    table = WorkingTable(docs, text="string")
    return table.finish(
        score_toxicity(table.rows, model).filter(F.col("toxicity") < threshold), []
    )


class _Sentences:
    """A batch of texts split into sentences, excluding sentences without words.

    A sentence ends at a newline, or at ``.``, ``!`` or ``?`` followed by whitespace.
    """

    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:] = texts.data == ord("\n")
        is_boundary[1:-1] |= (
            texts.matching(_SENTENCE_END)[:-1] & ~texts.matching(NON_WHITESPACE)[1:]
        )
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary)
        self._spelled = Texts(texts.data, starts).to_arrow().view(pa.large_string())
        self._words = _replace_unicode_punctuation(
            Texts.of(pc.utf8_lower(self._spelled))
        ).words(ALPHANUMERIC)
        self._worded = np.flatnonzero(self._words.counts)
        self.offsets = np.searchsorted(starts[self._worded], texts.offsets)
        self.documents = sizes_to_run_ids(np.diff(self.offsets))

    def spelled(self, sentence_ids: np.ndarray) -> pa.Array:
        return pc.ascii_trim_whitespace(self._spelled.take(self._worded[sentence_ids]))

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return sentence indices and hashes for all words and for the stems of longer words."""
        words = self._words
        sizes = words.ends - words.starts
        sentence_ids = sizes_to_run_ids(words.counts[self._worded])
        long_word_ids = np.flatnonzero(sizes > _STEM_BYTES)
        word_hashes = words.texts.hashes(words.starts, sizes)
        stem_hashes = words.texts.hashes(
            words.starts[long_word_ids], _STEM_BYTES, seed=1
        )
        return np.concatenate(
            [sentence_ids, sentence_ids[long_word_ids]]
        ), np.concatenate([word_hashes, stem_hashes])

    def occurrences(self, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and the index into ``cues`` of each feature occurrence."""
        sentence_ids, hashes = self.features()
        matches, feature_ids = HashSet(cues).find(hashes)
        return sentence_ids[matches], feature_ids


def _replace_unicode_punctuation(texts: Texts) -> Texts:
    """Replace U+0080 to U+00BF and U+2000 to U+203F (quotes, dashes, whitespace) with spaces."""
    data = texts.data.copy()
    latin1_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero(data == 0xE2)
    punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
    data[
        np.concatenate(
            [
                latin1_starts,
                latin1_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = ord(" ")
    return Texts(data, texts.offsets)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    texts = WorkingTable(docs, doc_id="bigint", text="string").rows.select(
        "doc_id", "text"
    )
    valid_labels = WorkingTable(labels, doc_id="bigint", toxic="int").rows.filter(
        "toxic IS NOT NULL"
    )
    sampled_labels = (
        summarize(valid_labels, "doc_id", toxic="max(toxic) > 0")
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(
        F.broadcast(materialize(sampled_labels, "labels")), "doc_id"
    ).filter("text <> ''")
    deduplicated = summarize(labelled, "text", toxic="max(toxic)")
    return deduplicated.withColumn("rank", F.xxhash64("text"))


def _count_features(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Compute each feature's document frequency in the batch, overall and among toxic documents."""
    sentences = _Sentences(batch["text"])
    sentence_ids, hashes = sentences.features()
    doc_indices = sentences.documents[sentence_ids]
    _, first_indices = np.unique(
        hashes ^ mix64(doc_indices.astype(np.uint64)), return_index=True
    )
    features, feature_ids, counts = np.unique(
        hashes[first_indices], return_inverse=True, return_counts=True
    )
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices[first_indices]]
    toxic_counts = np.bincount(feature_ids[is_toxic], minlength=len(features))
    return [
        pa.record_batch(
            {"cue": features.view(np.int64), "n": counts, "toxic": toxic_counts}
        )
    ]


def _select_features(
    examples: DataFrame, toxic: int, clean: int, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and G statistics of the most significant features.

    A feature must occur in toxic documents at least twice as often, relative to class size.
    """
    if not toxic or not clean:
        return np.zeros(0, np.uint64), np.zeros(0)
    feature_counts = map_batches(
        examples, _count_features, "cue bigint, n bigint, toxic bigint"
    )
    toxic_rate = f"{toxic / (toxic + clean)}D"
    absent_count = f"({toxic + clean} - n)"
    contingency_cells = {
        "toxic": f"n * {toxic_rate}",
        "(n - toxic)": f"n * (1 - {toxic_rate})",
        f"({toxic} - toxic)": f"{absent_count} * {toxic_rate}",
        f"({clean} - n + toxic)": f"{absent_count} * (1 - {toxic_rate})",
    }
    g_statistic_sql = " + ".join(
        f"IF({observed} > 0, 2 * {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in contingency_cells.items()
    )
    top_features = (
        summarize(feature_counts, "cue", n="sum(n)", toxic="sum(toxic)")
        .filter(f"toxic / {toxic} >= 2 * (n - toxic) / {clean}")
        .selectExpr("cue", f"{g_statistic_sql} AS statistic")
        .filter(f"statistic >= {_SIGNIFICANCE_THRESHOLD}")
        .orderBy(F.desc("statistic"), "cue")
        .limit(max_features)
        .toArrow()
    )
    cues = top_features["cue"].to_numpy().view(np.uint64)
    return np.sort(cues), top_features["statistic"].to_numpy()[np.argsort(cues)]


def _build_feature_bags(batch: pa.RecordBatch, cues: np.ndarray) -> pa.RecordBatch:
    """Encode each example as a sentence count plus sentence and feature indices per occurrence."""
    sentences = _Sentences(batch["text"])
    sentence_ids, feature_ids = sentences.occurrences(cues)
    order = np.argsort(sentence_ids, kind="stable")
    sentence_ids = sentence_ids[order]
    feature_ids = feature_ids[order]
    offsets = np.searchsorted(sentence_ids, sentences.offsets)
    positions = sentence_ids - sentences.offsets[sentences.documents[sentence_ids]]
    columns = {
        "rank": batch["rank"],
        "toxic": batch["toxic"],
        "size": np.diff(sentences.offsets),
        "sentences": to_list_array(offsets, positions.astype(np.int32)),
        "cues": to_list_array(offsets, feature_ids.astype(np.int32)),
    }
    return pa.record_batch(columns)


def _collect_feature_bags(bags: DataFrame, max_occurrences: int) -> pa.Table:
    """Collect bags to the driver in rank order, up to ``max_occurrences`` feature occurrences.

    The unpartitioned window is bounded by ``max_examples`` rows.
    """
    sizes = bags.selectExpr("rank", "size(cues) AS n").filter(f"n <= {max_occurrences}")
    running_totals = sizes.selectExpr("rank", "sum(n) OVER (ORDER BY rank) AS total")
    within_limit = running_totals.filter(f"total <= {max_occurrences}")
    return (
        bags.join(F.broadcast(within_limit), "rank", "semi").toArrow().sort_by("rank")
    )


def _fit(bags: pa.Table, g_statistics: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximizing the noisy-OR likelihood with Rprop.

    Toxic terms tend to co-occur, so the likelihood alone would weight a few and ignore the rest. A
    prior therefore keeps the weights of highly significant features high unless clean documents
    contradict it. It shrinks the others toward zero unless they are needed to explain toxic
    documents, since in a large sample many words pass the G-test by chance. Weights are
    non-negative, so benign words can't offset toxic ones. A per-document leak term absorbs label
    noise and out-of-vocabulary toxic terms.
    """
    is_toxic = bags["toxic"].to_numpy().astype(bool)
    sizes = bags["size"].to_numpy()
    feature_ids = pc.list_flatten(bags["cues"]).to_numpy()
    bag_offsets = np.repeat(
        sizes_to_offsets(sizes)[:-1], pc.list_value_length(bags["cues"]).to_numpy()
    )
    matched_sentences, sentence_ids = np.unique(
        bag_offsets + pc.list_flatten(bags["sentences"]).to_numpy(), return_inverse=True
    )
    doc_indices = (
        np.searchsorted(sizes_to_offsets(sizes), matched_sentences, side="right") - 1
    )
    unmatched_counts = sizes - np.bincount(doc_indices, minlength=len(sizes))
    prior = _TRUSTED_WEIGHT / (
        1 + (_TRUSTED * np.sqrt(is_toxic.sum()) / g_statistics) ** 6
    )

    def sigmoid(logits: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -logits))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, (bias, leak) = parameters[:-2], parameters[-2:]
        logits = bias + np.bincount(
            sentence_ids, weights[feature_ids], len(matched_sentences)
        )
        hazards = np.bincount(doc_indices, np.logaddexp(0, logits), len(sizes))
        hazards = (
            hazards + unmatched_counts * np.logaddexp(0, bias) + np.logaddexp(0, leak)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1)
        logit_grad = hazard_grad[doc_indices] * sigmoid(logits)
        prior_grad = np.where(weights < prior, _PULL_UP, _PULL_DOWN) * (weights - prior)
        weight_grad = (
            np.bincount(feature_ids, logit_grad[sentence_ids], len(prior)) + prior_grad
        )
        bias_grad = logit_grad.sum() + hazard_grad @ unmatched_counts * sigmoid(bias)
        return np.append(weight_grad, [bias_grad, hazard_grad.sum() * sigmoid(leak)])

    if not is_toxic.any():
        return np.zeros(len(prior)), _MIN_LOGIT
    lower_bounds = np.append(np.zeros(len(prior)), [_MIN_LOGIT, _MIN_LOGIT])
    upper_bounds = np.append(np.full(len(prior), np.inf), [_MAX_BIAS, 0])
    # Initialize all weights high, because the likelihood gradient nearly vanishes at zero.
    parameters = np.append(prior.clip(min=-2 - _MAX_BIAS), [_MAX_BIAS, -4.0])
    step_sizes = np.full(len(parameters), 0.1)
    previous_signs = np.zeros(len(parameters))
    for _ in range(_TRAINING_STEPS):
        signs = np.sign(compute_gradient(parameters))
        sign_changed = signs * previous_signs < 0
        step_sizes = (step_sizes * np.where(sign_changed, 0.5, 1.2)).clip(1e-4, 0.5)
        previous_signs = np.where(sign_changed, 0, signs)
        parameters = np.clip(
            parameters - previous_signs * step_sizes, lower_bounds, upper_bounds
        )
    return parameters[:-2], float(parameters[-2])
