"""Language identification by selecting the character model with the lowest cross-entropy.

A fraction of the training texts is first held out to evaluate the models on unseen text. This
calibrates the prediction confidence and the cross-entropy threshold above which a text is rejected
as matching no trained language. The final models are trained on all texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.columns import WorkingTable, annotate, arrow_schema, map_batches
from coursehouse.llm.kneser_ney import (
    ModelPartition,
    PartitionedModels,
    extract_character_ngrams,
    estimate_probabilities,
)
from coursehouse.operators.frames import summarize
from coursehouse.workspace import materialize

UNDETERMINED = "und"
NGRAM_ORDER = 4
ENTRIES_PER_PARTITION = 1_000_000
REJECTION_RATE = 0.01
OUTPUT_COLUMNS = (
    "lang_pred string, lang_score double, cross_entropy double, lang_rejected boolean"
)

_CALIBRATION_FOLDS = 10
_BINS_PER_BIT = 100
_INVERSE_TEMPERATURES = [2 ** (-step / 2) for step in range(16)]
_COUNT_BATCH_BYTES = 8 << 20
_BITS_TYPE = "array<double>"


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling and rejection thresholds for language predictions.

    Likelihoods are raised to the power ``sharpness`` (the inverse temperature) before comparison.
    A text is rejected if its cross-entropy exceeds its language's threshold in ``limits``.
    """

    sharpness: float = 1.0
    limits: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and their calibration."""

    models: PartitionedModels
    calibration: Calibration


def train_language_model(
    docs: DataFrame,
    order: int = NGRAM_ORDER,
    part_entries: int = ENTRIES_PER_PARTITION,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModel:
    """Train and calibrate character n-gram models on every ``text`` that has a ``lang``.

    No n-grams are pruned. Each broadcast holds about ``part_entries`` of them, at roughly 50 bytes
    each. Larger models give the same result but take one scan of the texts per model partition.

    About ``rejection_rate`` of a known language's texts will be rejected; a language with too few
    texts to calibrate rejects none. Rows with a null ``lang`` or no letters are ignored.
    """
    if order < 2 or part_entries < 1:
        raise ValueError("order must be at least 2, and part_entries at least 1.")
    rows = WorkingTable(docs, text="string", lang="string").rows
    rows = rows.filter("lang IS NOT NULL AND text <> ''").selectExpr(
        "text", "lang", f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS held_back"
    )
    schema = "lang string, held_back boolean, gram string, n bigint"
    partial_counts = map_batches(
        rows, lambda batch: _tally(batch, order), schema, size=_COUNT_BATCH_BYTES
    )
    is_final_expr = (
        "explode(IF(held_back, array(true), array(true, false))) AS is_final"
    )
    counts = summarize(partial_counts, "lang", "held_back", "gram", n="sum(n)")
    counts = materialize(counts, "counts").selectExpr("*", is_final_expr)
    entries = estimate_probabilities(counts, ["lang", "is_final"], order)
    calibration_models = PartitionedModels(
        entries.filter("NOT is_final"), order, part_entries
    )
    calibration = _calibrate(
        rows.filter("held_back"), calibration_models, rejection_rate
    )
    return LanguageModel(
        PartitionedModels(entries.filter("is_final"), order, part_entries), calibration
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest ``cross_entropy`` in bits per character.

    ``lang_score`` is the prediction's calibrated probability among the trained languages.
    ``lang_rejected`` is true if the cross-entropy exceeds that language's threshold. Ties are
    broken by language name. Every row is returned and scored independently on its full ``text``.

    If a text is null or has no letters, or the model has no languages, the result is ``und``:
    score 0, null cross-entropy, rejected. Other columns pass through unless replaced.
    """
    table = WorkingTable(docs, text="string")
    calibration = model.calibration
    rows, last_partition = _score_earlier_partitions(table.rows, model.models)
    predictions = annotate(
        rows,
        lambda batch: _compute_language_columns(
            batch, last_partition.value, calibration
        ),
        OUTPUT_COLUMNS,
        earlier_bits=_BITS_TYPE,
    )
    return table.finish(predictions, arrow_schema(OUTPUT_COLUMNS).names)


def _score_earlier_partitions(
    rows: DataFrame, models: PartitionedModels
) -> tuple[DataFrame, Broadcast]:
    """Sum ``earlier_bits`` over all model partitions but the last, which is returned as a broadcast."""

    def score_partition(df: DataFrame, partition: Broadcast) -> DataFrame:
        def compute_bits(batch: pa.RecordBatch) -> dict:
            return {"bits": _score_batch(batch, partition.value)[0].tolist()}

        scored = annotate(
            df, compute_bits, f"bits {_BITS_TYPE}", earlier_bits=_BITS_TYPE
        )
        return scored.drop("earlier_bits").withColumnRenamed("bits", "earlier_bits")

    broadcast = rows.sparkSession.sparkContext.broadcast
    rows = rows.withColumn("earlier_bits", F.array().cast(_BITS_TYPE))
    for partition_id in range(models.parts - 1):
        partition = broadcast(models.load(partition_id))
        rows = materialize(score_partition(rows, partition), "scanned")
        partition.destroy()
    return rows, broadcast(models.load(models.parts - 1))


def _score_batch(
    batch: pa.RecordBatch, partition: ModelPartition
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's cumulative bits per language and its number of scored characters."""
    bits, char_counts = partition.measure(batch["text"].fill_null("").to_pylist())
    if len(earlier_bits := batch["earlier_bits"].flatten()):
        bits += earlier_bits.to_numpy().reshape(bits.shape)
    return bits, char_counts


def _tally(batch: pa.RecordBatch, order: int) -> Iterator[pa.RecordBatch]:
    groups = defaultdict(list)
    for text, *key in zip(*batch.to_pydict().values(), strict=True):
        groups[tuple(key)].append(text)
    for (lang, is_holdout), texts in groups.items():
        for ngrams in extract_character_ngrams(texts, order):
            if size := len(ngrams.distinct):
                keys = {
                    "lang": pa.repeat(lang, size),
                    "held_back": pa.repeat(is_holdout, size),
                }
                yield pa.record_batch({**keys, **ngrams.tallies()})


def _log_posteriors(bits: np.ndarray, inverse_temperature: float) -> np.ndarray:
    scaled = -inverse_temperature * (bits - bits.min(axis=1, keepdims=True))
    return scaled - np.logaddexp2.reduce(scaled, axis=1, keepdims=True)


def _compute_language_columns(
    batch: pa.RecordBatch, last_partition: ModelPartition, calibration: Calibration
) -> dict:
    texts = batch["text"].fill_null("").to_pylist()
    languages = list(last_partition.models)
    scorable = np.array(
        [bool(languages) and any(map(str.isalpha, text)) for text in texts], bool
    )
    predictions = np.full(len(texts), len(languages))
    scores = np.zeros(len(texts))
    entropies = np.zeros(len(texts))
    if scorable.any():
        bits, char_counts = (
            values[scorable] for values in _score_batch(batch, last_partition)
        )
        predictions[scorable], entropies[scorable] = (
            bits.argmin(axis=1),
            bits.min(axis=1) / char_counts,
        )
        scores[scorable] = np.exp2(
            _log_posteriors(bits, calibration.sharpness).max(axis=1)
        )
    thresholds = np.array(
        [*(calibration.limits.get(lang, math.inf) for lang in languages), -math.inf]
    )
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predictions),
        "lang_score": scores,
        "cross_entropy": pa.array(entropies, mask=~scorable),
        "lang_rejected": entropies > thresholds[predictions],
    }


def _compute_calibration_metrics(
    batch: pa.RecordBatch, last_partition: ModelPartition
) -> Iterator[pa.RecordBatch]:
    """Yield each holdout text's cross-entropy bin and its log loss at each inverse temperature."""
    labels = (
        pc.index_in(batch["lang"], pa.array(list(last_partition.models)))
        .fill_null(-1)
        .to_numpy()
    )
    bits, char_counts = _score_batch(batch, last_partition)
    rows = np.flatnonzero((labels >= 0) & (char_counts > 0))
    bins = np.ceil(bits[rows, labels[rows]] / char_counts[rows] * _BINS_PER_BIT).astype(
        np.int64
    )
    losses = {
        f"loss{step}": np.rint(
            -1e6 * _log_posteriors(bits, inverse_temperature)[rows, labels[rows]]
        )
        for step, inverse_temperature in enumerate(_INVERSE_TEMPERATURES)
    }
    yield pa.record_batch({"lang": batch["lang"].take(rows), "bin": bins, **losses})


def _calibrate(
    holdout: DataFrame, models: PartitionedModels, rejection_rate: float
) -> Calibration:
    """Fit the inverse temperature by log loss, and a conformal cross-entropy threshold per language."""
    holdout, last_partition = _score_earlier_partitions(holdout, models)
    if not (languages := list(last_partition.value.models)):
        return Calibration()
    loss_columns = [f"loss{step}" for step in range(len(_INVERSE_TEMPERATURES))]
    schema = ", ".join(
        ["lang string", "bin bigint", *(f"{name} double" for name in loss_columns)]
    )
    metrics = map_batches(
        holdout,
        lambda batch: _compute_calibration_metrics(batch, last_partition.value),
        schema,
    )
    sum_exprs = {name: f"sum({name})" for name in loss_columns}
    histogram = sorted(
        summarize(metrics, "lang", "bin", n="count(*)", **sum_exprs).collect()
    )
    last_partition.destroy()
    thresholds = {}
    for lang in languages:
        bins = [row for row in histogram if row.lang == lang]
        rank = math.ceil((sum(row.n for row in bins) + 1) * (1 - rejection_rate))
        bin_index = np.searchsorted(np.cumsum([row.n for row in bins]), rank)
        if bin_index < len(bins):
            thresholds[lang] = bins[bin_index].bin / _BINS_PER_BIT
    total_losses = [sum(row[name] for row in histogram) for name in loss_columns]
    return Calibration(_INVERSE_TEMPERATURES[np.argmin(total_losses)], thresholds)
