"""Interpolated Kneser-Ney character models (Chen and Goodman, 1999), trained with Spark.

The models are stored as an unpruned n-gram table. It is range-partitioned into bounded partitions
by *history*: the characters before the predicted one, in reverse order. A character's probability
depends only on the prefixes of its history, so a single partition can score it, and a text's
surprisal in bits is the sum over all partitions.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import HashArray, mix64, sizes_to_offsets
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.operators.sequences import with_position
from coursehouse.workspace import materialize

CODE_POINTS = sys.maxunicode + 1

_SPACE = ord(" ")
_CHARACTERS_PER_BATCH = 1 << 21


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup that lowercases letters and marks and maps the rest to a space."""
    chars = (chr(code) for code in range(CODE_POINTS))
    folded = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in chars
    )
    return np.fromiter(folded, np.uint32, CODE_POINTS)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of code points. Leading zeros do not affect the hash."""
    factors = mix64(np.arange(ngrams.shape[1], 0, -1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(len(ngrams), np.uint64)
    for column, factor in zip(ngrams.T, factors, strict=True):
        sums += column * factor
    return sums ^ (sums >> np.uint64(32))


@dataclass(frozen=True)
class NGrams:
    """Dictionary-encoded n-grams. Text ``i`` has ``distinct[numbers[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    def tallies(self) -> dict[str, pa.Array]:
        """Return each distinct ``gram`` as a string, with its count ``n``."""
        strings = self.distinct.view(f"U{self.distinct.shape[1]}").ravel()
        return {"gram": pa.array(strings), "n": pa.array(np.bincount(self.numbers))}


def extract_character_ngrams(texts: Sequence[str], order: int) -> Iterator[NGrams]:
    """Yield bounded batches of the n-grams that end on a letter or on the space after a word.

    Letters are lowercased, other characters become spaces, and texts are left-padded with spaces.
    """
    padding = " " * (order - 1)
    stream = padding + padding.join(texts) + padding
    text_offsets = sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + len(padding)
    )
    for start in range(0, text_offsets[-1], _CHARACTERS_PER_BATCH):
        chunk = stream[start : start + _CHARACTERS_PER_BATCH + len(padding)]
        codes = _build_case_fold_table().take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        )
        ngrams = sliding_window_view(codes, order)
        positions = np.flatnonzero(
            (ngrams[:, -1] != _SPACE) | (ngrams[:, -2] != _SPACE)
        )
        encoded = pc.dictionary_encode(_hash_ngrams(ngrams)[positions])
        indices = encoded.indices.to_numpy()
        distinct_positions = np.zeros(len(encoded.dictionary), np.int64)
        distinct_positions[indices] = positions
        yield NGrams(
            ngrams[distinct_positions],
            indices,
            np.searchsorted(positions, text_offsets - start),
        )


@dataclass(frozen=True)
class CharacterModel:
    """``P(c | context) = shares[context + c] + backoffs[context] * P(c | shorter context)``."""

    shares: HashArray
    backoffs: HashArray

    @classmethod
    def of(cls, entries: pa.Table, order: int) -> CharacterModel:
        """Build a model, using each context's remaining probability mass as its backoff weight."""
        padded = "".join(
            ngram.rjust(order, "\0") for ngram in entries["gram"].to_pylist()
        )
        ngrams = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(-1, order)
        discounted_probs = entries["share"].to_numpy()
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        backoffs = (1 - np.bincount(context_ids, discounted_probs)).clip(
            min=np.finfo(float).eps
        )
        return cls(
            HashArray(_hash_ngrams(ngrams), discounted_probs),
            HashArray(contexts, backoffs),
        )


def compute_surprisals(
    models: Sequence[CharacterModel], ngrams: np.ndarray
) -> np.ndarray:
    """Return the surprisal in bits of each n-gram's last character given its context, per model."""
    probabilities = np.full((len(models), len(ngrams)), 1 / CODE_POINTS)
    for size in range(1, ngrams.shape[1] + 1):
        ngram_hashes = _hash_ngrams(ngrams[:, -size:])
        context_hashes = _hash_ngrams(ngrams[:, -size:-1])
        for row, model in zip(probabilities, models, strict=True):
            row[:] = (
                model.shares.get(ngram_hashes, 0)
                + model.backoffs.get(context_hashes, 1) * row
            )
    return -np.log2(probabilities)


@dataclass(frozen=True)
class ModelPartition:
    """Per-language models for history range ``number``, where ``cuts`` are the range boundaries."""

    models: dict[str, CharacterModel]
    order: int
    cuts: np.ndarray
    number: int

    def measure(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per language in this partition, and its total scored length."""
        bits = np.zeros((len(texts), len(self.models)))
        char_counts = np.zeros(len(texts), np.int64)
        for ngrams in extract_character_ngrams(texts, self.order):
            non_empty = np.flatnonzero(np.diff(ngrams.offsets))
            char_counts += np.diff(ngrams.offsets)
            for column, surprisals in enumerate(self.costs(ngrams.distinct)):
                char_bits = surprisals.take(ngrams.numbers)
                bits[non_empty, column] += np.add.reduceat(
                    char_bits, ngrams.offsets[non_empty]
                )
        return bits, char_counts

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisals of the n-grams in this partition, and zero for all others."""
        histories = (
            np.ascontiguousarray(ngrams[:, -2::-1]).view(f"U{self.order - 1}").ravel()
        )
        in_partition = (
            np.searchsorted(self.cuts, histories, side="right") == self.number
        )
        surprisals = np.zeros((len(self.models), len(ngrams)))
        surprisals[:, in_partition] = compute_surprisals(
            list(self.models.values()), ngrams[in_partition]
        )
        return surprisals


class PartitionedModels:
    """One model per ``lang``, with ``entries`` split into partitions of about ``part_entries`` rows.

    Each partition also includes the entries of at most ``order`` histories: its first history and
    that history's prefixes. A history has at most one entry per language and letter.
    """

    def __init__(self, entries: DataFrame, order: int, part_entries: int):
        self._order = order
        self._entries = entries.selectExpr(
            "substr(reverse(gram), 2) AS history", "lang", "gram", "share"
        )
        self._cuts: list[str] = []
        if entries.count() > part_entries:
            indexed = with_position(
                self._entries.drop("share"), ["history", "lang", "gram"]
            )
            boundaries = indexed.filter(
                f"position % {part_entries} = 0 AND history <> ''"
            )
            self._cuts = sorted({row.history for row in boundaries.collect()})

    @property
    def parts(self) -> int:
        return len(self._cuts) + 1

    def load(self, partition_id: int) -> ModelPartition:
        """Load one partition into sorted hash arrays, with languages ordered by name."""
        history = F.col("history")
        lower_bound = F.lit(["", *self._cuts][partition_id])
        condition = (history >= lower_bound) | lower_bound.startswith(history)
        if partition_id < len(self._cuts):
            condition &= history < self._cuts[partition_id]
        entries = self._entries.filter(condition).drop("history").toArrow()
        models = {
            lang: CharacterModel.of(
                entries.filter(pc.field("lang") == lang), self._order
            )
            for lang in sorted(entries["lang"].unique().to_pylist())
        }
        return ModelPartition(
            models,
            self._order,
            np.array(self._cuts, f"U{self._order - 1}"),
            partition_id,
        )


def estimate_probabilities(
    counts: DataFrame, keys: Sequence[str], order: int
) -> DataFrame:
    """Estimate the discounted probability (``share``) of every ``gram`` up to length ``order``.

    Fits one model per distinct value of ``keys``. ``counts`` holds the count ``n`` of each
    full-length ``gram``. Shorter n-grams use continuation counts (the number of distinct preceding
    characters), and each length has its own discount, ``n1 / (n1 + 2 * n2)``.
    """
    suffixes = (
        f"explode(transform(sequence(1, {order}), size -> right(gram, size))) AS gram"
    )
    suffix_counts = summarize(
        counts.selectExpr(*keys, "n", suffixes), *keys, "gram", n="sum(n)"
    )
    lower_order = suffix_counts.filter("length(gram) > 1").withColumn(
        "gram", F.expr("substr(gram, 2)")
    )
    weighted = summarize(
        lower_order, *keys, "gram", n="sum(n)", weight="count(*)"
    ).unionByName(
        suffix_counts.filter(f"length(gram) = {order}").withColumn("weight", F.col("n"))
    )
    ngrams = materialize(weighted.withColumn("size", F.length("gram")), "grams")
    n1 = "(count_if(weight = 1) + 1)"
    n2 = "(count_if(weight = 2) + 1)"
    discounts = summarize(ngrams, *keys, "size", cut=f"{n1} / ({n1} + 2 * {n2})")
    # The window is bounded: a context has at most one row per character of the alphabet.
    context_total = (
        f"sum(weight) OVER (PARTITION BY {', '.join(keys)}, left(gram, size - 1))"
    )
    entries = join_dimension(ngrams, discounts, [*keys, "size"]).selectExpr(
        *keys, "gram", f"(weight - cut) / {context_total} AS share"
    )
    return materialize(entries, "models")
