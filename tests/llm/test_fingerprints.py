"""Tests for one-permutation MinHash against a reference implementation and exact similarities."""

from __future__ import annotations

import statistics
from itertools import product

import pytest
from pyspark.sql import functions as F

from coursehouse.llm.fingerprints import (
    DEFAULT_MINHASH,
    NUM_PROBES,
    MinHash,
    add_fingerprints,
    as_hex,
)
from tests.helpers import final_plan, make_df
from tests.llm.corpus import documents


def compute_similarities(spark, pairs, minhash=DEFAULT_MINHASH):
    pairs_df = make_df(spark, pairs, one="string", other="string")
    fingerprints_df = pairs_df.select(
        minhash.fingerprint("one").alias("a"), minhash.fingerprint("other").alias("b")
    )
    return [
        row[0] for row in fingerprints_df.select(minhash.likeness("a", "b")).collect()
    ]


def words(prefix, start, end):
    return " ".join(f"{prefix}x{i}" for i in range(start, end))


def test_bins_keep_min_hash_and_empty_bins_are_densified_in_probe_order(spark):
    def hash_rows(rows, **types):
        hashed = make_df(spark, rows, **types).select("*", F.xxhash64(*types)).collect()
        return {row[:-1]: row[-1] for row in hashed}

    minhash = MinHash(shingle_words=1, bins=64, bits=8)
    text = words("w", 0, 12)
    shingle_hashes = [
        value % 2**64 >> 1
        for value in hash_rows(zip(text.split()), word="string").values()
    ]
    min_by_bin = {value >> 57: value for value in sorted(shingle_hashes, reverse=True)}
    probes = hash_rows(product(range(64), range(NUM_PROBES)), bin="int", attempt="int")
    ranks = hash_rows(
        product(range(64), [NUM_PROBES], min_by_bin),
        bin="int",
        attempt="int",
        donor="int",
    )

    def get_bin_value(bin_id):
        probe_order = [
            bin_id,
            *(probes[bin_id, attempt] % 64 for attempt in range(NUM_PROBES)),
        ]
        probe_order += sorted(
            min_by_bin, key=lambda donor: ranks[bin_id, NUM_PROBES, donor]
        )
        return next(min_by_bin[donor] for donor in probe_order if donor in min_by_bin)

    densified = hash_rows(
        [(get_bin_value(bin_id), bin_id) for bin_id in range(64)],
        value="bigint",
        bin="int",
    )
    expected = bytes(value % 256 for value in densified.values())
    result = add_fingerprints(documents(spark, [(1, text)]), minhash).select(
        as_hex("fingerprint")
    )
    assert result.first()[0] == expected.hex()


@pytest.mark.parametrize(("size", "bits"), [(12, 1), (12, 4), (1_200, 1)])
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, size, bits):
    shift = size // 3
    pairs = [(words(n, 0, size), words(n, shift, size + shift)) for n in range(100)]
    estimates = compute_similarities(spark, pairs, MinHash(shingle_words=1, bits=bits))
    assert statistics.mean(estimates) == pytest.approx(0.5, abs=0.02)
    assert statistics.stdev(estimates) < 0.07


def test_similarity_is_one_for_equal_words_and_low_for_unrelated_short_texts(spark):
    equal_pairs = [("A b\n c", "a B c "), (None, ""), (" \t", None)]
    unrelated_pairs = [(f"one{n}", f"other{n}") for n in range(60)] + [("", "word")]
    similarities = compute_similarities(spark, equal_pairs + unrelated_pairs)
    assert (
        similarities[:3] == [1, 1, 1]
        and 0 <= min(similarities)
        and max(similarities[3:]) < 0.1
    )


def test_long_text_is_fingerprinted_without_truncation(spark):
    prefix = words("s", 0, 100_000)
    [similarity] = compute_similarities(
        spark, [(prefix, f"{prefix} {words('e', 0, 100_000)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = final_plan(add_fingerprints(spark.range(3).selectExpr("string(id) AS text")))
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


@pytest.mark.parametrize(
    "kind", [{"bins": 100}, {"bits": 3}, {"bins": 8}, {"shingle_words": 0}]
)
def test_rejects_invalid_minhash_config(kind):
    with pytest.raises(ValueError):
        MinHash(**kind)
