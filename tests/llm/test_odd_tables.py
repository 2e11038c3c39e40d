"""Tests for all operators and stages on empty input, nulls, duplicates and column conflicts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coursehouse.llm import stages
from coursehouse.llm.decontamination import find_benchmark_passages
from coursehouse.llm.fingerprints import add_fingerprints
from coursehouse.llm.jaccard_join import find_near_duplicate_groups
from coursehouse.llm.language_id import identify_language, train_language_model
from coursehouse.llm.licenses import find_licenses
from coursehouse.llm.substring_dedup import remove_repeated_passages
from coursehouse.llm.suffix_dedup import remove_repeated_bytes
from coursehouse.llm.toxicity import score_toxicity, train_toxicity
from coursehouse.llm.url_filter import MiningConfig, classify_urls, mine_url_rules
from tests.helpers import make_df, sample_folder
from tests.llm.corpus import to_row_multiset

TYPES = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
TYPES |= {"n_chars": "bigint", "url": "string"}
ROWS = [
    (None, None, None, None, None, None),
    (-1, "", "", "", 0, ""),
    (-2, "short text", "en", "web", 10, "http://a.test/"),
    (-2, "short text", "en", "web", 10, "http://a.test/"),
    (-2, " ".join(f"w{n}" for n in range(30_000)), "de", None, None, "http://b.test/"),
]
# The operators' output and intermediate column names, plus some names that need quoting.
CONFLICTING_COLUMNS = (
    "address text_hash rank queue place size hash words run copy tie best entry tokens token key "
    "items held_back earlier_ids N_Words n_removed kept_text toxicity lang_pred hit_spans item_ids "
    "contaminated fingerprint licenses host verdict token_ids start _carried0 _carried7 a.b `c`"
).split()


def make_labelled_df(docs, label_col):
    return docs.selectExpr("doc_id", "url", f"int(lang = 'en') AS {label_col}")


OPERATORS = {
    "suffix array": remove_repeated_bytes,
    "toxicity": lambda docs: score_toxicity(
        docs, train_toxicity(docs, make_labelled_df(docs, "toxic"))
    ),
    "urls": lambda docs: classify_urls(
        docs, mine_url_rules(make_labelled_df(docs, "blocked"), MiningConfig(0, 1))
    ),
    "language": lambda docs: identify_language(docs, train_language_model(docs)),
    "benchmark": lambda docs: find_benchmark_passages(
        docs, docs.withColumn("item_id", F.lit(1))
    ),
    "fingerprints": add_fingerprints,
    "substrings": remove_repeated_passages,
    "licenses": find_licenses,
}
FILTERS = [
    stages.without_toxic,
    stages.without_near_copies,
    stages.without_repeats,
    stages.without_benchmark,
]


def make_df_with_conflicting_columns(spark, rows):
    extra_cols = [
        F.lit(f"own {name}").alias(name)
        for name in [*CONFLICTING_COLUMNS, "twice", "twice"]
    ]
    return make_df(spark, rows, **TYPES).select("*", *extra_cols)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_output_columns(spark, name):
    baseline_df = OPERATORS[name](make_df(spark, ROWS, **TYPES))
    output_cols = baseline_df.columns[len(TYPES) :]
    expected = baseline_df.collect()
    assert to_row_multiset(row[: len(TYPES)] for row in expected) == to_row_multiset(
        ROWS
    )
    result = OPERATORS[name](make_df_with_conflicting_columns(spark, ROWS))
    extra_cols = [
        column
        for column in [*CONFLICTING_COLUMNS, "twice", "twice"]
        if column.lower() not in output_cols
    ]
    assert result.columns == [*TYPES, *extra_cols, *output_cols]
    extra_values = [f"own {column}" for column in extra_cols]
    assert to_row_multiset(result) == to_row_multiset(
        [*row[: len(TYPES)], *extra_values, *row[len(TYPES) :]] for row in expected
    )
    empty_df = OPERATORS[name](make_df(spark, [], **TYPES))
    assert (empty_df.dtypes, empty_df.collect()) == (baseline_df.dtypes, [])


def test_empty_input_has_no_near_duplicate_groups(spark):
    assert (
        find_near_duplicate_groups(
            make_df_with_conflicting_columns(spark, [])
        ).collect()
        == []
    )


@pytest.mark.parametrize("stage", FILTERS)
@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_stage_preserves_clean_rows(spark, stage, rows):
    docs = make_df_with_conflicting_columns(spark, rows)
    result = stage(spark, docs, sample_folder("sf0.001"))
    expected = docs.collect()
    assert result.dtypes == docs.dtypes
    keeps_duplicates = stage is not stages.without_near_copies
    assert to_row_multiset(result) == to_row_multiset(
        expected if keeps_duplicates else set(expected)
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_every_row_is_packed(spark, rows):
    packed_df = stages.packed(
        spark, make_df_with_conflicting_columns(spark, rows), sample_folder("sf0.001")
    )
    assert to_row_multiset(
        packed_df.filter("start = 0").select("doc_id")
    ) == to_row_multiset(row[:1] for row in rows)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="text"):
        add_fingerprints(spark.range(1))
