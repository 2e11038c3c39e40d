"""Tests for sample corpus queries against DuckDB or held-out labels, and for the full pipeline."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from coursehouse.crosscheck import statement
from coursehouse.llm import queries
from coursehouse.llm.queries import read_table
from coursehouse.llm.tokens import tokenizer_file
from tests.helpers import assert_same_rows, sample_folder
from tests.llm.corpus import random_text


@pytest.mark.parametrize(
    "name",
    [
        "suffix_array_dedup",
        "benchmark_contamination",
        "jaccard_components",
        "substring_dedup",
    ],
)
def test_query_matches_duckdb_reference(spark, name):
    data_dir = sample_folder("sf0.001")
    connection = duckdb.connect(config={"threads": 2})
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    result = getattr(queries, name)(spark, data_dir)
    expected = connection.execute(statement(name))
    assert result.columns == [column[0] for column in expected.description]
    assert_same_rows(result, expected.fetchall())


def test_held_out_toxicity_has_high_recall_and_low_false_positive_rate(spark):
    data_dir = sample_folder("sf0.1")
    labels = read_table(spark, data_dir, "labels")
    predictions = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id")
    positive_rates = dict(
        predictions.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.9


def test_held_out_language_accuracy_exceeds_threshold(spark):
    data_dir = sample_folder("sf0.001")
    docs = read_table(spark, data_dir, "documents")
    predictions = (
        queries.language_predictions(spark, data_dir)
        .join(docs, "doc_id")
        .filter("held_out")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95


def test_url_filter_classifies_every_page_and_learns_blocklist(spark):
    data_dir = sample_folder("sf0.01")
    rows = queries.url_verdicts(spark, data_dir).collect()
    assert (
        len({row.page_id for row in rows})
        == read_table(spark, data_dir, "pages").count()
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert "host:net path:es" in {row.mined_rule for row in rows}


def test_base_license_labels_are_subset_of_all_labels(spark):
    rows = queries.license_scan(spark, sample_folder("sf0.01")).collect()
    assert any(row.n_base for row in rows) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert (row.first_word is None, row.score == 0) == (
            row.n_base == 0,
            row.labels == "",
        )


def test_pipeline_packs_clean_text_and_drops_injected_bad_text(spark, tmp_path):
    data_dir = sample_folder("sf0.01")
    rng = random.Random(0)
    docs, labels, benchmark = (
        pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    toxic_texts = (
        docs.join(labels, "doc_id").filter(pc.field("toxic") == 1)["text"].to_pylist()
    )
    toxic_words = " ".join(toxic_texts).split()
    rng.shuffle(toxic_words)
    # Synthetic documents: two clean ones, plus one case for each stage to filter out.
    clean_a, clean_b, unique = (random_text(rng, 200) for _ in range(3))
    contaminated = "; ".join(benchmark["text"][0].as_py().upper().split())
    texts = [
        clean_a,
        clean_b,
        clean_a,
        f"{clean_a} more",
        f"{unique}#{clean_b[:400]}",
        contaminated,
        " ".join(toxic_words),
    ]
    injected_rows = [
        {"doc_id": n, "text": text} for n, text in enumerate(texts, 1_000_000)
    ]
    all_docs = pa.concat_tables(
        [docs, pa.Table.from_pylist(injected_rows, docs.schema)]
    )
    for name, table in {
        "documents": all_docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    corpus_pipeline.main([str(tmp_path), output_path := str(tmp_path / "packed")])
    packed_df = spark.read.parquet(output_path).filter("doc_id >= 1000000")
    tokens_by_doc = {}
    for segment in packed_df.orderBy("doc_id", "start").collect():
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.token_ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY_FILE))
    assert [
        tokenizer.decode(token_ids[:-1]) for token_ids in tokens_by_doc.values()
    ] == [clean_a, clean_b, f"{unique}#"]
