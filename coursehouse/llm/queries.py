"""Queries that run each operator on a folder of corpus tables and report counts and digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursehouse.llm import toxicity
from coursehouse.llm.decontamination import find_benchmark_passages
from coursehouse.llm.expressions import WHITESPACE
from coursehouse.llm.jaccard_join import find_near_duplicate_groups
from coursehouse.llm.language_id import identify_language, train_language_model
from coursehouse.llm.licenses import LICENSE_NAMES, find_licenses
from coursehouse.llm.packing import pack_mixture
from coursehouse.llm.substring_dedup import remove_repeated_passages
from coursehouse.llm.suffix_dedup import remove_repeated_bytes
from coursehouse.llm.tokens import tokenizer_file
from coursehouse.llm.url_filter import classify_urls, mine_url_rules
from coursehouse.llm.urls import ALLOW, BLOCK, HOST, PATH, ListEntry, match_list_entry
from coursehouse.operators.frames import summarize
from coursehouse.operators.joins import join_dimension

# Hold out a quarter of the documents from all training, for model evaluation.
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 4 = 2, false)"
VOCABULARY_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
URL_LIST = (
    ListEntry(ALLOW, "com", "/"),
    ListEntry(BLOCK, "example.com", "/en/"),
    ListEntry(ALLOW, "www.example.com", "/en/"),
    ListEntry(BLOCK, "net", "/es/"),
    ListEntry(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labels of documents outside the holdout set."""
    return read_table(spark, folder, "labels").filter(f"NOT {IS_HOLDOUT}")


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeated_bytes(_read_texts(spark, folder)).selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, flagged sentence count and first flagged sentence."""
    docs = _read_texts(spark, folder)
    model = toxicity.train_toxicity(docs, training_labels(spark, folder))
    return toxicity.score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "toxicity AS score",
        f"int(toxicity >= {toxicity.THRESHOLD}D) AS predicted",
        "bigint(size(offending_sentences)) AS n_offending",
        "get(offending_sentences, 0).sentence AS first_offending",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using the URL list, falling back to rules mined from labelled pages.

    For rule mining, a page is labelled blocked if the list blocks it. Otherwise it inherits the
    label of the document whose id appears in its path: blocked if toxic or of low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").filter("doc_id IS NOT NULL")
    doc_flags = summarize(labels, "doc_id", unwanted="max(toxic = 1 OR quality = 0)")
    parsed_urls = pages.selectExpr("url", f"{HOST} AS host", f"{PATH} AS path").select(
        "url",
        match_list_entry(URL_LIST).alias("entry"),
        F.expr("try_cast(regexp_extract(path, '/([0-9]+)') AS bigint) AS doc_id"),
    )
    examples = join_dimension(parsed_urls, doc_flags, "doc_id", "left").selectExpr(
        "url", f"entry.verdict <=> '{BLOCK}' OR unwanted AS blocked"
    )
    return classify_urls(pages, mine_url_rules(examples), URL_LIST).drop("url")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with character models trained on non-holdout documents."""
    model = train_language_model(
        read_table(spark, folder, "documents").filter(f"NOT {IS_HOLDOUT}")
    )
    return identify_language(_read_texts(spark, folder), model).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "lang_pred",
        "lang_score AS score",
        "cross_entropy",
        "lang_rejected AS rejected",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    matches = find_benchmark_passages(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    )
    return matches.selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's component and link count at Jaccard 0.9 on three-word shingles."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 35-word passages that occur more than once."""
    normalized_text_sql = (
        rf"trim(regexp_replace(kept_text, r'[{WHITESPACE}]{{2,}}|[\x09-\x0D]', ' '))"
    )
    return remove_repeated_passages(_read_texts(spark, folder)).selectExpr(
        *("doc_id", "n_words", "n_removed"),
        f"sha2(coalesce({normalized_text_sql}, ''), 256) AS kept_sha256",
    )


def mixture_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each piece's position in sequences packed to match the corpus's source mixture."""
    docs = read_table(spark, folder, "documents")
    return pack_mixture(
        docs, tokenizer_file(VOCABULARY_FILE), END_OF_DOCUMENT
    ).selectExpr(
        *("doc_id", "start", "length", "crc32(token_ids) AS ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Locate common license names in each document and list the labels of all detected notices."""

    def build_labels_sql(spans_col: str) -> str:
        return f"array_join(sort_array(array_distinct({spans_col}.label)), ',')"

    name_matches = F.expr(
        f"filter(licenses, span -> span.template < {len(LICENSE_NAMES)})"
    )
    return (
        find_licenses(_read_texts(spark, folder))
        .withColumn("named", name_matches)
        .selectExpr(
            *("doc_id", "n_words", "bigint(size(named)) AS n_base"),
            "array_min(named.start) AS first_word",
            "array_max(named.start) AS last_word",
            f"{build_labels_sql('named')} AS base_labels",
            f"{build_labels_sql('licenses')} AS labels",
            "coalesce(array_max(licenses.coverage), 0D) AS score",
        )
    )
