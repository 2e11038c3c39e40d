"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the previous stage's output and the folder containing the other tables. All but
the last preserve the input columns, regardless of name. Null and empty texts pass every filter,
long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursehouse.llm.columns import WorkingTable
from coursehouse.llm.decontamination import drop_contaminated
from coursehouse.llm.jaccard_join import drop_near_duplicates
from coursehouse.llm.packing import pack_mixture
from coursehouse.llm.queries import (
    END_OF_DOCUMENT,
    VOCABULARY_FILE,
    read_table,
    training_labels,
)
from coursehouse.llm.suffix_dedup import remove_repeated_bytes
from coursehouse.llm.tokens import tokenizer_file
from coursehouse.llm.toxicity import drop_toxic, train_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic rows using a model trained on the folder's labels. Only the text is scored."""
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, folder)))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    The Jaccard similarity threshold is 0.8 on five-word shingles. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove 50-byte substrings found in a lower-id document, dropping documents this leaves blank.

    Updates ``n_chars``. Rows with equal ids are not deduplicated against each other, and null ids
    sort last.
    """
    working_table = WorkingTable(docs, doc_id="bigint", text="string", n_chars="bigint")
    deduped = remove_repeated_bytes(working_table.rows).filter(
        r"n_removed = 0 OR kept_text RLIKE r'\S'"
    )
    n_chars = F.expr("IF(n_removed = 0, n_chars, length(kept_text))")
    return working_table.finish(
        deduped.withColumns({"text": F.col("kept_text"), "n_chars": n_chars}), []
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop rows whose text contains a ten-word passage from the folder's benchmark table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack every row into 1,024-token sequences; return pieces with token ids and a checksum."""
    pieces = pack_mixture(docs, tokenizer_file(VOCABULARY_FILE), END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))
