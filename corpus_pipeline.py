"""Five-stage pipeline that converts raw documents into packed training sequences."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursehouse.llm import stages
from coursehouse.llm.queries import read_table
from coursehouse.session import session_builder
from coursehouse.workspace import materialize, temporary_workspace

STAGES = [
    ("toxicity", stages.without_toxic),
    ("jaccard_join", stages.without_near_copies),
    ("suffix_array_dedup", stages.without_repeats),
    ("decontamination", stages.without_benchmark),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequence segments.

    Each stage's output is materialized as Parquet in shared storage and read back by the next
    stage, so losing an executor recomputes at most one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Write the pipeline output to a new directory and clean up temporary data."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    options = parser.parse_args(argv)
    spark = session_builder().appName("corpus pipeline").getOrCreate()
    with temporary_workspace(spark):
        run(spark, options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
