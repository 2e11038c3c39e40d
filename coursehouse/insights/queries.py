"""Run each analysis and model directly on a directory of raw history tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coursehouse.insights import audiences, completion, paths, recommendations, segments
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import Lakehouse

# Models are trained on enrollments before this date and evaluated on those from this date onward.
HOLDOUT_START = date(2024, 1, 1)


def course_co_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return course pairs that share students, with their Jaccard similarity."""
    return audiences.course_co_enrollment(Silver.from_history(spark, data_dir))


def course_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into bundles, the connected components of the audience similarity graph."""
    return audiences.course_bundles(Silver.from_history(spark, data_dir))


def course_path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score courses by PageRank over student transitions between courses."""
    return paths.course_path_rank(Silver.from_history(spark, data_dir))


def completion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the completion probability of each enrollment."""
    silver = Silver.from_history(spark, data_dir)
    return completion.build_completion_scores(
        Lakehouse.scratch(spark), silver, HOLDOUT_START
    )


def course_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new courses for each student with prior enrollments."""
    silver = Silver.from_history(spark, data_dir)
    return recommendations.build_recommendations(
        Lakehouse.scratch(spark), silver, HOLDOUT_START
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group active students into four segments by viewing time and scores."""
    return segments.build_segments(
        Lakehouse.scratch(spark), Silver.from_history(spark, data_dir)
    )
