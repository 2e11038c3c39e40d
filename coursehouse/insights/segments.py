"""Segment active students by viewing time and scores using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.concurrency import run_concurrently
from coursehouse.operators.frames import summarize
from coursehouse.reports.students import student_activity_totals
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse
from coursehouse.workspace import materialize_with_metrics, temporary_workspace

STUDENT_SEGMENTS = "student_segments"
SEGMENT_CENTERS = "student_segment_centers"

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("log_minutes", "avg_quiz", "avg_assignment")

# k-means has converged once no center moves by more than this many standard deviations.
_CENTER_TOLERANCE = 0.002
_MAX_ITERATIONS = 200
# Initialization steps for each attempt. Retries are needed only if nearly all points coincide.
_INIT_STEPS = (2, 6, 12, 24)


def build_study_profiles(silver: Silver) -> DataFrame:
    """Compute the three clustering features for each existing student with activity."""
    return (
        student_activity_totals(silver)
        .join(silver.students, "student_id")
        .selectExpr(
            "student_id",
            "log1p(greatest(total_video_minutes, 0)) AS log_minutes",
            "avg_quiz",
            "avg_assignment",
        )
    )


def with_segments(profiles: DataFrame) -> DataFrame:
    """Add a ``segment`` column by grouping the standardized features into non-empty clusters."""
    features_df = _standardize_features(profiles)
    if features_df is None:
        return profiles.selectExpr("*", "0 AS segment")
    for init_steps in _INIT_STEPS:
        kmeans = KMeans(
            k=NUM_SEGMENTS,
            predictionCol="segment",
            initSteps=init_steps,
            seed=init_steps,
            tol=_CENTER_TOLERANCE,
            maxIter=_MAX_ITERATIONS,
        )
        model = kmeans.fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == NUM_SEGMENTS
            or num_nonempty == features_df.select(*FEATURE_COLUMNS).distinct().count()
        ):
            return model.transform(features_df).drop("features")
    raise ArithmeticError(
        f"k-means found no {NUM_SEGMENTS} segments that all have students."
    )


def build_segments(lake: Lakehouse, silver: Silver) -> DataFrame:
    """Write the student segment assignments and segment centers, and return the assignments."""
    table = lake.table(GOLD, STUDENT_SEGMENTS)
    mean_exprs = {feature: f"avg({feature})" for feature in FEATURE_COLUMNS}
    with temporary_workspace(lake.spark):
        segmented = with_segments(build_study_profiles(silver))
        centers = summarize(segmented, "segment", students="count(*)", **mean_exprs)
        run_concurrently(
            lake.spark,
            lambda: table.replace(segmented),
            lambda: lake.table(GOLD, SEGMENT_CENTERS).replace(centers),
        )
    return table.read()


def _standardize_features(profiles: DataFrame) -> DataFrame | None:
    """Add a ``features`` vector of z-scores, or return ``None`` if every feature is constant."""
    materialized, stats = materialize_with_metrics(
        profiles,
        "profiles",
        **{f"mean_{c}": f"avg({c})" for c in FEATURE_COLUMNS},
        **{
            f"scale_{c}": f"IF(min({c}) < max({c}), 1 / stddev_pop({c}), 0D)"
            for c in FEATURE_COLUMNS
        },
    )
    if not any(stats[f"scale_{c}"] for c in FEATURE_COLUMNS):
        return None
    z_scores = (
        f"({c} - {stats[f'mean_{c}']!r}D) * {stats[f'scale_{c}']!r}D"
        for c in FEATURE_COLUMNS
    )
    return materialized.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    )
