"""Predict which enrollments will be completed, to find students at risk of dropping out."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.concurrency import run_concurrently
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse
from coursehouse.workspace import materialize, temporary_workspace

COMPLETION_MODEL = "completion_model"
COMPLETION_SCORES = "completion_scores"
COMPLETION_QUALITY = "completion_quality"

# Features as SQL expressions over an enrollment's student, course and activity. Nulls become 0.
# Log transforms and clipping limit the influence of the shared account and implausible values.
FEATURES = {
    "log_sittings": "log1p(sittings)",
    "never_studied": "sittings IS NULL",
    "log_minutes": "log1p(minutes)",
    "took_quizzes": "quizzes > 0",
    "quiz_level": "try_divide(quiz_points, 100 * quizzes)",
    "took_assignments": "assignments > 0",
    "assignment_level": "try_divide(assignment_points, 100 * assignments)",
    "log_student_sittings": "log1p(student_sittings)",
    "student_quiz_level": "student_quiz / 100",
    "log_course_sittings": "log1p(course_sittings)",
    "is_premium": "subscription_type = 'premium'",
    "is_basic": "subscription_type = 'basic'",
    "age_level": "least(greatest(age, 0), 100) / 100",
    "is_advanced": "difficulty_level = 'Advanced'",
    "is_intermediate": "difficulty_level = 'Intermediate'",
    "log_duration": "log1p(least(greatest(duration_hours, 0), 200))",
    "is_paid": "price > 0",
}
INTERCEPT = "intercept"


def build_completion_scores(lake: Lakehouse, silver: Silver, cutoff: date) -> DataFrame:
    """Train a model, write its weights, scores and test metrics to gold, and return the scores."""
    model_table = lake.table(GOLD, COMPLETION_MODEL)
    scores_table = lake.table(GOLD, COMPLETION_SCORES)
    with temporary_workspace(lake.spark):
        examples = materialize(build_enrollment_examples(silver, cutoff), "examples")
        model_table.replace(train(examples))
        predictions = score(examples, model_table.read())
        run_concurrently(
            lake.spark,
            lambda: scores_table.replace(
                predictions.select("enrollment_id", "split", "label", "p_complete")
            ),
            lambda: lake.table(GOLD, COMPLETION_QUALITY).replace(
                evaluate_auc(predictions)
            ),
        )
    return scores_table.read()


def build_enrollment_examples(silver: Silver, cutoff: date) -> DataFrame:
    """Return each enrollment with its ``label``, ``split``, ``sittings`` and features.

    Completed or dropped enrollments are ``train`` if dated before ``cutoff`` and ``test``
    otherwise. The rest are ``open``. Status and progress are excluded from the features to
    prevent target leakage.
    """
    activity_stats = summarize(
        silver.activity.filter("student_id IS NOT NULL AND course_id IS NOT NULL"),
        "student_id",
        "course_id",
        sittings="count(*)",
        minutes="sum(least(greatest(video_watched_min, 0), 240))",
        quizzes="count_if(quiz_score > 0)",
        quiz_points="sum(least(greatest(quiz_score, 0), 100))",
        assignments="count_if(assignment_score > 0)",
        assignment_points="sum(least(greatest(assignment_score, 0), 100))",
    )
    activity_stats = materialize(activity_stats, "effort")
    student_stats = summarize(
        activity_stats,
        "student_id",
        student_sittings="avg(sittings)",
        student_quiz="try_divide(sum(quiz_points), sum(quizzes))",
    )
    course_stats = summarize(
        activity_stats, "course_id", course_sittings="avg(sittings)"
    )
    df = join_dimension(
        silver.enrollments, activity_stats, ["student_id", "course_id"], "left"
    )
    df = join_dimension(
        df,
        silver.students.join(student_stats, "student_id", "left"),
        "student_id",
        "left",
    )
    df = join_dimension(
        df, silver.courses.join(course_stats, "course_id", "left"), "course_id", "left"
    )
    return df.selectExpr(
        "enrollment_id",
        "CASE status WHEN 'completed' THEN 1 WHEN 'dropped' THEN 0 END AS label",
        f"""CASE
            WHEN label IS NULL THEN 'open'
            WHEN enrollment_date < DATE '{cutoff}' THEN 'train'
            ELSE 'test'
        END AS split""",
        "coalesce(sittings, 0) AS sittings",
        *(f"coalesce(double({sql}), 0D) AS {name}" for name, sql in FEATURES.items()),
    )


def train(examples: DataFrame) -> DataFrame:
    """Fit a logistic regression on the ``train`` split and return one ``weight`` per ``term``.

    With so few features, iteratively reweighted least squares converges in a few passes, whereas
    a gradient method needs dozens. One all-zero example per label acts as a prior, so training
    succeeds even if the split is empty or contains only one class.
    """
    spark = examples.sparkSession
    zero_features = (f"0D AS {name}" for name in FEATURES)
    prior = spark.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", *zero_features
    )
    train_df = union_by_name(
        [examples.filter("split = 'train'").selectExpr("label", *FEATURES), prior]
    )
    features = array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    model = estimator.fit(train_df.withColumn("features", features))
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    terms = [(INTERCEPT, model.intercept), *weights]
    return create_inline_df(spark, terms, "term string, weight double").coalesce(1)


def score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``p_complete``, the completion probability predicted by a model from ``train``."""
    weights = dict(model.collect())
    terms = " + ".join(f"{weights[name]!r}D * {name}" for name in FEATURES)
    log_odds = f"{weights[INTERCEPT]!r}D + {terms}"
    return examples.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS p_complete")


def evaluate_auc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC on the ``test`` split for the model and an activity-count baseline.

    Probabilities are rounded to four decimals so the window runs over a small histogram.
    """
    rankings = predictions.filter("split = 'test'").selectExpr(
        "label",
        "stack(2, 'model', round(p_complete, 4), 'sittings', double(sittings)) AS (ranking, value)",
    )
    histogram = summarize(
        rankings, "ranking", "value", done="sum(label)", lost="sum(1 - label)"
    )
    negatives_below = "sum(lost) OVER (PARTITION BY ranking ORDER BY value) - lost / 2"
    return summarize(
        histogram.selectExpr("*", f"{negatives_below} AS beaten"),
        "ranking",
        completed="sum(done)",
        dropped="sum(lost)",
        area_under_roc="try_divide(sum(done * beaten), double(sum(done)) * sum(lost))",
    )
