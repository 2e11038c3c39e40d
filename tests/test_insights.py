"""Test graph analyses and models against brute-force references and holdout enrollments."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from coursehouse.insights import completion, paths, recommendations, segments
from coursehouse.insights.queries import HOLDOUT_START
from coursehouse.sources.silver import Silver
from tests.helpers import (
    assert_same_rows,
    collect_sorted_rows,
    sample_folder,
    make_silver,
    stored,
)

EARLY, LATER = date(2023, 1, 1), date(2023, 6, 1)


@pytest.fixture
def sample(spark):
    return Silver.from_history(spark, sample_folder("sf0.01"))


def test_transitions_are_ordered_by_date_then_id_per_student(spark):
    enrollments = [
        (9, 1, 10, EARLY),
        (2, 1, 12, LATER),
        (1, 1, 11, LATER),
        (3, 1, 404, LATER),
        (4, 1, 12, LATER),
        (5, 1, 13, None),
        (6, 2, 10, EARLY),
        (7, None, 11, EARLY),
        (8, None, 13, LATER),
    ]
    silver = make_silver(
        spark, courses=[(n,) for n in range(10, 14)], enrollments=enrollments
    )
    raw_scores = np.array([1, 1 + 0.85, 1 + 0.85 * 1.85, 1])
    actual = collect_sorted_rows(paths.course_path_rank(silver))
    assert [row[:3] for row in actual] == [
        (10, 0, 1),
        (11, 1, 1),
        (12, 1, 0),
        (13, 0, 0),
    ]
    assert [row[3] for row in actual] == pytest.approx(
        raw_scores / raw_scores.sum(), rel=1e-7
    )


def reference_recommendations(histories: dict[int, list[int]]) -> list[tuple]:
    """Return each student's top five recommendations by scoring every candidate course."""
    popularity = Counter(
        course for history in histories.values() for course in set(history)
    )
    pairs = (
        pair for history in histories.values() for pair in itertools.pairwise(history)
    )
    transitions = Counter(pair for pair in pairs if pair[0] != pair[1])
    rows, smoothing = [], recommendations.SMOOTHING
    for student, history in histories.items():
        outgoing_count = sum(transitions[history[-1], course] for course in popularity)
        scores = {
            course: (
                transitions[history[-1], course]
                + smoothing * (count / popularity.total())
            )
            / (outgoing_count + smoothing)
            for course, count in sorted(popularity.items())
            if course not in history
        }
        best = sorted(scores, key=scores.get, reverse=True)[:5]
        rows += [
            (student, rank, course, scores[course])
            for rank, course in enumerate(best, 1)
        ]
    return rows


def test_recommendations_match_brute_force(spark, lake):
    rng = random.Random(3)
    histories = {
        student: rng.choices(range(25), k=rng.randint(1, 8)) for student in range(60)
    }
    histories |= {60: list(range(25)), 61: list(range(22))}
    valid = [
        (student, course, EARLY)
        for student, history in histories.items()
        for course in history
    ]
    ignored = [(0, 25, HOLDOUT_START), (0, 25, None), (404, 25, EARLY), (0, 404, EARLY)]
    silver = make_silver(
        spark,
        students=[(n,) for n in range(63)],
        courses=[(n,) for n in range(26)],
        enrollments=[(n, *enrollment) for n, enrollment in enumerate(valid + ignored)],
    )
    actual = recommendations.build_recommendations(lake, silver, HOLDOUT_START)
    assert_same_rows(actual, reference_recommendations(histories))


def test_recommendations_beat_popularity_baseline_on_holdout(lake, sample):
    recommended_df = recommendations.build_recommendations(lake, sample, HOLDOUT_START)
    holdout_df = sample.enrollments.where(f"enrollment_date >= DATE '{HOLDOUT_START}'")
    hits_df = (
        recommended_df.join(holdout_df, ["student_id", "course_id"])
        .select("student_id")
        .distinct()
    )
    [(evaluated, hits, baseline_hits)] = stored(
        lake, "gold.course_recommendation_quality"
    )
    assert evaluated > hits == hits_df.count() > baseline_hits > 0


def test_completion_model_beats_session_count_baseline(lake, sample):
    scores = completion.build_completion_scores(lake, sample, HOLDOUT_START).toPandas()
    holdout = scores[scores.split == "test"]
    positives, negatives = (
        holdout.p_complete[holdout.label == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean(np.sign(positives[:, None] - negatives)) / 2 + 0.5
    reported_auc = dict(
        stored(lake, "gold.completion_quality", "ranking", "area_under_roc")
    )
    assert len(scores) == sample.enrollments.count()
    assert scores.p_complete.between(0, 1).all()
    assert reported_auc["model"] == pytest.approx(auc, abs=1e-3)
    assert auc > reported_auc["sittings"] > 0.5


def test_completion_model_handles_missing_features_and_single_class_training_set(
    spark, lake
):
    enrollments = [
        (1, 1, 1, EARLY, "completed", 100),
        (2, 1, 1, None, "dropped", 0),
        (3, None, None, EARLY, "Completed", 50),
    ]
    silver = make_silver(spark, enrollments=enrollments)
    actual = collect_sorted_rows(
        completion.build_completion_scores(lake, silver, HOLDOUT_START)
    )
    assert [row[:3] for row in actual] == [
        (1, "train", 1),
        (2, "test", 0),
        (3, "open", None),
    ]
    # All rows have identical features, and only the first is in the training set.
    (p_complete,) = {row[3] for row in actual}
    assert 0.9 < p_complete < 1


def test_students_are_assigned_to_nearest_stored_centroid(lake, sample):
    actual = segments.build_segments(lake, sample).toPandas()
    points = actual[list(segments.FEATURE_COLUMNS)].to_numpy()
    centers = np.array(
        stored(
            lake, "gold.student_segment_centers", "segment", *segments.FEATURE_COLUMNS
        )
    )
    distances = np.linalg.norm(
        (points[:, None] - centers[:, 1:]) / points.std(axis=0), axis=2
    )
    assert list(centers[:, 0]) == [0, 1, 2, 3]
    assert np.mean(distances.argmin(axis=1) == actual.segment) >= 0.98


@pytest.mark.parametrize(
    "scores",
    [[], [50, 50], [10, 10, 20, 30], [0] * 300 + [1, 2, 100_000]],
    ids=["no students", "one point", "three points", "a crowd and three outliers"],
)
def test_up_to_k_distinct_points_get_separate_segments(spark, scores):
    silver = make_silver(
        spark,
        students=[(n,) for n in range(len(scores))],
        activity=[(n, n, 1, -5, score) for n, score in enumerate(scores)],
    )
    actual = segments.with_segments(segments.build_study_profiles(silver)).collect()
    assert [row.log_minutes for row in actual] == [0] * len(scores)
    assert len({(row.avg_quiz, row.segment) for row in actual}) == len(set(scores))
    assert {row.segment for row in actual} == set(range(len(set(scores))))
