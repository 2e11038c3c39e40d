"""Write all analyses and models to the gold layer."""

from __future__ import annotations

from datetime import date
from functools import partial

from coursehouse.insights import audiences, completion, paths, recommendations, segments
from coursehouse.plans import gold
from coursehouse.plans.outcomes import Outcome, run_table_task
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import GOLD, Lakehouse

COURSE_GRAPHS = {
    "course_co_enrollment": audiences.course_co_enrollment,
    "course_bundles": audiences.course_bundles,
    "course_path_rank": paths.course_path_rank,
}


def refresh_insights(lake: Lakehouse, cutoff: date) -> list[Outcome]:
    """Rebuild the course graphs and retrain the models on enrollments before ``cutoff``."""
    silver = Silver.stored(lake)
    model_builders = {
        completion.COMPLETION_SCORES: partial(
            completion.build_completion_scores, cutoff=cutoff
        ),
        recommendations.RECOMMENDATIONS: partial(
            recommendations.build_recommendations, cutoff=cutoff
        ),
        segments.STUDENT_SEGMENTS: segments.build_segments,
    }

    def retrain(name: str) -> Outcome:
        model_builders[name](lake, silver)
        return Outcome(GOLD, name, "retrained", lake.table(GOLD, name).row_count())

    graph_outcomes = gold.refresh(lake, COURSE_GRAPHS)
    return graph_outcomes + [
        run_table_task(partial(retrain, name), GOLD, name) for name in model_builders
    ]
