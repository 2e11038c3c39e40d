"""Tests for ID bitmaps and the shuffle they save on repeated loads."""

from __future__ import annotations

import random

import pytest

from coursehouse.entities import ACTIVITY
from coursehouse.operators import id_sets
from coursehouse.plans import silver
from coursehouse.storage.lakehouse import BRONZE, QUARANTINE, SILVER
from tests.helpers import (
    make_df,
    generate_activity_rows,
    records_shuffled,
    collect_sorted_rows,
)

_rng = random.Random(0)
IDS = [
    *range(-200, 200),
    -(2**63),
    2**63 - 1,
    *(_rng.getrandbits(62) for _ in range(300)),
]


def test_bitmaps_give_exact_distinct_and_row_counts(spark):
    ids_df = make_df(spark, [(n,) for n in [*IDS, *IDS[::3], None, None]], id="bigint")
    counts_df = id_sets.build_id_bitmaps(ids_df, "id").selectExpr(
        "sum(bit_count(bits))", "sum(row_count)"
    )
    assert collect_sorted_rows(counts_df) == [(len(IDS), ids_df.count())]


@pytest.mark.parametrize("slots", [3, id_sets.FILTER_SLOTS])
def test_prefilter_does_not_drop_or_duplicate_unknown_ids(spark, monkeypatch, slots):
    monkeypatch.setattr(id_sets, "FILTER_SLOTS", slots)
    unknown_ids = {-65, -1, 63, -(2**63), 2**63 - 1, *IDS[-9:]}
    ids_df = make_df(spark, [(n,) for n in [*IDS, *IDS, None]], id="bigint")
    known_df = make_df(
        spark, [(n,) for n in [*IDS, None] if n not in unknown_ids], id="bigint"
    )
    candidate_ids = [
        row.id
        for row in id_sets.prefilter_unknown_ids(ids_df, known_df, "id").collect()
    ]
    assert all(candidate_ids.count(n) == 2 for n in unknown_ids) and len(
        candidate_ids
    ) < len(IDS)


def test_full_extract_reload_prefilters_existing_rows_before_shuffle(
    spark, lake, tmp_path
):
    bronze_table = lake.table(BRONZE, ACTIVITY.raw_name)
    reconciliation_rows = []

    def load() -> None:
        reconciliation_rows.extend(
            collect_sorted_rows(silver.load_with_reconciliation(lake))
        )

    bronze_table.replace(
        generate_activity_rows(spark, 150_000).filter("activity_id != 77")
    )
    load()
    reload_df = generate_activity_rows(
        spark, 151_002, "CASE WHEN id < 151001 THEN id % 151000 END"
    )
    bronze_table.replace(
        reload_df.withColumn("quiz_score", reload_df.quiz_score + 1_000)
    )
    # The limit allows for one shuffle of the stored IDs, which the exact comparison requires.
    assert records_shuffled(spark, lambda: (load(), load()), tmp_path) < 200_000
    assert reconciliation_rows[1:] == [
        ("activity", 151_002, 1, 1, 149_999, 1_001, 151_000),
        ("activity", 151_002, 1, 1, 151_000, 0, 151_000),
    ]
    assert (
        lake.table(SILVER, ACTIVITY.name).read().filter("quiz_score >= 1000").count()
        == 1_001
    )
    assert lake.table(QUARANTINE, ACTIVITY.name).row_count() == 1
