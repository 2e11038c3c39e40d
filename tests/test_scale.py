"""Test query plan properties that determine scalability on a large cluster."""

from __future__ import annotations

import re

import pytest

from coursehouse.entities import ENTITIES, STUDENTS
from coursehouse.operators import overlaps
from coursehouse.operators.cleaning import clean
from coursehouse.operators.dedup import keep_first
from coursehouse.operators.joins import join_dimension
from coursehouse.plans import bronze, gold
from coursehouse.plans import silver as silver_loads
from coursehouse.quality import cleaning
from coursehouse.quality.deliveries import inferred_types, line_findings, marker_counts
from coursehouse.reports import courses, instructors, students
from coursehouse.sources.deliveries import LINE_ORDER, Delivery
from coursehouse.sources.extracts import Extract
from coursehouse.sources.history import ARRIVAL_TYPES
from coursehouse.sources.lines import read_line_table
from coursehouse.sources.silver import Silver
from coursehouse.storage import tables
from coursehouse.storage.lakehouse import SILVER
from tests.helpers import (
    final_plan,
    make_raw_df,
    records_read,
    collect_sorted_rows,
    sample_folder,
    settings,
    write_files,
)

TABLE_SETS = (
    gold.STUDENT_SUMMARIES,
    gold.REPORTING_TABLES,
    gold.REFRESHED_TABLES,
    gold.SUPPLEMENTARY_TABLES,
)
REPORTS = [report for table_set in TABLE_SETS for report in table_set.values()]

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}

# The JVM interprets larger methods instead of JIT-compiling them, which is many times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def silver(spark, awkward_folder):
    return Silver.from_history(spark, awkward_folder)


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.name)
def test_report_requires_no_python_udf_broadcast_or_cross_join(
    spark, silver, explained, report
):
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert not re.search("Python|Broadcast|Cartesian", explained(report(silver)))


def test_instructor_performance_scans_and_cleans_enrollments_once(silver):
    plan = final_plan(instructors.instructor_performance(silver))
    assert len(re.findall(r"FileScan parquet \[enrollment_id", plan)) == 1


def test_top5_prunes_columns_and_avoids_global_sort(silver, explained):
    plan = explained(courses.top5_courses_by_revenue(silver), "formatted")
    assert (
        "struct<payment_id:bigint,course_id:bigint,amount:decimal(18,2),src_seq:bigint>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_partial_deduplication_runs_before_shuffle(silver, explained):
    _, pre_shuffle_plan = explained(silver.activity).split("Exchange")
    assert re.search(r"WindowGroupLimit \[activity_id.*, 1, Partial", pre_shuffle_plan)


def test_join_dimension_splits_skewed_partition(spark):
    facts = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    dimension = keep_first(
        spark.range(500).selectExpr("id AS key", "id AS seq"), "key", ["seq"]
    )
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert "skew=true" in final_plan(
            join_dimension(facts, dimension, "key").groupBy("key").max()
        )


def test_small_key_lookup_does_not_shuffle_large_table(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "LARGE_TABLE_ROWS", 100_000)
    table = lake.table(SILVER, "large")
    table.append(spark.range(100_000))
    joined_keys_df = spark.range(50_000).join(spark.range(49_990, 99_000), "id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = final_plan(table.read_keys(joined_keys_df, "id"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_fanout_dashboard_does_not_materialize_cross_product(spark):
    num_rows = 100_000
    facts = spark.range(num_rows).selectExpr(
        "1L AS student_id",
        "id AS course_id",
        "CAST(1 AS decimal(18,2)) AS amount",
        "86400 AS video_watched_min",
        "1 AS quiz_score",
        "1 AS assignment_score",
    )
    student_df = spark.sql("SELECT 1L AS student_id, 'Classroom' AS name")
    skewed_silver = Silver(
        lambda entity: student_df if entity.name == "students" else facts
    )
    assert collect_sorted_rows(students.student_dashboard_fanout(skewed_silver)) == [
        (1, "Classroom", num_rows**3, num_rows, 1.0, 1.0, 86400 * num_rows**3)
    ]


def test_every_bucket_of_hot_key_joins_to_retained_row(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "ROWS_PER_PART", 7)
    df = make_raw_df(spark, STUDENTS, [(1, "same", age % 2) for age in range(101)])
    reasons = (
        cleaning.discarded_rows({STUDENTS: df})
        .groupBy("reason", "changed_columns")
        .count()
    )
    assert collect_sorted_rows(reasons) == [
        ("correction", "age", 50),
        ("resend", None, 50),
    ]


def test_shared_members_avoids_pair_explosion_with_one_hot_member(spark):
    hot_df = spark.range(100_000).selectExpr("id AS set_id", "0L AS member")
    regular_df = spark.range(2).selectExpr("id AS set_id", "1L AS member")
    assert collect_sorted_rows(
        overlaps.count_shared_members(hot_df.union(regular_df))
    ) == [(0, 1, 2)]


def test_similar_sets_avoids_pair_explosion_with_two_hot_members(spark):
    # Two accounts are in every course; generating course pairs for either yields 1.25 billion rows.
    member_expr = "IF(id % 12 < 2, id % 12, id) AS member"
    memberships = spark.range(12 * 50_000).selectExpr(
        "id DIV 12 AS set_id", member_expr
    )
    assert collect_sorted_rows(overlaps.find_similar_sets(memberships, one_in=5)) == []


@pytest.mark.parametrize("load", [bronze.load_delivery, silver_loads.load_delivery])
def test_six_entity_delivery_is_scanned_at_most_four_times(spark, lake, tmp_path, load):
    lines = read_line_table(spark, sample_folder("sf0.01"))
    read_count = records_read(spark, lambda: load(lake, Delivery(lines)), tmp_path)
    assert 1 <= read_count / lines.count() <= 4


def test_parser_codegen_stays_under_jit_limit(
    spark, awkward_folder, tmp_path, explained
):
    delivery = Delivery(read_line_table(spark, awkward_folder))
    parsed_dfs = [
        check(delivery) for check in (line_findings, marker_counts, inferred_types)
    ]
    for entity in ENTITIES:
        header = ",".join([*entity.columns, *ARRIVAL_TYPES])
        extract = Extract(
            spark, write_files(tmp_path, {entity.file_name: [header]}), entity
        )
        delivered_df = delivery.rows(entity)
        parsed_dfs += [
            extract.rows(),
            delivered_df,
            clean(delivered_df, entity, LINE_ORDER),
        ]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in parsed_dfs:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", explained(df, "codegen")
            )
            assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_initial_load_builds_arrival_struct_after_shuffle(spark, explained):
    cleaned = silver_loads.to_silver_rows(
        make_raw_df(spark, STUDENTS, [(1, "a"), (1, "b")]), STUDENTS
    )
    _, pre_shuffle_plan = explained(cleaned).split("Exchange")
    assert "arrival" not in pre_shuffle_plan
    assert collect_sorted_rows(cleaned.select("name", "arrival.*")) == [("a", 0, 1)]
