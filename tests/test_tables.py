"""Tests for atomic table writes and Spark catalog registration."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark import TaskContext

from coursehouse.storage import tables
from coursehouse.storage.catalog import register_tables
from coursehouse.storage.commits import ConcurrentWriteError
from coursehouse.storage.lakehouse import GOLD, SILVER
from coursehouse.storage.tables import TableNotFoundError
from tests.helpers import make_df, collect_sorted_rows, stored


@pytest.fixture
def table(lake):
    return lake.table(SILVER, "things")


def make_pairs_df(spark, *rows):
    return make_df(spark, rows, id="bigint", n="int")


def test_reading_missing_table_raises(table):
    assert (table.exists, table.row_count()) == (False, None)
    with pytest.raises(TableNotFoundError, match="things"):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    table.replace(make_pairs_df(spark))
    assert (table.row_count(), table.read().dtypes) == (
        0,
        [("id", "bigint"), ("n", "int")],
    )


@pytest.mark.parametrize("write", ["append", "replace"])
@pytest.mark.parametrize("partition_by", [None, {"n": "n"}])
def test_failed_write_leaves_table_unchanged(spark, lake, table, write, partition_by):
    table.replace(make_pairs_df(spark, (1, 1)), partition_by=partition_by)
    failing_df = spark.range(800).selectExpr(
        "id", "IF(id < 799, 2, raise_error('disk full')) AS n"
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(table, write)(failing_df, partition_by=partition_by)
    assert stored(lake, "silver.things") == [(1, 1)]
    table.append(make_pairs_df(spark, (3, 3)))
    assert stored(lake, "silver.things") == [(1, 1), (3, 3)]


def test_task_retry_does_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = spark.range(50_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert table.append(df) == table.read().count() == 50_000


def test_concurrent_write_is_rejected(spark, lake, table):
    concurrent_writer = lake.table(SILVER, "things")
    table.insert_unseen(make_pairs_df(spark, (1, 1)), ["id"])
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.insert_unseen(make_pairs_df(spark, (1, 2)), ["id"])
    assert stored(lake, "silver.things") == [(1, 1)]
    assert len(table.unused_folders()) == 1


def test_readers_keep_their_snapshot_after_replace(spark, table):
    table.replace(make_pairs_df(spark, (1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("string(id + 1) AS text"))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [("2",)],
    )


@pytest.mark.parametrize("large_from", [1, tables.LARGE_TABLE_ROWS])
def test_insert_unseen_skips_existing_keys(spark, table, monkeypatch, large_from):
    monkeypatch.setattr(tables, "LARGE_TABLE_ROWS", large_from)
    table.insert_unseen(make_pairs_df(spark, (1, 1), (5, 5)), ["id"])
    incoming_df = make_pairs_df(spark, (1, 9), (2, 2))
    assert [table.insert_unseen(incoming_df, ["id"]) for _ in range(2)] == [1, 0]
    assert (collect_sorted_rows(table.read()), table.version) == (
        [(1, 1), (2, 2), (5, 5)],
        2,
    )
    assert collect_sorted_rows(table.read_added(1)) == [(2, 2)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(make_pairs_df(spark, (1, 1)))
    table.append(make_df(spark, [(2, "new")], id="bigint", note="string"))
    assert collect_sorted_rows(table.read()) == [(1, 1, None), (2, None, "new")]
    with pytest.raises(TypeError, match="stored as int"):
        table.append(make_df(spark, [(3, "three")], id="bigint", n="string"))


def test_compaction_keeps_the_latest_rows(spark, table):
    table.upsert(make_pairs_df(spark, (1, 1), (2, 5), (None, 1)), "id", "n")
    table.upsert(make_pairs_df(spark, (1, 2), (2, 4), (None, 3)), "id", "n")
    latest_rows = [(None, 3), (1, 2), (2, 5)]
    assert (collect_sorted_rows(table.read()), table.row_count()) == (latest_rows, 3)
    table.compact()
    assert (collect_sorted_rows(table.read()), table.load_count()) == (latest_rows, 1)


def test_auto_compaction_merges_small_loads_and_skips_large_load(
    spark, lake, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 4)
    table.append(spark.range(100))
    large_load_files = set(table.read().inputFiles())
    for new_id in range(100, 112):
        previous_version = table.version
        table.insert_unseen(spark.range(new_id + 1), ["id"])
        assert table.load_count() <= 4 and collect_sorted_rows(
            table.read_added(previous_version)
        ) == [(new_id,)]
    assert stored(lake, "silver.things") == list(zip(range(112)))
    assert large_load_files <= set(table.read().inputFiles())


def test_drop_does_not_delete_files(spark, lake, table):
    table.replace(make_pairs_df(spark, (1, 1)))
    files = set(Path(lake.root).rglob("*"))
    table.drop()
    assert lake.tables(SILVER) == []
    assert files <= set(Path(lake.root).rglob("*"))


def test_table_name_with_path_traversal_is_rejected(lake):
    with pytest.raises(ValueError, match="not a table name"):
        lake.table(GOLD, "../silver/payments")


def test_all_table_types_are_registered_as_views_in_their_layer(spark, lake):
    for rows in ([(1, 1), (2, None)], [(1, 2)]):
        lake.table(SILVER, "appended").append(make_pairs_df(spark, *rows))
        lake.table(SILVER, "partitioned").append(
            make_pairs_df(spark, *rows), partition_by={"n": "n"}
        )
        lake.table(SILVER, "upserted").upsert(make_pairs_df(spark, *rows), "id", "n")
        lake.table(GOLD, "replaced").replace(make_pairs_df(spark, *rows))
    lake.table(GOLD, "empty").replace(make_pairs_df(spark))
    views = register_tables(lake)
    assert len(views) == 5
    for view in views:
        assert collect_sorted_rows(spark.sql(f"SELECT * FROM {view}")) == stored(
            lake, view
        )
