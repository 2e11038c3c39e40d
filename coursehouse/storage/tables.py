"""A Parquet table with atomic writes."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursehouse.functions.literals import literal
from coursehouse.operators.dedup import row_number_by_key
from coursehouse.operators.frames import create_inline_df
from coursehouse.operators.id_sets import prefilter_unknown_ids
from coursehouse.operators.joins import semi_join, anti_join
from coursehouse.storage.commits import Commit, Load, get_latest_commit, publish_commit
from coursehouse.storage.files import FileSystem
from coursehouse.workspace import materialize

TableProperties = Mapping[str, Any]
Partitions = Mapping[str, str]
Transform = Callable[[DataFrame], DataFrame]

# At or above this row count, existing keys are filtered to the incoming keys before the shuffle.
LARGE_TABLE_ROWS = 50_000_000

# Below this row count, shuffling a redelivered load is cheaper than prefiltering its duplicates.
SMALL_TABLE_ROWS = 100_000

# Once a table has this many loads, its newer loads are compacted before another is added.
MAX_LOADS = 24

# Each write goes to directories named ``stored_load=<name>``.
LOAD_COLUMN = "stored_load"


class TableNotFoundError(LookupError):
    """Raised when a table was never created or has been dropped."""


class Table:
    """A snapshot of a table taken when it is opened, plus the writes made through this instance.

    Writes are atomic: a failed or killed write leaves the table unchanged. Files are never
    modified or deleted, so later writes don't affect a DataFrame returned by ``read``.
    ``encoding`` holds options for the Parquet writer.
    """

    def __init__(
        self, spark: SparkSession, files: FileSystem, folder: str, **encoding: str
    ):
        self.spark = spark
        self.folder = folder
        self.encoding = encoding
        self._files = files
        self._commit = get_latest_commit(files, folder)

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def exists(self) -> bool:
        return self._commit.schema is not None

    @property
    def version(self) -> int:
        return self._commit.version

    @property
    def notes(self) -> TableProperties:
        """Table properties committed with the data, such as the sort order."""
        return self._commit.notes

    @property
    def latest_by(self) -> list[str] | None:
        """The key and the version column, if rows were upserted."""
        return self._commit.latest_by

    @property
    def schema(self) -> StructType:
        if not self.exists:
            raise TableNotFoundError(
                f"Table {self.name} does not exist at {self.folder}."
            )
        return StructType.fromJson(self._commit.schema)

    def row_count(self) -> int | None:
        """Return the number of rows, or ``None`` if the table doesn't exist."""
        if self._has_superseded_rows():
            return self.read().count()
        return self._stored_rows() if self.exists else None

    def load_count(self) -> int:
        return len(self._commit.loads)

    def read(self) -> DataFrame:
        """Return the current rows with all stored columns, for jobs that maintain the table."""
        return self._current(self._scan(self._commit.loads))

    def read_shown(self) -> DataFrame:
        """Return the public view: the ``shown`` property's columns, filtered by ``condition``."""
        return self.spark.sql(self._shown_sql("{rows}"), rows=self.read())

    def shown_count(self) -> int | None:
        """Return the number of rows in the public view."""
        return (
            self.read_shown().count() if "condition" in self.notes else self.row_count()
        )

    def view_sql(self) -> str:
        """Return a SQL query equivalent to ``read_shown`` over the current data files."""
        if not self._commit.loads:
            null_columns = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            )
            return self._shown_sql(f"(SELECT {', '.join(null_columns)} WHERE false)")
        path_glob = self._load_path(
            f"{{{','.join(load.name for load in self._commit.loads)}}}"
        )
        scan_sql = f"""(SELECT * EXCEPT ({LOAD_COLUMN}) FROM parquet.`{path_glob}`
            WITH (basePath = {literal(self.folder)}, mergeSchema = true))"""
        return self._shown_sql(
            f"({self._latest_sql(scan_sql)})" if self.latest_by else scan_sql
        )

    def read_keys(
        self, keys_df: DataFrame, key: str, superseded: bool = False
    ) -> DataFrame:
        """Return the current rows whose ``key`` is in ``keys_df``, using null-safe equality.

        Set ``superseded`` to include older versions of those rows.
        """
        matched_df = self._matching(keys_df, [key], nulls_match=True)
        return matched_df if superseded else self._current(matched_df)

    def read_added(self, after_version: int) -> DataFrame:
        """Return the rows written after ``after_version``, without scanning older files."""
        return self._scan(
            [load for load in self._commit.loads if load.version > after_version]
        )

    def only_grew(self, after_version: int) -> bool:
        """Return whether all changes since a version are appends, as returned by ``read_added``."""
        return self._commit.rewritten_in <= after_version <= self.version

    def append(
        self,
        rows: DataFrame,
        notes: TableProperties | None = None,
        partition_by: Partitions | None = None,
    ) -> int:
        """Append ``rows`` and return the number of rows written.

        ``partition_by`` applies only to a new table. It maps each partition column to the SQL
        expression that derives it on this and every later write. Schemas are merged, so a
        column missing from either the existing or the incoming rows is null in those rows.
        """
        return self._store(rows, self._continued(partition_by), notes)

    def insert_unseen(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        nulls_match: bool = False,
        notes: TableProperties | None = None,
        partition_by: Partitions | None = None,
    ) -> int:
        """Insert the rows whose keys aren't in the table and return the number inserted.

        ``rows`` must be unique by ``key_columns``. Only the table's key columns are read. An
        anti join can't broadcast its left side, so a large table is first filtered with a
        semi join, which can broadcast the incoming keys.
        """
        if self._is_large():
            rows = materialize(rows, "load")
            rows = anti_join(
                rows,
                self._matching(rows, key_columns, nulls_match),
                key_columns,
                nulls_match,
            )
        elif self._commit.loads:
            existing_df = self._scan(self._commit.loads)
            if self._stored_rows() >= SMALL_TABLE_ROWS:
                # Keys compress so well that millions can fall under the broadcast threshold.
                existing_df = existing_df.hint("merge")
            rows = anti_join(rows, existing_df, key_columns, nulls_match)
        return self.append(rows, notes, partition_by)

    def possibly_unseen(self, rows: DataFrame, key: str) -> DataFrame:
        """Prefilter ``rows`` against the existing keys without shuffling the rows.

        Every row with a new, non-null ``key`` is kept, but other rows may remain too. This
        removes most of a previously loaded full extract ahead of ``insert_unseen``. An input
        much smaller than the table doesn't justify another key scan and is returned unchanged.
        """
        stored_count = self._stored_rows()
        has_bigint_key = (key, "bigint") in rows.dtypes
        if (
            has_bigint_key
            and stored_count >= SMALL_TABLE_ROWS
            and rows.count() >= stored_count / 2
        ):
            return prefilter_unknown_ids(rows, self._scan(self._commit.loads), key)
        return rows

    def upsert(
        self,
        rows: DataFrame,
        key: str,
        version: str,
        notes: TableProperties | None = None,
    ) -> int:
        """Upsert ``rows``, which must be unique by ``key``, using merge-on-read.

        Readers see the highest ``version`` of each key. Write cost scales with the size of
        the change rather than the table. ``compact`` removes superseded rows.
        """
        base_commit = dataclasses.replace(
            self._continued(None),
            latest_by=[key, version],
            rewritten_in=self.version + 1,
        )
        return self._store(rows, base_commit, notes)

    def replace(
        self,
        rows: DataFrame,
        notes: TableProperties | None = None,
        partition_by: Partitions | None = None,
    ) -> int:
        """Overwrite the table's data and schema and return the number of rows written."""
        base_commit = Commit(
            rewritten_in=self.version + 1, partition_by=dict(partition_by or {})
        )
        return self._store(rows, base_commit, notes)

    def rewrite(self, rows: DataFrame) -> int:
        """Like ``replace``, but preserve the table's properties and partitioning."""
        base_commit = dataclasses.replace(
            self._commit, loads=(), rewritten_in=self.version + 1
        )
        return self._store(rows, base_commit, None)

    def amend(self, filter_affected: Transform, change: Transform) -> bool:
        """Rewrite the table with ``change`` if ``filter_affected`` matches any rows.

        Loads before the first affected one are left untouched, and ``change`` receives only
        the remaining rows. A table with superseded rows is rewritten in full. Return whether
        a rewrite took place.
        """
        loads = self._commit.loads
        load_groups = (
            [loads] if self._has_superseded_rows() else [[load] for load in loads]
        )
        for index, load_group in enumerate(load_groups):
            if not filter_affected(self._current(self._scan(load_group))).isEmpty():
                base_commit = dataclasses.replace(
                    self._commit, loads=loads[:index], rewritten_in=self.version + 1
                )
                self._store(
                    change(self._current(self._scan(loads[index:]))), base_commit, None
                )
                return True
        return False

    def compact(self, kept: int = 0) -> int:
        """Compact all but the oldest ``kept`` loads into one load with evenly sized files.

        The new load is tagged with the current version, so an incremental summary that has
        already processed that version can continue without a rebuild.
        """
        loads = self._commit.loads
        partition_by = self._commit.partition_by
        rebalanced_df = self._current(self._scan(loads[kept:])).hint(
            "rebalance", *partition_by
        )
        load = self._write(rebalanced_df, self.version, partition_by)
        active_loads = (*loads[:kept], load) if load.rows else loads[:kept]
        self._publish(
            dataclasses.replace(
                self._commit, loads=active_loads, rewritten_in=self.version
            )
        )
        return load.rows

    def drop(self) -> None:
        """Mark the table as dropped. Its files remain and are listed by ``unused_folders``."""
        if self.exists:
            self._publish(Commit(rewritten_in=self.version + 1))

    def unused_folders(self) -> list[str]:
        """List directories of replaced, empty and uncommitted loads for a retention job to delete."""
        active_dirs = {f"{LOAD_COLUMN}={load.name}" for load in self._commit.loads}
        load_paths = self._files.glob(
            f"{self.folder}/{{{LOAD_COLUMN}=*,*=*/{LOAD_COLUMN}=*}}"
        )
        return [
            path for path in load_paths if path.rpartition("/")[2] not in active_dirs
        ]

    def remove_own_unused(self) -> int:
        """Delete the ``unused_folders`` written by this run and return how many others remain."""
        return sum(
            not self._files.remove_if_own(path) for path in self.unused_folders()
        )

    def _stored_rows(self) -> int:
        return sum(load.rows for load in self._commit.loads)

    def _is_large(self) -> bool:
        return self._stored_rows() >= LARGE_TABLE_ROWS

    def _matching(
        self, rows: DataFrame, key_columns: Sequence[str], nulls_match: bool
    ) -> DataFrame:
        """Return the stored rows whose keys occur in ``rows``.

        For a large table the incoming keys are materialized first, so Spark knows their size
        at planning time. A small load then requires a table scan but no shuffle of the table.
        """
        if self._is_large():
            rows = materialize(rows.select(*key_columns), "keys")
        return semi_join(self._scan(self._commit.loads), rows, key_columns, nulls_match)

    def _has_superseded_rows(self) -> bool:
        return self.latest_by is not None and self.load_count() > 1

    def _current(self, stored: DataFrame) -> DataFrame:
        if self._has_superseded_rows():
            return self.spark.sql(self._latest_sql("{stored}"), stored=stored)
        return stored

    def _latest_sql(self, stored: str) -> str:
        key, version = self.latest_by
        ranked_sql = f"SELECT *, {row_number_by_key(key, [f'{version} DESC'])} AS _place FROM {stored}"
        return f"SELECT * EXCEPT (_place) FROM ({ranked_sql}) WHERE _place = 1"

    def _shown_sql(self, source_sql: str) -> str:
        columns = ", ".join(self.notes.get("shown", ["*"]))
        return f"SELECT {columns} FROM {source_sql} WHERE {self.notes.get('condition', 'true')}"

    def _scan(self, loads: Sequence[Load]) -> DataFrame:
        schema = self.schema
        if not loads:
            return create_inline_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        paths = [self._load_path(load.name) for load in loads]
        if not self._commit.partition_by:
            return reader.parquet(*paths)
        return reader.option("basePath", self.folder).parquet(*paths).drop(LOAD_COLUMN)

    def _load_path(self, name: str) -> str:
        partition_glob = "".join(f"/{column}=*" for column in self._commit.partition_by)
        return f"{self.folder}{partition_glob}/{LOAD_COLUMN}={name}"

    def _continued(self, partition_by: Partitions | None) -> Commit:
        """Return the base commit for a new load, compacting first if ``MAX_LOADS`` is reached.

        Compaction skips leading loads that are larger than all later loads combined.
        """
        if self.load_count() >= MAX_LOADS:
            sizes = [load.rows for load in self._commit.loads]
            start_indices = (
                i for i in range(MAX_LOADS // 2) if sizes[i] <= sum(sizes[i + 1 :])
            )
            self.compact(kept=next(start_indices, MAX_LOADS // 2))
        if self.exists:
            return self._commit
        return dataclasses.replace(self._commit, partition_by=dict(partition_by or {}))

    def _store(
        self, rows: DataFrame, base_commit: Commit, notes: TableProperties | None
    ) -> int:
        """Write ``rows`` as a new load and commit it on top of ``base_commit``."""
        for column, sql in base_commit.partition_by.items():
            rows = rows.withColumn(column, F.expr(sql))
        schema = _merge_schemas(base_commit.schema, rows.schema)
        load = self._write(rows, self.version + 1, base_commit.partition_by)
        new_commit = dataclasses.replace(
            base_commit,
            schema=schema,
            loads=(*base_commit.loads, load) if load.rows else base_commit.loads,
            notes={**base_commit.notes, **(notes or {})},
        )
        if new_commit != base_commit or base_commit.loads != self._commit.loads:
            self._publish(new_commit)
        return load.rows

    def _write(self, rows: DataFrame, version: int, partition_by: Partitions) -> Load:
        name = self._files.new_name(f"{version:08d}")
        observation = Observation()
        observed_df = rows.observe(observation, F.expr("count(*) AS rows"))
        if partition_by:
            writer = observed_df.withColumn(LOAD_COLUMN, F.lit(name)).write.mode(
                "append"
            )
            writer = writer.options(**self.encoding)
            writer.partitionBy(*partition_by, LOAD_COLUMN).parquet(self.folder)
        else:
            observed_df.write.options(**self.encoding).parquet(
                f"{self.folder}/{LOAD_COLUMN}={name}"
            )
        return Load(version, name, observation.get["rows"])

    def _publish(self, content: Commit) -> None:
        commit = dataclasses.replace(content, version=self.version + 1)
        publish_commit(self._files, self.folder, commit)
        self._commit = commit


def _merge_schemas(
    stored: dict[str, Any] | None, incoming: StructType
) -> dict[str, Any]:
    """Append new columns to the stored schema. Raise ``TypeError`` if a column changes type."""
    schema = StructType.fromJson(stored) if stored else StructType()
    for field in incoming:
        if field.name not in schema.names:
            schema.add(field.name, field.dataType)
        elif (
            schema[field.name].dataType.simpleString() != field.dataType.simpleString()
        ):
            raise TypeError(
                f"Column {field.name} is stored as {schema[field.name].dataType.simpleString()}"
                f" and can't take {field.dataType.simpleString()}."
            )
    return schema.jsonValue()
