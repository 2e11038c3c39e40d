"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coursehouse.entities import ENTITIES, Entity
from coursehouse.operators.cleaning import clean
from coursehouse.plans.outcomes import Outcome
from coursehouse.plans.silver import load_all
from coursehouse.session import session_builder
from coursehouse.sources.deliveries import Delivery
from coursehouse.sources.history import ARRIVAL_TYPES
from coursehouse.sources.silver import Silver
from coursehouse.storage.lakehouse import Lakehouse

DELIVERY_DAY = date(2024, 6, 1)
LINE_TYPES = {"line_id": "bigint", "file_path": "string", "line_text": "string"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
}
_SPARK_NAMES = {"varchar": "string", "integer": "int"}


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that writes only under ``base_dir`` and retries a failed task once."""
    spark = (
        session_builder()
        .master("local[*,2]")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={base_dir}/derby.log",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def arrow_table(types: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls. Decimals may be numbers or strings."""
    padded_rows = [[*row, *[None] * (len(types) - len(row))] for row in rows]
    columns = {}
    for index, (name, dtype) in enumerate(types.items()):
        values = [row[index] for row in padded_rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, rows: Iterable[Sequence], **types: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(types, rows))


def raw_table(
    entity: Entity,
    rows: Iterable[Sequence],
    first_seq: int = 1,
    day: date = DELIVERY_DAY,
) -> pa.Table:
    """Build a raw table with a single extract date and sequence numbers in input order."""
    num_columns = len(entity.columns)
    numbered_rows = [
        [*row, *[None] * (num_columns - len(row)), seq, day]
        for seq, row in enumerate(rows, first_seq)
    ]
    return arrow_table({**entity.types, **ARRIVAL_TYPES}, numbered_rows)


def make_raw_df(
    spark: SparkSession, entity: Entity, rows: Iterable[Sequence], **kwargs
) -> DataFrame:
    return spark.createDataFrame(raw_table(entity, rows, **kwargs))


def generate_activity_rows(
    spark: SparkSession, num_rows: int, id_expr: str = "id"
) -> DataFrame:
    """Generate raw activity rows. ``id_expr`` is a SQL expression over the row number ``id``."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"{id_expr} AS activity_id",
        *(
            "id % 1009 AS student_id",
            "id % 53 AS course_id",
            "int(id % 90) AS video_watched_min",
        ),
        *("int(id % 101) AS quiz_score", "int(id % 97) AS assignment_score"),
        *("id AS src_seq", f"DATE '{DELIVERY_DAY}' AS extract_date"),
    )


def make_silver(spark: SparkSession, **rows: Iterable[Sequence]) -> Silver:
    """Build silver tables from raw rows keyed by entity name. Omitted entities are empty."""
    return Silver(
        lambda entity: clean(
            make_raw_df(spark, entity, rows.get(entity.name, [])), entity
        )
    )


def line_table(files: Mapping[str, Sequence[str]], first_id: int = 1) -> pa.Table:
    lines = [(path, text) for path, file_lines in files.items() for text in file_lines]
    return arrow_table(
        LINE_TYPES, [(line_id, *line) for line_id, line in enumerate(lines, first_id)]
    )


def make_delivery(spark: SparkSession, files: Mapping[str, Sequence[str]]) -> Delivery:
    return Delivery(spark.createDataFrame(line_table(files)))


def write_files(output_dir: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write text files from a mapping of relative path to lines and return the directory."""
    for name, lines in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), "utf-8", newline=""
        )
    return str(output_dir)


def load_silver(lake: Lakehouse, **rows: Iterable[Sequence]) -> None:
    """Insert raw rows, keyed by entity name, into the lakehouse's silver tables."""
    entities = [entity for entity in ENTITIES if entity.name in rows]
    load_all(
        lake,
        lambda entity: make_raw_df(lake.spark, entity, rows[entity.name]),
        entities,
    )


def stored(lake: Lakehouse, table_name: str, *columns: str) -> list[tuple]:
    """Return the sorted rows of table ``namespace.name``, optionally selecting ``columns``."""
    return collect_sorted_rows(
        lake.table(*table_name.split(".")).read_shown().selectExpr(*columns or "*")
    )


def statuses_by_table(outcomes: Iterable[Outcome]) -> dict[str, str]:
    return {outcome.table_name: outcome.status for outcome in outcomes}


def write_parquet(table: pa.Table, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first. Float values are only used as tiebreakers."""

    def sort_key(row: tuple) -> list:
        non_float_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return [non_float_key, [value for value in row if isinstance(value, float)]]

    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=sort_key)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB over the raw tables in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in [
        *(entity.raw_name for entity in ENTITIES),
        "extract_lines",
        "erasure_requests",
    ]:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.execute(sql)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        for value, expected_value in zip(row, expected_row, strict=True):
            if isinstance(value, float) and isinstance(expected_value, float):
                assert math.isclose(value, expected_value, abs_tol=1e-12), (
                    row,
                    expected_row,
                )
            else:
                assert value == expected_value, (row, expected_row)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the result of ``sql`` in DuckDB."""
    expected = run_sql(data_dir, sql)
    duckdb_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    expected_dtypes = [
        (name, _SPARK_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert actual_df.dtypes == expected_dtypes, (actual_df.dtypes, expected_dtypes)
    assert_same_rows(actual_df, expected.fetchall())


def final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def records_read(spark: SparkSession, job: Callable[[], object], log_dir: Path) -> int:
    """Run ``job`` and count its tasks' input records, using an event log in ``log_dir``."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in task_metrics(spark, job, log_dir)
    )


def bytes_written(spark: SparkSession, job: Callable[[], object], log_dir: Path) -> int:
    return sum(
        task["Output Metrics"]["Bytes Written"]
        for task in task_metrics(spark, job, log_dir)
    )


def records_shuffled(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> int:
    tasks = task_metrics(spark, job, log_dir)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def task_metrics(
    spark: SparkSession, job: Callable[[], object], log_dir: Path
) -> list[dict]:
    """Run ``job`` and return its task metrics from an event log written to ``log_dir``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *("events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri())),
        log_conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "events").open(encoding="utf-8") as log_file:
        return list(
            filter(None, (json.loads(line).get("Task Metrics") for line in log_file))
        )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
