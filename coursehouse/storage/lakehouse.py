"""Lakehouse layout: a root folder with one namespace per layer and one folder per table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from coursehouse.entities import ACTIVITY, ENROLLMENTS, PAYMENTS
from coursehouse.storage.files import FileSystem
from coursehouse.storage.tables import Table
from coursehouse.workspace import new_work_folder

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
QUALITY = "quality"
# State tables that incremental jobs persist between runs.
STATE = "state"
# Tables that don't belong to any layer.
DEFAULT = "default"

NAMESPACES = (BRONZE, SILVER, GOLD, QUARANTINE, QUALITY, STATE, DEFAULT)

# Lookup tables keep the default encoding because Spark chooses broadcast joins by file size.
_FACT_WRITE_OPTIONS = {"compression": "zstd"}
# Raw rows are stored in arrival order, so they benefit from Parquet v2 delta encoding.
_RAW_WRITE_OPTIONS = {**_FACT_WRITE_OPTIONS, "parquet.writer.version": "v2"}
_FACTS = (ENROLLMENTS.name, ACTIVITY.name, PAYMENTS.name)


class Lakehouse:
    """Provides access to the tables under ``root``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the session's shared folder."""
        return cls(spark, new_work_folder(spark, "lakehouse"))

    def create_namespace(self, namespace: str) -> None:
        """Create a namespace if it does not exist."""
        self.files.make_folder(f"{self.root}/{namespace}")

    def table(self, namespace: str, name: str) -> Table:
        """Open a table at its latest version. The table does not have to exist yet."""
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name.")
        write_options = _get_write_options(namespace, name)
        return Table(
            self.spark, self.files, f"{self.root}/{namespace}/{name}", **write_options
        )

    def tables(self, namespace: str) -> list[Table]:
        """Return the existing tables in a namespace, sorted by name."""
        log_paths = self.files.glob(f"{self.root}/{namespace}/*/_commits")
        candidates = [
            self.table(namespace, log_path.split("/")[-2]) for log_path in log_paths
        ]
        return [table for table in candidates if table.exists]


def _get_write_options(namespace: str, table_name: str) -> dict[str, str]:
    if namespace in (BRONZE, DEFAULT):
        return _RAW_WRITE_OPTIONS
    return _FACT_WRITE_OPTIONS if namespace == SILVER and table_name in _FACTS else {}
