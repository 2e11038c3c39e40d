"""Register stored tables in the Spark SQL catalog by layer, e.g. ``gold.top_courses``."""

from __future__ import annotations

from coursehouse.storage.lakehouse import NAMESPACES, Lakehouse


def register_tables(lakehouse: Lakehouse) -> list[str]:
    """Create a catalog database per namespace and a view per table; return the view names.

    Each view is pinned to the table's current snapshot, so re-register after a job. With a
    metastore, the views are also visible to other sessions. Dropping a view never affects
    the data files.
    """
    view_names = []
    for namespace in NAMESPACES:
        if tables := lakehouse.tables(namespace):
            lakehouse.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        for table in tables:
            view_names.append(f"{namespace}.{table.name}")
            lakehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {view_names[-1]} AS {table.view_sql()}"
            )
    return view_names
