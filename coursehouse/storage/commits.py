"""Commit log that tracks which loads make up a table.

Parquet has no transactions: a failed append leaves partial output readable, and an
overwrite deletes the old rows before the new ones exist. Each load is therefore written to its
own folder and becomes visible only once a small, versioned JSON commit file references it.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from coursehouse.storage.files import FileSystem


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. This write was not committed; retry the job."""


class Load(NamedTuple):
    """A completed Spark write and the table version it produced."""

    version: int
    name: str
    rows: int


@dataclass(frozen=True)
class Commit:
    """A snapshot of table metadata at one version. ``schema`` is ``None`` if no table exists.

    ``rewritten_in`` is the latest version that was not append-only. ``latest_by`` holds the
    key and version column of an upserted table. ``partition_by`` maps each partition column
    to the SQL expression that derives it.
    """

    version: int = 0
    schema: dict[str, Any] | None = None
    loads: tuple[Load, ...] = ()
    rewritten_in: int = 0
    partition_by: dict[str, str] = field(default_factory=dict)
    latest_by: list[str] | None = None
    notes: dict[str, Any] = field(default_factory=dict)


def get_latest_commit(fs: FileSystem, table_folder: str) -> Commit:
    """Return the latest commit. Versions are contiguous, so binary search avoids a file listing."""

    def is_missing(version: int) -> bool:
        return not fs.exists(_commit_path(table_folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    version = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing) - 1
    )
    if version == 0:
        return Commit()
    payload = json.loads(fs.read_text(_commit_path(table_folder, version)))
    return Commit(
        **payload | {"loads": tuple(Load(*load) for load in payload["loads"])}
    )


def publish_commit(fs: FileSystem, table_folder: str, commit: Commit) -> None:
    try:
        fs.publish_text(
            _commit_path(table_folder, commit.version), json.dumps(asdict(commit))
        )
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"{table_folder} was changed by another job."
        ) from error


def _commit_path(table_folder: str, version: int) -> str:
    return f"{table_folder}/_commits/{version:08d}.json"
