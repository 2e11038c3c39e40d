"""Partition documents into task-sized shards and shuffle compressed records between them.

The deduplication operators emit a record for nearly every word. As Spark rows these would be
several times larger than the corpus, so each task packs the records for one receiver into a
single compressed row, called a packet. The texts are shuffled only once, into their shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursehouse.llm.arrays import run_start_mask, coalesce_arrays, find_runs
from coursehouse.llm.columns import release_memory, add_package_to_worker_path
from coursehouse.operators.frames import summarize
from coursehouse.workspace import materialize

PACKET_SCHEMA = "address bigint, payload binary"

_PACKET_ARROW_SCHEMA = pa.schema({"address": pa.int64(), "payload": pa.binary()})
_BYTES_PER_ROW = 64
_RECORDS_PER_BATCH = 1 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each job ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. They affect an operator's performance, never its result.

    ``shard_bytes`` is the amount of text a task loads at once; it needs about 30x that in memory.
    ``fan_out`` is the maximum number of receivers that one shard sends packets to.
    """

    shard_bytes: int = 4 << 20
    fan_out: int = 1024


DEFAULT_SHARDING = ShardingConfig()


@dataclass(frozen=True)
class RecordRouter:
    """Routes NumPy records to the group identified by their ``target`` field.

    With more targets than ``fan_out``, packets would shrink towards one record each. In that case,
    records are first shuffled to a range of targets, salted by sender, and regrouped from there.
    """

    record: np.dtype
    targets: int
    fan_out: int

    @property
    def _widths(self) -> list[int]:
        """The number of targets covered by one address at each hop."""
        widths = [1]
        while widths[0] * self.fan_out < self.targets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def pack(
        self, batches: Iterator[np.ndarray], sender: int, hop: int = 0
    ) -> pa.Table:
        """Group each batch of records by receiver and compress it into ``PACKET_SCHEMA`` rows."""
        width = self._widths[hop]
        compressor = zstandard.ZstdCompressor(level=1)
        addresses, payloads = [], []
        for records in batches:
            receivers = records["target"] // width
            order = np.argsort(receivers, kind="stable")
            record_bytes = records.view(np.uint8).reshape(
                len(records), self.record.itemsize
            )
            for start, size in zip(
                *find_runs(run_start_mask(receivers[order])), strict=True
            ):
                addresses.append(int(receivers[order[start]]) * width + sender % width)
                # Byte-shuffle (all first bytes, then all second bytes, ...) to improve compression.
                byte_planes = record_bytes.take(order[start : start + size], axis=0).T
                payloads.append(compressor.compress(byte_planes.tobytes()))
        return pa.table([addresses, payloads], schema=_PACKET_ARROW_SCHEMA)

    def batches(self, packets: pa.Table) -> Iterator[np.ndarray]:
        """Decompress packets lazily into record batches of bounded size."""
        decompress = zstandard.ZstdDecompressor().decompress
        record_size = self.record.itemsize
        record_bytes = (
            np.frombuffer(decompress(payload.as_buffer()), np.uint8)
            .reshape(record_size, -1)
            .T.copy()
            for payload in packets["payload"]
        )
        return (
            batch.view(self.record).ravel()
            for batch in coalesce_arrays(record_bytes, _RECORDS_PER_BATCH)
        )

    def unpack(self, packets: pa.Table) -> np.ndarray:
        """Decompress all packets into a single record array."""
        return np.concatenate([np.zeros(0, self.record), *self.batches(packets)])

    def deliver(
        self,
        packets: DataFrame,
        combine: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> DataFrame:
        """Route packets to their final target addresses, pre-aggregating with ``combine``."""

        def make_relay(hop: int) -> Callable[[int, pa.Table], pa.Table]:
            return lambda address, received: self.pack(
                map(combine, self.batches(received)), address, hop
            )

        for hop in range(1, len(self._widths)):
            packets = apply_per_address(packets, make_relay(hop), PACKET_SCHEMA)
        return packets


def apply_per_address(
    rows: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Call ``func(address, rows)`` once for each value of the ``address`` column."""

    def process_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        release_memory()
        return func(key[0].as_py(), group.drop_columns("address"))

    return rows.groupBy("address").applyInArrow(process_group, schema)


class Shards:
    """Rows with ``doc_id`` and ``text``, hash-partitioned evenly into numbered shards.

    The shard key combines id and text, which avoids skew from duplicate texts or frequent ids
    and keeps the assignment deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, sharding: ShardingConfig):
        add_package_to_worker_path(rows.sparkSession)
        row_sizes = rows.selectExpr(
            "xxhash64(doc_id, text) AS content",
            f"coalesce(octet_length(text), 0) + {_BYTES_PER_ROW}L AS bytes",
        )
        sizes_by_hash = summarize(
            row_sizes, "content", total="sum(bytes)", largest="max(bytes)"
        )
        total_bytes, max_duplicate_bytes = sizes_by_hash.selectExpr(
            "sum(total)", "max(total - largest)"
        ).first()
        self.text_bytes = total_bytes or 1
        size_in_shards = self.text_bytes / sharding.shard_bytes
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self.count = max(
            math.ceil(size_in_shards),
            min(shuffle_partitions, math.ceil(16 * size_in_shards)),
        )
        self._fan_out = sharding.fan_out

        def assign_shards(key_sql: str) -> DataFrame:
            return rows.withColumn(
                "address", F.expr(f"pmod(xxhash64({key_sql}), {self.count})")
            )

        if (max_duplicate_bytes or 0) <= sharding.shard_bytes:
            self._rows = assign_shards("doc_id, text")
        else:
            # Heavily duplicated rows differ only by position, which is unstable until materialized.
            self._rows = materialize(
                assign_shards("monotonically_increasing_id()"), "shards"
            )

    def route(self, **fields: str | tuple) -> RecordRouter:
        """Create a router with one target per shard for records with the given NumPy fields."""
        return RecordRouter(
            np.dtype([("target", "u4"), *fields.items()]), self.count, self._fan_out
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func(shard, rows)`` for each shard."""
        return apply_per_address(self._rows, func, schema)

    def apply_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``messages`` by address and call ``func(shard, rows, messages)`` per shard."""

        def process_cogroup(
            key: tuple[pa.Scalar, ...], rows: pa.Table, received: pa.Table
        ) -> pa.Table:
            release_memory()
            return func(key[0].as_py(), rows.drop_columns("address"), received)

        # Generate new column ids so Spark does not flag this as an ambiguous self-join.
        rows = self._rows.toDF(*self._rows.columns)
        return (
            rows.groupBy("address")
            .cogroup(messages.groupBy("address"))
            .applyInArrow(process_cogroup, schema)
        )
