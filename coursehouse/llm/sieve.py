"""Approximate corpus-wide hash counts, used to filter out hashes that occur only once.

Implements the distributed single-shot filter of Sanders, Schlag and Müller (2013). Hashes are
truncated to a few more bits than the corpus size requires, which makes them cheap to shuffle.
Hashes that collide after truncation are counted together, so counts are never underestimated
and are consistent across shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coursehouse.llm.arrays import HashArray, run_start_mask, coalesce_arrays, find_runs
from coursehouse.llm.shards import PACKET_SCHEMA, Shards, apply_per_address

CountLookup = Callable[[np.ndarray], np.ndarray]

_HASHES_PER_BATCH = 1 << 20
_MAX_COUNT = (1 << 32) - 1


class ApproximateHashCounter:
    """Counts hash occurrences across a sharded corpus.

    By default, about 1% of counts are overestimates. Each additional spare bit halves that rate.
    """

    def __init__(self, shards: Shards, spare_bits: int = 4):
        key_bits = min(shards.text_bytes.bit_length() + spare_bits, 63)
        self._dropped_bits = np.uint64(64 - key_bits)
        self._keys_per_target = np.uint64((1 << key_bits) // shards.count + 1)
        self._route = shards.route(sender="u4", key="u8", count="u4")

    def count(
        self, shards: Shards, compute_hashes: Callable[[pa.Table], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Return packets for each shard with the corpus-wide counts of its repeated hashes."""

        def emit_local_counts(shard: int, rows: pa.Table) -> pa.Table:
            batches = coalesce_arrays(compute_hashes(rows), _HASHES_PER_BATCH)
            return self._route.pack(
                (self._tally(hashes, shard) for hashes in batches), shard
            )

        def emit_global_counts(address: int, packets: pa.Table) -> pa.Table:
            return self._route.pack(self._answers(packets), address)

        local_counts = self._route.deliver(
            shards.apply(emit_local_counts, PACKET_SCHEMA)
        )
        return self._route.deliver(
            apply_per_address(local_counts, emit_global_counts, PACKET_SCHEMA)
        )

    def read(self, packets: pa.Table) -> CountLookup:
        """Build a count lookup for a shard's hashes from the packets it received."""
        global_counts = self._route.unpack(packets)
        duplicate_counts = HashArray(global_counts["key"], global_counts["count"])
        return lambda hashes: duplicate_counts.get(hashes >> self._dropped_bits, 1)

    def _tally(self, hashes: np.ndarray, shard: int) -> np.ndarray:
        keys = np.sort(hashes >> self._dropped_bits)
        run_starts, counts = find_runs(run_start_mask(keys))
        records = np.zeros(len(run_starts), self._route.record)
        records["key"], records["count"], records["sender"] = (
            keys[run_starts],
            counts,
            shard,
        )
        records["target"] = keys[run_starts] // self._keys_per_target
        return records

    def _answers(self, packets: pa.Table) -> Iterator[np.ndarray]:
        """Yield the global counts of repeated keys, addressed back to their senders.

        Uses two batched passes, since every shard may have sent a count for a hot key.
        """
        keys = np.zeros(0, np.uint64)
        totals = np.zeros(0, np.int64)
        for records in self._route.batches(packets):
            keys = np.concatenate([keys, records["key"]])
            order = np.argsort(keys)
            run_starts = np.flatnonzero(run_start_mask(keys[order]))
            totals = np.add.reduceat(
                np.concatenate([totals, records["count"]])[order], run_starts
            )
            keys = keys[order[run_starts]]
        duplicate_counts = HashArray(
            keys[totals > 1], totals[totals > 1].clip(max=_MAX_COUNT)
        )
        for records in self._route.batches(packets):
            records["count"] = duplicate_counts.get(
                np.ascontiguousarray(records["key"]), 1
            )
            records["target"] = records["sender"]
            yield records[records["count"] > 1]
