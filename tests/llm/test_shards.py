"""Tests for document sharding, record routing, hashing and task retries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from coursehouse.llm.shards import PACKET_SCHEMA, Shards, apply_per_address
from coursehouse.llm.suffix_dedup import remove_repeated_bytes
from coursehouse.llm.texts import Texts
from tests.llm.corpus import (
    TINY_SHARDS,
    documents,
    generate_rows_with_duplicates,
    to_row_multiset,
)


@pytest.mark.parametrize(
    "hot_row",
    [
        lambda n: (n, "the same text"),
        lambda n: (None, f"text {n}"),
        lambda n: (7, "the same row"),
    ],
    ids=["copies", "one id", "repeated row"],
)
def test_hot_keys_do_not_skew_shards(spark, hot_row):
    rows = [hot_row(n) if n % 3 == 0 else (n, f"ordinary {n}") for n in range(900)]
    shards = Shards(documents(spark, rows), TINY_SHARDS)
    shard_counts = shards.apply(
        lambda _, group: pa.table({"n": [len(group)]}), "n bigint"
    ).collect()
    sizes = [row.n for row in shard_counts]
    assert sum(sizes) == 900 and max(sizes) < 50


def test_multi_hop_routing_delivers_records_to_target_shards(spark):
    shards = Shards(documents(spark, [(n, "x" * 100) for n in range(300)]), TINY_SHARDS)
    route = shards.route(sender="u4")
    num_shards = shards.count

    def send_to_all_shards(shard, _):
        return route.pack(
            [np.array([(n, shard) for n in range(num_shards)], route.record)], shard
        )

    def check_received(address, packets):
        received = route.unpack(packets)
        is_correct = sorted(received.tolist()) == [
            (address, n) for n in range(num_shards)
        ]
        return pa.table({"is_right": [is_correct]})

    packets_df = shards.apply(send_to_all_shards, PACKET_SCHEMA)
    assert (
        num_shards > TINY_SHARDS.fan_out**2
        and packets_df.count() <= num_shards * TINY_SHARDS.fan_out
    )
    assert to_row_multiset(
        apply_per_address(route.deliver(packets_df), check_received, "is_right boolean")
    ) == {(True,): num_shards}


def test_hashes_distinguish_strings_that_collide_under_naive_polynomial_hashing():
    thue_morse, complement = "a", "b"
    for _ in range(12):
        thue_morse, complement = thue_morse + complement, complement + thue_morse
    texts = Texts.of(pa.array([thue_morse, complement, "a", "a\0", "", thue_morse]))
    hashes = texts.hashes(texts.offsets[:-1], texts.sizes)
    assert len(set(hashes)) == 5 and hashes[0] == hashes[-1]


def test_result_is_deterministic_when_task_retries_reorder_rows(spark):
    def fail_once_then_reorder(batches):
        table = pa.Table.from_batches(
            batches, pa.schema({"doc_id": "int64", "text": "string"})
        )
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This task's executor is lost.")
        yield from table.take(
            np.random.default_rng().permutation(len(table))
        ).to_batches()

    docs = documents(spark, generate_rows_with_duplicates(seed=3))
    retried_df = remove_repeated_bytes(
        docs.mapInArrow(fail_once_then_reorder, docs.schema)
    )
    assert to_row_multiset(retried_df) == to_row_multiset(remove_repeated_bytes(docs))
