"""Tests for encoding against `tokenizers` and packing against a sequential deficit round-robin."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coursehouse.llm import tokens
from coursehouse.llm.arrays import concat_ranges
from coursehouse.llm.packing import (
    QUANTUM_SCALE,
    DeficitRoundRobin,
    assemble_sequences,
    pack_mixture,
)
from coursehouse.llm.tokens import CachingEncoder, tokenizer_file
from tests.helpers import make_df
from tests.llm.corpus import random_text, to_row_multiset

BYTE_BPE = "byte_bpe_50k.json"


def make_docs_with_source(spark, rows):
    return make_df(spark, rows, doc_id="bigint", text="string", source="string")


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 3_000)
    rng, path = random.Random(0), tokenizer_file(name)
    fragments = [
        *"ab  \n\n\t\r.,'!1é語🙂\0\x1c\x85\xa0\u2003\u2028\u3000",
        "'s",
        "'ll",
        "<|endoftext|>",
    ]
    encoder = CachingEncoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for _ in range(3):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=size % 30)) for size in range(1_500)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


@given(
    st.lists(
        st.tuples(
            st.integers(0, 60), st.integers(QUANTUM_SCALE // 9, QUANTUM_SCALE * 9)
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_schedule_matches_sequential_deficit_round_robin(queues):
    totals, quanta = map(np.array, zip(*queues, strict=True))
    remaining, deficits, stream = totals.copy(), np.zeros_like(quanta), []
    while remaining.any():
        for queue in np.flatnonzero(remaining):
            deficits[queue] += quanta[queue]
            num_tokens = min(deficits[queue] // QUANTUM_SCALE, remaining[queue])
            deficits[queue] -= num_tokens * QUANTUM_SCALE
            remaining[queue] -= num_tokens
            stream += [queue] * num_tokens
    schedule = DeficitRoundRobin(totals, quanta, 16)
    for queue, total in enumerate(totals):
        starts = np.arange(0, total, 7)
        _, sizes, offsets = schedule.turns(queue, starts, (total - starts).clip(0, 7))
        assert concat_ranges(offsets, sizes).tolist() == [
            i for i, q in enumerate(stream) if q == queue
        ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = ["web"] * 6 + ["books"] * 3 + ["code", None]
    rows = [
        (n, random_text(rng, rng.randint(1, 150)), rng.choice(sources))
        for n in range(400)
    ]
    edge_cases = [
        (400, None, "web"),
        (401, "", "rare"),
        (402, random_text(rng, 40_000), "books"),
    ]
    return [*rows, *edge_cases, (None, "no id", "code"), rows[0]]


def test_packs_each_token_exactly_once_and_fills_sequences(spark, rows):
    path = tokenizer_file(BYTE_BPE)
    tokenizer = Tokenizer.from_file(path)
    packed_df = pack_mixture(
        make_docs_with_source(spark, rows), path, 0, 256, max_queues=3
    )
    segments = packed_df.orderBy("sequence_id", "offset").collect()
    sequences = defaultdict(list)
    actual, expected = Counter(), Counter()
    for segment in segments:
        ids = decode_token_ids(segment.token_ids)
        assert 0 < segment.length == len(ids) and segment.offset == len(
            sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id] += ids
        actual.update(
            (segment.doc_id, segment.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, segment.start)
        )
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(ids), *indexed_token) for indexed_token in enumerate(ids)
        )
    assert actual == expected
    assert list(sequences) == list(range(-(-expected.total() // 256)))
    assembled = assemble_sequences(
        packed_df, pad_id=50_256, window_tokens=256
    ).collect()
    padded = {
        sequence_id: ids + [50_256] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }
    assert {
        row.sequence_id: decode_token_ids(row.token_ids) for row in assembled
    } == padded


def test_each_window_matches_target_mixture_regardless_of_partitioning(spark, rows):
    shares = {"web": 0.5, "books": 0.3125, "code": 0.1, None: 0.0875}
    docs = make_docs_with_source(spark, rows)
    segments, repartitioned_segments = (
        pack_mixture(df, tokenizer_file(BYTE_BPE), 0, 100, shares).collect()
        for df in (docs, docs.repartition(5))
    )
    assert to_row_multiset(segments) == to_row_multiset(repartitioned_segments)
    first_exhausted_at = min(
        max(s.sequence_id for s in segments if s.source == source) for source in shares
    )
    for source, share in shares.items():
        source_segments = [segment for segment in segments if segment.source == source]
        token_counts = np.bincount(
            [s.sequence_id for s in source_segments],
            [s.length for s in source_segments],
        )[:first_exhausted_at]
        assert len(token_counts) > 500 and np.abs(
            np.cumsum(token_counts - 100 * share)
        ).max() <= len(shares)


@pytest.mark.parametrize("shares", [{"web": 0}, {"web": 0.7, "code": 0.4}])
def test_rejects_invalid_mixture_shares(spark, shares):
    with pytest.raises(ValueError):
        pack_mixture(
            make_docs_with_source(spark, []), tokenizer_file(BYTE_BPE), 0, shares=shares
        )
