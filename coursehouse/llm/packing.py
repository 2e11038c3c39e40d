"""Pack documents into training sequences with a configurable mixture of sources.

Each source is a queue of tokens. Deficit round-robin (Shreedhar and Varghese, 1996) visits the
queues in turn: it adds a queue's quantum (its share of one window) to that queue's deficit,
consumes as many whole tokens as the deficit allows, and carries the remainder to the next round.
The resulting stream is split into windows.

Because documents can be split at any token, a queue has emitted ``floor(r * quantum)`` tokens
after ``r`` rounds, and its deficit is the fractional remainder. Each task can therefore compute
the deficits for its own documents independently and still match a sequential run exactly.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    find_runs,
)
from coursehouse.llm.columns import WorkingTable, arrow_schema, map_batches
from coursehouse.llm.texts import Texts
from coursehouse.llm.tokens import tokenize
from coursehouse.operators.frames import summarize
from coursehouse.workspace import materialize_with_metrics

WINDOW_TOKENS = 1024
MAX_QUEUES = 64
ID_BYTES = 4
PIECES_SCHEMA = (
    "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)
# Fixed-point scale for quanta and deficits, in units per token.
QUANTUM_SCALE = 1 << 16

_TOKENS_PER_CHUNK = 1 << 16


def pack_mixture(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window_tokens: int = WINDOW_TOKENS,
    shares: Mapping[str | None, float] | None = None,
    max_queues: int = MAX_QUEUES,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, assign each token to one sequence and return ``PIECES_SCHEMA`` rows.

    A piece is ``length`` tokens from ``start`` in its document, at ``offset`` in its sequence.
    Its ``token_ids`` are little-endian 32-bit integers. All sequences but the last are full.

    ``shares`` maps sources to their fraction of each window; unlisted sources split the remainder
    in proportion to their token counts. When a source is exhausted, the others keep their ratios.
    The listed sources and the ``max_queues`` largest others each get a queue; the rest share one.

    Within a queue, documents are ordered using a hash of ``seed``, id and text, so the result is
    independent of partitioning. A null or empty text produces only ``eos_id``, and a long text
    spans multiple sequences. Null is a valid source. Rows with null, tied or duplicate ids are
    all packed. Other columns are ignored, and empty input produces no pieces.
    """
    shares = dict(shares or {})
    if (
        window_tokens < 1
        or min(shares.values(), default=1) <= 0
        or sum(shares.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "window_tokens and shares must be positive, and shares sum to at most 1."
        )
    input_df = WorkingTable(docs, doc_id="bigint", text="string", source="string").rows
    ranked = input_df.selectExpr(
        "doc_id", "source", "text", f"xxhash64({seed}, doc_id, text) AS rank"
    )
    tokens, metrics = materialize_with_metrics(
        tokenize(ranked, tokenizer_path, eos_id).drop("text"),
        "tokens",
        total="sum(n_tokens)",
    )
    source_totals = _count_tokens_by_source(tokens, list(shares), max_queues)
    queue_totals = [
        (metrics["total"] or 0) - sum(source_totals.values()),
        *source_totals.values(),
    ]
    schedule = DeficitRoundRobin.of(
        queue_totals, [None, *map(shares.get, source_totals)], window_tokens
    )
    queued = _with_queue_offsets(
        tokens.withColumn("queue", _source_index(list(source_totals))), queue_totals
    )
    output_schema = arrow_schema(PIECES_SCHEMA)
    return map_batches(
        queued,
        lambda batch: [_pieces(batch, schedule).cast(output_schema)],
        PIECES_SCHEMA,
        "token_ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window_tokens: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens`` and padded ``token_ids``."""
    sorted_parts_sql = "sort_array(collect_list(struct(offset, token_ids))).token_ids"
    concat_sql = "aggregate(parts, X'', (ids, part) -> concat(ids, part))"
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    padding_sql = f"unhex(repeat('{pad_hex}', int({window_tokens} - n_tokens)))"
    return summarize(
        pieces, "sequence_id", n_tokens="sum(length)", parts=sorted_parts_sql
    ).selectExpr(
        "sequence_id", "n_tokens", f"concat({concat_sql}, {padding_sql}) AS token_ids"
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Schedule for queues of ``totals`` tokens, with ``quanta`` scaled by ``QUANTUM_SCALE``."""

    totals: np.ndarray
    quanta: np.ndarray
    window_tokens: int

    @classmethod
    def of(
        cls, totals: Sequence[int], shares: Sequence[float | None], window_tokens: int
    ) -> DeficitRoundRobin:
        """Build a schedule. Queues without a share split the remainder by token count."""
        queues = list(zip(totals, shares, strict=True))
        unassigned_tokens = max(
            1, sum(total for total, share in queues if share is None)
        )
        remaining_share = 1 - sum(filter(None, shares))
        fractions = np.array(
            [
                share or remaining_share * total / unassigned_tokens
                for total, share in queues
            ]
        )
        quanta = (
            np.rint(fractions * window_tokens * QUANTUM_SCALE)
            .astype(np.int64)
            .clip(min=1)
        )
        return cls(np.array(totals, np.int64), quanta, window_tokens)

    def _round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the zero-based round that consumes the token at each queue offset."""
        return ((token_offsets + 1) * QUANTUM_SCALE - 1) // self.quanta[queue]

    def _taken(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens consumed from a queue after ``rounds`` rounds."""
        rounds_to_drain = self._round_of(queue, self.totals[queue] - 1) + 1
        credit = np.minimum(rounds, rounds_to_drain) * self.quanta[queue]
        return np.minimum(credit // QUANTUM_SCALE, self.totals[queue])

    def turns(
        self, queue: int, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split documents by round; return each segment's doc index, length and stream offset."""
        if self.quanta[queue] >= QUANTUM_SCALE:
            first = self._round_of(queue, starts)
            last = self._round_of(queue, starts + sizes - 1)
            doc_idx = sizes_to_run_ids(last - first + 1)
            rounds = concat_ranges(first, last - first + 1)
        else:
            # With a quantum below one token, the queue skips rounds and emits one token at a time.
            doc_idx = sizes_to_run_ids(sizes)
            rounds = self._round_of(queue, concat_ranges(starts, sizes))
        offsets = np.maximum(self._taken(queue, rounds), starts[doc_idx])
        lengths = (
            np.minimum(self._taken(queue, rounds + 1), (starts + sizes)[doc_idx])
            - offsets
        )
        for other_queue in range(len(self.totals)):
            if other_queue != queue:
                offsets += self._taken(other_queue, rounds + (other_queue < queue))
        return doc_idx, lengths, offsets


def _source_index(sources: Sequence[str | None]) -> Column:
    """Return the one-based index of a row's source in ``sources``, or 0 if it is not listed."""
    index_col = F.when(F.lit(False), 0)
    for index, source in enumerate(sources, 1):
        index_col = index_col.when(F.col("source").eqNullSafe(source), index)
    return index_col.otherwise(0)


def _count_tokens_by_source(
    tokens: DataFrame, named_sources: list, max_queues: int
) -> dict[str | None, int]:
    """Return the token count of each source that gets a dedicated queue."""
    source_totals = summarize(tokens, "source", total="sum(n_tokens)")
    sort_keys = [(_source_index(named_sources) == 0), F.desc("total"), "source"]
    return dict(
        source_totals.orderBy(*sort_keys)
        .limit(len(named_sources) + max_queues)
        .collect()
    )


def _with_queue_offsets(tokens: DataFrame, queue_totals: Sequence[int]) -> DataFrame:
    """Add ``place``, each document's token offset within its queue.

    The prefix sum is computed by chunk and then by section to spread large queues across tasks.
    """
    chunk_counts = ", ".join(
        f"{total // _TOKENS_PER_CHUNK + 1}L" for total in queue_totals
    )
    chunked = tokens.withColumn(
        "stretch", F.expr(f"pmod(rank, array({chunk_counts})[queue])")
    )

    def build_offset_sql(size_col: str, partition_by: str, order_by: str) -> str:
        window_spec = (
            f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        )
        return f"sum({size_col}) OVER ({window_spec}) - {size_col}"

    chunk_sizes = summarize(
        chunked, "queue", "stretch", size="sum(n_tokens)"
    ).selectExpr("*", "stretch DIV 1024 AS section")
    section_offsets = summarize(
        chunk_sizes, "queue", "section", size="sum(size)"
    ).selectExpr(
        "queue", "section", f"{build_offset_sql('size', 'queue', 'section')} AS origin"
    )
    chunk_offsets = chunk_sizes.join(section_offsets, ["queue", "section"]).selectExpr(
        "queue",
        "stretch",
        f"origin + {build_offset_sql('size', 'queue, section', 'stretch')} AS origin",
    )
    doc_offset_sql = f"origin + {build_offset_sql('n_tokens', 'queue, stretch', 'rank, doc_id, source')}"
    return chunked.join(chunk_offsets, ["queue", "stretch"]).selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "n_tokens",
        "queue",
        f"{doc_offset_sql} AS place",
    )


def _pieces(batch: pa.RecordBatch, schedule: DeficitRoundRobin) -> pa.RecordBatch:
    """Split documents into pieces at round and window boundaries."""
    token_bytes = Texts.of(batch["token_ids"]).data
    window = schedule.window_tokens
    queues, starts, sizes = (
        batch[name].to_numpy() for name in ("queue", "place", "n_tokens")
    )
    token_ids = token_bytes.view(f"<u{len(token_bytes) // sizes.sum()}").astype(
        f"<u{ID_BYTES}"
    )
    segments = []
    for run_start, run_length in zip(*find_runs(run_start_mask(queues)), strict=True):
        run = slice(run_start, run_start + run_length)
        doc_idx, lengths, stream_offsets = schedule.turns(
            queues[run_start], starts[run], sizes[run]
        )
        segments.append((doc_idx + run_start, stream_offsets, stream_offsets + lengths))
    doc_idx, stream_starts, stream_ends = map(
        np.concatenate, zip(*segments, strict=True)
    )
    n_windows = (stream_ends - 1) // window - stream_starts // window + 1
    segment_idx = sizes_to_run_ids(n_windows)
    sequence_ids = concat_ranges(stream_starts // window, n_windows)
    doc_idx = doc_idx[segment_idx]
    stream_starts = np.maximum(stream_starts[segment_idx], sequence_ids * window)
    lengths = (
        np.minimum(stream_ends[segment_idx], (sequence_ids + 1) * window)
        - stream_starts
    )
    piece_offsets = sizes_to_offsets(lengths)
    columns = {
        "doc_id": batch["doc_id"].take(doc_idx),
        "source": batch["source"].take(doc_idx),
        "start": piece_offsets[:-1] - sizes_to_offsets(sizes)[doc_idx],
        "length": lengths,
        "doc_tokens": sizes[doc_idx],
        "sequence_id": sequence_ids,
        "offset": stream_starts - sequence_ids * window,
        "token_ids": Texts(
            token_ids.view(np.uint8), piece_offsets * ID_BYTES
        ).to_arrow(),
    }
    return pa.record_batch(columns)
