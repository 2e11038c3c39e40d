"""Encode documents as token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from coursehouse.llm.arrays import sizes_to_offsets, concat_ranges
from coursehouse.llm.columns import (
    WorkingTable,
    arrow_schema,
    append_columns,
    map_batches,
)
from coursehouse.llm.texts import Texts, byte_class

OUTPUT_COLUMNS = "token_ids binary, n_tokens bigint"

_REMEMBERED_PIECES = 600_000
_PIECES_PER_CALL = 1_000
_VISIBLE = byte_class(rb"[\x21-\x7E]")
_ACCENT_LEAD = byte_class(rb"[\xC3-\xDF]")
_SPACE_OR_NEWLINE = byte_class(rb"[ \n]")
_LETTER = byte_class(rb"[A-Za-z]")
_PERIOD_OR_COMMA = byte_class(rb"[.,]")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def tokenize(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Add ``token_ids`` (each text's token ids followed by ``eos_id``) and their count, ``n_tokens``.

    Ids are packed as little-endian uint16 if the vocabulary fits, and as uint32 otherwise.
    A null or empty text encodes to just ``eos_id``. Only the driver needs the tokenizer file.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    working = WorkingTable(docs, text="string")
    added_schema = arrow_schema(OUTPUT_COLUMNS)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        ids, offsets = encoder.encode(batch["text"])
        dtype = "<u2" if max(encoder.highest_id, eos_id) < 1 << 16 else "<u4"
        ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(dtype)
        counts = np.diff(offsets) + 1
        packed = Texts(
            ids_with_eos.view(np.uint8),
            sizes_to_offsets(counts) * ids_with_eos.itemsize,
        ).to_arrow()
        return [
            append_columns(
                batch, added_schema, {"token_ids": packed, "n_tokens": counts}
            )
        ]

    encoded_df = map_batches(
        working.rows, encode_batch, working.schema_with(OUTPUT_COLUMNS)
    )
    return working.finish(encoded_df, added_schema.names)


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of each distinct word.

    A plain byte-level BPE never merges a visible character with a following space or newline,
    or a letter with a following period or comma. Texts can therefore be split into pieces at these
    boundaries and encoded piece by piece. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._pieces = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be cached early."""
        num_retained = len(self._pieces) // 2
        self._pieces, self._offsets = (
            self._pieces[:num_retained],
            self._offsets[: num_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]

    def _can_cut(self) -> bool:
        model = self._tokenizer.model
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_texts = Texts.of(
            pa.array([token.content for token in added_tokens], pa.string())
        )
        return (
            isinstance(model, models.BPE)
            and not (model.end_of_word_suffix or model.continuing_subword_prefix)
            and self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(token.content.isascii() for token in added_tokens)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and len(_pre_tokenize(added_texts)) == len(added_texts)
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._can_cut():
            return self._run(column.fill_null("").to_pylist(), is_pretokenized=False)
        texts = Texts.of(column)
        pieces = _pre_tokenize(texts)
        dict_array = pc.dictionary_encode(pieces.to_arrow())
        cache_indices = self._remember(dict_array.dictionary)
        starts = self._offsets[cache_indices]
        counts = self._offsets[cache_indices + 1] - self._offsets[cache_indices]
        codes = dict_array.indices.to_numpy()
        offsets = sizes_to_offsets(counts[codes])[
            np.searchsorted(pieces.offsets, texts.offsets)
        ]
        return self._ids[concat_ranges(starts[codes], counts[codes])], offsets

    def _run(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([sequence], is_pretokenized, add_special_tokens=False)[0].ids
            for sequence in inputs
        ]
        return np.fromiter(chain(*ids), np.uint32), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _remember(self, unique_pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, then return the cache index of every piece."""
        if len(self._pieces) > _REMEMBERED_PIECES:
            self._forget_later_half()
        matches = pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_pieces = unique_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )
        words = new_pieces.cast(pa.large_string()).to_pylist()
        batches = [
            words[i : i + _PIECES_PER_CALL]
            for i in range(0, len(words), _PIECES_PER_CALL)
        ]
        ids, _ = self._run(batches, is_pretokenized=True)
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), Texts.of(new_pieces).offsets[1:]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def _pre_tokenize(texts: Texts) -> Texts:
    """Split texts into pieces at boundaries that no token can cross."""
    is_visible = texts.matching(_VISIBLE).copy()
    is_visible[1:] |= texts.matching(_ACCENT_LEAD)[:-1]
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & texts.matching(_SPACE_OR_NEWLINE)[1:]
    is_boundary[1:-1] |= (
        texts.matching(_LETTER)[:-1] & texts.matching(_PERIOD_OR_COMMA)[1:]
    )
    is_boundary[texts.offsets] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's encoder, single-threaded as Spark already runs a worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)
