"""Near-duplicate grouping with an exact Jaccard join, computed as a blocked sparse matrix product.

The incidence matrix has one column per shingle that occurs in multiple documents. Documents with
the same shared shingles and set size map to one row, so any number of duplicates or filled-in
templates costs a single row. Multiplying the matrix by its transpose gives all intersection sizes.

Rows are grouped into blocks of bounded size. Each task computes a tile: the product of one block
and one bounded slice of other rows. Three filters based on the set size ``n`` and the threshold
``t`` prune nearly all tiles without losing a link:

* Length filter: a match has between ``t * n`` and ``n / t`` shingles.
* Prefix filter: a match shares at least ``t * n`` shingles, so the prefixes of both sets (their
  rarest ``n - ceil(t * n) + 1`` shingles) overlap. A row is compared only with blocks whose
  prefixes overlap its own.
* A row whose prefix shingles occur in no other row is excluded from the matrix.

These filters cannot prune pairs within a large family of near duplicates, so its core is linked
without tiles (see ``cores``). A tile returns link counts and a spanning forest, never its pairs.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.arrays import run_start_mask, sizes_to_offsets, sizes_to_run_ids
from coursehouse.llm.columns import WorkingTable, arrow_schema, append_columns
from coursehouse.llm.cores import build_core_links, find_cores
from coursehouse.llm.incidence import iter_overlap_counts
from coursehouse.llm.shards import (
    DEFAULT_SHARDING,
    ShardingConfig,
    Shards,
    shuffles_freed,
)
from coursehouse.llm.sieve import CountLookup, ApproximateHashCounter
from coursehouse.llm.texts import NON_WHITESPACE, RollingHash, Texts
from coursehouse.operators.components import find_connected_components
from coursehouse.operators.frames import union_by_name, summarize
from coursehouse.operators.joins import semi_join, join_dimension
from coursehouse.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ENTRIES = 1 << 18

# Fixed overhead added to each row's entry count, so the number of rows per block is bounded too.
_ENTRIES_PER_ROW = 128
_PROFILE_COLUMNS = (
    "n_shingles bigint, digest binary, family bigint, prefix_count bigint, "
    "prefix array<bigint>, rest array<bigint>"
)
_ROW_ORDER_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sharding: ShardingConfig = DEFAULT_SHARDING,
    block_entries: int = BLOCK_ENTRIES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Each output row has ``doc_id``, ``text_hash`` (``xxhash64``),
    ``n_shingles``, ``component_id`` (the smallest id in its connected component), ``n_links``
    (the number of other rows linked to it) and ``is_first`` (whether it represents its component).
    Disabling ``count_links`` omits ``n_links`` and finds the same groups with fewer comparisons.

    Texts that are null or have no words are never linked, and texts are never truncated. Each row
    is compared by its own text, so repeated rows are linked like any other duplicates. Ties on id
    go to the lower ``text_hash``. Null ids sort last, so ``component_id`` is null only if every id
    in the component is null. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1."
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    rows = WorkingTable(docs, doc_id="bigint", text="string").rows
    shards = Shards(
        rows.selectExpr("doc_id", "text", "xxhash64(text) AS text_hash"), sharding
    )
    with shuffles_freed(docs.sparkSession):
        profiles = materialize(
            _build_profiles(shards, shingle_words, ratio), "shingles"
        )
        sets, metrics = materialize_with_metrics(
            _group_by_digest(profiles, ratio), "sets", entries="sum(entries)"
        )
        matrix = sets.filter("entries IS NOT NULL")
        cores = find_cores(matrix, ratio, block_entries, all_linked=count_links)
        num_blocks = (metrics["entries"] or 0) // block_entries + 1
        tiles = _build_tiles(
            _blocks(matrix, cores, num_blocks, block_entries), ratio, block_entries
        )
        linked = _multiply(matrix, tiles, ratio).unionByName(build_core_links(cores))
        components = _find_components(sets, materialize(linked, "forest"))
    candidates = join_dimension(
        profiles.filter("digest IS NOT NULL"), components, "digest", "left"
    )
    groups = union_by_name(
        [candidates, profiles.filter("digest IS NULL")], fill_gaps=True
    ).selectExpr(
        *("doc_id", "text_hash", "n_shingles"),
        "IF(head IS NULL, doc_id, head.doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
        f"head IS NULL OR head <=> {_ROW_ORDER_KEY} AS is_first",
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all columns.

    Rows with the same id and text are deduplicated even if the text has no words.
    """
    table = WorkingTable(docs, doc_id="bigint", text="string")
    join_keys = ["doc_id", "text_hash"]
    first_docs = find_near_duplicate_groups(
        docs, shingle_words, threshold, count_links=False
    ).filter("is_first")
    tiebreaker = F.struct(*(name for name in table.rows.columns if name != "text"))
    keyed = table.rows.withColumns(
        {"text_hash": F.xxhash64("text"), "tie": tiebreaker.cast("string")}
    )
    row_number = F.expr(
        "row_number() OVER (PARTITION BY doc_id, text_hash ORDER BY tie)"
    )
    deduplicated = keyed.withColumn("copy", row_number).filter("copy = 1")
    return table.finish(
        semi_join(deduplicated, first_docs, join_keys, nulls_match=True), []
    )


def _build_shingle_sets(
    rows: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = Texts.of(rows["text"]).lowered().words(NON_WHITESPACE)
    shingles = words.shingles(shingle_words)
    hashes = RollingHash(words).of(shingles.starts, shingles.ends)
    for start, end in zip(shingles.offsets[:-1], shingles.offsets[1:], strict=True):
        hashes[start:end].sort()
    distinct = run_start_mask(hashes) | run_start_mask(
        sizes_to_run_ids(np.diff(shingles.offsets))
    )
    return hashes[distinct], sizes_to_offsets(distinct)[shingles.offsets]


def _build_profiles(shards: Shards, shingle_words: int, ratio: Fraction) -> DataFrame:
    """Build one profile per document. Only match candidates get the ``digest`` of a matrix row."""
    # A unique shingle miscounted as shared would give its document a separate matrix row.
    counter = ApproximateHashCounter(shards, spare_bits=10)
    profile_schema = arrow_schema(_PROFILE_COLUMNS)

    def profile_shard(_: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        values = _compute_profile_columns(
            *_build_shingle_sets(rows, shingle_words), counter.read(counts), ratio
        )
        return append_columns(
            rows.select(["doc_id", "text_hash"]), profile_schema, values
        )

    counts = counter.count(
        shards, lambda rows: [_build_shingle_sets(rows, shingle_words)[0]]
    )
    return shards.apply_with(
        counts, profile_shard, f"doc_id bigint, text_hash bigint, {_PROFILE_COLUMNS}"
    )


def _compute_profile_columns(
    hashes: np.ndarray, offsets: np.ndarray, counts: CountLookup, ratio: Fraction
) -> dict:
    """Compute ``_PROFILE_COLUMNS``. Only each digest's first document stores the shared shingles."""
    doc_freqs = counts(hashes)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    num_shared = np.diff(sizes_to_offsets(doc_freqs > 1)[offsets])
    names = ("digest", "family", "prefix_count", "prefix", "rest")
    values = {name: [None] * len(sizes) for name in names}
    seen = set()
    for row in np.flatnonzero((num_shared >= min_overlap) & (sizes > 0)):
        shared_indices = offsets[row] + np.flatnonzero(
            doc_freqs[offsets[row] : offsets[row + 1]] > 1
        )
        digest_input = sizes[row].tobytes() + hashes[shared_indices].tobytes()
        digest = values["digest"][row] = hashlib.blake2b(
            digest_input, digest_size=16
        ).digest()
        if digest not in seen:
            seen.add(digest)
            rarest_first = shared_indices[
                np.argsort(doc_freqs[shared_indices], kind="stable")
            ]
            shingles = hashes[rarest_first].view(np.int64)
            frequencies = doc_freqs[rarest_first]
            prefix_len = num_shared[row] - min_overlap[row] + 1
            values["prefix"][row], values["rest"][row] = (
                shingles[:prefix_len],
                shingles[prefix_len:],
            )
            values["prefix_count"][row] = int(frequencies[prefix_len - 1])
            # Near duplicates usually have the same minimum hash among their frequent shingles.
            is_frequent = frequencies > frequencies[len(frequencies) // 2] // 2
            values["family"][row] = int(shingles[is_frequent].min())
    return {"n_shingles": sizes, **values}


def _group_by_digest(profiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return one row per digest, with ``entries`` set if ``prefix_count`` exceeds ``copies``.

    Documents with the same digest differ only in unique shingles, so they have the same matches.
    ``is_close`` is true if those shingles are few enough that the documents also match each other.
    """
    set_columns = ("n_shingles", "family", "prefix_count", "prefix", "rest")
    sets = summarize(
        profiles.filter("digest IS NOT NULL"),
        "digest",
        copies="count(*)",
        head=f"min({_ROW_ORDER_KEY})",
        **{name: f"any_value({name}, true)" for name in set_columns},
    )
    num_shared = "bigint(size(prefix) + size(rest))"
    union_size = f"(2 * n_shingles - {num_shared})"
    matrix_exprs = {
        "prefix": "prefix",
        "rest": "rest",
        "entries": f"{num_shared} + {_ENTRIES_PER_ROW}",
    }
    return sets.selectExpr(
        "monotonically_increasing_id() AS set_id",
        *("digest", "copies", "head", "n_shingles", "family"),
        f"{num_shared} * {ratio.denominator} >= {union_size} * {ratio.numerator} AS is_close",
        *(
            f"IF(prefix_count > copies, {sql}, NULL) AS {name}"
            for name, sql in matrix_exprs.items()
        ),
    )


def _count_parts(rows: DataFrame, key: str, block_entries: int) -> DataFrame:
    return summarize(rows, key, parts=f"ceil(sum(entries) / {block_entries})")


def _blocks(
    matrix: DataFrame, cores: DataFrame, count: int, block_entries: int
) -> DataFrame:
    """Assign each row to a block, keeping a family together unless it exceeds the block size.

    Each core gets dedicated blocks with negative ids.
    """
    rows = matrix.join(cores.drop("copies"), "set_id", "left").selectExpr(
        *("set_id", "core", "n_shingles", "entries", "prefix"),
        "IF(core IS NULL, family, xxhash64(core)) AS family",
    )
    salted_hash = "xxhash64(family, pmod(xxhash64(set_id), parts))"
    block_expr = f"IF(core IS NULL, pmod({salted_hash}, {count}), ~shiftrightunsigned({salted_hash}, 1))"
    with_part_counts = join_dimension(
        rows, _count_parts(rows, "family", block_entries), "family"
    )
    return materialize(
        with_part_counts.withColumn("block", F.expr(block_expr)), "blocks"
    )


def _assign_candidate_blocks(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each row with every candidate ``host`` block that has a higher block or core id."""
    prefixes = blocks.withColumn("shingle", F.explode("prefix")).drop("prefix", "parts")
    block_index = summarize(
        prefixes.withColumnsRenamed({"block": "host", "core": "host_core"}),
        *("shingle", "host_core", "host"),
        smallest="min(n_shingles)",
        largest="max(n_shingles)",
    )
    non_core_candidates = join_dimension(
        prefixes, block_index.filter("host >= 0"), "shingle"
    ).filter("host > block")
    # Select the other cores first to avoid joining a row to the many blocks of its own core.
    core_prefixes = prefixes.filter("block < 0")
    core_index = core_prefixes.selectExpr("shingle", "core AS host_core").distinct()
    cross_core = join_dimension(core_prefixes, core_index, "shingle").filter(
        "host_core > core"
    )
    core_candidates = join_dimension(
        cross_core, block_index.filter("host < 0"), ["shingle", "host_core"]
    )
    return (
        non_core_candidates.unionByName(core_candidates)
        .filter(f"n_shingles * {ratio.denominator} >= smallest * {ratio.numerator}")
        .filter(f"largest * {ratio.denominator} >= n_shingles * {ratio.numerator}")
        .select("set_id", "entries", "host")
        .distinct()
    )


def _build_tiles(blocks: DataFrame, ratio: Fraction, block_entries: int) -> DataFrame:
    """Assign rows to tiles keyed by ``(host, part)``. Part -1 is the host block's self-join."""
    candidates = materialize(_assign_candidate_blocks(blocks, ratio), "visits")
    part_counts = _count_parts(candidates, "host", block_entries)
    probe_rows = join_dimension(candidates, part_counts, "host").selectExpr(
        "set_id",
        "host",
        "pmod(xxhash64(set_id, host), parts) AS part",
        "false AS at_home",
    )
    host_rows = join_dimension(
        blocks.selectExpr("set_id", "block AS host"), part_counts, "host", "left"
    )
    explode_parts = "explode(sequence(-1L, coalesce(parts, 0) - 1)) AS part"
    replicated_rows = host_rows.selectExpr(
        "set_id", "host", explode_parts, "true AS at_home"
    )
    return probe_rows.unionByName(replicated_rows.filter("host >= 0 OR part >= 0"))


def _multiply(matrix: DataFrame, tiles: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the linked document count and lowest connected set id per tile and linked set."""
    rows = matrix.selectExpr(
        "set_id", "copies", "n_shingles", "concat(prefix, rest) AS shingles"
    )
    return (
        tiles.join(rows, "set_id")
        .groupBy("host", "part")
        .applyInArrow(
            lambda tile: _link_similar_sets(tile, ratio),
            "set_id bigint, root bigint, links bigint",
        )
    )


def _link_similar_sets(tile: pa.Table, ratio: Fraction) -> pa.Table:
    tile = tile.sort_by("set_id")
    ids, copies, sizes, is_host = (
        tile[name].to_numpy() for name in ("set_id", "copies", "n_shingles", "at_home")
    )
    shingles = tile["shingles"].combine_chunks()
    offsets = sizes_to_offsets(shingles.value_lengths().to_numpy())
    keys = shingles.flatten().to_numpy()
    host_rows = np.flatnonzero(is_host)
    on_diagonal = tile["part"][0].as_py() < 0
    probe_rows = host_rows if on_diagonal else np.flatnonzero(~is_host)
    roots = np.arange(len(tile))
    links = np.zeros(len(tile), np.int64)
    for probe_batch, overlaps in iter_overlap_counts(
        offsets, keys, probe_rows, host_rows
    ):
        union_sizes = sizes[probe_batch, None] + sizes[host_rows] - overlaps
        linked = overlaps * ratio.denominator >= union_sizes * ratio.numerator
        if on_diagonal:
            linked &= probe_batch[:, None] > host_rows
        links[probe_batch] += linked @ copies[host_rows]
        links[host_rows] += copies[probe_batch] @ linked
        left, right = np.nonzero(linked)
        roots = _union_components(roots, probe_batch[left], host_rows[right])
    return pa.table({"set_id": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges and return each node's lowest connected node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _find_components(sets: DataFrame, linked: DataFrame) -> DataFrame:
    """Return ``n_links`` and the component's first row (``head``) for each linked ``digest``."""
    forest = (
        linked.filter("root < set_id")
        .selectExpr("root AS low", "set_id AS high")
        .distinct()
    )
    roots = find_connected_components(forest).withColumnRenamed("node", "set_id")
    members = (
        sets.join(summarize(linked, "set_id", links="sum(links)"), "set_id", "left")
        .join(roots, "set_id", "left")
        .selectExpr(
            *("digest", "head", "coalesce(root, set_id) AS root"),
            "IF(is_close, copies - 1, 0) + coalesce(links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    representatives = summarize(members, "root", head="min(head)")
    return join_dimension(members.drop("head"), representatives, "root").drop("root")
