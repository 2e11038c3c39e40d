"""License notice detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is joined by hash to its occurrences in the templates. Each match
votes for a diagonal: its document position minus its template position. A verbatim notice falls on
one diagonal, and an inserted or deleted word shifts the rest to an adjacent one, so nearby
diagonals are merged into a span. A span is accepted if its words, compared as strings, cover enough
of the template in order. Finding the spans shuffles only the matches.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.columns import WorkingTable
from coursehouse.llm.expressions import (
    ALPHANUMERIC_WORD,
    alphanumeric_words,
    count_alphanumeric_words,
)
from coursehouse.operators.frames import (
    with_columns_evaluated_once,
    create_inline_df,
    summarize,
)
from coursehouse.operators.joins import join_dimension

NGRAM_WORDS = 3
MAX_DRIFT = 5
MIN_COVERAGE = 0.8

_MAX_BROADCAST_CHARACTERS = 4 << 20
_ROW_KEY = ["doc_id", "text_hash"]
_TEMPLATE_COLUMNS = ["template", "label", "template_words"]


class Template(NamedTuple):
    label: str
    text: str


# Names commonly used for the three most popular software licenses.
LICENSE_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Standard notices and short names of public licenses.
LICENSE_NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
    ),
    Template(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under "
        "the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS "
        "OF ANY KIND",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
)
TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, a sorted array of the verified spans in the full text.

    Each span has ``start`` and ``end`` word offsets, its ``template`` index, ``label`` and
    ``coverage``. Matching ignores ASCII punctuation and the case of A-Z. Diagonals are merged if
    their gap is at most ``max_drift`` and at most a fifth of the template's length, so by default
    a template under five words matches only verbatim, with one span per occurrence.

    Every row is returned and matched on its own text, even if its id is null or duplicated.
    A null text has no words and no spans. Other columns pass through unless replaced.
    """
    if gram_words < 1:
        raise ValueError("gram_words must be at least 1.")
    table = WorkingTable(docs, doc_id="bigint", text="string")
    rows = table.rows.withColumn("text_hash", F.xxhash64("text"))
    lengths = {len(re.findall(ALPHANUMERIC_WORD, text)) for _, text in templates}
    sizes = sorted(
        {min(length, gram_words) for length in lengths if length} or {gram_words}
    )
    matches = _extract_ngrams(rows, _ROW_KEY, sizes).join(
        _build_template_index(rows, templates, gram_words, sizes), "hash"
    )
    spans = _verify_matches(
        _merged(_collect_diagonal_votes(matches), max_drift), gram_words, min_coverage
    )
    span_expr = "struct(start, end, template, label, coverage)"
    doc_licenses = summarize(
        spans, *_ROW_KEY, licenses=f"sort_array(collect_list({span_expr}))"
    )
    with_word_counts = rows.withColumn(
        "n_words", F.expr(count_alphanumeric_words("text"))
    )
    annotated = join_dimension(with_word_counts, doc_licenses, _ROW_KEY, "left")
    annotated = annotated.withColumn("licenses", F.expr("coalesce(licenses, array())"))
    return table.finish(annotated, ["n_words", "licenses"])


def _extract_ngrams(
    rows: DataFrame, keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return the n-gram text (``gram``) and ``hash`` for each ``size`` and position (``place``)."""
    tokenized = with_columns_evaluated_once(rows, words=alphanumeric_words("text"))
    offsets = range(max(sizes))
    shifted = ", ".join(
        f"slice(words, {offset + 1}, size(words))" for offset in offsets
    )
    windows = tokenized.selectExpr(
        *keys,
        "size(words) AS n_words",
        f"posexplode(arrays_zip({shifted})) AS (place, run)",
    ).selectExpr("*", f"explode(array({', '.join(map(str, sizes))})) AS size")

    def build_case_expr(call_prefix: str) -> str:
        words = [f"run.`{offset}`" for offset in offsets]
        cases = (
            f"WHEN {size} THEN {call_prefix}{', '.join(words[:size])})"
            for size in sizes
        )
        return f"CASE size {' '.join(cases)} END"

    hash_expr = build_case_expr("xxhash64(")
    ngram_expr = build_case_expr("concat_ws(' ', ")
    return windows.filter("place + size <= n_words").selectExpr(
        *keys,
        "n_words",
        "size",
        "place",
        f"{hash_expr} AS hash",
        f"{ngram_expr} AS gram",
    )


def _build_template_index(
    rows: DataFrame,
    templates: Sequence[Template],
    gram_words: int,
    sizes: Sequence[int],
) -> DataFrame:
    """Index template n-gram positions. A template shorter than ``gram_words`` is a single n-gram."""
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_inline_df(
        rows.sparkSession, template_rows, "template int, label string, text string"
    )
    index = (
        _extract_ngrams(templates_df, ["template", "label"], sizes)
        .filter(f"size = least(n_words, {gram_words})")
        .selectExpr(
            *("hash", "template", "label", "n_words AS template_words"),
            *("place AS template_place", "gram AS template_gram"),
        )
    )
    can_broadcast = sum(len(text) for _, text in templates) <= _MAX_BROADCAST_CHARACTERS
    return F.broadcast(index) if can_broadcast else index


def _collect_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal: at most one per template word, even with duplicate rows."""
    vote_expr = "struct(place, template_place, gram = template_gram AS is_equal)"
    with_diagonal = matches.withColumn("diagonal", F.expr("place - template_place"))
    return summarize(
        with_diagonal,
        *_ROW_KEY,
        *_TEMPLATE_COLUMNS,
        "diagonal",
        votes=f"collect_set({vote_expr})",
    )


def _merged(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into bands, with their votes sorted by document position."""
    keys = [*_ROW_KEY, *_TEMPLATE_COLUMNS]
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY diagonal)"
    starts_band = (
        f"diagonal - lag(diagonal) {window} > least({max_drift}, template_words DIV 5)"
    )
    bands = diagonals.withColumn("is_apart", F.expr(starts_band)).selectExpr(
        "*", f"count_if(is_apart) {window} AS band"
    )
    return summarize(
        bands, *keys, "band", votes="sort_array(flatten(collect_list(votes)))"
    )


def _verify_matches(
    bands: DataFrame, gram_words: int, min_coverage: float
) -> DataFrame:
    """Build spans from exact matches in template order and keep those that meet ``min_coverage``."""
    size = f"least(template_words, {gram_words})"
    template_end = f"vote.template_place + {size}"
    format_state = (
        "named_struct('start', {}, 'end', {}, 'reached', {}, 'covered', {})".format
    )
    next_state = format_state(
        "coalesce(span.start, bigint(vote.place))",
        f"bigint(vote.place + {size})",
        template_end,
        f"span.covered + least({size}, {template_end} - span.reached, vote.place + {size} - span.end)",
    )
    merge_expr = f"(span, vote) -> IF(vote.is_equal AND {template_end} > span.reached, {next_state}, span)"
    span_expr = (
        f"aggregate(votes, {format_state('bigint(NULL)', '0L', 0, '0L')}, {merge_expr})"
    )
    return (
        with_columns_evaluated_once(bands, span=span_expr)
        .selectExpr(
            "*", "span.start", "span.end", "span.covered / template_words AS coverage"
        )
        .filter(f"start IS NOT NULL AND coverage >= {min_coverage}D")
    )
