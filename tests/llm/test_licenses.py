"""Tests for license detection by diagonal voting on verbatim, edited and reordered notices."""

from __future__ import annotations

import random

from coursehouse.llm.licenses import LICENSE_NAMES, Template, find_licenses
from tests.helpers import final_plan
from tests.llm.corpus import tokenize_alphanumeric, documents, to_row_multiset

# Synthetic 30-word license notice.
WORDS = [f"term{i}" for i in range(30)]
NOTICE = [Template("own", " ".join(WORDS))]


def find_license_spans(spark, texts, templates):
    rows = (
        find_licenses(documents(spark, enumerate(texts)), templates)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(s.start, s.end, round(s.coverage * 30)) for s in row.licenses] for row in rows
    ]


def test_license_name_spans_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["MIT License", "license|apache", "Apache-LICENSE", "general", "Public"]
    fragments += ["general public", "mıt", "lİcense"]
    rows = [
        (n % 50 or None, " ".join(rng.choices(fragments, k=n % 40))) for n in range(80)
    ]
    rows += [
        (90, None),
        (91, "mit license mit license"),
        (91, "mit license mit license"),
    ]

    def brute_force(text):
        words = tokenize_alphanumeric(text)
        return len(words), [
            (start, start + len(name_words), template_id, template.label, 1.0)
            for start in range(len(words))
            for template_id, template in enumerate(LICENSE_NAMES)
            if words[
                start : start + len(name_words := tokenize_alphanumeric(template.text))
            ]
            == name_words
        ]

    result = find_licenses(documents(spark, rows), LICENSE_NAMES)
    assert to_row_multiset(result) == to_row_multiset(
        (*row, *brute_force(row[1])) for row in rows
    )


def test_merges_only_neighbouring_diagonals(spark):
    texts = [
        ["before", *WORDS, "after"],
        [*WORDS[:10], "two", "more", *WORDS[10:20], *WORDS[21:]],
        [*WORDS, "and", *WORDS],
        [*WORDS[:15], *["gap"] * 6, *WORDS[15:]],
        WORDS[:23],
    ]
    spans = find_license_spans(spark, map(" ".join, texts), NOTICE)
    assert spans == [[(1, 31, 30)], [(0, 31, 29)], [(0, 30, 30), (31, 61, 30)], [], []]


def test_out_of_order_words_do_not_match(spark):
    swapped = [WORDS[i + 3 if i % 6 < 3 else i - 3] for i in range(30)]
    assert find_license_spans(spark, [" ".join(swapped)], NOTICE) == [[]]


def test_finds_edited_notice_at_end_of_long_text_without_python_udf(spark):
    notice = (
        "REDISTRIBUTION and use in source and binary forms, with or without any modification,\n"
        "are permitted provided that the following conditions are met: CC BY-NC"
    )
    result = find_licenses(
        documents(spark, [(1, "with or without " * 100_000 + notice)])
    )
    assert [span.label for span in result.first().licenses] == ["bsd", "cc-by-nc"]
    assert not any(
        node in final_plan(result) for node in ("Python", "Arrow", "Cartesian")
    )


def test_empty_templates_match_nothing(spark):
    assert (
        find_license_spans(spark, ["mit license"], [])
        == find_license_spans(spark, ["?"], [Template("none", "?")])
        == [[]]
    )
