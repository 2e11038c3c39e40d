"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursehouse.llm.shards import ShardingConfig
from tests.helpers import make_df

# Produces dozens of shards and several relay hops from only a few kilobytes of input.
TINY_SHARDS = ShardingConfig(shard_bytes=1_500, fan_out=4)

_SYLLABLES = "ka lo mi nu pe ra si to vé zü Ba De 語 🙂".split()


def random_text(
    rng: random.Random, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def generate_rows_with_duplicates(
    seed: int, num_docs: int = 90
) -> list[tuple[int | None, str | None]]:
    """Generate exact duplicates, near-duplicates and shared passages, plus edge-case rows."""
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(3, 70)) for _ in range(6)]
    texts = [random_text(rng, 60)]
    while len(texts) < num_docs:
        new_text = random_text(rng, rng.randint(1, 80))
        existing_text = rng.choice(texts)
        spliced = f"{new_text}\n{rng.choice(passages)}\t {random_text(rng, rng.randint(0, 9))}"
        near_duplicate = (
            apply_random_edits(rng, existing_text, rng.randint(1, 3))
            if " " in existing_text[9:]
            else existing_text
        )
        texts.append(
            rng.choice(
                [
                    new_text,
                    spliced,
                    spliced,
                    existing_text,
                    near_duplicate,
                    near_duplicate,
                    existing_text.upper(),
                ]
            )
        )
    doc_ids = rng.sample(range(-50, 1_000), num_docs)
    edge_cases = [
        None,
        "",
        " \n\t",
        "one",
        "one",
        "ONE  two",
        "one two",
        "a\0b \u00a0 c",
        "ab" * 300,
    ]
    edge_cases += [
        "ab" * 40,
        "so " * 120,
        "\0" * 70,
        "\0" * 55,
        f"{passages[0]} x {passages[0]}",
    ]
    duplicate_text = random_text(rng, 50)
    conflicting_text = random_text(rng, 50)
    return [
        *zip(doc_ids, texts, strict=True),
        *enumerate(edge_cases, 1_000),
        *[
            (2_000, duplicate_text),
            (2_000, duplicate_text),
            (2_001, conflicting_text),
            (2_001, f"{conflicting_text} more"),
            (2_001, duplicate_text),
        ],
        *[
            (None, texts[0]),
            (None, random_text(rng, 40)),
            (None, None),
            (2**63 - 2, texts[1]),
        ],
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, rows, doc_id="bigint", text="string")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def flags_to_spans(flags: Sequence[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open ``(start, end)`` span of each maximal run of true flags."""
    return tuple(run.span() for run in re.finditer(b"\1+", bytes(flags)))


def to_row_multiset(result: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, result.collect() if isinstance(result, DataFrame) else result)
    )
