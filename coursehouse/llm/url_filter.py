"""URL filtering with association rules mined from labelled URLs by FP-growth.

A rule is a set of URL tokens that implies "block" (Liu, Hsu and Ma, 1998). FP-growth generates
candidate itemsets that are frequent among blocked URLs. An inverted index matches them against all
labelled URLs to compute exact support and confidence, and later against the URLs to classify.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursehouse.llm.columns import WorkingTable
from coursehouse.llm.urls import (
    ALLOW,
    BLOCK,
    HOST,
    PATH,
    ListEntry,
    match_list_entry,
    url_tokens,
)
from coursehouse.operators.frames import create_inline_df, union_by_name, summarize
from coursehouse.operators.joins import join_dimension
from coursehouse.workspace import materialize, materialize_with_metrics

RULES_SCHEMA = "items array<string>, key string, support bigint, confidence double"

_MAX_BROADCAST_BYTES = 16 << 20


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds for association rule mining.

    A rule has at most ``max_tokens`` tokens and matches at least a ``min_support`` fraction of the
    blocked URLs, and no fewer than ``min_count``. At least a ``min_confidence`` fraction of the
    URLs it matches must be blocked.

    ``basket_tokens`` affects only performance. FP-growth enumerates every subset of a frequent
    itemset of any length, so URLs with more frequent tokens than this are mined level-wise.
    """

    min_support: float = 0.005
    min_count: int = 10
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_tokens: int = 10


DEFAULT_MINING = MiningConfig()


def mine_url_rules(
    examples: DataFrame, config: MiningConfig = DEFAULT_MINING
) -> DataFrame:
    """Mine blocking rules from ``(url, blocked)`` rows and return them with ``RULES_SCHEMA``.

    ``key`` is the least frequent of a rule's ``items``. A rule is pruned if a proper subset of its
    tokens is also a rule. Rows with nulls are ignored. URLs are deduplicated and count as blocked
    if any duplicate is blocked. The result is empty if there are too few blocked URLs.
    """
    df = WorkingTable(examples, url="string", blocked="boolean").rows
    deduplicated = summarize(
        df.select("url", "blocked").dropna(), "url", blocked="max(blocked)"
    )
    urls, metrics = materialize_with_metrics(
        deduplicated.withColumn("tokens", url_tokens()),
        "urls",
        blocked="count_if(blocked)",
    )
    min_count = max(
        1, config.min_count, math.ceil(config.min_support * metrics["blocked"])
    )
    if metrics["blocked"] < min_count:
        return create_inline_df(examples.sparkSession, [], RULES_SCHEMA)
    candidates = _generate_candidates(urls, min_count, config)
    candidate_stats = summarize(
        _match_rules(urls.drop("url"), candidates),
        *("items", "key"),
        support="count_if(blocked)",
        confidence="count_if(blocked) / count(*)",
    )
    meets_thresholds = (F.col("support") >= min_count) & (
        F.col("confidence") >= config.min_confidence
    )
    rules = materialize(candidate_stats.filter(meets_thresholds), "rules")
    redundant = _match_rules(rules.selectExpr("items AS tokens"), rules).filter(
        "items <> tokens"
    )
    return materialize(
        rules.join(redundant.selectExpr("tokens AS items"), "items", "anti"), "rules"
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, entries: Sequence[ListEntry] = ()
) -> DataFrame:
    """Add a ``verdict`` for each ``url``: from the list ``entries``, else block if a rule matches.

    Also adds ``host``, ``path``, the matching entry as ``rule``, and the matching rule with the
    highest ``confidence`` as ``mined_rule``, breaking ties by tokens. Every row is kept and is
    classified only by its full URL. A URL that is null or lacks ``://`` gets an empty host and
    path and is allowed. Other columns pass through unless overwritten.
    """
    table = WorkingTable(pages, url="string")
    urls = table.rows.select("url").distinct().withColumn("tokens", url_tokens())
    best_matches = summarize(
        _match_rules(urls, rules), "url", best="min(struct(-confidence AS rank, items))"
    )
    parsed = join_dimension(table.rows, best_matches, "url", "left").withColumns(
        {"host": F.expr(HOST), "path": F.expr(PATH)}
    )
    output_columns = {
        "rule": F.expr("entry.rule"),
        "verdict": F.expr(
            f"coalesce(entry.verdict, IF(best IS NULL, '{ALLOW}', '{BLOCK}'))"
        ),
        "mined_rule": F.expr("array_join(best.items, ' ')"),
        "confidence": F.expr("-best.rank"),
    }
    classified = parsed.withColumn("entry", match_list_entry(entries)).withColumns(
        output_columns
    )
    return table.finish(classified, ["host", "path", *output_columns])


def _generate_candidates(
    urls: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return the sorted ``items`` and the ``key`` of every candidate rule."""
    postings = urls.selectExpr("url", "blocked", "explode(tokens) AS token")
    token_stats = summarize(
        postings, "token", n="count(*)", support="count_if(blocked)"
    )
    token_stats = materialize(token_stats.filter(f"support >= {min_count}"), "tokens")
    # If a token is a rule on its own, any longer rule containing it is redundant.
    low_confidence_tokens = token_stats.filter(
        F.expr("support / n") < config.min_confidence
    )
    blocked_postings = join_dimension(
        postings.filter("blocked"), low_confidence_tokens, "token"
    )
    baskets = summarize(
        blocked_postings, "url", tokens="sort_array(collect_list(token))"
    ).drop("url")
    singletons = token_stats.selectExpr("array(token) AS items")
    itemsets = union_by_name(
        [singletons, *_find_frequent_itemsets(baskets, min_count, config)]
    )
    exploded = itemsets.selectExpr("items", "explode(items) AS token")
    rarest_token_sql = "min(struct(n, token)).token"
    return materialize(
        summarize(
            join_dimension(exploded, token_stats, "token"),
            "items",
            key=rarest_token_sql,
        ),
        "sets",
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_count: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield a superset of the itemsets in at least ``min_count`` baskets, as sorted ``items``.

    Each such itemset is in at least ``min_long_count`` long or ``min_short_count`` short baskets.
    """
    is_long = f"size(tokens) > {config.basket_tokens}"
    baskets, metrics = materialize_with_metrics(
        baskets,
        "baskets",
        long=f"count_if({is_long})",
        short=f"count_if(NOT {is_long})",
    )
    min_long_count = min(metrics["long"], min_count // 2) + 1
    min_short_count = min_count - min_long_count + 1
    if metrics["short"] >= min_short_count:
        fp_growth = FPGrowth(
            itemsCol="tokens", minSupport=(min_short_count - 0.5) / metrics["short"]
        )
        itemsets = fp_growth.fit(baskets.filter(f"NOT {is_long}")).freqItemsets
        within_limit = itemsets.filter(f"size(items) <= {config.max_tokens}")
        yield within_limit.selectExpr("sort_array(items) AS items")
    if metrics["long"] >= min_long_count:
        yield from _grow_itemsets(
            baskets.filter(is_long), min_long_count, config.max_tokens
        )


def _grow_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield frequent ``items`` by length, extending only frequent prefixes with a later token."""
    prefixes = baskets.withColumn("items", F.array().cast("array<string>"))
    for _ in range(max_tokens):
        extended = prefixes.selectExpr(
            "*", "posexplode(tokens) AS (place, token)"
        ).selectExpr(
            "array_append(items, token) AS items",
            "slice(tokens, place + 2, size(tokens)) AS tokens",
        )
        itemset_counts = summarize(extended, "items", n="count(*)")
        frequent = materialize(
            itemset_counts.filter(f"n >= {min_count}").drop("n"), "sets"
        )
        yield frequent
        prefixes = join_dimension(extended, frequent, "items")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose items are a subset of its ``tokens``.

    Each rule is indexed only by its rarest token, so the join yields few false candidates.
    """
    estimated_bytes = rules.selectExpr(
        "sum(octet_length(array_join(items, ' ')) + 64)"
    ).first()[0]
    index = rules.withColumn("token", F.col("key"))
    index = (
        F.broadcast(index) if (estimated_bytes or 0) <= _MAX_BROADCAST_BYTES else index
    )
    candidates = join_dimension(
        df.withColumn("token", F.explode("tokens")), index, "token"
    )
    return candidates.filter("forall(items, item -> array_contains(tokens, item))")
