"""Tests for URL parsing, allow/block lists and rule mining vs. brute force. URLs are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from coursehouse.llm.queries import URL_LIST
from coursehouse.llm.url_filter import MiningConfig, classify_urls, mine_url_rules
from coursehouse.llm.urls import ListEntry
from tests.helpers import make_df
from tests.llm.corpus import to_row_multiset


def make_labelled_urls(spark, rows):
    return make_df(spark, rows, url="string", blocked="int")


@pytest.fixture(scope="module")
def labelled():
    """Return (url, tokens, blocked) rows: casino or free + bets is blocked, with 3% label noise."""
    rng, rows = random.Random(0), []
    for i in range(1_500):
        host = rng.sample(["casino", "free", "news", "shop", "wiki", "mail", "blog"], 2)
        path = rng.sample(["bets", "help", "jobs", "maps", "cars"], 2)
        is_blocked = "casino" in host or ("free" in host and "bets" in path)
        tokens = {
            "host:test",
            *(f"host:{w}" for w in host),
            *(f"path:{w}" for w in path),
        }
        url = f"https://{'-'.join(host).upper()}.test/{'/'.join(path)}/{i}"
        rows.append((url, tokens, int(is_blocked != (rng.random() < 0.03))))
    return rows


@pytest.fixture(scope="module")
def rules(spark, labelled):
    rows = [(url, blocked) for url, _, blocked in labelled]
    edge_cases = [(None, 1), ("https://casino.test/unlabelled", None), *rows[:1] * 500]
    return mine_url_rules(
        make_labelled_urls(spark, rows + edge_cases), MiningConfig(min_count=25)
    )


def test_mined_rules_match_brute_force(labelled, rules):
    expected = {}
    for size in (1, 2, 3):
        for items in combinations(
            sorted(set().union(*(row[1] for row in labelled))), size
        ):
            labels = [
                blocked for _, tokens, blocked in labelled if tokens >= set(items)
            ]
            is_redundant = any(set(items) > set(rule_items) for rule_items in expected)
            if sum(labels) >= max(25, 0.9 * len(labels)) and not is_redundant:
                expected[items] = (sum(labels), sum(labels) / len(labels))
    assert expected.keys() == {("host:casino",), ("host:free", "path:bets")}
    assert {tuple(row["items"]): row[2:] for row in rules.collect()} == expected


@pytest.mark.parametrize("basket_tokens", [1, 4])
def test_rules_do_not_depend_on_basket_size(spark, labelled, rules, basket_tokens):
    urls_df = make_labelled_urls(
        spark, [(url, blocked) for url, _, blocked in labelled]
    )
    result_df = mine_url_rules(
        urls_df, MiningConfig(min_count=25, basket_tokens=basket_tokens)
    )
    assert to_row_multiset(result_df) == to_row_multiset(rules)


@pytest.mark.parametrize(("long", "short"), [(10, 0), (6, 4), (5, 5), (1, 9), (5, 4)])
def test_rule_support_includes_long_and_short_urls(spark, long, short):
    padding = "/".join(f"part{letter}" for letter in "abcdefghijkl")
    paths = {
        f"free/bets/{padding}": (long, 1),
        "free/bets": (short, 1),
        f"{padding}/1": (20, 1),
    }
    paths |= {f"{padding}/0": (10, 0), "free": (90, 0), "bets": (90, 0)}
    paths |= {f"{padding}/free": (5, 0), f"{padding}/bets": (5, 0)}
    rows = [
        (f"x:///{path}/{n}", blocked)
        for path, (count, blocked) in paths.items()
        for n in range(count)
    ]
    result_df = mine_url_rules(make_labelled_urls(spark, rows)).select(
        "items", "support"
    )
    assert to_row_multiset(result_df) == to_row_multiset(
        [(("path:bets", "path:free"), 10)] * (long + short == 10)
    )


def test_list_entries_take_precedence_over_mined_rules(spark, rules):
    verdicts = {
        "http://my-casino.example/": ("block", "host:casino"),
        "http://free.example/"
        + "page/" * 50_000
        + "bets": ("block", "host:free path:bets"),
        "http://free.example/help?bets": ("allow", None),
        "http://bets.example/free": ("allow", None),
        "http://casino.museum/": ("allow", "host:casino"),
        None: ("allow", None),
    }
    pages_df = make_df(spark, zip([*verdicts] * 2), url="string")
    result_df = classify_urls(pages_df, rules, [ListEntry("allow", "museum", "/")])
    expected = [(url, *verdict) for url, verdict in verdicts.items()] * 2
    assert to_row_multiset(
        result_df.select("url", "verdict", "mined_rule")
    ) == to_row_multiset(expected)


def test_uses_longest_matching_list_entry(spark):
    expected = [
        (
            "http://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("a?b://net/fr/\nÉ://c#d", "net", "/fr/\nÉ://c", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    pages_df = make_df(spark, [row[:1] for row in expected], url="string")
    result_df = classify_urls(
        pages_df, mine_url_rules(make_labelled_urls(spark, [])), URL_LIST
    )
    assert to_row_multiset(
        result_df.drop("mined_rule", "confidence")
    ) == to_row_multiset(expected)


def test_mining_stays_tractable_with_many_cooccurring_tokens(spark):
    path = "/".join(f"part{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(60))
    rows = [(f"http://spam.test/{path}/{n}", 1) for n in range(30)]
    rules_df = mine_url_rules(
        make_labelled_urls(
            spark, rows + [(f"http://ok.test/{n}", 0) for n in range(30)]
        )
    )
    assert {len(row["items"]) for row in rules_df.collect()} == {1}
