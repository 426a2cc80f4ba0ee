"""Test static and mined URL rules. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations, product
from random import Random
from string import ascii_lowercase

import pytest

from tests.llm.support import sort_rows, generate_words, with_conflicting_columns
from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.url_rules import StaticRule, classify_urls, mine_block_rules
from tetralake.sources.tables import create_local_dataframe

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"


def sample(seed, count):
    """Generate URLs labelled as blocked only if they contain 'casino' or both 'free' and 'bonus'."""
    rng, rows = Random(seed), []
    for i in range(count):
        host = rng.choice(["free", "news", "shop", "free.blog", "casino"])
        path = rng.sample(["bonus", "help", "sport", "tips"], 2)
        blocked = host == "casino" or ("free" in host and "bonus" in path)
        rows.append((f"https://{host}.example/{'-'.join(path)}/{i}", blocked))
    return rows


@pytest.fixture(scope="module")
def training():
    return [
        (url, blocked != (n % 50 == 0))
        for n, (url, blocked) in enumerate(sample(0, 1500))
    ]


@pytest.fixture(scope="module")
def mined(shuffling, training):
    edge_cases = [(None, True), ("https://news.example/", None), *[training[0]] * 700]
    return mine_block_rules(
        with_conflicting_columns(
            create_local_dataframe(shuffling, training + edge_cases, LABELLED)
        )
    )


def test_mined_rules_match_brute_force_itemset_counts(mined, training):
    url_counts, blocked_counts = Counter(), Counter()
    for url, blocked in training:
        parts = zip(("host", "path"), url.removeprefix("https://").split("/", 1))
        tokens = sorted(
            f"{tag}:{word}"
            for tag, part in parts
            for word in re.findall("[a-z]+", part)
        )
        itemsets = [
            items for size in range(1, 6) for items in combinations(tokens, size)
        ]
        url_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else ())
    candidates = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 10 and count / url_counts[rule] >= 0.9
    }
    minimal = (
        rule
        for rule in candidates
        if candidates.isdisjoint(combinations(rule, len(rule) - 1))
    )
    expected = {
        rule: (
            blocked_counts[rule] / url_counts[rule],
            blocked_counts[rule] / len(training),
        )
        for rule in minimal
    }
    assert {
        tuple(rule.tokens): (rule.confidence, rule.support) for rule in mined.collect()
    } == expected
    assert {("host:casino",), ("host:free", "path:bonus")} <= set(expected)


def test_classifies_held_out_urls_without_python_udfs(shuffling, mined):
    held_out = sample(1, 300)
    pages_df = create_local_dataframe(
        shuffling, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES
    )
    classified_df = classify_urls(pages_df, mined)
    blocked_ids = collect_sorted_rows(
        classified_df.where("verdict = 'block'"), "page_id"
    )
    assert blocked_ids == [(n,) for n, (_, blocked) in enumerate(held_out) if blocked]
    assert not re.findall(
        "Python|Arrow|Pandas|RDD|NestedLoop|Cartesian", get_executed_plan(classified_df)
    )


def test_static_rules_override_mined_rules_and_long_urls_match_any_token(
    shuffling, mined
):
    long_url = f"https://free.example/{'/'.join(generate_words('path', 20_000))}/BONUS"
    urls = ["https://casino.example/help/", "https://casino.example/tips", long_url]
    static_rules = [StaticRule("allow", "casino.example", "/help")]
    classified_df = classify_urls(
        create_local_dataframe(shuffling, enumerate(urls), PAGES), mined, static_rules
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict", "mined_rule") == [
        (0, "allow", "host:casino"),
        (1, "block", "host:casino"),
        (2, "block", "host:free path:bonus"),
    ]


def test_long_url_template_avoids_combinatorial_explosion(spark):
    template = "/".join(generate_words("template", 60))
    rows = [(f"https://a.example/{template}/{n}", True) for n in range(40)]
    rows += [(f"https://a.example/page/{n}", False) for n in range(80)]
    rules_df = mine_block_rules(
        create_local_dataframe(spark, rows, LABELLED), basket_tokens=6
    )
    assert [len(rule.tokens) for rule in rules_df.collect()] == [1] * len(
        set(template.split("/"))
    )


def words(prefix, count):
    return [prefix + "".join(pair) for pair in product(ascii_lowercase, repeat=2)][
        :count
    ]


def make_labelled_urls(spark, paths):
    rows = [
        (f"x:///{'/'.join(path)}/{n}", blocked)
        for n, (path, blocked) in enumerate(paths)
    ]
    return create_local_dataframe(spark, rows, LABELLED)


def figures(rules_df):
    return {
        tuple(token.removeprefix("path:") for token in rule.tokens): (
            rule.confidence,
            rule.support,
        )
        for rule in rules_df.collect()
    }


def test_mines_rule_from_individually_weak_tokens_in_long_urls(spark):
    template = words("t", 60)
    paths = [
        (["free", "bonus", *template], True),
        (["free"], False),
        (["bonus"], False),
    ] * 20
    rules_df = mine_block_rules(make_labelled_urls(spark, paths))
    classified_df = classify_urls(
        create_local_dataframe(spark, [(0, "x:///free/bonus")], PAGES), rules_df
    )
    assert collect_sorted_rows(classified_df, "verdict") == [("block",)]
    assert figures(rules_df) == dict.fromkeys(
        [("bonus", "free"), *zip(template)], (1.0, 1 / 3)
    )


def test_long_allowed_urls_reduce_rule_confidence(spark):
    template = words("t", 20)
    paths = [
        (["promo"], True),
        (["promo", *template], False),
        *[(template, True)] * 2,
    ] * 20
    assert figures(mine_block_rules(make_labelled_urls(spark, paths))) == {}


def test_nested_paths_avoid_combinatorial_explosion(spark):
    segments = words("s", 50)
    paths = [(segments[:depth], depth > 40) for depth in range(1, 51)] * 10
    assert set(figures(mine_block_rules(make_labelled_urls(spark, paths)))) == set(
        zip(segments[39:])
    )


@pytest.mark.parametrize("basket_tokens", [0, 4, 12])
def test_mined_rules_are_independent_of_basket_token_limit(shuffling, basket_tokens):
    rng = Random(2)
    paths = []
    url_counts = Counter()
    blocked_counts = Counter()
    for _ in range(500):
        path = rng.sample("abcdefg", rng.randint(0, 6))
        path = sorted(path + ["x"] * ("a" in path) + ["y", "z"] * ("b" in path))
        is_high_risk = {"a", "b"} <= set(path) or {"c", "d", "e"} <= set(path)
        blocked = rng.random() < (0.88 if is_high_risk else 0.3)
        itemsets = [
            items for size in range(len(path)) for items in combinations(path, size + 1)
        ]
        paths.append((path, blocked))
        url_counts.update(itemsets)
        blocked_counts.update(itemsets if blocked else ())
    candidates = {
        rule
        for rule, count in blocked_counts.items()
        if count >= 10 and count / url_counts[rule] >= 0.9
    }
    minimal = (
        rule
        for rule in candidates
        if candidates.isdisjoint(combinations(rule, len(rule) - 1))
    )
    expected = {
        rule: (
            blocked_counts[rule] / url_counts[rule],
            blocked_counts[rule] / len(paths),
        )
        for rule in minimal
    }
    rules_df = mine_block_rules(
        make_labelled_urls(shuffling, paths), basket_tokens=basket_tokens
    )
    assert figures(rules_df) == expected
    assert rules_df.count() == len(expected) > 0


def test_parses_host_and_path_and_applies_static_rules(spark, folder_with):
    cases = {
        "https://Example.COM/en/A?x=/y": (
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/#": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "://net/fr/http://a.com/": ("net", "/fr/http://a.com/", "net/fr/", "block"),
        "http://\xc9.net/es/\n1": ("\xc9.net", "/es/\n1", "net/es/", "block"),
        f"http://a.net:80/{'9' * 30}": ("a.net:80", f"/{'9' * 30}", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    labels = [(1, None, None), (1, 0, 1), (None, 0, 1)]
    tables = folder_with(
        pages=create_local_dataframe(spark, rows, PAGES),
        labels=create_local_dataframe(
            spark, labels, "doc_id long, quality int, toxic int"
        ),
    )
    actual = collect_sorted_rows(
        queries.url_verdicts(spark, tables).drop("mined_rule", "confidence")
    )
    assert actual == sort_rows((page_id, *cases[url]) for page_id, url in rows)
