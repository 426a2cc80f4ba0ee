"""Test near-duplicate connected components against a brute-force pairwise comparison."""

from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_words,
    join_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows
from tetralake.llm import near_duplicates, queries
from tetralake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def brute_force_components(texts, shingle_size, threshold_pct=80):
    def get_shingles(text):
        words = split_words(lower_ascii(text))
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size, 0) + 1)
            if words
        }

    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b) if labels[i] != labels[j] else 0
        if overlap and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_words(rng.random(), 1)[0]
    return join_words(words)


def make_adversarial_corpus():
    """Build a large cluster with outliers, a transitive chain, borderline pairs and boilerplate."""
    rng = Random(0)
    base = generate_words(0, 200)
    chain = generate_words(1, 700)
    boilerplate = generate_words(2, 30)
    texts = [apply_random_edits(base, rng.randrange(16), rng) for _ in range(250)]
    texts += [join_words(chain[start : start + 150]) for start in range(0, 550, 14)]
    for n in range(120):
        words = generate_words(f"pair {n}", rng.choice([6, 10, 11, 25, 90, 400]))
        texts += [
            join_words(words),
            join_words(words[: round(len(words) * rng.uniform(0.78, 0.88))]),
        ]
    texts += [
        join_words(boilerplate, generate_words(f"page {n}", n % 25)) for n in range(150)
    ]
    texts += [join_words(base)] * 300
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "size, percent, block", [(2, 80, 4000), (5, 60, 4000), (5, 80, 900)]
)
def test_components_match_brute_force_across_tile_sizes(
    shuffling, size, percent, block
):
    texts = make_adversarial_corpus()
    config = SimilarityConfig(size, percent, block_shingles=block)
    result = find_near_duplicates(documents(shuffling, enumerate(texts)), config)
    assert collect_sorted_rows(result) == brute_force_components(texts, size, percent)


def test_prunes_templated_pages_from_tiles_without_losing_edges(spark, monkeypatch):
    tile_row_count = spark.sparkContext.accumulator(0)
    link_tile = near_duplicates._link_tile

    def link_tile_spy(tile, *args):
        tile_row_count.add(len(tile))
        return link_tile(tile, *args)

    monkeypatch.setattr(near_duplicates, "_link_tile", link_tile_spy)
    # Disable edges to leaders so that every edge must survive pruning and be found in a tile.
    empty_edges = spark.createDataFrame([], "src long, dst long")
    monkeypatch.setattr(near_duplicates, "_links_to_leaders", lambda *_: empty_edges)
    template = [f"menu{n}" for n in range(121)]
    texts = [
        join_words(template, generate_words(f"page {n}", 31 + n % 20))
        for n in range(800)
    ]
    texts += [f"{text} more" for text in texts[:10]]
    texts += [
        join_words(template),
        join_words(template, generate_words("right at the threshold", 30)),
    ]
    docs = documents(spark, enumerate(texts))
    config = SimilarityConfig(2, block_shingles=4000)
    result = collect_sorted_rows(find_near_duplicates(docs, config))
    assert (
        result == brute_force_components(texts, 2)
        and sum(not kept for *_, kept in result) == 11
    )
    assert 0 < tile_row_count.value < len(texts)


def test_matches_all_pairs_at_exact_similarity_threshold(spark):
    rows = []
    for pair in range(4000):
        n_unshared = 1 + pair % 30
        words = [f"{pair}.{n}" for n in range(10 * n_unshared + 1)]
        rows += [
            (2 * pair, join_words(words[n_unshared:])),
            (2 * pair + 1, join_words(words[:-n_unshared])),
        ]
    result = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (n, n - n % 2) for n, _ in rows
    ]


def test_handles_edge_cases_and_very_long_texts(spark, folder_with):
    words = generate_words("long", 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "\xc9",
        "\xe9",
        "a b c d e",
        "a b c d e f",
        "a b c d",
    ]
    texts += [
        join_words(words),
        join_words(words[:80_001]),
        join_words(words[:60_000], generate_words("end", 40_000)),
    ]
    data_dir = folder_with(documents=documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir)
    ) == brute_force_components(texts, 2)


def test_keeps_one_row_per_component_with_all_columns(spark):
    a, b, c, d = (generate_words(name, 100) for name in "abcd")
    expected = [
        (2, join_words(a)),
        (3, join_words(b)),
        (3, join_words(c)),
        (None, join_words(d)),
        (7, None),
    ]
    duplicates = [
        (5, join_words(a, ["more"])),
        (None, join_words(a)),
        *expected[1:] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, duplicates + expected))
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, expected))
    )


def test_near_duplicates_sharing_lowest_id_are_both_marked_as_kept(spark):
    a = generate_words("a", 50)
    b = generate_words("b", 50)
    rows = [
        (1, join_words(a)),
        (1, join_words(a, ["more"])),
        (2, join_words(a)),
        (None, join_words(b)),
    ]
    result = collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id", "kept"
    )
    assert result == [(None, None, True), (1, 1, True), (1, 1, True), (2, 1, False)]


def test_miss_rate_determines_sketch_filter_thresholds():
    config = SimilarityConfig(miss_rate=0.01)
    cdf = np.cumsum([comb(96, n) * 0.8**n * 0.2 ** (96 - n) for n in range(97)])
    min_shared = config.fewest_shared_runs(1)
    assert cdf[min_shared - 1] <= 0.01 < cdf[min_shared]
    is_shared = np.random.default_rng(0).random((100_000, 96)) < 0.8
    run_counts = (is_shared[:, :-2] & is_shared[:, 1:-1] & is_shared[:, 2:]).sum(axis=1)
    assert 0.005 < (run_counts < config.fewest_shared_runs(3)).mean() < 0.011
