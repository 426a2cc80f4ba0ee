"""Test quality signals against a pure-Python reference, and host blocking on synthetic hosts."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_words,
    join_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_rows, read_table_rows
from tetralake.llm import queries
from tetralake.llm.host_quality import (
    SIGNALS,
    fit_beta_prior,
    evaluate_document_quality,
    filter_quality_documents,
)
from tetralake.sources.tables import create_local_dataframe

COLUMNS = ("doc_id", *SIGNALS[:5], "base_failed")


def compute_expected_signals(doc_id, text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def test_edge_case_signals_match_reference(spark, folder_with):
    ngram = generate_words("run", 5)
    at_limit, over_limit = (
        join_words(ngram, generate_words("gap", gap), ngram) for gap in (40, 39)
    )
    texts = [
        at_limit,
        over_limit,
        "a a a a a",
        "a a a a a a",
        "x #1\n \nx #1\r\n \nx #1\n<|>",
    ]
    rows = [
        *make_edge_case_rows(join_words(ngram, generate_words("long", 200_000), ngram)),
        *enumerate(texts, 100),
    ]
    result = queries.host_quality(spark, folder_with(documents=documents(spark, rows)))
    assert collect_sorted_rows(result, *COLUMNS) == sort_rows(
        compute_expected_signals(*row) for row in rows
    )
    assert collect_sorted_rows(result.filter("kept"), "doc_id") == [(90,), (100,)]


def test_sample_signals_match_reference_and_good_documents_are_kept(
    spark, medium_tables
):
    result = queries.host_quality(spark, medium_tables)
    docs = read_table_rows(medium_tables, "documents")
    assert collect_sorted_rows(result, *COLUMNS) == [
        compute_expected_signals(doc["doc_id"], doc["text"]) for doc in docs
    ]
    labelled = result.join(queries.read_table(spark, medium_tables, "labels"), "doc_id")
    assert labelled.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()


@pytest.fixture(scope="module")
def hosted(shuffling):
    """Create a fixed number of passing and failing documents for each host."""
    counts_by_host = {f"site{n}": (30, n % 7) for n in range(30)}
    counts_by_host |= {
        "huge": (900, 100),
        "farm": (5, 95),
        "unlucky": (1, 2),
        None: (2, 40),
    }
    texts = (
        (text, host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [join_words(generate_words(host, 12))] * n_passing
        + ["buy now"] * n_failing
    )
    return with_conflicting_columns(
        documents(shuffling, [(n, *row) for n, row in enumerate(texts)])
    )


def test_blocks_only_hosts_with_enough_evidence(hosted):
    hosts = (
        evaluate_document_quality(hosted)
        .select("host", "host_rate", "host_blocked")
        .distinct()
        .collect()
    )
    assert [row.host for row in hosts if row.host_blocked] == ["farm"]
    rates = {row.host: row.host_rate for row in hosts}
    assert rates["unlucky"] < 0.5 and rates[None] is None
    assert rates["huge"] == pytest.approx(0.1, abs=0.001)


def test_filter_drops_all_documents_from_blocked_hosts(hosted):
    expected = hosted.filter("text != 'buy now' AND source IS DISTINCT FROM 'farm'")
    result = filter_quality_documents(hosted)
    assert result.columns == hosted.columns and collect_sorted_rows(
        result
    ) == collect_sorted_rows(expected)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 20_000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts = create_local_dataframe(
        spark, zip(doc_counts, failures), "documents long, failures long"
    )
    assert fit_beta_prior(hosts, 1, 1000) == pytest.approx((0.2, 20), rel=0.1)


@pytest.mark.parametrize("tallies", [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 5), (7, 7)]])
def test_prior_has_max_strength_without_evidence_of_overdispersion(spark, tallies):
    hosts = create_local_dataframe(spark, tallies, "documents long, failures long")
    assert fit_beta_prior(hosts, 1, 1000)[1] == 1000
