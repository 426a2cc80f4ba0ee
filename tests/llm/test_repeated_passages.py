"""Test repeated passage removal against a brute-force sliding window count."""

from collections import Counter
from hashlib import sha256
from random import Random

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
from tests.support import collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.repeated_passages import remove_repeated_passages


def brute_force_passage_removal(rows, window):
    """Yield `(doc_id, n_words, n_removed, remaining_words)` for each row."""
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def test_removes_injected_duplicates_and_handles_edge_cases(spark, folder_with):
    passage, too_short, intra_doc, cycle = (
        generate_words(n, size) for n, size in enumerate([35, 34, 60, 7])
    )
    texts = [
        join_words(passage),
        "\n\t".join(generate_words("a", 9) + passage),
        join_words(passage[:17], [passage[17].upper()], passage[18:]),
        *(
            join_words(
                generate_words(n, 20), too_short, generate_words(f"after {n}", 20)
            )
            for n in "bc"
        ),
        join_words(intra_doc, generate_words("d", 3), intra_doc[10:]),
        *(
            "x " * 35,
            "y " * 36,
            join_words(cycle * 6),
            join_words(cycle[::-1] * 5, cycle[:0:-1]),
        ),
        *[join_words(generate_words("copied", 80))] * 3,
    ]
    rows = make_edge_case_rows(
        join_words(generate_words("long", 100_000), passage, ["z"] * 20_000)
    )
    rows += [
        *enumerate(texts, 100),
        *[(200, join_words(generate_words("repeated row", 40)))] * 2,
    ]
    report_df = queries.passage_removal(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert collect_sorted_rows(report_df) == sort_rows(
        (*counts, sha256(" ".join(remaining_words).encode()).hexdigest())
        for *counts, remaining_words in brute_force_passage_removal(rows, 35)
    )


@pytest.mark.parametrize("window", [1, 8])
def test_matches_brute_force_with_small_shards_and_skewed_anchors(shuffling, window):
    rng = Random(0)
    boilerplate = generate_words("banner", 10)
    texts = [join_words(rng.choices("abcd", k=rng.randrange(60))) for _ in range(300)]
    texts += [
        join_words(
            generate_words(n % 90, 5), boilerplate[n % 4 :], generate_words(-n, 9)
        )
        for n in range(1, 150)
    ]
    rows = list(enumerate(texts))
    cleaned_df = remove_repeated_passages(
        documents(shuffling, rows), window, shard_stretches=20
    )
    actual = collect_sorted_rows(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    assert [(*counts, split_words(text)) for *counts, text in actual] == list(
        brute_force_passage_removal(rows, window)
    )


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, " \xe9\n\na b\tc  d\r\n"),
        (None, "a b c"),
        (3, "un  touched\n"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_words", "removed_spans"
    ) == [
        (None, "", 3, [(0, 3)]),
        (1, " \xe9\n\nd\r\n", 5, [(1, 4)]),
        (3, "un  touched\n", 2, []),
        (4, None, 0, []),
    ]
    other_columns = [
        name for name in docs_df.columns if name not in ("text", "n_words", "n_removed")
    ]
    assert collect_sorted_rows(cleaned_df, *other_columns) == collect_sorted_rows(
        docs_df, *other_columns
    )
