"""Test notice matching against brute-force search and edit distance. Misspellings are synthetic."""

import re
from random import Random

import pytest

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    lower_ascii,
    generate_words,
    join_words,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.license_notices import Notice, find_notices

LABELS = dict(zip(queries.BASE_PHRASES, ("gpl", "apache", "cc-by", "mit")))


def compute_expected_notices(doc_id, text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (n, label)
        for phrase, label in LABELS.items()
        for n in range(len(words))
        if words[n : n + len(phrase.split())] == phrase.split()
    ]
    starts = [n for n, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, previous[j + 1] + 1, previous[j] + (x != y)))
    return row[-1]


def test_counts_all_exact_matches(spark, folder_with):
    rng = Random(0)
    parts = "cc CC by BY mit license licence apache gnu general public \xe9 a".split()
    parts += [
        "GNU General Public License",
        "Apache_License",
        "cc\xa0by",
        "MIT\n\nLicense",
    ]
    texts = [
        "".join(
            part + rng.choice([" ", "-", "", ", "]) for part in rng.choices(parts, k=25)
        )
        for _ in range(400)
    ]
    long_text = join_words(
        ["CC-BY"], generate_words("long", 200_000), ["MIT", "License"] * 2000
    )
    rows = [*make_edge_case_rows(long_text), *enumerate(texts, 100)]
    report = queries.license_report(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert collect_sorted_rows(report, *report.columns[:6]) == sort_rows(
        compute_expected_notices(*row) for row in rows
    )
    for base_labels, labels, score in collect_sorted_rows(
        report, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert score == 1 if base_labels else (0 < score <= 1) == bool(labels)


def test_fuzzy_matching_respects_max_edit_distance(spark):
    rng = Random(1)
    phrase = "gnu general public license"
    texts = []
    for _ in range(400):
        mutated = phrase
        for _ in range(rng.randrange(7)):
            pos = rng.randrange(len(mutated))
            char = rng.choice(["", "x", "e", " ", "\xe9"])
            mutated = mutated[:pos] + char + mutated[pos + rng.randrange(2) :]
        texts.append(rng.choice(["", "see the "]) + mutated + rng.choice(["", " v3"]))
    result = find_notices(
        documents(spark, enumerate(texts)), [Notice("gpl", phrase, 3)]
    )
    assert "Exchange" not in get_executed_plan(result)
    for row in result.collect():
        words = texts[row.doc_id].split()
        spans = (" ".join(words[a:b]) for b in range(len(words) + 1) for a in range(b))
        min_edits = min(edit_distance(phrase, span) for span in spans)
        assert [match.edits for match in row.notices] == (
            [min_edits] if min_edits <= 3 else []
        ), words


def test_span_offsets_refer_to_original_text(spark):
    text = (
        "\U0001f9ea \xa9 2020:  APACHE\n  Licence; see (CC-BY-NC). All rihgts reserved"
    )
    (row,) = find_notices(documents(spark, [(0, text)])).collect()
    assert [
        (match.label, match.edits, match.word, text[match.start : match.end])
        for match in row.notices
    ] == [
        ("apache", 1, 3, "APACHE\n  Licence"),
        ("cc-by", 0, 6, "CC-BY"),
        ("cc-by-nc", 0, 6, "CC-BY-NC"),
        ("all-rights-reserved", 2, 9, "All rihgts reserved"),
    ]


def test_empty_notice_list_matches_nothing_and_excessive_edit_limit_is_rejected(spark):
    docs = documents(spark, [(0, "mit license")])
    assert collect_sorted_rows(find_notices(docs, [])) == [(0, 2, [])]
    with pytest.raises(ValueError, match="would match anything"):
        find_notices(docs, [Notice("mit", "mit", 3)])
