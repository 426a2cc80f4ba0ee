"""Test precomputed prefix token counts against tokenizing each prefix directly."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_words,
    join_words,
)
from tests.support import collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.prefix_counts import (
    longest_prefix_within,
    prefix_token_counts,
    tokens_in_prefix,
)
from tetralake.sources.scratch import materialize


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_tokenizer(spark, tokenizer_file, count):
    rng = Random(0)
    parts = [
        *" \n\t\r\xa0\x1c\x85\u180e\u3000'.1rle\xe9\u4e2d\U0001f9ea",
        "  ",
        "'re",
        "'ll",
        "'s",
    ]
    parts += [
        "understanding",
        " the",
        "2024",
        "-" * 20,
        "<|endoftext|>",
        "<|",
        "\n\n",
        ", \xb5",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=12)) for _ in range(1500)),
    ]
    texts += ["=" * 300, "\n" * 70 + "x", "".join(generate_words("one word", 60))]
    counts_df = prefix_token_counts(documents(spark, enumerate(texts)), tokenizer_file)
    for (_, deltas), text in zip(
        collect_sorted_rows(counts_df, "doc_id", "steps"), texts, strict=True
    ):
        expected = [count(text[: end + 1]) for end in range(len(text or ""))]
        assert np.frombuffer(deltas, np.int8).cumsum().tolist() == expected, repr(text)


def test_token_budget_lookups_use_stored_counts(spark, tokenizer_file, count):
    text = "Misunderstanding internationalization  caf\xe9s"
    counts = [count(text[:end]) for end in range(len(text) + 3)]
    assert counts != sorted(counts)
    counts_df = materialize(
        prefix_token_counts(documents(spark, [(0, text)]), tokenizer_file)
    )
    lookups_df = counts_df.withColumn(
        "n", F.explode(F.lit([None, *range(len(counts))]))
    )
    n = F.col("n")
    result_df = lookups_df.select(
        n, tokens_in_prefix("steps", n), longest_prefix_within("steps", n)
    )
    max_lengths = [
        max(end for end in range(len(text) + 1) if counts[end] <= budget)
        for budget in range(99)
    ]
    assert collect_sorted_rows(result_df) == [
        (None, None, None),
        *zip(range(99), counts, max_lengths),
    ]


def test_token_counts_for_edge_cases_and_limit_boundary(spark, folder_with, count):
    rows = make_edge_case_rows(
        join_words(generate_words("long", 50_000)) + "z" * 100_000
    )
    rows += [(100, " a" * 1024), (101, " a" * 1025)]
    counts_df = queries.token_counts(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert collect_sorted_rows(counts_df.drop("chars_within_limit")) == sort_rows(
        (doc_id, len((text or "").encode()), count(text), count(text) > 1024)
        for doc_id, text in rows
    )
    assert collect_sorted_rows(
        counts_df.filter("doc_id >= 100"), "chars_within_limit"
    ) == [(2048,), (2048,)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        prefix_token_counts(
            documents(spark, []),
            queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        )
