"""Test that each pipeline stage is applied and clean documents pass through unchanged."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tetralake.llm import queries


def test_pipeline_removes_low_quality_and_duplicate_text(spark, folder_with):
    clean, original, passage, prefix, suffix = (
        generate_words(n, 120) for n in range(5)
    )
    texts = {
        1: join_words(clean),
        2: "too short",
        3: join_words(generate_words("loop", 6) * 20),
        4: join_words(original),
        5: join_words(original),
        6: join_words(original[:60], ["changed"], original[61:]),
        7: join_words(prefix, passage[:55]),
        8: join_words(passage[:55], suffix),
        9: join_words(passage[:40]),
        10: None,
    }
    pieces = corpus_pipeline.run(
        spark, folder_with(documents=documents(spark, texts.items()))
    )
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    )
    ids_by_doc = {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in pieces.collect()
    }
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(join_words(words), add_special_tokens=False).ids, 2]
        for doc_id, words in {1: clean, 4: original, 7: prefix, 8: suffix}.items()
    }


@pytest.fixture(scope="module")
def odd(spark):
    docs = documents(
        spark, make_edge_case_rows(join_words(generate_words("long", 50_000)))
    )
    return docs.unionByName(
        spark.sql("SELECT bigint(NULL) AS doc_id"), allowMissingColumns=True
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", lambda docs: docs.filter("doc_id = 90")),
        ("near_dedup", lambda docs: docs.distinct()),
        ("substring_dedup", lambda docs: docs),
    ],
)
def test_filtering_stage_handles_edge_cases(spark, odd, name, expected):
    result = dict(corpus_pipeline.PIPELINE_STAGES)[name](
        spark, with_conflicting_columns(odd), ""
    )
    assert result.dtypes == odd.dtypes and collect_sorted_rows(
        result
    ) == collect_sorted_rows(expected(odd))


def test_packing_stage_handles_edge_cases(spark, odd):
    pieces = corpus_pipeline.pack(spark, with_conflicting_columns(odd), "")
    assert collect_sorted_rows(
        pieces.filter("start = 0"), "doc_id"
    ) == collect_sorted_rows(odd, "doc_id")
