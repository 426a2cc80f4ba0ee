"""Test that encoding matches tiktoken on whole texts and decoding restores the original bytes."""

import base64
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tiktoken

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_words,
    join_words,
)
from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.llm import queries
from tetralake.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tetralake.sources.tables import create_local_dataframe


@pytest.fixture(scope="module")
def rank_file():
    return queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def packed_ids(rank_file):
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


def test_edge_case_rows_round_trip(spark, folder_with, packed_ids):
    def compute_expected_row(doc_id, text):
        ids = packed_ids(text)
        content = (text or "").encode()
        return (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(content).hexdigest(),
        )

    rows = make_edge_case_rows(join_words(generate_words("long", 100_000)))
    result = queries.bpe_round_trip(
        spark, folder_with(documents=documents(spark, rows))
    )
    assert collect_sorted_rows(result) == sort_rows(
        compute_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize("segment_chars", [1, 7])
def test_segmentation_preserves_token_ids(spark, rank_file, packed_ids, segment_chars):
    rng = Random(0)
    parts = [*" \n\t\xa0\x1c\u3000'.1\xe9", "  ", "'s", "'re", "word", "42", "\u4e2d"]
    rows = [(n, "".join(rng.choices(parts, k=40))) for n in range(500)]
    encoded = ByteBpe(spark, rank_file, segment_chars).encode(documents(spark, rows))
    assert collect_sorted_rows(encoded) == [(n, packed_ids(text)) for n, text in rows]
    assert "Exchange" not in get_executed_plan(encoded)


def test_long_texts_without_boundaries_round_trip(spark, rank_file):
    rows = [(0, " " * 1_200_000 + "end"), (1, "ab" * 100_000), (2, "a1." * 50_000)]
    bpe = ByteBpe(spark, rank_file)
    decoded = bpe.decode(bpe.encode(documents(spark, rows)))
    assert collect_sorted_rows(decoded, "doc_id", "decoded") == [
        (n, text.encode()) for n, text in rows
    ]


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(
    spark, rank_file, packed_ids
):
    ids = packed_ids("\U0001f9ea")
    rows = enumerate([ids[:4], ids[4:], None, ids[:3], (60_000).to_bytes(4, "little")])
    decoded = ByteBpe(spark, rank_file).decode(
        create_local_dataframe(spark, rows, "doc_id long, ids binary")
    )
    head, tail, *invalid = (
        content for _, content in collect_sorted_rows(decoded, "doc_id", "decoded")
    )
    assert head and tail and (head + tail).decode() == "\U0001f9ea"
    assert invalid == [None] * 3


def test_rejects_dtype_too_narrow_for_token_ids(spark, rank_file):
    with pytest.raises(ValueError, match="do not fit"):
        ByteBpe(spark, rank_file).encode(documents(spark, []), "<u2", end_id=70_000)
