"""Test that packing preserves the tokenizer's ids exactly and keeps similar documents adjacent."""

import zlib
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, read_table_rows
from tetralake.llm import queries
from tetralake.llm.curve_packing import (
    assemble_sequences,
    hilbert_keys,
    pack_along_curve,
)
from tetralake.llm.word_encoder import WordEncoder


def make_encoder(name):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_word_cache_preserves_token_ids():
    rng = Random(0)
    encode = make_encoder(queries.WORD_TOKENIZER_FILE)
    parts = [
        *" \n\x0b\x1c\xa0.,'!1aIJ\xc9\u0301\u0307\u030c\u03a3",
        "'S",
        "'re",
        "Word",
        ". ",
    ]
    parts += ["<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(20_000)] + ["a \x00 b"]
    encoder = WordEncoder(
        Path(queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)).read_text(), "<u2"
    )
    for text, ids in zip(
        texts, encoder.encode([text.encode() for text in texts]), strict=True
    ):
        assert np.frombuffer(ids, "<u2").tolist() == encode(text)[:-1], repr(text)


@pytest.mark.parametrize(
    "name", [queries.WORD_TOKENIZER_FILE, queries.BYTE_TOKENIZER_FILE]
)
def test_packs_each_token_exactly_once_without_gaps(shuffling, name):
    rows = make_edge_case_rows(join_words(generate_words("long", 30_000))) + [
        (n, "a copy") for n in range(100, 200)
    ]
    docs = with_conflicting_columns(documents(shuffling, rows))
    pieces = pack_along_curve(
        docs, queries.get_tokenizer_path(name), end_id=2, sequence_tokens=100
    )
    token_stream, unpacked = [], []
    for piece in pieces.sort("sequence_id", "offset").collect():
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 100)
        assert 0 < piece.length == len(ids) <= 100 - piece.offset
        if not piece.start:
            unpacked.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (unpacked[-1][0], len(unpacked[-1][2]))
        unpacked[-1][2].extend(ids)
        token_stream += ids
    encode = make_encoder(name)
    assert sort_rows(unpacked) == sort_rows(
        (n, len(encode(text)), encode(text)) for n, text in rows
    )

    sequences = (
        assemble_sequences(pieces, 100, pad_id=70_000).sort("sequence_id").collect()
    )
    padded = np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    assert padded == token_stream + [70_000] * (-len(token_stream) % 100)


def test_groups_by_topic_regardless_of_input_order(spark, shuffling):
    rng = Random(0)
    topics = [generate_words(f"topic {n}", 25) for n in range(8)]
    rows = [(n, join_words(rng.choices(topics[n % 8], k=300))) for n in range(240)]
    tokenizer_path = queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)
    pieces = pack_along_curve(documents(shuffling, rows), tokenizer_path, 2)
    order = collect_sorted_rows(
        pieces.filter("start = 0"), "sequence_id", "offset", "doc_id"
    )
    assert np.mean([a[2] % 8 == b[2] % 8 for a, b in pairwise(order)]) > 0.85
    assert collect_sorted_rows(
        pack_along_curve(documents(spark, rows[::-1]), tokenizer_path, 2)
    ) == collect_sorted_rows(pieces)


def test_sample_document_checksums_match_token_ids(spark, small_tables):
    encode = make_encoder(queries.WORD_TOKENIZER_FILE)
    docs = read_table_rows(small_tables, "documents")
    ids_by_doc = {doc["doc_id"]: np.array(encode(doc["text"]), "<u4") for doc in docs}
    pieces = collect_sorted_rows(queries.packed_pieces(spark, small_tables))
    for doc_id, start, length, checksum, doc_tokens, _, offset in pieces:
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        assert doc_tokens == len(ids_by_doc[doc_id]) and offset + length <= 4096
    assert sum(piece[2] for piece in pieces) == sum(map(len, ids_by_doc.values()))
