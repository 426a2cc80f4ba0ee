"""Test that shards store each input token once, in an order determined only by the shuffle key."""

import zlib
from pathlib import Path

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    documents,
    generate_words,
    join_words,
    with_conflicting_columns,
)
from tetralake.llm import queries
from tetralake.llm.byte_bpe import ByteBpe
from tetralake.llm.training_shards import (
    feistel_slots,
    read_manifest,
    read_sequences,
    write_training_shards,
)
from tetralake.sources.tables import create_local_dataframe

PAD_ID = 9999
# In stream order: a null doc_id, a duplicate row, rows without tokens and a multi-sequence document.
ENCODED_DOCS = [
    (None, [1, 2]),
    (1, [3] * 5),
    (1, [3] * 5),
    (2, []),
    (3, None),
    (4, range(10, 700)),
]
ENCODED_DOCS += [(n, range(n, n + n % 13)) for n in range(5, 60)]


def write(spark, folder, shuffle_key, docs=ENCODED_DOCS):
    rows = [
        (doc_id, None if ids is None else np.array(ids, "<u2").tobytes())
        for doc_id, ids in docs
    ]
    encoded_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, "doc_id long, ids binary")
    )
    options = {"sequence_tokens": 16, "shard_sequences": 10, "waves": 2}
    return (
        write_training_shards(encoded_df, str(folder), shuffle_key, PAD_ID, **options)
        .sort("slot")
        .collect()
    )


@pytest.fixture(scope="module")
def written(shuffling, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shards")
    return folder, write(shuffling, folder, "first")


def read_shard_bytes(folder):
    return [path.read_bytes() for path in sorted(Path(folder).glob("shard-*.bin"))]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 1000, 4097])
def test_feistel_slots_form_a_permutation(size):
    assert sorted(feistel_slots(np.arange(size), size, "key")) == list(range(size))


def test_slots_are_uncorrelated_and_depend_only_on_index_size_and_key():
    indexes = np.arange(50_000)
    slots = feistel_slots(indexes, 50_000, "a")
    assert (slots[777:780] == feistel_slots(indexes[777:780], 50_000, "a")).all()
    for other in (indexes, np.roll(slots, 1), feistel_slots(indexes, 50_000, "b")):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.02
    large_slots = feistel_slots(indexes, 10**15, "a")
    assert (
        len(set(large_slots)) == len(large_slots)
        and 0 <= large_slots.min()
        and 10**14 < large_slots.max() < 10**15
    )


def test_unshuffling_restores_original_token_stream(written):
    folder, index = written
    sequences = list(read_sequences(str(folder)))
    assert [row.slot for row in index] == list(
        range(read_manifest(str(folder)).n_sequences)
    )
    sorted_index = sorted(index, key=lambda row: row.sequence_id)
    assert sorted_index != index and sorted_index[0].doc_ids == [None, 1, 1, 4]
    stream = [token for _, ids in ENCODED_DOCS for token in ids or ()]
    padding = [PAD_ID] * (-len(stream) % 16)
    assert (
        np.concatenate([sequences[row.slot] for row in sorted_index]).tolist()
        == stream + padding
    )
    assert sum(row.n_tokens for row in index) == len(stream)


def test_index_offsets_locate_fixed_size_sequences(written):
    folder, index = written
    shards = read_shard_bytes(folder)
    assert {len(shard) for shard in shards[:-1]} == {10 * 32}
    for row in index:
        assert zlib.crc32(shards[row.shard][row.byte_offset :][:32]) == row.crc32


def test_reading_resumes_at_any_slot(written):
    folder, index = written
    all_sequences = [seq.tolist() for seq in read_sequences(str(folder))]
    for slot in range(len(index) + 2):
        assert [
            seq.tolist() for seq in read_sequences(str(folder), slot)
        ] == all_sequences[slot:]


def test_shard_bytes_are_independent_of_row_order_and_partitioning(
    spark, written, tmp_path
):
    write(spark, tmp_path, "first", ENCODED_DOCS[::-1])
    assert read_shard_bytes(tmp_path) == read_shard_bytes(written[0])


def test_refuses_to_overwrite_existing_shards(spark, written):
    with pytest.raises(FileExistsError):
        write(spark, written[0], "second")


def test_edge_case_texts_round_trip_through_shards(spark, folder_with, tmp_path):
    rows = make_edge_case_rows(join_words(generate_words("long", 50_000)))
    tables = folder_with(documents=documents(spark, rows))
    index = (
        queries.training_shards(spark, tables, str(tmp_path))
        .sort("sequence_id")
        .collect()
    )
    sequences = list(read_sequences(str(tmp_path)))
    eos_id = read_manifest(str(tmp_path)).pad_id
    stream = np.concatenate([sequences[row.slot][: row.n_tokens] for row in index])
    doc_tokens = np.split(stream, np.flatnonzero(stream == eos_id)[:-1] + 1)
    encoded_rows = [(0, tokens[:-1].tobytes()) for tokens in doc_tokens]
    encoded_df = create_local_dataframe(spark, encoded_rows, "doc_id long, ids binary")
    decoded_df = ByteBpe(
        spark, queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)
    ).decode(encoded_df, "<u2")
    texts = sorted(row.decoded.decode() for row in decoded_df.collect())
    assert texts == sorted(text or "" for _, text in rows)
