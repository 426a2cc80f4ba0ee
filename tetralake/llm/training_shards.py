"""Write token sequences to flat binary shards in shuffled training order.

The output folder contains `shard-NNNNNNNN.bin` files of fixed-stride sequences, an `index` table,
and `manifest.json`, which is written last. A trainer reads the shards sequentially, so its only
state is the current slot (its position in the shuffled order).
"""

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.llm.rowwise import map_partition_rows
from tetralake.llm.token_stream import build_token_stream
from tetralake.sources.folders import resolve_task_file_system
from tetralake.sources.scratch import Workspace, eager_shuffle_cleanup
from tetralake.sources.storage import Folder

_FEISTEL_ROUNDS = 8
_INDEX_SCHEMA = """slot long, shard long, byte_offset long, sequence_id long, n_tokens long, crc32 long,
            doc_ids array<long>"""


@dataclass(frozen=True)
class Manifest:
    """Shard layout metadata needed to locate the bytes for any slot."""

    n_sequences: int
    sequence_tokens: int
    shard_sequences: int
    dtype: str
    pad_id: int

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)


def feistel_slots(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map `indexes` to slots using a permutation of `range(size)` seeded by `key`.

    A Feistel network permutes the range up to the next power of four and is reapplied to values
    outside `range(size)` (cycle-walking; Black and Rogaway, 2002). No lookup table or sort is needed.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    key_bytes = hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS)
    slots = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & ((1 << half_bits) - 1)
        for round_key in np.frombuffer(key_bytes, "<u8"):
            left, right = right, left ^ (
                _splitmix64_finalize(right + round_key) >> (64 - half_bits)
            )
        slots[pending] = (left << half_bits) | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


def write_training_shards(
    encoded_df: DataFrame,
    folder: str,
    key: str,
    pad_id: int,
    dtype: str = "<u2",
    sequence_tokens: int = 2048,
    shard_sequences: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write `(doc_id, ids)` rows as training shards to an empty `folder` and return the index.

    Documents are concatenated in `doc_id` order and split into sequences; only the last is padded.
    `key` seeds the assignment of sequences to slots. The index has one row per slot, with its
    `shard`, `byte_offset`, unshuffled `sequence_id`, `n_tokens` excluding padding, `crc32` checksum
    and `doc_ids`. The same input and key produce byte-identical shards on any cluster.

    Shards are written in `waves` passes, so each shuffle holds only that pass's token IDs.
    Each shard is committed by rename, and task retries are idempotent.

    Rows with null or empty `ids` are skipped, a null `doc_id` sorts first, duplicate rows are
    preserved, and long documents span as many sequences as needed. Other columns are ignored.
    Empty input produces a manifest with no shards.
    """
    spark = encoded_df.sparkSession
    target = Folder(spark, folder)
    if target.entry_count():
        raise FileExistsError(f"{target.uri} is not empty")
    target.child("index").create()
    with Workspace() as workspace:
        with Workspace() as layout_workspace:
            stream = build_token_stream(encoded_df, dtype, keep=layout_workspace.keep)
            n_sequences = -(-stream.n_tokens // sequence_tokens)
            manifest = Manifest(
                n_sequences, sequence_tokens, shard_sequences, dtype, pad_id
            )
            pieces_df = _with_slots(
                stream.pieces(sequence_tokens, dtype), manifest, key
            )
            pieces_df = workspace.keep(
                pieces_df.withColumn("wave", F.col("shard") % waves), "wave"
            )
        for wave in range(min(waves, manifest.n_shards)):
            partitioned_df = pieces_df.filter(F.col("wave") == wave).repartitionByRange(
                "shard"
            )
            index_df = _write_ranges(partitioned_df, target.uri, manifest)
            with eager_shuffle_cleanup(spark):
                index_df.write.parquet(f"{target.uri}/index", mode="append")
    _publish(target.uri, "manifest.json", [json.dumps(asdict(manifest)).encode()])
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{target.uri}/index")


def read_manifest(folder: str) -> Manifest:
    fs, root = resolve_task_file_system(folder)
    with fs.open_input_file(f"{root}/manifest.json") as stream:
        return Manifest(**json.loads(stream.read()))


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Resuming takes a single seek."""
    manifest, (fs, root) = read_manifest(folder), resolve_task_file_system(folder)
    first_shard, n_skipped = divmod(
        min(first_slot, manifest.n_sequences), manifest.shard_sequences
    )
    for shard in range(first_shard, manifest.n_shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as stream:
            stream.seek(n_skipped * manifest.stride if shard == first_shard else 0)
            while record := stream.read(manifest.stride):
                yield np.frombuffer(record, manifest.dtype, manifest.sequence_tokens)


def _with_slots(pieces_df: DataFrame, manifest: Manifest, key: str) -> DataFrame:
    @F.arrow_udf("long")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        return pa.array(
            feistel_slots(sequence_ids.to_numpy(), manifest.n_sequences, key)
        )

    with_slots_df = pieces_df.select(
        assign_slots("sequence_id").alias("slot"),
        "sequence_id",
        "offset",
        "doc_id",
        "ids",
    )
    return with_slots_df.withColumn(
        "shard", F.expr(f"slot div {manifest.shard_sequences}")
    )


def _write_ranges(
    partitioned_df: DataFrame, folder: str, manifest: Manifest
) -> DataFrame:
    """Return a lazy index DataFrame that writes each partition's shard files when evaluated."""
    pad_bytes = np.array(manifest.pad_id, manifest.dtype).tobytes()

    def build_records(
        pieces: Iterator[tuple], index_rows: list[tuple]
    ) -> Iterator[bytes]:
        for (shard, slot, sequence_id), sequence_pieces in groupby(
            pieces, itemgetter(0, 1, 2)
        ):
            doc_ids, chunks = zip(*(piece[3:] for piece in sequence_pieces))
            n_tokens = sum(map(len, chunks)) // len(pad_bytes)
            record = b"".join(chunks) + pad_bytes * (
                manifest.sequence_tokens - n_tokens
            )
            byte_offset = slot % manifest.shard_sequences * manifest.stride
            index_rows.append(
                (
                    slot,
                    shard,
                    byte_offset,
                    sequence_id,
                    n_tokens,
                    zlib.crc32(record),
                    doc_ids,
                )
            )
            yield record

    def write_partition(pieces: Iterator[tuple]) -> Iterator[tuple]:
        for shard, shard_pieces in groupby(pieces, itemgetter(0)):
            index_rows: list[tuple] = []
            _publish(
                folder, _shard_name(shard), build_records(shard_pieces, index_rows)
            )
            yield from index_rows

    sorted_df = partitioned_df.sortWithinPartitions("slot", "offset")
    return map_partition_rows(
        sorted_df.select("shard", "slot", "sequence_id", "doc_id", "ids"),
        write_partition,
        _INDEX_SCHEMA,
    )


def _publish(folder: str, name: str, chunks: Iterable[bytes]) -> None:
    fs, root = resolve_task_file_system(folder)
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            stream.write(chunk)
    fs.move(temp_path, f"{root}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to each value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
