"""Sequence packing that places similar documents next to each other in the training data.

Each document is represented as a hashed bag of tokens and reduced to a few dimensions by random
projection. A Hilbert curve then maps that space to a single locality-preserving sort key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tetralake.llm.rowwise import WorkerSingleton, flat_map_slices, utf8
from tetralake.llm.token_stream import id_dtype, build_token_stream
from tetralake.llm.word_encoder import WordEncoder


@dataclass(frozen=True)
class CurveConfig:
    """Settings for feature hashing (`buckets`) and random projection (`dimensions`, `seed`)."""

    dimensions: int = 6
    buckets: int = 1024
    seed: int = 0

    @property
    def bits(self) -> int:
        """Number of bits per axis, chosen so that a Hilbert key fits in a long."""
        return min(31, 63 // self.dimensions)

    def locator(self, vocabulary_size: int) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps a document's token ids to its Hilbert grid cell."""
        rng = np.random.RandomState(self.seed)
        token_buckets = rng.randint(self.buckets, size=vocabulary_size).astype(np.int32)
        projection = rng.standard_normal((self.buckets, self.dimensions))
        n_buckets = self.buckets
        max_coordinate = (1 << self.bits) - 1

        def compute_cell(ids: np.ndarray) -> np.ndarray:
            # Square roots of relative frequencies form a unit vector, so each projected coordinate
            # is standard normal. The logistic function scales it to the axis with no min/max pass.
            vector = np.sqrt(
                np.bincount(token_buckets[ids], minlength=n_buckets) / len(ids)
            )
            return (max_coordinate / (1 + np.exp(-1.7 * (vector @ projection)))).astype(
                np.int64
            )

        return compute_cell


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index for each row of grid coordinates (Skilling, 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    levels = range(bits - 1, -1, -1)
    for level in levels:
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
    keys = np.zeros(len(cells), np.int64)
    for level in levels:
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded as the key is built.
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def pack_along_curve(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = 4096,
    config: CurveConfig = CurveConfig(),
) -> DataFrame:
    """Tokenize `(doc_id, text)` rows, append `end_id` and pack into sequences in Hilbert order.

    Returns one row per document piece: `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`,
    `offset` and `ids` (little-endian uint32). Only the last sequence can be partially filled.

    Null or empty text produces only `end_id`, and long documents span as many sequences as needed.
    Ties are broken by `doc_id`, nulls first. Duplicate rows are packed separately, other columns
    are ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocabulary_size = (
        max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id) + 1
    )
    dtype = id_dtype(vocabulary_size - 1)
    compute_cell = config.locator(vocabulary_size)
    encoder = WorkerSingleton(
        docs.sparkSession, lambda spec: WordEncoder(spec, dtype), tokenizer_json
    )
    eos_suffix = np.array(end_id, dtype).tobytes()

    def encode_with_keys(
        doc_ids: list[int | None], texts: list[bytes]
    ) -> Iterator[tuple]:
        packed_ids = [ids + eos_suffix for ids in encoder.get().encode(texts)]
        cells = np.stack(
            [compute_cell(np.frombuffer(ids, dtype)) for ids in packed_ids]
        )
        return zip(doc_ids, hilbert_keys(cells, config.bits).tolist(), packed_ids)

    texts_df = docs.select("doc_id", utf8("text"))
    keyed_df = flat_map_slices(
        texts_df, encode_with_keys, "doc_id long, hilbert_key long, ids binary"
    )
    return build_token_stream(keyed_df, dtype, "hilbert_key").pieces(
        sequence_tokens, "<u4"
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_tokens: int, pad_id: int
) -> DataFrame:
    """Return padded sequences and document offsets as `(sequence_id, ids, doc_ids, offsets)`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
