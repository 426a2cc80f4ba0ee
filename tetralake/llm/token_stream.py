"""Concatenate encoded documents and split the token stream into fixed-length sequences."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.llm.rowwise import flat_map_rows
from tetralake.operators.relational import with_running_total
from tetralake.sources.scratch import materialize

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
            ids binary"""


def id_dtype(max_token_id: int) -> str:
    """Return little-endian uint16 if it can hold `max_token_id`, otherwise uint32."""
    return "<u2" if max_token_id < 2**16 else "<u4"


@dataclass(frozen=True)
class TokenStream:
    """Documents as `(doc_id, position, ids)` rows, where `position` is the global token offset."""

    documents: DataFrame
    dtype: str
    n_tokens: int

    def pieces(self, sequence_tokens: int, dtype: str) -> DataFrame:
        """Split documents at sequence boundaries into one row per piece, casting `ids` to `dtype`.

        `start` is the piece's token offset in its document, and `offset` is its token offset in
        the sequence. Every sequence except the last is full.
        """
        source_dtype = self.dtype

        def split_document(
            doc_id: int | None, position: int, packed_ids: bytes
        ) -> Iterator[tuple]:
            ids = np.frombuffer(packed_ids, source_dtype)
            start = 0
            while start < len(ids):
                sequence_id, offset = divmod(position + start, sequence_tokens)
                piece = ids[start : start + sequence_tokens - offset].astype(dtype)
                yield doc_id, start, len(piece), len(
                    ids
                ), sequence_id, offset, piece.tobytes()
                start += len(piece)

        return flat_map_rows(self.documents, split_document, _PIECE_SCHEMA)


def build_token_stream(
    encoded_df: DataFrame,
    dtype: str,
    *order_by: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> TokenStream:
    """Concatenate `(doc_id, ids)` rows into a token stream sorted by the `order_by` columns.

    Ties are broken by `doc_id` (nulls first) and then by content hash, so the stream is independent
    of input partitioning. Only the lengths are sorted; the token IDs are shuffled at most once.
    """
    derived_columns = {
        "length": F.expr(f"length(ids) div {np.dtype(dtype).itemsize}"),
        "content": F.xxhash64("ids"),
        # A unique row ID lets even duplicate rows be distributed across range partitions.
        "row": F.monotonically_increasing_id(),
    }
    non_empty_df = encoded_df.select("doc_id", "ids", *order_by).filter(
        F.length("ids") > 0
    )
    materialized_df = keep(non_empty_df.withColumns(derived_columns))
    sort_keys = (*order_by, "doc_id", "content", "row")
    positions_df = with_running_total(
        materialized_df.drop("ids"), "position", "length", *sort_keys
    )
    joined_df = materialized_df.join(positions_df.select("row", "position"), "row")
    n_tokens = materialized_df.agg(F.sum("length")).first()[0] or 0
    return TokenStream(joined_df.select("doc_id", "position", "ids"), dtype, n_tokens)
