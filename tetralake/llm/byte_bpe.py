"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tetralake.llm.rowwise import WorkerSingleton, flat_map_rows, utf8
from tetralake.llm.words import UNICODE_SPACE

# Pre-tokenization pattern for GPT-2 style vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches never cross the start of a whitespace run, or the position before the last character of
# a multi-character run. Splitting the text at either boundary leaves the token ids unchanged.
_WHITESPACE_RUN_START = re.compile(f"(?<![{UNICODE_SPACE}])[{UNICODE_SPACE}]")
_WHITESPACE_RUN_TAIL = re.compile(
    f"[{UNICODE_SPACE}](?=[{UNICODE_SPACE}][^{UNICODE_SPACE}])"
)


class ByteBpe:
    """Tokenizer that converts text to and from packed token ids using a `.tiktoken` rank file.

    The file is read on the driver and broadcast, so executors need no file or network access.
    Text longer than `segment_chars` is encoded in segments without affecting the ids. The first
    unused id, `vocabulary_size`, decodes to `<|endoftext|>` but is never produced from input text.
    """

    def __init__(
        self, spark: SparkSession, rank_file: str, segment_chars: int = 32_768
    ):
        lines = Path(rank_file).read_bytes().split(b"\n")
        entries = (line.rpartition(b" ") for line in lines if line.strip())
        token_ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self.vocabulary_size = max(token_ranks.values()) + 1
        self._codec = WorkerSingleton(
            spark, lambda ranks: _Codec(ranks, segment_chars), token_ranks
        )

    def encode(
        self, docs: DataFrame, dtype: str = "<u4", end_id: int | None = None
    ) -> DataFrame:
        """Encode each `(doc_id, text)` row as `(doc_id, ids)`; `ids` is a packed `dtype` array.

        Special tokens are encoded as plain text. If set, `end_id` is appended to every document.
        Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Null doc ids and
        duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
        """
        if max(self.vocabulary_size - 1, end_id or 0) > np.iinfo(dtype).max:
            raise ValueError(f"the ids do not fit {dtype}")
        codec = self._codec
        eos_suffix = np.array([] if end_id is None else [end_id], dtype)

        def encode_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
            segments = codec.get().encode(text.decode(errors="replace"))
            yield doc_id, b"".join(
                [*(segment.astype(dtype) for segment in segments), eos_suffix]
            )

        return flat_map_rows(
            docs.select("doc_id", utf8("text")), encode_row, "doc_id long, ids binary"
        )

    def decode(self, encoded_df: DataFrame, dtype: str = "<u4") -> DataFrame:
        """Decode each `(doc_id, ids)` row, returning `(doc_id, ids, decoded)`.

        `decoded` holds raw bytes because a token sequence may start or end mid-character. It is
        null if `ids` is null, is truncated mid-id or contains an out-of-vocabulary id.
        """
        codec = self._codec

        def decode_row(doc_id: int | None, ids: bytes | None) -> Iterator[tuple]:
            yield doc_id, ids, codec.get().decode(ids, dtype)

        schema = "doc_id long, ids binary, decoded binary"
        return flat_map_rows(encoded_df.select("doc_id", "ids"), decode_row, schema)


class _Codec:
    def __init__(self, ranks: dict[bytes, int], segment_chars: int):
        self._segment_chars = segment_chars
        # Text is pre-split wherever the lookahead would apply. Removing it avoids backtracking,
        # which is faster and prevents stack overflows on long whitespace runs. Register a special
        # token because tiktoken otherwise stops to check for one at every byte.
        self._encoding = tiktoken.Encoding(
            "local",
            pat_str=SPLIT_PATTERN.replace(r"|\s+(?!\S)", ""),
            mergeable_ranks=ranks,
            special_tokens={"<|endoftext|>": max(ranks.values()) + 1},
        )

    def encode(self, text: str) -> Iterator[np.ndarray]:
        start = 0
        for stop in chain(
            (match.end() for match in _WHITESPACE_RUN_TAIL.finditer(text)), [len(text)]
        ):
            while start < stop:
                boundary = _WHITESPACE_RUN_START.search(
                    text, start + self._segment_chars, stop
                )
                end = boundary.start() if boundary else stop
                yield self._encoding.encode_to_numpy(
                    text[start:end], disallowed_special=()
                )
                start = end

    def decode(self, ids: bytes | None, dtype: str) -> bytes | None:
        if ids is None or len(ids) % np.dtype(dtype).itemsize:
            return None
        token_ids = np.frombuffer(ids, dtype)
        step = self._segment_chars
        chunks = (
            token_ids[start : start + step].tolist()
            for start in range(0, len(token_ids), step)
        )
        try:
            return b"".join(map(self._encoding.decode_bytes, chunks))
        except KeyError:
            return None
