"""Compute exact token counts for every prefix of a text with a byte-level BPE tokenizer.

Encoding a prefix is not the same as truncating the full encoding: appending a character can merge
tokens and lower the count. However, a token sequence is a valid BPE encoding if and only if every
adjacent pair is (Berglund and van der Merwe, 2023). The last token of a prefix is therefore the
only one compatible with the last token of the preceding text, and `count[end] = count[start] + 1`.

Counts are delta-encoded in `steps`, as one signed byte per character. Downstream truncation and
token budget queries only need a cumulative sum, not a tokenizer.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import accumulate
from operator import sub
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tetralake.llm.rowwise import WorkerSingleton, flat_map_rows, make_row_udf, utf8
from tetralake.llm.words import UNICODE_SPACE

_MEMO_ENTRIES, _LONGEST_KEY = 800_000, 32
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_PLAIN_WORD = re.compile(f" [{_LATIN_LETTERS}]++")
# Matches whitespace and the following word; a comma or period after a plain word is split off.
# The tokenizer splits each chunk the same way regardless of context.
_CHUNK = re.compile(
    f"{_PLAIN_WORD.pattern}(?=[ .,])|[{UNICODE_SPACE}]*+[^{UNICODE_SPACE}]++|[{UNICODE_SPACE}]+"
)
_CONTRACTION_START = re.compile("'(?=re|ve|ll)")


def prefix_token_counts(
    docs_df: DataFrame, tokenizer_path: str, budget: int | None = None
) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens, steps, chars_within_budget)` per `(doc_id, text)` row.

    `chars_within_budget` equals `longest_prefix_within` for `budget`, or null if none is given.

    No special tokens are added, and a special token in the text counts as one token, matching the
    tokenizer's default. Null text is treated as empty, long text is not truncated, and invalid
    UTF-8 is decoded as U+FFFD. Null IDs and duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _require_byte_level(json.loads(tokenizer_json))
    counter = WorkerSingleton(docs_df.sparkSession, _PrefixCounter, tokenizer_json)

    def count_tokens(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        steps = counter.get().steps(text.decode(errors="replace"))
        yield doc_id, len(text), _total_tokens(steps), steps, _longest_prefix_length(
            steps, budget
        )

    schema = "doc_id long, n_bytes long, n_tokens long, steps binary, chars_within_budget long"
    return flat_map_rows(docs_df.select("doc_id", utf8("text")), count_tokens, schema)


def tokens_in_prefix(steps: Column | str, n_chars: Column | int) -> Column:
    """Count the tokens in the first `n_chars` characters, encoded alone. Propagates nulls."""

    def count_tokens(deltas: bytes | None, length: int | None) -> int | None:
        return (
            None
            if None in (deltas, length)
            else _total_tokens(deltas[: max(length, 0)])
        )

    return make_row_udf(count_tokens, "long")(steps, F.lit(n_chars).alias("chars"))


def longest_prefix_within(steps: Column | str, budget: Column | int) -> Column:
    """Return the character count of the longest prefix within `budget` tokens. Propagates nulls."""
    return make_row_udf(_longest_prefix_length, "long")(
        steps, F.lit(budget).alias("budget")
    )


class _BoundedCache(dict):
    """Memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self._compute(key)
        if len(key) <= _LONGEST_KEY:
            self[key] = value
        return value


class _PrefixCounter:
    def __init__(self, tokenizer_json: str):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = tokenizer.model
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = frozenset(tokenizer.get_vocab(with_added_tokens=False))
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(special_patterns) or "(?!)")
        self._as_bytes = {
            ord(char): self._split(char)[0][0] for char in f" {_LATIN_LETTERS}"
        }
        self._chunks, self._may_follow = _BoundedCache(
            self._chunk_steps
        ), _BoundedCache(self._stay_apart)

    def steps(self, text: str) -> bytes:
        parts, start = [], 0
        for match in self._special.finditer(text):
            # A special token is encoded as ordinary text until its last character completes it.
            deltas = self._ordinary_steps(text[start : match.end() - 1])
            parts += [
                deltas,
                array("b", [1 - _total_tokens(deltas[match.start() - start :])]),
            ]
            start = match.end()
        return b"".join([*parts, self._ordinary_steps(text[start:])])

    def _ordinary_steps(self, text: str) -> bytes:
        return b"".join(map(self._chunks.__getitem__, _CHUNK.findall(text)))

    def _chunk_steps(self, chunk: str) -> bytes:
        if _PLAIN_WORD.fullmatch(chunk):
            counts = _counts_at_char_boundaries(
                self._piece_counts(chunk.translate(self._as_bytes), 0), chunk
            )
        else:
            counts = self._mixed_counts(chunk)
        return array("b", map(sub, counts[1:], counts)).tobytes()

    def _mixed_counts(self, chunk: str) -> list[int]:
        """Return prefix token counts for a chunk that may be pre-tokenized into several pieces."""
        counts = [0]
        for piece, _ in self._split(chunk):
            counts[-1:] = self._piece_counts(piece, counts[-1])
        counts = _counts_at_char_boundaries(counts, chunk)
        # Two kinds of prefix are pre-tokenized differently from the full chunk: the entire leading
        # whitespace becomes one piece, and a contraction missing its last letter becomes two.
        whitespace_len = len(chunk) - len(chunk.lstrip(UNICODE_SPACE))
        if 1 < whitespace_len < len(chunk):
            counts[whitespace_len] = _total_tokens(self._chunks[chunk[:whitespace_len]])
        for apostrophe in _CONTRACTION_START.finditer(chunk):
            counts[apostrophe.end() + 1] = counts[apostrophe.end()] + 1
        return counts

    def _piece_counts(self, piece: str, initial_count: int) -> list[int]:
        """Return the token count at each byte boundary of `piece` (one character per byte)."""
        vocabulary = self._vocabulary
        is_valid_pair = self._may_follow
        last_tokens, counts = [""], [initial_count]
        for start, token in enumerate(piece):
            while (
                token not in vocabulary or not is_valid_pair[last_tokens[start], token]
            ):
                if not start:
                    raise ValueError(f"the merges give no encoding of {token!r}")
                start -= 1
                token = piece[start] + token
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        merged = [token.value for token in self._model.tokenize("".join(pair))]
        return merged == [token for token in pair if token]


def _counts_at_char_boundaries(counts: list[int], text: str) -> list[int]:
    """Select the byte-boundary token counts that fall on character boundaries in `text`."""
    if text.isascii():
        return counts
    return [
        counts[end] for end in accumulate(map(len, map(str.encode, text)), initial=0)
    ]


def _longest_prefix_length(steps: bytes | None, budget: int | None) -> int | None:
    if None in (steps, budget):
        return None
    within_budget = np.flatnonzero(
        np.frombuffer(steps, np.int8).cumsum(dtype=np.int32) <= budget
    )
    return int(within_budget[-1]) + 1 if len(within_budget) else 0


def _total_tokens(steps: bytes) -> int:
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    options_ok = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    component_types = config["model"].get("type"), pre_tokenizer.get("type")
    if (
        component_types != ("BPE", "ByteLevel")
        or not options_ok
        or config.get("normalizer")
    ):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without a normalizer"
        )
