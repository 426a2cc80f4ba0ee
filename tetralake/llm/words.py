"""Word and n-gram hashing utilities. Words are split on ASCII whitespace, as by `bytes.split`."""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# Characters with the Unicode White_Space property, which \s matches in tokenizer patterns.
_SPACE_CODES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B))
UNICODE_SPACE = "".join(
    map(chr, (*_SPACE_CODES, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def make_ngram_hasher(size: int) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps word hashes to one 64-bit hash per n-gram of `size` words.

    Non-empty input with fewer than `size` words is treated as a single n-gram.
    """
    weights = word_hashes(
        [b"place %d" % position for position in range(size)]
    ) | np.uint64(1)
    return lambda hashes: np.correlate(hashes, weights[: len(hashes)])


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open `spans` and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged
