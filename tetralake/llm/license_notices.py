"""Detection of short license notices, using fuzzy matching to tolerate misspellings.

A phrase that allows `e` edits is split into `e + 1` seeds, at least one of which must match
exactly. A single pass finds all seeds, and bounded edit-distance matching then runs only at those
candidate positions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tetralake.llm.rowwise import WorkerSingleton, flat_map_rows, utf8

# Lowercase A-Z, keep ASCII alphanumerics and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())
_RESULT_SCHEMA = """doc_id long, n_words long, notices array<struct<
    label string, phrase string, edits int, word long, start long, end long>>"""


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies the license `label`, allowing up to `max_edits` character edits."""

    label: str
    phrase: str
    max_edits: int = 0


# Common license notices. Shorter phrases allow fewer edits to avoid false positives.
NOTICES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("agpl", "gnu affero general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("all-rights-reserved", "all rights reserved", 2),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return `(doc_id, n_words, notices)` for each `(doc_id, text)` row, without a shuffle.

    Matches cover whole words and ignore case and punctuation. Each has a `label`, `phrase`, number
    of `edits`, first `word` index and half-open character span `[start, end)`. Positions are
    zero-based and matches are in text order. All exact matches are returned. A fuzzy match is
    dropped if it overlaps a match of the same phrase with fewer edits, or an earlier one that ties.

    Null text is treated as empty, and long text is not truncated. Null doc ids and duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(_folded(notice.phrase)):
            raise ValueError(f"{notice} would match anything")
    scanner = WorkerSingleton(
        docs.sparkSession, _NoticeScanner, [astuple(notice) for notice in notices]
    )

    def scan_row(doc_id: int | None, text: bytes) -> Iterator[tuple]:
        yield doc_id, *scanner.get().scan(text)

    return flat_map_rows(docs.select("doc_id", utf8("text")), scan_row, _RESULT_SCHEMA)


class _PhraseMatcher:
    def __init__(self, label: str, phrase: str, max_edits: int):
        self.label = label
        self.text = _folded(phrase)
        self.max_edits = max_edits
        self._patterns = [
            regex.compile(f"(?:{regex.escape(self.text)}){{e<={edits}}}")
            for edits in range(max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield each seed with its end offset in the phrase."""
        n_seeds = self.max_edits + 1
        for start, end in pairwise(
            len(self.text) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield self.text[start:end], end

    def matches(
        self, normalized_text: str, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, edits)` for matches near the `candidate_starts` from seed hits."""
        spans = {
            (space_index + 1, end)
            for candidate_start in candidate_starts
            for space_index in self._spaces_near(normalized_text, candidate_start - 1)
            for end in self._spaces_near(
                normalized_text, space_index + 1 + len(self.text)
            )
        }
        matched_offsets: set[int] = set()
        for edits, pattern in enumerate(self._patterns):
            for start, end in sorted(spans):
                is_eligible = not edits or matched_offsets.isdisjoint(range(start, end))
                if is_eligible and pattern.fullmatch(normalized_text[start:end]):
                    matched_offsets.update(range(start, end))
                    yield start, end, edits

    def _spaces_near(self, text: str, offset: int) -> list[int]:
        window = range(
            max(0, offset - self.max_edits), min(len(text), offset + self.max_edits + 1)
        )
        return [index for index in window if text[index] == " "]


class _NoticeScanner:
    def __init__(self, notices: list[tuple]):
        self._seeds = ahocorasick.Automaton()
        for matcher in (_PhraseMatcher(*notice) for notice in notices):
            for seed, end in matcher.seeds():
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (matcher, end)])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        translated_bytes = text.translate(_NORMALIZATION_TABLE)
        words = translated_bytes.split()
        normalized_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        candidate_starts: dict[_PhraseMatcher, set[int]] = {}
        for last_index, seed_entries in (
            self._seeds.iter(normalized_text) if len(self._seeds) else ()
        ):
            for matcher, end in seed_entries:
                candidate_starts.setdefault(matcher, set()).add(last_index + 1 - end)
        matches = sorted(
            (*match, matcher.label, matcher.text)
            for matcher, starts in candidate_starts.items()
            for match in matcher.matches(normalized_text, starts)
        )
        return len(words), (
            list(_map_to_original_offsets(matches, normalized_text, translated_bytes))
            if matches
            else []
        )


def _map_to_original_offsets(
    matches: list[tuple], normalized_text: str, translated_bytes: bytes
) -> Iterator[tuple]:
    """Map offsets in `normalized_text` to word indices and character offsets in the original."""
    normalized_starts, normalized_ends = _find_word_boundaries(normalized_text)
    original_starts, original_ends = _find_word_boundaries(
        translated_bytes.decode(errors="replace")
    )
    for start, end, edits, label, phrase in matches:
        first_word = normalized_starts.searchsorted(start)
        last_word = normalized_ends.searchsorted(end)
        yield label, phrase, edits, first_word, original_starts[
            first_word
        ], original_ends[last_word]


def _find_word_boundaries(text: str) -> tuple[np.ndarray, np.ndarray]:
    in_word = np.frombuffer(text.encode("utf-32-le"), "<u4") != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2].copy(), boundaries[1::2].copy()


def _folded(phrase: str) -> str:
    return b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()).decode()
