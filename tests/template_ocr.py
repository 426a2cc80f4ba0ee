"""A minimal template-matching OCR engine for tests, limited to clean print in a known typeface."""

from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np

from tetralake.operators.documents.ocr import Engine, Word, split_where


def template_engine(glyphs: Mapping[str, np.ndarray]) -> Engine:
    """Build a baseline OCR engine for clean, non-touching printed characters in a known typeface.

    `glyphs` maps each character to a binary mask of full line height. Lines are segmented at blank
    rows and characters at blank columns, then each character is matched to the nearest template.
    """
    characters = list(glyphs)
    templates = np.array([_extract_glyph_features(mask) for mask in glyphs.values()])

    def create_recogniser() -> Callable[[np.ndarray], list[Word]]:
        @lru_cache(maxsize=100_000)
        def match_glyph(column_bytes: bytes, height: int) -> tuple[str, float]:
            mask = np.frombuffer(column_bytes, bool).reshape(-1, height).T
            distances = np.abs(templates - _extract_glyph_features(mask)).mean(axis=1)
            return characters[distances.argmin()], max(
                1 - 2 * float(distances.min()), 0
            )

        def recognise_line(mask: np.ndarray, top: int) -> Iterator[Word]:
            column_bytes, height = mask.T.tobytes(), len(mask)
            glyph_spans = _find_runs(mask.any(axis=0))
            for word in split_where(
                glyph_spans, lambda prev, span: span[0] - prev[1] > height / 2
            ):
                matches = [
                    match_glyph(column_bytes[start * height : end * height], height)
                    for start, end in word
                ]
                text, scores = zip(*matches)
                yield Word(
                    "".join(text),
                    word[0][0],
                    top,
                    word[-1][1],
                    top + height,
                    min(scores),
                )

        def recognise(image: np.ndarray) -> list[Word]:
            mask = image < 128
            lines = (
                recognise_line(mask[top:bottom], top)
                for top, bottom in _find_runs(mask.any(axis=1))
            )
            return [word for line in lines for word in line]

        return recognise

    return create_recogniser


def _find_runs(mask: np.ndarray) -> list[list[int]]:
    """Return the half-open `[start, end)` range of each run of true values."""
    padded = np.concatenate(([False], mask, [False]))
    return np.flatnonzero(padded[1:] != padded[:-1]).reshape(-1, 2).tolist()


def _extract_glyph_features(mask: np.ndarray, size: int = 15) -> np.ndarray:
    """Resize the mask to a square, flatten it and append its aspect ratio `size` times."""
    rows, columns = (np.arange(size) * length // size for length in mask.shape)
    return np.append(
        mask[np.ix_(rows, columns)], [mask.shape[1] / mask.shape[0]] * size
    )
