"""Encode texts with the tokenizers library, caching token ids for repeated words."""

import re
from collections.abc import Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_CACHED_WORDS, _LONGEST_CACHED = 1_300_000, 32
_WORDS_PER_CALL = 256
_SEPARATOR = b" \0 "
_PUNCTUATION_AFTER_LETTER = {
    b" .": re.compile(rb"\.(?<=[a-z]\.)"),
    b" ,": re.compile(rb",(?<=[a-z],)"),
}
# UTF-8 lead bytes of combining marks. Lowercasing a letter can change how they compose.
_COMBINING_MARK_LEAD_BYTES = (b"\xcc", b"\xcd")
_PROBE_TEXT = b" It's  OF the\n\n2 ,\twords, etc., end.'s a.b "


class WordEncoder:
    """Encodes texts as token ids packed as `dtype`, without adding special tokens.

    Some tokenizers ignore case and whitespace and never merge letters with punctuation. These are
    detected with a probe text, and their output is assembled from cached per-word token ids.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._dtype = dtype
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._case_matters = [
            *_COMBINING_MARK_LEAD_BYTES,
            *(token.content.encode().lower() for token in added_tokens),
        ]
        self._marker_ids = self._ids(_SEPARATOR)
        self._known: dict[bytes, bytes] = {}
        self._works_by_word = self._by_words([_PROBE_TEXT]) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        return (
            self._by_words(texts)
            if self._works_by_word
            else list(map(self._whole, texts))
        )

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, self._dtype)

    def _whole(self, text: bytes) -> bytes:
        return self._ids(text).tobytes()

    def _by_words(self, texts: Sequence[bytes]) -> list[bytes]:
        normalized = pa.array(list(map(self._folded, texts)), pa.binary())
        word_lists = pc.ascii_split_whitespace(normalized.view(pa.string()))
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(self._remembered(distinct_words), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, encoded_words), b""
        ).to_pylist()

    def _folded(self, text: bytes) -> bytes:
        """Lowercase and split off commas and full stops, reducing distinct words by a third."""
        normalized = text.lower()
        if any(substring in normalized for substring in self._case_matters):
            return text
        for replacement, pattern in _PUNCTUATION_AFTER_LETTER.items():
            normalized = pattern.sub(replacement, normalized)
        return normalized

    def _remembered(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > _CACHED_WORDS:
            self._known.clear()
        encoded_words = list(map(self._known.get, words))
        cache_misses = [i for i, encoded in enumerate(encoded_words) if encoded is None]
        for indices in batched(cache_misses, _WORDS_PER_CALL):
            for i, encoded in zip(indices, self._each([words[i] for i in indices])):
                encoded_words[i] = encoded
                if len(words[i]) <= _LONGEST_CACHED:
                    self._known[words[i]] = encoded
        return encoded_words

    def _each(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids from one tokenizer call, with a separator after every word.

        This costs half as much as tracking offsets. Falls back to one call per word if a word
        contains the separator's token id.
        """
        ids = self._ids(_SEPARATOR.join([*words, b""]))
        separator_positions = (
            np.flatnonzero(ids == self._marker_ids)
            if len(self._marker_ids) == 1
            else ()
        )
        if len(separator_positions) != len(words):
            return list(map(self._whole, words))
        packed = ids.tobytes()
        end_offsets = separator_positions * ids.itemsize
        return [
            packed[start:end]
            for start, end in zip(
                [0, *(end_offsets + ids.itemsize).tolist()], end_offsets.tolist()
            )
        ]
