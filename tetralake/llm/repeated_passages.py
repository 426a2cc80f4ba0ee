"""Remove passages repeated anywhere in a corpus using sharded Aho-Corasick automata.

1. Compute each word window's *anchor* (minimizer): the minimum hash of its n-grams, where n is half
   the window size. Identical windows have the same anchor, and about ten adjacent windows share
   one, so counting anchors cheaply filters out most of the corpus.
2. Extract consecutive windows with a repeated anchor as *segments*, sharded by anchor.
3. Within each shard, compare the distinct segments word for word to confirm repeated *passages*.
4. Compile each shard's passages into an automaton and scan that shard's segments from all
   documents to locate every occurrence.

Each document is scanned only by automata that can match it, so the work is linear in corpus size.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise, product
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.llm.rowwise import flat_map_rows, make_row_udf, utf8
from tetralake.llm.words import make_ngram_hasher, merge_spans, word_hashes
from tetralake.operators.relational import skew_join, salt_groups
from tetralake.sources.scratch import Workspace, materialize


def remove_repeated_passages(
    docs_df: DataFrame, window: int = 35, shard_stretches: int = 4096
) -> DataFrame:
    """Remove every word in `text` that belongs to a repeated sequence of `window` words.

    A sequence is repeated if it also starts at any other position, including in the same text.
    Repeats are detected on the original input, and all occurrences are removed. Whitespace after
    a removed word is also removed; the rest of the text is unchanged. Adds `n_words` (before
    removal), `n_removed`, and `removed_spans` (zero-based, half-open `(start, end)` word ranges).

    `shard_stretches` is the approximate number of segments per automaton and only affects memory.

    Null text stays null and has zero words, and long text is searched in full. Duplicate rows
    count as repeats of each other. Other columns, including IDs, pass through unchanged unless an
    added column of the same name overwrites them. Empty input produces empty output.
    """
    spans_df = _find_repeated_spans(
        docs_df.select(_text_digest(), "text"), _TextWindows(window), shard_stretches
    )
    keyed_df = docs_df.select(_text_digest(), F.struct("*").alias("columns"))
    remove_spans_udf = make_row_udf(
        _remove_spans,
        "n_words long, spans array<struct<start long, end long>>, text binary",
    )
    result = remove_spans_udf(utf8("columns.text"), "spans").alias("cut")
    cleaned_df = skew_join(keyed_df, spans_df, ["digest"], "left").select(
        "columns", result
    )
    zero = F.lit(0).cast("long")
    updates = {
        "text": F.coalesce(F.col("cut.text").cast("string"), "columns.text"),
        "n_words": F.col("cut.n_words"),
        "n_removed": F.aggregate(
            "cut.spans", zero, lambda acc, span: acc + span.end - span.start
        ),
        "removed_spans": F.col("cut.spans"),
    }
    columns = F.col("columns")
    for name, value in updates.items():
        columns = columns.withField(name, value)
    return cleaned_df.select(columns.alias("columns")).select("columns.*")


class _TextWindows:
    """Extracts anchors and segments from the sliding word windows of a text."""

    def __init__(self, words: int):
        self.words, ngram_size = words, (words + 1) // 2
        self._grams_per_window = words - ngram_size + 1
        self._gram_hashes = make_ngram_hasher(ngram_size)
        self._window_hashes = make_ngram_hasher(words)

    def anchors(self, text: bytes) -> np.ndarray:
        """Return the n-gram hash at each position where it is the minimum of some window."""
        hashes = word_hashes(text.split())
        if len(hashes) < self.words:
            return np.empty(0, np.int64)
        ngram_hashes = self._gram_hashes(hashes)
        padding = np.zeros(self._grams_per_window - 1, np.uint64)
        window_mins = np.concatenate(
            [padding, self._sliding(np.minimum, ngram_hashes), padding]
        )
        return ngram_hashes[
            self._sliding(np.maximum, window_mins) == ngram_hashes
        ].view(np.int64)

    def stretches(
        self, text: bytes, repeated_anchors: set[int], hot_anchors: list[int]
    ) -> Iterator[tuple]:
        """Yield `(route, start, words)` segments of consecutive windows sharing a repeated anchor.

        `route` is the shard key, normally the anchor. A hot anchor would overload its shard, so
        each of its windows is keyed by its own hash instead. Identical windows always get the
        same shard key.
        """
        words = text.split()
        hashes = word_hashes(words)
        max_windows = self._grams_per_window
        shard_keys = anchors = self._sliding(
            np.minimum, self._gram_hashes(hashes)
        ).view(np.int64)
        if hot_anchors:
            window_hashes = self._window_hashes(hashes).view(np.int64)
            shard_keys = np.where(np.isin(anchors, hot_anchors), window_hashes, anchors)
        boundaries = np.flatnonzero(shard_keys[1:] != shard_keys[:-1]) + 1
        for first, end in pairwise([0, *boundaries.tolist(), len(shard_keys)]):
            for start in (
                range(first, end, max_windows)
                if anchors.item(first) in repeated_anchors
                else ()
            ):
                stop = min(start + max_windows, end) + self.words - 1
                yield shard_keys.item(first), start, b" ".join(words[start:stop])

    def _sliding(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        width = 1
        while step := min(width, self._grams_per_window - width):
            values = reducer(values[:-step], values[step:])
            width = width + step
        return values


def _text_digest() -> Column:
    return F.unhex(F.sha2(utf8("text"), 256)).alias("digest")


def _find_repeated_spans(
    texts_df: DataFrame, windows: _TextWindows, shard_stretches: int
) -> DataFrame:
    """Return `(digest, spans)` for texts with repeats, searching each distinct text only once."""
    with Workspace() as workspace:
        anchors = make_row_udf(windows.anchors, "array<long>")(utf8("text")).alias(
            "anchors"
        )
        distinct_df = texts_df.select("digest", anchors).groupBy("digest")
        distinct_df = distinct_df.agg(
            F.count("*").alias("copies"), F.first("anchors").alias("anchors")
        )
        distinct_df = workspace.keep(
            distinct_df.withColumn("text_id", F.monotonically_increasing_id())
        )
        candidates_df = workspace.advance(
            distinct_df, _find_candidate_texts(distinct_df, shard_stretches)
        )
        segments_df = workspace.keep(
            _extract_segments(texts_df, candidates_df, windows)
        )
        shard = F.pmod(
            F.xxhash64("route"), F.lit(segments_df.count() // shard_stretches + 1)
        )
        segments_df = segments_df.withColumn("shard", shard).drop("route")
        passages_df = workspace.keep(
            _confirm_repeated_passages(segments_df, windows.words)
        )
        matches_df = _locate_occurrences(
            segments_df.drop("copies"), passages_df, 2 * shard_stretches
        )
        spans_df = matches_df.groupBy("text_id").agg(
            F.collect_list(F.array("start", "end")).alias("spans")
        )
        return materialize(
            spans_df.join(candidates_df, "text_id").select("digest", "spans")
        )


def _find_candidate_texts(distinct_df: DataFrame, skew_threshold: int) -> DataFrame:
    """Return texts with repeated anchors, listing them in `recurring` and hot ones in `crowded`."""
    postings_df = distinct_df.select(
        "text_id", "copies", F.explode("anchors").alias("anchor")
    )
    anchor_aggs = F.sum("copies").alias("occurrences"), (
        F.count("*") > skew_threshold
    ).alias("is_crowded")
    repeated_df = (
        postings_df.groupBy("anchor").agg(*anchor_aggs).filter("occurrences > 1")
    )
    text_aggs = (
        F.collect_set("anchor").alias("recurring"),
        F.collect_set(F.when(F.col("is_crowded"), F.col("anchor"))).alias("crowded"),
    )
    per_text_df = (
        skew_join(postings_df, repeated_df, ["anchor"])
        .groupBy("text_id")
        .agg(*text_aggs)
    )
    return per_text_df.join(
        distinct_df.select("text_id", "digest", "copies"), "text_id"
    )


def _extract_segments(
    texts_df: DataFrame, candidates_df: DataFrame, windows: _TextWindows
) -> DataFrame:
    def segment_text(
        text_id: int,
        copies: int,
        text: bytes,
        repeated_anchors: list,
        hot_anchors: list,
    ):
        for segment in windows.stretches(text, set(repeated_anchors), hot_anchors):
            yield text_id, copies, *segment

    deduped_df = skew_join(
        texts_df, candidates_df.select("digest"), ["digest"], "semi"
    ).dropDuplicates(["digest"])
    joined_df = deduped_df.join(candidates_df, "digest")
    return flat_map_rows(
        joined_df.select("text_id", "copies", utf8("text"), "recurring", "crowded"),
        segment_text,
        "text_id long, copies long, route long, start long, words binary",
    )


def _confirm_repeated_passages(segments_df: DataFrame, window: int) -> DataFrame:
    """Return `(shard, passage)` for each maximal segment span in which every window is repeated."""

    def find_passages(shard: pa.Table) -> pa.Table:
        segments = [tuple(words.split()) for words in shard["words"].to_pylist()]
        ngrams = [
            [seg[i : i + window] for i in range(len(seg) - window + 1)]
            for seg in segments
        ]
        counts = Counter(chain.from_iterable(ngrams))
        passages = set()
        for words, segment_ngrams, copies in zip(
            segments, ngrams, shard["copies"].to_pylist()
        ):
            start = 0
            for is_repeated, group in groupby(
                segment_ngrams, lambda ngram: copies > 1 or counts[ngram] > 1
            ):
                first, start = start, start + len(list(group))
                if is_repeated:
                    passages.add(b" ".join(words[first : start + window - 1]))
        shard_ids = pa.repeat(shard["shard"][0], len(passages))
        return pa.table(
            {"shard": shard_ids, "passage": pa.array(sorted(passages), pa.binary())}
        )

    distinct_df = segments_df.groupBy("shard", "words").agg(
        F.sum("copies").alias("copies")
    )
    return distinct_df.groupBy("shard").applyInArrow(
        find_passages, "shard long, passage binary"
    )


def _locate_occurrences(
    segments_df: DataFrame, passages_df: DataFrame, max_group_size: int
) -> DataFrame:
    """Return `(text_id, start, end)` for every passage occurrence.

    Skewed shards are salted across several tasks, each of which compiles the shard's automaton.
    """

    def scan_segments(segments: pa.Table, passages: pa.Table) -> pa.Table:
        matches = []
        if len(segments) and len(passages):
            find_occurrences = _build_automaton(passages["passage"].to_pylist())
            columns = (
                segments[name].to_pylist() for name in ("text_id", "start", "words")
            )
            for text_id, start, words in zip(*columns):
                spans = merge_spans(find_occurrences(words))
                matches += [
                    (text_id, start + first, start + end) for first, end in spans
                ]
        columns = np.array(matches, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), ["text_id", "start", "end"])

    salted_dfs = salt_groups(segments_df, passages_df, ["shard"], max_group_size)
    left, right = (df.groupBy("shard", "slice") for df in salted_dfs)
    return left.cogroup(right).applyInArrow(
        scan_segments, "text_id long, start long, end long"
    )


def _build_automaton(
    passages: list[bytes],
) -> Callable[[bytes], Iterable[tuple[int, int]]]:
    """Return a function that yields the word spans of all occurrences of `passages` in a text.

    Each word is encoded as two characters from disjoint alphabets. This shrinks the automaton to
    a third of the size and prevents matches from starting or ending inside a word.
    """
    passage_words = [passage.split() for passage in passages]
    vocabulary = dict.fromkeys(chain.from_iterable(passage_words))
    alphabet_size = isqrt(len(vocabulary)) + 1
    symbols = [chr(code) for code in range(2, 2 + 2 * alphabet_size)]
    word_codes = map("".join, product(symbols[:alphabet_size], symbols[alphabet_size:]))
    encode_word = defaultdict(
        lambda: "\x01\x01", zip(vocabulary, word_codes)
    ).__getitem__
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for words in passage_words:
        automaton.add_word("".join(map(encode_word, words)))
    automaton.make_automaton()

    def find_occurrences(text: bytes) -> Iterator[tuple[int, int]]:
        for last, length in automaton.iter("".join(map(encode_word, text.split()))):
            yield (last + 1 - length) // 2, (last + 1) // 2

    return find_occurrences


def _remove_spans(
    text: bytes, spans: list[list[int]] | None
) -> tuple[int, list, bytes | None]:
    """Return the word count, merged spans, and text with the spans removed (None if unchanged)."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 0x20) | (
        (byte_values >= 0x09) & (byte_values <= 0x0D)
    )
    word_starts = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    if not spans:
        return len(word_starts), [], None
    merged = merge_spans(spans)
    bounds = [
        0,
        *np.append(word_starts, len(text))[np.ravel(merged)].tolist(),
        len(text),
    ]
    return (
        len(word_starts),
        merged,
        b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2])),
    )
