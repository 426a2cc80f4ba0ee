"""Document quality rules and host blocking based on per-host failure rates.

Failure rates are noisy for hosts with few documents, so each rate is shrunk towards a beta prior
fitted across all hosts (empirical Bayes).
"""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.llm.rowwise import make_row_udf, utf8
from tetralake.llm.words import make_ngram_hasher, merge_spans, word_hashes
from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import materialize

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per word character.
_UNCOUNTED_BYTES = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting documents and blocking hosts.

    A host is blocked if its smoothed failure rate exceeds both `max_host_rate` and the prior mean
    by `doubt` posterior standard deviations. `prior_documents` bounds the prior strength, expressed
    as an equivalent number of documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.4
    max_dup_line_share: float = 0.5
    max_host_rate: float = 0.5
    doubt: float = 2.0
    prior_documents: tuple[float, float] = (2.0, 1000.0)

    def base_failed(self) -> Column:
        """Return a predicate for documents that are too short or too repetitive."""
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def failed(self) -> Column:
        """Return a predicate for documents that fail the base, symbol or duplicate-line rules."""
        too_many_symbols = F.col("n_symbols") > self.max_symbols_per_word * F.col(
            "n_words"
        )
        too_many_dup_lines = F.col("n_dup_lines") > self.max_dup_line_share * F.col(
            "n_lines"
        )
        return self.base_failed() | too_many_symbols | too_many_dup_lines


def evaluate_document_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each `(doc_id, text, <host>)` row.

    Returns `doc_id`, the `SIGNALS`, `base_failed`, `failed` (any rule), `host`, the smoothed
    `host_rate`, `host_blocked` and `kept` (the document passed and its host is not blocked).

    Null text has no words and fails; long text is not truncated. Documents with a null host have
    a null rate and are never blocked. Null doc ids are preserved, duplicate rows are counted
    separately, other columns are ignored, and empty input returns no rows.
    """
    results_df = _apply_quality_rules(
        docs, F.col("doc_id"), host, rules
    ).withColumnRenamed("carried", "doc_id")
    joined_df = skew_join(
        results_df, evaluate_host_quality(results_df, rules), ["host"], "left"
    )
    joined_df = joined_df.fillna({"host_blocked": False})
    joined_df = joined_df.withColumn("kept", ~F.col("failed") & ~F.col("host_blocked"))
    result_cols = ("base_failed", "failed", "host", "host_rate", "host_blocked", "kept")
    return joined_df.select("doc_id", *SIGNALS, *result_cols)


def filter_quality_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that `evaluate_document_quality` marks as `kept`, unchanged."""
    results_df = _apply_quality_rules(docs, F.struct("*"), host, rules)
    # Materialize the blocked hosts so their size is known. If small, the text is not shuffled.
    blocked_df = materialize(
        evaluate_host_quality(results_df, rules).filter("host_blocked").select("host")
    )
    return skew_join(
        results_df.filter("NOT failed"), blocked_df, ["host"], "anti"
    ).select("carried.*")


def evaluate_host_quality(
    results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate `(host, failed)` rows to `(host, documents, failures, host_rate, host_blocked)`."""
    agg_exprs = (
        F.count("*").alias("documents"),
        F.count_if("failed").alias("failures"),
    )
    hosts_df = materialize(
        results_df.filter("host IS NOT NULL").groupBy("host").agg(*agg_exprs)
    )
    prior_mean, prior_strength = fit_beta_prior(hosts_df, *rules.prior_documents)
    posterior_strength = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.doubt * F.sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    is_blocked = lower_bound > max(rules.max_host_rate, prior_mean)
    return hosts_df.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def fit_beta_prior(
    hosts_df: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The expected
    sampling variance is subtracted from the observed variance of the failure rates.
    """
    rate = F.col("failures") / F.col("documents")
    moments_df = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, mean_inv_count = (value or 0.0 for value in moments_df.first())
    max_var = mean * (1 - mean)
    excess_var = variance - max_var * mean_inv_count
    if excess_var <= 0 or mean_inv_count >= 1:
        return mean, max_strength
    return mean, min(
        max(max_var * (1 - mean_inv_count) / excess_var - 1, min_strength), max_strength
    )


def compute_text_signals(text: Column | str) -> Column:
    """Compute the quality `SIGNALS` as a struct column.

    In order, the fields count words, code points in words, the symbols `#*$%&|<>`, non-blank lines
    that duplicate an earlier line, words covered by a repeated 5-gram, and non-blank lines.
    """
    hash_ngrams = make_ngram_hasher(_REPEAT_WINDOW)

    def compute_signals(content: bytes) -> tuple[int, ...]:
        words = content.split()
        lines = [line for line in content.split(b"\n") if line.strip()]
        return (
            len(words),
            len(content.translate(None, _UNCOUNTED_BYTES)),
            len(content) - len(content.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_repeated_words(words, hash_ngrams),
            len(lines),
        )

    return make_row_udf(compute_signals, ", ".join(f"{name} long" for name in SIGNALS))(
        utf8(text)
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough_col: Column, host: str, rules: QualityRules
) -> DataFrame:
    signals_df = docs.select(
        passthrough_col.alias("carried"),
        F.col(host).cast("string").alias("host"),
        compute_text_signals("text").alias("signals"),
    )
    return materialize(signals_df.select("carried", "host", "signals.*")).withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.failed()}
    )


def _count_repeated_words(words: list[bytes], hash_ngrams: Callable) -> int:
    """Count words in repeated n-grams, finding candidates by hash and verifying them exactly."""
    if len(words) <= _REPEAT_WINDOW:
        return 0
    hashes = hash_ngrams(word_hashes(words))
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    starts = np.flatnonzero(np.isin(hashes, duplicate_hashes)).tolist()
    counts = Counter(tuple(words[start : start + _REPEAT_WINDOW]) for start in starts)
    spans = ((start, start + _REPEAT_WINDOW) for start in starts)
    repeated_spans = merge_spans(
        span for span in spans if counts[tuple(words[slice(*span)])] > 1
    )
    return sum(end - start for start, end in repeated_spans)
