"""LLM text summarisation, either in a single call or in chunks."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tetralake.functions.text import ordered_concat
from tetralake.models.calls import Model, prompt_model
from tetralake.operators.relational import spread
from tetralake.sources.scratch import materialize

SUMMARY_INSTRUCTION = "Summarize the following document content:\n\n"


def summarise(
    documents: DataFrame,
    text_col: str,
    model: Model,
    instruction: str = SUMMARY_INSTRUCTION,
) -> DataFrame:
    """Add `prompt_chars`, `ai_summary` and `summary_error`, using one call per non-null text."""
    prompt = F.concat(F.lit(instruction), F.col(text_col))
    responses = documents.withColumns(
        {
            "prompt_chars": F.length(prompt).cast("long"),
            "outcome": prompt_model(model, prompt),
        }
    )
    result_cols = {
        "ai_summary": F.col("outcome.text"),
        "summary_error": F.col("outcome.error"),
    }
    return responses.withColumns(result_cols).drop("outcome")


def summarise_in_chunks(
    documents: DataFrame,
    model: Model,
    context_words: int,
    instruction: str | None = None,
) -> DataFrame:
    """Summarise `(doc_id, text)` rows of any length using map-reduce summarisation.

    Each text is split into chunks of `context_words` words, which are summarised in parallel. The
    summaries are concatenated and the process repeats until a single chunk remains. `instruction`
    is sent as the system message, so leave room for it in the context window. A document fails if
    any of its model calls fails or if its text stops shrinking.

    Returns `(doc_id, rounds, model_calls, ai_summary, error)`.
    """
    if context_words < 1:
        raise ValueError("context_words must be at least 1")
    pending = documents.select("doc_id", "text", F.lit(0).alias("earlier_calls"))
    results = []
    for round_num in count(1):
        chunks = spread(_split_into_chunks(pending, context_words))
        outcome = prompt_model(model, F.col("piece"), system=instruction)
        replies = materialize(chunks.withColumn("outcome", outcome).drop("piece"))
        results.append(
            replies.filter("pieces <= 1").selectExpr(
                "doc_id",
                f"{round_num - 1} + pieces AS rounds",
                "earlier_calls + pieces AS model_calls",
                "outcome.text AS ai_summary",
                "outcome.error",
            )
        )
        partial_summaries = replies.filter("pieces > 1")
        if partial_summaries.isEmpty():
            return reduce(DataFrame.union, results)
        combined = _concat_replies(partial_summaries)
        failed = combined.filter("error IS NOT NULL")
        results.append(
            failed.selectExpr(
                "doc_id", str(round_num), "earlier_calls", "NULL", "error"
            )
        )
        pending = combined.filter("error IS NULL").drop("error")


def _split_into_chunks(texts: DataFrame, max_words: int) -> DataFrame:
    """Explode texts into one row per chunk. A text with no words yields one null `piece`."""
    chunks = F.regexp_extract_all(
        "text", F.lit(rf"\S++(?:\s++\S++){{0,{max_words - 1}}}+"), 0
    )
    chunked = texts.withColumns(
        {"length_before": F.octet_length("text"), "text": chunks}
    )
    return chunked.selectExpr(
        "* EXCEPT (text)",
        "coalesce(array_size(text), 0) AS pieces",
        "posexplode_outer(text) AS (nth, piece)",
    )


def _concat_replies(replies: DataFrame) -> DataFrame:
    combined = replies.groupBy("doc_id", "length_before").agg(
        ordered_concat("outcome.text", " ", "nth").alias("text"),
        F.expr("max(earlier_calls + pieces) AS earlier_calls"),
        F.min("outcome.error").alias("error"),
    )
    not_shorter = F.octet_length("text") >= F.col("length_before")
    error = F.coalesce(
        "error", F.when(not_shorter, "the summaries are no shorter than the text")
    )
    return combined.withColumn("error", error).drop("length_before")
