"""Search traces and report on their volume, cost and latency.

Trace rows are wide and may be delivered more than once. Each report selects the few columns it
needs before deduplicating, so only narrow rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tetralake.functions.dates import lookback_cutoff, to_utc_date
from tetralake.functions.strict_json import parse_strict_json
from tetralake.operators.evaluation.recording import MODEL_TAG, NAME_TAG
from tetralake.operators.relational import skew_join

_USAGE = StructType().add("input_tokens", LongType()).add("output_tokens", LongType())
_MODEL_INPUTS = StructType().add("model", StringType())
_MODEL_OUTPUTS = StructType().add("finish_reason", StringType()).add("usage", _USAGE)


def tag(key: str) -> Column:
    return F.col("tags")[key]


def trace_day() -> Column:
    return to_utc_date(F.col("timestamp_ms")).alias("day")


def filter_by_application(
    traces: DataFrame, name: str, status: str = "OK"
) -> DataFrame:
    """Return the traces with the given name tag and status."""
    return traces.filter((F.col("status") == status) & (tag(NAME_TAG) == name))


def filter_recent(
    traces: DataFrame, lookback_minutes: int, now_ms: int | None = None
) -> DataFrame:
    """Return traces strictly after the lookback cutoff. The filter is pushed down to the scan."""
    return traces.filter(
        F.col("timestamp_ms") > lookback_cutoff(lookback_minutes, now_ms)
    )


def with_feedback(traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add `num_assessments` and a `feedback` array. `traces` must be unique by `trace_id`."""
    fields = "assessment_id", "scorer", "assessor", "passed", "rationale", "error"
    entries = assessments.select("trace_id", F.struct(*fields).alias("entry"))
    feedback_by_trace = (
        skew_join(entries, traces.select("trace_id"), ["trace_id"], "left_semi")
        .groupBy("trace_id")
        .agg(F.sort_array(F.collect_set("entry")).alias("feedback"))
    )
    feedback = F.coalesce("feedback", F.array())
    return traces.join(feedback_by_trace, "trace_id", "left").select(
        *traces.columns,
        F.size(feedback).alias("num_assessments"),
        feedback.alias("feedback"),
    )


def aggregate_token_usage(traces: DataFrame) -> DataFrame:
    """Count model calls, tokens and calls that hit the token limit, per day and model."""
    spans = _explode_spans(traces, ("span_type", "inputs", "outputs"), trace_day())
    calls = spans.filter("span_type = 'CHAT_MODEL'").select(
        "trace_id",
        "nth",
        "day",
        parse_strict_json(F.col("inputs"), _MODEL_INPUTS)["model"].alias("model"),
        parse_strict_json(F.col("outputs"), _MODEL_OUTPUTS).alias("reply"),
    )
    return (
        calls.distinct()
        .groupBy("day", "model")
        .agg(
            F.count("*").alias("calls"),
            *(
                F.expr(f"coalesce(sum(reply.usage.{name}), 0) AS {name}")
                for name in _USAGE.names
            ),
            F.expr("count_if(reply.finish_reason = 'length') AS capped_calls"),
        )
    )


def compute_latency_quantiles(
    traces: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Count finished spans and approximate their latency percentiles, per model and span type."""
    spans = _explode_spans(
        traces, ("span_type", "start_ms", "end_ms"), tag(MODEL_TAG).alias("model")
    )
    finished = spans.withColumn("latency", F.try_subtract("end_ms", "start_ms")).filter(
        "latency >= 0"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("latency", probabilities, round(1 / rank_error))
    return (
        finished.drop("start_ms", "end_ms")
        .distinct()
        .groupBy("model", "span_type")
        .agg(
            F.count("*").alias("num_spans"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def compute_health_counts(
    traces: DataFrame, window_ms: int, slide_ms: int
) -> DataFrame:
    """Count calls and errors per sliding window and `trace_name`. Expects deduplicated traces.

    Traces are pre-aggregated per slide interval, so only the counts are exploded across windows.
    """
    if window_ms % slide_ms:
        raise ValueError("the window must be a whole number of slides")
    slide_start = F.expr(
        f"try_subtract(timestamp_ms, pmod(timestamp_ms, {slide_ms})) AS slide"
    )
    return (
        traces.groupBy(slide_start, "trace_name")
        .agg(
            F.count("*").alias("num_traces"),
            F.expr("count_if(status = 'ERROR') AS errors"),
        )
        .withColumn("age", F.explode(F.lit(list(range(0, window_ms, slide_ms)))))
        .groupBy(F.try_subtract("slide", "age").alias("window_start_ms"), "trace_name")
        .agg(F.sum("num_traces").alias("num_traces"), F.sum("errors").alias("errors"))
    )


def _explode_spans(
    traces: DataFrame, fields: Sequence[str], group_col: Column
) -> DataFrame:
    """Return one row per span with `trace_id`, `group_col`, the span index `nth` and `fields`."""
    zipped = F.arrays_zip(*(F.col(f"spans.{name}").alias(name) for name in fields))
    exploded = traces.select(
        "trace_id", group_col, F.posexplode(zipped).alias("nth", "span")
    )
    return exploded.select("*", "span.*").drop("span")
