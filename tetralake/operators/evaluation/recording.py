"""Trace recording for application calls.

A *call* is a row of `trace_id`, `run_id`, `timestamp_ms`, `tags` and `inputs`. A *prediction*
transforms a DataFrame of calls into traces by adding `status`, `outputs`, `error` and `spans`.
Live traffic and evaluation runs use the same prediction.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.models.calls import ChatRequest, Model, prompt_model

NAME_TAG = "trace.name"
MODEL_TAG = "app.model"

Prediction = Callable[[DataFrame], DataFrame]


def _unchanged(calls: DataFrame) -> DataFrame:
    return calls


@dataclass(frozen=True)
class StagedPrediction:
    """A prediction that separates its joins from its model calls.

    A job that writes in batches runs `prepare` once on all calls, then `answer` on each batch of
    the result. Without batching, `balance` rebalances the prepared rows across partitions.
    """

    answer: Prediction
    prepare: Callable[[DataFrame], DataFrame] = _unchanged
    balance: Callable[[DataFrame], DataFrame] = _unchanged

    def __call__(self, calls: DataFrame) -> DataFrame:
        return self.answer(self.balance(self.prepare(calls)))


@dataclass(frozen=True)
class Span:
    """One step of a call. Its status and duration come from the model call `outcome`, if set."""

    name: str
    span_type: str
    inputs: Column
    outputs: Column
    outcome: Column | None = None


def status_of(error: Column) -> Column:
    return F.when(error.isNull(), "OK").otherwise("ERROR")


def calls_to_traces(
    completed_calls: DataFrame,
    name: str,
    outcome: Column,
    outputs: Column,
    child_spans: Sequence[Span] = (),
    model: str | None = None,
) -> DataFrame:
    """Convert completed calls to traces, each with a root span and its `child_spans`."""
    outputs = F.when(outcome["error"].isNull(), outputs)
    spans = [Span(name, "CHAIN", F.col("inputs"), outputs, outcome), *child_spans]
    tags = {NAME_TAG: name} if model is None else {NAME_TAG: name, MODEL_TAG: model}
    extra_tags = F.map_from_arrays(F.lit(list(tags)), F.lit(list(tags.values())))
    return completed_calls.select(
        "trace_id",
        "run_id",
        "timestamp_ms",
        status_of(outcome["error"]).alias("status"),
        F.map_concat("tags", extra_tags).alias("tags"),
        "inputs",
        outputs.alias("outputs"),
        outcome["error"].alias("error"),
        F.array(*(_span_record(index, span) for index, span in enumerate(spans))).alias(
            "spans"
        ),
    )


def make_python_prediction(
    function: Callable[..., Mapping[str, str]],
    name: str | None = None,
    concurrency: int = 1,
) -> Prediction:
    """Build a prediction that runs `function(**inputs)` on executors, recording errors per row."""
    name = name or function.__name__

    def run(request: ChatRequest) -> str:
        return json.dumps(dict(function(**json.loads(request.prompt))))

    def predict(calls: DataFrame) -> DataFrame:
        arguments = F.coalesce(F.to_json("inputs"), F.lit("{}"))
        outcome = prompt_model(Model(name, lambda: run, concurrency), arguments)
        completed_calls = calls.withColumn("outcome", outcome)
        outputs = F.from_json("outcome.text", "map<string, string>")
        return calls_to_traces(completed_calls, name, F.col("outcome"), outputs)

    return predict


def _span_record(index: int, span: Span) -> Column:
    """Build the struct stored for a span. Index 0 is the root and parent of all other spans."""

    def make_span_id(position: int) -> Column:
        return F.concat("trace_id", F.lit(f".{position}"))

    has_outcome = span.outcome is not None
    fields = {
        "span_id": make_span_id(index),
        "parent_id": make_span_id(0) if index else F.lit(None).cast("string"),
        "name": F.lit(span.name),
        "span_type": F.lit(span.span_type),
        "start_ms": F.col("timestamp_ms"),
        "end_ms": F.try_add(
            "timestamp_ms", span.outcome["latency_ms"] if has_outcome else F.lit(0)
        ),
        "inputs": F.to_json(span.inputs),
        "outputs": F.to_json(span.outputs),
        "status": status_of(span.outcome["error"]) if has_outcome else F.lit("OK"),
    }
    return F.struct(*(value.alias(field) for field, value in fields.items()))
