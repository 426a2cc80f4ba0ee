"""Apply scorers to traces.

A scorer takes an evaluation *case*: a trace together with its `reply`, the `reply_tokens`, and the
`context` returned by its retriever spans. It adds a `verdict` struct column with a boolean
`passed`, which is null when there is nothing to evaluate, and any supporting evidence.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tetralake.functions.binding import let
from tetralake.functions.strict_json import parse_strict_json
from tetralake.functions.text import tokens
from tetralake.models.calls import ChatRequest, Model, prompt_model

RECORD_TAG = "record.id"
SOURCE_TAG = "record.source_trace_id"

_RETRIEVED_DOCS_SCHEMA = ArrayType(StructType().add("page_content", StringType()))


@dataclass(frozen=True)
class Scorer:
    """A named check that adds a `verdict` column to evaluation cases.

    A scorer that joins a table can provide `for_parts` so that a run reads that table only once.
    It takes several batches of cases and returns an equivalent scorer for each batch.
    """

    name: str
    add_verdict: Callable[[DataFrame], DataFrame]
    assessor: str = "rule"
    for_parts: Callable[[Sequence[DataFrame]], Sequence["Scorer"]] | None = None


def rule(
    name: str, passed: Column, evidence: Mapping[str, Column] | None = None
) -> Scorer:
    """Build a scorer from Column expressions. `passed` may reference `evidence` columns by name."""
    evidence = dict(evidence or {})

    def add_verdict(cases: DataFrame) -> DataFrame:
        verdict = F.struct(*evidence, passed.alias("passed")).alias("verdict")
        return cases.withColumns(evidence).select(*cases.columns, verdict)

    return Scorer(name, add_verdict)


def make_python_scorer(
    name: str, check: Callable[[dict[str, str], str], bool]
) -> Scorer:
    """Build a scorer that runs `check(inputs, reply)` on executors and records errors per row."""

    def run_check(request: ChatRequest) -> str:
        return json.dumps(
            bool(check(dict(request.variables["inputs"] or ()), request.prompt))
        )

    def add_verdict(cases: DataFrame) -> DataFrame:
        variables = {"inputs": F.col("inputs")}
        outcome = prompt_model(
            Model(name, lambda: run_check), F.col("reply"), variables=variables
        )
        verdict = F.expr("struct(boolean(verdict.text) AS passed, verdict.error)")
        return cases.withColumn("verdict", outcome).withColumn("verdict", verdict)

    return Scorer(name, add_verdict)


def traces_to_cases(traces: DataFrame, reply_key: str = "email") -> DataFrame:
    """Add `reply`, `reply_tokens` and `context`. Spark prunes any that no scorer uses."""
    reply = F.col("outputs")[reply_key]
    case_cols = {
        "reply": reply,
        "reply_tokens": tokens(reply),
        "context": _retrieved_context(),
    }
    return traces.withColumns(case_cols)


def score(cases: DataFrame, scorer: Scorer) -> DataFrame:
    """Return one row per distinct trace with the scorer's evidence and verdict."""
    return scorer.add_verdict(cases).select("trace_id", "verdict.*").distinct()


def assess(
    cases: DataFrame, scorers: Sequence[Scorer], *extra_cols: Column
) -> DataFrame:
    """Compute one assessment per case and scorer in a single pass, including any `extra_cols`."""
    verdict_cols = [f"verdict_{i}" for i in range(len(scorers))]
    for verdict_col, scorer in zip(verdict_cols, scorers):
        scored = scorer.add_verdict(cases)
        normalised = _normalise_verdict(scorer, scored.schema["verdict"].dataType.names)
        cases = scored.select(*cases.columns, normalised.alias(verdict_col))
    return verdicts_to_assessments(
        cases.select(*trace_keys(), *extra_cols, F.inline(F.array(*verdict_cols)))
    )


def trace_keys() -> list[Column]:
    """Return the keys linking an assessment to its trace: `trace_id`, `run_id` and `record_id`."""
    return [
        F.col("trace_id"),
        F.col("run_id"),
        F.col("tags")[RECORD_TAG].alias("record_id"),
    ]


def verdicts_to_assessments(verdicts: DataFrame) -> DataFrame:
    """Add the deterministic `assessment_id` and the `created_ms` timestamp that reports expect."""
    return verdicts.select(
        F.xxhash64("trace_id", "scorer", "assessor").alias("assessment_id"),
        "*",
        F.unix_millis(F.current_timestamp()).alias("created_ms"),
    )


def _normalise_verdict(scorer: Scorer, fields: list[str]) -> Column:
    """Convert a verdict to the common schema. The rationale defaults to the evidence as JSON."""
    verdict = F.col("verdict")
    null_string = F.lit(None).cast("string")
    evidence = [
        verdict[name].alias(name) for name in fields if name not in ("passed", "error")
    ]
    rationale = F.to_json(F.struct(*evidence)) if evidence else null_string
    return F.struct(
        F.lit(scorer.name).alias("scorer"),
        F.lit(scorer.assessor).alias("assessor"),
        verdict["passed"].cast("boolean").alias("passed"),
        (verdict["rationale"] if "rationale" in fields else rationale).alias(
            "rationale"
        ),
        (verdict["error"] if "error" in fields else null_string).alias("error"),
    )


def _retrieved_context() -> Column:
    """Concatenate the text of all retrieved documents.

    The result is null if no retriever span has a valid document list, and '' for empty lists.
    """

    def parse_documents(span_type: Column, outputs: Column) -> Column:
        return F.when(
            span_type == "RETRIEVER", parse_strict_json(outputs, _RETRIEVED_DOCS_SCHEMA)
        )

    def concat_text(doc_lists: Column) -> Column:
        return F.when(
            F.size(doc_lists) > 0,
            F.array_join(F.flatten(doc_lists)["page_content"], "\n"),
        )

    return let(
        F.array_compact(
            F.zip_with("spans.span_type", "spans.outputs", parse_documents)
        ),
        concat_text,
    )
