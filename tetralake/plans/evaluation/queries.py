"""Evaluation queries over the `traces`, `assessments` and `crm_accounts` tables.

Queries that accept a model default to a deterministic stub. Only semantic grading requires a
real model.
"""

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.functions.dates import DAY_MS
from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.models.endpoint import get_configured_model
from tetralake.operators.evaluation import (
    comparison,
    datasets,
    feedback,
    judges,
    learned_judge,
    rules,
    scoring,
    span_trees,
    traces,
)
from tetralake.operators.evaluation.recording import Prediction
from tetralake.operators.generation.emails import APPLICATION, EmailWriter
from tetralake.operators.relational import spread, with_global_rank
from tetralake.plans.evaluation import jobs
from tetralake.plans.generation.jobs import BATCH_SIZE
from tetralake.plans.inputs import REQUEST_COLUMNS, build_email_writer
from tetralake.sources.scratch import (
    materialize,
    get_or_create_output_database,
    create_scratch_database,
    create_scratch_folder,
)
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import load, create_local_dataframe

# Default reference time for lookback windows: 2025-09-15 00:00 UTC.
NOW_MS = 1_757_894_400_000
WEEK_BEFORE_MS = NOW_MS - 7 * DAY_MS
BASELINE = "run-baseline"
CANDIDATE = "run-candidate"

# Keyword that the stub judge matches for each guideline.
GUIDELINE_KEYWORDS = {
    "follows_instructions": "writing",
    "concise_communication": "meeting",
    "mentions_contact_name": "dear",
    "professional_tone": "regards",
    "includes_next_steps": "schedule",
}


def _load_traces(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(load(spark, sf_dir, "traces"))


def _load_email_traces(spark: SparkSession, sf_dir: str) -> DataFrame:
    return traces.filter_by_application(load(spark, sf_dir, "traces"), APPLICATION)


def _load_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scoring.traces_to_cases(spread(_load_email_traces(spark, sf_dir)))


def _load_assessments(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load(spark, sf_dir, "assessments")


def _new_run_id() -> str:
    return f"run-{uuid.uuid4().hex[:12]}"


def _build_writer_variants(
    spark: SparkSession,
    sf_dir: str,
    baseline: Model | None,
    candidate: Model | None,
    max_tokens: int,
) -> tuple[EmailWriter, EmailWriter]:
    """Build the baseline and candidate email writers, limiting the candidate to `max_tokens`."""
    baseline_writer, candidate_writer = (
        build_email_writer(spark, sf_dir, model) for model in (baseline, candidate)
    )
    return baseline_writer, replace(candidate_writer, max_tokens=max_tokens)


def trace_search(
    spark: SparkSession,
    sf_dir: str,
    now_ms: int = NOW_MS,
    lookback_minutes: int = 10,
    status: str = "OK",
    name: str = APPLICATION,
) -> DataFrame:
    """Find one application's recent traces with a given status, ranked newest first."""
    app_traces = traces.filter_by_application(
        load(spark, sf_dir, "traces"), name, status
    )
    recent_traces = traces.filter_recent(app_traces, lookback_minutes, now_ms)
    df = recent_traces.select(
        "trace_id", "timestamp_ms", "inputs.customer_name", "outputs.email"
    )
    ranked = with_global_rank(
        df.distinct(), "rank", F.desc("timestamp_ms"), F.asc("trace_id")
    )
    return ranked.select("trace_id", "rank", "timestamp_ms", "customer_name", "email")


def trace_by_run(spark: SparkSession, sf_dir: str, run_id: str = BASELINE) -> DataFrame:
    """Return one evaluation run's traces, each with all its feedback."""
    run_traces = load(spark, sf_dir, "traces").filter(F.col("run_id") == run_id)
    distinct_traces = run_traces.select(
        "trace_id", "status", "outputs.email"
    ).distinct()
    return traces.with_feedback(distinct_traces, _load_assessments(spark, sf_dir))


def trace_token_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate calls and tokens per day and model, and count replies that hit the token limit."""
    return traces.aggregate_token_usage(_load_traces(spark, sf_dir))


def span_latency_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate median and tail latency per model and span type."""
    return traces.compute_latency_quantiles(load(spark, sf_dir, "traces"))


def span_tree_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each span's depth and call path, and flag broken parent links."""
    return span_trees.compute_call_paths(load(spark, sf_dir, "traces"))


def distinct_inputs_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct dataset record and customer counts in the traces, per day and overall."""
    return datasets.estimate_distinct(_load_email_traces(spark, sf_dir))


def eval_dataset_build(
    spark: SparkSession,
    sf_dir: str,
    table: str | None = None,
    now_ms: int = NOW_MS,
    lookback_minutes: int = 10,
) -> DataFrame:
    """Rebuild an evaluation dataset from the successful traces in the lookback window."""
    dataset = datasets.EvalDataset(
        spark, table or f"{create_scratch_database(spark)}.eval_dataset"
    )
    jobs.build_dataset(load(spark, sf_dir, "traces"), dataset, now_ms, lookback_minutes)
    return dataset.read().select(
        "record_id", "source_trace_id", "updated_ms", *REQUEST_COLUMNS
    )


def eval_dataset_preview(spark: SparkSession, sf_dir: str, count: int = 5) -> DataFrame:
    """Build a dataset from all email traces and return its latest records and total count."""
    dataset = datasets.EvalDataset(
        spark, f"{create_scratch_database(spark)}.eval_dataset"
    )
    dataset.merge(_load_email_traces(spark, sf_dir))
    latest_records = dataset.preview(count)
    return latest_records.select(
        "source_trace_id", "updated_ms", *REQUEST_COLUMNS, "records"
    )


def dataset_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dataset from the traces of earlier runs, then upsert the live traces into it."""
    dataset = datasets.EvalDataset(
        spark, f"{create_scratch_database(spark)}.eval_dataset"
    )
    email_traces = _load_email_traces(spark, sf_dir)
    dataset.merge(email_traces.filter("run_id IS NOT NULL"))
    records = jobs.merge_into_dataset(email_traces.filter("run_id IS NULL"), dataset)
    return records.select("source_trace_id", "updated_ms", *REQUEST_COLUMNS, "outcome")


def eval_run(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    now_ms: int = NOW_MS,
    database: str | None = None,
    run_id: str | None = None,
    predict: Prediction | None = None,
    scorers: Sequence[scoring.Scorer | judges.Judge] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Rerun an application on every record of a newly built dataset and score its replies.

    Defaults to the email writer with `model` and the eight rule-based scorers.
    """
    store = jobs.RunStore(spark, get_or_create_output_database(spark, database))
    run_id = run_id or _new_run_id()
    jobs.prepare_run_dataset(store, load(spark, sf_dir, "traces"), run_id, now_ms)
    writer = build_email_writer(spark, sf_dir, model)
    scorers = scorers or rules.build_email_scorers(writer.accounts)
    predict = predict or writer.predict
    assessments = jobs.evaluate(store, predict, scorers, run_id, batch_size=batch_size)
    return assessments.select("run_id", "source_trace_id", "scorer", "status", "passed")


def eval_variant_comparison(
    spark: SparkSession,
    sf_dir: str,
    baseline_model: Model | None = None,
    candidate_model: Model | None = None,
    candidate_max_tokens: int = 50,
    now_ms: int = NOW_MS,
) -> DataFrame:
    """Evaluate two application variants on the same dataset to measure the impact of a change.

    By default, the candidate differs from the baseline only by a lower token limit.
    """
    store = jobs.RunStore(spark, create_scratch_database(spark))
    jobs.build_dataset(load(spark, sf_dir, "traces"), store.dataset, now_ms)
    writers = _build_writer_variants(
        spark, sf_dir, baseline_model, candidate_model, candidate_max_tokens
    )
    scorers = rules.build_email_scorers(writers[0].accounts)
    for writer, run_id in zip(writers, (BASELINE, CANDIDATE)):
        jobs.evaluate(store, writer.predict, scorers, run_id)
    return comparison.compare_runs(store.paired_verdicts(BASELINE, CANDIDATE))


def stored_run_report(
    spark: SparkSession,
    sf_dir: str,
    baseline_model: Model | None = None,
    candidate_model: Model | None = None,
    candidate_max_tokens: int = 50,
    split_ms: int = WEEK_BEFORE_MS,
    database: str | None = None,
    baseline: str = "earlier",
    candidate: str = "later",
) -> DataFrame:
    """Report metrics and changes for two stored runs with different datasets.

    Runs missing from `database` are executed first: the baseline on traces before `split_ms`, and
    the candidate, configured as in `eval_variant_comparison`, on the remaining traces.
    """
    store = jobs.RunStore(spark, get_or_create_output_database(spark, database))
    traces_df = load(spark, sf_dir, "traces")
    is_before_split = F.col("timestamp_ms") < split_ms
    writers = _build_writer_variants(
        spark, sf_dir, baseline_model, candidate_model, candidate_max_tokens
    )
    scorers = rules.build_email_scorers(writers[0].accounts)
    for writer, run_id, time_filter in zip(
        writers, (baseline, candidate), (is_before_split, ~is_before_split)
    ):
        jobs.prepare_run_dataset(
            store, traces_df.filter(time_filter), run_id, None, lookback_minutes=None
        )
        jobs.evaluate(store, writer.predict, scorers, run_id)
    return jobs.build_run_comparison_report(store, baseline, candidate)


def generate_and_evaluate(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    now_ms: int = NOW_MS,
    database: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Serve and trace all requests, evaluate on the recent ones, and return per-scorer metrics."""
    writer = build_email_writer(spark, sf_dir, model)
    metrics = jobs.serve_and_evaluate(
        jobs.RunStore(spark, get_or_create_output_database(spark, database)),
        load(spark, sf_dir, "email_requests"),
        writer,
        rules.build_email_scorers(writer.accounts),
        run_id or _new_run_id(),
        now_ms,
    )
    return metrics.select(
        "scorer", "traces_found", "records", "scored", "passes", "pass_rate"
    )


def score_groundedness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how much of each reply is supported by the documents that its trace retrieved."""
    return scoring.score(_load_cases(spark, sf_dir), rules.groundedness())


def score_follows_instructions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score whether each reply follows the request's instructions."""
    return scoring.score(_load_cases(spark, sf_dir), rules.follows_instructions())


def score_concise(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each reply is within the minimum and maximum length."""
    return scoring.score(_load_cases(spark, sf_dir), rules.concise_communication())


def score_contact_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each reply greets the account's contact by first name."""
    scorer = rules.mentions_contact_name(load(spark, sf_dir, "crm_accounts"))
    return scoring.score(_load_cases(spark, sf_dir), scorer)


def score_professional_tone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each reply for slang, repeated exclamation marks and all-caps text."""
    return scoring.score(_load_cases(spark, sf_dir), rules.professional_tone())


def score_next_steps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each reply ends with an action and a concrete time."""
    return scoring.score(_load_cases(spark, sf_dir), rules.includes_next_steps())


def score_relevance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each reply's relevance to its request."""
    return scoring.score(_load_cases(spark, sf_dir), rules.relevance())


def score_safety(
    spark: SparkSession, sf_dir: str, blocked: Sequence[str] = rules.BLOCKED_WORDS
) -> DataFrame:
    """Check each reply against a list of blocked words."""
    return scoring.score(_load_cases(spark, sf_dir), rules.safety(blocked))


def score_guideline(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    guidelines: Iterable[tuple[str, str]] = judges.EMAIL_GUIDELINES,
    max_guidelines: int = judges.MAX_GUIDELINES,
) -> DataFrame:
    """Check every reply against each guideline with a judge model and save the assessments."""
    guidelines_df = create_local_dataframe(spark, guidelines, judges.GUIDELINE_SCHEMA)
    judge = model or standins.keyword_judge(GUIDELINE_KEYWORDS)
    assessments_table = StoredTable(
        spark, f"{create_scratch_database(spark)}.assessments"
    )
    cases = scoring.traces_to_cases(_load_email_traces(spark, sf_dir))
    assessments_table.append(
        judges.judge_guidelines(
            cases, guidelines_df, judge, max_guidelines=max_guidelines
        )
    )
    return assessments_table.read().selectExpr(
        "trace_id",
        "scorer AS guideline",
        """CASE WHEN error IS NOT NULL THEN 'failed'
                WHEN passed IS NULL THEN 'skipped' ELSE 'judged' END AS outcome""",
        "passed",
        "coalesce(error, rationale) AS rationale",
    )


def score_with_model_judges(
    spark: SparkSession, sf_dir: str, model: Model | None = None
) -> DataFrame:
    """Grade every reply on all eight criteria with an LLM judge, including a rationale for each.

    Uses `model`, falling back to the endpoint configured in `spark.tetralake.judge.*`. Raises
    `ValueError` if neither is set. The `judge` column holds the name of the grading model.
    """
    judge = model or get_configured_model(spark, "judge")
    if judge is None:
        raise ValueError(
            "give a judge model, or set spark.tetralake.judge.url and .model"
        )
    assessments_table = StoredTable(
        spark, f"{create_scratch_database(spark)}.assessments"
    )
    assessments = judges.assess_all(
        _load_cases(spark, sf_dir), judges.build_email_judges(judge)
    )
    assessments_table.append(assessments.withColumn("judge", F.lit(judge.name)))
    return assessments_table.read().select(
        "trace_id", "scorer", "judge", "passed", "rationale", "error"
    )


def learned_guideline_judge(
    spark: SparkSession,
    sf_dir: str,
    run_id: str = CANDIDATE,
    scorers: Sequence[str] = ("professional_tone", "includes_next_steps"),
    model_path: str | None = None,
) -> DataFrame:
    """Train and save lightweight judges on verdicts outside `run_id`, then score that held-out run."""
    traces_df = load(spark, sf_dir, "traces")
    assessments = _load_assessments(spark, sf_dir)
    emails = learned_judge.get_labelled_emails(traces_df, assessments, scorers)
    is_holdout = F.col("run_id").eqNullSafe(run_id)
    eligible_emails = emails.filter(is_holdout | F.col("labels").isNotNull())
    examples = materialize(learned_judge.with_terms(eligible_emails))
    model_path = model_path or create_scratch_folder(spark, "models")
    trained_judges = jobs.train_judges(
        examples.filter(~is_holdout), scorers, model_path
    )
    return jobs.score_held_out(trained_judges, examples.filter(is_holdout))


def agg_run_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate verdict counts, error counts and pass rate per evaluation run and scorer."""
    verdicts = feedback.standing(
        _load_assessments(spark, sf_dir), "judge", "run_id", "passed", "error"
    )
    return feedback.compute_run_metrics(verdicts)


def agg_run_compare(
    spark: SparkSession,
    sf_dir: str,
    baseline: str = BASELINE,
    candidate: str = CANDIDATE,
) -> DataFrame:
    """Compare two runs record by record: pass rates, improvements and regressions per scorer."""
    paired = comparison.paired_verdicts(
        _load_assessments(spark, sf_dir), baseline, candidate
    )
    return comparison.compare_runs(paired)


def run_regressions(
    spark: SparkSession,
    sf_dir: str,
    baseline: str = BASELINE,
    candidate: str = CANDIDATE,
) -> DataFrame:
    """List the records that regressed between two runs, with both emails side by side."""
    paired = comparison.paired_verdicts(
        _load_assessments(spark, sf_dir), baseline, candidate
    )
    return comparison.regressions(paired, load(spark, sf_dir, "traces"))


def run_difference_interval(
    spark: SparkSession,
    sf_dir: str,
    baseline: str = BASELINE,
    candidate: str = CANDIDATE,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each scorer's pass rate change between two runs."""
    paired = comparison.paired_verdicts(
        _load_assessments(spark, sf_dir), baseline, candidate
    )
    return comparison.bootstrap_change_interval(paired, seed=seed)


def judge_human_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure agreement between the model judge and human reviewers, per scorer."""
    return feedback.compute_agreement(_load_assessments(spark, sf_dir))


def account_email_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate judged email quality by account manager to show whose accounts score poorly."""
    tables = (
        load(spark, sf_dir, name) for name in ("assessments", "traces", "crm_accounts")
    )
    return feedback.compute_quality_by_manager(*tables)


def review_sample(
    spark: SparkSession, sf_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of judged traces for human review, stratified by verdict."""
    return feedback.sample_for_review(
        _load_assessments(spark, sf_dir), per_stratum, seed
    )
