"""Jobs that build an evaluation dataset from traces and evaluate an application against it.

Each stage is checkpointed under the run id, starting with a snapshot of the dataset records.
Restarting with the same id skips saved work and writes no duplicates, regardless of later runs.
Predictions and verdicts are saved per batch, so an interruption loses at most one batch of calls.
"""

import logging
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.operators.evaluation import (
    comparison,
    feedback,
    learned_judge,
    scoring,
    traces,
)
from tetralake.operators.evaluation.datasets import EvalDataset
from tetralake.operators.evaluation.isolation import (
    ScorerFailed,
    assess_with_error_isolation,
    make_failing_scorer,
)
from tetralake.operators.evaluation.judges import Judge, assess_all
from tetralake.operators.evaluation.recording import Prediction, StagedPrediction
from tetralake.operators.evaluation.scoring import Scorer
from tetralake.operators.generation.emails import APPLICATION, EmailWriter
from tetralake.operators.relational import iter_batches, spread
from tetralake.plans.generation.jobs import BATCH_SIZE, serve_requests
from tetralake.sources.scratch import Workspace, materialize
from tetralake.sources.stored import KeyedTable, StoredTable
from tetralake.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

# Case columns copied to each assessment so that reports can avoid a join with the traces.
_PASSTHROUGH_COLUMNS = ("source_trace_id", "status")


@dataclass(frozen=True)
class DatasetBuildStats:
    """Source trace and record counts for a dataset build."""

    traces_found: int
    records: int


def build_dataset(
    traces_df: DataFrame,
    dataset: EvalDataset,
    now_ms: int | None = None,
    lookback_minutes: int | None = 10,
    application: str = APPLICATION,
) -> DatasetBuildStats:
    """Rebuild `dataset` from an application's successful traces in the lookback window.

    If `lookback_minutes` is None, no time filter is applied.
    """
    matching_traces = traces.filter_by_application(traces_df, application)
    if lookback_minutes is not None:
        now_ms = time.time_ns() // 1_000_000 if now_ms is None else now_ms
        matching_traces = traces.filter_recent(
            matching_traces, lookback_minutes, now_ms
        )
    with Workspace() as workspace:
        matching_traces = workspace.keep(
            matching_traces.select("trace_id", "timestamp_ms", "inputs")
        )
        dataset.recreate()
        dataset.merge(matching_traces)
        build_stats = DatasetBuildStats(
            matching_traces.select("trace_id").distinct().count(),
            dataset.read().count(),
        )
    log.info("%s: %s", dataset.table.name, build_stats)
    return build_stats


def merge_into_dataset(traces_df: DataFrame, dataset: EvalDataset) -> DataFrame:
    """Upsert traces, log the inserted, updated and unchanged counts, and return all records."""
    records = dataset.merge_with_outcomes(traces_df)
    log.info(
        "%s: %s", dataset.table.name, dict(records.groupBy("outcome").count().collect())
    )
    return records


class RunStore:
    """An evaluation dataset and the tables that track its runs, stored in one database."""

    def __init__(
        self, spark: SparkSession, database: str, dataset: str = "eval_dataset"
    ):
        self.dataset = EvalDataset(spark, f"{database}.{dataset}")
        self.curations = StoredTable(spark, f"{database}.curations")
        self.records = StoredTable(spark, f"{database}.run_records")
        self.traces = StoredTable(spark, f"{database}.traces")
        self.assessments = StoredTable(spark, f"{database}.assessments")
        keys = ["run_id", "scorer"]
        self.metrics = KeyedTable(
            spark, f"{database}.metrics", keys, newest_by=["revision"]
        )

    def fix_records(self, run_id: str) -> DataFrame:
        """Return the run's snapshot of the dataset, creating it on the first call for that run."""
        if not self.records.has_batch(run_id):
            self.records.append(
                self.dataset.read().withColumn("run_id", F.lit(run_id)), run_id
            )
        return self.records.read_batch(run_id)

    def assessment_labels(self, run_id: str) -> list[str]:
        """Return the labels of a run's assessment batches.

        Each trace batch has one assessment batch, plus one per restart that added scorers.
        """
        return [
            label
            for batch_label in self.traces.series(run_id)
            for label in self.assessments.series(batch_label)
        ]

    def traces_of(self, *run_ids: str) -> DataFrame:
        """Read the stored traces of the given runs without scanning other runs."""
        return _read_runs(
            self.traces, {run_id: self.traces.series(run_id) for run_id in run_ids}
        )

    def assessments_of(self, *run_ids: str) -> DataFrame:
        """Read the stored assessments of the given runs without scanning other runs."""
        return _read_runs(
            self.assessments,
            {run_id: self.assessment_labels(run_id) for run_id in run_ids},
        )

    def traces_with_feedback(self, run_id: str) -> DataFrame:
        """Return a run's traces, each with an array of its assessments."""
        return traces.with_feedback(self.traces_of(run_id), self.assessments_of(run_id))

    def paired_verdicts(self, baseline: str, candidate: str) -> DataFrame:
        """Pair the baseline and candidate verdicts for records with identical inputs."""
        assessments = self.assessments_of(baseline, candidate)
        return comparison.paired_verdicts(
            assessments, baseline, candidate, ("rule", "judge")
        )

    def regressions(self, baseline: str, candidate: str) -> DataFrame:
        """Return records that pass in the baseline but fail in the candidate, with both emails."""
        traces_df = self.traces_of(baseline, candidate)
        return comparison.regressions(
            self.paired_verdicts(baseline, candidate), traces_df
        )


def build_run_comparison_report(
    store: RunStore, baseline: str, candidate: str
) -> DataFrame:
    """Return per-scorer metrics for two stored runs, with change counts on the candidate's rows.

    Only stored tables are read. No model or scorer is called.
    """
    changes = comparison.compare_runs(store.paired_verdicts(baseline, candidate))
    metrics = store.metrics.read().filter(F.col("run_id").isin(baseline, candidate))
    comparison_columns = (
        F.when(F.col("run_id") == candidate, F.coalesce(name, F.lit(0))).alias(name)
        for name in ("paired", "improved", "regressed")
    )
    record_count = F.col("assessed").alias("records")
    return metrics.join(changes, "scorer", "left").select(
        "run_id",
        "scorer",
        record_count,
        "failed",
        "scored",
        "passes",
        "pass_rate",
        *comparison_columns,
    )


def prepare_run_dataset(
    store: RunStore,
    traces_df: DataFrame,
    run_id: str,
    now_ms: int | None,
    lookback_minutes: int | None = 10,
) -> DataFrame:
    """Build and snapshot the dataset once per run, and return its `DatasetBuildStats` row."""
    if not store.curations.has_batch(run_id):
        trace_count = build_dataset(
            traces_df, store.dataset, now_ms, lookback_minutes
        ).traces_found
        build_stats = DatasetBuildStats(trace_count, store.fix_records(run_id).count())
        schema = "run_id string, traces_found bigint, records bigint"
        stats_df = create_local_dataframe(
            traces_df.sparkSession, [(run_id, *astuple(build_stats))], schema
        )
        store.curations.append(stats_df, run_id)
    return store.curations.read_batch(run_id)


def evaluate(
    store: RunStore,
    predict: Prediction,
    scorers: Sequence[Scorer | Judge],
    run_id: str,
    reply_key: str = "email",
    max_trials: int = 128,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Predict once per record, apply every scorer, and save traces, assessments and metrics.

    Returns the run's assessments. A failed prediction yields null verdicts, and a record on which
    a scorer fails gets an `error`; neither aborts the run. Results are saved in batches of about
    `batch_size` records. If a scorer fails on an entire batch, or isolating the batch's bad records
    takes more than `max_trials` jobs, its errors are reported but not saved, so a restart retries it.
    """
    _predict_pending_records(store, predict, run_id, batch_size)
    cases_by_batch, unsaved_dfs = {}, []
    for batch_label in store.traces.series(run_id):
        cases = scoring.traces_to_cases(store.traces.read_batch(batch_label), reply_key)
        cases_by_batch[batch_label] = cases.withColumn(
            "source_trace_id", traces.tag(scoring.SOURCE_TAG)
        )
    unscored_batches = {
        label: cases
        for label, cases in cases_by_batch.items()
        if not store.assessments.series(label)
    }
    scorers_by_batch = (
        _get_scorers_by_batch(unscored_batches, scorers)
        if len(unscored_batches) > 1
        else {}
    )
    with store.assessments.loading():
        for batch_label, cases in cases_by_batch.items():
            batch_scorers = scorers_by_batch.get(batch_label, scorers)
            unsaved_dfs += _apply_pending_scorers(
                store.assessments, cases, batch_scorers, batch_label, max_trials
            )
    revision = len(store.assessment_labels(run_id))
    saved_dfs = [store.assessments_of(run_id)] if revision else []
    assessments = reduce(DataFrame.unionByName, saved_dfs + unsaved_dfs)
    metrics = _compute_run_metrics(assessments, scorers, run_id).withColumn(
        "revision", F.lit(revision)
    )
    store.metrics.upsert(metrics, f"{run_id}-{revision}")
    return assessments


def serve_and_evaluate(
    store: RunStore,
    requests: DataFrame,
    writer: EmailWriter,
    scorers: Sequence[Scorer | Judge],
    run_id: str,
    now_ms: int | None = None,
    lookback_minutes: int = 10,
) -> DataFrame:
    """Serve and trace requests, build a dataset from the recent traces, and evaluate on it.

    Returns the run's per-scorer metrics, with the source trace and record counts.
    """
    if not store.curations.has_batch(run_id):
        serve_requests(requests, writer, store.traces)
    live_traces = store.traces.read().filter("run_id IS NULL")
    stats_df = prepare_run_dataset(store, live_traces, run_id, now_ms, lookback_minutes)
    evaluate(store, writer.predict, scorers, run_id)
    return store.metrics.read().join(stats_df, "run_id")


def train_judges(
    examples: DataFrame, scorers: Sequence[str], model_dir: str
) -> dict[str, PipelineModel]:
    """Train one judge per scorer in parallel and save each under its name in `model_dir`."""

    def train_and_save(scorer: str) -> PipelineModel:
        judge = learned_judge.train(examples, scorer)
        judge.save(f"{model_dir}/{scorer}")
        return judge

    with ThreadPoolExecutor(len(scorers)) as pool:
        inherit_session = inheritable_thread_target(examples.sparkSession)
        return dict(zip(scorers, pool.map(inherit_session(train_and_save), scorers)))


def load_judges(model_dir: str, scorers: Sequence[str]) -> dict[str, PipelineModel]:
    """Load the judges saved by `train_judges` to score later runs without retraining."""
    return {scorer: PipelineModel.load(f"{model_dir}/{scorer}") for scorer in scorers}


def score_held_out(
    judges: Mapping[str, PipelineModel], examples: DataFrame
) -> DataFrame:
    """Score held-out examples and log each judge's ROC AUC against the labels."""
    predictions = learned_judge.predict(
        judges, examples.select("trace_id", "terms", "labels")
    )
    label = F.col("labels")[F.col("scorer")]
    predictions = materialize(
        predictions.withColumn("recorded_pass", label).drop("labels")
    )
    for scorer, label_count, auc in learned_judge.compute_holdout_metrics(
        predictions
    ).collect():
        log.info(
            "%s: area under the ROC curve %s on %d held-out labels",
            scorer,
            auc,
            label_count,
        )
    return predictions


def _compute_run_metrics(
    assessments: DataFrame, scorers: Sequence[Scorer | Judge], run_id: str
) -> DataFrame:
    """Return one metrics row per scorer, even if the dataset is empty."""
    scorer_rows = [(run_id, scorer.name) for scorer in scorers]
    scorers_df = create_local_dataframe(
        assessments.sparkSession, scorer_rows, "run_id string, scorer string"
    )
    aggregates = feedback.compute_run_metrics(
        assessments, F.expr("count_if(status = 'ERROR') AS failed")
    )
    metrics = scorers_df.join(aggregates, ["run_id", "scorer"], "left")
    return metrics.fillna(0, ["assessed", "scored", "passes", "errors", "failed"])


def _read_runs(table: StoredTable, labels_by_run: Mapping[str, list[str]]) -> DataFrame:
    if missing_run_ids := [
        run_id for run_id, labels in labels_by_run.items() if not labels
    ]:
        raise LookupError(f"{table.name} holds nothing for {missing_run_ids}")
    return table.read_batch(
        *(label for labels in labels_by_run.values() for label in labels)
    )


def _predict_pending_records(
    store: RunStore, predict: Prediction, run_id: str, batch_size: int
) -> None:
    """Predict and trace the run's records that have no trace yet.

    A run without records writes an empty batch.
    """
    trace_id = F.concat(F.lit(f"{run_id}-"), "record_id")
    pending = store.fix_records(run_id).withColumn("trace_id", trace_id)
    if store.traces.series(run_id):
        pending = pending.join(store.traces_of(run_id), "trace_id", "anti")
        if pending.isEmpty():
            return
    tags = {scoring.RECORD_TAG: "record_id", scoring.SOURCE_TAG: "source_trace_id"}
    now = F.unix_millis(F.current_timestamp())
    requests = pending.select(
        "trace_id",
        "run_id",
        now.alias("timestamp_ms"),
        F.map_from_arrays(F.lit(list(tags)), F.array(*tags.values())).alias("tags"),
        "inputs",
    )
    predictor = (
        predict if isinstance(predict, StagedPrediction) else StagedPrediction(predict)
    )
    with store.traces.loading():
        for batch in iter_batches(predictor.prepare(requests), "trace_id", batch_size):
            timestamped_batch = spread(batch).withColumn("timestamp_ms", now)
            store.traces.append_to_series(predictor.answer(timestamped_batch), run_id)


def _get_scorers_by_batch(
    cases_by_batch: Mapping[str, DataFrame], scorers: Sequence[Scorer | Judge]
) -> dict[str, Sequence[Scorer | Judge]]:
    """Return the scorers specialized for each batch.

    A scorer that cannot be specialized is used unchanged, so any failure is handled per batch.
    """

    def specialize_scorer(scorer: Scorer | Judge) -> Sequence[Scorer | Judge]:
        if isinstance(scorer, Scorer) and scorer.for_parts:
            try:
                return scorer.for_parts(list(cases_by_batch.values()))
            except PySparkException:
                log.warning("the scorer %s could not read its table ahead", scorer.name)
        return [scorer] * len(cases_by_batch)

    return dict(zip(cases_by_batch, zip(*map(specialize_scorer, scorers))))


def _apply_pending_scorers(
    table: StoredTable,
    cases: DataFrame,
    scorers: Sequence[Scorer | Judge],
    batch_label: str,
    max_trials: int,
) -> list[DataFrame]:
    """Run a batch's pending scorers and save their assessments.

    Returns unsaved error rows for the scorers that could not complete.
    """
    saved_scorer_dfs = (
        table.read_batch(label).select("scorer").distinct()
        for label in table.series(batch_label)
    )
    completed_names = {name for df in saved_scorer_dfs for (name,) in df.collect()}
    pending = [scorer for scorer in scorers if scorer.name not in completed_names]
    recovered_dfs = []
    unsaved_dfs = []
    try:
        if pending or not completed_names:
            table.append_to_series(
                assess_all(cases, pending, *_PASSTHROUGH_COLUMNS), batch_label
            )
    except PySparkException:
        log.warning(
            "scoring failed in part %s; trying the scorers one by one", batch_label
        )
        for scorer in pending:
            try:
                recovered_dfs.append(
                    assess_with_error_isolation(
                        cases, scorer, *_PASSTHROUGH_COLUMNS, max_trials=max_trials
                    )
                )
            except ScorerFailed as error:
                unsaved_dfs.append(
                    assess_all(
                        cases,
                        [make_failing_scorer(scorer.name, str(error))],
                        *_PASSTHROUGH_COLUMNS,
                    )
                )
    if recovered_dfs:
        table.append_to_series(
            reduce(DataFrame.unionByName, recovered_dfs), batch_label
        )
    return unsaved_dfs
