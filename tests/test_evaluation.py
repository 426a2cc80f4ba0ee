"""Tests for serving, dataset curation and evaluation, including restarts. All data is synthetic."""

import json
import os
from dataclasses import replace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import with_call_counter, collect_sorted_rows, inject_failure
from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.operators.evaluation import judges, rules, scoring, traces
from tetralake.operators.evaluation.recording import make_python_prediction
from tetralake.operators.generation.emails import EmailWriter, requests_to_calls
from tetralake.plans.evaluation import jobs, queries
from tetralake.plans.generation.jobs import ResumableBatch, write_emails
from tetralake.sources.scratch import materialize
from tetralake.sources.storage import Folder
from tetralake.sources.tables import SCHEMAS, create_local_dataframe

NOW_MS = 1_000_000
ACCOUNTS = [
    ("Alder", "Ada Roe", "Asked for a quote", ["Case 1", "Case 2"], "Kim"),
    ("Birch", "Ben Poe", "First call", ["Case 3"], "Lee"),
    ("Cedar", "Cy Doe", "Quarterly talk", [], "Kim"),
]
# Eight requests; the first and last have identical inputs.
REQUESTS = [
    (n, NOW_MS - n, ACCOUNTS[n % 7 % 3][0], f"Send offer {n % 7} today")
    for n in range(8)
]


@pytest.fixture
def requests(spark):
    return create_local_dataframe(
        spark, REQUESTS + REQUESTS[:2], SCHEMAS["email_requests"]
    )


@pytest.fixture
def writer(spark):
    accounts = create_local_dataframe(spark, ACCOUNTS, SCHEMAS["crm_accounts"])
    return EmailWriter(accounts, standins.form_letter_writer())


@pytest.fixture
def served(requests, writer):
    return materialize(writer.predict(requests_to_calls(requests)))


@pytest.fixture
def store(spark, database):
    return jobs.RunStore(spark, database)


def test_saved_emails_are_not_regenerated(spark, database, requests, writer):
    model, calls = with_call_counter(spark, writer.model)
    table_names = f"{database}.emails", f"{database}.traces"
    write_emails(
        requests.filter("request_id < 3"), replace(writer, model=model), *table_names
    )
    emails = write_emails(requests, replace(writer, model=model), *table_names)
    assert (
        len(emails.collect()) == spark.table(table_names[1]).count() == calls.value == 8
    )


def test_task_retries_do_not_duplicate_rows(spark, database, requests, writer):
    stub_model = writer.model

    def connect():
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return stub_model.connect()

    flaky_writer = replace(writer, model=Model("fragile", connect))
    emails = write_emails(
        requests, flaky_writer, f"{database}.emails", f"{database}.traces"
    )
    assert collect_sorted_rows(emails, "request_id", "status") == [
        (n, "OK") for n in range(8)
    ]


def test_calls_for_skewed_customer_are_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    accounts = create_local_dataframe(session, ACCOUNTS, SCHEMAS["crm_accounts"])
    rows = [(n, 0, "Alder" if n else "Birch", "Hi") for n in range(400)]
    requests = create_local_dataframe(session, rows, SCHEMAS["email_requests"])
    emails = EmailWriter(accounts, standins.form_letter_writer()).write(requests)
    partition_sizes = emails.groupBy(F.spark_partition_id(), "status").count().collect()
    assert max(row["count"] for row in partition_sizes) < 120


def test_token_usage_is_aggregated_from_recorded_traces(requests, writer):
    capped_traces = replace(writer, max_tokens=5).predict(requests_to_calls(requests))
    usage = traces.aggregate_token_usage(capped_traces).select(
        "model", "calls", "output_tokens", "capped_calls"
    )
    assert collect_sorted_rows(usage) == [("form-letter-writer", 8, 40, 8)]


def test_batch_retries_only_failed_requests(spark, database, requests, writer):
    model, calls = with_call_counter(spark, writer.model)
    flaky_model = standins.with_outage(
        model, lambda request: request.variables["request_id"] < 3
    )
    batch = ResumableBatch(spark, f"{database}.outcomes")
    assert batch.run(requests, replace(writer, model=flaky_model)) == 8
    assert batch.outcomes.read().filter("error LIKE '%unavailable'").count() == 3
    assert [batch.run(requests, replace(writer, model=model)) for _ in range(2)] == [
        3,
        0,
    ]
    assert calls.value == 8
    outcomes = collect_sorted_rows(
        batch.outcomes.read(), "request_id", "attempts", "status"
    )
    assert outcomes == [(n, 2 if n < 3 else 1, "OK") for n in range(8)]


def test_dataset_rebuild_overwrites_and_merge_is_idempotent(store, served):
    assert jobs.build_dataset(served, store.dataset, NOW_MS) == jobs.DatasetBuildStats(
        8, 7
    )
    original_rows = collect_sorted_rows(store.dataset.read())
    oldest_trace = served.filter("trace_id = 'request-7'")
    assert jobs.build_dataset(oldest_trace, store.dataset, NOW_MS).records == 1
    for expected in ({"inserted": 6, "updated": 1}, {"kept": 7}):
        merged = jobs.merge_into_dataset(served, store.dataset)
        assert dict(merged.groupBy("outcome").count().collect()) == expected
        assert collect_sorted_rows(store.dataset.read()) == original_rows


def test_serve_and_evaluate_resumes_after_interruption(
    spark, store, requests, writer, monkeypatch
):
    model, calls = with_call_counter(spark, writer.model)
    scorers = rules.build_email_scorers(writer.accounts)

    def run():
        counting_writer = replace(writer, model=model)
        return jobs.serve_and_evaluate(
            store, requests, counting_writer, scorers, "first", NOW_MS
        )

    inject_failure(monkeypatch, store.assessments, "append")
    with pytest.raises(InterruptedError):
        run()
    assert (
        collect_sorted_rows(run(), "traces_found", "records", "assessed")
        == [(8, 7, 7)] * 8
    )
    run()
    assert store.traces.read().count() == calls.value == 8 + 7
    assert store.assessments.read().count() == 56
    assert (
        collect_sorted_rows(store.traces_with_feedback("first"), "num_assessments")
        == [(8,)] * 7
    )


def test_prediction_and_scorer_errors_do_not_abort_run(store, served):
    def predict(customer_name, user_instructions):
        return {"email": {"Alder": "Dear Ada", "Birch": "?"}[customer_name]}

    scorers = [
        rules.safety(),
        scoring.rule("unresolved", F.col("no_such_column")),
        scoring.rule("raising", F.col("reply").cast("int") > 0),
        scoring.make_python_scorer(
            "picky", lambda inputs, reply: reply.index("Dear") == 0
        ),
        judges.Judge(
            "greets", "It greets.", standins.keyword_judge({"greets": "dear"})
        ),
    ]
    store.dataset.merge(served)
    jobs.evaluate(store, make_python_prediction(predict), scorers, "rough")
    assert collect_sorted_rows(store.traces.read().groupBy("status").count()) == [
        ("ERROR", 2),
        ("OK", 5),
    ]
    assert collect_sorted_rows(
        store.metrics.read(), "scorer", "assessed", "scored", "passes", "errors"
    ) == [
        ("greets", 7, 5, 3, 0),
        ("picky", 7, 3, 3, 2),
        ("raising", 7, 0, 0, 5),
        ("safety", 7, 5, 5, 0),
        ("unresolved", 7, 0, 0, 7),
    ]


def test_judges_are_called_once_per_case_and_verdicts_are_validated(spark, served):
    def judge(request):
        case = json.loads(request.prompt)
        assert (
            case["criterion"] and case["reply"] and "Recent meeting" in case["context"]
        )
        return {
            "Alder": '```json\n{"rationale": "Fine.", "passed": true}\n```',
            "Birch": '{"rationale": "Fine.", "passed": "yes"}',
            "Cedar": "Looks good!",
        }[case["request"]["customer_name"]]

    model, calls = with_call_counter(spark, Model("judge", lambda: judge))
    verdicts = materialize(
        judges.assess_all(
            scoring.traces_to_cases(served), judges.build_email_judges(model)
        )
    )
    assert calls.value == 8 * 8
    verdict_counts = verdicts.groupBy(
        "passed", F.substring_index("error", ":", 1)
    ).count()
    expected = [
        (None, "incomplete verdict", 16),
        (None, "malformed verdict", 16),
        (True, None, 32),
    ]
    assert collect_sorted_rows(verdict_counts) == expected


def test_supplied_judge_scores_all_criteria_and_its_name_is_recorded(spark, odd_tables):
    def judge(request):
        case = json.loads(request.prompt)
        return json.dumps(
            {"rationale": case["criterion"], "passed": case["guideline"] != "safety"}
        )

    assessments = queries.score_with_model_judges(
        spark, odd_tables, Model("strict", lambda: judge)
    )
    verdicts = (
        assessments.select("scorer", "rationale", "passed", "judge").dropna().distinct()
    )
    criteria = (*judges.GENERAL_CRITERIA, *judges.EMAIL_GUIDELINES)
    assert collect_sorted_rows(verdicts) == sorted(
        (*criterion, criterion[0] != "safety", "strict") for criterion in criteria
    )
    assert (
        5 * assessments.count()
        == 8 * queries.score_guideline(spark, odd_tables).count()
    )


def test_each_run_uses_its_own_dataset_snapshot(store, served, writer):
    def run(run_id, logged_traces):
        jobs.prepare_run_dataset(store, logged_traces, run_id, NOW_MS)
        return collect_sorted_rows(
            jobs.evaluate(store, writer.predict, [rules.relevance()], run_id)
        )

    first_result = run("a", served)
    jobs.prepare_run_dataset(
        store, served.filter("trace_id < 'request-4'"), "stopped", NOW_MS
    )
    assert len(run("b", served.filter("trace_id < 'request-2'"))) == 2
    assert run("a", served) == first_result and len(first_result) == 7
    assert len(run("stopped", served)) == 4


def test_stored_runs_can_be_compared_after_reopening_store(
    spark, database, store, served
):
    def predict(customer_name, user_instructions):
        return {
            "email": {"Alder": "Hi", "Birch": "Hi", unsafe_email_customer: "A scam"}[
                customer_name
            ]
        }

    for run_id, unsafe_email_customer in (("old", "Birch"), ("new", "Alder")):
        jobs.prepare_run_dataset(store, served, run_id, NOW_MS)
        jobs.evaluate(store, make_python_prediction(predict), [rules.safety()], run_id)
    reopened_store = jobs.RunStore(spark, database)
    assert collect_sorted_rows(
        jobs.build_run_comparison_report(reopened_store, "old", "new")
    ) == [
        ("new", "safety", 7, 2, 5, 2, 0.4, 5, 2, 3),
        ("old", "safety", 7, 2, 5, 3, 0.6, None, None, None),
    ]
    regressions = collect_sorted_rows(
        reopened_store.regressions("old", "new"), "baseline_email", "candidate_email"
    )
    assert regressions == [("Hi", "A scam")] * 3


def test_record_errors_are_isolated_and_failed_scorer_can_be_rerun(
    store, served, writer
):
    offer = F.regexp_extract("inputs.user_instructions", r"\d", 0).cast("int")
    division_scorer = scoring.rule("dividing", 6 / offer > 2)

    def run(*scorers, **options):
        jobs.evaluate(
            store, writer.predict, [division_scorer, *scorers], "run", **options
        )
        return collect_sorted_rows(
            store.metrics.read(), "scorer", "scored", "passes", "errors"
        )

    store.dataset.merge(served)
    unresolved_scorer = scoring.rule("even", F.col("ofer") % 2 == 0)
    assert run(unresolved_scorer, max_trials=1) == [
        ("dividing", 0, 0, 7),
        ("even", 0, 0, 7),
    ]
    assert run(scoring.rule("even", offer % 2 == 0)) == [
        ("dividing", 6, 2, 1),
        ("even", 7, 4, 0),
    ]
    assert store.assessments.read().count() == 14


def test_interrupted_batch_retains_committed_results(
    spark, database, writer, monkeypatch
):
    model, calls = with_call_counter(spark, writer.model)
    rows = [(n, 0, "Alder", "Hi") for n in range(400)]
    job_args = create_local_dataframe(spark, rows, SCHEMAS["email_requests"]), replace(
        writer, model=model
    )
    batch = ResumableBatch(spark, f"{database}.outcomes")
    inject_failure(monkeypatch, Folder, "publish_as", after=2)
    with pytest.raises(InterruptedError):
        batch.run(*job_args, batch_size=100)
    assert 150 < batch.run(*job_args, batch_size=100) < 250
    assert (
        batch.outcomes.read().filter("attempts = 1").count() == 400
        and calls.value < 400 + 130
    )


@pytest.mark.parametrize("stage", ["traces", "assessments"])
def test_interrupted_run_reprocesses_at_most_one_batch(
    spark, store, writer, monkeypatch, stage
):
    model, prediction_calls = with_call_counter(spark, writer.model)
    judge_model, judge_calls = with_call_counter(
        spark, standins.keyword_judge({"greets": "dear"})
    )
    rows = [(n, 0, "Alder", f"Send offer {n}") for n in range(300)]
    store.dataset.merge(
        requests_to_calls(
            create_local_dataframe(spark, rows, SCHEMAS["email_requests"])
        )
    )
    store.fix_records("long")

    def run(batch_size):
        predict = replace(writer, model=model).predict
        judge = judges.Judge("greets", "Hi", judge_model)
        return jobs.evaluate(store, predict, [judge], "long", batch_size=batch_size)

    # The run commits three trace batches, then three assessment batches.
    inject_failure(
        monkeypatch, Folder, "publish_as", after={"traces": 2, "assessments": 5}[stage]
    )
    with pytest.raises(InterruptedError):
        run(100)
    assert getattr(store, stage).batch_count() == 2
    assert (
        run(150).select("record_id").distinct().count()
        == store.traces_of("long").count()
        == 300
    )
    assert collect_sorted_rows(store.metrics.read(), "assessed", "passes") == [
        (300, 300)
    ]
    assert 600 < prediction_calls.value + judge_calls.value < 600 + 130


def test_email_rules_match_hand_computed_results(spark, writer):
    good_email = f"Dear Ada,\nHere is the quote you asked for. {'It is the quote. ' * 3}Call on Monday."
    bad_email = "Hey dude!! This is no SCAM,\nAda"
    retrieved_docs = [
        {"page_content": "Ada asked for the quote on Monday, and it is here"}
    ]
    base_trace = {
        "inputs": {"customer_name": "Alder", "user_instructions": "Send the quote"},
        "spans": [{"span_type": "RETRIEVER", "outputs": json.dumps(retrieved_docs)}],
    }
    emails = {"good": good_email, "bad": bad_email}
    rows = [
        base_trace | {"trace_id": name, "outputs": {"email": email}}
        for name, email in emails.items()
    ]
    cases = scoring.traces_to_cases(
        create_local_dataframe(spark, rows, SCHEMAS["traces"])
    )
    verdicts = scoring.assess(cases, rules.build_email_scorers(writer.accounts))
    assert (
        collect_sorted_rows(verdicts, "trace_id", "passed")
        == [("bad", False)] * 8 + [("good", True)] * 8
    )
    rationales = {
        row.scorer: json.loads(row.rationale)
        for row in verdicts.filter("passed").collect()
    }
    assert rationales["groundedness"] == {"score": 10 / 13}
    assert (
        rationales["relevance"] == rationales["follows_instructions"] == {"score": 0.5}
    )
    assert rationales["concise_communication"] == {"num_words": 24}
