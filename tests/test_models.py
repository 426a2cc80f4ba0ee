"""Tests for model calls: one call per row, retries and row-level error isolation.

All prompts, responses and the bearer token are synthetic test data.
"""

import io
import json
import threading
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import with_call_counter, collect_sorted_rows
from tetralake.models import endpoint, standins
from tetralake.models.calls import (
    ChatRequest,
    ChatResponse,
    Model,
    RejectedRequest,
    prompt_model,
    register_model,
)
from tetralake.operators.documents import financials, summaries
from tetralake.sources.tables import create_local_dataframe


def texts(spark, *values):
    return create_local_dataframe(
        spark, list(enumerate(values)), "doc_id bigint, text string"
    )


def test_model_is_called_once_per_non_null_text(spark):
    model, calls = with_call_counter(
        spark, standins.lead_summariser("Shorten: ", words=2)
    )
    summarised = summaries.summarise(
        texts(spark, "a b c", None, " "), "text", model, "Shorten: "
    )
    valid_summaries = summarised.filter("summary_error IS NULL")
    assert collect_sorted_rows(valid_summaries, "doc_id", "ai_summary") == [
        (0, "a b"),
        (1, None),
        (2, ""),
    ]
    assert calls.value == 2


def test_registered_model_is_callable_from_sql(spark):
    model, calls = with_call_counter(
        spark, standins.lead_summariser("Shorten: ", words=1)
    )
    register_model(spark, "shorten", model)
    summarised = texts(spark, "a b", None).selectExpr(
        "shorten('Shorten: ' || text).text AS short"
    )
    assert collect_sorted_rows(summarised.filter("short IS DISTINCT FROM ''")) == [
        (None,),
        ("a",),
    ]
    assert calls.value == 1


def test_sql_response_schema_is_enforced_per_row(spark):
    # Synthetic responses that the model echoes back.
    valid = ['{"n": [1, null]}', '```json\n{"result": {"n": [1, null]}}\n```']
    invalid = [
        '{"n": ["1"]}',
        '{"n": [1.5]}',
        '{"n": 1}',
        '{"m": []}',
        "null",
        "Sorry.",
    ]
    register_model(spark, "echo", Model("echo", lambda: lambda request: request.prompt))
    call_expr = "echo(text, CAST(NULL AS STRUCT<n: ARRAY<INT>>)) AS it"
    responses = texts(spark, *valid, *invalid).selectExpr(call_expr)
    outcomes = collect_sorted_rows(
        responses.selectExpr("it.text", "it.error LIKE '%does not fit%'")
    )
    assert outcomes == [(None, True)] * len(invalid) + [(valid[0], None)] * len(valid)


def test_request_includes_messages_max_tokens_and_schema(spark):
    def echo(request):
        request_fields = [
            request.messages,
            request.max_tokens,
            request.response_schema["required"],
        ]
        return ChatResponse([json.dumps(request_fields), "second choice"])

    schema = StructType.fromDDL("n int")
    options = {"system": "Be brief", "max_tokens": 7, "response_schema": schema}
    outcome = texts(spark, "Hi").select(
        prompt_model(Model("echo", lambda: echo), F.col("text"), **options)
    )
    messages = [
        {"role": "system", "content": "Be brief"},
        {"role": "user", "content": "Hi"},
    ]
    assert json.loads(outcome.first()[0].text) == [messages, 7, ["n"]]


def test_failures_are_retried_and_then_recorded(spark):
    def connect():
        attempts = Counter()

        def call(request):
            attempts[request.prompt] += 1
            if request.prompt == "rejected":
                raise RejectedRequest(attempts[request.prompt])
            if request.prompt == "down" or attempts[request.prompt] < 2:
                raise OSError(attempts[request.prompt])
            return {"flaky": "fine", "mute": ChatResponse([]), "garbled": "\ud800"}[
                request.prompt
            ]

        return call

    model = Model("shaky", connect, attempts=3, first_pause_secs=0)
    prompts = texts(spark, "flaky", "down", "rejected", "mute", "garbled")
    outcomes = [
        row[0] for row in prompts.select(prompt_model(model, F.col("text"))).collect()
    ]
    assert [outcome.text for outcome in outcomes] == ["fine", None, None, None, None]
    assert [outcome.error for outcome in outcomes[:3]] == [
        None,
        "OSError: 3",
        "RejectedRequest: 1",
    ]
    assert all(outcome.error for outcome in outcomes[3:])


def test_calls_within_task_run_concurrently_and_preserve_order(spark):
    def connect():
        barrier = threading.Barrier(4, timeout=20)
        return lambda request: f"{barrier.wait() >= 0} {request.prompt}"

    prompts = texts(spark, *"abcdefgh").coalesce(1)
    outcomes = prompts.select(
        prompt_model(Model("slow", connect, concurrency=4), F.col("text"))
    ).collect()
    assert [row[0].text for row in outcomes] == [
        f"True {letter}" for letter in "abcdefgh"
    ]


def test_extraction_supports_custom_schema(spark):
    model = Model("wrapped", lambda: lambda request: '{"result": {"rows": 3}}')
    documents = texts(spark, "| a |").withColumnRenamed("text", "tables_markdown")
    extracted = financials.extract(documents, model, StructType.fromDDL("rows int"))
    assert collect_sorted_rows(extracted, "status", "rows") == [("ok", 3)]


def test_chunked_summarisation_isolates_non_convergence_and_call_errors(spark):
    def fake_summarise(request):
        if "bad" in request.prompt:
            raise OSError("down")
        return request.prompt if "same" in request.prompt else "ok"

    documents = texts(spark, "a b c d e", "same same same", "a b bad")
    result = summaries.summarise_in_chunks(
        documents, Model("stubborn", lambda: fake_summarise), 2
    )
    assert collect_sorted_rows(result) == [
        (0, 3, 6, "ok", None),
        (1, 1, 2, None, "the summaries are no shorter than the text"),
        (2, 1, 2, None, "OSError: down"),
    ]


def test_endpoint_client_uses_chat_completions_api(spark, monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        choice = {"message": {"content": "Hello"}, "finish_reason": "length"}
        usage = {"prompt_tokens": 3, "completion_tokens": 1}
        return io.StringIO(json.dumps({"choices": [choice], "usage": usage}))

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_TOKEN", "made-up")
    session = spark.newSession()
    assert endpoint.get_configured_model(session, "judge") is None
    session.conf.set("spark.tetralake.judge.url", "https://models.example/chat")
    session.conf.set("spark.tetralake.judge.model", "big")
    session.conf.set("spark.tetralake.judge.tokenVariable", "MODEL_TOKEN")
    messages = [{"role": "user", "content": "Hi"}]
    response = endpoint.get_configured_model(session, "judge").connect()(
        ChatRequest(messages, 1)
    )
    assert response == ChatResponse(["Hello"], "length", 3, 1)
    assert json.loads(sent_requests[0].data) == {
        "model": "big",
        "messages": messages,
        "max_tokens": 1,
    }
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up"


@pytest.mark.parametrize(
    ("status", "raised"), [(400, RejectedRequest), (429, HTTPError)]
)
def test_only_transient_http_errors_are_retryable(monkeypatch, status, raised):
    def raise_http_error(request, timeout):
        raise HTTPError(request.full_url, status, "refused", {}, None)

    monkeypatch.setattr(endpoint, "urlopen", raise_http_error)
    with pytest.raises(raised):
        endpoint.create_endpoint_model("https://models.example/chat", "big").connect()(
            ChatRequest([])
        )
