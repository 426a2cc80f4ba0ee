"""A client for any HTTP service that implements the common chat-completions API."""

import json
import os
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

from tetralake.models.calls import (
    ChatRequest,
    ChatResponse,
    Client,
    Model,
    RejectedRequest,
)

# Request timeout and rate limit: the 4xx errors that may succeed on retry.
_RETRYABLE_STATUSES = (408, 429)


def create_endpoint_model(
    url: str,
    name: str,
    token_env_var: str | None = None,
    *,
    concurrency: int = 8,
    attempts: int = 4,
    timeout_secs: float = 120,
) -> Model:
    """Create a `Model` that calls the model `name` served at `url`.

    `token_env_var` names an executor environment variable that holds a bearer token. It is read
    inside the task, so the secret never appears in query plans or event logs.
    """

    def connect() -> Client:
        headers = {"Content-Type": "application/json"}
        if token_env_var:
            headers["Authorization"] = f"Bearer {os.environ[token_env_var]}"

        def send(request: ChatRequest) -> ChatResponse:
            body = json.dumps(_build_payload(name, request)).encode()
            try:
                with urlopen(
                    Request(url, body, headers), timeout=timeout_secs
                ) as response:
                    return _parse_response(json.load(response))
            except HTTPError as error:
                if error.code < 500 and error.code not in _RETRYABLE_STATUSES:
                    raise RejectedRequest(
                        f"HTTP {error.code} {error.reason}"
                    ) from error
                raise

        return send

    return Model(name, connect, concurrency, attempts)


def get_configured_model(spark: SparkSession, role: str) -> Model | None:
    """Create the model configured by `spark.tetralake.<role>.url`, `.model` and `.tokenVariable`."""
    prefix = f"spark.tetralake.{role}"
    url = spark.conf.get(f"{prefix}.url", None)
    if url is None:
        return None
    token_env_var = spark.conf.get(f"{prefix}.tokenVariable", None)
    return create_endpoint_model(url, spark.conf.get(f"{prefix}.model"), token_env_var)


def _build_payload(name: str, request: ChatRequest) -> dict:
    payload = {"model": name, "messages": request.messages}
    if request.max_tokens is not None:
        payload["max_tokens"] = request.max_tokens
    if request.response_schema is not None:
        schema_spec = {"name": "result", "schema": request.response_schema}
        payload["response_format"] = {"type": "json_schema", "json_schema": schema_spec}
    return payload


def _parse_response(body: dict) -> ChatResponse:
    usage = body.get("usage") or {}
    return ChatResponse(
        [choice["message"]["content"] for choice in body["choices"]],
        body["choices"][0].get("finish_reason") or "stop",
        usage.get("prompt_tokens"),
        usage.get("completion_tokens"),
    )
