"""Model calls as Column expressions.

A call never fails the job: its result is a struct that holds either `text` or `error`. Every
DataFrame action and task retry repeats the calls, so jobs persist results before using them.
Filter before calling, because Spark does not push predicates down past a call.
"""

import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from tetralake.functions.strict_json import json_schema
from tetralake.models.replies import extract_valid_json

# Number of requests and replies a task holds as Python objects per concurrent call.
_ROWS_PER_BATCH = 512
_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "error": pa.string(),
        "finish_reason": pa.string(),
        "input_tokens": pa.int64(),
        "output_tokens": pa.int64(),
        "latency_ms": pa.int64(),
    }
)


@dataclass
class ChatRequest:
    """A model request. `variables` holds the prompt's inputs for client-side logging or routing."""

    messages: list[dict[str, str]]
    max_tokens: int | None = None
    response_schema: dict | None = None
    variables: dict = field(default_factory=dict)

    @property
    def prompt(self) -> str:
        return self.messages[-1]["content"]


@dataclass
class ChatResponse:
    """A model response. Only the first choice is used."""

    choices: Sequence[str]
    finish_reason: str = "stop"
    input_tokens: int | None = None
    output_tokens: int | None = None


class RejectedRequest(Exception):
    """Raised by a client when a request fails with a non-retryable error."""


Client = Callable[[ChatRequest], ChatResponse | str]


@dataclass(frozen=True)
class Model:
    """A named model. `connect` runs once per task and returns the client function.

    Each task keeps up to `concurrency` calls in flight, so the client must be thread-safe if that
    is above 1. Each call is tried up to `attempts` times, with exponential backoff.
    """

    name: str
    connect: Callable[[], Client]
    concurrency: int = 1
    attempts: int = 1
    first_pause_secs: float = 1.0


def chat(
    model: Model,
    messages: Column,
    *,
    max_tokens: int | None = None,
    response_schema: StructType | None = None,
    variables: Mapping[str, Column] | None = None,
) -> Column:
    """Send each row's array of `(role, content)` messages to `model`, skipping null arrays.

    The result has `text`, `error`, `finish_reason`, `input_tokens`, `output_tokens` and
    `latency_ms`. Assign it to a column before reading its fields, or each access triggers a call.
    """
    variable_cols = [value.alias(name) for name, value in (variables or {}).items()]
    schema = json_schema(response_schema) if response_schema else None

    def handle_row(send: Callable[[ChatRequest], dict], row: dict) -> dict:
        if (messages := row.pop("messages")) is None:
            return {}
        return send(ChatRequest(list(messages), max_tokens, schema, row))

    return _make_model_udf(model, handle_row)(
        F.struct(messages.alias("messages"), *variable_cols)
    ).alias("outcome")


def prompt_model(
    model: Model, prompt: Column, *, system: str | None = None, **options
) -> Column:
    """Call `chat` with an optional system message and one user message, skipping null prompts."""
    turns = (
        {"user": prompt}
        if system is None
        else {"system": F.lit(system), "user": prompt}
    )
    messages = [
        F.struct(F.lit(role).alias("role"), content.alias("content"))
        for role, content in turns.items()
    ]
    return chat(model, F.when(prompt.isNotNull(), F.array(*messages)), **options)


def register_model(
    spark: SparkSession, udf_name: str, model: Model, *, max_tokens: int | None = None
) -> None:
    """Register `model` as a SQL UDF, called as in `SELECT udf_name('Shorten: ' || body).text`.

    The type of an optional second argument sets the response schema: `CAST(NULL AS STRUCT<n: INT>)`.
    The schema is sent to the model, and `text` is then conforming JSON with no 'result' wrapper.
    A reply that fails validation is included in `error`.
    """

    def handle_row(
        send: Callable[[ChatRequest], dict],
        prompt: str | None,
        response_schema: StructType | None = None,
    ) -> dict:
        if prompt is None:
            return {}
        schema = json_schema(response_schema) if response_schema else None
        result = send(
            ChatRequest([{"role": "user", "content": prompt}], max_tokens, schema)
        )
        if response_schema and "text" in result:
            reply = result["text"].decode()
            result["text"] = extract_valid_json(reply, response_schema)
            if result["text"] is None:
                result["error"] = f"the reply does not fit the response format: {reply}"
        return result

    spark.udf.register(udf_name, _make_model_udf(model, handle_row))


def _make_model_udf(
    model: Model, row_handler: Callable[..., dict]
) -> Callable[..., Column]:
    """Build an Arrow UDF that evaluates `row_handler(send, value, *types)` for each row.

    `value` comes from the first column. Additional columns contribute only their data types.
    """

    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        handle_row = partial(row_handler, partial(_call_model, model, model.connect()))
        with ThreadPoolExecutor(model.concurrency) as pool:
            map_fn = pool.map if model.concurrency > 1 else map
            chunk_size = _ROWS_PER_BATCH * model.concurrency
            for batch in batches:
                value_col, *type_cols = batch if isinstance(batch, tuple) else (batch,)
                types = [repeat(from_arrow_type(column.type)) for column in type_cols]
                for start in range(0, len(value_col), chunk_size):
                    values = value_col.slice(start, chunk_size).to_pandas(
                        integer_object_nulls=True
                    )
                    yield pa.array(
                        list(map_fn(handle_row, values, *types)), _RESULT_TYPE
                    )

    # Mark the UDF nondeterministic so Spark never duplicates it into filters or other projections.
    return F.arrow_udf(call_model, from_arrow_type(_RESULT_TYPE)).asNondeterministic()


def describe_error(error: Exception) -> str:
    """Format an exception as a non-empty message that is safe to store as UTF-8."""
    return f"{type(error).__name__}: {error}".encode(errors="replace").decode()


def _call_model(model: Model, client: Client, request: ChatRequest) -> dict:
    start_time = time.monotonic()
    for attempt in range(max(model.attempts, 1)):
        if attempt:
            time.sleep(
                model.first_pause_secs * 2 ** (attempt - 1) * random.uniform(0.5, 1.5)
            )
        try:
            result = _parse_first_choice(client(request))
            break
        except Exception as error:
            result = {"error": describe_error(error)}
            if isinstance(error, RejectedRequest):
                break
    return result | {"latency_ms": int(1000 * (time.monotonic() - start_time))}


def _parse_first_choice(response: ChatResponse | str) -> dict:
    """Convert all fields eagerly so a malformed response fails only its row, not the batch."""
    if isinstance(response, str):
        response = ChatResponse([response])
    usage = {
        "input_tokens": response.input_tokens,
        "output_tokens": response.output_tokens,
    }
    return {
        "text": response.choices[0].encode(),
        "finish_reason": str(response.finish_reason).encode(),
        **{name: int(count) for name, count in usage.items() if count is not None},
    }
