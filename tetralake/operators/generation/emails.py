"""The sales email application: retrieve an account's notes, render a prompt and call a model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tetralake.functions.text import fill_template
from tetralake.models.calls import Model, prompt_model
from tetralake.operators.evaluation import recording
from tetralake.operators.generation.retrieval import (
    build_account_documents,
    with_account,
    with_documents,
)
from tetralake.operators.relational import is_broadcastable, rebalance

APPLICATION = "generate_sales_email"
MAX_TOKENS = 2000
SYSTEM_MESSAGE = "You draft emails on behalf of a sales team."
PROMPT_TEMPLATE = """Draft a short, personal follow-up email to the customer below.

What we know about the customer:
{context}

What the sender asks for:
{user_instructions}"""

_INPUTS = ("customer_name", "user_instructions")
_PLACEHOLDERS = (*_INPUTS, "contact_name", "context")
_REQUEST_TAG = "request.id"


def with_prompt(
    requests: DataFrame, accounts: DataFrame, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Add the columns from `with_documents` and a rendered `prompt`.

    The template may use {customer_name}, {user_instructions}, {contact_name} and {context}.
    """
    return with_documents(requests, accounts).withColumn("prompt", _prompt(template))


def _prompt(template: str) -> Column:
    return fill_template(template, {name: F.col(name) for name in _PLACEHOLDERS})


@dataclass(frozen=True)
class EmailWriter:
    """Generates one email per row with one model call. A failed call affects only its own row."""

    accounts: DataFrame
    model: Model
    template: str = PROMPT_TEMPLATE
    max_tokens: int = MAX_TOKENS
    system_message: str = SYSTEM_MESSAGE

    def write(self, requests: DataFrame) -> DataFrame:
        """Add `status`, `email`, `error`, the call's `outcome` and the `with_prompt` columns."""
        return self.write_prepared(self._balance(self.prepare(requests)))

    def prepare(self, requests: DataFrame) -> DataFrame:
        """Join requests to accounts. This scans all accounts, so call it once per backlog."""
        return with_account(requests, self.accounts)

    def write_prepared(self, prepared: DataFrame) -> DataFrame:
        """Generate emails as `write` does, for any subset of the rows returned by `prepare`."""
        prompts = build_account_documents(prepared).withColumn(
            "prompt", _prompt(self.template)
        )
        variable_cols = [
            name for name in (*_PLACEHOLDERS, "request_id") if name in prompts.columns
        ]
        outcome = prompt_model(
            self.model,
            F.col("prompt"),
            system=self.system_message,
            max_tokens=self.max_tokens,
            variables={name: F.col(name) for name in variable_cols},
        )
        return prompts.withColumn("outcome", outcome).select(
            "*",
            recording.status_of(F.col("outcome.error")).alias("status"),
            F.col("outcome.text").alias("email"),
            "outcome.error",
        )

    @property
    def predict(self) -> recording.StagedPrediction:
        """A predictor mapping each `recording` call to a trace with root, retriever and model spans."""
        return recording.StagedPrediction(
            self._trace, self._prepare_calls, self._balance
        )

    def _balance(self, prepared: DataFrame) -> DataFrame:
        """Rebalance after a shuffle join on customer, which can leave the partitions skewed."""
        return prepared if is_broadcastable(self.accounts) else rebalance(prepared)

    def _prepare_calls(self, calls: DataFrame) -> DataFrame:
        keyed_calls = calls.withColumn(
            "customer_name", F.col("inputs")["customer_name"]
        )
        return self.prepare(keyed_calls).drop("customer_name")

    def _trace(self, prepared: DataFrame) -> DataFrame:
        inputs = {name: F.col("inputs")[name] for name in _INPUTS}
        responses = self.write_prepared(prepared.withColumns(inputs))
        outcome = F.col("outcome")
        retrieval_span = recording.Span(
            "retrieve_account_documents",
            "RETRIEVER",
            inputs=F.struct("customer_name"),
            outputs=F.col("documents"),
        )
        usage = F.struct("outcome.input_tokens", "outcome.output_tokens").alias("usage")
        generation_span = recording.Span(
            "chat",
            "CHAT_MODEL",
            inputs=F.struct(
                F.lit(self.model.name).alias("model"),
                F.lit(self.max_tokens).alias("max_tokens"),
            ),
            outputs=F.struct("outcome.finish_reason", usage),
            outcome=outcome,
        )
        outputs = F.create_map(F.lit("email"), "email")
        return recording.calls_to_traces(
            responses,
            APPLICATION,
            outcome,
            outputs,
            [retrieval_span, generation_span],
            self.model.name,
        )


def requests_to_calls(requests: DataFrame) -> DataFrame:
    """Convert live requests to `recording` calls, deriving the trace id from the request id."""
    request_id = F.col("request_id").cast("string")
    return requests.select(
        F.concat(F.lit("request-"), request_id).alias("trace_id"),
        F.lit(None).cast("string").alias("run_id"),
        F.col("requested_ms").alias("timestamp_ms"),
        F.create_map(F.lit(_REQUEST_TAG), request_id).alias("tags"),
        F.map_from_arrays(F.lit(list(_INPUTS)), F.array(*_INPUTS)).alias("inputs"),
    )


def traced_request_id() -> Column:
    """Return a trace's request id, or null if the trace did not come from a live request."""
    return F.col("tags")[_REQUEST_TAG].cast("long").alias("request_id")


def extract_emails(traces: DataFrame) -> DataFrame:
    """Extract the result of each live request from its trace."""
    account_found = (
        "exists(spans, span -> span.span_type = 'RETRIEVER' AND span.outputs != '[]')"
    )
    return traces.filter(traced_request_id().isNotNull()).select(
        traced_request_id(),
        "inputs.customer_name",
        F.expr(account_found).alias("account_found"),
        "status",
        "outputs.email",
        "error",
    )
