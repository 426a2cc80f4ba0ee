"""Generation queries over the tables `email_requests`, `crm_accounts` and `embeddings`.

Queries that accept a model default to a deterministic stub.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.models import standins
from tetralake.models.calls import ChatRequest, Model
from tetralake.operators.generation import emails, retrieval, vectors
from tetralake.operators.generation.emails import MAX_TOKENS, PROMPT_TEMPLATE
from tetralake.plans.generation import jobs
from tetralake.plans.inputs import build_email_writer
from tetralake.sources.scratch import (
    get_or_create_output_database,
    create_scratch_database,
)
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import load


def retrieve_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each request's account, and return its meeting, ticket and contact documents."""
    requests = load(spark, sf_dir, "email_requests").select(
        "request_id", "customer_name"
    )
    retrieved = retrieval.with_documents(
        requests.distinct(), load(spark, sf_dir, "crm_accounts")
    )
    return retrieval.explode_documents(retrieved, "request_id")


def retrieve_by_vector(
    spark: SparkSession,
    sf_dir: str,
    k: int = 3,
    dimensions: int = 64,
    target_recall: float = vectors.RECALL,
    recall_sample_size: int = vectors.RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Retrieve the `k` most similar other documents for each embedding, as prompt context.

    The search is tuned to reach `target_recall` on a sample of `recall_sample_size` queries,
    measured against exact brute-force results.
    """
    valid_vectors = vectors.filter_valid_vectors(
        load(spark, sf_dir, "embeddings"), dimensions
    )
    return vectors.find_most_similar(
        valid_vectors, valid_vectors, k, target_recall, recall_sample_size
    )


def prompt_context(
    spark: SparkSession, sf_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Build each request's context and prompt, and flag whether it matched an account."""
    requests = load(spark, sf_dir, "email_requests").distinct()
    prompts = emails.with_prompt(
        requests, load(spark, sf_dir, "crm_accounts"), template
    )
    return prompts.select(
        "request_id", "customer_name", "account_found", "context", "prompt"
    )


def sales_email_batch(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    template: str = PROMPT_TEMPLATE,
    max_tokens: int = MAX_TOKENS,
    database: str | None = None,
) -> DataFrame:
    """Generate, trace and save a sales email for each request, recording failures per row."""
    database = get_or_create_output_database(spark, database)
    writer = replace(
        build_email_writer(spark, sf_dir, model),
        template=template,
        max_tokens=max_tokens,
    )
    requests = load(spark, sf_dir, "email_requests")
    saved_emails = jobs.write_emails(
        requests, writer, f"{database}.emails", f"{database}.traces"
    )
    return saved_emails.drop("account_found")


def trace_capture(
    spark: SparkSession, sf_dir: str, model: Model | None = None
) -> DataFrame:
    """Process each request, append its trace to a table, and return the stored spans."""
    traces = StoredTable(spark, f"{create_scratch_database(spark)}.traces")
    requests = load(spark, sf_dir, "email_requests")
    jobs.serve_requests(requests, build_email_writer(spark, sf_dir, model), traces)
    spans = traces.read().select(
        "*", emails.traced_request_id(), F.explode("spans").alias("span")
    )
    return spans.selectExpr(
        "request_id",
        "span.span_type",
        "trace_id",
        "span.span_id",
        "span.parent_id",
        "timestamp_ms",
        "span.status AS span_status",
        "IF(span.span_type = 'RETRIEVER', json_array_length(span.outputs), NULL) AS num_documents",
        "IF(span.parent_id IS NULL, outputs.email, NULL) AS email",
    )


def predict_batch_resume(
    spark: SparkSession,
    sf_dir: str,
    model: Model | None = None,
    batch_size: int = jobs.BATCH_SIZE,
) -> DataFrame:
    """Simulate a model outage and a restart that keeps saved successes and retries failures."""

    def should_fail(request: ChatRequest) -> bool:
        return request.variables["request_id"] % 10 == 0

    requests = load(spark, sf_dir, "email_requests")
    writer = build_email_writer(spark, sf_dir, model)
    job = jobs.ResumableBatch(spark, f"{create_scratch_database(spark)}.outcomes")
    failing_writer = replace(
        writer, model=standins.with_outage(writer.model, should_fail)
    )
    for current_writer in (failing_writer, writer):
        job.run(requests, current_writer, batch_size)
    return job.outcomes.read().drop("error")
