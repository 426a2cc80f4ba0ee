"""Queries that run the streaming jobs by replaying stored tables incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.models import standins
from tetralake.models.calls import Model
from tetralake.operators.documents.financials import TABLE_ENTRY
from tetralake.operators.evaluation import rules
from tetralake.operators.generation.emails import APPLICATION
from tetralake.plans.inputs import (
    REQUEST_COLUMNS,
    build_email_writer,
    create_grant_filter,
    build_zone_index,
)
from tetralake.sources.folders import write_folder
from tetralake.sources.scratch import create_scratch_database, create_scratch_folder
from tetralake.sources.tables import load
from tetralake.streaming import jobs
from tetralake.streaming.replay import replay


def _run_streaming_job(
    spark: SparkSession, sf_dir: str, job, *table_names: str
) -> DataFrame:
    replay({name: load(spark, sf_dir, name) for name in table_names}, job.start)
    return job.result()


def stream_zone_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count incoming points per zone and day."""
    job = jobs.ZoneCounts(
        spark, create_scratch_database(spark), build_zone_index(spark, sf_dir)
    )
    return _run_streaming_job(spark, sf_dir, job, "geo_features")


def stream_pdf_ingest(
    spark: SparkSession, sf_dir: str, model: Model | None = None
) -> DataFrame:
    """Convert the files that arrive in a folder and extract their financial totals."""
    files = load(spark, sf_dir, "pdf_files").filter(~F.col("path").contains("/"))
    folder = create_scratch_folder(spark, "files")
    write_folder(files, folder)
    job = jobs.PdfIngest(
        spark, create_scratch_database(spark), folder, model or standins.column_adder()
    )
    file_events = files.selectExpr("path", "bigint(length(content)) AS size_bytes")
    replay({"file_arrivals": file_events}, job.start)
    return job.result().select(
        "path",
        "converted",
        "num_pages",
        "num_tables",
        "total_expenditures",
        "total_profits",
    )


def stream_extraction_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update each document's per-table financial rows as model replies arrive."""
    job = jobs.ExtractionRows(spark, create_scratch_database(spark))
    financial_rows = _run_streaming_job(spark, sf_dir, job, "extraction_replies")
    return financial_rows.select("path", "entry_index", "reply_id", *TABLE_ENTRY.names)


def stream_email_generation(
    spark: SparkSession, sf_dir: str, model: Model | None = None
) -> DataFrame:
    """Generate emails for incoming requests, with retrieval, a model call and a trace for each."""
    job = jobs.EmailGeneration(
        spark, create_scratch_database(spark), build_email_writer(spark, sf_dir, model)
    )
    emails = _run_streaming_job(spark, sf_dir, job, "email_requests")
    return emails.select("request_id", "account_found", "status", "email")


def stream_trace_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track call volume and error rate per application over a 10-minute sliding window."""
    return _run_streaming_job(
        spark, sf_dir, jobs.TraceHealth(spark, create_scratch_database(spark)), "traces"
    )


def stream_dataset_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge successful traces into the evaluation dataset as they arrive."""
    job = jobs.DatasetMerge(spark, create_scratch_database(spark), APPLICATION)
    records = _run_streaming_job(spark, sf_dir, job, "traces")
    return records.select(
        "source_trace_id", "updated_ms", "num_traces", *REQUEST_COLUMNS
    )


def stream_trace_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score live replies as they arrive and track daily pass rates per model and scorer."""
    scorers = [
        rules.groundedness(),
        rules.relevance(),
        rules.safety(),
        rules.professional_tone(),
    ]
    job = jobs.TraceScoring(spark, create_scratch_database(spark), APPLICATION, scorers)
    return _run_streaming_job(spark, sf_dir, job, "traces")


def stream_feedback_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the trace and human feedback streams, keeping feedback up to an hour after its trace."""
    job = jobs.FeedbackJoin(spark, create_scratch_database(spark))
    return _run_streaming_job(spark, sf_dir, job, "traces", "assessments")


def stream_secured_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append incoming sales to a row-filtered table and total those visible to each group."""
    database = create_scratch_database(spark)
    row_filter = create_grant_filter(spark, sf_dir, database)
    grants = load(spark, sf_dir, "group_grants")
    job = jobs.SecuredSales(spark, database, row_filter, grants)
    return _run_streaming_job(spark, sf_dir, job, "regional_sales")
