"""Batch email generation jobs. Requests that are already complete are not sent to the model again.

Pending requests are processed and saved in batches of about `batch_size`, so an interrupted job
loses at most one batch.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tetralake.operators.generation.emails import (
    EmailWriter,
    requests_to_calls,
    extract_emails,
)
from tetralake.operators.relational import iter_batches, spread
from tetralake.sources.stored import KeyedTable, StoredTable

log = logging.getLogger(__name__)

BATCH_SIZE = 100_000


def serve_requests(
    requests: DataFrame,
    writer: EmailWriter,
    traces: StoredTable,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Process each distinct request without a saved trace and append its trace, even on failure."""
    pending = traces.unsaved(requests_to_calls(requests.distinct()), "trace_id")
    with traces.loading():
        for batch in iter_batches(
            writer.predict.prepare(pending), "trace_id", batch_size
        ):
            traces.append(writer.predict.answer(spread(batch)))


def write_emails(
    requests: DataFrame, writer: EmailWriter, emails_table: str, traces_table: str
) -> DataFrame:
    """Process the requests, save their traces and emails, and return all saved emails.

    Emails are extracted from the saved traces, so a failure between the two writes loses no
    model responses.
    """
    emails = StoredTable(requests.sparkSession, emails_table)
    traces = StoredTable(requests.sparkSession, traces_table)
    serve_requests(requests, writer, traces)
    emails.append(emails.unsaved(extract_emails(traces.read()), "request_id"))
    return emails.read()


class ResumableBatch:
    """A batch job that stores each request's latest outcome so that reruns can retry failures."""

    def __init__(self, spark: SparkSession, table: str):
        self.outcomes = KeyedTable(spark, table, ["request_id"], newest_by=["attempts"])

    def run(
        self, requests: DataFrame, writer: EmailWriter, batch_size: int = BATCH_SIZE
    ) -> int:
        """Attempt each new or failed request once and return the number of model calls."""
        pending = requests.distinct().withColumn("attempts", F.lit(1))
        if self.outcomes.exists():
            previous_outcomes = self.outcomes.read().selectExpr(
                "request_id", "status", "attempts AS earlier"
            )
            pending = (
                pending.join(previous_outcomes, "request_id", "left")
                .filter("status IS DISTINCT FROM 'OK'")
                .withColumn("attempts", F.expr("coalesce(earlier, 0) + 1"))
                .drop("status", "earlier")
            )
        num_calls, output_columns = 0, (
            "request_id",
            "attempts",
            "status",
            "email",
            "error",
        )

        def process_batches() -> Iterator[DataFrame]:
            nonlocal num_calls
            for batch in iter_batches(
                writer.prepare(pending), "request_id", batch_size
            ):
                yield writer.write_prepared(spread(batch)).select(*output_columns)
                num_calls += batch.count()

        self.outcomes.upsert_all(process_batches())
        log.info("%s: %d model calls in this run", self.outcomes.name, num_calls)
        return num_calls
