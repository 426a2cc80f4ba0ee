"""Streaming jobs. Each manages its own tables in one database and exposes `start` and `result`.

Inputs are projected to the required columns before deduplication to keep state and shuffles small.
Running totals are not kept in the state store: each micro-batch upserts partial aggregates that
the target table sums, so arbitrarily late data is handled at no extra cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tetralake.functions.dates import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    epoch_ms_to_timestamp,
    to_utc_date,
)
from tetralake.models.calls import Model
from tetralake.operators.access.entitlements import compute_group_totals
from tetralake.operators.access.row_filters import RowFilter, SecuredTable
from tetralake.operators.documents import financials
from tetralake.operators.evaluation import datasets, feedback, scoring, traces
from tetralake.operators.evaluation.recording import MODEL_TAG, NAME_TAG
from tetralake.operators.generation.emails import (
    EmailWriter,
    requests_to_calls,
    extract_emails,
)
from tetralake.operators.relational import skew_join, spread
from tetralake.operators.spatial.joins import ZoneIndex
from tetralake.operators.spatial.shapes import with_coordinates
from tetralake.plans.documents.jobs import ConversionConfig, ReplyStore
from tetralake.sources.stored import KeyedTable, StoredTable
from tetralake.sources.tables import SCHEMAS, create_local_dataframe
from tetralake.streaming.runner import (
    StreamOptions,
    to_epoch_day,
    build_day_filter,
    start_deduplicated,
)

_VERDICT_COLUMNS = ("assessment_id", "trace_id", "scorer", "passed")


class ZoneCounts:
    """Counts points per zone and UTC day, quarantining those missing coordinates or a timestamp."""

    def __init__(self, spark: SparkSession, database: str, zones: ZoneIndex):
        self.zones = zones
        keys = ["zone_id", "day"]
        self.counts = KeyedTable(
            spark, f"{database}.zone_counts", keys, summed=["points"]
        )
        self.rejected = StoredTable(spark, f"{database}.rejected_points")
        self.seen = StoredTable(spark, f"{database}.counted_point_ids")

    def start(self, features: DataFrame, options: StreamOptions) -> StreamingQuery:
        points = features.filter("layer = 'points'").select("id", "wkt", "recorded_at")
        return start_deduplicated(
            points, "id", F.col("recorded_at"), self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.counts.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        points = with_coordinates(spread(batch_df))
        is_valid = F.expr("x IS NOT NULL AND recorded_at IS NOT NULL")
        self.rejected.append(points.filter(~is_valid).drop("x", "y"), batch_label)
        day = to_utc_date(F.unix_millis("recorded_at")).alias("day")
        valid_points = points.filter(is_valid).select("x", "y", day)
        grouped_points = self.zones.within(valid_points).groupBy("zone_id", "day")
        self.counts.upsert(
            grouped_points.agg(F.count("*").alias("points")), batch_label
        )


class PdfIngest:
    """Converts the files that arrive in a folder and extracts their financial totals.

    The input is a stream of file notifications, such as a storage service's event log, so the
    folder is never listed and no file name is skipped. An invalid file produces an error row.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        folder: str,
        model: Model,
        conversion_config: ConversionConfig = ConversionConfig(),
    ):
        self.folder = folder
        self.model = model
        self.conversion = conversion_config
        self.conversions = StoredTable(spark, f"{database}.conversions")
        self.totals = StoredTable(spark, f"{database}.document_totals")
        self.seen = StoredTable(spark, f"{database}.ingested_paths")

    def start(self, file_events: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the stream. File events have no timestamp, so deduplicate against all stored paths."""
        return start_deduplicated(
            file_events, "path", None, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        self.conversions.append(
            self.conversion.records_in(batch_df, self.folder), batch_label
        )
        documents = self.conversions.read_batch(batch_label).drop("full_markdown")
        num_tables = F.regexp_count("tables_markdown", F.lit(r"(?dm)^Table \d+:$"))
        totals = financials.extract(
            documents.withColumn("num_tables", num_tables), self.model
        )
        self.totals.append(totals.drop("tables_markdown"), batch_label)


class ExtractionRows:
    """Keeps each document's per-table rows in sync with its latest valid reply."""

    def __init__(self, spark: SparkSession, database: str):
        table_names = f"{database}.current_replies", f"{database}.rejected_replies"
        self.store = ReplyStore(spark, *table_names)
        self.seen = StoredTable(spark, f"{database}.received_reply_ids")

    def start(self, replies: DataFrame, options: StreamOptions) -> StreamingQuery:
        event_time = epoch_ms_to_timestamp("replied_ms")
        return start_deduplicated(
            replies, "reply_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.store.financial_rows()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        validated = financials.validate(batch_df)
        self.store.quarantine.append(financials.rejected(validated), batch_label)
        self.store.accept(validated, batch_label)


class EmailGeneration:
    """Processes each incoming request once and appends its trace and generated email."""

    def __init__(self, spark: SparkSession, database: str, writer: EmailWriter):
        self.writer = writer
        self.traces = StoredTable(spark, f"{database}.traces")
        self.emails = StoredTable(spark, f"{database}.emails")
        self.seen = StoredTable(spark, f"{database}.answered_request_ids")

    def start(self, requests: DataFrame, options: StreamOptions) -> StreamingQuery:
        event_time = epoch_ms_to_timestamp("requested_ms")
        return start_deduplicated(
            requests, "request_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.emails.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        self.traces.append(
            self.writer.predict(requests_to_calls(spread(batch_df))), batch_label
        )
        self.emails.append(
            extract_emails(self.traces.read_batch(batch_label)), batch_label
        )


class TraceHealth:
    """Tracks call volume and error rate per application over a sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        window_ms: int = 10 * MINUTE_MS,
        slide_ms: int = 5 * MINUTE_MS,
    ):
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        keys = ["window_start_ms", "trace_name"]
        sum_columns = ["num_traces", "errors"]
        self.windows = KeyedTable(
            spark, f"{database}.trace_health", keys, summed=sum_columns
        )
        self.seen = StoredTable(spark, f"{database}.counted_trace_ids")

    def start(self, traces_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        trace_name = traces.tag(NAME_TAG).alias("trace_name")
        calls = traces_df.select("trace_id", "timestamp_ms", "status", trace_name)
        event_time = epoch_ms_to_timestamp("timestamp_ms")
        return start_deduplicated(
            calls, "trace_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn(
            "error_rate", F.expr("errors / num_traces")
        )

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        self.windows.upsert(
            traces.compute_health_counts(batch_df, self.window_ms, self.slide_ms),
            batch_label,
        )


class DatasetMerge:
    """Merges an application's successful traces into a dataset, counting the traces per record."""

    def __init__(self, spark: SparkSession, database: str, application: str):
        self.application = application
        self.dataset = KeyedTable(
            spark,
            f"{database}.eval_dataset",
            ["record_id"],
            newest_by=datasets.TRACE_RECENCY_ORDER,
            summed=["num_traces"],
        )
        self.seen = StoredTable(spark, f"{database}.merged_trace_ids")

    def start(self, traces_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        records = datasets.traces_to_records(
            traces.filter_by_application(traces_df, self.application)
        )
        event_time = epoch_ms_to_timestamp("updated_ms")
        return start_deduplicated(
            records, "source_trace_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.dataset.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        self.dataset.upsert(
            batch_df.withColumn("num_traces", F.expr("1L")), batch_label
        )


class TraceScoring:
    """Scores an application's live replies and tracks daily pass rates per model and scorer."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        application: str,
        scorers: Sequence[scoring.Scorer],
    ):
        self.application = application
        self.scorers = scorers
        self.assessments = StoredTable(spark, f"{database}.live_assessments")
        keys = ["day", "model", "scorer"]
        sum_columns = ["scored", "passes"]
        self.rates = KeyedTable(
            spark, f"{database}.daily_pass_rates", keys, summed=sum_columns
        )
        self.seen = StoredTable(spark, f"{database}.scored_trace_ids")

    def start(self, traces_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        live_traces = traces.filter_by_application(
            traces_df.filter("run_id IS NULL"), self.application
        )
        event_time = epoch_ms_to_timestamp("timestamp_ms")
        return start_deduplicated(
            live_traces, "trace_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return feedback.with_pass_rate(self.rates.read())

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        dimensions = traces.trace_day(), traces.tag(MODEL_TAG).alias("model")
        assessments = scoring.assess(
            scoring.traces_to_cases(spread(batch_df)), self.scorers, *dimensions
        )
        self.assessments.append(assessments, batch_label)
        grouped_verdicts = self.assessments.read_batch(batch_label).groupBy(
            "day", "model", "scorer"
        )
        self.rates.upsert(grouped_verdicts.agg(*feedback.verdict_counts()), batch_label)


class FeedbackJoin:
    """Joins traces to human feedback given within `max_delay_ms`, regardless of arrival order.

    Each trace and verdict is stored once, in a table rather than the state store. Each micro-batch
    is joined to stored rows from nearby days, so late data still matches and skewed trace IDs are
    split across tasks.
    """

    def __init__(self, spark: SparkSession, database: str, max_delay_ms: int = HOUR_MS):
        self.max_delay_ms = max_delay_ms
        self.matches = StoredTable(spark, f"{database}.prompt_feedback")
        self.events = StoredTable(spark, f"{database}.calls_and_feedback")
        self.seen = StoredTable(spark, f"{database}.matched_event_ids")

    def start(
        self, traces_df: DataFrame, assessments: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        calls = traces_df.withColumn("model", traces.tag(MODEL_TAG)).selectExpr(
            "'call ' || trace_id AS event_id",
            "trace_id",
            "timestamp_ms AS event_ms",
            "model",
        )
        verdicts = assessments.filter("assessor = 'human'").selectExpr(
            "'verdict ' || assessment_id AS event_id",
            "created_ms AS event_ms",
            *_VERDICT_COLUMNS,
        )
        events = calls.unionByName(verdicts, True)
        event_time = epoch_ms_to_timestamp("event_ms")
        return start_deduplicated(
            events, "event_id", event_time, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.matches.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        new_events = batch_df.withColumn("day", to_epoch_day(F.col("event_ms")))
        events = new_events.withColumn("is_new", F.lit(True))
        if self.events.exists():
            day_filter = build_day_filter(
                new_events, "day", margin=self.max_delay_ms // DAY_MS + 1
            )
            events = events.unionByName(
                self.events.read().filter(day_filter), allowMissingColumns=True
            )
        calls = events.filter("assessment_id IS NULL").selectExpr(
            "trace_id", "model", "event_ms AS called_ms", "is_new AS call_is_new"
        )
        verdicts = events.filter("assessment_id IS NOT NULL").drop("model")
        matches = skew_join(verdicts, calls, ["trace_id"]).filter(
            "is_new OR call_is_new"
        )
        delay_expr = "try_subtract(event_ms, called_ms) AS delay_ms"
        matches = matches.selectExpr(*_VERDICT_COLUMNS, delay_expr, "model")
        self.matches.append(
            matches.filter(F.col("delay_ms").between(0, self.max_delay_ms)), batch_label
        )
        self.events.append(new_events, batch_label)


class SecuredSales:
    """Appends deduplicated sales to a row-filtered table and totals those visible to each group."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        row_filter: RowFilter,
        grants: DataFrame,
    ):
        self.row_filter, self.grants = row_filter, grants
        self.sales = SecuredTable(spark, f"{database}.sales")
        sum_columns = ["num_sales", "total_amount"]
        self.totals = KeyedTable(
            spark, f"{database}.group_totals", ["group_name"], summed=sum_columns
        )
        self.seen = StoredTable(spark, f"{database}.received_sale_ids")

    def start(self, sales: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the stream. Sale dates are free text, so deduplicate against all stored sale IDs."""
        if self.sales.unfiltered.exists():
            self.sales.set_row_filter(self.row_filter)
        else:
            empty_df = create_local_dataframe(
                self.sales.spark, [], SCHEMAS["regional_sales"]
            )
            self.sales.overwrite(empty_df, self.row_filter)
        return start_deduplicated(
            sales, "sale_id", None, self.seen, self._save, options
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    def _save(self, batch_df: DataFrame, batch_label: str) -> None:
        self.sales.append(batch_df, batch_label)
        self.totals.upsert(compute_group_totals(batch_df, self.grants), batch_label)
