"""Test that streaming jobs neither lose nor duplicate records after a mid-batch failure."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import with_call_counter, collect_sorted_rows, inject_failure
from tetralake.models import standins
from tetralake.plans.inputs import (
    build_email_writer,
    create_grant_filter,
    build_zone_index,
)
from tetralake.sources.tables import SCHEMAS, load, create_local_dataframe
from tetralake.streaming import jobs
from tetralake.streaming.runner import StreamOptions, read_stream

HOUR_MS = 3_600_000


class FileStreamSource:
    """A test source that appends rows to a Parquet directory and reads it as a stream."""

    def __init__(self, spark, base_dir, table):
        self.spark = spark
        self.folder = f"{base_dir}/{table}"
        self.table = table

    def deliver(self, *rows):
        df = create_local_dataframe(self.spark, rows, SCHEMAS[self.table])
        df.coalesce(1).write.mode("append").parquet(self.folder)
        return read_stream(self.spark, self.folder, self.table)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(f"{tmp_path}/checkpoint", state_partitions=2)


def test_failure_between_table_writes_does_not_duplicate_sales(
    spark, database, odd_tables, options, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path, "regional_sales")
    row_filter = create_grant_filter(spark, odd_tables, database)
    job = jobs.SecuredSales(
        spark, database, row_filter, load(spark, odd_tables, "group_grants")
    )
    job.start(
        source.deliver((1, "Q", None, 1), (2, "E", None, 10)), options
    ).awaitTermination()

    inject_failure(monkeypatch, job.totals, "upsert")
    with pytest.raises(StreamingQueryException):
        job.start(
            source.deliver((1, "Q", None, 1), (3, "Q", None, 100)), options
        ).awaitTermination()
    resumed_job = jobs.SecuredSales(spark, database, row_filter, job.grants)
    resumed_job.start(source.deliver((3, "Q", None, 100)), options).awaitTermination()

    totals = collect_sorted_rows(resumed_job.result().filter("num_sales > 0"))
    assert totals == [("Z", 2, 101), ("nobody", 1, 10), ("é", 2, 101)]
    assert collect_sorted_rows(
        resumed_job.sales.read("analyst@corp.example"), "sale_id"
    ) == [(1,), (3,)]
    assert resumed_job.sales.read().isEmpty()


def test_replayed_batch_skips_model_calls_and_keeps_deduplication_state(
    spark, database, odd_tables, options, tmp_path, monkeypatch
):
    # Synthetic requests.
    first = (1, 5, "Alder", "Say hello")
    second = (2, 0, None, None)
    model, calls = with_call_counter(spark, standins.form_letter_writer())
    source = FileStreamSource(spark, tmp_path, "email_requests")
    job = jobs.EmailGeneration(
        spark, database, build_email_writer(spark, odd_tables, model)
    )
    original_append = job.emails.append

    def append_then_fail(*args):
        original_append(*args)
        monkeypatch.undo()
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(job.emails, "append", append_then_fail)
    with pytest.raises(StreamingQueryException):
        job.start(source.deliver(first, first), options).awaitTermination()
    job.start(source.deliver(first, second), options).awaitTermination()
    assert collect_sorted_rows(job.result(), "request_id", "status") == [
        (1, "OK"),
        (2, "ERROR"),
    ]
    assert calls.value == job.traces.read().count() == 2


def test_points_without_valid_geometry_or_timestamp_are_quarantined(
    spark, database, odd_tables, options, tmp_path
):
    noon = datetime(2025, 9, 1, 12, tzinfo=UTC)
    valid = (1, "points", "POINT(50.7 50.1)", noon)
    invalid_wkt = (2, "points", "POINT(", noon)
    null_timestamp = (3, "points", "POINT(50.7 50.1)", None)
    line = (4, "lines", None, None)
    source = FileStreamSource(spark, tmp_path, "geo_features")
    job = jobs.ZoneCounts(spark, database, build_zone_index(spark, odd_tables))
    for rows in ((valid, invalid_wkt), (valid, invalid_wkt, null_timestamp, line)):
        job.start(source.deliver(*rows), options).awaitTermination()
    assert collect_sorted_rows(job.result(), "day", "points") == [(noon.date(), 1)]
    assert collect_sorted_rows(job.rejected.read(), "id") == [(2,), (3,)]


def trace(trace_id, hour):
    return {"trace_id": trace_id, "timestamp_ms": hour * HOUR_MS, "status": "OK"}


def test_watermark_bounds_state_and_session_conf_is_unchanged(
    spark, database, tmp_path
):
    spark = spark.newSession()
    spark.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    options = StreamOptions(
        f"{tmp_path}/checkpoint", horizon="10 milliseconds", state_partitions=2
    )
    source = FileStreamSource(spark, tmp_path, "traces")
    job = jobs.TraceHealth(spark, database)
    original_conf = spark.conf.getAll
    first_batch = [trace("old", 1), trace("new", 10), trace("ahead", 10**7)]
    for rows in (first_batch, [trace("a", 2)], [trace("b", 3)]):
        query = job.start(source.deliver(*rows), options)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2
    job.start(
        source.deliver(*first_batch, trace("late", 9)), options
    ).awaitTermination()
    assert collect_sorted_rows(job.result(), "num_traces") == [(1,)] * 12
    assert spark.conf.getAll == original_conf


def test_microsecond_timestamp_does_not_drop_later_rows(spark, database, tmp_path):
    options = StreamOptions(
        f"{tmp_path}/checkpoint", horizon="2 hours", state_partitions=2
    )
    source = FileStreamSource(spark, tmp_path, "traces")
    job = jobs.TraceHealth(spark, database)
    hour = int(time.time()) // 3600
    job.start(
        source.deliver(trace("a", hour), trace("us", 1000 * hour)), options
    ).awaitTermination()
    for trace_ids in ("ab", "bcd"):
        job.start(
            source.deliver(*(trace(trace_id, hour) for trace_id in trace_ids)), options
        ).awaitTermination()
    assert collect_sorted_rows(job.result(), "num_traces") == [(1,), (1,), (4,), (4,)]


def test_batch_ids_do_not_collide_across_streams(spark, database, tmp_path):
    job = jobs.TraceHealth(spark, database)
    for name in ("first", "second"):
        stream_df = FileStreamSource(spark, tmp_path / name, "traces").deliver(
            trace(name, 1)
        )
        job.start(
            stream_df, StreamOptions(f"{tmp_path}/{name}/checkpoint")
        ).awaitTermination()
    assert collect_sorted_rows(job.result(), "num_traces") == [(2,), (2,)]


def test_stream_with_trigger_interval_stays_active(spark, database, tmp_path):
    source = FileStreamSource(spark, tmp_path, "traces")
    job = jobs.TraceHealth(spark, database)
    options = StreamOptions(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    query = job.start(source.deliver(trace("a", 1)), options)
    try:
        query.processAllAvailable()
        source.deliver(trace("a", 1), trace("b", 1))
        query.processAllAvailable()
        assert query.isActive and collect_sorted_rows(job.result(), "num_traces") == [
            (2,),
            (2,),
        ]
    finally:
        query.stop()


def test_out_of_range_timestamp_does_not_fail_stream(
    spark, database, options, tmp_path
):
    job = jobs.TraceHealth(spark, database)
    stream_df = FileStreamSource(spark, tmp_path, "traces").deliver(
        trace("a", 10**12), trace("b", -1)
    )
    job.start(stream_df, options).awaitTermination()
    expected_starts = [
        (hour * HOUR_MS - offset_ms,)
        for hour in (-1, 10**12)
        for offset_ms in (300_000, 0)
    ]
    assert collect_sorted_rows(job.result(), "window_start_ms") == expected_starts


def test_feedback_join_handles_out_of_order_and_late_events(spark, database, tmp_path):
    def make_feedback(assessment_id, trace_id, hour):
        row = {
            "assessment_id": assessment_id,
            "trace_id": trace_id,
            "created_ms": hour * HOUR_MS,
        }
        return row | {"assessor": "human", "scorer": "safety"}

    options = StreamOptions(
        f"{tmp_path}/checkpoint", horizon="1 second", state_partitions=2
    )
    traces, assessments = (
        FileStreamSource(spark, tmp_path, table) for table in ("traces", "assessments")
    )
    job = jobs.FeedbackJoin(spark, database)
    batches = [
        (trace("a", 23), make_feedback(1, "b", 9000)),
        (trace("b", 8999), make_feedback(2, "a", 25)),
        (trace("a", 23), make_feedback(3, "a", 24)),
    ]
    for trace_row, feedback_row in batches:
        job.start(
            traces.deliver(trace_row), assessments.deliver(feedback_row), options
        ).awaitTermination()
    assert collect_sorted_rows(job.result(), "assessment_id", "delay_ms") == [
        (1, HOUR_MS),
        (3, HOUR_MS),
    ]
    assert job.events.read().count() == 2 + 3
