"""Tests that backlog batch cost scales with batch size, not with the size of related tables.

All accounts, requests and files are synthetic test data.
"""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import pdf_samples
from tests.support import collect_sorted_rows
from tetralake.models import standins
from tetralake.models.calls import Model, prompt_model
from tetralake.operators.documents.conversion import Page, content_digest
from tetralake.operators.evaluation import rules
from tetralake.operators.generation.emails import EmailWriter, requests_to_calls
from tetralake.operators.relational import iter_batches
from tetralake.plans.documents import jobs as documents
from tetralake.plans.evaluation import jobs as evaluation
from tetralake.plans.generation import jobs as generation
from tetralake.session import session_settings
from tetralake.sources.folders import list_files, read_folder
from tetralake.sources.scratch import materialize
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import SCHEMAS, create_local_dataframe
from tetralake.streaming.jobs import PdfIngest
from tetralake.streaming.replay import replay

ACCOUNTS, REQUESTS = 10, 60


@pytest.fixture
def requests(spark):
    rows = [
        (n, 0, f"Shop {n % (ACCOUNTS + 2)}", f"Send offer {n}") for n in range(REQUESTS)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["email_requests"])


@pytest.fixture
def accounts_read(spark):
    return spark.sparkContext.accumulator(0)


@pytest.fixture
def writer(spark, accounts_read):
    def count_rows_read(batches):
        for batch in batches:
            accounts_read.add(len(batch))
            yield batch

    rows = [
        (f"Shop {n}", f"Ada{n} Ash", "Prices", ["Late"], "Bo") for n in range(ACCOUNTS)
    ]
    accounts = create_local_dataframe(spark, rows, SCHEMAS["crm_accounts"])
    accounts = accounts.mapInArrow(count_rows_read, accounts.schema)
    return EmailWriter(accounts, standins.form_letter_writer())


def test_serving_reads_accounts_once(spark, database, requests, writer, accounts_read):
    traces = StoredTable(spark, f"{database}.traces")
    generation.serve_requests(requests, writer, traces, batch_size=20)
    assert traces.batch_count() == 3 and accounts_read.value == ACCOUNTS
    assert collect_sorted_rows(traces.read(), "outputs.email") == collect_sorted_rows(
        writer.write(requests), "email"
    )


def test_each_batch_has_one_partition_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    total_rows = 0
    for batch in iter_batches(spark.range(20_000), "id", 10_000):
        partition_sizes = collect_sorted_rows(
            batch.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert len(partition_sizes) == num_cores
        total_rows += sum(count for (count,) in partition_sizes)
    assert total_rows == 20_000


@pytest.fixture
def listed_tables(spark, monkeypatch):
    """Record the unqualified table name on each refresh, which makes Spark relist its files."""
    table_names = []
    original_refresh = spark.catalog.refreshTable

    def record_refresh(table):
        table_names.append(table.rpartition(".")[2])
        original_refresh(table)

    monkeypatch.setattr(spark.catalog, "refreshTable", record_refresh)
    return table_names


def test_serving_refreshes_trace_table_once(
    spark, database, requests, writer, listed_tables
):
    generation.serve_requests(
        requests, writer, StoredTable(spark, f"{database}.traces"), 15
    )
    assert (
        listed_tables == ["traces"]
        and spark.table(f"{database}.traces").count() == REQUESTS
    )


def test_appended_rows_are_visible_during_load_and_after_interruption(spark, database):
    table = StoredTable(spark, f"{database}.numbers")
    with pytest.raises(InterruptedError), table.loading():
        for num_batches in (1, 2):
            table.append(spark.range(5))
            assert table.read().count() == 5 * num_batches
        table.append(spark.range(5))
        raise InterruptedError
    assert spark.table(table.name).count() == 15


def test_resumable_batch_does_not_reread_accounts_or_outcomes(
    spark, database, requests, writer, accounts_read, monkeypatch
):
    batch = generation.ResumableBatch(spark, f"{database}.outcomes")
    monkeypatch.setattr(batch.outcomes, "_max_batches", 2)
    assert batch.run(requests.filter("request_id < 45"), writer, batch_size=15) == 45
    assert accounts_read.value == ACCOUNTS and not batch.outcomes.obsolete_folders()
    assert batch.run(requests, writer, batch_size=5) == 15
    assert len(batch.outcomes.obsolete_folders()) == 1
    columns = "request_id", "email"
    assert collect_sorted_rows(batch.outcomes.read(), *columns) == collect_sorted_rows(
        writer.write(requests), *columns
    )


@pytest.fixture
def large_folder(tmp_path):
    for i in range(160):
        (tmp_path / f"{i}.pdf").write_bytes(bytes([i]) * 256 * 1024)
    return str(tmp_path)


def frugal_converter(options):
    """Return a converter that fails if traced memory exceeds 4 MB before the first conversion."""
    # Warm up Arrow so its lazy imports are excluded from the measurement.
    pa.array([b""])
    tracemalloc.start()

    def convert(content):
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        if peak_bytes > 4 * 1024**2:
            raise MemoryError(peak_bytes)
        return [Page([(0.0, 0.0, 10.0, "Text")], [])]

    return convert


def test_conversion_uses_bounded_memory(spark, database, large_folder):
    config = documents.ConversionConfig(frugal_converter)
    records = documents.convert_new_files(
        spark, large_folder, f"{database}.records", config
    )
    assert collect_sorted_rows(records, "converted") == [(True,)] * 160
    digests = read_folder(spark, large_folder).select("path", content_digest())
    assert collect_sorted_rows(
        records, "path", "content_digest"
    ) == collect_sorted_rows(digests)


def test_extraction_limits_output_files_and_refreshes_each_table_once(
    spark, database, tmp_path, listed_tables
):
    for i in range(60):
        (tmp_path / f"{i}.pdf").write_bytes(pdf_samples.REPORT_PDF)
    table_names = documents.ExtractionTables.in_database(database)
    models = standins.lead_summariser(""), standins.column_adder()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        job_args = spark, str(tmp_path), table_names, *models
        assert (
            documents.folder_to_financial_rows(*job_args, batch_size=20).count()
            == 3 * 60
        )
    assert listed_tables == ["conversions", "replies"]
    assert (
        len(spark.table(table_names.replies).inputFiles())
        <= 3 * spark.sparkContext.defaultParallelism
    )


def test_evaluation_reads_accounts_once_each_for_prediction_and_scoring(
    spark, database, requests, writer, accounts_read
):
    store = evaluation.RunStore(spark, database)
    store.dataset.merge(requests_to_calls(requests))
    scorers = [rules.mentions_contact_name(writer.accounts)]
    assessments = evaluation.evaluate(
        store, writer.predict, scorers, "run", batch_size=20
    )
    assert collect_sorted_rows(assessments.groupBy("passed").count()) == [
        (None, 10),
        (True, 50),
    ]
    assert store.traces.batch_count() == 3 and accounts_read.value == 2 * ACCOUNTS


def test_streaming_ingest_uses_bounded_memory(spark, database, large_folder):
    config = documents.ConversionConfig(frugal_converter)
    job = PdfIngest(spark, database, large_folder, standins.column_adder(), config)
    arrivals = materialize(list_files(spark, large_folder).drop("modified_ms"))
    replay({"file_arrivals": arrivals}, job.start, deliveries=1)
    assert collect_sorted_rows(job.result(), "converted") == [(True,)] * 160


def test_responses_align_with_input_rows_in_large_batch(spark):
    def echo(request):
        return f"{request.prompt} {dict(request.variables['tags'])['id']}"

    id_col = F.col("id").cast("string")
    variables = {"tags": F.create_map(F.lit("id"), id_col)}
    prompt = F.when(F.col("id") % 7 > 0, id_col)
    outcome = prompt_model(Model("echo", lambda: echo), prompt, variables=variables)
    responses = spark.range(1500, numPartitions=1).withColumn("outcome", outcome)
    expected = [(n, f"{n} {n}" if n % 7 else None) for n in range(1500)]
    assert collect_sorted_rows(responses, "id", "outcome.text") == expected
