"""Test Python batch size limits, UDF call counts and recovery from task failures."""

import os

from pyspark import TaskContext

from tests.llm.support import documents, generate_words, join_words
from tests.support import collect_sorted_rows
from tetralake.llm import training_shards
from tetralake.llm.rowwise import flat_map_slices, make_row_udf, utf8


def test_large_rows_are_processed_in_bounded_batches(spark):
    df = spark.range(300, numPartitions=1).selectExpr(
        "repeat('x', IF(id < 20, 1000000, 10))"
    )
    stats_df = flat_map_slices(
        df, lambda batch: [(len(batch), sum(map(len, batch)))], "n int, size int"
    )
    row_counts, batch_bytes = zip(*collect_sorted_rows(stats_df))
    assert sum(row_counts) == 300 and max(batch_bytes) < 5_000_000


def test_filter_on_udf_result_does_not_reevaluate_udf(spark):
    calls = spark.sparkContext.accumulator(0)
    length_udf = make_row_udf(lambda text: calls.add(1) or len(text), "long")
    docs_df = documents(spark, [(0, None), (1, join_words(generate_words(0, 5)))])
    assert (
        len(
            docs_df.select(length_udf(utf8("text")).alias("n"))
            .filter("n > 0")
            .collect()
        )
        == 1
    )
    assert calls.value == 2


def test_task_failure_during_write_leaves_no_corrupt_shard(
    spark, tmp_path, monkeypatch
):
    original_publish = training_shards._publish

    def crash_on_first_attempt(chunks):
        for i, chunk in enumerate(chunks):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            yield chunk

    def publish_with_crash(folder, name, chunks):
        original_publish(folder, name, crash_on_first_attempt(chunks))

    monkeypatch.setattr(training_shards, "_publish", publish_with_crash)
    encoded_df = spark.range(40).selectExpr(
        "id AS doc_id", "unhex(lpad(hex(id), 2, '0')) AS ids"
    )
    options = {"dtype": "u1", "sequence_tokens": 1, "shard_sequences": 8, "waves": 1}
    index_df = training_shards.write_training_shards(
        encoded_df, str(tmp_path), "key", 0, **options
    )
    stored_ids = [ids.item() for ids in training_shards.read_sequences(str(tmp_path))]
    assert (
        collect_sorted_rows(index_df, "slot", "sequence_id")
        == list(enumerate(stored_ids))
        and len(stored_ids) == 40
    )
    assert list(tmp_path.glob("_draft-*"))
