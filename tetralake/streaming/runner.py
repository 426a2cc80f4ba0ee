"""Write streams to stored tables with exactly-once semantics.

Spark can replay the last micro-batch after a restart. Each batch therefore gets a label that is
stable across replays, and tables skip labels they have already committed, making writes idempotent.

A source may also deliver a row twice. The state store retains each ID for a bounded time after
arrival, and a table of processed IDs catches later duplicates. Rows are never dropped based on
event time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tetralake.functions.dates import DAY_MS
from tetralake.session import session_settings
from tetralake.sources.scratch import Workspace, temporary_copy
from tetralake.sources.stored import StoredTable
from tetralake.sources.tables import SCHEMAS

_MAX_EPOCH_DAYS = 2**15
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state settings for a streaming query."""

    checkpoint: str
    """Checkpoint directory on shared storage. Reusing it resumes the stream."""
    interval: str | None = None
    """Trigger interval, such as '1 minute'. If unset, process all available data and stop."""
    horizon: str = "1 day"
    """How long an ID stays in the state store after arrival. This never causes data loss: later
    rows are checked against the processed IDs for their event day, which is only slower."""
    state_partitions: int | None = None
    """Number of state partitions, fixed at first start. Defaults to the shuffle partition count."""


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_batch_bytes: int = 64 * 1024**3,
) -> DataFrame:
    """Stream Parquet files recursively from `input_dir`, using the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start_deduplicated(
    df: DataFrame,
    key: str,
    event_time: Column | None,
    processed_ids: StoredTable,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
) -> StreamingQuery:
    """Like `start`, but pass only the first occurrence of each `key` to `write_batch`.

    Duplicates must share the same `event_time`, which may be null or out of range.
    `processed_ids` records every key processed so far.
    """
    event_time_col = F.lit(None).cast("timestamp") if event_time is None else event_time
    time_columns = {"event_time": event_time_col, "arrival": F.current_timestamp()}
    watermarked_df = (
        deduplicate_within_batches(df, key)
        .withColumns(time_columns)
        .withWatermark("arrival", options.horizon)
    )
    # The state store deduplicates on-time rows, unless an earlier duplicate arrived future-dated.
    is_on_time = F.expr(
        f"event_time BETWEEN arrival - INTERVAL {options.horizon} AND arrival"
    )

    def write_new_rows(batch_df: DataFrame, batch_label: str) -> None:
        new_df = batch_df.withColumn(
            "event_day", to_epoch_day(F.unix_millis("event_time"))
        )
        with Workspace() as workspace:
            if processed_ids.exists():
                out_of_window_df = new_df.filter(~is_on_time.eqNullSafe(True))
                seen_ids = processed_ids.read().filter(
                    F.col("premature") | build_day_filter(out_of_window_df, "event_day")
                )
                new_df = workspace.keep(new_df.join(seen_ids, key, "left_anti"))
            write_batch(new_df.select(*df.columns), batch_label)
            new_ids = new_df.selectExpr(
                key, "event_day", "event_time > arrival AS premature"
            )
            processed_ids.append(new_ids, batch_label)

    return start(
        watermarked_df.dropDuplicatesWithinWatermark([key]), write_new_rows, options
    )


def to_epoch_day(epoch_ms: Column) -> Column:
    """Return days since the Unix epoch, clamped to about +/-90 years. Null maps to 0."""
    day = F.floor(F.zeroifnull(epoch_ms) / DAY_MS)
    return F.least(F.greatest(day, F.lit(-_MAX_EPOCH_DAYS)), F.lit(_MAX_EPOCH_DAYS))


def build_day_filter(df: DataFrame, day_col: str, margin: int = 0) -> Column:
    """Build a pushdown predicate matching epoch days within `margin` days of any in `df`."""
    days = df.agg(F.collect_set(day_col)).first()[0]
    return F.col(day_col).isin(
        {day + offset for day in days for offset in range(-margin, margin + 1)}
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per `key` within each Arrow batch, without a shuffle.

    Unlike the batch version, streaming `dropDuplicates` has no map-side aggregation, so every
    duplicate would otherwise be shuffled to the single task that holds the key's state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def start(
    df: DataFrame, write_batch: Callable[[DataFrame, str], None], options: StreamOptions
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch_df, batch_label)` for each micro-batch of `df`."""
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Materializing the batch commits state exactly once, regardless of what `write_batch` reads.
        # Reading it back through the outer session restores AQE, which stateful streams disable.
        with temporary_copy(batch_df, spark) as materialized_df:
            write_batch(materialized_df, f"{query_id}-{batch_id}")

    writer = df.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", options.checkpoint)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    # A streaming query copies its session's configuration when it starts.
    with session_settings(spark, _get_state_store_settings(spark, options)):
        return writer.trigger(**trigger).start()


def _get_state_store_settings(
    spark: SparkSession, options: StreamOptions
) -> dict[str, str]:
    """Return settings for one on-disk RocksDB store per partition, honoring session overrides."""
    defaults = {
        f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": _ROCKSDB_PROVIDER,
        f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": "false",
    }
    if options.interval:
        # Changelog checkpointing speeds up batches but slows restarts, so it suits long-running streams.
        defaults[
            f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    settings = {
        key: spark.conf.get(key, None) or value for key, value in defaults.items()
    }
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings
