"""Replay stored tables through a streaming job for backfills and test runs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tetralake.operators.relational import estimated_bytes
from tetralake.sources.scratch import create_scratch_folder
from tetralake.sources.storage import Folder
from tetralake.streaming.runner import StreamOptions, read_stream

# Input bytes per state partition. Each partition adds state store overhead to every micro-batch.
_MIN_PARTITION_BYTES = 512 * 1024
_MAX_PARTITION_BYTES = 1024**3


def replay(
    tables: Mapping[str, DataFrame],
    start_job: Callable[..., StreamingQuery],
    deliveries: int = 3,
) -> None:
    """Replay all rows of `tables` unchanged in chunks, running `start_job(*streams, options)` on each.

    `tables` maps each declared schema name to a Parquet scan. Rows are assigned to deliveries
    round-robin, so they arrive out of order and duplicates span deliveries. The job stops between
    deliveries and resumes from its checkpoint, as a scheduled job would.
    """
    spark = next(iter(tables.values())).sparkSession
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    for name, df in tables.items():
        chunked_df = df.withColumn(
            "delivery", F.pmod("_metadata.row_index", F.lit(deliveries))
        )
        chunked_df.write.partitionBy("delivery").parquet(f"{root.uri}/waiting/{name}")
        root.child(f"inbox/{name}").create()
        if not root.child(f"waiting/{name}").names("delivery="):
            # Trigger one micro-batch even for empty input so the job creates its output tables.
            df.write.parquet(f"{root.uri}/inbox/{name}/empty")

    total_bytes = sum(map(estimated_bytes, tables.values()))
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(total_bytes // _MIN_PARTITION_BYTES + 1, num_cores),
        total_bytes // _MAX_PARTITION_BYTES,
    )
    options = StreamOptions(f"{root.uri}/checkpoint", state_partitions=num_partitions)
    for delivery in range(deliveries):
        for name in tables:
            staging_dir = root.child(f"waiting/{name}/delivery={delivery}")
            if staging_dir.exists():
                staging_dir.publish_as(root.child(f"inbox/{name}/delivery-{delivery}"))
        streams = (
            read_stream(spark, f"{root.uri}/inbox/{name}", name) for name in tables
        )
        start_job(*streams, options).awaitTermination()
