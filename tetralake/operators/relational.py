"""General-purpose relational operators that handle data skew."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.session import session_settings
from tetralake.sources.scratch import Workspace, materialize

_BYTES_PER_BUSY_CORE = 3 * 1024 * 1024
_MIN_ROWS_PER_FILE = 500
# monotonically_increasing_id() stores the partition id above the lowest 33 bits.
_ROW_BITS = 33


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a scan, it is based on the file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def rebalance(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition round-robin, or by `keys`, for work whose cost does not scale with data size.

    Adaptive query execution (AQE) does not coalesce these partitions, however small they are.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def iter_batches(rows: DataFrame, key: str, batch_size: int) -> Iterator[DataFrame]:
    """Yield one or more batches of about `batch_size` rows, for expensive work saved incrementally.

    The input is materialized before the first batch, so it may come from the table being appended
    to. Each batch is stored as about one file per core, so reading it uses all cores and scans no
    other batch.
    """
    spark = rows.sparkSession
    # Batch sizes vary slightly, so allow 5% headroom to avoid writing an extra file.
    rows_per_file = max(
        int(1.05 * batch_size / spark.sparkContext.defaultParallelism),
        _MIN_ROWS_PER_FILE,
    )
    write_conf = {"spark.sql.files.maxRecordsPerFile": str(rows_per_file)}
    with Workspace() as workspace:
        with session_settings(spark, write_conf):
            snapshot = workspace.keep(rows)
        num_batches = max(1, -(-snapshot.count() // batch_size))
        if num_batches == 1:
            yield snapshot
            return
        batched = snapshot.withColumn(
            "batch_number", F.pmod(F.xxhash64(key), F.lit(num_batches))
        )
        with session_settings(spark, write_conf):
            batched = workspace.keep(
                batched.repartition(4 * num_batches, "batch_number"), "batch_number"
            )
        workspace.release(snapshot)
        for batch_number in range(num_batches):
            yield batched.filter(F.col("batch_number") == batch_number).drop(
                "batch_number"
            )


def split_by_matching_keys(
    table: DataFrame, batches: Sequence[DataFrame], key: str
) -> list[DataFrame]:
    """Return the rows of `table` that match each batch on `key`, reading `table` only once."""
    batch_keys = (
        batch.select(key, F.lit(i).alias("part_number"))
        for i, batch in enumerate(batches)
    )
    matched = skew_join(reduce(DataFrame.union, batch_keys).distinct(), table, [key])
    partitioned = materialize(matched.repartition("part_number"), "part_number")
    return [
        partitioned.filter(f"part_number = {i}").drop("part_number")
        for i in range(len(batches))
    ]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input is returned unchanged: its scan already has enough tasks, so it needs no shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(rows) >= num_cores * _BYTES_PER_BUSY_CORE:
        return rows
    return rows.repartition(num_cores)


def with_computed(rows: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it exactly once per row.

    The optimizer inlines a regular column's expression into every filter that references it,
    including null checks inferred from joins. Wrapping it in a generator prevents this.
    """
    return rows.withColumn(output_col, F.explode(F.array(expr)))


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, allowing hot keys in `rows` to be split across tasks.

    Spark broadcasts `table` if it is small enough. Otherwise AQE splits skewed partitions, but
    only when both sides come directly from a shuffle and no downstream step relies on the join's
    partitioning. Adding a temporary hash of the keys as a join key guarantees both, even next to
    an aggregation on the same keys. The hash also sorts faster than strings.
    """
    key_hash = F.xxhash64(*keys)
    left, right = (side.withColumn("key_digest", key_hash) for side in (rows, table))
    return left.join(right, ["key_digest", *keys], how).drop("key_digest")


def salt_groups(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    limit: int,
    weight: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join by adding a `slice` column to use with `keys`.

    For each key, `rows` is hashed into slices of about `limit` rows (or total `weight`), and the
    matching rows of `table` are replicated to every slice. Keys missing from `rows` are dropped.
    AQE cannot do this: it detects skew by byte size and never splits a grouped function's input.
    """
    total_weight = F.sum(F.lit(1) if weight is None else weight)
    slice_counts = rows.groupBy(*keys).agg(
        F.greatest(F.ceil(total_weight / limit), F.lit(1)).alias("slices")
    )
    # Materialize so Spark knows the size. If small, it is broadcast and neither side is shuffled.
    slice_counts = materialize(slice_counts)
    salted = skew_join(rows, slice_counts, keys).withColumn(
        "slice", F.pmod(F.xxhash64(*rows.columns), F.col("slices"))
    )
    replicated = skew_join(table, slice_counts, keys).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    return salted.drop("slices"), replicated.drop("slices")


def assign_tiles(
    left: DataFrame, right: DataFrame, key: str, rows_per_side: int
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` to both sides so each left-right pair with equal `key` shares exactly one tile.

    A tile holds up to about `rows_per_side` rows from each side, so a key with little data but
    many pairs is split across tasks. Both sides are read twice, as the keys are counted first.
    """
    tagged_keys = left.selectExpr(key, "true AS is_left").union(
        right.selectExpr(key, "false")
    )
    grid_sizes = tagged_keys.groupBy(key).agg(
        F.expr(f"ceil(count_if(is_left) / {rows_per_side}) AS down"),
        F.expr(f"ceil(count_if(NOT is_left) / {rows_per_side}) AS across"),
    )
    hot_keys = materialize(grid_sizes.filter("down * across > 1"))

    def add_tile(rows: DataFrame, own_axis: str, other_axis: str) -> DataFrame:
        joined = skew_join(rows, hot_keys, [key], "left").fillna(
            1, [own_axis, other_axis]
        )
        salted = joined.withColumn(
            f"nth_{own_axis}", F.pmod(F.xxhash64(*rows.columns), own_axis)
        )
        replicated = salted.withColumn(
            f"nth_{other_axis}", F.expr(f"explode(sequence(0L, {other_axis} - 1))")
        )
        tile = F.expr("nth_down * across + nth_across AS tile")
        return rebalance(replicated.select(*rows.columns, tile), key, "tile")

    return add_tile(left, "down", "across"), add_tile(right, "across", "down")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_side: int = 512
) -> DataFrame:
    """Run a many-to-many inner join, splitting hot keys with `assign_tiles`. Never broadcasts."""
    left, right = assign_tiles(left, right, key, rows_per_side)
    return left.join(right.hint("merge"), [key, "tile"]).drop("tile")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Each task shuffles at most one row per key."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def with_global_rank(rows: DataFrame, output_col: str, *order_by: Column) -> DataFrame:
    """Add a 1-based row number over a total order, without moving all rows to one partition.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    row counts are collected to the driver to convert those numbers to global ranks.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS)
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets, rows_before = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        offsets.append(rows_before + 1 - (index << _ROW_BITS))
        rows_before += partition_sizes.get(index, 0)
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id.cast("int")]
    return numbered.withColumn(output_col, F.col(output_col) + offset)


def with_running_total(
    rows: DataFrame, output_col: str, amount_col: str, *order_by: str
) -> DataFrame:
    """Add the running total of `amount_col` over a total order, excluding the current row.

    As in `with_global_rank`, only one value per range partition is collected to the driver.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order_by).withColumn(
            output_col, F.spark_partition_id()
        )
    )
    partition_totals = dict(partitioned.groupBy(output_col).sum(amount_col).collect())
    ordered_totals = (
        partition_totals.get(index, 0)
        for index in range(max(partition_totals, default=0))
    )
    offsets = F.from_json(
        F.lit(str(list(accumulate(ordered_totals, initial=0)))), "array<bigint>"
    )
    window = (
        Window.partitionBy(output_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        output_col,
        offsets[F.col(output_col)] + F.sum(amount_col).over(window) - F.col(amount_col),
    )
