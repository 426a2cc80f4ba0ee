"""Tests for the relational and graph operators and their physical plan guarantees."""

from random import Random

import pandas as pd
from pyspark.sql import functions as F

from tests.support import get_executed_plan, collect_sorted_rows
from tetralake.operators.graphs import connected_components, shortest_paths
from tetralake.operators.relational import (
    skew_join,
    salt_groups,
    spread,
    with_computed,
    with_global_rank,
    with_running_total,
)
from tetralake.sources.tables import create_local_dataframe


def test_skew_join_splits_hot_key_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(300_000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key"
    )
    totals_df = skewed_df.groupBy("key").agg(F.count("*").alias("total"))
    joined_df = (
        skew_join(skewed_df, totals_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") / F.col("total")))
    )
    assert "skew=true" in get_executed_plan(joined_df)


def test_spread_repartitions_only_small_inputs(spark):
    large_df = spark.range(10**9)
    assert spread(large_df) is large_df
    assert "Exchange" in get_executed_plan(spread(spark.range(10, numPartitions=1)))


def test_computed_column_is_not_inlined_into_filters(spark):
    df = with_computed(spark.range(5), "digest", F.sha1(F.col("id").cast("string")))
    assert get_executed_plan(df.where("digest > '5'")).count("sha1") == 1


def test_global_rank_avoids_single_partition(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 7, hash(id) % 50) AS score")
    ranked_df = with_global_rank(df, "rank", F.desc("score"), F.asc("id"))
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (n, row.id) for n, row in enumerate(expected, start=1)
    ]
    assert "SinglePartition" not in get_executed_plan(ranked_df)


def test_global_rank_continues_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_global_rank(session.range(1000), "rank", F.desc("id"))
    assert collect_sorted_rows(ranked_df) == [(n, 1000 - n) for n in range(1000)]


def test_running_totals_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("id", "id AS amount")
    totals_df = with_running_total(df, "before", "amount", "id")
    assert collect_sorted_rows(totals_df, "id", "before") == [
        (n, n * (n - 1) // 2) for n in range(1000)
    ]


def test_salt_groups_bounds_group_size_and_preserves_join_matches(spark):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id % 50) AS key")
    lookup_df = spark.range(120).selectExpr("id AS entry", "id % 60 AS key")
    salted_df, replicated_df = salt_groups(skewed_df, lookup_df, ["key"], limit=100)
    assert max(salted_df.groupBy("key", "slice").count().toPandas()["count"]) < 150
    matches = collect_sorted_rows(
        salted_df.join(replicated_df, ["key", "slice"]), "id", "entry"
    )
    assert matches == collect_sorted_rows(
        skewed_df.join(lookup_df, "key"), "id", "entry"
    )


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = Random(1).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2**62, n) for n in range(1000, 1100)),
        (500, 500),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "src long, dst long")
    )
    expected = [*((n, -150) for n in chain), (500, 500), (2**62, 1000)]
    assert collect_sorted_rows(components_df) == sorted(
        expected + [(n, 1000) for n in range(1000, 1100)]
    )


def test_shortest_paths_in_long_cycle(spark):
    edges_df = create_local_dataframe(
        spark, [(n, (n + 1) % 70) for n in range(70)] * 2, "src int, dst int"
    )
    expected = [
        (src, dst, (dst - src) % 70)
        for src in range(70)
        for dst in range(70)
        if src != dst
    ]
    assert collect_sorted_rows(shortest_paths(edges_df)) == expected


def test_create_local_dataframe_from_tuples_dicts_and_pandas(spark):
    records = [{"name": "a", "pages": 2}, {"name": None, "pages": None}]
    for data in (records, [("a", 2), (None, None)], pd.DataFrame(records)):
        df = create_local_dataframe(spark, data, "name string, pages bigint")
        assert collect_sorted_rows(df) == [(None, None), ("a", 2)]
