"""Physical plan regression tests, run with automatic broadcast joins disabled."""

import re

import pytest

from tetralake.cli import discover_queries

JVM_ONLY_QUERIES = (
    "geo_from_wkt",
    "zone_feature_counts",
    "zone_overlap_pairs",
    "point_nearest_neighbours",
    "point_nearest_line",
    "doc_markdown",
    "extraction_flatten",
    "prompt_context",
    "score_groundedness",
    "score_contact_name",
    "review_sample",
    "secured_sales_rollup",
    "visible_sales_per_principal",
)


@pytest.fixture(scope="module")
def plan_of(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_plan(query_name):
        result_df = discover_queries()[query_name](session, small_tables)
        return result_df._jdf.queryExecution().executedPlan().toString()

    return get_plan


@pytest.mark.parametrize("name", JVM_ONLY_QUERIES)
def test_plan_avoids_python_udfs_cross_joins_and_single_partition(plan_of, name):
    assert not re.findall(
        "Python|InArrow|NestedLoop|Cartesian|SinglePartition", plan_of(name)
    )


def test_predicate_pushdown_and_nested_column_pruning(plan_of):
    assert "In(run_id, [run-baseline,run-candidate])" in plan_of("agg_run_compare")
    pruned_schema = (
        "spans:array<struct<span_type:string,start_ms:bigint,end_ms:bigint>>"
    )
    assert pruned_schema in plan_of("span_latency_quantiles")
    assert "spans" not in plan_of("score_safety")


def test_review_sample_uses_partial_window_group_limit(plan_of):
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_of("review_sample"))


def test_table_recognition_shuffles_once(plan_of):
    assert (
        plan_of("table_structure_recognition").count("Exchange hashpartitioning") == 1
    )


def test_doc_table_cells_scans_ocr_elements_once(plan_of):
    assert plan_of("doc_table_cells").count("ocr_elements.parquet") == 1
