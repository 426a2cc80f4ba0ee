"""Compare query results with their reference SQL run in DuckDB on the same tables."""

import pytest

from tests.support import assert_same_rows, run_duckdb_query
from tetralake.plans.access import queries as access
from tetralake.plans.access import sql as access_sql
from tetralake.plans.documents import queries as documents
from tetralake.plans.documents import sql as documents_sql
from tetralake.plans.evaluation import queries as evaluation
from tetralake.plans.evaluation import sql as evaluation_sql
from tetralake.plans.generation import queries as generation
from tetralake.plans.generation import sql as generation_sql
from tetralake.plans.spatial import queries as spatial
from tetralake.plans.spatial import sql as spatial_sql
from tetralake.streaming import queries as streaming
from tetralake.streaming import sql as streaming_sql

REFERENCE_SQL = {
    spatial.point_area_report: spatial_sql.POINTS_AGAINST_SQUARE,
    spatial.line_area_report: spatial_sql.LINES_AGAINST_SQUARE,
    spatial.closest_points_topk: spatial_sql.CLOSEST_POINTS,
    spatial.geo_from_wkt: spatial_sql.GEOMETRY_SUMMARIES,
    spatial.geo_distance: spatial_sql.DISTANCES_TO_SQUARE,
    spatial.join_spatial_within: spatial_sql.POINTS_IN_ZONES,
    spatial.join_spatial_intersects: spatial_sql.LINES_INTERSECTING_ZONES,
    spatial.zone_feature_counts: spatial_sql.FEATURES_PER_ZONE,
    spatial.points_outside_zones: spatial_sql.UNCOVERED_POINTS,
    spatial.zone_overlap_pairs: spatial_sql.OVERLAPPING_ZONES,
    spatial.point_neighbour_counts: spatial_sql.NEIGHBOUR_COUNTS,
    spatial.point_density_clusters: spatial_sql.DENSITY_CLUSTERS,
    access.secured_sales_table: access_sql.SALES_UNDER_GROUP_POLICY,
    access.secured_sales_rollup: access_sql.MONTHLY_ROLLUP,
    access.row_filter_lifecycle: access_sql.VISIBLE_AT_EACH_STAGE,
    access.sink_overwrite_schema: access_sql.TYPED_SALES,
    access.rls_is_member: access_sql.MEMBERSHIP_FLAGS,
    access.rls_caller_filter: access_sql.SALES_PER_CALLER,
    access.rls_multi_group_filter: access_sql.EXPOSURE_BY_COMBINATION,
    access.join_entitlement_semi: access_sql.SALES_UNDER_GRANTS,
    access.visible_sales_per_principal: access_sql.DIRECT_EXPOSURE,
    access.visible_sales_nested: access_sql.NESTED_EXPOSURE,
    access.access_matrix: access_sql.ACCESS_ROUTES,
    access.sales_access_coverage: access_sql.ACCESS_COVERAGE,
    access.nested_group_closure: access_sql.ALL_MEMBERSHIPS,
    documents.doc_table_cells: documents_sql.SCANNED_CELLS,
    documents.doc_tables_markdown: documents_sql.TABLES_MARKDOWN,
    documents.doc_markdown: documents_sql.FULL_MARKDOWN,
    documents.doc_stats: documents_sql.SCAN_QUALITY,
    documents.scans_to_financial_rows: documents_sql.SCANNED_FINANCIAL_ROWS,
    documents.model_text: documents_sql.LEAD_SUMMARIES,
    documents.long_document_summary: documents_sql.CHUNKED_SUMMARIES,
    documents.extraction_parse: documents_sql.REPLY_STATUSES,
    documents.extraction_flatten: documents_sql.REPLY_ENTRIES,
    documents.agg_financial_totals: documents_sql.RECONCILED_TOTALS,
    documents.extraction_vs_tables: documents_sql.REPLIES_AGAINST_SCANS,
    documents.extraction_quality_by_model: documents_sql.QUALITY_BY_MODEL,
    documents.extraction_latest_upsert: documents_sql.CURRENT_TOTALS,
    generation.retrieve_documents: generation_sql.RETRIEVED_DOCUMENTS,
    generation.prompt_context: generation_sql.PROMPTS,
    generation.sales_email_batch: generation_sql.EMAILS,
    generation.trace_capture: generation_sql.RECORDED_SPANS,
    generation.predict_batch_resume: generation_sql.EMAILS_AFTER_OUTAGE,
    evaluation.trace_search: evaluation_sql.RANKED_RECENT_TRACES,
    evaluation.trace_by_run: evaluation_sql.TRACES_WITH_FEEDBACK,
    evaluation.trace_token_usage: evaluation_sql.TOKEN_USAGE,
    evaluation.span_tree_paths: evaluation_sql.CALL_PATHS,
    evaluation.eval_dataset_preview: evaluation_sql.LATEST_RECORDS,
    evaluation.dataset_merge: evaluation_sql.MERGED_RECORDS,
    evaluation.eval_variant_comparison: evaluation_sql.TOKEN_CAP_COMPARISON,
    evaluation.stored_run_report: evaluation_sql.TWO_WEEKS_COMPARED,
    evaluation.generate_and_evaluate: evaluation_sql.SERVED_AND_EVALUATED,
    evaluation.score_groundedness: evaluation_sql.GROUNDEDNESS,
    evaluation.score_follows_instructions: evaluation_sql.INSTRUCTION_UPTAKE,
    evaluation.score_concise: evaluation_sql.CONCISENESS,
    evaluation.score_contact_name: evaluation_sql.GREETINGS,
    evaluation.score_professional_tone: evaluation_sql.TONE,
    evaluation.score_next_steps: evaluation_sql.NEXT_STEPS,
    evaluation.score_relevance: evaluation_sql.RELEVANCE,
    evaluation.score_safety: evaluation_sql.BLOCKED_WORDS,
    evaluation.score_guideline: evaluation_sql.KEYWORD_VERDICTS,
    evaluation.agg_run_metrics: evaluation_sql.RUN_METRICS,
    evaluation.agg_run_compare: evaluation_sql.RUN_COMPARISON,
    evaluation.run_regressions: evaluation_sql.REGRESSIONS,
    evaluation.judge_human_agreement: evaluation_sql.JUDGE_AGREEMENT,
    evaluation.account_email_quality: evaluation_sql.QUALITY_BY_MANAGER,
    streaming.stream_zone_counts: streaming_sql.POINTS_PER_ZONE_AND_DAY,
    streaming.stream_extraction_rows: streaming_sql.CURRENT_FINANCIAL_ROWS,
    streaming.stream_email_generation: streaming_sql.ANSWERED_REQUESTS,
    streaming.stream_trace_health: streaming_sql.HEALTH_WINDOWS,
    streaming.stream_dataset_merge: streaming_sql.COUNTED_RECORDS,
    streaming.stream_trace_scoring: streaming_sql.DAILY_PASS_RATES,
    streaming.stream_feedback_join: streaming_sql.TIMELY_FEEDBACK,
    streaming.stream_secured_sales: streaming_sql.TOTALS_PER_GROUP,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        query(spark, tables), run_duckdb_query(tables, REFERENCE_SQL[query])
    )


def test_eval_dataset_build_matches_reference_sql(spark, tables):
    records_df = evaluation.eval_dataset_build(spark, tables)
    assert_same_rows(
        records_df.drop("record_id"),
        run_duckdb_query(tables, evaluation_sql.RECENT_RECORDS),
    )
    assert (
        records_df.select("record_id").dropna().distinct().count() == records_df.count()
    )


def test_eval_run_matches_reference_sql(spark, tables):
    verdicts_df = evaluation.eval_run(spark, tables)
    assert_same_rows(
        verdicts_df.drop("run_id"),
        run_duckdb_query(tables, evaluation_sql.REPLAYED_VERDICTS),
    )
    assert verdicts_df.select("run_id").distinct().count() <= 1
