"""Tests that validate sketches, sampling, vector search and ML models against ground truth."""

import math
import tracemalloc
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import run_duckdb_query, collect_sorted_rows, read_table_rows
from tetralake.operators.documents import block_kinds
from tetralake.operators.evaluation import datasets, feedback, learned_judge
from tetralake.operators.generation import vectors
from tetralake.plans.documents.queries import learned_block_kinds
from tetralake.plans.evaluation import jobs, queries, sql
from tetralake.plans.generation.queries import retrieve_by_vector
from tetralake.sources.tables import SCHEMAS, load, create_local_dataframe


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def run_exact_query(folder, statement):
    return [
        tuple(row.values()) for row in run_duckdb_query(folder, statement).to_pylist()
    ]


def test_latency_quantiles_are_within_rank_error_bound(spark, tables):
    statement = f"""WITH {sql.TRACES}
        SELECT tags['app.model'], s.span_type, list_sort(list(s.end_ms - s.start_ms))
        FROM (SELECT tags, unnest(spans) AS s FROM logged)
        WHERE s.end_ms >= s.start_ms GROUP BY ALL"""
    groups = {
        (model, span_type): latencies
        for model, span_type, latencies in run_exact_query(tables, statement)
    }
    for model, span_type, count, *estimates in collect_sorted_rows(
        queries.span_latency_quantiles(spark, tables)
    ):
        latencies = groups.pop((model, span_type))
        assert count == len(latencies)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(latencies, estimate) + 1
            max_rank = bisect_right(latencies, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not groups


def test_small_distinct_counts_are_exact(spark, tables):
    statement = f"""WITH {sql.TRACES}
        SELECT {sql.DAY} AS day, count(DISTINCT list_sort(map_entries(inputs))),
               count(DISTINCT customer_name)
        FROM successes WHERE cardinality(inputs) > 0
        GROUP BY ROLLUP (day) ORDER BY day NULLS FIRST"""
    assert collect_sorted_rows(
        queries.distinct_inputs_estimate(spark, tables)
    ) == run_exact_query(tables, statement)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    traces = spark.range(300_000).selectExpr(
        "id % 3 * 86400000 AS timestamp_ms",
        "map('customer_name', string(id % 100000)) AS inputs",
    )
    estimates = collect_sorted_rows(datasets.estimate_distinct(traces))
    assert all(abs(count - 100_000) < 5000 for row in estimates for count in row[1:])
    assert (
        collect_sorted_rows(
            datasets.estimate_distinct(traces.union(traces).repartition(7))
        )
        == estimates
    )


def test_confidence_interval_is_close_to_normal_approximation(spark, tables):
    comparison = queries.agg_run_compare(spark, tables).filter("paired > 0")
    counts_by_scorer = {row.scorer: row for row in comparison.collect()}
    intervals = collect_sorted_rows(queries.run_difference_interval(spark, tables))
    assert intervals == collect_sorted_rows(
        queries.run_difference_interval(spark, tables)
    )
    assert len(intervals) == len(counts_by_scorer) > 0
    for scorer, num_pairs, mean, lower, upper in intervals:
        counts = counts_by_scorer[scorer]
        assert (num_pairs, mean) == (
            counts.paired,
            (counts.improved - counts.regressed) / num_pairs,
        )
        std_error = math.sqrt(
            ((counts.improved + counts.regressed) / num_pairs - mean**2) / num_pairs
        )
        normal_ci = [mean - 1.96 * std_error, mean + 1.96 * std_error]
        assert [lower, upper] == pytest.approx(
            normal_ci, abs=std_error / 2 + 1 / num_pairs
        )


def test_review_sample_is_stratified_and_deterministic(spark, tables):
    statement = f"""WITH {sql.LATEST_ASSESSMENTS}
        SELECT scorer, passed, list(trace_id) FROM standing
        ANTI JOIN (FROM standing WHERE assessor = 'human') USING (trace_id, scorer)
        WHERE assessor = 'judge' AND passed NOT NULL GROUP BY ALL"""
    sample = collect_sorted_rows(queries.review_sample(spark, tables))
    rows_by_stratum = defaultdict(list)
    for scorer, passed, *rest in sample:
        rows_by_stratum[scorer, passed].append(rest)
    for scorer, passed, candidates in run_exact_query(tables, statement):
        ranks, trace_ids, stratum_sizes = zip(*rows_by_stratum.pop((scorer, passed)))
        assert ranks == tuple(range(1, min(20, len(candidates)) + 1))
        assert len(set(trace_ids) & set(candidates)) == len(ranks) and set(
            stratum_sizes
        ) == {len(candidates)}
    assert not rows_by_stratum
    shuffled = load(spark, tables, "assessments").repartition(5)
    assert (
        collect_sorted_rows(feedback.sample_for_review(shuffled, 20, seed=0)) == sample
    )
    assert (
        collect_sorted_rows(feedback.sample_for_review(shuffled, 20, seed=1)) != sample
    )


def check_retrieval(embeddings, result):
    matrix = np.array(list(embeddings.values()), np.float32).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = matrix @ matrix.T
    index_by_id = {vec_id: i for i, vec_id in enumerate(embeddings)}
    np.fill_diagonal(similarities, -np.inf)
    k = min(3, len(matrix) - 1)
    matches = collect_sorted_rows(result)
    assert [row[:2] for row in matches] == [
        (vec_id, rank) for vec_id in sorted(embeddings) for rank in range(k)
    ]
    assert len({(row[0], row[2]) for row in matches}) == len(matches)
    kth_similarity = np.sort(similarities)[:, -k]
    hits = 0
    for request_id, _, doc_id, similarity in matches:
        assert (
            abs(similarity - similarities[index_by_id[request_id], index_by_id[doc_id]])
            < 1e-9
        )
        hits += similarity >= kth_similarity[index_by_id[request_id]] - 1e-6
    assert hits >= 0.9 * len(matches)


def test_vector_retrieval_meets_recall_threshold(spark, tables):
    valid_embeddings = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(tables, "embeddings")
        if len(row["embedding"] or ()) == 64
        and any(row["embedding"])
        and np.isfinite(np.array(row["embedding"], float)).all()
    }
    check_retrieval(valid_embeddings, retrieve_by_vector(spark, tables))


@pytest.mark.parametrize("count", [1, 2, 400])
def test_vector_retrieval_handles_small_inputs_and_skewed_clusters(spark, count):
    points = np.random.default_rng(0).normal(size=(count, 8))
    points[::3] = points[0] + points[::3] / 100
    df = create_local_dataframe(
        spark, list(enumerate(points.tolist())), SCHEMAS["embeddings"]
    )
    check_retrieval(
        dict(enumerate(points)), vectors.find_most_similar(df, df, 3, block_rows=16)
    )


def test_top_k_dot_products_uses_bounded_memory():
    points = np.random.default_rng(0).normal(size=(3000, 8))
    tracemalloc.start()
    indices, _ = vectors._top_k_dot_products(points, points, 40)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 20 * 1024**2
    assert (indices[:50] == np.argsort(-points[:50] @ points.T)[:, :40]).all()


def test_incremental_ranking_matches_batch_ranking(monkeypatch):
    points = (
        np.random.default_rng(0).integers(1, 4, size=(200, 3)).astype(float).tolist()
    )
    columns = {"vec_id": list(range(200)), "embedding": points}
    requests = pa.table(columns | {"groups": [list(range(10))] * 200})
    documents = pa.table(columns | {"groups": [[n % 10] for n in range(200)]})
    expected = vectors._match_by_cluster(requests, documents, 3)
    monkeypatch.setattr(vectors, "_MATCHES_AT_ONCE", 1000)
    assert (
        len(expected) == 600
        and vectors._match_by_cluster(requests, documents, 3) == expected
    )


def test_comparisons_grow_subquadratically_on_clustered_vectors(spark):
    def count_comparisons(num_vectors):
        rng = np.random.default_rng(0)
        centroids = rng.normal(size=(num_vectors // 50, 16)).repeat(50, axis=0)
        points = centroids + rng.normal(size=(num_vectors, 16)) / 10
        df = create_local_dataframe(
            spark, list(enumerate(points.tolist())), SCHEMAS["embeddings"]
        )
        return vectors.route(df, df, 3).comparisons()

    small_count = count_comparisons(2000)
    large_count = count_comparisons(20_000)
    assert large_count < 40 * small_count and large_count < 0.02 * 20_000**2


def test_learned_judges_meet_holdout_auc_threshold_and_can_be_reloaded(
    spark, medium_tables, tmp_path
):
    predictions = queries.learned_guideline_judge(
        spark, medium_tables, model_path=str(tmp_path)
    )
    probabilities = defaultdict(list)
    for row in predictions.collect():
        probabilities[row.scorer, row.recorded_pass].append(row.pass_probability)
    auc_by_scorer = dict(
        collect_sorted_rows(
            learned_judge.compute_holdout_metrics(predictions), "scorer", "auc"
        )
    )
    for scorer, auc in auc_by_scorer.items():
        margins = np.subtract.outer(
            probabilities[scorer, True], probabilities[scorer, False]
        )
        assert (
            auc == pytest.approx((np.sign(margins).mean() + 1) / 2, abs=0.01)
            and auc > 0.75
        )

    emails = (
        load(spark, medium_tables, "traces")
        .select("trace_id", "outputs.email")
        .dropna()
    )
    reloaded_judges = jobs.load_judges(str(tmp_path), list(auc_by_scorer))
    reloaded_predictions = learned_judge.predict(
        reloaded_judges, learned_judge.with_terms(emails)
    )
    columns = "trace_id", "scorer", "pass_probability"
    assert set(collect_sorted_rows(predictions, *columns)) <= set(
        collect_sorted_rows(reloaded_predictions, *columns)
    )


@pytest.mark.parametrize(("label", "chance"), [(None, 0.5), (True, 1), (False, 0)])
def test_judge_predicts_constant_with_fewer_than_two_classes(spark, label, chance):
    rows = [(email, {"tone": label}) for email in ("Hi!", "")]
    emails = create_local_dataframe(
        spark, rows, "email string, labels map<string, boolean>"
    )
    examples = learned_judge.with_terms(emails)
    predictions = learned_judge.predict(
        {"tone": learned_judge.train(examples, "tone")}, examples
    )
    assert collect_sorted_rows(predictions, "pass_probability") == [(chance,)] * 2


def test_block_classifier_learns_from_text_and_bounding_box(
    spark, medium_tables, tmp_path
):
    predictions = learned_block_kinds(spark, medium_tables, f"{tmp_path}/model")
    assert (
        block_kinds.share_correct(predictions).agg(F.min("share_correct")).first()[0]
        > 0.85
    )
    elements = load(spark, medium_tables, "ocr_elements")
    unlabelled = block_kinds.get_labelled_blocks(elements).drop("kind")
    reloaded_predictions = block_kinds.predict(
        PipelineModel.load(f"{tmp_path}/model"), unlabelled
    )
    columns = "element_id", "predicted_kind"
    assert collect_sorted_rows(
        reloaded_predictions.filter("page % 2 = 0"), *columns
    ) == collect_sorted_rows(predictions, *columns)


def test_block_classifier_handles_missing_and_irregular_bounding_boxes(
    spark, odd_tables
):
    predictions = learned_block_kinds(spark, odd_tables)
    assert predictions.count() == predictions.dropna().count() > 0


@pytest.mark.parametrize(("seen", "expected"), [(0, "paragraph"), (1, "heading")])
def test_block_classifier_handles_zero_or_one_training_example(spark, seen, expected):
    blocks = create_local_dataframe(
        spark, [{"kind": "heading", "text": ""}], SCHEMAS["ocr_elements"]
    )
    predictions = block_kinds.predict(block_kinds.train(blocks.limit(seen)), blocks)
    assert collect_sorted_rows(predictions, "predicted_kind") == [(expected,)]
