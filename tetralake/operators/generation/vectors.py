"""Cosine similarity search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Documents are clustered around centroids, and each request probes only its nearest clusters. The
number of probes needed depends on how clustered the vectors are, so it is calibrated against a
brute-force search. The returned similarities are exact; only candidate selection is approximate.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tetralake.operators.relational import assign_tiles
from tetralake.sources.scratch import materialize

RECALL = 0.93
RECALL_SAMPLE_SIZE = 1000
_KMEANS_ITERATIONS = 3
_SCORES_PER_BATCH = 500_000
_MATCHES_AT_ONCE = 200_000
_MATCH_SCHEMA = "request_id bigint, document_id bigint, similarity double"


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose `embedding` has exactly `dimensions` finite values, not all zero."""
    return df.filter(f"""array_size(embedding) = {dimensions}
        AND forall(embedding, value -> abs(value) < double('inf'))
        AND exists(embedding, value -> value != 0)""")


@dataclass(frozen=True)
class ClusterAssignments:
    """The clusters each request probes and the cluster each document belongs to.

    Both DataFrames have the columns `(vec_id, embedding, groups)`; `groups` holds the cluster ids.
    """

    requests: DataFrame
    documents: DataFrame

    def comparisons(self) -> int:
        """Count the request-document pairs that the search compares."""
        request_counts, document_counts = (
            side.select(F.explode("groups").alias("group")).groupBy("group").count()
            for side in (self.requests, self.documents)
        )
        cluster_counts = request_counts.join(
            document_counts.withColumnRenamed("count", "held"), "group"
        )
        return cluster_counts.agg(F.expr("sum(count * held)")).first()[0]


def find_most_similar(
    requests: DataFrame,
    documents: DataFrame,
    k: int,
    recall: float = RECALL,
    recall_sample_size: int = RECALL_SAMPLE_SIZE,
    block_rows: int = 20_000,
    **index_options: int,
) -> DataFrame:
    """Return `(request_id, position, document_id, similarity)` for each request's top `k` matches.

    Both inputs must contain valid `(vec_id, embedding)` rows. A request never matches its own id.
    Each task holds about `block_rows` requests and documents at a time. See `route` for the other
    options.
    """
    if documents.isEmpty() or requests.isEmpty():
        return _rank_top_k(documents.sparkSession.createDataFrame([], _MATCH_SCHEMA), k)
    assignments = route(
        requests, documents, k, recall, recall_sample_size, **index_options
    )
    return _rank_top_k(_match_in_blocks(assignments, k, block_rows), k)


def route(
    requests: DataFrame,
    documents: DataFrame,
    k: int,
    recall: float = RECALL,
    recall_sample_size: int = RECALL_SAMPLE_SIZE,
    max_clusters: int = 65_536,
    seed: int = 0,
) -> ClusterAssignments:
    """Cluster the documents and select the clusters that each request probes.

    The number of probes is chosen to reach the target `recall` on `recall_sample_size` sampled
    requests, whose true neighbours are found by brute force. The centroids are broadcast, so
    `max_clusters` caps their number; fewer clusters mean more comparisons, not lower recall.
    """
    # Keeping k + 1 copies of a duplicate vector is enough to answer every request.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    documents = documents.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= k + 1
    )
    documents = materialize(documents.select("vec_id", "embedding"))
    num_clusters = min(4 * math.isqrt(documents.count()), max_clusters)
    centroids = _train_centroids(documents, num_clusters, seed)
    indexed_docs = materialize(_assign_clusters(documents, centroids, 1))
    non_empty_clusters = sorted(
        cluster
        for (cluster,) in indexed_docs.select(F.col("groups")[0]).distinct().collect()
    )
    centroids = {cluster: centroids[cluster] for cluster in non_empty_clusters}
    sample = _sample_rows(requests, recall_sample_size, seed + 1)
    # Any k + 1 non-empty clusters contain at least k documents other than the request itself.
    num_probes = max(
        _estimate_num_probes(sample, indexed_docs, centroids, k, recall), k + 1
    )
    return ClusterAssignments(
        materialize(_assign_clusters(requests, centroids, num_probes)), indexed_docs
    )


def _train_centroids(
    documents: DataFrame, groups: int, seed: int
) -> dict[int, np.ndarray]:
    """Run spherical k-means on all documents. Empty clusters are dropped."""
    initial_vectors = _sample_rows(documents, groups, seed)[
        "embedding"
    ].combine_chunks()
    centroids = dict(enumerate(_to_unit_vectors(initial_vectors)))
    norm = F.expr(
        "sqrt(aggregate(embedding, 0D, (sum, value) -> sum + double(value) * value))"
    )
    mean_direction = vector_to_array(
        Summarizer.mean(array_to_vector("embedding"), 1 / norm)
    )
    for _ in range(_KMEANS_ITERATIONS):
        by_cluster = _assign_clusters(documents, centroids, 1).groupBy(
            F.col("groups")[0]
        )
        centroids = dict(by_cluster.agg(mean_direction).collect())
    return centroids


def _sample_rows(df: DataFrame, count: int, seed: int) -> pa.Table:
    hash_ordered = df.select("vec_id", "embedding").orderBy(
        F.xxhash64("vec_id", F.lit(seed))
    )
    return hash_ordered.limit(count).toArrow()


def _assign_clusters(
    df: DataFrame, centroids: dict[int, np.ndarray], count: int
) -> DataFrame:
    nearest_clusters_udf = _make_nearest_clusters_fn(df, centroids, count)
    return df.select(
        "vec_id", "embedding", nearest_clusters_udf("embedding").alias("groups")
    )


def _make_nearest_clusters_fn(
    df: DataFrame, centroids: dict[int, np.ndarray], count: int
):
    """Build a UDF that returns the ids of a vector's `count` nearest clusters, nearest first."""
    centroid_table = np.array(list(centroids), np.int32), _l2_normalise(
        np.array(list(centroids.values()))
    )
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroid_table)

    @F.arrow_udf("array<int>")
    def find_nearest_clusters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cluster_ids, unit_centroids = broadcast_centroids.value
        chunk_size = max(_SCORES_PER_BATCH // len(cluster_ids), 1)
        for vectors in batches:
            for start in range(0, len(vectors), chunk_size):
                top_indices, _ = _top_k_dot_products(
                    _to_unit_vectors(vectors.slice(start, chunk_size)),
                    unit_centroids,
                    count,
                )
                offsets = (
                    np.arange(len(top_indices) + 1, dtype=np.int32)
                    * top_indices.shape[1]
                )
                yield pa.ListArray.from_arrays(
                    offsets, cluster_ids[top_indices].ravel()
                )

    return find_nearest_clusters


def _estimate_num_probes(
    sample: pa.Table,
    documents: DataFrame,
    centroids: dict[int, np.ndarray],
    k: int,
    recall: float,
) -> int:
    """Estimate how many clusters each request must probe to reach the target `recall`."""

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match(sample, pa.table(batch), k).to_batches()

    ground_truth = _rank_top_k(
        documents.mapInArrow(search_brute_force, _MATCH_SCHEMA), k
    )
    sample_df = documents.sparkSession.createDataFrame(sample).toDF(
        "request_id", "asked"
    )
    pairs = documents.selectExpr("vec_id AS document_id", "groups[0] AS home").join(
        F.broadcast(ground_truth.join(sample_df, "request_id")), "document_id"
    )
    nearest_clusters_udf = _make_nearest_clusters_fn(
        documents, centroids, len(centroids)
    )
    probe_rank = F.array_position(nearest_clusters_udf("asked"), F.col("home")).alias(
        "visit"
    )
    return math.ceil(
        pairs.select(probe_rank).agg(F.percentile("visit", recall)).first()[0] or 0
    )


def _match_in_blocks(
    assignments: ClusterAssignments, k: int, block_rows: int
) -> DataFrame:
    """Find each request's top matches within each block of clusters.

    A request is replicated once per block it probes, rather than once per cluster.
    """
    num_cores = assignments.documents.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(num_cores, 2 * assignments.documents.count() // block_rows)

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(256)
        ):
            row_indices = chunk["groups"].value_parent_indices().to_numpy()
            cluster_ids = chunk["groups"].flatten().to_numpy()
            row_block_keys = row_indices * num_blocks + cluster_ids % num_blocks
            unique_keys, key_counts = np.unique(row_block_keys, return_counts=True)
            offsets = np.append(0, key_counts.cumsum()).astype(np.int32)
            block_clusters = pa.ListArray.from_arrays(
                offsets, cluster_ids[row_block_keys.argsort(kind="stable")]
            )
            replicated = chunk.select(["vec_id", "embedding"]).take(
                unique_keys // num_blocks
            )
            block_ids = pa.array(unique_keys % num_blocks, pa.int32())
            yield replicated.append_column("groups", block_clusters).append_column(
                "block", block_ids
            )

    def assign_blocks(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            split_by_block, df.withColumn("block", F.lit(None).cast("int")).schema
        )

    sides = assign_tiles(
        assign_blocks(assignments.requests),
        assign_blocks(assignments.documents),
        "block",
        block_rows,
    )
    grouped_requests, grouped_docs = (side.groupBy("block", "tile") for side in sides)
    return grouped_requests.cogroup(grouped_docs).applyInArrow(
        lambda a, b: _match_by_cluster(a, b, k), _MATCH_SCHEMA
    )


def _match_by_cluster(requests: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    """Return each request's top `k` matches among the documents in the clusters it probes."""
    probes, doc_clusters = (
        side["groups"].combine_chunks() for side in (requests, documents)
    )
    request_indices = probes.value_parent_indices().to_numpy()
    probed_clusters = probes.flatten().to_numpy()
    doc_clusters = doc_clusters.flatten().to_numpy()
    requests, matches, num_buffered = requests.drop_columns("groups"), [], 0
    for cluster in np.unique(np.append(doc_clusters, 0)):
        cluster_matches = _match(
            requests.take(request_indices[probed_clusters == cluster]),
            documents.filter(doc_clusters == cluster),
            k,
        )
        matches.append(cluster_matches)
        num_buffered += len(cluster_matches)
        if num_buffered > _MATCHES_AT_ONCE:
            matches = [_keep_top_k(matches, k)]
            num_buffered = 0
    return _keep_top_k(matches, k)


def _keep_top_k(matches: list[pa.Table], k: int) -> pa.Table:
    """Keep the top `k` matches per request, breaking ties by input order."""
    sort_keys = [("request_id", "ascending"), ("similarity", "descending")]
    ranked = pa.concat_tables(matches).sort_by(sort_keys)
    request_ids = ranked["request_id"].to_numpy()
    return ranked.filter(
        np.arange(len(request_ids)) - request_ids.searchsorted(request_ids) < k
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("request_id").orderBy(
        F.desc("similarity"), "document_id"
    )
    ranked = matches.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked.selectExpr(
        "request_id", "rank - 1 AS position", "document_id", "similarity"
    )


def _match(requests: pa.Table, documents: pa.Table, k: int) -> pa.Table:
    """Find each request's top `k + 1` matches in `documents`, then drop self-matches."""
    request_ids = np.empty(0, np.int64)
    document_ids = np.empty(0, np.int64)
    scores = np.empty(0)
    if requests.num_rows and documents.num_rows:
        unit_vectors = (
            _to_unit_vectors(side["embedding"].combine_chunks())
            for side in (requests, documents)
        )
        top_indices, scores = _top_k_dot_products(*unit_vectors, k + 1)
        request_ids = np.repeat(requests["vec_id"].to_numpy(), top_indices.shape[1])
        document_ids = documents["vec_id"].to_numpy()[top_indices.ravel()]
    matches = {
        "request_id": request_ids,
        "document_id": document_ids,
        "similarity": scores.ravel(),
    }
    return pa.table(matches).filter(pa.array(request_ids != document_ids))


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    return _l2_normalise(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _top_k_dot_products(
    left: np.ndarray, right: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the largest dot products with `right`, per `left` row."""
    count, chunk_size = min(count, len(right)), max(_SCORES_PER_BATCH // len(right), 1)
    chunks = (
        _top_k_scores(left[i : i + chunk_size] @ right.T, count)
        for i in range(0, len(left), chunk_size)
    )
    indices, values = zip(*chunks)
    return np.concatenate(indices), np.concatenate(values)


def _top_k_scores(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top `count` scores in each row.

    For a small `count`, repeatedly masking the maximum in place is much cheaper than sorting.
    """
    if count > 32:
        # Without the copy, the slice would keep the full argsort result in memory.
        indices = np.argsort(-scores, axis=1, kind="stable")[:, :count].copy()
        return indices, np.take_along_axis(scores, indices, axis=1)
    row_indices = np.arange(len(scores))
    indices = []
    values = []
    for _ in range(count):
        indices.append(scores.argmax(axis=1))
        values.append(scores[row_indices, indices[-1]])
        scores[row_indices, indices[-1]] = -np.inf
    return np.column_stack(indices), np.column_stack(values)
