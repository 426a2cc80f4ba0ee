"""Approximate nearest neighbours by inner product, using an NN-descent graph and beam search.

Each node (the `host`) has a neighbourhood (its `residents`) made up of its nearest neighbours and
a sample of its reverse neighbours.

- NN-descent (Dong, Charikar and Li, 2011): each round compares all pairs within every
  neighbourhood, so each node is compared with its neighbours' neighbours.
- Search: a query is compared with the neighbourhoods of the nodes that have just entered its beam,
  until its top results converge.

Nodes are partitioned into blocks of bounded size, and no task holds more than one block of the
graph. The index stores each vector once: a hop first follows the edges, then sends the neighbour
ids to the blocks that hold their vectors. There are thousands of these small records per vector,
so all records sent from one block to another are packed into one binary row for the shuffle.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tetralake.operators.relational import skew_join, with_computed, with_global_rank
from tetralake.sources.scratch import Workspace, materialize

_log = logging.getLogger(__name__)
_FLOATS_PER_BLOCK = 2**24
# A query's offset in its group and a node's offset in its index block are packed into 32 bits.
_QUERIES_PER_GROUP, _PLACE_BITS = 2**16, 14
_PAIRS_PER_TILE = 2**23
_NEIGHBOURS_PER_MERGE = 2**18
# Recall is measured with up to this fraction of queries still active. They finish with the final
# beam width.
_STRAGGLER_FRACTION = 0.1
# Before the first round, each node is compared with this many random groups of this size.
_FIRST_GROUPS, _FIRST_GROUP_SIZE = 4, 256
_RANDOM_LINKS = 2
# The graph uses float32. Its largest vector component is scaled to this value, so inner products
# neither overflow nor, for vectors thirty orders of magnitude smaller, underflow.
_MAX_STORED_MAGNITUDE = 1e16
_STATE_SCHEMA = "node long, ids array<long>, scores array<float>, fresh array<long>, vector array<float>"
_PACKED_RECORDS_SCHEMA = "block long, records binary"
_LINK_DTYPE = np.dtype([("source", "i8"), ("node", "i8")])
_CANDIDATE_DTYPE = np.dtype([("node", "i8"), ("id", "i8"), ("score", "f4")])


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index over vectors. Identical vectors share one node; node ids start at 0.

    `packed` has one row per block, with the matrices of its nodes' `vectors` and `links`. Node n is
    row `n // blocks` of block `n % blocks`, and its links are padded to `width` with self-loops.
    """

    nodes: DataFrame
    members: DataFrame
    neighbourhoods: DataFrame
    packed: DataFrame
    size: int
    dimension: int
    blocks: int
    width: int

    @property
    def residents(self) -> DataFrame:
        """The reverse adjacency list: each `node` with the `hosts` that link to it."""
        edges = self.neighbourhoods.select("host", F.explode("residents").alias("node"))
        return edges.groupBy("node").agg(F.collect_list("host").alias("hosts"))

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int = 192,
        min_recall: float = 0.94,
        recall_sample_size: int = 200,
    ) -> DataFrame:
        """Return `(query_id, rank, vec_id, score)` for each query's approximate `k` nearest vectors.

        Queries are `(vec_id, embedding)` rows, cleaned as in `build_graph`. A query never matches
        its own id. Scores are exact doubles, and ties go to the smaller id. The result is empty if
        there are no queries or the graph is empty.

        Recall is measured against brute force on `recall_sample_size` queries. The beam width of
        all queries is doubled until recall reaches `min_recall` or the beam spans the whole graph.
        """
        top_k = k + 1
        beam = max(beam, 2 * top_k)
        convergence_depth = 2 * top_k
        with Workspace() as workspace:
            queries = with_global_rank(
                workspace.keep(_clean_vectors(queries)), "number", F.col("vec_id")
            )
            state, n_queries = workspace.keep(self._entries(queries)), queries.count()
            start_nodes = F.col("fresh")
            while self.size and n_queries:
                run_search = partial(
                    self._walk, workspace, n_queries, beam, convergence_depth, 2 * top_k
                )
                state = run_search(
                    state,
                    start_nodes,
                    max_stragglers=int(n_queries * _STRAGGLER_FRACTION),
                )
                recall = self._recall(state, top_k, recall_sample_size)
                _log.info("recall %.3f with a beam of %d", recall, beam)
                if recall >= min_recall or convergence_depth >= self.size:
                    state = run_search(state)
                    break
                beam, convergence_depth, start_nodes = (
                    2 * beam,
                    2 * convergence_depth,
                    F.col("ids"),
                )
            return materialize(self._ranked(state, queries, k))

    def _entries(self, queries: DataFrame) -> DataFrame:
        """Choose each query's entry points: the node with its vector, if any, and a random node."""
        joined = skew_join(
            queries, self.nodes.select("embedding", "node"), ["embedding"], "left"
        )
        joined = with_computed(joined, "largest", _max_abs_component())
        random_node = F.pmod(F.xxhash64("vec_id"), F.lit(max(self.size, 1)))
        vector = _scale_embedding(F.col("largest"), 1.0, self.dimension)
        entry_points = F.array_distinct(F.array_compact(F.array("node", random_node)))
        return _init_state(joined, F.col("number") - 1, vector, entry_points)

    def _walk(
        self,
        workspace: Workspace,
        n_queries: int,
        beam: int,
        convergence_depth: int,
        min_candidates: int,
        state: DataFrame,
        start_nodes: Column | None = None,
        max_stragglers: int = 0,
    ) -> DataFrame:
        """Run beam search until at most `max_stragglers` queries are still active.

        A query is active if the last hop added a node to its top `convergence_depth` results.
        Converged queries are excluded from later hops. If `start_nodes` is given, every query first
        expands those nodes, and then all the nodes they add. Per hop, each block's candidate limit
        for a query is twice its even share of the beam, and at least `min_candidates`.
        """
        has_improved = F.arrays_overlap(
            F.slice("fresh", 1, 1), F.slice("ids", 1, convergence_depth)
        )
        candidates_per_block = min(
            beam, max(min_candidates, 2 * math.ceil(beam / self.blocks))
        )
        group_size = min(
            _QUERIES_PER_GROUP, math.ceil(_FLOATS_PER_BLOCK / self.dimension)
        )
        checkpoints, converged = [state], []
        if start_nodes is not None:
            state = state.withColumn("fresh", start_nodes)
        while True:
            is_warmup = start_nodes is not None and len(converged) < 2
            is_active = F.size("fresh") > 0 if is_warmup else has_improved
            active = state.filter(is_active)
            n_active, n_visits = active.agg(
                F.count("*"), F.sum(F.size("fresh"))
            ).first()
            if n_active <= max_stragglers:
                break
            n_tiles = n_visits * self.width / _PAIRS_PER_TILE
            n_groups = math.ceil(max(n_queries / group_size, n_tiles / self.blocks))
            n_merge_blocks = max(
                _min_block_count(state, n_active),
                n_active * beam // _NEIGHBOURS_PER_MERGE,
            )
            candidates = self._score(
                active,
                self._follow(active, n_groups),
                n_groups,
                beam,
                candidates_per_block,
                n_merge_blocks,
            )
            converged.append(state.filter(~is_active))
            state = workspace.keep(
                _merge_candidates(active, candidates, beam, n_merge_blocks)
            )
            checkpoints.append(state)
        state = workspace.keep(reduce(DataFrame.union, converged, state))
        workspace.release(*checkpoints)
        return state

    def _tiled(self, matrix_col: str, n_groups: int) -> DataFrame:
        """Replicate each block's `matrix_col` per query group. A (group, block) pair is a *tile*."""
        tiles = F.sequence(
            "block", F.lit(n_groups * self.blocks - 1), F.lit(self.blocks)
        )
        return self.packed.select(F.explode(tiles).alias("block"), matrix_col)

    def _follow(self, active: DataFrame, n_groups: int) -> DataFrame:
        """Expand each query's `fresh` nodes into (query, neighbour) pairs, packed by tile."""
        n_blocks = self.blocks
        row_dtype = np.dtype((np.min_scalar_type(self.size), self.width))

        def pack_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                part for batch in batches for part in pa.table(batch).to_batches(512)
            ):
                rows, hosts = _flatten(pa.table(chunk)["fresh"])
                query_ids = chunk["node"].to_numpy()[rows]
                tiles = query_ids % n_groups * n_blocks + hosts % n_blocks
                yield from _pack_records(
                    tiles, _make_records(_LINK_DTYPE, query_ids, hosts)
                ).to_batches()

        def expand_neighbours(
            tile: int, incoming: pa.Table, index: pa.Table
        ) -> pa.Table:
            visits = _unpack_records(incoming["records"], _LINK_DTYPE)
            offsets, block_ids = np.divmod(
                _unpack_records(index["links"], row_dtype).astype(np.int64), n_blocks
            )
            pairs = (block_ids << 32 | offsets)[visits["node"] // n_blocks]
            pairs |= (visits["source"] // n_groups << _PLACE_BITS)[:, None]
            pairs = _sorted_unique(pairs.ravel())
            ends = pairs.searchsorted(np.arange(1, n_blocks + 1) << 32)
            return _slice_records_by_block(
                tile - tile % n_blocks + np.arange(n_blocks),
                ends,
                pairs.astype(np.uint32),
            )

        visits = active.select("node", "fresh").mapInArrow(
            pack_visits, _PACKED_RECORDS_SCHEMA
        )
        return _cogroup_by_block(
            expand_neighbours,
            visits,
            self._tiled("links", n_groups),
            n_groups * n_blocks,
        )

    def _score(
        self,
        active: DataFrame,
        pairs: DataFrame,
        n_groups: int,
        beam: int,
        top_k: int,
        n_merge_blocks: int,
    ) -> DataFrame:
        """Score `pairs` and return, per query and block, the `top_k` that can enter the beam."""
        n_blocks = self.blocks
        vector_dtype = np.dtype(("f4", (self.dimension,)))
        query_dtype = np.dtype(
            [("node", "i8"), ("floor", "f4"), ("vector", vector_dtype)]
        )

        def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.table, batches):
                queries = _make_records(
                    query_dtype, batch["node"], batch["floor"], _to_vector_matrix(batch)
                )
                yield from _pack_records(
                    queries["node"] % n_groups * n_blocks, queries
                ).to_batches()

        def score_tile(tile: int, incoming: pa.Table, tile_data: pa.Table) -> pa.Table:
            vectors = _unpack_records(tile_data["vectors"], vector_dtype)
            queries = _unpack_records(tile_data["records"], query_dtype)
            pairs = _sorted_unique(_unpack_records(incoming["records"], np.uint32))
            start_keys = (queries["node"] // n_groups << _PLACE_BITS).astype(np.uint32)
            starts = pairs.searchsorted(start_keys)
            ends = pairs.searchsorted(start_keys + 2**_PLACE_BITS)
            offsets = pairs & (2**_PLACE_BITS - 1)
            scores = np.empty(len(pairs), np.float32)
            selected = np.zeros(len(pairs), bool)
            for start, end, query_vector, threshold in zip(
                starts, ends, queries["vector"], queries["floor"]
            ):
                query_scores = scores[start:end] = (
                    vectors.take(offsets[start:end], axis=0) @ query_vector
                )
                if len(query_scores) > top_k:
                    threshold = max(
                        threshold, np.partition(query_scores, -top_k)[-top_k]
                    )
                selected[start:end] = query_scores >= threshold
            group, block = divmod(tile, n_blocks)
            query_ids = (pairs[selected] >> _PLACE_BITS).astype(
                np.int64
            ) * n_groups + group
            ids = offsets[selected].astype(np.int64) * n_blocks + block
            return _pack_records(
                query_ids % n_merge_blocks,
                _make_records(_CANDIDATE_DTYPE, query_ids, ids, scores[selected]),
            )

        queries = active.select(
            "node", _min_candidate_score(beam), "vector"
        ).mapInArrow(pack_queries, _PACKED_RECORDS_SCHEMA)
        tiles = F.sequence("block", F.col("block") + n_blocks - 1)
        tile_data = queries.withColumn("block", F.explode(tiles)).unionByName(
            self._tiled("vectors", n_groups), allowMissingColumns=True
        )
        return _cogroup_by_block(score_tile, pairs, tile_data, n_groups * n_blocks)

    def _recall(self, state: DataFrame, top_k: int, sample_size: int) -> float:
        """Estimate recall as the fraction of sampled results with fewer than `top_k` better nodes."""
        sample = state.orderBy(F.xxhash64("node")).limit(sample_size).toArrow()
        query_vectors = _to_vector_matrix(sample)
        top_scores = [row[:top_k] for row in sample["scores"].to_pylist()]
        # The tolerance allows for the same inner product rounding differently across blocks.
        thresholds = [np.array(row) + 1e-5 * np.abs(row).max() for row in top_scores]

        def count_better(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = np.sort(query_vectors @ _to_vector_matrix(pa.table(batch)).T)
                n_at_or_below = [
                    row.searchsorted(threshold, "right")
                    for row, threshold in zip(scores, thresholds)
                ]
                yield pa.record_batch(
                    {"better": [len(batch) - np.concatenate(n_at_or_below)]}
                )

        counts = self.nodes.select("vector").mapInArrow(
            count_better, "better array<long>"
        )
        totals = (
            counts.select(F.posexplode("better"))
            .groupBy("pos")
            .agg(F.sum("col").alias("all"))
        )
        return totals.filter(F.col("all") < top_k).count() / (
            len(top_scores) * min(top_k, self.size)
        )

    def _ranked(self, state: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Rerank each beam's top nodes on the original vectors and map them back to vector ids."""
        top_nodes = F.explode(F.slice("ids", 1, 2 * (k + 1))).alias("node")
        query_vectors = queries.selectExpr(
            "number - 1 AS node", "vec_id AS query_id", "embedding AS asked"
        )
        pairs = state.select("node", "ids").join(query_vectors, "node")
        pairs = skew_join(
            pairs.select("query_id", "asked", top_nodes), self.nodes, ["node"]
        )
        products = F.zip_with(
            "asked", "embedding", lambda a, b: F.coalesce(a * b, F.lit(0.0))
        )
        score = F.aggregate(
            products, F.lit(0.0), lambda total, product: total + product
        )
        # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
        member_rank = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
        members = self.members.withColumn("place", member_rank).filter(
            F.col("place") <= k + 1
        )
        scored = skew_join(
            pairs.select("query_id", "node", score.alias("score")), members, ["node"]
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = scored.filter("vec_id != query_id").select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        return ranked.filter(F.col("rank") <= k)


def build_graph(
    vectors: DataFrame, degree: int = 32, rounds: int | None = None
) -> NeighbourGraph:
    """Build an index over `(vec_id, embedding)` rows with up to `rounds` rounds of NN-descent.

    By default the number of rounds is logarithmic in the node count. Iteration stops early once a
    round changes at most 1% of the edges.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or has a null
    or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    Shorter vectors are padded with zeros. Other columns are ignored.
    """
    with Workspace() as workspace:
        cleaned = workspace.keep(_clean_vectors(vectors))
        stats = cleaned.agg(
            F.max(F.size("embedding")), F.max(_max_abs_component())
        ).first()
        dimension, scale = stats[0] or 1, stats[1] or 1.0
        distinct = cleaned.groupBy("embedding").agg(F.min("vec_id").alias("first_id"))
        distinct = distinct.withColumn(
            "vector", _scale_embedding(F.lit(scale), _MAX_STORED_MAGNITUDE, dimension)
        )
        nodes = with_global_rank(distinct, "node", F.col("first_id"))
        nodes = nodes.selectExpr("node - 1 AS node", "embedding", "vector")
        members = materialize(
            skew_join(cleaned, nodes, ["embedding"]).select("node", "vec_id")
        )
        n_nodes = nodes.count()
        min_blocks = _min_block_count(nodes, n_nodes)
        n_blocks = max(
            min_blocks,
            math.ceil(n_nodes * 2 * degree * max(dimension, 64) / _FLOATS_PER_BLOCK),
        )

        # Keep one extra neighbour, because a node usually matches itself as well.
        top_k = degree + 1
        state = workspace.keep(
            _init_state(nodes, F.col("node"), F.col("vector"), F.array())
        )
        neighbourhoods = _build_random_groups(state, n_nodes)
        max_rounds = math.ceil(math.log2(n_nodes + 1) / 4) if rounds is None else rounds
        for seed in range(max_rounds + 1):
            neighbourhoods = workspace.keep(neighbourhoods)
            candidates = _score_candidates(
                state, neighbourhoods, n_blocks, top_k, dimension
            )
            state = workspace.advance(
                state, _merge_candidates(state, candidates, top_k, n_blocks)
            )
            workspace.release(neighbourhoods)
            neighbourhoods = _build_neighbourhoods(state, n_nodes, top_k, seed)
            n_changed = state.agg(F.sum(F.size("fresh"))).first()[0] or 0
            _log.info("round %d changed %d links of %d nodes", seed, n_changed, n_nodes)
            if 100 * n_changed <= n_nodes * degree:
                break
        neighbourhoods = materialize(neighbourhoods)
    n_blocks = math.ceil(
        max(
            min_blocks,
            n_nodes / 2**_PLACE_BITS,
            n_nodes * dimension / _FLOATS_PER_BLOCK,
        )
    )
    width = 2 * top_k + 2 + _RANDOM_LINKS
    packed = materialize(_pack_blocks(nodes, neighbourhoods, n_nodes, n_blocks, width))
    return NeighbourGraph(
        nodes, members, neighbourhoods, packed, n_nodes, dimension, n_blocks, width
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid = typed.filter(
        F.col("vec_id").isNotNull() & is_finite & (_max_abs_component() > 0)
    )
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _max_abs_component() -> Column:
    return F.greatest(F.array_max("embedding"), -F.array_min("embedding"))


def _scale_embedding(max_abs: Column, target: float, dimension: int) -> Column:
    padding = F.array_repeat(F.lit(0.0), dimension)
    padded = F.slice(F.concat("embedding", padding), 1, dimension)
    return F.transform(padded, lambda value: (value / max_abs * target).cast("float"))


def _init_state(
    df: DataFrame, node: Column, vector: Column, frontier: Column
) -> DataFrame:
    return df.select(
        node.alias("node"),
        F.array().cast("array<long>").alias("ids"),
        F.array().cast("array<float>").alias("scores"),
        frontier.cast("array<long>").alias("fresh"),
        vector.alias("vector"),
    )


def _min_candidate_score(top_k: int) -> Column:
    """Return the minimum score a candidate needs to enter the current `top_k`."""
    return F.coalesce(F.get("scores", top_k - 1), F.lit(-math.inf).cast("float")).alias(
        "floor"
    )


def _min_block_count(df: DataFrame, n_rows: int) -> int:
    """Return a block count that keeps all cores busy, unless `n_rows` is too small for that."""
    return max(
        1, 2 * min(df.sparkSession.sparkContext.defaultParallelism, n_rows // 64)
    )


def _build_random_groups(state: DataFrame, n_nodes: int) -> DataFrame:
    n_groups = max(1, n_nodes // _FIRST_GROUP_SIZE)
    group_ids = [
        n * n_groups + _random_below(n_groups, n) for n in range(_FIRST_GROUPS)
    ]
    assignments = state.select("node", F.explode(F.array(*group_ids)).alias("host"))
    return assignments.groupBy("host").agg(F.collect_list("node").alias("residents"))


def _build_neighbourhoods(
    state: DataFrame, n_nodes: int, max_reverse: int, seed: int
) -> DataFrame:
    """Return each node's neighbourhood as `(host, residents)`.

    It includes all forward neighbours but at most `max_reverse` reverse neighbours, resampled each
    round, so hub nodes cause no skew. Ring edges and random edges keep the graph connected.
    """
    edges = state.select("node", F.explode("ids").alias("host"))
    sample_window = Window.partitionBy("host").orderBy(
        F.xxhash64("node", "host", F.lit(seed))
    )
    reverse = edges.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= max_reverse
    )
    reverse = reverse.groupBy("host").agg(F.collect_list("node").alias("naming"))
    random_nodes = [_random_below(n_nodes, f"{seed} {n}") for n in range(_RANDOM_LINKS)]
    forward_ids = F.concat(
        "ids", F.array("node", (F.col("node") + 1) % max(n_nodes, 1), *random_nodes)
    )
    forward = state.select(F.col("node").alias("host"), forward_ids.alias("named"))
    neighbours = F.array_union("named", F.coalesce("naming", F.array())).alias(
        "residents"
    )
    return forward.join(reverse, "host", "left").select("host", neighbours)


def _random_below(bound: int, seed: object) -> Column:
    return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(max(bound, 1)))


def _score_candidates(
    state: DataFrame,
    neighbourhoods: DataFrame,
    n_blocks: int,
    top_k: int,
    dimension: int,
) -> DataFrame:
    """Score all pairs within each neighbourhood and return the best as packed records.

    Each block emits a node's `top_k` candidates that reach its minimum score. A block fetches each
    vector it needs once, as float16 with a per-vector scale. The reduced precision only affects
    which edges are created; searches use the vectors stored in the index.
    """
    direction_field = ("direction", "f2", (dimension,))
    quantized_dtype = np.dtype(
        [("node", "i8"), ("floor", "f4"), ("scale", "f4"), direction_field]
    )

    def request_vectors(key: tuple, hosts: pa.Table) -> pa.Table:
        node_ids = _sorted_unique(_flatten(hosts["residents"])[1])
        return _pack_records(
            node_ids % n_blocks, _make_records(_LINK_DTYPE, key[0].as_py(), node_ids)
        )

    def fetch_vectors(_: int, incoming: pa.Table, block_nodes: pa.Table) -> pa.Table:
        block_nodes = block_nodes.sort_by("node")
        requested = _unpack_records(incoming["records"], _LINK_DTYPE)
        vectors = _to_vector_matrix(block_nodes)
        scales = np.abs(vectors).max(axis=1, initial=np.finfo(np.float32).tiny)
        records = _make_records(
            quantized_dtype,
            block_nodes["node"],
            block_nodes["floor"],
            scales,
            vectors / scales[:, None],
        )
        return _pack_records(
            requested["source"], records.take(requested["node"] // n_blocks)
        )

    def score_pairs(_: int, incoming: pa.Table, hosts: pa.Table) -> pa.Table:
        records = _unpack_records(incoming["records"], quantized_dtype)
        records = records.take(records["node"].argsort())
        nodes = records["node"].copy()
        min_scores = records["floor"].copy()
        vectors = records["direction"] * records["scale"][:, None]
        rows, neighbours = _flatten(hosts["residents"])
        positions = np.unique(neighbours, return_inverse=True)[1]
        candidates = []
        for group in np.split(positions, rows.searchsorted(np.arange(1, len(hosts)))):
            group_vectors = vectors.take(group, axis=0)
            thresholds = min_scores[group]
            scores = group_vectors @ group_vectors.T.copy()
            if len(group) > 3 * top_k:
                thresholds = np.maximum(
                    thresholds, np.partition(scores, -top_k)[:, -top_k]
                )
            idx = np.flatnonzero(scores >= thresholds[:, None])
            candidates.append(
                (group[idx // len(group)], group[idx % len(group)], scores.take(idx))
            )
        owners, targets, scores = map(np.concatenate, zip(*candidates))
        candidates.clear()
        top_idx = _top_k_per_owner(owners, targets, scores, top_k)
        owners = nodes[owners[top_idx]]
        targets = nodes[targets[top_idx]]
        return _pack_records(
            owners % n_blocks,
            _make_records(_CANDIDATE_DTYPE, owners, targets, scores[top_idx]),
        )

    hosts = neighbourhoods.select(
        (F.col("host") % n_blocks).alias("block"), "residents"
    )
    block_nodes = state.select(
        (F.col("node") % n_blocks).alias("block"),
        "node",
        _min_candidate_score(top_k),
        "vector",
    )
    requests = (
        hosts.repartition(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(request_vectors, _PACKED_RECORDS_SCHEMA)
    )
    return _cogroup_by_block(
        score_pairs,
        _cogroup_by_block(fetch_vectors, requests, block_nodes, n_blocks),
        hosts,
        n_blocks,
    )


def _pack_blocks(
    nodes: DataFrame, neighbourhoods: DataFrame, n_nodes: int, n_blocks: int, width: int
) -> DataFrame:
    def pack_block(block: int, block_nodes: pa.Table, hosts: pa.Table) -> pa.Table:
        hosts = hosts.sort_by("host")
        links = (
            hosts["host"]
            .to_numpy()
            .astype(np.min_scalar_type(n_nodes))[:, None]
            .repeat(width, 1)
        )
        rows, neighbours = _flatten(hosts["residents"])
        links[rows, _positions_in_runs(rows)] = neighbours
        vectors = _to_vector_matrix(block_nodes.sort_by("node")).tobytes()
        return pa.table(
            {"block": [block], "vectors": [vectors], "links": [links.tobytes()]}
        )

    block_nodes = nodes.select(
        (F.col("node") % n_blocks).alias("block"), "node", "vector"
    )
    hosts = neighbourhoods.withColumn("block", F.col("host") % n_blocks)
    return _cogroup_by_block(
        pack_block,
        block_nodes,
        hosts,
        n_blocks,
        "block long, vectors binary, links binary",
    )


def _merge_candidates(
    state: DataFrame, candidates: DataFrame, top_k: int, n_blocks: int
) -> DataFrame:
    """Merge `candidates` into each row's `top_k`; `fresh` lists the newly added ids, best first."""

    def merge_block(_: int, incoming: pa.Table, current: pa.Table) -> pa.Table:
        current, updates = current.sort_by("node"), _unpack_records(
            incoming["records"], _CANDIDATE_DTYPE
        )
        (rows, ids), (_, scores) = _flatten(current["ids"]), _flatten(current["scores"])
        owners = np.concatenate(
            [rows, current["node"].to_numpy().searchsorted(updates["node"])]
        )
        ids = np.concatenate([ids, updates["id"]])
        scores = np.concatenate([scores, updates["score"]])
        top_idx = _top_k_per_owner(owners, ids, scores, top_k)
        new_idx = top_idx[top_idx >= len(rows)]
        list_columns = {
            "ids": (ids, top_idx),
            "scores": (scores, top_idx),
            "fresh": (ids, new_idx),
        }
        merged = {
            name: _to_list_array(owners[idx], values[idx], len(current))
            for name, (values, idx) in list_columns.items()
        }
        return pa.table(
            {"node": current["node"], **merged, "vector": current["vector"]}
        )

    current = state.drop("fresh").withColumn("block", F.col("node") % n_blocks)
    return _cogroup_by_block(merge_block, candidates, current, n_blocks, _STATE_SCHEMA)


def _cogroup_by_block(
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    left: DataFrame,
    right: DataFrame,
    n_blocks: int,
    schema: str = _PACKED_RECORDS_SCHEMA,
) -> DataFrame:
    """Cogroup both sides by `block` and apply `func` to each group, in about one task per block."""
    left, right = (
        side.repartition(n_blocks, "block").groupBy("block") for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(
        lambda key, a, b: func(key[0].as_py(), a, b), schema
    )


def _make_records(dtype: np.dtype, *fields: object) -> np.ndarray:
    records = np.empty(len(fields[-1]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _pack_records(block_ids: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack `records` into one binary row per destination block in `block_ids`."""
    order = block_ids.astype(np.min_scalar_type(block_ids.max(initial=0))).argsort(
        kind="stable"
    )
    ends = np.flatnonzero(np.diff(block_ids[order], append=-1)) + 1
    return _slice_records_by_block(
        block_ids[order[ends - 1]], ends, records.take(order)
    )


def _slice_records_by_block(
    block_ids: np.ndarray, ends: np.ndarray, records: np.ndarray
) -> pa.Table:
    offsets = pa.array(np.append(0, ends) * records.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(records.view(np.uint8))]
    packed = pa.Array.from_buffers(pa.binary(), len(ends), buffers)
    return pa.table({"block": block_ids, "records": packed})


def _unpack_records(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(
        b"".join(blob.as_buffer() for blob in packed if blob.is_valid), dtype
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_run_start_mask(sorted_values)]


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.append(True, sorted_values[1:] != sorted_values[:-1])[
        : len(sorted_values)
    ]


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    counts = np.bincount(sorted_values)
    return np.arange(len(sorted_values)) - np.repeat(counts.cumsum() - counts, counts)


def _top_k_per_owner(
    owners: np.ndarray, ids: np.ndarray, scores: np.ndarray, top_k: int
):
    """Return the index of the first occurrence of each owner's `top_k` distinct ids.

    Indices are ordered by owner, descending score and id.
    """
    pair_keys = owners * (ids.max(initial=0) + 1) + ids
    order = pair_keys.argsort()
    unique_idx = np.minimum.reduceat(
        order, np.flatnonzero(_run_start_mask(pair_keys[order]))
    )
    # Flip the non-sign bits of positive floats to get integer keys that sort by descending score.
    bits = (scores[unique_idx] + np.float32(0)).view(np.uint32)
    descending_keys = np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF)
    sorted_idx = unique_idx[
        (owners[unique_idx] << 32 | descending_keys).argsort(kind="stable")
    ]
    return sorted_idx[_positions_in_runs(owners[sorted_idx]) < top_k]


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.value_parent_indices().to_numpy(), combined.flatten().to_numpy()


def _to_list_array(owners: np.ndarray, values: np.ndarray, n_rows: int) -> pa.ListArray:
    offsets = owners.searchsorted(np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
