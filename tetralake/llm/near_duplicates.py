"""Near-duplicate detection with bottom-k MinHash sketches, verified by exact Jaccard similarity.

1. Documents with identical shingle sets are collapsed into one node. Its sketch is the k smallest
   shingle hashes under a single hash function.
2. Each sketch value has a posting list. The list is split by the values that follow it in a
   sketch, so a very common phrase does not put much of the corpus in one list.
3. Each node is compared with the leader that it shares the most lists with. This takes linear time
   and connects most of even a very large near-duplicate cluster.
4. All remaining candidate pairs that span different components are compared in tiles of bounded
   size. If there are very many, as among pages built from one template, a linear pass first prunes
   nodes that have too many unique shingles to reach the threshold.

Steps 3 and 4 both filter on the union-sketch estimate, then verify on the full shingle sets.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tetralake.functions.binding import let
from tetralake.llm.rowwise import make_row_udf, utf8
from tetralake.llm.words import make_ngram_hasher, word_hashes
from tetralake.operators.graphs import connected_components
from tetralake.operators.relational import skew_join
from tetralake.sources.scratch import Workspace, materialize

# If no pool's `stray_blocks` exceeds this, comparing all tiles is cheaper than a pruning pass.
_SMALL_POOL_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if their Jaccard similarity is at least `percent` / 100.

    Matches are verified on the full sets of 64-bit shingle hashes. Each of the two sketch filters
    has a false negative rate of `miss_rate` for pairs exactly at the threshold, and a much lower
    one for more similar pairs. Each side of a tile holds about `block_shingles` shingles; that
    setting does not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 96
    miss_rate: float = 1e-7
    block_shingles: int = 2**17

    def holds(self, intersection, union):
        """Return whether these sizes (numbers, arrays or columns) meet the Jaccard threshold."""
        return 100 * intersection >= self.percent * union

    @property
    def run(self) -> int:
        """Consecutive sketch values per posting list key. Similar sets always share such runs."""
        return max(1, min(3, self.percent // max(1, 100 - self.percent) - 1))

    def fewest_shared_runs(self, run_length: int) -> int:
        """Return a lower bound on shared runs in a union sketch, with error rate `miss_rate`."""
        p_shared = self.percent / 100
        # probs[s, n]: probability that the last s values are shared and n runs are complete.
        probs = np.zeros((run_length, self.sketch_size + 1))
        probs[0, 0] = 1
        for _ in range(self.sketch_size):
            next_probs = np.vstack(
                [(1 - p_shared) * probs.sum(axis=0), p_shared * probs[:-1]]
            )
            next_probs[-1, 1:] += p_shared * probs[-1, :-1]
            probs = next_probs
        return int(probs.sum(axis=0).cumsum().searchsorted(self.miss_rate, "right"))

    def fewest_overlaps(self, n_shingles: Column) -> Column:
        """Return the minimum number of posting lists a node shares with each near-duplicate.

        Small sets fit entirely in their sketch, so their bound follows from the set size.
        """
        full_set_percent = self.percent - (self.run - 1) * (100 - self.percent)
        full_set_bound = F.floor(n_shingles * full_set_percent / 100)
        return F.least(full_set_bound, F.lit(self.fewest_shared_runs(self.run)))

    @property
    def lowest_estimate(self) -> float:
        return (self.fewest_shared_runs(1) - 0.5) / self.sketch_size


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every `(doc_id, text)` row.

    Shingles are word n-grams with ASCII letters lowercased; a text with too few words is a single
    shingle. `component_id` is the smallest id in the connected component, and `kept` is true if
    that is the row's own id.

    Null or blank texts have no shingles and match nothing; long texts are not truncated. Duplicate
    rows get the same result. Null ids sort last, and rows that share only their id are separate
    documents. Other columns are ignored, and empty input gives an empty result.
    """
    return _assign_canonical_rows(docs, similarity).select(
        "row.doc_id",
        "n_shingles",
        F.col("survivor.doc_id").alias("component_id"),
        F.col("row.doc_id").eqNullSafe(F.col("survivor.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per `find_near_duplicates` component, even if several share its id."""
    assignments = (
        _assign_canonical_rows(docs, similarity).groupBy("row", "survivor").count()
    )
    duplicates = materialize(assignments.filter("row != survivor OR count > 1"))
    keyed_docs = docs.select(_row_key(), F.struct("*").alias("columns"))
    deduped = skew_join(keyed_docs, duplicates.select("row"), ["row"], "anti")
    if not (
        repeated_keys := duplicates.filter("row = survivor").select("row")
    ).isEmpty():
        deduped = deduped.union(
            skew_join(keyed_docs, repeated_keys, ["row"], "semi").dropDuplicates(
                ["row"]
            )
        )
    return deduped.select("columns.*")


def _row_key() -> Column:
    """Build a key that identifies and orders documents, even with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("long")
    fields = {
        "nameless": doc_id.isNull(),
        "doc_id": doc_id,
        "text_hash": F.xxhash64("text"),
    }
    return F.struct(*(field.alias(name) for name, field in fields.items())).alias("row")


def _compute_shingles(
    texts: DataFrame, similarity: SimilarityConfig, max_values: int | None
) -> DataFrame:
    """Return each shingle set's `digest`, size and `max_values` smallest hash `values`, sorted."""
    hash_ngrams = make_ngram_hasher(similarity.shingle_words)

    def shingle_text(text: bytes) -> tuple:
        words = word_hashes(text.lower().split())
        hashes = np.sort((hash_ngrams(words) if len(words) else words).view(np.int64))
        values = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
        return xxh3_128_digest(values), len(values), values[:max_values].copy()

    shingle_udf = make_row_udf(
        shingle_text, "digest binary, n_shingles long, values array<long>"
    )
    return texts.select("row", shingle_udf(utf8("text")).alias("set")).select(
        "row", "set.*"
    )


def _assign_canonical_rows(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(row, n_shingles, survivor)`, where `survivor` is the component's smallest key."""
    texts = docs.select(_row_key(), "text")
    with Workspace() as workspace:
        sketches = workspace.keep(
            _compute_shingles(texts, similarity, similarity.sketch_size)
        )
        min_aggs = (F.min(name).alias(name) for name in ("row", "n_shingles", "values"))
        nodes = sketches.filter("n_shingles > 0").groupBy("digest").agg(*min_aggs)
        nodes = workspace.keep(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        postings = workspace.keep(_build_shared_postings(nodes, similarity))
        shingle_sets = workspace.keep(
            _compute_full_shingle_sets(
                texts, nodes.join(postings, "node", "semi"), similarity
            )
        )
        leader_components = connected_components(
            _links_to_leaders(postings, nodes, shingle_sets, similarity)
        )
        postings = workspace.keep(
            _relabel_components(
                postings.withColumn("component", F.col("node")), leader_components
            )
        )
        merged_components = connected_components(
            _find_remaining_edges(workspace, postings, shingle_sets, similarity)
        )
        labels = nodes.select("digest", "row", F.col("node").alias("component"))
        labels = _relabel_components(
            _relabel_components(labels, leader_components), merged_components
        )
        survivors = labels.groupBy("component").agg(F.min("row").alias("survivor"))
        survivors_by_digest = skew_join(labels, survivors, ["component"]).select(
            "digest", "survivor"
        )
        joined = skew_join(sketches, survivors_by_digest, ["digest"], "left")
        survivor = F.coalesce("survivor", "row").alias("survivor")
        return materialize(joined.select("row", "n_shingles", survivor))


def _relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    merged = skew_join(
        df, components.toDF("component", "merged"), ["component"], "left"
    )
    return merged.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _build_shared_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(list_id, node, centrality)` for posting lists that contain multiple nodes.

    Uses prefix filtering: near-duplicates share many lists, so each node can be dropped from its
    longest ones, which mostly reflect boilerplate, and still be paired in the shortest shared list.
    """
    exploded = nodes.select("node", "n_shingles", "values", F.posexplode("values"))
    run_values = (
        F.col("values")[(F.col("pos") + n) % F.size("values")]
        for n in range(similarity.run)
    )
    min_overlaps = similarity.fewest_overlaps(F.col("n_shingles")).alias("needed")
    postings = exploded.select(
        F.xxhash64(*run_values).alias("list_id"), "node", min_overlaps
    )
    lengths = (
        postings.groupBy("list_id")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    node_window = Window.partitionBy("node")
    ranked = skew_join(postings, lengths, ["list_id"]).withColumns(
        {
            "place": F.row_number().over(
                node_window.orderBy(F.desc("length"), "list_id")
            ),
            "centrality": F.sum("length").over(node_window),
        }
    )
    return ranked.filter("place >= needed").select("list_id", "node", "centrality")


def _compute_full_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    node_texts = skew_join(texts, nodes.select("row", "node"), ["row"]).dropDuplicates(
        ["node"]
    )
    shingled = _compute_shingles(
        node_texts.selectExpr("node AS row", "text"), similarity, None
    )
    return shingled.selectExpr("row AS node", "n_shingles", "values")


def _links_to_leaders(
    postings: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return at most one verified edge per node to a leader, a posting list's most central node."""
    leader = F.max_by("node", F.struct("centrality", "node")).alias("leader")
    overlaps = skew_join(postings, postings.groupBy("list_id").agg(leader), ["list_id"])
    pairs = overlaps.filter("node != leader").groupBy(F.col("node").alias("src"))
    pairs = pairs.agg(F.mode("leader", deterministic=True).alias("dst"))

    def filter_edges(
        edges: DataFrame, node_values: DataFrame, condition: Column
    ) -> DataFrame:
        for endpoint, name in (("src", "a"), ("dst", "b")):
            edges = skew_join(
                edges,
                node_values.select("node", "values").toDF(endpoint, name),
                [endpoint],
            )
        return edges.filter(condition).select("src", "dst")

    intersection = F.array_intersect("a", "b")
    union_sketch = F.slice(
        F.sort_array(F.array_union("a", "b")), 1, similarity.sketch_size
    )
    estimate = let(
        union_sketch,
        lambda sketch: F.size(F.array_intersect(sketch, intersection)) / F.size(sketch),
    )
    total_size = F.size("a").cast("long") + F.size("b")
    is_match = let(
        F.size(intersection).cast("long"), lambda n: similarity.holds(n, total_size - n)
    )
    return filter_edges(
        filter_edges(pairs, sketches, estimate >= similarity.lowest_estimate),
        shingle_sets,
        is_match,
    )


def _find_remaining_edges(
    workspace: Workspace,
    postings: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find edges between components that still share a posting list.

    Lists with the same minimum component id form a pool, so a pair is compared once per pool rather
    than once per list. The pool's largest component needs no self-comparison. All other members are
    hash-partitioned into `stray_blocks` blocks, and each of those is compared with every block in
    the pool, one tile per pair of blocks.
    """
    component_bounds = F.min("component").alias("pool"), F.max("component").alias(
        "last"
    )
    mixed_lists = (
        postings.groupBy("list_id").agg(*component_bounds).filter("pool != last")
    )
    members = (
        skew_join(postings, mixed_lists, ["list_id"])
        .select("pool", "node", "component")
        .distinct()
    )
    block_fraction = (
        F.greatest("n_shingles", F.lit(similarity.sketch_size))
        / similarity.block_shingles
    )
    sizes = shingle_sets.select(
        "node", F.least(block_fraction, F.lit(1.0)).alias("share")
    )
    members = workspace.keep(members.join(sizes, "node"))
    pools = workspace.keep(_compute_pool_sizes(members))
    if not pools.filter(F.col("stray_blocks") > _SMALL_POOL_BLOCKS).isEmpty():
        members = workspace.advance(
            members, _prune_candidates(workspace, members, shingle_sets, similarity)
        )
        pools = workspace.advance(pools, _compute_pool_sizes(members))
    block = F.expr(
        """IF(component = largest,
        stray_blocks + pmod(hash(node), main_blocks), pmod(hash(node), stray_blocks))"""
    )
    n_partners = F.expr(
        "IF(component = largest, stray_blocks, stray_blocks + main_blocks)"
    )
    tile_rows = skew_join(members.join(shingle_sets, "node"), pools, ["pool"])
    tile_rows = tile_rows.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    tiles = tile_rows.select(
        "pool",
        F.least(block, "partner").alias("left"),
        F.greatest(block, "partner").alias("right"),
        block.alias("block"),
        "component",
        "values",
    )
    lowest_estimate = similarity.lowest_estimate
    return tiles.groupBy("pool", "left", "right").applyInArrow(
        lambda tile: _link_tile(tile, similarity, lowest_estimate), "src long, dst long"
    )


def _compute_pool_sizes(members: DataFrame) -> DataFrame:
    """Return `(pool, largest, stray_blocks, main_blocks)` for pools with multiple components."""
    component_sizes = members.groupBy("pool", "component").agg(
        F.sum("share").alias("share")
    )
    pools = component_sizes.groupBy("pool").agg(
        F.max_by("component", "share").alias("largest"),
        F.ceil(F.sum("share") - F.max("share")).alias("stray_blocks"),
        F.ceil(F.max("share")).alias("main_blocks"),
    )
    return pools.filter("stray_blocks > 0")


def _prune_candidates(
    workspace: Workspace,
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the `members` that could still match a node in another component of their pool.

    Only shingles that occur in multiple components can be in such a pair's intersection. The other
    node adds to the union at least the shingles unique to its component, and at least its size
    minus the intersection. Both bounds always hold, so pruning causes no false negatives.
    """
    nodes = members.select("node", "component").distinct().join(shingle_sets, "node")
    shingles = nodes.select(
        "node", "component", "n_shingles", F.explode("values").alias("value")
    )
    spans_components = (F.min("component") != F.max("component")).alias("apart")
    shared_shingles = shingles.groupBy("value").agg(spans_components).filter("apart")
    shared_by_node = skew_join(
        shingles, workspace.keep(shared_shingles), ["value"], "semi"
    ).groupBy("node", "n_shingles")
    member_stats = members.join(
        workspace.keep(shared_by_node.agg(F.count("*").alias("common"))), "node"
    )
    pool_bounds = member_stats.groupBy("pool").agg(
        F.expr("min(n_shingles) AS smallest"),
        F.expr("min(n_shingles - common) AS least_private"),
    )
    min_union = F.expr("n_shingles + greatest(least_private, smallest - common)")
    with_bounds = skew_join(member_stats, pool_bounds, ["pool"])
    return with_bounds.filter(similarity.holds(F.col("common"), min_union)).select(
        *members.columns
    )


def _link_tile(
    tile: pa.Table, similarity: SimilarityConfig, lowest_estimate: float
) -> pa.Table:
    """Return a spanning forest of the matches between a tile's two blocks, not every edge."""
    shingle_sets = _TileShingleSets(
        tile["values"].combine_chunks(), similarity, lowest_estimate
    )
    block = tile["block"].to_numpy()
    labels = tile["component"].to_numpy().copy()
    pending = block == tile["right"][0].as_py()
    edges = []
    for probe in np.flatnonzero(block == tile["left"][0].as_py()):
        pending[probe] = False
        for other in shingle_sets.candidates(
            probe, pending & (labels != labels[probe])
        ):
            if labels[other] != labels[probe] and shingle_sets.are_linked(probe, other):
                edges.append({"src": labels[probe], "dst": labels[other]})
                labels[labels == labels[other]] = labels[probe]
    return pa.Table.from_pylist(
        edges, pa.schema({"src": pa.int64(), "dst": pa.int64()})
    )


class _TileShingleSets:
    """The sorted shingle sets of one tile."""

    def __init__(
        self,
        shingle_lists: pa.ListArray,
        similarity: SimilarityConfig,
        lowest_estimate: float,
    ):
        self._similarity = similarity
        self._lowest_estimate = lowest_estimate
        values = shingle_lists.flatten().to_numpy()
        self._sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
        starts = self._sizes.cumsum() - self._sizes
        self._sets = np.split(values, starts[1:])
        positions = np.arange(similarity.sketch_size)
        self._sketches = values.take(starts[:, None] + positions, mode="clip")
        self._in_sketch = positions < self._sizes[:, None]
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        self._shareable = np.add.reduceat(counts[inverse] > 1, starts, dtype=np.int64)

    def candidates(self, probe: int, eligible: np.ndarray) -> list[int]:
        """Return the `eligible` sets that pass the overlap bound and sketch filter for `probe`.

        A shingle that is unique within the tile cannot be in any intersection. That bound alone
        rules out most documents that share only boilerplate or have too many unique edits.
        """
        total_sizes = self._sizes + self._sizes[probe]
        max_overlap = np.minimum(self._shareable, self._shareable[probe])
        indices = np.flatnonzero(
            eligible & self._similarity.holds(max_overlap, total_sizes - max_overlap)
        )
        if not len(indices):
            return []
        sketch_size = self._similarity.sketch_size
        probe_sketch = self._sets[probe][:sketch_size]
        other_sketches = self._sketches[indices]
        positions = probe_sketch.searchsorted(other_sketches)
        is_shared = (
            probe_sketch.take(positions, mode="clip") == other_sketches
        ) & self._in_sketch[indices]
        union_positions = (
            positions + np.arange(1, sketch_size + 1) - is_shared.cumsum(axis=1)
        )
        n_shared = np.count_nonzero(is_shared & (union_positions < sketch_size), axis=1)
        estimates = n_shared / np.minimum(sketch_size, total_sizes[indices] - n_shared)
        return indices[estimates >= self._lowest_estimate].tolist()

    def are_linked(self, probe: int, other: int) -> bool:
        merged = np.sort(
            np.concatenate((self._sets[probe], self._sets[other])), kind="stable"
        )
        n_shared = np.count_nonzero(merged[1:] == merged[:-1])
        return self._similarity.holds(n_shared, len(merged) - n_shared)
