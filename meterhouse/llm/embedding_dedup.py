"""Find near-duplicate embeddings by searching a robust-pruned proximity graph.

1. Identical vectors are deduplicated into one node, identified by their 64-bit hash and assigned
   to its nearest clusters.
2. Each cluster shard builds a graph, and a node's adjacency lists from all its shards are merged.
3. In each shard, every node runs a greedy search from the medoid and then expands through all
   nodes in range. Links are verified in double precision, and kept whichever shard finds them.
4. Ground truth is computed by brute force, block by block, until it has enough linked nodes to
   audit per-node recall. The search is retried with more overlap while recall is below target,
   and falls back to an all-pairs comparison once that is no more expensive.

A node with more links in a shard than the graph degree is dense, and is compared with all members
of its shards. Every cluster shared by both endpoints then finds such a link, so only the first one
counts it, and it emits only spanning links, never all pairs of a dense group.

A cluster that is oversized because of many similar vectors is split into several shards, and its
nodes are compared with all members of the other shards. Exact link counts take time quadratic in
the size of the dense group, but the work is distributed over tasks with bounded memory.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import find_sorted_indices, concat_ranges
from meterhouse.llm.groups import min_id_per_component, union_components
from meterhouse.llm.vector_graph import Graph, build_graph
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import scratch_folder, stage, stage_result
from meterhouse.session import get_shuffle_partitions

log = logging.getLogger(__name__)

SIMILARITY_THRESHOLD = 0.95

_QUERIES_PER_BATCH = 512
_K_MEANS_ITERATIONS = 12
_CLUSTER_SCORES_PER_BATCH = 1 << 21
_SHARD_KEYS = ["cluster", "dimensions", "part"]
_SEARCH_RESULT_SCHEMA = "node long, links long, partner long, single boolean"


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    Clusters of about `shard_size` nodes are fitted on at most `sample_size` vectors, and each node
    is assigned to `overlap` of them. The search radius is `reach` times the maximum link distance.
    The audit starts with `audit_queries` brute-force queries and adds more until `audit_linked` of
    them have one to `degree` neighbours, or no nodes remain. The mean recall of those nodes, and of
    all linked nodes, must reach `min_recall`, so that dense groups can't mask missed pairs.
    """

    shard_size: int = 1_024
    sample_size: int = 20_000
    overlap: int = 4
    degree: int = 16
    alpha: float = 1.2
    beam: int = 8
    reach: float = 1.3
    audit_queries: int = 2_000
    min_recall: float = 0.95
    audit_linked: int = 400


def _unit_vectors(embeddings, dimensions: int | None = None) -> np.ndarray:
    """Return L2-normalized row vectors, then truncated or zero-padded to `dimensions` if given."""
    sizes = np.asarray(pc.list_value_length(embeddings), np.int64)
    vectors = np.zeros((len(sizes), max(sizes.max(), dimensions or 0)))
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = pc.list_flatten(embeddings)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :dimensions]


def _centroid_scores(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return points @ centroids.T - (centroids**2).sum(axis=1) / 2


def _k_means(points: np.ndarray, clusters: int) -> np.ndarray:
    centroids = points[:clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        blocks = np.array_split(points, len(points) // _QUERIES_PER_BATCH + 1)
        nearest = np.concatenate(
            [_centroid_scores(block, centroids).argmax(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(nearest, minlength=len(centroids))[:, None]
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _nearest_clusters(sample: pa.Table, nodes: int, settings: GraphSettings) -> Column:
    """Assign clusters by product quantization: k centroids per vector half give k * k clusters."""
    points = _unit_vectors(sample["embedding"])
    dimensions = points.shape[1]
    k = math.ceil(math.sqrt(nodes * settings.overlap / settings.shard_size))
    k = 1 if nodes <= settings.shard_size else min(k, len(points))
    codebooks = [_k_means(half, k) for half in np.array_split(points, 2, axis=1)]
    batch_size = min(
        _QUERIES_PER_BATCH, math.ceil(_CLUSTER_SCORES_PER_BATCH / settings.overlap**2)
    )

    def select_top(scores: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(-scores, axis=1, kind="stable")[:, : settings.overlap]
        return [np.take_along_axis(values, order, axis=1) for values in (scores, ids)]

    def assign_clusters(vectors: np.ndarray) -> np.ndarray:
        halves = zip(np.array_split(vectors, 2, axis=1), codebooks, (k, 1), strict=True)
        first_top, second_top = (
            select_top(_centroid_scores(h, c), np.arange(k)[None] * n)
            for h, c, n in halves
        )
        sums = (
            a[:, :, None] + b[:, None]
            for a, b in zip(first_top, second_top, strict=True)
        )
        return select_top(*(values.reshape(len(vectors), -1) for values in sums))[1]

    @F.arrow_udf("array<long>")
    def assign_clusters_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for embeddings in batches:
            for offset in range(0, len(embeddings), batch_size):
                vectors = _unit_vectors(
                    embeddings.slice(offset, batch_size), dimensions
                )
                yield pa.array(assign_clusters(vectors).tolist())

    return assign_clusters_udf("embedding")


def _to_matrix(lists) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


class _ShardSearch:
    """Search one shard's subgraph of the merged graph and accumulate links to its members."""

    def __init__(self, members: pa.Table, threshold: float, settings: GraphSettings):
        self.members = members.sort_by("node")
        self._threshold = threshold
        self._beam = settings.beam
        self._in_range = 1 - (1 - threshold) * settings.reach**2 - 1e-6
        self._nodes, self._copies = (
            self.members[name].to_numpy() for name in ("node", "copies")
        )
        self._dense = self.members["dense"].to_numpy()
        self._earlier = self._earlier_clusters(self.members, -1)
        self._links = np.zeros(len(members), np.int64)
        self._labels = np.arange(len(members))

        degrees = pc.list_value_length(self.members["edges"]).to_numpy()
        targets = find_sorted_indices(
            self._nodes, pc.list_flatten(self.members["edges"]).to_numpy()
        )
        sources = np.repeat(self._labels, degrees)[targets >= 0]
        degrees = np.bincount(sources, minlength=len(members))
        edges = np.repeat(self._labels[:, None], max(degrees.max(), 1), axis=1)
        edges[sources, concat_ranges(np.zeros_like(degrees), degrees)] = targets[
            targets >= 0
        ]
        self._graph = Graph(_unit_vectors(self.members["embedding"]), edges)

    @staticmethod
    def _earlier_clusters(rows, fill_value: int) -> np.ndarray:
        clusters = _to_matrix(rows["clusters"])
        return np.where(clusters < rows["cluster"][0].as_py(), clusters, fill_value)

    def _linked(
        self, vectors: np.ndarray, own: np.ndarray, exact: np.ndarray
    ) -> list[np.ndarray]:
        """Return each link's query and member index. Non-`exact` queries use graph search."""
        exact_idx = np.flatnonzero(exact)
        approx_idx = np.flatnonzero(~exact)
        query, member, _ = self._graph.compare(vectors[exact_idx], self._threshold)
        query = exact_idx[query]
        if len(approx_idx):
            seeds = self._graph.descend(vectors[approx_idx], self._beam, self._in_range)
            seeds = np.column_stack([seeds, own[approx_idx]])
            approx_query, candidate, cosine = self._graph.expand(
                vectors[approx_idx], seeds, self._in_range
            )
            query = np.append(
                query, approx_idx[approx_query[cosine >= self._threshold]]
            )
            member = np.append(member, candidate[cosine >= self._threshold])
        not_self = member != own[query]
        return [query[not_self], member[not_self]]

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Find links for queries from this shard or from another shard of the same cluster."""
        nodes, copies, dense = (
            np.asarray(queries[name]) for name in ("node", "copies", "dense")
        )
        self_idx = find_sorted_indices(self._nodes, nodes)
        exact = dense | (self_idx < 0)
        query, member = self._linked(
            _unit_vectors(queries["embedding"]), self_idx, exact
        )

        is_sparse = ~(dense[query] | self._dense[member])
        src, dst = query[is_sparse], member[is_sparse]
        yield self._rows(nodes[src], self._copies[dst], self._nodes[dst], single=True)
        yield self._rows(self._nodes[dst], copies[src], nodes[src], single=True)

        # A link between two dense members is found twice, so count it only from the lower index.
        should_count = (
            ~is_sparse
            & exact[query]
            & (~self._dense[member] | (member > self_idx[query]))
        )
        for query_clusters in self._earlier_clusters(queries, -2).T:
            for member_clusters in self._earlier.T:
                should_count &= query_clusters[query] != member_clusters[member]
        query = query[should_count]
        member = member[should_count]
        np.add.at(self._links, member, copies[query])
        unique_queries, first_idx, inverse_idx = np.unique(
            query, return_index=True, return_inverse=True
        )
        union_components(self._labels, member, member[first_idx][inverse_idx])
        link_counts = np.bincount(inverse_idx, self._copies[member]).astype(np.int64)
        yield self._rows(
            nodes[unique_queries],
            link_counts,
            self._nodes[self._labels[member[first_idx]]],
        )

    def tally(self) -> pa.RecordBatch:
        """Return the members' link counts accumulated over all searches."""
        has_links = self._links > 0
        return self._rows(
            self._nodes[has_links],
            self._links[has_links],
            self._nodes[self._labels[has_links]],
        )

    @staticmethod
    def _rows(nodes, links, partners, single: bool = False) -> pa.RecordBatch:
        """Build result rows. A `single` row is one end of one link and may recur across shards."""
        single_flags = np.full(len(nodes), single)
        return pa.record_batch(
            {"node": nodes, "links": links, "partner": partners, "single": single_flags}
        )


def _search_neighbours(
    nodes: DataFrame,
    clusters: Column,
    threshold: float,
    settings: GraphSettings,
    exact: bool,
) -> DataFrame:
    """Return rows of `node`, a partial count of `links` to other nodes' vectors, and a `partner`.

    `partner` is a node in the same component. With `exact`, every node is treated as dense, so no
    link within a cluster is missed.
    """
    clustered_nodes = stage(nodes.withColumn("clusters", clusters))
    num_partitions = get_shuffle_partitions(clustered_nodes.sparkSession)
    membership_cols = {
        "cluster": F.explode("clusters"),
        "dimensions": F.size("embedding"),
    }
    num_shards = F.ceil(F.count("*") / (2 * settings.shard_size)).alias("parts")
    shard_counts = (
        clustered_nodes.select(F.explode("clusters").alias("cluster"))
        .groupBy("cluster")
        .agg(num_shards)
    )
    oversized_lookup = Lookup(stage(shard_counts.filter("parts > 1")), "cluster")

    def assign_shards(nodes: DataFrame) -> DataFrame:
        members = oversized_lookup.join(
            nodes.withColumns(membership_cols), "left", spread_by="node"
        )
        return members.fillna({"parts": 1}).withColumn("part", F.pmod("node", "parts"))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = _unit_vectors(shard["embedding"]).astype(np.float32)
        dense = (vectors @ vectors.T >= threshold).sum(axis=1) - 1 > settings.degree
        edges = build_graph(vectors, settings.degree, settings.alpha)
        edges = pa.FixedSizeListArray.from_arrays(
            shard["node"].to_numpy()[edges.ravel()], settings.degree
        ).cast(pa.list_(pa.int64()))
        return pa.table({"node": shard["node"], "edges": edges, "dense": dense})

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buffer the shard's members, which sort first, then stream the cross-shard queries."""
        members, cross_shard_queries = [], []
        for batch in batches:
            members.append(batch.filter(pc.invert(batch["visitor"])))
            if batch["visitor"].true_count:
                cross_shard_queries = [batch.filter(batch["visitor"])]
                break
        if not any(map(len, members)):
            return
        shard = _ShardSearch(pa.Table.from_batches(members), threshold, settings)
        for batch in chain(shard.members.to_batches(), cross_shard_queries, batches):
            for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                yield from shard.search(batch.slice(offset, _QUERIES_PER_BATCH))
        yield shard.tally()

    shards = (
        assign_shards(clustered_nodes)
        .select(*_SHARD_KEYS, "node", "embedding")
        .repartition(num_partitions, *_SHARD_KEYS)
    )
    adjacency = shards.groupBy(*_SHARD_KEYS).applyInArrow(
        build_shard_graph, "node long, edges array<long>, dense boolean"
    )
    merged_edges = F.array_distinct(
        F.flatten(F.array_sort(F.collect_list("edges")))
    ).alias("edges")
    adjacency = adjacency.groupBy("node").agg(
        merged_edges, (F.bool_or("dense") | exact).alias("dense")
    )
    graph = assign_shards(clustered_nodes.join(adjacency, "node"))

    queries = graph.withColumn(
        "visit", F.explode(F.sequence("part", F.col("parts") - 1))
    )
    is_cross_shard = F.col("visit") != F.col("part")
    queries = queries.withColumns(
        {
            "visitor": is_cross_shard,
            "edges": F.when(~is_cross_shard, F.col("edges")),
            "part": F.col("visit"),
        }
    )
    queries = queries.repartition(num_partitions, *_SHARD_KEYS).sortWithinPartitions(
        *_SHARD_KEYS, "visitor"
    )
    results = stage(
        queries.groupBy(*_SHARD_KEYS).applyInArrow(search_shard, _SEARCH_RESULT_SCHEMA)
    )
    return (
        results.filter("NOT single")
        .union(results.filter("single").distinct())
        .drop("single")
    )


def _brute_force_links(
    nodes: DataFrame, queries: pa.Table, threshold: float
) -> DataFrame:
    """Count each linked query's neighbours (`partners`) and links (`expected`) by brute force."""
    vectors = _unit_vectors(queries["embedding"])
    query_ids = queries["node"].to_numpy()
    query_dims = pc.list_value_length(queries["embedding"]).to_numpy()

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbour_counts, link_counts = np.zeros((2, len(query_ids)), np.int64)
        for batch in batches:
            for offset in range(0, len(batch), _QUERIES_PER_BATCH):
                rows = batch.slice(offset, _QUERIES_PER_BATCH)
                is_linked = (
                    _unit_vectors(rows["embedding"], vectors.shape[1]) @ vectors.T
                    >= threshold
                )
                is_linked &= (
                    pc.list_value_length(rows["embedding"]).to_numpy()[:, None]
                    == query_dims
                )
                is_linked &= rows["node"].to_numpy()[:, None] != query_ids
                matched_idx = np.flatnonzero(is_linked.any(axis=0))
                neighbour_counts[matched_idx] += is_linked[:, matched_idx].sum(axis=0)
                link_counts[matched_idx] += (
                    rows["copies"].to_numpy() @ is_linked[:, matched_idx]
                )
        yield pa.record_batch(
            {"node": query_ids, "partners": neighbour_counts, "links": link_counts}
        ).filter(link_counts > 0)

    sums = F.sum("partners").alias("partners"), F.sum("links").alias("expected")
    counts = nodes.mapInArrow(count_links, "node long, partners long, links long")
    return counts.groupBy("node").agg(*sums)


def _sample_nodes(nodes: DataFrame, count: int) -> pa.Table:
    """Return the `count` nodes with the lowest ids. Ids are hashes, so this is a random sample."""
    return nodes.select("node", "embedding").orderBy("node").limit(count).toArrow()


def _build_ground_truth(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Run `_brute_force_links` block by block until enough linked, non-dense nodes are found."""
    path = f"{scratch_folder(nodes.sparkSession, 'audit')}/links"
    remaining = nodes
    block_size = settings.audit_queries
    while True:
        queries = _sample_nodes(remaining, block_size)
        links = _brute_force_links(nodes, queries, threshold)
        links.write.mode("append").parquet(path)
        ground_truth = nodes.sparkSession.read.schema(links.schema).parquet(path)
        num_sparse = ground_truth.filter(F.col("partners") <= settings.degree).count()
        remaining = nodes.filter(F.col("node") > queries["node"][-1].as_py())
        if num_sparse >= settings.audit_linked or remaining.isEmpty():
            return ground_truth
        block_size = max(block_size, min(2 * block_size, settings.sample_size))


def _compute_recalls(
    results: DataFrame, ground_truth: DataFrame, degree: int
) -> list[float]:
    """Return the mean recall of all audited nodes and of the non-dense ones; 1 for an empty set."""
    link_counts = results.groupBy("node").agg(F.sum("links").alias("links"))
    recall = F.zeroifnull("links") / F.col("expected")
    means = F.avg(recall), F.avg(F.when(F.col("partners") <= degree, recall))
    means = ground_truth.join(link_counts, "node", "left").agg(*means).first()
    return [1.0 if mean is None else mean for mean in means]


def _search_with_recall_audit(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    num_nodes = nodes.count()
    if not num_nodes:
        return nodes.selectExpr("node", "copies AS links", "node AS partner"), 1.0
    sample = _sample_nodes(nodes, settings.sample_size)
    ground_truth = _build_ground_truth(nodes, threshold, settings)

    exact = False
    while True:
        clusters = (
            F.expr("array(0L)")
            if exact
            else _nearest_clusters(sample, num_nodes, settings)
        )
        search = partial(
            _search_neighbours, nodes, clusters, threshold, settings, exact
        )
        results = stage_result(nodes.sparkSession, search)
        recall, sparse_recall = _compute_recalls(results, ground_truth, settings.degree)
        strategy = "all pairs" if exact else f"overlap {settings.overlap}"
        log.info(
            "Mean recall of audited links %.4f, outside crowds %.4f, %s",
            recall,
            sparse_recall,
            strategy,
        )
        if exact or min(recall, sparse_recall) >= settings.min_recall:
            return results, recall
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
        exact = settings.overlap * settings.shard_size >= num_nodes


def embedding_groups(
    vectors: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group rows (`vec_id`, `embedding`), linking only pairs with cosine similarity >= `threshold`.

    Returns one row per input row: `vec_id`, `n_links` to other rows, `component_id` (the smallest
    id in its connected component), `kept` (whether it has that id) and the run's `audited_recall`,
    a mean over distinct linked vectors. Vectors that are null, empty or zero, or contain a null or
    non-finite value, are never linked, and neither are vectors of different dimensions. Duplicate
    rows link with each other. A null id is kept only if its component has no other id. Other
    columns are ignored.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        embedding, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = is_finite & F.exists(embedding, lambda value: value != 0)
    node = F.when(is_valid, F.xxhash64(embedding)).alias("node")
    rows = vectors.select("vec_id", node, embedding.alias("embedding"))
    by_vector = rows.dropna(subset="node").groupBy("node", "embedding")
    nodes = stage(
        by_vector.agg(F.count("*").alias("copies"), F.min("vec_id").alias("id"))
    )

    results, recall = _search_with_recall_audit(nodes.drop("id"), threshold, settings)
    links = results.filter("node != partner").selectExpr("partner AS a", "node AS b")
    link_counts = results.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.join(link_counts, "node", "left").join(
        min_id_per_component(nodes, links), "node", "left"
    )
    groups = groups.select(
        "node",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    component_lookup = Lookup(stage(groups.filter("n_links > 0")), "node")
    component_id = F.coalesce("component_id", "vec_id")
    return component_lookup.join(
        rows.drop("embedding"), "left", spread_by="vec_id"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )
