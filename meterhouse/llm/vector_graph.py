"""A flat proximity graph over one shard of unit vectors: robust pruning and greedy range search.

Based on Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a
Single Node" (2019). Adjacency lists are rows of node indices, padded with the node's own index.
"""

import numpy as np

from meterhouse.llm.arrays import run_offsets

_NEAR_CANDIDATES = 48
_FAR_CANDIDATES = 16
# Approximate speedup from computing cosines with a matrix product rather than pair by pair.
_PRODUCT_SPEEDUP = 30


def medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector nearest to the mean."""
    return int(np.argmax(vectors @ vectors.mean(axis=0)))


def build_graph(vectors: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to `degree` edges per node from its nearest neighbours and some random nodes.

    Candidates are selected nearest first, and each selection prunes those it is `alpha` times
    closer to than the node is. This diversifies edge directions and keeps some long-range edges.
    """
    size = len(vectors)
    vectors = vectors.astype(np.float32)
    nodes = np.arange(size)
    distances = -vectors @ vectors.T
    distances += 1
    k = min(_NEAR_CANDIDATES, size - 1)
    random_nodes = np.random.default_rng(0).integers(size, size=(size, _FAR_CANDIDATES))
    candidates = np.hstack(
        [np.argpartition(distances, k, axis=1)[:, : k + 1], random_nodes]
    )
    order = np.argsort(distances[nodes[:, None], candidates], axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    node_distances = distances[nodes[:, None], candidates]
    eligible = candidates != nodes[:, None]

    edges = np.empty((size, degree), np.int64)
    for slot in range(degree):
        selected = np.where(
            eligible.any(axis=1), candidates[nodes, eligible.argmax(axis=1)], nodes
        )[:, None]
        # Cosine distance is half the squared Euclidean distance, so alpha is squared too.
        eligible &= (
            alpha**2 * distances.take(selected * size + candidates) > node_distances
        )
        eligible &= candidates != selected
        edges[:, slot] = selected[:, 0]
    return edges


class Graph:
    """A proximity graph over one shard's vectors that supports batched queries."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self._vectors = vectors
        self._coarse = vectors.astype(np.float32)
        self._edges = edges
        self._start = medoid(vectors)
        adjacency = np.zeros((-(-len(vectors) // 64) * 64,) * 2, bool)
        nodes = np.arange(len(vectors))[:, None]
        adjacency[nodes, edges] = adjacency[edges, nodes] = True
        # Row k holds each node's neighbour bitmask for nodes 64 * k to 64 * k + 63.
        self._neighbours = np.packbits(adjacency, axis=1).view(np.uint64).T.copy()

    def descend(self, queries: np.ndarray, beam: int, enough: float) -> np.ndarray:
        """Run a beam search from the medoid and return each query's top `beam` nodes, best first.

        A query stops once a node reaches cosine similarity `enough` or its whole beam is expanded.
        """
        queries, active = queries.astype(np.float32), np.arange(len(queries))
        nodes = np.full((len(queries), beam), self._start)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        cosines[:, 0] = queries @ self._coarse[self._start]
        pending = np.isfinite(cosines)
        visited = np.zeros((len(queries), len(self._vectors)), bool)
        visited[:, self._start] = True

        while len(
            active := active[
                pending[active].any(axis=1) & (cosines[active, 0] < enough)
            ]
        ):
            best = pending[active].argmax(axis=1)
            pending[active, best] = False
            neighbours = self._edges[nodes[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            scores = (self._coarse.take(neighbours, 0) @ queries[active, :, None])[
                ..., 0
            ]
            updates = neighbours, np.where(unvisited, scores, -np.inf), unvisited
            order = np.argsort(-np.hstack([cosines[active], updates[1]]), axis=1)[
                :, :beam
            ]
            for state, new in zip((nodes, cosines, pending), updates, strict=True):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new]), order, axis=1
                )
        return nodes

    def compare(self, queries: np.ndarray, min_cosine: float) -> list[np.ndarray]:
        """Run an exact, brute-force range search with the same output format as `expand`."""
        cosines = queries @ self._vectors.T
        query, node = np.nonzero(cosines >= min_cosine)
        return [query, node, cosines[query, node]]

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        if len(query_idx) * _PRODUCT_SPEEDUP > len(queries) * len(self._vectors):
            return (queries @ self._vectors.T)[query_idx, node_idx]
        return np.einsum(
            "ij,ij->i", queries.take(query_idx, 0), self._vectors.take(node_idx, 0)
        )

    def expand(
        self, queries: np.ndarray, seeds: np.ndarray, min_cosine: float
    ) -> list[np.ndarray]:
        """Search breadth-first from `seeds` through nodes with similarity of at least `min_cosine`.

        Edges are treated as undirected. Returns the query index, node index and double-precision
        cosine similarity of each match found.
        """
        frontier = np.zeros((len(queries), len(self._vectors)), bool)
        frontier[np.arange(len(queries))[:, None], seeds] = True
        visited, matches = frontier.copy(), []
        while frontier.any():
            query, node = np.divmod(np.flatnonzero(frontier), len(self._vectors))
            cosine = self._cosines(queries, query, node)
            query, node, cosine = (
                values[cosine >= min_cosine] for values in (query, node, cosine)
            )
            matches.append((query, node, cosine))

            starts = run_offsets(query)[:-1]
            next_bits = np.zeros((len(queries), len(self._neighbours)), np.uint64)
            for column, bits in enumerate(self._neighbours):
                next_bits[query[starts], column] = np.bitwise_or.reduceat(
                    bits[node], starts
                )
            frontier = (
                np.unpackbits(next_bits.view(np.uint8), axis=1, count=frontier.shape[1])
                > visited
            )
            visited |= frontier
        return [np.concatenate(values) for values in zip(*matches, strict=True)]
