import math

import numpy as np
from pyspark.sql import functions as F

from meterhouse.llm import embedding_dedup
from meterhouse.llm.embedding_dedup import GraphSettings, embedding_groups
from meterhouse.llm.vector_graph import Graph, build_graph
from meterhouse.operators.staging import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import find_connected_components, with_conflicting_columns


def embeddings(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_planted_vectors() -> np.ndarray:
    """Generate random vectors, near-threshold pairs, a chain, duplicates and a dense cluster.

    The dense cluster accounts for about a third of the vectors.
    """
    rng = np.random.default_rng(0)
    base_vectors = unit(rng.normal(size=(900, 32)))
    near_duplicates = base_vectors[:300] + rng.normal(size=(300, 32)) * 0.05
    angles = np.arange(1, 12)[:, None] * 0.25
    chain = np.cos(angles) * base_vectors[400] + np.sin(angles) * base_vectors[401]
    dense_cluster = base_vectors[500] + rng.normal(size=(650, 32)) * 0.035
    return np.vstack(
        [
            base_vectors,
            near_duplicates,
            chain,
            dense_cluster,
            np.tile(base_vectors[7], (40, 1)),
        ]
    )


def make_pairs_with_dense_cluster(
    num_pairs: int, cluster_size: int, cosine: float, loners: int = 0
) -> np.ndarray:
    """Generate vector pairs with exactly the given cosine similarity.

    Rows are ordered as anchors, their neighbours, a dense cluster of near-duplicates, and
    `loners` isolated vectors.
    """
    rng = np.random.default_rng(2)
    anchors = unit(rng.normal(size=(num_pairs, 64)))
    orthogonal = rng.normal(size=(num_pairs, 64))
    orthogonal = unit(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    dense_cluster = (
        unit(rng.normal(size=(1, 64))) + rng.normal(size=(cluster_size, 64)) * 0.01
    )
    return np.vstack(
        [anchors, neighbours, dense_cluster, rng.normal(size=(loners, 64))]
    )


def get_actual_and_expected_links(
    spark, vectors: np.ndarray, settings: GraphSettings
) -> tuple:
    """Return the actual and brute-force link counts per vector, and the audited recall."""
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    rows = sorted(embedding_groups(embeddings_df, settings=settings).collect())
    expected = (unit(vectors) @ unit(vectors).T >= 0.95).sum(axis=1) - 1
    return np.array([row.n_links for row in rows]), expected, rows[0].audited_recall


def test_pruning_keeps_one_edge_per_direction():
    angles = np.array([0.0, 0.1, 0.2, 0.3, -0.15, -0.3])
    edges = build_graph(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=4, alpha=1.2
    )
    assert set(edges[0]) - {0} == {1, 4}


def test_greedy_search_from_medoid_finds_near_duplicates():
    rng = np.random.default_rng(1)
    vectors = unit(rng.normal(size=(1000, 32)))
    queries = unit(vectors + rng.normal(size=vectors.shape) * 0.02)
    nearest = Graph(vectors, build_graph(vectors, 16, 1.2)).descend(
        queries, beam=8, enough=0.95
    )
    assert (nearest[:, 0] == np.arange(1000)).mean() > 0.9


def test_recall_against_brute_force_with_sharded_dense_cluster(spark):
    vectors = make_planted_vectors()
    adjacency = unit(vectors) @ unit(vectors).T >= 0.95
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    rows = sorted(
        embedding_groups(
            embeddings_df, settings=GraphSettings(shard_size=150)
        ).collect()
    )
    actual = np.array([row.n_links for row in rows])
    expected = adjacency.sum(axis=1) - 1
    assert (actual <= expected).all()
    assert (
        actual.sum() >= 0.98 * expected.sum()
        and actual[:300].sum() >= 0.95 * expected[:300].sum()
    )
    assert abs(rows[0].audited_recall - actual.sum() / expected.sum()) < 0.01

    roots = {
        n: min(component)
        for component in find_connected_components(adjacency)
        for n in component
    }
    assert all(roots[row.component_id] == roots[row.vec_id] for row in rows)
    assert np.mean([row.component_id == roots[row.vec_id] for row in rows]) > 0.99
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_failed_recall_audit_widens_search(spark, caplog):
    settings = GraphSettings(shard_size=40, overlap=1, min_recall=0.9)
    embeddings_df = embeddings(spark, enumerate(make_planted_vectors()[:1200].tolist()))
    with caplog.at_level("INFO", "meterhouse.llm.embedding_dedup"):
        assert (
            embedding_groups(embeddings_df, settings=settings).first().audited_recall
            >= 0.9
        )
    assert sum("audited links" in message for message in caplog.messages) > 1


def test_pairs_in_oversized_clusters_are_linked_once(spark, monkeypatch):
    cluster_ids = F.array(F.lit(0), F.lit(1)).cast("array<long>")
    monkeypatch.setattr(embedding_dedup, "_nearest_clusters", lambda *_: cluster_ids)
    vectors = make_pairs_with_dense_cluster(60, 1500, 0.99)
    actual, expected, _ = get_actual_and_expected_links(
        spark, vectors, GraphSettings(shard_size=200)
    )
    assert int(actual[:120].sum()) == 120
    assert (actual == expected).all()


def test_recall_audit_detects_missed_pairs_despite_dense_cluster(spark):
    collinear_vectors = np.outer(2.0 ** np.arange(200), np.ones(64))
    vectors = np.vstack(
        [make_pairs_with_dense_cluster(200, 0, 0.951), collinear_vectors]
    )
    settings = GraphSettings(shard_size=100, overlap=1)
    actual, expected, audited_recall = get_actual_and_expected_links(
        spark, vectors, settings
    )
    assert int(actual[:400].sum()) >= 0.95 * 400
    assert math.isclose(audited_recall, (actual / expected).mean())


def test_audited_search_reaches_full_recall_on_rare_pairs(spark):
    vectors = make_pairs_with_dense_cluster(12, 0, 0.951, loners=1000)
    settings = GraphSettings(shard_size=512, overlap=1, audit_queries=8)
    actual, expected, audited_recall = get_actual_and_expected_links(
        spark, vectors, settings
    )
    assert (int(actual.sum()), audited_recall) == (24, 1.0)
    assert (actual == expected).all()


def test_handles_invalid_and_edge_case_vectors(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (5, [1.0, 0.0]),
        (5, [1.0, 0.0]),
        (3, [1e300, 1e299]),
        (None, [1e-310, 0.0]),
    ]
    expected += [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
    ]
    rows += [
        (7, [-1.0, 0.0]),
        (8, [1.0, 0.0, 0.0]),
        (9, [2.0, 0.0, 0.1]),
        (None, [0.0, 1.0]),
    ]
    expected += [
        (7, 0, 7, True),
        (8, 1, 8, True),
        (9, 1, 8, False),
        (None, 0, None, True),
    ]
    groups_df = embedding_groups(with_conflicting_columns(embeddings(spark, rows)))
    assert_same_rows(groups_df.collect(), [(*row, 1.0) for row in expected])


def test_empty_input_returns_no_groups(spark):
    assert embedding_groups(embeddings(spark, [])).collect() == []
