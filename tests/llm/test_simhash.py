import random

import numpy as np
import pytest
import xxhash

from meterhouse.llm.queries import simhash_duplicates
from meterhouse.llm.simhash import drop_near_duplicates, simhash_groups, spanning_links
from meterhouse.llm.tables import read_table
from meterhouse.operators.staging import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distances(fingerprints: list[int]) -> np.ndarray:
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def brute_force(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    expected = []
    for component in find_connected_components(hamming_distances(fingerprints) <= 4):
        min_doc_id = min({rows[n][0] for n in component} - {None}, default=None)
        expected += [(rows[n][0], fingerprints[n], min_doc_id) for n in component]
    return expected


@pytest.mark.parametrize(
    ("max_bits", "keys_per_task"), [(0, 10_000), (4, 120), (9, 10_000)]
)
def test_spanning_links_preserve_connected_components(spark, max_bits, keys_per_task):
    rng = random.Random(max_bits)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_bits + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    dense_cluster = [fingerprints[5] ^ rng.getrandbits(24) << 20 for _ in range(600)]
    fingerprints = sorted({*fingerprints, *dense_cluster})
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    node_index = {node: n for n, node in enumerate(signed_fingerprints)}
    nodes_df = create_local_dataframe(spark, zip(node_index), "node long")

    expected_adjacency = hamming_distances(fingerprints) <= max_bits
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for a, b in spanning_links(nodes_df, max_bits, keys_per_task).collect():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = True
    assert find_connected_components(adjacency) == find_connected_components(
        expected_adjacency
    )


def test_handles_edge_cases_and_large_duplicate_cluster(spark, as_if_large):
    original = generate_text(0, 300)
    rows = [
        (n, original.upper() if n % 2 else f"{original} {n}") for n in range(100, 700)
    ]
    rows += [(n, generate_text(n)) for n in range(1, 30)] + edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    expected = brute_force(rows)
    actual = [
        (n, fingerprint % 2**64, group)
        for n, fingerprint, group in simhash_groups(docs).collect()
    ]
    assert_same_rows(actual, expected)

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    expected_ids = [
        100,
        *range(1, 30),
        9001,
        9004,
        9005,
        9006,
        9007,
        9008,
        9009,
        9009,
        None,
        -5,
    ]
    expected_ids += {group for n, _, group in expected if n in range(100, 700)} - {100}
    assert_same_rows(deduplicated_df.select("doc_id").collect(), zip(expected_ids))


def test_empty_input_returns_no_rows(spark):
    assert simhash_groups(documents(spark, [])).collect() == []


def test_corpus_duplicate_groups_match_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (n, f"{fingerprint:016x}", group) for n, fingerprint, group in brute_force(rows)
    ]
    assert any(n != group for n, _, group in expected)
    assert_same_rows(simhash_duplicates(spark, small_dir).collect(), expected)
