"""SimHash near-duplicate detection using a Hamming-distance self-join over binary tries.

The self-join traverses pairs of nodes top-down and prunes a pair as soon as the Hamming distance
between their prefixes exceeds the threshold. Nothing can be pruned near the root, so fingerprints
are split into blocks: two matching fingerprints differ in at most `max_bits` blocks. There is one
trie for each combination of matching blocks, with those blocks as its prefix, and its subtrees
are joined independently in separate tasks. The join has no false negatives.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import run_offsets
from meterhouse.llm.groups import min_id_per_component, union_components
from meterhouse.llm.texts import document_key, text_chunks
from meterhouse.operators.joins import Lookup
from meterhouse.operators.staging import stage, stage_result

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
KEYS_PER_TASK = 20_000

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_NODE_PAIRS_PER_BATCH = 100_000
_KEYS_PER_SUBTREE = 256
_MAX_TRIE_COUNT = 128


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash as the bitwise majority of the XXH64 hashes of the text's word shingles.

    ASCII letters are lowercased. A text shorter than `shingle_words` is a single shingle, and a
    text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, skip, None) for skip in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes())


def _bits_below(differences: np.ndarray) -> np.ndarray:
    """Return masks covering each value's highest set bit and all lower bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        differences = differences | differences >> shift
    return differences


class _Trie:
    """Path-compressed binary tries over the runs of sorted distinct keys between `offsets`.

    Nodes are indexed breadth-first, so the roots come first. Each node stores its first key, a mask
    of the bits not fixed by its prefix (zero at a leaf), and two children with adjacent indices.
    """

    def __init__(self, keys: np.ndarray, offsets: np.ndarray):
        levels, num_nodes = [], 0
        start, end = offsets[:-1], offsets[1:]
        while len(start):
            num_nodes += len(start)
            suffix_mask = _bits_below(keys[start] ^ keys[end - 1])
            is_internal = suffix_mask != 0
            levels.append(
                (start, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            start, end = start[is_internal], end[is_internal]
            split = np.searchsorted(
                keys, keys[end - 1] & ~(suffix_mask[is_internal] >> 1)
            )
            start = np.ravel([start, split], "F")
            end = np.ravel([split, end], "F")
        self._roots = np.arange(len(offsets) - 1)
        self._first, self._open, self._child = map(
            np.concatenate, zip(*levels, strict=True)
        )
        self._path = keys[self._first]

    def self_join(self, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of index pairs for same-root keys within Hamming distance `max_bits`."""
        stack = [(self._roots, self._roots)]
        while stack:
            left, right = stack.pop()
            suffix_mask = self._open[left] | self._open[right]
            distances = np.bitwise_count(
                (self._path[left] ^ self._path[right]) & ~suffix_mask
            )
            in_range = distances <= max_bits
            both_leaves = suffix_mask == 0
            is_self = left == right
            is_match = in_range & both_leaves & ~is_self
            yield self._first[left[is_match]], self._first[right[is_match]]

            self_child = self._child[left[is_self & ~both_leaves]]
            should_expand = in_range & ~both_leaves & ~is_self
            left = left[should_expand]
            right = right[should_expand]
            split_left = self._open[left] >= self._open[right]
            child = self._child[np.where(split_left, left, right)]
            unsplit = np.where(split_left, right, left)
            next_left = np.concatenate(
                [self_child, self_child + 1, self_child, child, child + 1]
            )
            next_right = np.concatenate(
                [self_child, self_child + 1, self_child + 1, unsplit, unsplit]
            )
            for start in range(0, len(next_left), _NODE_PAIRS_PER_BATCH):
                batch = slice(start, start + _NODE_PAIRS_PER_BATCH)
                stack.append((next_left[batch], next_right[batch]))


def _prefix_masks(num_keys: int, max_bits: int) -> list[int]:
    """Return each trie's prefix mask. More blocks give more tries but smaller subtrees."""
    blocks = max_bits + 1
    while num_keys >> 64 * (blocks - max_bits) // blocks > _KEYS_PER_SUBTREE:
        if math.comb(blocks + 1, max_bits) > _MAX_TRIE_COUNT:
            break
        blocks += 1
    block_masks = [
        (1 << 64 * (n + 1) // blocks) - (1 << 64 * n // blocks) for n in range(blocks)
    ]
    prefix_masks = [
        sum(subset) for subset in combinations(block_masks, blocks - max_bits)
    ]
    return np.array(prefix_masks, np.uint64).view(np.int64).tolist()


def _join_subtrees(rows: pa.Table) -> pa.Table:
    """Return a spanning forest of the matches, which has fewer edges than fingerprints."""
    prefix_mask = rows["top"][0].as_py()
    nodes = rows["node"].to_numpy()
    keys = np.zeros(len(nodes), np.uint64)
    for position, bit in enumerate(
        sorted(range(64), key=lambda bit: prefix_mask >> bit & 1)
    ):
        keys |= (nodes.view(np.uint64) >> bit & 1) << position
    order = np.argsort(keys)
    nodes, labels = nodes[order], np.arange(len(nodes))
    trie = _Trie(keys[order], run_offsets(nodes & prefix_mask))
    for left, right in trie.self_join(rows["max_bits"][0].as_py()):
        union_components(labels, left, right)
    non_root = nodes[labels] != nodes
    return pa.table({"a": nodes[labels[non_root]], "b": nodes[non_root]})


def spanning_links(
    fingerprints: DataFrame,
    max_bits: int = MAX_HAMMING_DISTANCE,
    keys_per_task: int = KEYS_PER_TASK,
) -> DataFrame:
    """Return edges `a`, `b` spanning the near-duplicate components of the distinct `node` values.

    Subtrees are hashed into buckets of about `keys_per_task` keys. A bucket skewed by many
    similar fingerprints is split into tiles, and each pair of tiles is joined independently.
    """
    if not 0 <= max_bits < 64:
        raise ValueError("The number of differing bits must lie between 0 and 63.")
    num_keys = fingerprints.count()
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _prefix_masks(num_keys, max_bits))
    )
    prefix_hash = F.xxhash64(F.col("node").bitwiseAND(F.col("top")))
    bucketed = fingerprints.select("node", F.explode(masks).alias("top"))
    bucketed = bucketed.withColumn(
        "bucket", F.pmod(prefix_hash, F.lit(num_keys // keys_per_task + 1))
    )

    num_tiles = F.ceil(F.count("*") / keys_per_task).alias("tiles")
    skewed_buckets = stage(
        bucketed.groupBy("top", "bucket").agg(num_tiles).filter("tiles > 2")
    )
    bucketed = Lookup(skewed_buckets, "top", "bucket").join(
        bucketed, "left", spread_by="node"
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile_id = F.pmod(F.xxhash64("node"), num_tiles)
    paired = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    paired = paired.filter((num_tiles == 1) | (tile_id != F.col("other"))).select(
        "top",
        "bucket",
        (F.least(tile_id, "other") * num_tiles + F.greatest(tile_id, "other")).alias(
            "tile_pair"
        ),
        "node",
        F.lit(max_bits).alias("max_bits"),
    )
    grouped = paired.groupBy("top", "bucket", "tile_pair")
    return grouped.applyInArrow(_join_subtrees, "a long, b long")


def _assign_components(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's `doc_id`, `doc_key`, fingerprint `node`, `root` and `component_id`."""
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @F.arrow_udf("long")
    def compute_fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(columns):
            unsigned = np.array(
                [fingerprint(text, shingle_words) for text in texts], np.uint64
            )
            yield pa.array(unsigned.view(np.int64))

    key = document_key(docs).alias("doc_key")
    fingerprinted = stage(
        docs.select("doc_id", key, compute_fingerprints("text").alias("node"))
    )
    nodes = stage(fingerprinted.groupBy("node").agg(F.min("doc_id").alias("id")))
    components = min_id_per_component(nodes, stage(spanning_links(nodes, max_bits)))
    groups = nodes.join(components, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return Lookup(stage(groups), "node").join(
        fingerprinted, "inner", spread_by="doc_key"
    )


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, 64-bit `fingerprint` and `component_id` of each input row.

    Fingerprints within Hamming distance `max_bits` are connected. A component's id is its smallest
    `doc_id`, or null if all are null. Null and empty texts have fingerprint zero and are matched
    like any other. Texts are not truncated, and other columns are ignored.
    """
    grouped = _assign_components(docs, shingle_words, max_bits)
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per `simhash_groups` component, preserving all columns.

    Keeps the smallest id, with nulls sorted last. Ties are broken by a hash of the text.
    """

    def select_canonical_keys() -> DataFrame:
        first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "doc_key"))
        groups = _assign_components(docs, shingle_words, max_bits).groupBy("root")
        return groups.agg(first["doc_key"].alias("doc_key")).drop("root")

    keyed = docs.select(document_key(docs).alias("doc_key"), F.struct("*").alias("row"))
    retained = keyed.join(
        stage_result(docs.sparkSession, select_canonical_keys), "doc_key", "semi"
    )
    return retained.dropDuplicates(["doc_key"]).select("row.*")
