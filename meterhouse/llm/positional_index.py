"""A distributed positional inverted index, with exact phrase and proximity search.

The index is partitioned by document: a segment holds a few megabytes of whole documents, with one
row of positions per term. Building it requires no shuffle, and posting lists are bounded by the
segment size regardless of term frequency. A search reads the posting lists of the query terms,
groups them by segment, and intersects them starting from each phrase's rarest term.

Text is tokenised on ASCII whitespace, control characters and punctuation, with A to Z lower-cased.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.arrays import (
    bounded_slices,
    stable_argsort,
    sizes_to_offsets,
    concat_ranges,
)
from meterhouse.llm.texts import (
    NOT_ALPHANUMERIC,
    binary_array,
    document_chunks,
    document_key,
    split_words,
    text_bytes,
)
from meterhouse.operators.staging import scratch_folder

SEGMENT_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 4 << 20

# A row is a posting list (`term`, and its delta-encoded positions in `gaps` as little-endian
# 32-bit integers) or, once per segment, the list of the segment's `documents`.
_SCHEMA = (
    "segment long, term binary, gaps binary, "
    "documents array<struct<doc_id: long, doc_key: binary, n_words: long>>"
)
_MATCH_SCHEMA = (
    "doc_id long, doc_key binary, item_id string, start long, end long, matches long"
)
_CANDIDATES_PER_BATCH = 500_000
_TERM_STRIDE = 1 << 33


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    first_id = TaskContext.get().partitionId() << 32
    for segment_id, (rows, texts) in enumerate(
        document_chunks(batches, segment_bytes), first_id
    ):
        words, offsets = split_words(texts, NOT_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        terms = encoded.dictionary
        codes = encoded.indices.to_numpy()
        positions = stable_argsort(codes)
        term_offsets = sizes_to_offsets(np.bincount(codes))
        gaps = np.diff(positions, prepend=0)
        gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]

        fields = {
            "doc_id": rows["doc_id"],
            "doc_key": rows["doc_key"],
            "n_words": np.diff(offsets),
        }
        documents = pa.record_batch(fields).to_struct_array()
        documents = pa.ListArray.from_arrays([0, len(texts)], documents)
        gaps = binary_array(4 * term_offsets, gaps.astype("<u4"))
        null_pad = pa.nulls(1, pa.binary())
        yield pa.record_batch(
            {
                "segment": np.full(len(terms) + 1, segment_id),
                "term": pa.concat_arrays([null_pad, terms]),
                "gaps": pa.concat_arrays([null_pad, gaps]),
                "documents": pa.concat_arrays(
                    [documents, pa.nulls(len(terms), documents.type)]
                ),
            }
        )


class _Postings:
    """One segment's posting lists for the query terms, as sorted (term, position) keys."""

    def __init__(self, postings: pa.Table, n_terms: int):
        postings = postings.sort_by("term_no")
        term_ids = postings["term_no"].to_numpy()
        sizes = pc.binary_length(postings["gaps"]).to_numpy() // 4
        self.frequencies = np.zeros(n_terms, np.int64)
        self.frequencies[term_ids] = sizes
        self._firsts = sizes_to_offsets(self.frequencies)
        gap_sums = sizes_to_offsets(
            np.frombuffer(b"".join(postings["gaps"].to_pylist()), "<u4")
        )
        keys = gap_sums[1:] + np.repeat(
            term_ids * _TERM_STRIDE - gap_sums[self._firsts[term_ids]], sizes
        )
        self._keys = np.append(keys, n_terms * _TERM_STRIDE)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the positions of each term, concatenated in the order of `terms`."""
        return (
            self._keys[concat_ranges(self._firsts[terms], self.frequencies[terms])]
            % _TERM_STRIDE
        )

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after the given position.

        If there is none, the result is far beyond the end of the segment.
        """
        base_keys = terms * _TERM_STRIDE
        return (
            self._keys[np.searchsorted(self._keys, base_keys + positions)] - base_keys
        )


def _find_occurrences(
    postings: _Postings, phrases: np.ndarray, slop: int
) -> Iterator[tuple]:
    """Yield batches of (phrase indices, starts, ends) for matches of equal-length phrases."""
    frequencies = postings.frequencies[phrases]
    candidate_idx = np.flatnonzero(frequencies.all(axis=1))
    phrases = phrases[candidate_idx]
    frequencies = frequencies[candidate_idx]
    rarest_first = np.argsort(frequencies, axis=1)
    anchor_counts = frequencies.min(axis=1)

    for batch in bounded_slices(anchor_counts * (slop + 1), _CANDIDATES_PER_BATCH):
        phrase_idx = np.arange(batch.start, batch.stop)
        start = postings.positions(phrases[phrase_idx, rarest_first[phrase_idx, 0]])
        phrase_idx = np.repeat(phrase_idx, anchor_counts[batch])
        start -= rarest_first[phrase_idx, 0]
        for offsets in rarest_first.T[1:]:
            expected = start + offsets[phrase_idx]
            found = (
                postings.next_from(
                    phrases[phrase_idx, offsets[phrase_idx]], expected - slop
                )
                <= expected + slop
            )
            phrase_idx = phrase_idx[found]
            start = start[found]
        end = start + phrases.shape[1]
        if slop:
            phrase_idx, start, end = _find_ordered_spans(
                postings, phrases, phrase_idx, start, slop
            )
        yield candidate_idx[phrase_idx], start, end


def _find_ordered_spans(
    postings: _Postings, phrases, phrase_idx, max_start, slop: int
) -> tuple:
    """Find the shortest in-order match from each start up to `slop` words before a candidate."""
    starts = (max_start[:, None] - np.arange(slop + 1)).ravel()
    phrase_idx, start = np.unique([np.repeat(phrase_idx, slop + 1), starts], axis=1)
    end = start
    for offset, terms in enumerate(phrases.T):
        position = postings.next_from(terms[phrase_idx], end)
        in_range = position <= start + offset + (slop if offset else 0)
        phrase_idx = phrase_idx[in_range]
        start = start[in_range]
        end = position[in_range] + 1
    return phrase_idx, start, end


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per item. The rows of `spans` are item, start, end and matches."""
    if not spans.size:
        return spans
    item_idx, start, end, matches = spans[:, np.lexsort(spans[1::-1])]
    max_end = np.maximum.accumulate(item_idx * _TERM_STRIDE + end)
    group_starts = np.flatnonzero(
        np.append(True, (item_idx * _TERM_STRIDE + start)[1:] >= max_end[:-1])
    )
    ends = np.maximum.reduceat(end, group_starts)
    matches = np.add.reduceat(matches, group_starts)
    return np.stack([item_idx[group_starts], start[group_starts], ends, matches])


class _QueryBlock:
    """A size-limited block of items encoded as term IDs. Phrases are built lazily on executors."""

    def __init__(self, items: pa.Table, window: int | None, slop: int):
        words, self._offsets = split_words(items["text"].to_pylist(), NOT_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        self.terms = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].combine_chunks()
        self._window, self._slop = window, slop

    @cached_property
    def _groups(self) -> list[np.ndarray]:
        """Distinct rows of item index followed by phrase terms, grouped by phrase length."""
        by_length = defaultdict(list)
        for item_idx, terms in enumerate(
            np.split(self._codes.astype(np.int64), self._offsets[1:-1])
        ):
            if len(terms):
                phrases = sliding_window_view(
                    terms, min(self._window or len(terms), len(terms))
                )
                by_length[phrases.shape[1]].append(
                    np.insert(phrases, 0, item_idx, axis=1)
                )
        return [np.unique(np.vstack(group), axis=0) for group in by_length.values()]

    def search(self, segment: pa.Table) -> pa.Table:
        documents = pc.list_flatten(segment["documents"]).combine_chunks()
        doc_offsets = sizes_to_offsets(documents.field("n_words").to_numpy())
        postings = _Postings(
            segment.select(["term_no", "gaps"]).drop_null(), len(self.terms)
        )
        spans = np.empty((4, 0), np.int64)
        for group in self._groups:
            for phrase_idx, start, end in _find_occurrences(
                postings, group[:, 1:], self._slop
            ):
                within_doc = (
                    end <= doc_offsets[np.searchsorted(doc_offsets, start, "right")]
                )
                new_spans = np.stack(
                    [group[phrase_idx, 0], start, end, np.ones_like(end)]
                )
                spans = _merge_spans(np.hstack([spans, new_spans[:, within_doc]]))
        item_idx, start, end, matches = spans
        doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
        return pa.table(
            {
                "doc_id": documents.field("doc_id").take(doc_idx),
                "doc_key": documents.field("doc_key").take(doc_idx),
                "item_id": self._item_ids.take(item_idx),
                "start": start - doc_offsets[doc_idx],
                "end": end - doc_offsets[doc_idx],
                "matches": matches,
            }
        )


class PositionalIndex:
    """A positional index stored as Parquet at `path`. Create one with `build`."""

    def __init__(self, spark: SparkSession, path: str):
        self._rows = spark.read.schema(_SCHEMA).parquet(path)

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index every word in `docs`, writing to a new directory `path` or the checkpoint dir."""
        path = path or f"{scratch_folder(docs.sparkSession, 'index')}/postings"
        doc_key = document_key(docs).alias("doc_key")
        keyed_df = docs.select(F.col("doc_id").cast("long"), doc_key, "text")
        index_df = keyed_df.mapInArrow(
            lambda batches: _build_segments(batches, segment_bytes), _SCHEMA
        )
        index_df.write.option("parquet.enable.dictionary", False).parquet(
            path, compression="zstd"
        )
        return cls(docs.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `doc_key` and `n_words` of each indexed row."""
        return self._rows.select(F.inline("documents"))

    def search(
        self,
        items: DataFrame,
        *,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Find the `text` of each item (`item_id`) and return the word spans [`start`, `end`).

        With `window`, any run of that many consecutive words in an item can match, and a shorter
        item must match in full. With `slop`, the words must appear in order, with at most that many
        other words between them in total. Overlapping occurrences of an item are merged into one
        span, and `matches` counts them. Items without words match nothing, and items are
        deduplicated.

        Any number of items is supported: each pass over the index searches about `block_bytes` of
        them, and writes its matches to the checkpoint directory before the next block is loaded.
        """
        if slop < 0 or (window is not None and window < 1):
            raise ValueError(
                "The window must be positive, and the slop must not be negative."
            )
        items = items.selectExpr("CAST(item_id AS string)", "CAST(text AS binary)")
        items = items.dropna(subset="text").distinct()
        n_blocks = max(1, math.ceil(text_bytes(items) / block_bytes))
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        spark = self._rows.sparkSession
        path = f"{scratch_folder(spark, 'matches')}/rows"
        for i in range(n_blocks):
            block = _QueryBlock(items.filter(block_id == i).toArrow(), window, slop)
            self._search_block(block).write.mode("append").parquet(path)
        return spark.read.schema(_MATCH_SCHEMA).parquet(path)

    def _search_block(self, block: _QueryBlock) -> DataFrame:
        terms = pa.table({"term": block.terms, "term_no": np.arange(len(block.terms))})
        terms = F.broadcast(self._rows.sparkSession.createDataFrame(terms))
        filtered_df = self._rows.join(terms, "term", "left").filter(
            "term_no IS NOT NULL OR term IS NULL"
        )
        segments = filtered_df.drop("term").groupBy("segment")
        return segments.applyInArrow(
            lambda segment: block.search(segment), _MATCH_SCHEMA
        )
