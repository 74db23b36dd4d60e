"""Byte-level BPE tokenizer with merges implemented as a Spark expression.

A word is encoded by a fold (`F.aggregate`) over its bytes: each step merges the adjacent pair with
the lowest rank in a literal rank map. Decoding concatenates the bytes of each token. Token ids
match those that tiktoken produces for ordinary text.

A small set of words makes up most of a corpus, so frequent words are encoded once and stored in a
bounded dictionary for tasks to look up; other words are encoded inline. Documents are never
shuffled, and the dictionary affects only performance, never the token ids.
"""

import base64
import heapq
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.arrays import bounded_slices, find_sorted_indices, sizes_to_offsets
from meterhouse.llm.texts import (
    binary_array,
    hash_words,
    top_by_frequency,
    text_bytes,
    sample_texts,
    limit_arrow_batch_size,
)
from meterhouse.operators.staging import create_local_dataframe, scratch_scope, stage
from meterhouse.session import get_shuffle_partitions

# Matches contractions; letter, digit or symbol runs with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_DICTIONARY_WORDS = 1 << 20
SAMPLE_BYTES = 256 << 20

_POSITION_BITS = 6
_MAX_FOLD_WORD_BYTES = 1 << _POSITION_BITS
_BUCKET_SHIFT = 7
_ITEMS_PER_BATCH = 250_000
_DICTIONARY_ENTRY_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})


@contextmanager
def _large_literal(spark: SparkSession, value, ddl: str) -> Iterator[Column]:
    """Yield `value` as a constant column. DataFrames built in the block stay valid after it exits.

    Spark resolves a session variable to a literal stored as a single block of bytes. With `lit`,
    every entry would be a separate object, deserialized by each task and printed in each plan.
    """
    name = f"literal_{uuid.uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {ddl}")
    try:
        value_df = create_local_dataframe(spark, [(value,)], f"value {ddl}")
        spark.sql(f"SET VARIABLE ({name}) = (SELECT value FROM {{row}})", row=value_df)
        yield F.col(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def _batch_slices(lists: pa.ListArray) -> Iterator[slice]:
    return bounded_slices(
        lists.value_lengths().fill_null(0).to_numpy() + 1, _ITEMS_PER_BATCH
    )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n), for long words where the O(n^2) fold would stall a task."""
    if word in ranks:
        return [ranks[word]]
    size, heap = len(word), []
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))

    def push_pair(start: int) -> None:
        if start >= 0 and token_end[start] < size:
            end = token_end[token_end[start]]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

    for start in range(size):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_end[start]
        if 0 < middle < size and token_end[middle] == end:
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            push_pair(prev_start[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(token_end) if end]


def _pack_dictionary(
    ranks: dict[bytes, int], folded: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sort encoded words by hash and serialize them into a single compressed binary value."""
    # Vocabulary entries go first: such a word is one token even if no merge sequence produces it.
    vocab = pa.record_batch(
        [list(ranks), [[n] for n in ranks.values()]], schema=_DICTIONARY_ENTRY_SCHEMA
    )
    entries = pa.concat_batches(
        [vocab, *(batch.cast(_DICTIONARY_ENTRY_SCHEMA) for batch in folded)]
    )
    order = np.argsort(hash_words(entries["word"]), kind="stable")
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, _DICTIONARY_ENTRY_SCHEMA, options=options) as writer:
        writer.write_batch(entries.take(order))
    yield pa.record_batch({"packed": [sink.getvalue().to_pybytes()]})


class _Dictionary:
    """Lookup table of pre-encoded words, used to split texts into id runs and unknown words."""

    def __init__(self, packed: bytes, ranks: dict[bytes, int]):
        pa.default_memory_pool().release_unused()
        (entries,) = pa.ipc.open_stream(packed, memory_pool=pa.system_memory_pool())
        self._ranks = ranks
        self._words = entries["word"]
        self._ids = entries["ids"]
        starts = range(0, len(entries), _ITEMS_PER_BATCH)
        hash_chunks = [
            hash_words(self._words.slice(start, _ITEMS_PER_BATCH)) for start in starts
        ]
        self._hashes = np.concatenate(hash_chunks)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, or null if the fold must encode it."""
        idx = find_sorted_indices(self._hashes, hash_words(words))
        is_match = pc.equal(
            self._words.take(pa.array(idx, mask=idx < 0)), words
        ).fill_null(False)
        ids = self._ids.take(
            pa.array(idx, mask=~is_match.to_numpy(zero_copy_only=False))
        )
        long_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() > _MAX_FOLD_WORD_BYTES
        )
        if not len(long_idx):
            return ids
        merged = [
            _merge_by_heap(word, self._ranks)
            for word in words.take(long_idx).to_pylist()
        ]
        take_idx = np.arange(len(words))
        take_idx[long_idx] = len(words) + np.arange(len(long_idx))
        return pa.concat_arrays([ids, pa.array(merged, ids.type)]).take(take_idx)

    def outline(self, word_lists: pa.ListArray) -> pa.StructArray:
        """Return each text's `unknown` words and the id `runs` before, between and after them."""
        words = word_lists.flatten().cast(pa.binary())
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        unknown_idx = np.flatnonzero(ids.is_null())
        text_offsets = sizes_to_offsets(word_lists.value_lengths().to_numpy())
        run_offsets = ids.offsets.take(np.sort(np.append(text_offsets, unknown_idx)))
        unknown_offsets = np.searchsorted(unknown_idx, text_offsets)
        runs = pa.ListArray.from_arrays(run_offsets, ids.values)
        runs = pa.ListArray.from_arrays(
            unknown_offsets + np.arange(len(unknown_offsets)), runs
        )
        unknown_words = pa.ListArray.from_arrays(
            unknown_offsets, words.take(unknown_idx)
        )
        return pa.StructArray.from_arrays([runs, unknown_words], ["runs", "unknown"])


class ByteBpe:
    """Byte-level BPE tokenizer whose vocabulary ranks are both merge priorities and token ids.

    `pattern` pre-tokenizes text into words. Its character classes use the JVM's Unicode version.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a rank for each of the 256 bytes."
            )
        self.ranks, self.pattern = ranks, pattern
        self.pieces: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        self._buckets = len(self.pieces) | 1
        for piece, rank in ranks.items():
            self.pieces[rank] = piece

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)
        }
        return cls(ranks, pattern)

    def _rank_buckets(self) -> list[dict[int, int]]:
        """Return the ranks of all mergeable id pairs, bucketed into small maps.

        Spark map lookups are linear scans, so pairs are hashed into buckets. The hash is injective
        for a fixed right id, so the right id alone serves as the key within a bucket.
        """
        buckets = [{} for _ in range(self._buckets)]
        for piece, rank in self.ranks.items():
            for split in range(1, len(piece)):
                left = self.ranks.get(piece[:split])
                right = self.ranks.get(piece[split:])
                if left is not None and right is not None:
                    buckets[((left << _BUCKET_SHIFT) + right) % len(buckets)][
                        right
                    ] = rank
        return buckets

    def _fold(self, word: Column, rank_map: Column) -> Column:
        """Encode a binary word as token ids. On a rank tie, the leftmost pair merges first."""
        byte_ids = F.lit([self.ranks[bytes([byte])] for byte in range(256)])

        def slice_from(ids: Column, offset: Column | int) -> Column:
            return F.slice(ids, offset + 1, _MAX_FOLD_WORD_BYTES)

        def merge_best_pair(ids: Column, _: Column) -> Column:
            def pack_rank_and_position(right: Column, pos: Column) -> Column:
                bucket = (F.shiftleft(ids[pos], _BUCKET_SHIFT) + right) % self._buckets
                return F.shiftleft(rank_map[bucket][right], _POSITION_BITS).bitwiseOR(
                    pos
                )

            def apply_merge(pair_key: Column) -> Column:
                rank = F.shiftright(pair_key, _POSITION_BITS)
                pos = pair_key % _MAX_FOLD_WORD_BYTES
                merged = F.concat(
                    F.slice(ids, 1, pos), F.array(rank), slice_from(ids, pos + 2)
                )
                return F.when(pair_key.isNull(), ids).otherwise(merged)

            min_pair_key = F.array_min(
                F.transform(slice_from(ids, 1), pack_rank_and_position)
            )
            # Bind the minimum to a lambda variable via a one-element array to evaluate it once.
            return F.transform(F.array(min_pair_key), apply_merge)[0]

        # Latin-1 decodes each byte to exactly one character.
        chars = F.split(F.decode(word, "ISO-8859-1"), "")
        base_ids = F.transform(chars, lambda char: byte_ids[F.ascii(char)])
        return F.aggregate(
            F.array_repeat(F.lit(0), F.length(word) - 1), base_ids, merge_best_pair
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array stays null, and unknown ids decode to U+FFFD."""
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        pieces = pa.array([piece or replacement for piece in (*self.pieces, None)])

        def decode_batch(batch: pa.ListArray) -> pa.Array:
            # Negative ids wrap around as uint64, so all out-of-range ids clamp to the final U+FFFD.
            flat_ids = batch.flatten().fill_null(-1).to_numpy().astype(np.uint64)
            flat_pieces = pieces.take(np.minimum(flat_ids, len(pieces) - 1))
            offsets = sizes_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            _, offsets_buffer, data_buffer = flat_pieces.buffers()
            decoded = binary_array(
                np.frombuffer(offsets_buffer, np.int32)[offsets], data_buffer
            )
            return pc.if_else(batch.is_valid(), decoded, None)

        @F.arrow_udf("binary")
        def decode_udf(batch: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [decode_batch(batch[rows]) for rows in _batch_slices(batch)]
            )

        return decode_udf(ids)

    def _words(self) -> Column:
        return F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(f"(?U){self.pattern}"), 0
        )

    def _dictionary(
        self, docs: DataFrame, rank_map: Column, max_words: int, sample_bytes: int
    ) -> bytes:
        """Encode up to `max_words` frequent words and serialize them for `_Dictionary`."""
        sample = sample_texts(docs, sample_bytes, text_bytes(docs))
        words = sample.select(F.explode(self._words()).alias("word"))
        short = words.filter(F.octet_length("word") <= _MAX_FOLD_WORD_BYTES)
        with scratch_scope():
            counts = stage(
                short.groupBy("word").agg(F.count("*").alias("uses")).filter("uses > 1")
            )
            top_words = top_by_frequency(counts, max_words).select(
                F.col("word").cast("binary")
            )
            # Spark skips Python UDFs on empty partitions, so always include at least one word.
            top_words = top_words.union(docs.sparkSession.sql("SELECT X'20'"))
            top_words = top_words.repartition(
                min(get_shuffle_partitions(docs.sparkSession), 16)
            )
            entries = stage(
                top_words.withColumn("ids", self._fold(F.col("word"), rank_map))
            )
            pack = partial(_pack_dictionary, self.ranks)
            return bytes(
                entries.coalesce(1).mapInArrow(pack, "packed binary").collect()[0][0]
            )

    def _token_ids(self, packed: bytes, rank_map: Column) -> Column:
        """Encode `text` by dictionary lookup, falling back to `_fold` for unknown words."""
        ranks = self.ranks

        @F.arrow_udf("struct<runs: array<array<int>>, unknown: array<binary>>")
        def lookup_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dictionary = _Dictionary(packed, ranks)
            for batch in batches:
                for rows in _batch_slices(batch):
                    yield dictionary.outline(batch[rows])

        def append_encoded_word(run: Column, word: Column) -> Column:
            return F.array(run, F.coalesce(self._fold(word, rank_map), F.array()))

        parts = lookup_udf(self._words())
        return F.flatten(
            F.flatten(F.zip_with(parts["runs"], parts["unknown"], append_encoded_word))
        )

    def encode(
        self,
        docs: DataFrame,
        dictionary_words: int = MAX_DICTIONARY_WORDS,
        sample_bytes: int = SAMPLE_BYTES,
    ) -> DataFrame:
        """Add a `token_ids` column that encodes the full `text`, without special tokens.

        Null and empty texts produce no tokens, duplicate rows are each encoded, and other columns
        are preserved. The dictionary holds up to `dictionary_words` of the most frequent words in
        a sample of about `sample_bytes` of text. Words longer than 64 bytes use a heap-based merge
        that produces the same ids.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        with _large_literal(
            spark, self._rank_buckets(), "array<map<int, int>>"
        ) as rank_map:
            packed = self._dictionary(docs, rank_map, dictionary_words, sample_bytes)
            return docs.withColumn("token_ids", self._token_ids(packed, rank_map))
