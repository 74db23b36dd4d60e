"""Compressible 64-bit word encoding: frequent words map to small integers, others to a hash."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.llm.arrays import find_sorted_indices, take_or_default
from meterhouse.llm.texts import (
    document_chunks,
    hash_words,
    top_by_frequency,
    split_words,
    sample_texts,
)
from meterhouse.operators.staging import scratch_scope, stage

# Reserved sentinel that is never assigned to a word.
BOUNDARY = 0

_MAX_SHORT_CODES = 1 << 20
_SAMPLE_BYTES = 128 << 20
_CHUNK_BYTES = 8 << 20


class WordCodes:
    """Encodes a word as its rank in `frequent`, an ordered array of word hashes, or else by hash."""

    def __init__(self, frequent: np.ndarray):
        order = np.argsort(frequent)
        self._hashes = frequent[order]
        self._ranks = order.astype(np.uint32) + 1

    def frequent(self) -> np.ndarray:
        return self._hashes[np.argsort(self._ranks)]

    def of(self, words: pa.Array) -> np.ndarray:
        encoded = words.dictionary_encode()
        hashes, inverse = np.unique(hash_words(encoded.dictionary), return_inverse=True)
        ranks = take_or_default(self._ranks, find_sorted_indices(self._hashes, hashes))
        codes = np.where(ranks > 0, ranks, hashes | np.uint64(1 << 63))
        return codes[inverse][encoded.indices.to_numpy()]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in document_chunks(batches, _CHUNK_BYTES):
        words, counts = split_words(texts).words.value_counts().flatten()
        yield pa.record_batch(
            {"hash": hash_words(words).view(np.int64), "uses": counts}
        )


def learn_codes(docs: DataFrame, total_bytes: int) -> WordCodes:
    """Assign short codes to a bounded number of the most frequent words in a sample of `docs`."""
    sample = sample_texts(docs, _SAMPLE_BYTES, total_bytes)
    counts = sample.mapInArrow(_count_words, "hash long, uses long")
    with scratch_scope():
        counts = stage(counts.groupBy("hash").agg(F.sum("uses").alias("uses")))
        top_words = top_by_frequency(counts, _MAX_SHORT_CODES).toArrow()
    top_words = top_words.sort_by([("uses", "descending"), ("hash", "ascending")])
    return WordCodes(top_words["hash"].to_numpy().view(np.uint64))
