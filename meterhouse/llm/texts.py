"""Text utilities: document keys and sizes in Spark, and tokenization and hashing within tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.arrays import bounded_slices, splitmix64, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CHUNK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_MAX_VECTORIZED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size, unless a limit is already configured.

    A task holds several off-heap copies of each batch, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def document_key(docs: DataFrame) -> Column:
    """Hash id and text into a 16-byte surrogate key that tolerates null or duplicate ids."""
    parts = [
        F.coalesce(docs[name].cast("string"), F.lit("")) for name in ("doc_id", "text")
    ]
    return F.unhex(F.md5(F.concat_ws(":", *parts)))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return docs.agg(F.sum(size)).first()[0] or 0


def hash_fraction(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom value in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / (1 << 40)


def sample_texts(docs: DataFrame, sample_bytes: int, total_bytes: int) -> DataFrame:
    """Sample whole texts totalling about `sample_bytes`, for decisions that only affect speed."""
    return docs.select("text").filter(
        hash_fraction("text") < sample_bytes / max(total_bytes, 1)
    )


def top_by_frequency(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` rows with the highest `uses`. Tied rows are kept or dropped together."""
    for frequency, num_rows in sorted(
        counts.groupBy("uses").count().collect(), reverse=True
    ):
        if (limit := limit - num_rows) < 0:
            return counts.filter(F.col("uses") > frequency)
    return counts


def text_chunks(
    columns: Iterable[pa.Array], bound: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield chunks of whole UTF-8 texts to limit task memory usage. Null is treated as empty."""
    for column in columns:
        texts = column.cast(pa.large_binary())
        for rows in bounded_slices(
            pc.binary_length(texts).fill_null(0).to_numpy() + 1, bound
        ):
            yield [text or b"" for text in texts[rows].to_pylist()]
        pa.default_memory_pool().release_unused()


def document_chunks(
    batches: Iterable[pa.RecordBatch], bound: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Apply `text_chunks` to the `text` column, yielding each batch slice with its texts."""
    for batch in batches:
        offset = 0
        for texts in text_chunks([batch["text"]], bound):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)


def binary_array(offsets: np.ndarray, content) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of `content` between `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Flattened words of several texts, where text i is `words[offsets[i] : offsets[i + 1]]`."""

    words: pa.Array
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: list[bytes], separators: bytes = WHITE_SPACE) -> Words:
    """Lowercase ASCII letters and split on runs of `separators`, which must include a space."""
    joined = b" ".join([b"", *texts, b""]).lower()
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(joined.translate(word_byte_table), bool)
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    words = binary_array(
        sizes_to_offsets(ends - starts), joined.translate(None, separators)
    )
    return Words(
        words,
        np.searchsorted(starts, sizes_to_offsets([len(text) + 1 for text in texts])),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each byte string, vectorized over eight-byte blocks."""
    if not len(words):
        return np.empty(0, np.uint64)
    _, offsets, content = words.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(words) + 1, 4 * words.offset).astype(
        np.int64
    )
    padded = b"".join([content[offsets[0] : offsets[-1]], bytes(8)])
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = offsets[:-1] - offsets[0]
    sizes = np.diff(offsets)

    hashes = (sizes.astype(np.uint64) + 1) * np.uint64(0x9E3779B97F4A7C15)
    hashes = splitmix64(
        hashes ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    )
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        remaining = sizes[pending] - byte_offset
        blocks = (
            windows[starts[pending] + byte_offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ blocks)
        pending = pending[remaining > 8]
    long_word_hashes = map(xxhash.xxh3_64_intdigest, words.take(pending).to_pylist())
    hashes[pending] = np.fromiter(long_word_hashes, np.uint64)
    return hashes
