"""A vectorized cuckoo filter that operates on batches of keys.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014). Each key is stored as a
16-bit fingerprint in one of two four-slot buckets. There are no false negatives, the false positive
rate is about 1 in 10,000, and keys can be deleted.
"""

import numpy as np

from meterhouse.llm.arrays import splitmix64

_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.7
_MAX_KICKS = 500


class CuckooFilter:
    """Keys are rows of two uniformly distributed uint64 values, such as a 128-bit hash."""

    def __init__(self, content: bytes):
        self._slots = (
            np.frombuffer(content, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with spare capacity for later inserts."""
        num_buckets = (
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _INITIAL_LOAD_FACTOR).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
        ).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._slots)).astype(np.int64)

    def _home(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._bucket(keys[:, 0]), (keys[:, 1] % 0xFFFF + 1).astype(np.uint16)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ self._bucket(splitmix64(fingerprints.astype(np.uint64)))

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return self._slots[buckets] == fingerprints[:, None]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._home(keys)
        matches = self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )
        return matches.any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys. False means the filter is full, has lost entries, and must be rebuilt."""
        buckets, fingerprints = self._home(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. If it is full, evict one to its alternate bucket.
            bucket, first_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[bucket] == 0
            victim = rng.integers(_SLOTS_PER_BUCKET, size=len(first_idx))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim)
            fingerprints[first_idx], self._slots[bucket, slot] = (
                self._slots[bucket, slot],
                fingerprints[first_idx],
            )
            buckets[first_idx] = self._other(bucket, fingerprints[first_idx])
            buckets = buckets[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        return not len(fingerprints)

    def remove(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Any other key may delete a colliding fingerprint."""
        while len(keys):
            buckets, fingerprints = self._home(keys)
            in_primary = self._holds(buckets, fingerprints).any(axis=1)
            buckets = np.where(in_primary, buckets, self._other(buckets, fingerprints))
            bucket, first_idx = np.unique(buckets, return_index=True)
            matches = self._holds(bucket, fingerprints[first_idx])
            if not matches.any(axis=1).all():
                raise KeyError("A key to be removed isn't in the filter.")
            self._slots[bucket, matches.argmax(axis=1)] = 0
            keys = np.delete(keys, first_idx, axis=0)
