"""NumPy idioms that several operators use inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and where the last one ends."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes, bound: int) -> Iterator[slice]:
    """Cut items into slices whose sizes add up to less than `bound` plus that of the last item."""
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // bound).tolist()
    ):
        yield slice(start, stop)


def stable_argsort(groups: np.ndarray) -> np.ndarray:
    """A stable argsort for non-negative 32-bit keys, several times faster than the general one."""
    keyed = groups.astype(np.int64) << 32 | np.arange(len(groups))
    keyed.sort()
    return keyed & 0xFFFFFFFF


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def find_sorted_indices(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The position of each wanted value in the sorted array `known`, or -1."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)


def take_or_default(values: np.ndarray, at: np.ndarray, default=0) -> np.ndarray:
    """The values at these positions of the last axis, with `default` for position -1."""
    filler = np.full((*values.shape[:-1], 1), default, values.dtype)
    return np.concatenate([values, filler], axis=-1).take(at, axis=-1)
