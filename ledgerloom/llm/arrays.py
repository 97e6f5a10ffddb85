"""NumPy helpers for hashing and for ragged arrays (many short sequences stored contiguously in one array)."""

import math

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_CACHE_LINE = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each integer. Distinct integers never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def aligned_zeros(shape: tuple[int, ...]) -> np.ndarray:
    """Allocate cache-line-aligned float32 zeros, so that random access to a short row never spans two lines."""
    buffer = np.zeros(math.prod(shape) + _CACHE_LINE // 4, np.float32)
    return buffer[-buffer.ctypes.data % _CACHE_LINE // 4 :][: math.prod(shape)].reshape(
        shape
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    starts, lengths = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
    ]
