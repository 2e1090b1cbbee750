"""NumPy helpers for ragged arrays, spans and hashing."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, length: int, seed: int = 0, covered: int = 1
) -> np.ndarray:
    """Hash every sliding window of `length` items, given hashes that span `covered` items each."""
    if seed:
        hashes = mix64(hashes + np.uint64(seed))
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        covered += step
    return hashes


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of every sliding window of `length` values."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each item's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the item count."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count or total weight of each item's key, and a mask of one item per key."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    sizes = np.diff(offsets)
    sums = (
        sizes if weights is None else np.diff(sizes_to_offsets(weights[order])[offsets])
    )
    totals = np.empty(len(keys), np.int64)
    is_representative = np.zeros(len(keys), bool)
    totals[order] = np.repeat(sums, sizes)
    is_representative[order[offsets[:-1]]] = True
    return totals, is_representative


def union(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans and return them in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    return starts[is_gap[:-1]], stops[is_gap[1:]]


def union_by_segment(
    segments: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `union` to the spans of each segment. Positions must be below 2**32."""
    unique_segments, segment_index = np.unique(segments, return_inverse=True)
    starts, stops = union((segment_index << 32) + starts, (segment_index << 32) + stops)
    return unique_segments[starts >> 32], starts & 0xFFFFFFFF, stops & 0xFFFFFFFF


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any span."""
    boundaries = np.column_stack(union(starts, stops)).ravel()
    lengths = np.diff(boundaries, prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into batches whose size, excluding the last item, is below `target_size`."""
    boundaries = run_offsets(sizes_to_offsets(sizes)[:-1] // target_size)
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))
