"""Compute the longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Uses the interval expansion of Beller, Gog, Ohlebusch and Schnattinger (2013). Suffixes that share a
prefix form an interval of the suffix array. Extending all intervals backward one symbol at a time,
breadth first, visits their boundaries in order of LCP value. Stopping at a threshold leaves
unvisited exactly those boundaries whose LCP is at least the threshold.
"""

import numpy as np

from devpulse.llm import arrays
from devpulse.llm.texts import Texts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 1 << 21


def mark_repeat_starts(texts: Texts, length: int) -> np.ndarray:
    """Mark the start of every repeated `length`-byte substring that does not span two texts."""
    n_texts = len(texts.sizes)
    # 1 is the text separator and 0 the terminator. Dense codes fit more symbols in a sort key.
    codes = np.cumsum(np.bincount(texts.data, minlength=256) > 0) + 1
    symbols = np.insert(codes.astype(np.uint16)[texts.data], texts.offsets[1:], 1)
    symbols[-1] = 0
    suffixes = sort_suffixes(symbols, length)
    meets_threshold = compute_lcp_array(symbols[suffixes - 1], length) == length
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffixes[meets_threshold[:-1] | meets_threshold[1:]]] = True
    is_repeated = np.delete(is_repeated, texts.offsets[1:] + np.arange(n_texts))
    tail_starts = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    return is_repeated & ~arrays.coverage_mask(
        tail_starts, texts.offsets[1:], len(is_repeated)
    )


def sort_suffixes(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array, sorted by at least the first `depth` symbols of each suffix.

    The last symbol must be the only 0. This partial sort is sufficient for a backward search of up
    to `depth` symbols.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index takes at most {MAX_SYMBOLS} symbols, got {size}")
    positions = np.arange(size)
    position_bits = (size - 1).bit_length()
    ranks = symbols.astype(np.int32)
    max_rank = int(symbols.max())
    sorted_depth = 1
    while True:
        rank_bits = max(max_rank.bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.astype(np.int64)
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * sorted_depth :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = keys & ((1 << position_bits) - 1)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffixes
        keys >>= position_bits
        sorted_ranks = np.zeros(size, np.int32)
        np.cumsum(keys[1:] != keys[:-1], dtype=np.int32, out=sorted_ranks[1:])
        ranks[suffixes], max_rank = sorted_ranks, int(sorted_ranks[-1])


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP array, capped at `limit`.

    Entry i is the LCP length of sorted suffixes i - 1 and i. The first and last entries are 0.
    """
    search = _BackwardSearch(bwt)
    lcp = np.full(len(bwt) + 1, limit, np.min_scalar_type(limit))
    lcp[0] = 0
    lows, highs = np.array([0]), np.array([len(bwt)])
    for length in range(limit):
        lows, highs = search.extend(lows, highs)
        unvisited = lcp[highs] == limit
        lows, highs = lows[unvisited], highs[unvisited]
        if not len(highs):
            break
        lcp[highs] = length
    return lcp


class _BackwardSearch:
    """Backward search over a run-length encoded BWT, where each run maps to one suffix range."""

    def __init__(self, bwt: np.ndarray) -> None:
        offsets = arrays.run_offsets(bwt)
        sizes = np.diff(offsets)
        symbols = bwt[offsets[:-1]]
        order = np.argsort(symbols, kind="stable")
        same_symbol_pairs = np.flatnonzero(np.diff(symbols[order]) == 0)
        self._run_at = arrays.segment_ids(sizes).astype(np.int32)
        # For each run: its start and stop, the shift to its suffix range (LF mapping), and the stop
        # of the previous run and start of the next run with the same symbol.
        self._runs = np.empty((len(sizes), 5), np.int32)
        start, stop, shift, prev_stop, next_start = self._runs.T
        start[:], stop[:], prev_stop[:], next_start[:] = (
            offsets[:-1],
            offsets[1:],
            0,
            len(bwt),
        )
        shift[order] = arrays.sizes_to_offsets(sizes[order])[:-1] - offsets[order]
        prev_stop[order[same_symbol_pairs + 1]] = offsets[order[same_symbol_pairs] + 1]
        next_start[order[same_symbol_pairs]] = offsets[order[same_symbol_pairs + 1]]

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint intervals of strings w to those of all left extensions cw that occur."""
        first_run = self._run_at[lows]
        n_runs = self._run_at[highs - 1] - first_run + 1
        start, stop, shift, prev_stop, next_start = self._runs.take(
            arrays.concat_ranges(first_run, n_runs), axis=0
        ).T
        lows = np.repeat(lows, n_runs)
        highs = np.repeat(highs, n_runs)
        new_lows = (np.maximum(start, lows) + shift)[prev_stop <= lows]
        new_highs = (np.minimum(stop, highs) + shift)[next_start >= highs]
        return np.sort(new_lows), np.sort(new_highs)
