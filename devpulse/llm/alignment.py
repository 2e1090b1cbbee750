"""Batched local alignment of sequence pairs (Smith and Waterman, 1981)."""

from collections.abc import Sequence

import numpy as np

from devpulse.llm import arrays

MATCH, MISMATCH, GAP = 2, -1, -1

_UNIT = 1 << 32


def align(
    queries: Sequence[np.ndarray], passages: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best alignment score and its start and stop positions in the passage.

    The scoring matrices of all pairs are concatenated horizontally and computed one row at a time,
    so memory use is linear. Each cell packs its score into the high 32 bits and its alignment's
    start into the low 32 bits. Ties are broken by latest start, then earliest stop.
    """
    order = np.argsort([-len(query) for query in queries], kind="stable")
    heights = np.array([len(queries[pair]) for pair in order])
    widths = np.array([len(passages[pair]) + 1 for pair in order])
    flat_queries = np.concatenate([queries[pair] for pair in order])
    flat_passages = np.concatenate([np.pad(passages[pair], (1, 0)) for pair in order])
    query_offsets = arrays.sizes_to_offsets(heights)
    passage_offsets = arrays.sizes_to_offsets(widths)
    initial_row = arrays.concat_ranges(0, widths)
    # This bias lets a running maximum apply gap penalties along a row without crossing matrices.
    pair_bias = np.repeat(MATCH * query_offsets[:-1], widths)
    scan_bias = (pair_bias - GAP * np.arange(len(flat_passages))) * _UNIT

    row, column_max = initial_row, initial_row.copy()
    for i in range(heights[0]):
        n_active = np.count_nonzero(heights > i)
        end = passage_offsets[n_active]
        is_match = flat_passages[:end] == np.repeat(
            flat_queries[query_offsets[:n_active] + i], widths[:n_active]
        )
        diagonal = row[: end - 1] + np.where(
            is_match[1:], MATCH * _UNIT, MISMATCH * _UNIT
        )
        row = np.maximum(initial_row[:end], row[:end] + GAP * _UNIT)
        np.maximum(row[1:], diagonal, out=row[1:])
        row[passage_offsets[:n_active]] = 0
        row = np.maximum.accumulate(row + scan_bias[:end]) - scan_bias[:end]
        np.maximum(column_max[:end], row, out=column_max[:end])

    best_cells = np.maximum.reduceat(column_max, passage_offsets[:-1])
    is_best = column_max == np.repeat(best_cells, widths)
    stops = np.minimum.reduceat(
        np.where(is_best, initial_row, _UNIT), passage_offsets[:-1]
    )
    inverse_order = np.argsort(order)
    return (
        best_cells[inverse_order] // _UNIT,
        best_cells[inverse_order] % _UNIT,
        stops[inverse_order],
    )
