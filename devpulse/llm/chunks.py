"""Split texts into fixed-width byte chunks, the input format of the byte-level models."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from devpulse.llm import arrays
from devpulse.llm.texts import Texts

PADDING = 256
N_SYMBOLS = 257


class Chunks(NamedTuple):
    """Chunked texts. Text i spans `symbols[offsets[i]:offsets[i + 1]]`, always at least one row.

    `seen` is the number of leading bytes in each row that overlap the previous row.
    """

    symbols: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray


def chunk_texts(texts: Texts, width: int, overlap: int = 0) -> Chunks:
    """Split each text into chunks, shifting the last one back to avoid padding where possible."""
    stride = width - overlap
    counts = np.maximum(-(-(texts.sizes - overlap) // stride), 1)
    text_idx = arrays.segment_ids(counts)
    chunk_idx = arrays.concat_ranges(0, counts)
    sizes = texts.sizes[text_idx]
    starts = np.minimum(chunk_idx * stride, np.maximum(sizes - width, 0))
    windows = sliding_window_view(np.pad(texts.data, (0, width)), width)
    symbols = windows[texts.offsets[text_idx] + starts].astype(np.uint16)
    pad_rows = np.flatnonzero(sizes < width)
    symbols[pad_rows] = np.where(
        np.arange(width) < sizes[pad_rows, None], symbols[pad_rows], PADDING
    )
    overlap_sizes = np.where(chunk_idx > 0, chunk_idx * stride + overlap - starts, 0)
    return Chunks(symbols, arrays.sizes_to_offsets(counts), overlap_sizes)
