"""Vectorised byte and word operations on a batch of texts stored in one UTF-8 buffer."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from devpulse.llm import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts, where text i is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def grams(self, length: int) -> np.ndarray:
        """Return the byte n-gram at each position as an integer, truncated to eight bytes."""
        return self._octets & _LOW_BYTE_MASKS[min(length, 8)]

    def gram_hashes(self, length: int, seed: int = 0) -> np.ndarray:
        """Hash the `length` bytes starting at each position, ignoring text boundaries."""
        hashes = arrays.mix64(self.grams(length))
        return arrays.window_hashes(hashes, length, seed, covered=min(length, 8))

    def hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range."""
        hashes = arrays.mix64(self._first_bytes(starts, sizes)) + sizes.view(np.uint64)
        long_ranges = np.flatnonzero(sizes > 8)
        if len(long_ranges):
            n_tail_blocks = (sizes[long_ranges] - 1) // 8
            range_ids = np.repeat(long_ranges, n_tail_blocks)
            block_offsets = 8 * arrays.concat_ranges(1, n_tail_blocks)
            block_hashes = arrays.mix64(
                self._first_bytes(
                    starts[range_ids] + block_offsets, sizes[range_ids] - block_offsets
                )
            )
            block_hashes = arrays.mix64(block_hashes + block_offsets.view(np.uint64))
            hashes[long_ranges] += (
                np.add.reduceat(
                    block_hashes, arrays.sizes_to_offsets(n_tail_blocks)[:-1]
                )
                * arrays.GOLDEN_GAMMA
            )
        return arrays.mix64(hashes)

    def cut_out(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Extract the bytes of each span."""
        data = self.data.tobytes()
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def keeping(self, mask: np.ndarray) -> pa.Array:
        """Return the texts as a binary column, keeping only the bytes selected by `mask`."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        starts = np.append(0, boundaries[::2])
        stops = np.append(0, boundaries[1::2])
        run_ids = np.searchsorted(starts, self.offsets, "right") - 1
        offsets = np.cumsum(stops - starts)[run_ids] - np.maximum(
            stops[run_ids] - self.offsets, 0
        )
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int32)),
            pa.py_buffer(self.data[mask]),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def words(
        self, word_mask: np.ndarray | None = None, cuts: np.ndarray | None = None
    ) -> "Words":
        """Split into words: runs of bytes selected by `word_mask` (default: all but ASCII whitespace).

        Words are also split at text boundaries and before each position in `cuts`.
        """
        if word_mask is None:
            word_mask = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        is_boundary = np.ones(len(word_mask) + 1, bool)
        is_boundary[1:-1] = word_mask[1:] != word_mask[:-1]
        is_boundary[self.offsets] = True
        if cuts is not None:
            is_boundary[cuts] = True
        starts = np.flatnonzero(word_mask & is_boundary[:-1])
        stops = np.flatnonzero(word_mask & is_boundary[1:]) + 1
        return Words(self, starts, stops, np.searchsorted(starts, self.offsets))

    @cached_property
    def _octets(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def _first_bytes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


@dataclass(frozen=True)
class Words:
    """The byte spans of words. Text i has the words from `offsets[i]` to `offsets[i + 1]`."""

    texts: Texts
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.stops - self.starts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `length`-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return arrays.segment_ids(counts), arrays.concat_ranges(
            self.offsets[:-1], counts
        )

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the words in `drop_mask` and their trailing whitespace removed."""
        text_ids = arrays.segment_ids(self.counts)
        run_offsets = arrays.run_offsets(text_ids, drop_mask)
        is_dropped_run = drop_mask[run_offsets[:-1]]
        run_starts = run_offsets[:-1][is_dropped_run]
        run_stops = run_offsets[1:][is_dropped_run]
        size = len(self.texts.data)
        stops = np.minimum(
            np.append(self.starts, size)[run_stops],
            self.texts.offsets[text_ids[run_starts] + 1],
        )
        filtered_texts = self.texts.keeping(
            ~arrays.coverage_mask(self.starts[run_starts], stops, size)
        )
        return filtered_texts.view(pa.string())
