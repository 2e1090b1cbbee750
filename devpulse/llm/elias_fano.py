"""Elias-Fano encoding of a non-decreasing sequence, in about 2 + log2(mean gap) bits per value."""

import struct
from dataclasses import dataclass

import numpy as np

# Header fields: value count, low bits per value, and length of the high bit vector.
_HEADER = struct.Struct("<III")
_SAMPLE_EVERY = 256


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence. `low` packs the low bits; value i sets bit (high part + i) of `high`.

    Decoding value i requires a select query for the i-th set bit. `samples` stores the position of
    every 256th set bit, followed by the bit vector's length, so a select scans only a few words
    for an overhead of 1/8 bit per value.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to 2**30 unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        count = len(values)
        if count > 1 << 30 or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano coding takes at most 2**30 values, in ascending order"
            )
        low_width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low = np.empty((count, low_width), np.uint8)
        for bit in range(low_width):
            low[:, bit] = values >> bit & 1
        set_bits = (values >> low_width).astype(np.int64) + np.arange(count)
        high = np.zeros(set_bits[-1] + 1 if count else 0, np.uint8)
        high[set_bits] = 1
        samples = np.append(set_bits[::_SAMPLE_EVERY], len(high)).astype("<u4")
        return cls(count, low_width, _pack(low), _pack(high), samples)

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        """Deserialize the output of `to_bytes` without decoding the values."""
        count, low_width, high_bits = _HEADER.unpack_from(data)
        sizes = -(-count * low_width // 8), -(-high_bits // 8)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        low, high, samples = np.split(body, np.cumsum(sizes))
        return cls(count, low_width, low, high, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the header, low bits, high bits and samples, in that order."""
        header = _HEADER.pack(self.count, self.low_width, self.samples[-1])
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices [start, stop), scanning from the preceding sample."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start} to {stop} is not within {self.count} values")
        sample_idx, skip = divmod(start, _SAMPLE_EVERY)
        first = int(self.samples[sample_idx])
        last = int(self.samples[-(-stop // _SAMPLE_EVERY)])
        set_bits = (
            first
            + np.flatnonzero(_unpack(self.high, first, last))[skip:][: stop - start]
        )
        high = (set_bits - np.arange(start, stop)).astype(np.uint64) << self.low_width
        low = _unpack(self.low, start * self.low_width, stop * self.low_width)
        powers = 1 << np.arange(self.low_width, dtype=np.uint64)
        return high | low.reshape(stop - start, self.low_width) @ powers


def _pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, bitorder="little")


def _unpack(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
