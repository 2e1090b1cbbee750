"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for sets with real weights.

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard
similarity: the sum of the element-wise minimum weights divided by the sum of the maximums.
"""

from functools import cache

import numpy as np

from devpulse.llm import arrays

_ELEMENTS_PER_PASS = 128


def draw_samples(elements: np.ndarray, weights: np.ndarray, count: int) -> np.ndarray:
    """Draw `count` samples, as 64-bit hashes, from 64-bit elements with positive weights."""
    indices = np.arange(count)
    min_log_a = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(elements), _ELEMENTS_PER_PASS):
        chunk = slice(start, start + _ELEMENTS_PER_PASS)
        hashes = arrays.mix64(elements[chunk])
        uniform = _hash_to_uniforms(hashes, count)
        # In the paper's notation, r and c follow Gamma(2, 1), and the sample (k, t) minimises a.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(weights[chunk]).astype(np.float32)[:, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        k = log_a.argmin(axis=0)
        is_new_min = log_a[k, indices] < min_log_a
        candidates = (
            hashes[k]
            + t[k, indices].astype(np.int64).view(np.uint64) * arrays.GOLDEN_GAMMA
        )
        min_log_a[is_new_min], samples[is_new_min] = (
            log_a[k, indices][is_new_min],
            candidates[is_new_min],
        )
    return samples


def compute_band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of samples to one key. Keys from different bands never match."""
    positional_hashes = arrays.mix64(samples + np.arange(len(samples), dtype=np.uint64))
    return positional_hashes.reshape(n_bands, -1).sum(axis=1).view(np.int64)


def _hash_to_uniforms(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return five uniforms in (0, 1) per (element, sample index), determined only by that pair."""
    bits = hashes.astype(np.uint32)[:, None] ^ _generate_salts(count)
    bits *= np.uint32(0x7FEB352D)
    bits ^= bits >> 15
    bits *= np.uint32(0x846CA68B)
    bits >>= 8
    bits |= 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)


@cache
def _generate_salts(count: int) -> np.ndarray:
    return (
        arrays.mix64(np.arange(1, 5 * count + 1)).astype(np.uint32).reshape(5, 1, count)
    )
