"""Vector similarity search by collision counting, based on query-aware LSH (Huang et al., 2015).

Unit vectors are projected onto random lines, and each projection is sorted. A vector collides with
a query on a projection if it falls in the window centred on the query. Similar vectors collide on
most projections, so cosine similarity is computed only for pairs with enough collisions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW = 1.5
_QUERIES_PER_PASS = 32
_PAIRS_PER_PASS = 4096


@dataclass(frozen=True)
class CollisionSearch:
    """Finds each pair with cosine similarity >= `threshold` with probability at least `recall`."""

    threshold: float
    recall: float
    n_projections: int = 32
    seed: int = 0

    @cached_property
    def min_collisions(self) -> int:
        """The highest collision cutoff that meets `recall` at the threshold (binomial model)."""
        n = self.n_projections
        p = math.erf(_HALF_WINDOW / math.sqrt(2))
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= 1 - self.recall for prob in cdf)

    def similar_pairs(
        self, vectors: np.ndarray, n_queries: int, first_target: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of similar row pairs a < b with a < `n_queries` and b >= `first_target`."""
        sq_norms = np.einsum("vd,vd->v", vectors, vectors)
        unit_vectors = vectors / np.sqrt(sq_norms)[:, None]
        for queries, targets in self._candidates(unit_vectors, n_queries, first_target):
            for start in range(0, len(queries), _PAIRS_PER_PASS):
                a, b = (
                    rows[start : start + _PAIRS_PER_PASS] for rows in (queries, targets)
                )
                dot_products = np.einsum("pd,pd->p", vectors[a], vectors[b])
                is_similar = (
                    dot_products / np.sqrt(sq_norms[a] * sq_norms[b]) >= self.threshold
                )
                yield a[is_similar], b[is_similar]

    def _candidates(
        self, unit_vectors: np.ndarray, n_queries: int, first_target: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks, lows, widths = self._windows(unit_vectors)
        for first_query in range(0, n_queries, _QUERIES_PER_PASS):
            queries = slice(
                first_query, min(first_query + _QUERIES_PER_PASS, n_queries)
            )
            start = max(first_target, first_query + 1)
            counts = np.zeros(
                (queries.stop - first_query, len(unit_vectors) - start), np.uint8
            )
            for rank, low, width in zip(ranks, lows, widths):
                # Unsigned ranks wrap around, so one comparison checks both window bounds.
                counts += (
                    rank[start:] - low[queries, None] < width[queries, None]
                ).view(np.uint8)
            a, b = np.divmod(
                np.flatnonzero(counts >= self.min_collisions), counts.shape[1] or 1
            )
            a, b = a + first_query, b + start
            yield a[a < b], b[a < b]

    def _windows(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the rank, window start rank and window size for each (projection, vector)."""
        rng = np.random.default_rng(self.seed)
        projections = (
            rng.standard_normal((self.n_projections, unit_vectors.shape[1]))
            @ unit_vectors.T
        )
        radius = _HALF_WINDOW * max(math.sqrt(2 - 2 * self.threshold), 1e-6)
        windows = np.empty(
            (3, *projections.shape), np.min_scalar_type(len(unit_vectors))
        )
        for projection, rank, low, width in zip(projections, *windows):
            order = np.argsort(projection)
            points = projection[order]
            rank[order] = np.arange(len(projection))
            low[order] = np.searchsorted(points, points - radius)
            width[order] = (
                np.searchsorted(points, points + radius, "right") - low[order]
            )
        return windows
