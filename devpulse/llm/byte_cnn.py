"""A byte-level convolutional neural network for binary text classification.

Each chunk's byte embeddings go through a convolution and global max pooling. A hidden layer maps
the pooled features to the chunk's logit, and a text's logit is the mean over all its chunks.

A filter cannot compare two positions, so it could only learn repetition word by word. One input
channel therefore flags whether the bytes at a position also occurred shortly before it.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from devpulse.llm.chunks import N_SYMBOLS, PADDING, chunk_texts
from devpulse.llm.texts import Texts
from devpulse.llm.training import TrainingSample, Weights, optimize_with_adam, normal

CHUNK_BYTES = 128
_OVERLAP = 8
_EMBEDDING = 8
_FILTER_BYTES = 5
_FILTERS = 32
_HIDDEN = 32
_ECHO_REACH, _ECHO_INPUT = 24, np.float32(3)
_CHUNKS_PER_PASS = 256
# Label smoothing keeps targets this far from 0 and 1, so no single chunk dominates a text's logit.
_SMOOTHING = 0.002
_DECAY = 0.001


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN classifier with about 20 KB of weights."""

    weights: Weights

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteCnn":
        """Initialize a network that outputs a logit of 0 for every text."""
        return cls(
            {
                "embedding": normal(rng, 0.5, N_SYMBOLS, _EMBEDDING),
                "filters": normal(rng, 0.2, _FILTER_BYTES * _EMBEDDING, _FILTERS),
                "hidden": normal(rng, 0.1, _FILTERS + 1, _HIDDEN),
                "hidden_bias": normal(rng, 0, _HIDDEN),
                "output": normal(rng, 0, _HIDDEN),
                "output_bias": normal(rng, 0, 1),
            }
        )

    def fit(self, sample: TrainingSample, steps: int, rng: np.random.Generator) -> None:
        """Train with balanced classes, treating the sample's second label as the positive class.

        Weight decay keeps the filters from overfitting to the exact words of a few documents.
        """

        def compute_gradients() -> Weights:
            _, grads = self.gradients(*sample.draw(rng, 64, 2))
            return {
                name: grad + _DECAY * self.weights[name] for name, grad in grads.items()
            }

        optimize_with_adam(self.weights, compute_gradients, steps, 0.01)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return each text's positive-class probability, computed from all of its bytes."""
        chunks = chunk_texts(texts, CHUNK_BYTES, _OVERLAP)
        logits = np.empty(len(chunks.symbols))
        for start in range(0, len(logits), _CHUNKS_PER_PASS):
            symbols = chunks.symbols[start : start + _CHUNKS_PER_PASS]
            logits[start : start + len(symbols)] = self._head(
                symbols, self._max_pool(symbols)
            )[-1]
        return _sigmoid(
            np.add.reduceat(logits, chunks.offsets[:-1]) / np.diff(chunks.offsets)
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy and its gradients for a (text, chunk, byte) batch."""
        weights, (n_texts, n_chunks, width) = self.weights, chunks.shape
        symbols = chunks.reshape(-1, width)
        windows = self._windows(symbols)
        activations = weights["filters"].T @ np.ascontiguousarray(windows).transpose(
            0, 2, 1
        )
        row = np.arange(len(symbols))[:, None]
        max_index = activations.argmax(axis=2)
        features, hidden, logits = self._head(
            symbols, activations[row, np.arange(_FILTERS), max_index]
        )
        logits = logits.reshape(n_texts, n_chunks).mean(axis=1)
        targets = np.abs(labels - _SMOOTHING).astype(logits.dtype)
        loss = np.mean(np.logaddexp(0, logits) - targets * logits)

        d_logits = np.repeat((_sigmoid(logits) - targets) / len(symbols), n_chunks)
        d_hidden = np.outer(d_logits, weights["output"]) * (hidden > 0)
        d_pooled = (d_hidden @ weights["hidden"].T)[:, :_FILTERS]
        d_embedded = (d_pooled[:, :, None] * weights["filters"].T).reshape(
            -1, _EMBEDDING
        )
        d_embedded[:, 0] = 0
        pooled_symbols = sliding_window_view(symbols, _FILTER_BYTES, axis=1)[
            row, max_index
        ].ravel()
        return float(loss), {
            "embedding": np.column_stack(
                [np.bincount(pooled_symbols, d, N_SYMBOLS) for d in d_embedded.T]
            ),
            "filters": np.einsum("cf,cfw->wf", d_pooled, windows[row, max_index]),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        """Return a view of the convolution's input windows, indexed by chunk and position."""
        embedded = self.weights["embedding"].take(symbols, axis=0)
        embedded[:, :, 0] = _ECHO_INPUT * _mark_local_repeats(symbols)
        channels = embedded.reshape(len(symbols), -1)
        return sliding_window_view(channels, _FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]

    def _max_pool(self, symbols: np.ndarray) -> np.ndarray:
        """Convolve and max-pool each chunk.

        Processing one position at a time avoids copying windows and keeps the maxima in CPU cache.
        """
        pooled = np.full((len(symbols), _FILTERS), -np.inf, np.float32)
        for window in self._windows(symbols).transpose(1, 0, 2):
            np.maximum(pooled, window @ self.weights["filters"], out=pooled)
        return pooled

    def _head(self, symbols: np.ndarray, pooled: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the classification head and return its features, hidden activations and logits.

        Short texts have lower pooled activations, so the padding fraction is also a feature.
        """
        weights = self.weights
        features = np.column_stack(
            [pooled, (symbols == PADDING).mean(axis=1, dtype=pooled.dtype)]
        )
        hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
        return features, hidden, hidden @ weights["output"] + weights["output_bias"]


def _mark_local_repeats(symbols: np.ndarray) -> np.ndarray:
    """Mark the positions whose trailing 4-gram also occurred shortly before in the same chunk."""
    by_position = np.ascontiguousarray(symbols.T, np.uint32)
    ngrams = (
        by_position[:-3] << 24
        | by_position[1:-2] << 16
        | by_position[2:-1] << 8
        | by_position[3:]
    )
    is_repeat = np.zeros(by_position.shape, bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_repeat[3 + distance :] |= ngrams[distance:] == ngrams[:-distance]
    return (is_repeat & (by_position != PADDING)).T


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
