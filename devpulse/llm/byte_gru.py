"""A bidirectional GRU (Cho et al., 2014) that predicts a label for every byte.

Texts are split into chunks, each starting from a zero hidden state, so thousands of chunks can be
batched into one matrix multiplication regardless of text length. Arrays have shape
(time, direction, unit, chunk), and the time axis is reversed for the second direction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from devpulse.llm.chunks import N_SYMBOLS, PADDING, chunk_texts
from devpulse.llm.texts import Texts
from devpulse.llm.training import TrainingSample, Weights, optimize_with_adam, normal

CHUNK_BYTES = 64
_EMBEDDING, _UNITS = 8, 12
_GATES = slice(0, 2 * _UNITS)
_CANDIDATE = slice(2 * _UNITS, None)
_CHUNKS_PER_PASS = 512


@dataclass(frozen=True)
class ByteGru:
    """A byte-level GRU classifier, holding its class labels and about 20 KB of weights."""

    labels: list[str]
    weights: Weights

    @classmethod
    def untrained(cls, labels: list[str], rng: np.random.Generator) -> "ByteGru":
        """Initialize a model that predicts a uniform distribution over the labels."""
        weights = {
            "embedding": normal(rng, 0.5, _EMBEDDING, N_SYMBOLS),
            # The last column multiplies a constant input, so it acts as the bias.
            "input": normal(rng, 0.3, 2, 3 * _UNITS, _EMBEDDING + 1),
            "recurrent": normal(rng, 0.2, 2, 3 * _UNITS, _UNITS),
            "output": normal(rng, 0, 2, len(labels), _UNITS),
            "output_bias": normal(rng, 0, len(labels), 1),
        }
        # Initialize the update gate biases for memory timescales of 1 to about 20 bytes.
        weights["input"][:, :_UNITS, -1] = np.linspace(-1.5, 1, _UNITS)
        return cls(labels, weights)

    def fit(self, sample: TrainingSample, steps: int, rng: np.random.Generator) -> None:
        """Train the model to predict the document's label at every byte.

        Some chunks are randomly truncated so that the model does not associate padding with the
        labels of a few short texts.
        """

        def compute_batch_gradients() -> Weights:
            chunks, labels = sample.draw(rng, 64, 1)
            lengths = rng.integers(4, 4 * CHUNK_BYTES, (len(labels), 1))
            symbols = np.where(np.arange(CHUNK_BYTES) < lengths, chunks[:, 0], PADDING)
            return self.gradients(symbols, labels)[1]

        optimize_with_adam(self.weights, compute_batch_gradients, steps, 0.02)

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return mean per-byte probabilities with shape (text, label). Empty texts get zeros."""
        chunks = chunk_texts(texts, CHUNK_BYTES)
        sums = np.empty((len(chunks.symbols), len(self.labels)))
        for start in range(0, len(sums), _CHUNKS_PER_PASS):
            batch = slice(start, start + _CHUNKS_PER_PASS)
            symbols = chunks.symbols[batch]
            overlap = chunks.seen[batch]
            mask = (symbols.T != PADDING) & (np.arange(CHUNK_BYTES)[:, None] >= overlap)
            sums[batch] = (self.label_positions(symbols) * mask[:, None]).sum(axis=0).T
        return (
            np.add.reduceat(sums, chunks.offsets[:-1])
            / np.maximum(texts.sizes, 1)[:, None]
        )

    def label_positions(self, symbols: np.ndarray) -> np.ndarray:
        """Predict (position, label, chunk) probabilities from (chunk, position) symbols."""
        steps = self._steps(self._inputs(symbols))
        return self._softmax(
            np.stack([self.weights["output"] @ state for state, *_ in steps])
        )

    def gradients(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy and its gradients, using backpropagation through time."""
        weights = self.weights
        inputs = self._inputs(symbols)
        states, gates, candidates, hidden_proj = map(
            np.stack, zip(*self._steps(inputs))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        probs = self._softmax(weights["output"] @ states)
        loss_weights = (symbols.T != PADDING)[:, None].astype(states.dtype)
        loss_weights /= max(loss_weights.sum(), 1)
        one_hot = np.arange(len(self.labels))[:, None] == labels
        loss = -np.sum(loss_weights * one_hot * np.log(probs + 1e-30))

        d_logits = _stack_bidirectional((probs - one_hot) * loss_weights)
        d_states = weights["output"].mT @ d_logits
        # Local derivatives of each hidden state with respect to the input and hidden projections.
        update = gates[:, :, :_UNITS]
        reset = gates[:, :, _UNITS:]
        candidate_grad = update * (1 - candidates * candidates)
        gate_grads = [
            (candidates - prev_states) * 2 * update * (1 - update),
            candidate_grad * hidden_proj * 2 * reset * (1 - reset),
        ]
        d_input_proj = np.stack([*gate_grads, candidate_grad], axis=2)
        d_hidden_proj = np.stack([*gate_grads, candidate_grad * reset], axis=2)
        shape = (2, 3 * _UNITS, len(symbols))
        carry_gate = 1 - update
        d_prev_state = 0
        for t in reversed(range(len(states))):
            d_states[t] += d_prev_state
            d_hidden_proj[t] *= d_states[t][:, None]
            d_prev_state = weights["recurrent"].mT @ d_hidden_proj[t].reshape(shape)
            d_prev_state += d_states[t] * carry_gate[t]
        d_input_proj = (d_input_proj * d_states[:, :, None]).reshape(-1, *shape)
        d_inputs = weights["input"].mT @ d_input_proj
        d_embeds = (d_inputs[:, 0] + d_inputs[::-1, 1]).swapaxes(0, 1)[:_EMBEDDING]
        flat_ids = symbols.T.ravel()
        return float(loss), {
            "embedding": np.stack(
                [np.bincount(flat_ids, d.ravel(), N_SYMBOLS) for d in d_embeds]
            ),
            "input": (d_input_proj @ inputs.mT).sum(axis=0),
            "recurrent": (d_hidden_proj.reshape(-1, *shape) @ prev_states.mT).sum(
                axis=0
            ),
            "output": (d_logits @ states.mT).sum(axis=0),
            "output_bias": d_logits[:, 0].sum(axis=(0, 2))[:, None],
        }

    def _inputs(self, symbols: np.ndarray) -> np.ndarray:
        table = np.pad(self.weights["embedding"], ((0, 1), (0, 0)), constant_values=1)
        return (
            np.ascontiguousarray(table.T)
            .take(_stack_bidirectional(symbols.T), axis=0)
            .mT
        )

    def _steps(self, inputs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, update/reset gates, candidate and its hidden projection."""
        state = np.zeros((2, _UNITS, inputs.shape[-1]), inputs.dtype)
        for x in inputs:
            input_proj = self.weights["input"] @ x
            hidden_proj = self.weights["recurrent"] @ state
            # Compute sigmoid(2 * sum) via tanh, which is faster.
            gates = np.tanh(input_proj[:, _GATES] + hidden_proj[:, _GATES])
            gates *= 0.5
            gates += 0.5
            candidate = gates[:, _UNITS:] * hidden_proj[:, _CANDIDATE]
            candidate += input_proj[:, _CANDIDATE]
            np.tanh(candidate, out=candidate)
            state = state + gates[:, :_UNITS] * (candidate - state)
            yield state, gates, candidate, hidden_proj[:, _CANDIDATE]

    def _softmax(self, direction_logits: np.ndarray) -> np.ndarray:
        logits = (
            direction_logits[:, 0]
            + direction_logits[::-1, 1]
            + self.weights["output_bias"]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)
