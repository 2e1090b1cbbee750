"""Bounded sampling of labelled chunks and an Adam optimiser for training small networks."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64

from devpulse.llm import arrays, tasks
from devpulse.llm.chunks import chunk_texts
from devpulse.llm.corpus import select_texts_with_id
from devpulse.llm.texts import Texts
from devpulse.operators.ranking import top_k_per_group

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on sample size and steps. The defaults keep the sample under 70 MB for any corpus.

    Documents are sampled by a hash of their id, and chunks are evenly spaced within each document.
    """

    docs_per_label: int = 1000
    docs_in_all: int = 16_000
    chunks_per_doc: int = 16
    steps: int = 500


@dataclass(frozen=True)
class TrainingSample:
    """Training chunks grouped by document, with documents grouped by label."""

    labels: list
    label_offsets: np.ndarray
    doc_offsets: np.ndarray
    symbols: np.ndarray

    def draw(
        self, rng: np.random.Generator, n_docs: int, n_chunks: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a mini-batch of document chunks and label indices, choosing labels uniformly."""
        label_indices = rng.integers(len(self.labels), size=n_docs)
        doc_indices = rng.integers(
            self.label_offsets[label_indices], self.label_offsets[label_indices + 1]
        )[:, None]
        chunk_indices = rng.integers(
            self.doc_offsets[doc_indices],
            self.doc_offsets[doc_indices + 1],
            (n_docs, n_chunks),
        )
        return self.symbols[chunk_indices], label_indices


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, width: int, limits: TrainingLimits
) -> TrainingSample:
    """Collect chunks from a sample of documents with a (doc_id, label), without shuffling full texts."""

    def sample_chunks(column: pa.Array) -> pa.Array:
        chunks = chunk_texts(Texts.of(column), width)
        counts = np.diff(chunks.offsets)
        n_sampled = np.minimum(counts, limits.chunks_per_doc)
        doc_indices = arrays.segment_ids(n_sampled)
        chunk_indices = (
            chunks.offsets[doc_indices]
            + arrays.concat_ranges(0, n_sampled)
            * counts[doc_indices]
            // n_sampled[doc_indices]
        )
        symbols = chunks.symbols[chunk_indices].view(np.int16).ravel()
        return tasks.build_list_column(
            arrays.sizes_to_offsets(n_sampled * width), symbols
        )

    sample_chunks_udf = tasks.make_text_udf(
        docs.sparkSession, sample_chunks, "array<smallint>"
    )
    sample_table = (
        select_texts_with_id(docs)
        .join(broadcast(_sample_documents_by_label(labels.dropna(), limits)), "doc_id")
        .groupBy("label", "doc_id")
        .agg(F.min(sample_chunks_udf("text")).alias("symbols"))
        .toArrow()
        .sort_by([("label", "ascending"), ("doc_id", "ascending")])
    )
    doc_labels = sample_table["label"].to_numpy()
    symbols = sample_table["symbols"].combine_chunks()
    label_offsets = arrays.run_offsets(doc_labels)
    return TrainingSample(
        doc_labels[label_offsets[:-1]].tolist(),
        label_offsets,
        arrays.sizes_to_offsets(tasks.list_sizes(symbols) // width),
        symbols.flatten().to_numpy().reshape(-1, width),
    )


def optimize_with_adam(
    weights: Weights,
    compute_gradients: Callable[[], Weights],
    steps: int,
    learning_rate: float,
) -> None:
    """Run Adam (Kingma and Ba, 2015) in place, with gradient clipping and learning rate decay."""
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        grads = compute_gradients()
        grad_norm = sum(float(np.square(grad).sum()) for grad in grads.values()) ** 0.5
        step_size = learning_rate * min(1, 2 * (1 - (step - 1) / steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in grads.items():
            grad = grad / max(grad_norm, 1)
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )


def normal(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    """Sample initial weights from a zero-mean normal distribution."""
    return rng.normal(0, scale, shape).astype(np.float32)


def _sample_documents_by_label(labels: DataFrame, limits: TrainingLimits) -> DataFrame:
    """Select the documents with the lowest id hashes per label, up to `docs_in_all` in total.

    A document's rank is estimated from its hash and its label's size. This filters out most rows
    before the shuffle, so no single task has to process an entire label.
    """
    label_counts = labels.groupBy("label").count().orderBy(desc("count"), "label")
    estimated_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * col("count")
    sort_keys = [estimated_rank, col("doc_id")]
    candidates = (
        labels.join(broadcast(label_counts.limit(limits.docs_in_all)), "label")
        .filter(estimated_rank < 2 * limits.docs_per_label + 30)
        .orderBy(*sort_keys, "label")
        .limit(limits.docs_in_all)
    )
    return top_k_per_group(
        candidates, ["label"], sort_keys, limits.docs_per_label, "rank"
    )
