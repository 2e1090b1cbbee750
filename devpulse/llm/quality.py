"""Document quality scoring with a byte-level convolutional network."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from devpulse.llm import tasks
from devpulse.llm.byte_cnn import CHUNK_BYTES, ByteCnn
from devpulse.llm.texts import Texts
from devpulse.llm.training import TrainingLimits, collect_training_sample

QUALITY_THRESHOLD = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    seed: int = 0,
) -> ByteCnn:
    """Train on a sample of the documents in `labels` (doc_id, quality 0 or 1), subject to `limits`.

    The class prior is estimated from all labels. Null or invalid labels, and labels for missing
    documents, are ignored. Unless both classes are present, every text scores the smoothed prior,
    which is 0.5 if there are no labels.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(valid_labels.groupBy("label").count().collect())
    rng = np.random.default_rng(seed)
    model = ByteCnn.untrained(rng)
    if len(class_counts) == 2:
        model.fit(
            collect_training_sample(docs, valid_labels, CHUNK_BYTES, limits),
            limits.steps,
            rng,
        )
    model.weights["output_bias"] += math.log(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )
    return model


def score_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Add `score` (probability of high quality) and `predicted` (1 if score >= threshold, else 0).

    Each row is scored independently from its full text, without a shuffle. Null texts are treated
    as empty strings. Empty input returns no rows.
    """
    score = _score(docs, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_high_quality(
    docs: DataFrame, model: ByteCnn, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose quality score is at least `threshold`, unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: ByteCnn) -> Column:
    def predict_proba(column: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(Texts.of(column)))

    return tasks.make_text_udf(docs.sparkSession, predict_proba, "double")("text")
