"""Document language identification with a byte-level recurrent network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from devpulse.llm import tasks
from devpulse.llm.byte_gru import CHUNK_BYTES, ByteGru
from devpulse.llm.texts import Texts
from devpulse.llm.training import TrainingLimits, collect_training_sample

UNDETERMINED = "und"


def fit_language_model(
    docs: DataFrame, limits: TrainingLimits = TrainingLimits(), seed: int = 0
) -> ByteGru:
    """Train a classifier to predict `lang` from a sample of the documents, subject to `limits`.

    Rows with no id, language or letters are ignored. If no rows remain, the model has no labels.
    """
    labels = docs.filter(_has_letter()).select("doc_id", col("lang").alias("label"))
    sample = collect_training_sample(docs, labels, CHUNK_BYTES, limits)
    rng = np.random.default_rng(seed)
    model = ByteGru.untrained(sample.labels, rng)
    if len(sample.labels) > 1:
        model.fit(sample, limits.steps, rng)
    return model


def identify_languages(docs: DataFrame, model: ByteGru) -> DataFrame:
    """Add `lang_pred` and `score`, that language's mean probability over all bytes of the text.

    Each row is classified independently from its full text, without a shuffle. Ties go to the
    lexicographically first language. Null texts and texts without letters get `und` with score 0,
    as do all texts if the model has no labels. Empty input returns no rows.
    """
    if not model.labels:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    def predict_language(column: pa.Array) -> pa.Array:
        probs = model.probabilities(Texts.of(column))
        langs = pa.array(model.labels).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [langs, probs.max(axis=1).clip(0, 1)], ["lang", "score"]
        )

    prediction = tasks.make_text_udf(
        docs.sparkSession, predict_language, "lang string, score double"
    )("text")
    return docs.withColumns(
        {
            "lang_pred": when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
