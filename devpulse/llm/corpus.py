"""Corpus table access and the conventions shared by all document operators.

Documents have an integer `doc_id` and a `text`. Null text is treated as empty. An output column
replaces any input column of the same name; other input columns never cause name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Estimate used to size workloads before word counts are available.
BYTES_PER_WORD = 6


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, benchmark, embeddings or conversations."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, dropping rows with a null id as they cannot be compared to others."""
    return docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout that no model trains on, based only on doc_id."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
