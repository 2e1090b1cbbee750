"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. Its output is checkpointed as Parquet in the shared directory and
read back by the next stage, so losing an executor recomputes at most part of one stage.

Every stage except the last returns exactly the `documents` columns. Edge-case rows are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from devpulse.llm import bpe, tasks
from devpulse.llm.corpus import DOCUMENT_COLUMNS, is_held_out, read_table
from devpulse.llm.decontamination import drop_leaks
from devpulse.llm.near_dedup import drop_near_duplicates
from devpulse.llm.quality import fit_quality_model, filter_high_quality
from devpulse.llm.substring_dedup import remove_repeated_windows


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = fit_quality_model(read_table(spark, sf_dir, "documents"), train_labels)
    return filter_high_quality(docs.select(*DOCUMENT_COLUMNS), model)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word spans and drop documents whose words were all removed."""
    has_removed_words = col("n_removed") > 0
    n_chars = when(has_removed_words, length("kept_text")).otherwise(col("n_chars"))
    return (
        remove_repeated_windows(docs.select(*DOCUMENT_COLUMNS))
        .filter(~has_removed_words | (col("n_removed") < col("n_words")))
        .withColumns({"text": col("kept_text"), "n_chars": n_chars})
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited benchmark item."""
    return drop_leaks(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with BPE, returning `doc_id`, token `ids` and `n_tokens`."""
    return bpe.encode(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, deleting each checkpoint once the next stage completes."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = tasks.checkpoint_step(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
