"""Queries that run each operator on a corpus directory, reducing texts and token ids to digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from devpulse.llm import bpe
from devpulse.llm.chat import format_chats
from devpulse.llm.chat_digests import digest_chats
from devpulse.llm.corpus import is_held_out, read_table
from devpulse.llm.decontamination import flag_leaks
from devpulse.llm.embedding_dedup import find_embedding_duplicates
from devpulse.llm.language_id import fit_language_model, identify_languages
from devpulse.llm.near_dedup import cluster_near_duplicates
from devpulse.llm.quality import fit_quality_model, score_quality
from devpulse.llm.reply_trees import turns_to_messages
from devpulse.llm.substring_dedup import remove_repeated_windows
from devpulse.llm.suffix_dedup import remove_repeated_bytes
from devpulse.llm.token_files import read_token_store, write_token_store
from devpulse.sources.workspace import Workspace

END_OF_DOCUMENT_ID = 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), decoded=True)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and return word counts and a digest per document."""
    deduplicated = remove_repeated_windows(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~is_held_out())))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as chats and return digests of the parsed output."""
    return digest_chats(format_chats(turns_to_messages(turns)))


def deduplicate_byte_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return counts and a digest per document."""
    deduplicated = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_length=400
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing verbatim or edited benchmark items, and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_leaks(docs, benchmark).select(
        "doc_id", "contaminated", "leak_score", "item_ids"
    )


def find_near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine similarity >= 0.93) and its cluster."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    workspace = Workspace(spark, "tokens")
    workspace.remove_at_exit()
    docs = read_table(spark, data_dir, "documents")
    write_token_store(docs, workspace / "store", END_OF_DOCUMENT_ID)
    stored = read_token_store(spark, workspace / "store")
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )
