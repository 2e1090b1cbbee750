"""TF-IDF weights of word shingles, with exact document frequencies."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, lit, log, struct, when

from devpulse.llm import arrays, buckets, tasks
from devpulse.llm.corpus import BYTES_PER_WORD
from devpulse.llm.texts import Texts
from devpulse.operators.joins import skew_join

# `tf` is the shingle's count in the text; `df` is the record's contribution to document frequency.
_POSTING_DTYPE = np.dtype(
    [("shingle", "<i8"), ("node", "<i8"), ("tf", "<i4"), ("df", "<i4")]
)
_POSTINGS_SCHEMA = "shingle long, node long, tf int, df long"
# Sentinel shingle for the record that holds a text's total shingle count.
_ALL = 0
# Shingles in at least this many texts of one batch or relay are pre-aggregated into one record.
_COMMON_SHINGLE_THRESHOLD = 4


def count_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Build shared-shingle postings from (node, text) rows, for `compute_shingle_weights`.

    Texts are lowercased and split on whitespace. A text with too few words yields a single shingle.
    """
    n_buckets = buckets.bucket_count(
        texts.sparkSession, tasks.total_bytes(texts) // BYTES_PER_WORD
    )
    blocks = tasks.map_slices(
        texts, partial(_build_postings, shingle_words, n_buckets), buckets.BLOCK_SCHEMA
    )
    return buckets.map_buckets(
        blocks,
        n_buckets,
        _POSTING_DTYPE,
        _count_document_frequencies,
        _POSTINGS_SCHEMA,
        _combine_common_counts,
    )


def compute_shingle_weights(postings: DataFrame, n_texts: int) -> DataFrame:
    """Return each node's shared `shingles`, their summed weight `shared`, and its `total` weight.

    The weight is tf * (1 + ln((1 + n) / (1 + df))). Shingles unique to one text count only toward
    the total: they lower its similarity to every other text and never appear in an intersection.
    `n_shared` and `n_total` are the same sums using tf alone.
    """

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + n_texts) / (1 + doc_freq))

    tf, doc_freq = col("tf"), col("df")
    common_freqs = postings.filter(tf == 0).select("shingle", "df").distinct()
    enriched = skew_join(
        postings.filter(doc_freq == 0).drop("df"), common_freqs, "shingle", "left"
    )
    is_shared = col("shingle") != _ALL
    entry = struct("shingle", "df", "tf", (tf * idf(doc_freq)).alias("weight"))
    shared_weight = coalesce(F.sum(tf * idf(doc_freq)), lit(0.0))
    n_unshared = F.sum(when(is_shared, -tf).otherwise(tf))
    return (
        postings.filter((tf > 0) & (doc_freq > 0))
        .unionByName(enriched)
        .groupBy("node")
        .agg(
            collect_list(when(is_shared, entry)).alias("shingles"),
            shared_weight.alias("shared"),
            (shared_weight + n_unshared * idf(lit(1))).alias("total"),
            F.sum(when(is_shared, tf).otherwise(0)).alias("n_shared"),
            F.sum(when(is_shared, 0).otherwise(tf)).alias("n_total"),
        )
    )


def _build_postings(
    shingle_words: int, n_buckets: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build a batch's postings. Those of common shingles have df=0 and can be bucketed by node."""
    words = Texts.of(pc.utf8_lower(batch["text"])).words()
    offsets = arrays.sizes_to_offsets(np.maximum(words.counts, shingle_words))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.diff(offsets) - shingle_words + 1
    shingle = (
        arrays.window_hashes(padded, shingle_words)[
            arrays.concat_ranges(offsets[:-1], counts)
        ]
        | 1
    )
    nodes = batch["node"].to_numpy()
    node = np.repeat(nodes, counts)
    tf, is_first = arrays.count_by_key(shingle + np.repeat(arrays.mix64(nodes), counts))
    postings = buckets.make_records(
        _POSTING_DTYPE,
        is_first.sum(),
        shingle=shingle[is_first],
        node=node[is_first],
        tf=tf[is_first],
        df=1,
    )
    combined, _ = _combine_common_counts(postings)
    node_totals = buckets.make_records(
        _POSTING_DTYPE, len(nodes), shingle=_ALL, node=nodes, tf=counts
    )
    items = np.concatenate([combined, node_totals])
    partition_hash = arrays.mix64(
        np.where(items["df"] > 0, items["shingle"], items["node"])
    )
    return buckets.pack(items, partition_hash, n_buckets)


def _combine_common_counts(items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pre-aggregate each common shingle's df so that only one record has to reach its bucket."""
    contributing_idx = np.flatnonzero(items["df"] > 0)
    doc_freq, is_first = arrays.count_by_key(
        items["shingle"][contributing_idx], items["df"][contributing_idx]
    )
    is_first &= doc_freq >= _COMMON_SHINGLE_THRESHOLD
    first_idx = contributing_idx[is_first]
    partial_sums = buckets.make_records(
        _POSTING_DTYPE,
        len(first_idx),
        shingle=items["shingle"][first_idx],
        df=doc_freq[is_first],
    )
    items["df"][contributing_idx[doc_freq >= _COMMON_SHINGLE_THRESHOLD]] = 0
    posting_idx = np.flatnonzero(items["tf"] > 0)
    source_idx = np.where(items["df"][posting_idx] > 0, posting_idx, buckets.ANYWHERE)
    return np.concatenate([items.take(posting_idx), partial_sums]), np.concatenate(
        [source_idx, first_idx]
    )


def _count_document_frequencies(items: np.ndarray) -> pa.RecordBatch:
    totals, _ = arrays.count_by_key(items["shingle"].copy(), items["df"].copy())
    doc_freq = np.where(items["df"] > 0, totals, 0)
    non_singleton_idx = np.flatnonzero(doc_freq != 1)
    columns = {
        name: items[name][non_singleton_idx] for name in ("shingle", "node", "tf")
    }
    return pa.record_batch(columns | {"df": doc_freq[non_singleton_idx]})
