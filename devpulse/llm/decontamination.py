"""Detect benchmark contamination in training text, including edited copies.

Rare word n-grams are the seeds used to join document passages to benchmark items. Each passage is
then scored by Smith-Waterman alignment, which tolerates substituted, inserted and deleted words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    floor,
    greatest,
    lit,
    median,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
)

from devpulse.llm import alignment, arrays, tasks
from devpulse.llm.corpus import select_texts_with_id
from devpulse.llm.lookups import join_by_id
from devpulse.llm.texts import Texts, Words
from devpulse.operators.joins import skew_join

_ITEM_SCHEMA = "item_id long, words array<long>, seeds array<long>"
_HIT_SCHEMA = "doc_id long, at int, seed long, context int"
_MATCH_SCHEMA = "doc_id long, item_id long, score double, start int, stop int"

# Cap the benchmark n-gram filter at 32 MB, regardless of benchmark size.
_MAX_FILTER_BITS = 1 << 28


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 3,
    max_spread: int = 32,
) -> DataFrame:
    """Find document passages that match a benchmark (item_id, text) row.

    Returns doc_id, item_id, score, and the start and stop word offsets. Words are lowercased
    alphanumeric runs. `score` is the alignment score normalized by that of an exact copy, so 0.5
    means half an item, or a full item with every third word changed.

    An n-gram's spread is its number of distinct contexts in the corpus times the number of items
    containing it. Boilerplate has a high spread; a leak does not, however often it is duplicated.
    Seeds are the n-grams with a spread of at most `max_spread`, and always include the rarer half
    of each item's n-grams that occur in the corpus.

    Null or empty texts and items shorter than a seed never match. Benchmark items are deduplicated
    but documents are not, and documents with a null id are skipped. The result is empty if either
    input is empty.
    """
    if not 0 < min_score <= 1 or seed_words < 1:
        raise ValueError(
            "The score must be above 0 and at most 1, and a seed needs a word"
        )
    texts = select_texts_with_id(docs)
    distinct_items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    hashed = tasks.map_slices(
        distinct_items, partial(_hash_items, seed_words), _ITEM_SCHEMA
    )
    items = tasks.checkpoint_step(
        hashed.withColumn("item", monotonically_increasing_id())
    ).rows
    ngrams = items.select(
        "item", size("words").alias("size"), posexplode("seeds").alias("offset", "seed")
    )
    find_hits = partial(_find_ngram_hits, seed_words, _build_ngram_filter(ngrams))
    hits = tasks.checkpoint_step(tasks.map_slices(texts, find_hits, _HIT_SCHEMA))

    # Bucket hits by alignment diagonal, so hits within one item length share a passage.
    diagonal_bucket = floor((col("at") - col("offset")) / col("size"))
    passages = (
        skew_join(hits.rows, _select_seed_ngrams(ngrams, hits.rows, max_spread), "seed")
        .groupBy("doc_id", "item")
        .agg(collect_set(diagonal_bucket).alias("blocks"))
    )
    candidates = tasks.checkpoint_step(
        skew_join(passages, items, "item")
        .groupBy("doc_id")
        .agg(collect_list(struct("item_id", "words", "blocks")).alias("candidates"))
    )
    matches = tasks.checkpoint_step(
        tasks.map_slices(
            join_by_id(texts, candidates.rows),
            partial(_align_candidates, min_score),
            _MATCH_SCHEMA,
        )
    )
    hits.discard()
    candidates.discard()
    return matches.rows


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Add `contaminated`, the leaked `item_ids`, and the highest `leak_score` (0 if no match)."""
    matches_by_doc = find_leaks(docs, benchmark, min_score).groupBy("doc_id")
    leaks = matches_by_doc.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("score").alias("leak_score"),
    )
    leak_cols = {
        "contaminated": col("leak_score").isNotNull(),
        "item_ids": coalesce("item_ids", array().cast("array<long>")),
        "leak_score": coalesce("leak_score", lit(0.0)),
    }
    return join_by_id(
        docs.drop(*leak_cols), tasks.checkpoint_step(leaks).rows, "left"
    ).withColumns(leak_cols)


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, leaving all other rows unchanged."""
    return join_by_id(docs, find_leaks(docs, benchmark, min_score), "left_anti")


def _tokenize_words(column: pa.Array) -> Words:
    """Tokenize texts into lowercase words.

    All non-ASCII characters count as letters, except Latin-1, general and CJK punctuation.
    """
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    in_word = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    lead_idx = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_idx].astype(np.uint16) << 8 | data[lead_idx + 1]
    in_word[lead_idx[data[lead_idx] == 0xC2, None] + np.arange(2)] = False
    in_word[
        lead_idx[np.isin(prefixes, [0xE280, 0xE281, 0xE380]), None] + np.arange(3)
    ] = False
    return texts.words(in_word)


def _hash_items(seed_words: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = _tokenize_words(batch["text"])
    hashes, (rows, starts) = words.hashes(), words.windows(seed_words)
    seeds = arrays.window_hashes(hashes, seed_words)[starts].view(np.int64)
    return pa.record_batch(
        {
            "item_id": batch["item_id"],
            "words": tasks.build_list_column(words.offsets, hashes.view(np.int64)),
            "seeds": tasks.build_list_column(
                np.searchsorted(rows, np.arange(len(batch) + 1)), seeds
            ),
        }
    )


def _build_ngram_filter(ngrams: DataFrame) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of the n-grams.

    A saturated filter only passes more false positives to the exact join.
    """
    n_bits = min(1 << (ngrams.count().bit_length() + 10), _MAX_FILTER_BITS)
    bit_idx = col("seed").bitwiseAND(n_bits - 1)
    slot_masks = (
        ngrams.groupBy(shiftright(bit_idx, 6).alias("slot"))
        .agg(bit_or(expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _find_ngram_hits(
    seed_words: int, known: Broadcast, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the n-grams that pass the filter, each with a context hash of its adjacent words."""
    words = _tokenize_words(batch["text"])
    hashes, (rows, starts) = words.hashes(), words.windows(seed_words)
    seeds = arrays.window_hashes(hashes, seed_words)[starts].view(np.int64)
    bit_idx = seeds & (8 * len(known.value) - 1)
    hit_idx = np.flatnonzero(known.value[bit_idx >> 3] >> (bit_idx & 7) & 1)
    rows, starts = rows[hit_idx], starts[hit_idx]
    prev_hashes = hashes[starts - 1] * (starts > words.offsets[rows])
    stops = starts + seed_words
    next_hashes = hashes.take(stops, mode="clip") * (stops < words.offsets[rows + 1])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "at": (starts - words.offsets[rows]).astype(np.int32),
            "seed": seeds[hit_idx],
            "context": (prev_hashes * arrays.GOLDEN_GAMMA + next_hashes).astype(
                np.int32
            ),
        }
    )


def _select_seed_ngrams(
    ngrams: DataFrame, hits: DataFrame, max_spread: int
) -> DataFrame:
    """Select n-grams with a spread up to `max_spread` or the item's median, whichever is higher."""
    context_counts = hits.groupBy("seed").agg(
        count_distinct("context").alias("n_contexts")
    )
    item_counts = ngrams.groupBy("seed").agg(count_distinct("item").alias("n_items"))
    spread = (col("n_contexts") * col("n_items")).alias("spread")
    scored = skew_join(
        ngrams, context_counts.join(item_counts, "seed").select("seed", spread), "seed"
    )
    limit = greatest(median("spread").over(Window.partitionBy("item")), lit(max_spread))
    return scored.withColumn("limit", limit).filter(col("spread") <= col("limit"))


def _align_candidates(min_score: float, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Align each candidate item with the passages around its seeds."""
    words = _tokenize_words(batch["text"])
    candidates = batch["candidates"].flatten()
    hashes = words.hashes().view(np.int64)
    rows = arrays.segment_ids(tasks.list_sizes(batch["candidates"]))
    # Upper bound on the gaps in any alignment that reaches min_score, in item lengths.
    max_gap = int(np.ceil((1 - min_score) * alignment.MATCH / -alignment.GAP))
    queries, passages, passage_info = [], [], []
    for candidate_idx, (row, candidate) in enumerate(zip(rows, candidates)):
        item, blocks = (
            candidate[name].values.to_numpy() for name in ("words", "blocks")
        )
        doc_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
        spans = np.column_stack(
            arrays.union(blocks - max_gap, blocks + 2 + max_gap)
        ) * len(item)
        for start, stop in spans.clip(0).tolist():
            queries.append(item)
            passages.append(doc_hashes[start:stop])
            passage_info.append((candidate_idx, start, len(item)))
    raw_scores, starts, stops = alignment.align(queries, passages)
    candidate_idx, passage_offsets, item_sizes = np.array(passage_info).T
    scores = raw_scores / (alignment.MATCH * item_sizes)
    columns = {
        "doc_id": batch["doc_id"].take(rows[candidate_idx]),
        "item_id": candidates.field("item_id").take(candidate_idx),
        "score": scores,
        "start": (starts + passage_offsets).astype(np.int32),
        "stop": (stops + passage_offsets).astype(np.int32),
    }
    return pa.record_batch(columns).filter(scores >= min_score)
