"""Byte-level substring deduplication using partitioned suffix arrays.

A large corpus's suffix array does not fit on one machine, so Spark co-locates equal substrings:

1. Short substrings are sampled by content. A unique sample rules out every long substring that
   contains it, leaving only the candidate passages that may contain repeats.
2. Each long substring in those passages gets an anchor (minimizer): the minimum hash of its short
   substrings. Equal substrings have equal anchors. Consecutive substrings with the same anchor form
   a segment, and identical segments are deduplicated.
3. Segments are sorted by anchor, and `burrows_wheeler` indexes a few whole anchor groups at a time.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, inline, sha2, struct, unhex

from devpulse.llm import arrays, burrows_wheeler, tasks
from devpulse.llm.corpus import select_texts_with_id
from devpulse.llm.lookups import join_by_id
from devpulse.llm.repeats import HashedSpans, repeated_spans
from devpulse.llm.texts import Texts
from devpulse.operators.joins import skew_join

_SEGMENTS_SCHEMA = "anchor long, doc_id long, start int, size int, text binary"
_START_SPANS_SCHEMA = "doc_id long, start int, stop int"
_DEDUP_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, removed_spans {tasks.SPANS_TYPE}, kept_bytes binary"
)

_MAX_LENGTH = 1 << 16
# Target index size, small enough for its arrays to stay in the CPU cache.
_INDEX_BYTES = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, max_anchor_bytes: int = 3 << 19
) -> DataFrame:
    """Remove every substring of `min_length` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes, and substrings never cross document boundaries. All
    occurrences are removed, including overlapping ones. Adds `n_bytes`, `n_removed`, the merged
    `removed_spans` and `kept_bytes`, which is binary because a removal can split a character.

    An anchor with more than `max_anchor_bytes` of distinct segments is a hot key, too large for one
    index. Its substrings are distributed individually and matched by fingerprint, which gives the
    same result.

    Null texts are treated as empty. Duplicate rows count as repeats. Rows that share an id have the
    same positions removed, and rows with a null id are neither compared nor modified. Empty input
    returns no rows.
    """
    if not 1 <= min_length <= _MAX_LENGTH:
        raise ValueError(
            f"The length must be from 1 to {_MAX_LENGTH}, got {min_length}"
        )
    if max_anchor_bytes + _INDEX_BYTES > burrows_wheeler.MAX_SYMBOLS:
        raise ValueError(
            f"{max_anchor_bytes} bytes of one anchor do not fit in an index"
        )
    texts = select_texts_with_id(docs)
    candidate_spans = tasks.checkpoint_step(_find_candidate_spans(texts, min_length))
    segments_df = tasks.map_slices(
        join_by_id(texts, candidate_spans.rows),
        partial(_split_into_segments, min_length),
        _SEGMENTS_SCHEMA,
    )
    segments = tasks.checkpoint_step(
        segments_df.withColumn("digest", unhex(sha2("text", 256)))
    )
    candidate_spans.discard()
    starts = _find_repeat_starts(segments.rows, min_length, max_anchor_bytes)
    spans = collect_list(struct("start", "stop")).alias("removed_spans")
    starts_by_doc = tasks.checkpoint_step(starts.groupBy("doc_id").agg(spans))
    segments.discard()

    docs_with_spans = join_by_id(docs.drop("removed_spans"), starts_by_doc.rows, "left")
    dedup_udf = tasks.make_text_udf(
        docs.sparkSession, partial(_remove_substrings, min_length), _DEDUP_RESULT_SCHEMA
    )
    return tasks.expand_struct(docs_with_spans, dedup_udf("text", "removed_spans"))


def _sample_length(min_length: int) -> int:
    return -(-min_length // 8)


def _find_candidate_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Find spans that are long enough for a repeat and in which no unique sample starts."""
    sample_length = _sample_length(min_length)
    min_span = min_length - sample_length + 1
    n_samples = tasks.total_bytes(texts) // sample_length
    sampler = partial(_sample_substrings, sample_length, min_span)
    return repeated_spans(texts, sampler, n_samples, min_span, sieve=True)


def _sample_substrings(short: int, min_span: int, batch: pa.RecordBatch) -> HashedSpans:
    """Sample about 1 in `short` substrings of that length, with spans up to the adjacent samples."""
    texts = Texts.of(batch["text"])
    row_starts = texts.offsets[:-1]
    row_stops = np.maximum(texts.offsets[1:] - short + 1, row_starts)
    positions = np.flatnonzero(
        texts.grams(short) * arrays.GOLDEN_GAMMA <= np.iinfo(np.uint64).max // short
    )
    row = np.searchsorted(texts.offsets, positions, "right") - 1
    positions, row = (
        positions[positions < row_stops[row]],
        row[positions < row_stops[row]],
    )

    # A text with n samples has n + 1 gaps, so sample i lies between gaps i + row and i + row + 1.
    gap_starts = np.sort(np.append(row_starts, positions + 1))
    gap_stops = np.sort(np.append(row_stops, positions))
    gap_rows = np.sort(np.append(np.arange(len(batch)), row))
    preceding_gaps = np.arange(len(positions)) + row
    # A long gap has no sample to rule it out, so emit it twice to make it count as repeated.
    long_gaps = np.repeat(np.flatnonzero(gap_stops - gap_starts >= min_span), 2)
    first_gaps = np.append(preceding_gaps, long_gaps)
    last_gaps = np.append(preceding_gaps + 1, long_gaps)
    hashes = np.append(
        texts.hashes(positions, np.full(len(positions), short)),
        np.zeros(len(long_gaps), np.uint64),
    )
    row = gap_rows[first_gaps]
    return HashedSpans(
        hashes,
        arrays.mix64(hashes),
        batch["doc_id"].to_numpy()[row],
        gap_starts[first_gaps] - row_starts[row],
        gap_stops[last_gaps] - row_starts[row],
    )


def _split_into_segments(min_length: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Split candidate passages so each substring of `min_length` bytes is in exactly one segment."""
    sample_length = _sample_length(min_length)
    texts = Texts.of(batch["text"])
    row, span_starts, span_stops = tasks.to_absolute_spans(
        batch["spans"], texts.offsets
    )
    span_stops = np.minimum(span_stops + sample_length - 1, texts.offsets[row + 1])
    passages = Texts.of(
        pa.array(texts.cut_out(span_starts, span_stops), pa.large_binary())
    )
    passage_ids, positions = _enumerate_substrings(passages, min_length)
    anchors = arrays.window_minima(
        passages.gram_hashes(sample_length), min_length - sample_length + 1
    )[positions]

    # Periodic text produces long runs of one anchor, so also split every `min_length` substrings.
    run_offsets = arrays.run_offsets(passage_ids, anchors)
    segments_per_run = -(-np.diff(run_offsets) // min_length)
    first_indices = np.repeat(
        run_offsets[:-1], segments_per_run
    ) + min_length * arrays.concat_ranges(0, segments_per_run)
    sizes = np.diff(first_indices, append=len(positions)) + min_length - 1
    passage_ids = passage_ids[first_indices]
    positions = positions[first_indices]
    starts = (
        positions
        - passages.offsets[passage_ids]
        + (span_starts - texts.offsets[row])[passage_ids]
    )
    return pa.record_batch(
        {
            "anchor": anchors[first_indices].view(np.int64),
            "doc_id": batch["doc_id"].take(row[passage_ids]),
            "start": starts.astype(np.int32),
            "size": sizes.astype(np.int32),
            "text": pa.array(
                passages.cut_out(positions, positions + sizes), pa.binary()
            ),
        }
    )


def _find_repeat_starts(
    pieces: DataFrame, min_length: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the document spans in which repeated substrings start."""
    segment_counts = tasks.checkpoint_step(
        pieces.groupBy("anchor", "digest", "size").count()
    ).rows
    anchor_sizes = segment_counts.groupBy("anchor").agg(
        F.sum(col("size") + 1).alias("load")
    )
    hot_anchors = tasks.checkpoint_step(
        anchor_sizes.filter(col("load") > max_anchor_bytes).select("anchor")
    )

    duplicate_segments = skew_join(
        pieces.drop("text"),
        segment_counts.filter(col("count") > 1).select("digest"),
        "digest",
        "left_semi",
    )
    last_start = col("start") + col("size") - min_length
    repeat_starts = duplicate_segments.select(
        "doc_id", "start", (last_start + 1).alias("stop")
    )

    # Duplicate segments are already fully repeated. Index one copy so other segments can match it.
    distinct_segments = pieces.groupBy("anchor", "text").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
        (count("*") == 1).alias("single"),
    )
    if hot_anchors.count:
        hot_segments = tasks.checkpoint_step(
            skew_join(distinct_segments, hot_anchors.rows, "anchor", "left_semi")
        ).rows
        spans = repeated_spans(
            hot_segments,
            partial(_fingerprint_substrings, min_length),
            tasks.total_bytes(hot_segments),
        )
        repeat_starts = repeat_starts.unionByName(
            spans.select("doc_id", inline("spans"))
        )
        distinct_segments = skew_join(
            distinct_segments, hot_anchors.rows, "anchor", "left_anti"
        )
    sorted_segments = distinct_segments.repartition("anchor").sortWithinPartitions(
        "anchor"
    )
    index_matches = sorted_segments.mapInArrow(
        lambda batches: (
            _find_repeats_in_segments(min_length, batch)
            for batch in _batch_by_anchor(batches)
        ),
        _START_SPANS_SCHEMA,
    )
    return repeat_starts.unionByName(tasks.checkpoint_step(index_matches).rows)


def _batch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted segments into index-sized batches without splitting an anchor group."""
    pending: list[pa.RecordBatch] = []
    for batch in tasks.slice_batches(batches, "text"):
        segments = pa.concat_batches([*pending, batch])
        anchor_offsets = arrays.run_offsets(segments["anchor"].to_numpy())
        anchor_sizes = np.diff(
            arrays.sizes_to_offsets(Texts.of(segments["text"]).sizes + 1)[
                anchor_offsets
            ]
        )
        slices = arrays.batch_slices(anchor_sizes, _INDEX_BYTES)
        index_batches = [
            segments[anchor_offsets[part.start] : anchor_offsets[part.stop]]
            for part in slices
        ]
        yield from index_batches[:-1]
        pending = index_batches[-1:]
    yield from pending


def _find_repeats_in_segments(
    min_length: int, pieces: pa.RecordBatch
) -> pa.RecordBatch:
    texts = Texts.of(pieces["text"])
    segment_ids, positions = _enumerate_substrings(texts, min_length)
    repeat_mask = (
        burrows_wheeler.mark_repeat_starts(texts, min_length)[positions]
        & _is_single(pieces)[segment_ids]
    )
    doc_id, starts = _to_document_offsets(
        pieces, texts, segment_ids[repeat_mask], positions[repeat_mask]
    )
    doc_id, starts, stops = arrays.union_by_segment(doc_id, starts, starts + 1)
    return pa.record_batch(
        {
            "doc_id": doc_id,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _fingerprint_substrings(min_length: int, pieces: pa.RecordBatch) -> HashedSpans:
    texts = Texts.of(pieces["text"])
    segment_ids, positions = _enumerate_substrings(texts, min_length)
    fingerprint, partition_hash = (
        texts.gram_hashes(min_length, seed)[positions] for seed in (0, 1)
    )
    doc_id, starts = _to_document_offsets(pieces, texts, segment_ids, positions)
    return HashedSpans(
        fingerprint,
        partition_hash,
        doc_id,
        starts,
        starts + _is_single(pieces)[segment_ids],
    )


def _enumerate_substrings(
    texts: Texts, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of every substring of `min_length` bytes."""
    counts = np.maximum(texts.sizes - min_length + 1, 0)
    return arrays.segment_ids(counts), arrays.concat_ranges(texts.offsets[:-1], counts)


def _to_document_offsets(
    pieces: pa.RecordBatch, texts: Texts, segment_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shifts = pieces["start"].to_numpy() - texts.offsets[:-1]
    return pieces["doc_id"].to_numpy()[segment_ids], positions + shifts[segment_ids]


def _is_single(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["single"].to_numpy(zero_copy_only=False)


def _remove_substrings(
    min_length: int, column: pa.Array, string_starts: pa.Array
) -> pa.Array:
    texts = Texts.of(column)
    row, starts, stops = tasks.flatten_spans(string_starts)
    spans, n_removed, removed_mask = tasks.compute_span_coverage(
        texts.offsets, row, starts, stops + min_length - 1
    )
    return pa.StructArray.from_arrays(
        [texts.sizes, n_removed, spans, texts.keeping(~removed_mask)],
        ["n_bytes", "n_removed", "removed_spans", "kept_bytes"],
    )
