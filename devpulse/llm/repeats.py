"""Find duplicate spans across a corpus by fingerprint."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from devpulse.llm import arrays, buckets, tasks

_REPEATED_SPANS_SCHEMA = f"doc_id long, spans {tasks.SPANS_TYPE}"
# Sentinel fingerprint for records already known to be duplicates.
_CONFIRMED_DUPLICATE = 0
_CACHE_SLOTS = 1 << 20


class HashedSpans(NamedTuple):
    """Document spans. Two match if both `fingerprint` and `route` (partition hash) are equal."""

    fingerprint: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def repeated_spans(
    rows: DataFrame,
    sight: Callable[[pa.RecordBatch], HashedSpans],
    n_sightings: int,
    min_span: int = 1,
    sieve: bool = False,
) -> DataFrame:
    """Return doc_id and `spans`, the union of each document's spans that are duplicated anywhere.

    `sight` extracts hashed spans from a batch with a `text` column, and `n_sightings` estimates the
    total span count. Spans shorter than `min_span` are dropped, as are documents with no spans.

    Duplicates within a batch are resolved map-side and cached, and only one representative is
    shuffled by fingerprint, so even the hottest key costs about one record per task. The route hash
    selects a bounded-size bucket, keeping the false positive rate near 1e-13 at any corpus size.
    `sieve` truncates fingerprints to 32 bits, raising that rate to one in several thousand.
    """
    n_buckets = buckets.bucket_count(rows.sparkSession, n_sightings)
    span_fields = [("doc_id", "<i8"), ("start", "<u4"), ("size", "<u4")]
    span_dtype = np.dtype(span_fields)
    shuffle_dtype = np.dtype([("fingerprint", "<u4" if sieve else "<u8"), *span_fields])

    def emit_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        duplicate_cache = np.zeros(_CACHE_SLOTS, np.uint64)
        for batch in tasks.slice_batches(batches, "text"):
            yield buckets.pack(
                *_build_shuffle_records(sight(batch), duplicate_cache, shuffle_dtype),
                n_buckets,
            )

    def find_duplicates(records: np.ndarray) -> pa.RecordBatch:
        counts, _ = arrays.count_by_key(records["fingerprint"].astype(np.uint64))
        records = records.compress(
            (counts > 1) | (records["fingerprint"] == _CONFIRMED_DUPLICATE)
        )
        duplicates = buckets.make_records(
            span_dtype,
            len(records),
            **{name: records[name] for name in span_dtype.names},
        )
        return buckets.pack(duplicates, arrays.mix64(duplicates["doc_id"]), n_buckets)

    def merge_spans(duplicates: np.ndarray) -> pa.RecordBatch:
        starts = duplicates["start"]
        doc_id, starts, stops = arrays.union_by_segment(
            duplicates["doc_id"], starts, starts + duplicates["size"]
        )
        meets_min_span = stops - starts >= min_span
        offsets = arrays.run_offsets(doc_id[meets_min_span])
        spans = tasks.build_span_column(
            offsets, starts[meets_min_span], stops[meets_min_span]
        )
        return pa.record_batch(
            {"doc_id": doc_id[meets_min_span][offsets[:-1]], "spans": spans}
        )

    tasks.prepare_session(rows.sparkSession)
    by_fingerprint = rows.mapInArrow(emit_fingerprints, buckets.BLOCK_SCHEMA)
    by_document = buckets.map_buckets(
        by_fingerprint, n_buckets, shuffle_dtype, find_duplicates, buckets.BLOCK_SCHEMA
    )
    return buckets.map_buckets(
        by_document, n_buckets, span_dtype, merge_spans, _REPEATED_SPANS_SCHEMA
    )


def _build_shuffle_records(
    spans: HashedSpans, duplicate_cache: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return one record per new fingerprint and per confirmed duplicate span, with route hashes.

    `duplicate_cache` holds this task's known duplicate fingerprints and is updated in place.
    """
    counts, is_first = arrays.count_by_key(spans.fingerprint)
    slots = (spans.route & _CACHE_SLOTS - 1).view(np.int64)
    cache_keys = spans.fingerprint | 1
    is_cached = duplicate_cache[slots] == cache_keys
    duplicate_idx = np.flatnonzero(is_cached | (counts > 1))
    duplicate_cache[slots[duplicate_idx]] = cache_keys[duplicate_idx]
    new_spans = HashedSpans(*(field[is_first & ~is_cached] for field in spans))
    representatives = buckets.make_records(
        dtype,
        len(new_spans.start),
        fingerprint=new_spans.fingerprint | 1,
        doc_id=new_spans.doc_id,
        start=new_spans.start,
        size=new_spans.stop - new_spans.start,
    )
    doc_id, start, stop = arrays.union_by_segment(
        spans.doc_id[duplicate_idx],
        spans.start[duplicate_idx],
        spans.stop[duplicate_idx],
    )
    duplicates = buckets.make_records(
        dtype,
        len(start),
        fingerprint=_CONFIRMED_DUPLICATE,
        doc_id=doc_id,
        start=start,
        size=stop - start,
    )
    return np.concatenate([representatives, duplicates]), np.concatenate(
        [new_spans.route, arrays.mix64(doc_id)]
    )
