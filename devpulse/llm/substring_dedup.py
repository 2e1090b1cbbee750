"""Word-level substring deduplication using level-wise window doubling.

A window of words can only repeat if every shorter window inside it also repeats. The first level
compares short windows. Each later level doubles the length of the repeated windows and keeps only
their words, until no candidates remain or the target length is reached.

Levels that only generate candidates shuffle a content-defined sample of windows. Every longer
window contains sampled windows and is pruned only if one of them is unique, so there are no false
negatives. This shuffles about a quarter of the 9-word windows and a ninth of the 18-word windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, lit

from devpulse.llm import arrays, tasks
from devpulse.llm.corpus import BYTES_PER_WORD, select_texts_with_id
from devpulse.llm.lookups import join_by_id
from devpulse.llm.repeats import HashedSpans, repeated_spans
from devpulse.llm.texts import Texts, Words
from devpulse.sources.workspace import MaterializedResult

# A pruned document: the words still needed (`text`), their spans in the original document (`held`),
# and the spans of start positions for the next level's windows (`candidates`).
_CANDIDATES_SCHEMA = (
    f"doc_id long, text string, held {tasks.SPANS_TYPE}, candidates {tasks.SPANS_TYPE}"
)
_DEDUP_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {tasks.SPANS_TYPE}, kept_text string"
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_length: int = 9
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats within one document. Adds `n_words`, `n_removed`, `removed_spans`
    (word offsets) and `kept_text`, which preserves the spacing of the remaining words.
    `first_length` caps the window length of the first level and only affects performance.

    Null texts stay null, and texts shorter than the window are unchanged. Duplicate rows count as
    repeats. Rows that share an id have the same positions removed, and rows with a null id are
    neither compared nor modified. Empty input returns no rows.
    """
    if window < 1 or first_length < 1:
        raise ValueError("Windows need at least one word")
    lengths = [window]
    while lengths[0] > first_length:
        lengths.insert(0, -(-lengths[0] // 2))
    *earlier_levels, repeat_starts = (
        starts for _, starts in _iter_repeat_levels(docs, lengths, exact_from=window)
    )
    for starts in earlier_levels:
        starts.discard()

    spans = repeat_starts.rows.withColumnRenamed("spans", "removed_spans")
    docs_with_spans = join_by_id(docs.drop("removed_spans"), spans, "left")
    dedup_udf = tasks.make_text_udf(
        docs.sparkSession, partial(_remove_windows, window), _DEDUP_RESULT_SCHEMA
    )
    return tasks.expand_struct(docs_with_spans, dedup_udf("text", "removed_spans"))


def count_repeats_by_length(docs: DataFrame, first_length: int = 8) -> DataFrame:
    """Count repeated windows per document and window length, as (doc_id, length, n_windows).

    The length doubles until no candidates remain, which helps when choosing a deduplication window.
    Documents without repeats are omitted. Edge cases are handled as in `remove_repeated_windows`.
    """
    if first_length < 1:
        raise ValueError("Windows need at least one word")
    n_windows = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    levels = _iter_repeat_levels(
        docs, (first_length << level for level in count()), exact_from=first_length
    )
    counts = (
        starts.rows.select(
            "doc_id", lit(length).alias("length"), n_windows.alias("n_windows")
        )
        for length, starts in levels
    )
    return reduce(DataFrame.unionByName, counts)


def _iter_repeat_levels(
    docs: DataFrame, lengths: Iterable[int], exact_from: int
) -> Iterator[tuple[int, MaterializedResult]]:
    """Yield each length with the start spans of its repeated windows, stopping after an empty level.

    Levels below `exact_from` only generate candidates and may contain false positives.
    """
    texts = select_texts_with_id(docs)
    candidates = None
    for length, next_length in pairwise(chain(lengths, [None])):
        hash_windows = _hash_candidate_windows
        n_windows = tasks.total_bytes(texts) // BYTES_PER_WORD
        if 2 < length < exact_from:
            hash_windows = _select_syncmer_windows
            n_windows = 2 * n_windows // length
        starts = tasks.checkpoint_step(
            repeated_spans(
                texts,
                partial(hash_windows, length),
                n_windows,
                min_span=max(exact_from - length, 0) + 1,
                sieve=length < exact_from,
            )
        )
        previous_candidates = candidates
        has_next_level = next_length and starts.count
        if has_next_level:
            texts_with_spans = join_by_id(texts.drop("candidates"), starts.rows)
            extended = tasks.map_slices(
                texts_with_spans,
                partial(_extend_candidates, length, next_length),
                _CANDIDATES_SCHEMA,
            )
            candidates = tasks.checkpoint_step(extended)
            texts = candidates.rows
        if previous_candidates:
            previous_candidates.discard()
        yield length, starts
        if not has_next_level:
            return


def _hash_candidate_windows(length: int, batch: pa.RecordBatch) -> HashedSpans:
    hashes, window_starts, positions = _candidates(length, batch)
    fingerprint, partition_hash = (
        arrays.window_hashes(hashes, length, seed)[window_starts] for seed in (0, 1)
    )
    row = positions >> 32
    start = positions & 0xFFFFFFFF
    return HashedSpans(
        fingerprint, partition_hash, batch["doc_id"].to_numpy()[row], start, start + 1
    )


def _select_syncmer_windows(length: int, batch: pa.RecordBatch) -> HashedSpans:
    """Select windows that start or end with their minimum-hash word (closed syncmers; Edgar, 2021).

    Any `length` - 1 consecutive candidates include a syncmer. Each syncmer's span extends up to the
    neighbouring syncmers, or to the ends of its run of candidates.
    """
    hashes, window_starts, positions = _candidates(length, batch)
    min_hashes = arrays.window_minima(hashes, length)[window_starts]
    syncmers = np.flatnonzero(
        (hashes[window_starts] == min_hashes)
        | (hashes[window_starts + length - 1] == min_hashes)
    )
    window_starts = window_starts[syncmers]
    fingerprint, partition_hash = (
        arrays.window_hashes(hashes, length, seed)[window_starts] for seed in (0, 1)
    )
    run_offsets = arrays.run_offsets(positions - np.arange(len(positions)))
    run_ids = np.searchsorted(run_offsets, syncmers, "right") - 1
    neighbours = np.concatenate([[-1], syncmers, [len(positions)]])
    starts = positions[np.maximum(neighbours[:-2] + 1, run_offsets[run_ids])]
    stops = positions[np.minimum(neighbours[2:], run_offsets[run_ids + 1]) - 1] + 1
    doc_id = batch["doc_id"].to_numpy()[starts >> 32]
    return HashedSpans(
        fingerprint, partition_hash, doc_id, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF
    )


def _candidates(
    length: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all word hashes, plus each candidate window's start index and packed position."""
    words, positions = _split_words_with_positions(batch)
    _, window_starts = words.windows(length)
    if "candidates" in batch.schema.names:
        window_starts = window_starts[
            _span_coverage_mask(positions, *tasks.flatten_spans(batch["candidates"]))[
                window_starts
            ]
        ]
    return words.hashes(), window_starts, positions[window_starts]


def _extend_candidates(
    length: int, longer: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep the windows of `longer` words whose subwindows of `length` words are all repeated."""
    words, positions = _split_words_with_positions(batch)
    row, starts, stops = tasks.flatten_spans(batch["spans"])
    stops -= longer - length
    row, starts, stops = (field[starts < stops] for field in (row, starts, stops))
    keep_mask = _span_coverage_mask(positions, row, starts, stops + longer - 1)
    retained_starts, retained_stops = arrays.union(
        positions[keep_mask], positions[keep_mask] + 1
    )
    rows = np.arange(len(batch) + 1)
    retained_spans = tasks.build_span_column(
        np.searchsorted(retained_starts >> 32, rows),
        retained_starts & 0xFFFFFFFF,
        retained_stops & 0xFFFFFFFF,
    )
    candidates = tasks.build_span_column(np.searchsorted(row, rows), starts, stops)
    return pa.record_batch(
        [batch["doc_id"], words.without(~keep_mask), retained_spans, candidates],
        ["doc_id", "text", "held", "candidates"],
    )


def _split_words_with_positions(batch: pa.RecordBatch) -> tuple[Words, np.ndarray]:
    """Return words and their packed positions (high 32 bits: row, low 32 bits: word offset)."""
    words = Texts.of(batch["text"]).words()
    if "held" not in batch.schema.names:
        return words, arrays.concat_ranges(np.arange(len(batch)) << 32, words.counts)
    row, starts, stops = tasks.flatten_spans(batch["held"])
    return words, arrays.concat_ranges((row << 32) + starts, stops - starts)


def _span_coverage_mask(
    positions: np.ndarray, row: np.ndarray, *bounds: np.ndarray
) -> np.ndarray:
    starts, stops = (
        np.searchsorted(positions, (row << 32) + bound) for bound in bounds
    )
    return arrays.coverage_mask(starts, stops, len(positions))


def _remove_windows(window: int, texts: pa.Array, window_starts: pa.Array) -> pa.Array:
    words = Texts.of(texts).words()
    row, starts, stops = tasks.flatten_spans(window_starts)
    spans, n_removed, removed_mask = tasks.compute_span_coverage(
        words.offsets, row, starts, stops + window - 1
    )
    kept_text = pc.if_else(texts.is_valid(), words.without(removed_mask), None)
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, spans, kept_text],
        ["n_words", "n_removed", "removed_spans", "kept_text"],
    )
