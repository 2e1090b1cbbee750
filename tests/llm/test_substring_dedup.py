"""Test word- and byte-level substring deduplication against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.definitions import definition
from devpulse.llm import burrows_wheeler, queries, substring_dedup
from devpulse.llm.substring_dedup import (
    remove_repeated_windows,
    count_repeats_by_length,
)
from devpulse.llm.suffix_dedup import remove_repeated_bytes
from devpulse.llm.texts import Texts
from tests.comparing import assert_matches_sql, collect_sorted_rows, run_sql
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_overlapping_texts,
    generate_text,
    rows,
)


def find_duplicate_window_starts(sequences: list, length: int) -> list[list[int]]:
    window_hashes = [
        [hash(s[i : i + length]) for i in range(len(s) - length + 1)] for s in sequences
    ]
    counts = Counter(window_hash for hashes in window_hashes for window_hash in hashes)
    return [
        [i for i, window_hash in enumerate(hashes) if counts[window_hash] > 1]
        for hashes in window_hashes
    ]


def build_duplicate_masks(sequences: list, length: int) -> list[np.ndarray]:
    masks = [np.zeros(len(sequence), bool) for sequence in sequences]
    for mask, starts in zip(masks, find_duplicate_window_starts(sequences, length)):
        for start in starts:
            mask[start : start + length] = True
    return masks


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def mask_to_spans(mask: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    return [{"start": start, "stop": stop} for start, stop in edges.tolist()]


@pytest.mark.parametrize("window, first_length", [(35, 9), (4, 1)])
def test_word_dedup_matches_brute_force(spark, window, first_length):
    texts = [*generate_overlapping_texts(Random(1), 80), *EDGE_CASE_TEXTS]
    doc_words = [split_words(text) for text in texts]
    deduped_df = remove_repeated_windows(
        make_documents_df(spark, texts), window, first_length
    )
    actual = collect_sorted_rows(
        deduped_df.select(
            "doc_id", "n_words", "n_removed", "removed_spans", "kept_text"
        )
    )
    for row, words, mask in zip(
        actual, doc_words, build_duplicate_masks(doc_words, window), strict=True
    ):
        assert row[1:4] == (len(words), mask.sum(), mask_to_spans(mask))
        assert split_words(row[4]) == tuple(
            word for word, is_removed in zip(words, mask) if not is_removed
        )


def test_total_shuffled_windows_are_far_fewer_than_words(spark, monkeypatch):
    original_repeated_spans = substring_dedup.repeated_spans
    window_counts = []

    def spy_repeated_spans(texts_df, select_windows, *args, **kwargs):
        window_counts.extend(
            len(select_windows(batch).start)
            for batch in texts_df.toArrow().to_batches()
        )
        return original_repeated_spans(texts_df, select_windows, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "repeated_spans", spy_repeated_spans)
    rng = Random(6)
    passage = generate_text(rng, 35)
    texts = [
        f"{generate_text(rng, n)} {passage} {generate_text(rng, 965 - n)}"
        for n in (0, 1, 7, 500, 965)
    ]
    deduped_df = remove_repeated_windows(make_documents_df(spark, texts))
    assert collect_sorted_rows(deduped_df.select("n_words", "n_removed")) == [
        (1000, 35)
    ] * len(texts)
    assert sum(window_counts) < 1000 * len(texts) / 3


def test_only_last_level_shuffles_all_windows_of_duplicate_documents(
    spark, monkeypatch
):
    original_repeated_spans = substring_dedup.repeated_spans
    window_counts = []

    def spy_repeated_spans(texts_df, select_windows, *args, **kwargs):
        window_counts.append(
            sum(
                len(select_windows(batch).start)
                for batch in texts_df.toArrow().to_batches()
            )
        )
        return original_repeated_spans(texts_df, select_windows, *args, **kwargs)

    monkeypatch.setattr(substring_dedup, "repeated_spans", spy_repeated_spans)
    deduped_df = remove_repeated_windows(
        make_documents_df(spark, [generate_text(Random(7), 1000)] * 2)
    )
    assert (
        collect_sorted_rows(deduped_df.select("n_words", "n_removed"))
        == [(1000, 1000)] * 2
    )
    first, second, last = window_counts
    assert second < first < last / 3
    assert last == 2 * (1000 - 34)


@pytest.mark.parametrize("window, first_length", [(11, 3), (13, 4)])
def test_word_dedup_finds_all_random_duplicates_in_two_word_vocabulary(
    spark, window, first_length
):
    rng = Random(8)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(30)]
    deduped_df = remove_repeated_windows(
        make_documents_df(spark, texts), window, first_length
    )
    masks = build_duplicate_masks([split_words(text) for text in texts], window)
    assert collect_sorted_rows(deduped_df.select("doc_id", "removed_spans")) == list(
        enumerate(map(mask_to_spans, masks))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=60), min_size=1, max_size=6), st.integers(3, 9))
def test_syncmer_filter_never_prunes_longer_duplicates(sequences, length):
    next_length = 2 * length - 1
    sequences = [*sequences, sequences[0][3 : 3 + next_length]]
    batch = pa.record_batch(
        {"doc_id": range(len(sequences)), "text": list(map(" ".join, sequences))}
    )
    syncmers = substring_dedup._select_syncmer_windows(length, batch)
    fingerprint_counts = Counter(syncmers.fingerprint)
    candidates = {
        (doc_id, position)
        for fingerprint, _, doc_id, start, stop in zip(*syncmers)
        if fingerprint_counts[fingerprint] > 1
        for position in range(start, stop)
    }
    for doc_id, starts in enumerate(
        find_duplicate_window_starts(sequences, next_length)
    ):
        assert candidates >= {
            (doc_id, start + offset) for start in starts for offset in range(length)
        }


def test_word_dedup_preserves_whitespace_and_handles_nulls_and_duplicate_ids(spark):
    input_rows = [
        (1, " one\n\ntwo a b  c\tthree \n"),
        (2, "a\nb c"),
        (3, None),
        (4, "said in two rows"),
        (4, "said in two rows"),
        (4, "short"),
        (None, "a b c"),
    ]
    deduped_df = remove_repeated_windows(rows(spark, input_rows), window=3)
    assert collect_sorted_rows(deduped_df.select("doc_id", "kept_text", "score")) == [
        (1, " one\n\ntwo three \n", "clash"),
        (2, "", "clash"),
        (3, None, "clash"),
        *[(4, "", "clash")] * 3,
        (None, "a b c", "clash"),
    ]


def test_window_length_doubles_until_no_candidates_remain(spark):
    texts = generate_overlapping_texts(Random(2), 30)
    doc_words = [split_words(text) for text in texts]
    expected = [
        (doc_id, length, len(starts))
        for length in (16, 32, 64, 128, 256)
        for doc_id, starts in enumerate(find_duplicate_window_starts(doc_words, length))
        if starts
    ]
    assert collect_sorted_rows(
        count_repeats_by_length(make_documents_df(spark, texts), 16)
    ) == sorted(expected)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 20))
def test_lcp_array_matches_brute_force_up_to_limit(values, limit):
    symbols = np.array([*values, 0], np.uint16)
    bwt = symbols[burrows_wheeler.sort_suffixes(symbols, limit) - 1]
    suffixes = sorted([*values, 0][start:] for start in range(len(symbols)))
    expected = [
        min(len(commonprefix(pair)), limit) for pair in zip(suffixes, suffixes[1:])
    ]
    assert burrows_wheeler.compute_lcp_array(bwt, limit).tolist() == [0, *expected, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1, max_size=6), st.integers(1, 30)
)
def test_index_matches_never_span_text_boundaries(texts, length):
    batch = Texts.of(pa.array(texts))
    starts_by_text = zip(batch.offsets, find_duplicate_window_starts(texts, length))
    actual = np.flatnonzero(burrows_wheeler.mark_repeat_starts(batch, length))
    assert actual.tolist() == [
        offset + start for offset, starts in starts_by_text for start in starts
    ]


@pytest.mark.parametrize(
    "length, max_anchor_bytes", [(400, 1 << 20), (60, 300), (5, 1 << 20)]
)
def test_byte_dedup_matches_brute_force(spark, length, max_anchor_bytes):
    texts = [*generate_overlapping_texts(Random(3), 80), *EDGE_CASE_TEXTS]
    encoded = [(text or "").encode() for text in texts]
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, texts), length, max_anchor_bytes
    )
    actual = collect_sorted_rows(
        deduped_df.select(
            "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        )
    )
    for row, data, mask in zip(
        actual, encoded, build_duplicate_masks(encoded, length), strict=True
    ):
        expected_bytes = np.frombuffer(data, np.uint8)[~mask].tobytes()
        assert row[1:] == (len(data), mask.sum(), mask_to_spans(mask), expected_bytes)


def test_byte_dedup_empties_rows_with_duplicate_ids_and_skips_null_ids(spark):
    text = "twenty bytes of text"
    deduped_df = remove_repeated_bytes(
        rows(spark, [(1, text), (1, text), (1, "ab"), (None, text)]), 16
    )
    assert collect_sorted_rows(deduped_df.select("doc_id", "n_removed")) == [
        (1, 2),
        (1, 20),
        (1, 20),
        (None, 0),
    ]


def test_detects_duplicate_passage_at_both_ends_of_long_document(spark):
    passage = generate_text(Random(4), 100)
    docs_df = make_documents_df(
        spark, [f"{passage} {' '.join(map(str, range(400_000)))} {passage}"]
    )
    assert remove_repeated_windows(docs_df).select("n_removed").first()[0] == 200
    assert remove_repeated_bytes(docs_df).select("n_removed").first()[0] == 2 * len(
        passage.encode()
    )


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_dedup_removes_nothing_from_empty_corpus(spark, remove, texts):
    assert collect_sorted_rows(
        remove(make_documents_df(spark, texts)).select("n_removed")
    ) == [(0,)] * len(texts)


def test_word_dedup_query_matches_reference_sql(spark, sample_dir):
    sql = definition("devpulse.llm", "repeated_word_windows")
    assert_matches_sql(spark, queries.repeated_word_windows, sql, [sample_dir])


def test_byte_dedup_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ids, texts = zip(
        *collect_sorted_rows(
            run_sql(data_dir, "SELECT doc_id, encode(text) FROM documents")
        )
    )
    expected = [
        (
            doc_id,
            len(data),
            mask.sum(),
            sum(is_removed for is_removed, _ in groupby(mask)),
            sha256(np.frombuffer(data, np.uint8)[~mask]).hexdigest(),
        )
        for doc_id, data, mask in zip(ids, texts, build_duplicate_masks(texts, 400))
    ]
    assert (
        collect_sorted_rows(queries.deduplicate_byte_substrings(spark, data_dir))
        == expected
    )
