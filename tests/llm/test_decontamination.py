"""Tests for benchmark decontamination. Benchmark items and contaminated documents are synthetic."""

from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from devpulse.llm import queries
from devpulse.llm.alignment import GAP, MATCH, MISMATCH, align
from devpulse.llm.decontamination import drop_leaks, find_leaks, flag_leaks
from tests.builders import make_df
from tests.comparing import collect_sorted_rows, run_sql
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    rows,
    with_conflicting_columns,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, items):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def compute_reference_alignment_score(query: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(query) + 1, len(passage) + 1), int)
    for i, a in enumerate(query):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (MATCH if a == b else MISMATCH)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_batched_alignment_matches_reference_implementation(pairs):
    batches = (
        [np.array(sequence, np.int64) for sequence in sequences]
        for sequences in zip(*pairs)
    )
    for (query, passage), score, start, stop in zip(pairs, *align(*batches)):
        assert (
            score
            == compute_reference_alignment_score(query, passage)
            == compute_reference_alignment_score(query, passage[start:stop])
        )


def test_detects_edited_copies_and_ignores_short_quotes(spark):
    rng = Random(6)
    item = words(rng, 40)
    variants = [
        " ".join(item),
        "“" + ",\n".join(item).upper() + "”",
        " ".join("other" if i % 5 == 2 else word for i, word in enumerate(item)),
        " ".join(item[:10] + item[13:25] + ["and", "so", "on"] + item[25:]),
        " ".join(item[:8]),
        " ".join(reversed(item)),
    ]
    texts = [
        f"{generate_text(rng, 100)} {variant} {generate_text(rng, 50)}"
        for variant in variants
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS),
        make_benchmark_df(spark, [(7, " ".join(item))]),
    )
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, 7, raw_score / 80, 100, 140)
        for doc_id, raw_score in enumerate([80, 80, 56, 68])
    ]


def test_detects_leaks_despite_many_copies_and_boilerplate(spark):
    rng = Random(7)
    boilerplate = "which of the following is true"
    item = generate_text(rng, 20)
    suffixes = (generate_text(rng, 20) if n % 3 else item for n in range(900))
    texts = [f"{generate_text(rng, 5)} {boilerplate} {suffix}" for suffix in suffixes]
    flagged_df = flag_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(1, f"{boilerplate} {item}")]),
    )
    assert collect_sorted_rows(
        flagged_df.select("doc_id", "contaminated", "item_ids", "leak_score")
    ) == [
        (n, True, [1], 1.0) if n % 3 == 0 else (n, False, [], 0.0) for n in range(900)
    ]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = generate_text(Random(8), 15)
    long_text = " ".join(map(str, range(400_000)))
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "a b")]
    )
    records = [
        (1, item),
        (1, item),
        (2, None),
        (3, "a b"),
        (4, f"{long_text} {item}"),
        (None, item),
    ]
    assert collect_sorted_rows(
        drop_leaks(rows(spark, records), benchmark_df).select("doc_id")
    ) == [(2,), (3,), (None,)]
    assert find_leaks(
        make_documents_df(spark, [item]), make_benchmark_df(spark, [])
    ).isEmpty()
    assert find_leaks(make_documents_df(spark, []), benchmark_df).isEmpty()


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = set(collect_sorted_rows(run_sql(sample_dir, sql)))
    flagged_df = (
        queries.detect_benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    actual = set(collect_sorted_rows(flagged_df))
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
