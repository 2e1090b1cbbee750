"""Tests for shuffling packed records at very large bucket counts. All texts are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, inline_outer

from devpulse.llm import arrays, buckets, shingles
from devpulse.llm.substring_dedup import remove_repeated_windows
from devpulse.llm.suffix_dedup import remove_repeated_bytes
from devpulse.session import using_settings
from devpulse.sources.workspace import materialize
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_overlapping_texts,
    generate_text,
)

BUCKET_COUNT_FOR_100_TB = 32_000_000


def force_multistage_shuffle(monkeypatch) -> None:
    monkeypatch.setattr(
        buckets, "bucket_count", lambda *_: buckets._MAX_DIRECT_BUCKETS + 77
    )


@pytest.mark.parametrize(
    "n_buckets", [8, 16_384, 16_385, 320_000, BUCKET_COUNT_FOR_100_TB]
)
def test_packs_many_records_per_block_at_any_bucket_count(n_buckets):
    hashes = arrays.mix64(np.arange(350_000))
    records = buckets.make_records(np.dtype([("key", "<u8")]), len(hashes), key=hashes)
    assert len(buckets.pack(records, hashes, n_buckets)) < len(records) / 20
    assert len(buckets.pack(records[:0], hashes[:0], n_buckets)) == 0


def test_intermediate_buckets_are_well_distributed_and_order_independent():
    def get_bucket_ids(hashes: np.ndarray) -> list[int]:
        return buckets.pack(hashes, hashes, BUCKET_COUNT_FOR_100_TB)[
            "bucket"
        ].to_pylist()

    batches = [arrays.mix64(np.array([0, 1, 2, n])) for n in range(3, 103)]
    assert all(
        get_bucket_ids(hashes) == get_bucket_ids(hashes[::-1].copy())
        for hashes in batches
    )
    assert (
        len({bucket_id for hashes in batches for bucket_id in get_bucket_ids(hashes)})
        > 380
    )


def test_partial_aggregation_emits_one_count_per_common_shingle():
    common_postings = [(7, node, 1, 1) for node in range(1000)]
    partial_sum = (7, 0, 0, 50)
    already_counted = (7, 2000, 3, 0)
    rare_posting = (9, 5, 1, 1)
    postings = np.array(
        [already_counted, *common_postings, partial_sum, rare_posting],
        shingles._POSTING_DTYPE,
    )
    combined, source_indices = shingles._combine_common_counts(postings.copy())
    has_target_bucket = source_indices != buckets.ANYWHERE
    assert sorted(combined[has_target_bucket].tolist()) == [
        (7, 0, 0, 1050),
        rare_posting,
    ]
    assert (postings["df"][source_indices[has_target_bucket]] > 0).all()
    assert (
        postings["shingle"][source_indices[has_target_bucket]]
        == combined["shingle"][has_target_bucket]
    ).all()
    assert combined["tf"].sum() == postings["tf"].sum()


def test_multistage_shuffle_preserves_document_frequencies(spark, monkeypatch):
    rng = Random(3)
    suffixes = [generate_text(rng, 6) for _ in range(20)]
    texts = [f"word{n} {suffixes[max(rng.randrange(-20, 20), 0)]}" for n in range(1200)]
    nodes_df = materialize(
        make_df(spark, enumerate(texts + EDGE_CASE_TEXTS), "node long, text string")
    )

    def collect_shingle_weights() -> list[tuple]:
        with using_settings(
            spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "6"}
        ):
            postings_df = materialize(shingles.count_shingles(nodes_df, 5))
        vectors_df = shingles.compute_shingle_weights(postings_df, len(texts))
        return collect_sorted_rows(
            vectors_df.select("node", F.round("total", 6), inline_outer("shingles"))
        )

    expected = collect_shingle_weights()
    force_multistage_shuffle(monkeypatch)
    assert collect_shingle_weights() == expected


@pytest.mark.parametrize("remove", [remove_repeated_windows, remove_repeated_bytes])
def test_multistage_shuffle_removes_same_spans_as_direct_shuffle(
    spark, monkeypatch, remove
):
    docs_df = materialize(
        make_documents_df(
            spark, [*generate_overlapping_texts(Random(4), 20), *EDGE_CASE_TEXTS]
        )
    )

    def collect_removed_spans() -> list[tuple]:
        return collect_sorted_rows(
            remove(docs_df).select("doc_id", inline("removed_spans"))
        )

    expected = collect_removed_spans()
    force_multistage_shuffle(monkeypatch)
    assert collect_removed_spans() == expected and len(expected) > 3
