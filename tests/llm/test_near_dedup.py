"""Tests for text and embedding near-duplicate detection against brute-force pairwise comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count_distinct

from devpulse.llm import embedding_dedup, near_dedup, queries
from devpulse.llm.collisions import CollisionSearch
from devpulse.llm.embedding_dedup import find_embedding_duplicates
from devpulse.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from devpulse.llm.weighted_sampling import draw_samples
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


def find_connected_components(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def compute_exact_clusters(texts: list[str | None]) -> list[int]:
    tokenized = [tuple((text or "").lower().encode().split()) for text in texts]
    counts = [
        Counter(tokens[i : i + 5] for i in range(max(len(tokens) - 4, 1)))
        for tokens in tokenized
    ]
    counts_by_text = dict(zip((text or "" for text in texts), counts))
    doc_freq = Counter(
        shingle for shingles in counts_by_text.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts_by_text)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    total_weights = [
        sum(tf * idf[shingle] for shingle, tf in c.items()) for c in counts
    ]

    def compute_similarity(a: int, b: int) -> float:
        shared = counts[a].keys() & counts[b].keys()
        overlap = sum(min(counts[a][s], counts[b][s]) * idf[s] for s in shared)
        tf_jaccard = (
            (counts[a] & counts[b]).total() / (counts[a] | counts[b]).total()
            if shared
            else 0
        )
        return max(
            overlap / (total_weights[a] + total_weights[b] - overlap), tf_jaccard
        )

    edges = [
        pair
        for pair in combinations(range(len(texts)), 2)
        if compute_similarity(*pair) >= 0.8
    ]
    return find_connected_components(len(texts), edges)


def replace_random_words(rng: Random, original: list[str], n_edits: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(original)), n_edits), words(rng, n_edits))
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


@pytest.mark.parametrize("noise", [0.1, 0.5, 2.0])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(noise):
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**62, 300)
    weights = rng.uniform(0.1, 30, 300)
    noisy_weights = weights * np.exp(rng.normal(0, noise, 300))
    collisions = draw_samples(elements, weights, 8000) == draw_samples(
        elements, noisy_weights, 8000
    )
    similarity = (
        np.minimum(weights, noisy_weights).sum()
        / np.maximum(weights, noisy_weights).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("max_outsiders", [0, 16])
def test_text_clusters_match_brute_force(spark, monkeypatch, max_outsiders):
    monkeypatch.setattr(near_dedup, "_MAX_OUTSIDERS", max_outsiders)
    rng = Random(5)
    original = words(rng, 300)
    edit_chain = [words(rng, 200)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], rng.randint(1, 4)))
    variants = [
        replace_random_words(rng, original, rng.randint(0, 6)) for _ in range(60)
    ]
    footer = generate_text(rng, 30)
    texts = [
        *map(" ".join, variants + edit_chain),
        *(f"{generate_text(rng, rng.randint(1, 40))} {footer}" for _ in range(30)),
        *[generate_text(rng, 50)] * 40,
        "\n".join(original).upper(),
        *EDGE_CASE_TEXTS,
        "la " * 800,
    ]
    rng.shuffle(texts)
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(compute_exact_clusters(texts))
    ]
    assert (
        collect_sorted_rows(cluster_near_duplicates(make_documents_df(spark, texts)))
        == expected
    )


def test_avoids_all_pairs_comparison_between_large_similar_clusters(spark, monkeypatch):
    rng = Random(11)
    verify_pairs = near_dedup._verified
    pair_counts = []

    def verify_pairs_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("a.node", "b.node").distinct().count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_pairs_spy)
    body = generate_text(rng, 170)
    originals = [f"{body} {generate_text(rng, 30)}" for _ in range(2)]
    texts = [f"{originals[doc_id % 2]} copy{doc_id}" for doc_id in range(600)]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_rows(clusters_df.drop("kept")) == [
        (doc_id, doc_id % 2) for doc_id in range(600)
    ]
    assert sum(pair_counts) < 3 * len(texts)


@pytest.mark.parametrize("n_variants", [1, 300])
def test_finds_near_duplicates_regardless_of_cluster_size(spark, n_variants):
    rng = Random(12)
    original = words(rng, 150)
    # Three edits keep similarity at 0.81 or above. Each variant appears twice, so it gets sampled.
    variants = [
        " ".join(replace_random_words(rng, original, 3)) for _ in range(n_variants)
    ]
    duplicates = [" ".join(original), *variants, *map(str.upper, variants)]
    non_duplicates = [" ".join(original[:75] + words(rng, 75)) for _ in range(20)]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, duplicates + non_duplicates)
    )
    expected = [
        (doc_id, 0 if doc_id < len(duplicates) else doc_id)
        for doc_id in range(len(duplicates + non_duplicates))
    ]
    assert collect_sorted_rows(clusters_df.drop("kept")) == expected


def test_documents_just_below_threshold_are_not_compared_with_entire_cluster(
    spark, monkeypatch
):
    rng = Random(13)
    generate_pairs = near_dedup._pairs_across_components
    pair_counts = []

    def generate_pairs_spy(members_df):
        pair_counts.append(
            generate_pairs(members_df).select("a.node", "b.node").distinct().count()
        )
        return generate_pairs(members_df)

    monkeypatch.setattr(near_dedup, "_pairs_across_components", generate_pairs_spy)
    original = words(rng, 204)
    texts = [" ".join(original[:-n] + words(rng, n)) for n in (10, 30) * 200]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts))
    assert collect_sorted_rows(clusters_df.drop("kept")) == [
        (doc_id, doc_id if doc_id % 2 else 0) for doc_id in range(400)
    ]
    assert sum(pair_counts) < len(texts)


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    long_text = " ".join(map(str, range(100_000)))
    records = [
        (3, "a"),
        (3, "a"),
        (5, "A"),
        (None, "a"),
        (7, None),
        (8, ""),
        (9, f"x {long_text}"),
    ]
    deduplicated_df = drop_near_duplicates(rows(spark, [*records, (10, long_text)]))
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "kept")) == [
        (n, "clash") for n in (3, 7, 9, None)
    ]
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    ids, texts = zip(
        *collect_sorted_rows(run_sql(data_dir, "SELECT doc_id, text FROM documents"))
    )
    expected = [
        (doc_id, ids[i], doc_id == ids[i])
        for doc_id, i in zip(ids, compute_exact_clusters(texts))
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, data_dir))
        == expected
    )


def make_embeddings_df(spark, records):
    df = make_df(spark, records, "vec_id long, embedding array<double>, label int")
    return with_conflicting_columns(df.repartition(3))


def test_meets_target_recall_for_pairs_at_threshold():
    bases = np.linalg.qr(np.random.default_rng(1).standard_normal((3000, 64, 2)))[0]
    rotated = bases @ [0.9301, math.sqrt(1 - 0.9301**2)]
    vectors = np.concatenate([bases[:, :, 0], rotated])
    n_pairs = sum(
        len(a)
        for a, _ in CollisionSearch(0.93, 0.99).similar_pairs(vectors, 3000, 3000)
    )
    assert 0.985 <= n_pairs / 3000 <= 1


@pytest.mark.parametrize("cell_rows, n_tight", [(4096, 0), (50, 0), (50, 400)])
def test_embedding_links_and_clusters_match_brute_force(spark, cell_rows, n_tight):
    rng = np.random.default_rng(2)
    # A third of the vectors form one cluster, and many cosine similarities are near the threshold.
    centroids = rng.standard_normal((60, 32))
    vectors = rng.normal(centroids[np.maximum(rng.integers(-30, 60, 600), 0)], 0.25)
    vectors[500:] = vectors[rng.integers(0, 5, 100)]
    labels = np.pad(rng.integers(0, 2, len(vectors)), (0, n_tight))
    vectors = np.concatenate([vectors, rng.normal(centroids[0], 0.1, (n_tight, 32))])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    cluster_ids = find_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    embeddings_df = make_embeddings_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    clusters_df = find_embedding_duplicates(
        embeddings_df, recall=0.999999, cell_rows=cell_rows
    )
    expected = [
        (n, adjacency[n].sum() - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert collect_sorted_rows(clusters_df) == expected


@pytest.mark.parametrize("cosine_between", [0.0, 0.93])
def test_links_dense_clusters_with_same_label_without_intra_cluster_comparisons(
    spark, monkeypatch, cosine_between
):
    build_tiles = embedding_dedup._tiles
    intra_cluster_tile_counts = []

    def build_tiles_spy(*args):
        tiles_df = build_tiles(*args)
        by_cluster = tiles_df.groupBy("table", "cell", "low", "high", col("node") % 3)
        block_counts_df = by_cluster.agg(count_distinct("block").alias("n_blocks"))
        intra_cluster_tile_counts.append(
            block_counts_df.filter("n_blocks > 1 OR low = high").count()
        )
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", build_tiles_spy)
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.standard_normal((32, 4)))[0].T
    centroids = (
        math.sqrt(cosine_between) * axes[0] + math.sqrt(1 - cosine_between) * axes[1:]
    )
    vectors = rng.normal(np.tile(centroids, (300, 1)), 0.0005)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.93
    cluster_ids = find_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    embeddings_df = make_embeddings_df(
        spark, ((n, vector, 1) for n, vector in enumerate(vectors.tolist()))
    )
    clusters_df = find_embedding_duplicates(
        embeddings_df, recall=1 - 1e-9, cell_rows=50
    )
    expected = [
        (n, adjacency[n].sum() - 1, cluster_id, n == cluster_id)
        for n, cluster_id in enumerate(cluster_ids)
    ]
    assert collect_sorted_rows(clusters_df) == expected
    # Adjacent clusters may share a center, which adds comparisons but does not lose any links.
    assert cosine_between or intra_cluster_tile_counts == [0]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    bases = np.linalg.qr(np.random.default_rng(4).standard_normal((200, 16, 2)))[0]
    # Rounding puts each pair above or below the threshold by less than float32 can resolve.
    pairs = np.stack([bases[:, :, 0], bases @ [0.93, math.sqrt(1 - 0.93**2)]], axis=1)
    pairs = pairs.astype(np.float32).astype(np.float64)
    is_linked = (
        pairs.prod(axis=1).sum(axis=1) / np.linalg.norm(pairs, axis=2).prod(axis=1)
        >= 0.93
    )
    records = [
        (n, vector, n // 2) for n, vector in enumerate(pairs.reshape(400, 16).tolist())
    ]
    embeddings_df = make_df(
        spark, records, "vec_id long, embedding array<float>, label int"
    )
    link_counts_df = find_embedding_duplicates(embeddings_df, recall=1 - 1e-9).select(
        "vec_id", "n_links"
    )
    assert 50 < is_linked.sum() < 150 and collect_sorted_rows(link_counts_df) == list(
        enumerate(is_linked.repeat(2))
    )


def test_invalid_and_unlabeled_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        (20, [1.0, 1.0, 0.0], 1),
    ]
    unlabeled = [(21, [1.0, 1.0], None), (22, [1.0, 1.0], None)]
    duplicates = [
        (30, [1e300, 1e300], 1),
        *[(31, [1e-300, 1e-300], 1)] * 2,
        (None, [1.0, 1.0], 1),
    ]
    assert collect_sorted_rows(
        find_embedding_duplicates(
            make_embeddings_df(spark, singletons + unlabeled + duplicates)
        )
    ) == [
        *((n, 0, n, True) for n, _, _ in singletons + unlabeled),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
