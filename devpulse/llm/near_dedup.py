"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are collapsed first, and each distinct text becomes a node. Consistent weighted
sampling assigns nodes to LSH buckets, and two nodes in a bucket get an edge if their weighted
Jaccard similarity meets the threshold. Clusters are connected components, so pairs already known
to be connected need no verification: each node is compared with its buckets' hubs, and then only
cross-component pairs are checked. Each near duplicate therefore costs about one comparison.

The more near duplicates a text has, the more IDF downweights their shared shingles, while their
edits keep a high weight. To stop clusters from fragmenting as they grow, every node is also sampled
and compared by term frequency alone, and either similarity can create an edge.

Bucket size is not capped. A bucket with many unconnected nodes, such as two large, similar
clusters, is split by prefix filtering (Bayardo, Ma and Srikant, 2007), which loses no edges.
"""

from functools import partial, reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)

from devpulse.llm import arrays, tasks
from devpulse.llm.corpus import select_texts_with_id
from devpulse.llm.lookups import split_by_id
from devpulse.llm.shingles import count_shingles, compute_shingle_weights
from devpulse.llm.weighted_sampling import compute_band_keys, draw_samples
from devpulse.operators.graphs import connected_components
from devpulse.operators.joins import skew_join

# Columns for each weighting scheme: shared shingle weights, their sum, and the text's total weight.
_WEIGHTINGS = ("weights", "shared", "total"), ("counts", "n_shared", "n_total")
_SUM_NAMES = "shared", "total", "n_shared", "n_total"
_SUMS_SCHEMA = "shared double, total double, n_shared long, n_total long"
_SIGNATURE_SCHEMA = (
    f"node long, {_SUMS_SCHEMA}, "
    "shingles array<long>, weights array<double>, counts array<int>, bands array<long>"
)
# Floating-point tolerance, since sums of weights depend on summation order.
_EPSILON = 1e-9
_PREFIX_SCHEMA = f"node long, component long, {_SUMS_SCHEMA}, bucket long"
# A bucket is split if it has more than this many nodes outside its largest component.
_MAX_OUTSIDERS = 16


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 24,
    band_size: int = 5,
) -> DataFrame:
    """Return doc_id, `class_id` (its cluster's minimum id) and `kept` (whether the two are equal).

    Two texts match if their Jaccard similarity meets the threshold with or without IDF weighting.
    With the default bands, a pair at exactly 0.8 shares a bucket with probability above 0.9999.
    Document frequencies cover the whole corpus, counting exact duplicates once.

    Case and whitespace are ignored, so null, empty and blank texts form one cluster. Duplicate rows
    count as one document. An id with several texts is kept if any of them is, and rows without an
    id are dropped. Empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, n_bands, band_size) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and all sizes positive"
        )
    threshold -= _EPSILON
    texts = select_texts_with_id(docs)
    digest = unhex(sha2("text", 256)).alias("digest")
    distinct_texts = texts.groupBy("text").agg(F.min("doc_id").alias("first_id"))
    node_id = monotonically_increasing_id().alias("node")
    indexed_texts = tasks.checkpoint_step(distinct_texts.select("*", digest, node_id))
    postings = tasks.checkpoint_step(
        count_shingles(indexed_texts.rows.select("node", "text"), shingle_words)
    )
    # The weight a text shares with the rest of the corpus is an upper bound on any intersection,
    # and IDF can only reduce the shared fraction.
    vectors = compute_shingle_weights(postings.rows, indexed_texts.count).filter(
        col("n_shared") >= threshold * col("n_total")
    )
    signed = tasks.checkpoint_step(
        tasks.map_slices(
            vectors,
            partial(_compute_signatures, n_bands, band_size),
            _SIGNATURE_SCHEMA,
            sized_by="shingles",
        )
    )
    postings.discard()

    nodes = _with_components(
        indexed_texts.rows.drop("text"),
        _find_connected_components(signed.rows, threshold),
    )
    clusters = nodes.groupBy("component").agg(F.min("first_id").alias("class_id"))
    cluster_by_digest = skew_join(nodes, clusters, "component").select(
        "digest", "class_id"
    )
    members = skew_join(texts.select("doc_id", digest), cluster_by_digest, "digest")
    result = tasks.checkpoint_step(
        members.groupBy("doc_id").agg(F.max("class_id").alias("class_id"))
    )
    indexed_texts.discard()
    signed.discard()
    return result.rows.withColumn("kept", col("doc_id") == col("class_id"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the lowest-id document in each cluster unchanged, with duplicate rows removed."""
    near_duplicate_ids = (
        cluster_near_duplicates(docs, threshold).filter(~col("kept")).select("doc_id")
    )
    repeated_ids = (
        docs.select("doc_id").groupBy("doc_id").count().filter(col("count") > 1)
    )
    candidates, unaffected = split_by_id(
        docs,
        tasks.checkpoint_step(
            near_duplicate_ids.union(repeated_ids.select("doc_id"))
        ).rows,
    )
    deduplicated = candidates.join(
        near_duplicate_ids, "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])
    return unaffected.unionByName(deduplicated)


def _compute_signatures(
    n_bands: int, band_size: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Sort each node's shingles rarest first, and add LSH band keys for both weighting schemes.

    Shingles unique to one text are not sampled, which can only raise the collision probability.
    """
    entries = batch["shingles"].flatten()
    sizes = tasks.list_sizes(batch["shingles"])
    shingles, doc_freq, counts, weights = map(np.array, entries.flatten())
    offsets = arrays.sizes_to_offsets(sizes)
    bands = []
    n_keys = n_bands * len(_WEIGHTINGS)
    for start, stop in pairwise(offsets.tolist()):
        segment = slice(start, stop)
        order = start + np.lexsort((shingles[segment], doc_freq[segment]))
        shingles[segment], weights[segment], counts[segment] = (
            shingles[order],
            weights[order],
            counts[order],
        )
        samples = [
            draw_samples(shingles[segment], weighting[segment], n_bands * band_size)
            for weighting in (weights, counts)
        ]
        bands.append(compute_band_keys(np.concatenate(samples), n_keys))
    return pa.record_batch(
        {
            **{name: batch[name] for name in ("node", *_SUM_NAMES)},
            "shingles": tasks.build_list_column(offsets, shingles),
            "weights": tasks.build_list_column(offsets, weights),
            "counts": tasks.build_list_column(offsets, counts),
            "bands": tasks.build_list_column(
                n_keys * np.arange(len(offsets)), np.concatenate(bands)
            ),
        }
    )


def _find_connected_components(signed: DataFrame, threshold: float) -> DataFrame:
    """Return (node, component) rows, equivalent to verifying all pairs in every bucket."""
    members = signed.select(_hub_sort_key(), explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.max("a").alias("b"), count("*").alias("size")
    )
    hub_pairs = skew_join(members, hubs.filter(col("size") > 1), "bucket")
    edges = tasks.checkpoint_step(_verified(hub_pairs, signed, threshold)).rows
    components = connected_components(edges)

    assignments = _with_components(signed, components).withColumn(
        "bucket", explode("bands")
    )
    is_oversized = col("n_outsiders") > _MAX_OUTSIDERS
    multi_component = tasks.checkpoint_step(
        _filter_multi_component_buckets(assignments), counting=is_oversized
    )
    unresolved = multi_component.rows.filter(~is_oversized)
    if multi_component.count:
        nodes_to_rebucket = (
            multi_component.rows.filter(is_oversized)
            .select("a.node", "component")
            .distinct()
        )
        prefixes = tasks.map_slices(
            signed.join(nodes_to_rebucket, "node"),
            partial(_build_prefix_buckets, threshold),
            _PREFIX_SCHEMA,
            "shingles",
        )
        candidates = _filter_by_shared_weight(
            tasks.checkpoint_step(prefixes).rows, threshold
        )
        unresolved = unresolved.unionByName(
            tasks.checkpoint_step(
                _filter_multi_component_buckets(tasks.checkpoint_step(candidates).rows)
            ).rows
        )
    new_edges = tasks.checkpoint_step(
        _verified(_pairs_across_components(unresolved), signed, threshold)
    )
    return (
        connected_components(edges.unionByName(new_edges.rows))
        if new_edges.count
        else components
    )


def _hub_sort_key() -> Column:
    """Build the key whose max is the hub: the node with the lowest mean IDF, often the original."""
    inverse_mean_idf = (col("n_total") / col("total")).alias("commonness")
    return struct(inverse_mean_idf, "node", *_SUM_NAMES).alias("a")


def _required_overlap(total_col: str, other_total_col: str, threshold: float) -> Column:
    """Return the minimum intersection weight for two texts to meet the similarity threshold."""
    return (col(total_col) + col(other_total_col)) * (threshold / (1 + threshold))


def _filter_by_shared_weight(members: DataFrame, threshold: float) -> DataFrame:
    """Prune nodes that cannot match even the lowest-weight member of their bucket.

    A large group of similar texts has many members just below the threshold, each of which would
    otherwise be compared with all the others.
    """
    min_totals = (
        F.min(total_col).alias(f"least_{total_col}") for _, _, total_col in _WEIGHTINGS
    )
    overlap_conditions = (
        col(shared_col) >= _required_overlap(total_col, f"least_{total_col}", threshold)
        for _, shared_col, total_col in _WEIGHTINGS
    )
    joined = skew_join(members, members.groupBy("bucket").agg(*min_totals), "bucket")
    return joined.filter(reduce(or_, overlap_conditions)).select(members.columns)


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, flagging those in the largest component."""
    n_outside_main = (F.sum("count") - F.max("count")).alias("n_outsiders")
    buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.max(struct("count", "component")).alias("main"), n_outside_main)
        .filter(col("n_outsiders") > 0)
    )
    is_main = (col("component") == col("main.component")).alias("is_main")
    joined = skew_join(members, buckets, "bucket")
    return joined.select("bucket", _hub_sort_key(), "component", is_main, "n_outsiders")


def _pairs_across_components(members: DataFrame) -> DataFrame:
    other_component = when(~col("is_main"), col("component")).alias("other")
    right = members.select("bucket", col("a").alias("b"), other_component)
    pairs = skew_join(members.filter(~col("is_main")), right, "bucket")
    return pairs.filter(col("other").isNull() | (col("other") < col("component")))


def _build_prefix_buckets(threshold: float, nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Emit a bucket for each shingle that could be the rarest one shared with a near duplicate.

    A shingle qualifies if its suffix sum of weights is large enough, and that sum also bounds the
    overlap. IDF weights the first shingles highest, so the TF prefix contains the TF-IDF prefix.
    """
    sizes = tasks.list_sizes(nodes["shingles"])
    row_idx = arrays.segment_ids(sizes)
    bounds = list(pairwise(arrays.sizes_to_offsets(sizes).tolist()))
    suffix_sums = {}
    for weights_col, shared_col, _ in _WEIGHTINGS:
        weights = nodes[weights_col].flatten().to_numpy()
        suffix_sums[shared_col] = np.concatenate(
            [np.cumsum(weights[i:j][::-1])[::-1] for i, j in bounds]
        )
    prefix_idx = np.flatnonzero(
        suffix_sums["n_shared"] >= threshold * nodes["n_total"].to_numpy()[row_idx]
    )
    columns = {
        name: (
            suffix_sums[name][prefix_idx]
            if name in suffix_sums
            else nodes[name].take(row_idx[prefix_idx])
        )
        for name in ("node", "component", *_SUM_NAMES)
    }
    return pa.record_batch(
        columns | {"bucket": nodes["shingles"].flatten().take(prefix_idx)}
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _verified(pairs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """Return node ids (a, b) of candidate pairs that meet the threshold under either weighting."""
    min_overlaps, overlap_conditions = [], []
    for weights_col, shared_col, total_col in _WEIGHTINGS:
        min_overlap = _required_overlap(f"a.{total_col}", f"b.{total_col}", threshold)
        min_overlaps.append(min_overlap.alias(f"needed_{weights_col}"))
        overlap_conditions.append(
            least(f"a.{shared_col}", f"b.{shared_col}") >= min_overlap
        )
    candidates = (
        pairs.filter(col("a.node") != col("b.node"))
        .filter(reduce(or_, overlap_conditions))
        .select(col("a.node").alias("a"), col("b.node").alias("b"), *min_overlaps)
        .distinct()
    )
    for side in "a", "b":
        vectors = signed.select("node", "shingles", "weights", "counts")
        vectors = vectors.toDF(
            side, f"shingles_{side}", f"weights_{side}", f"counts_{side}"
        )
        candidates = skew_join(candidates, vectors, side)
    return tasks.map_slices(
        candidates, _filter_similar_pairs, "a long, b long", sized_by="shingles_a"
    )


def _filter_similar_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Keep pairs whose intersection (sum of minimum weights) meets the required overlap."""
    keys, pair_ids = [], []
    for side in "a", "b":
        shingles = pairs[f"shingles_{side}"]
        pair_ids.append(arrays.segment_ids(tasks.list_sizes(shingles)))
        keys.append(
            shingles.flatten().to_numpy() ^ arrays.mix64(pair_ids[-1]).view(np.int64)
        )
    keys, pair_ids = map(np.concatenate, (keys, pair_ids))
    order = np.argsort(keys)
    match_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    left_idx = order[match_idx]
    right_idx = order[match_idx + 1]
    is_similar = np.zeros(len(pairs), bool)
    for weights_col, _, _ in _WEIGHTINGS:
        weights = np.concatenate(
            [pairs[f"{weights_col}_{side}"].flatten().to_numpy() for side in "ab"]
        )
        overlap = np.bincount(
            pair_ids[left_idx],
            np.minimum(weights[left_idx], weights[right_idx]),
            len(pairs),
        )
        is_similar |= overlap >= pairs[f"needed_{weights_col}"].to_numpy()
    return pairs.select(["a", "b"]).filter(is_similar)
