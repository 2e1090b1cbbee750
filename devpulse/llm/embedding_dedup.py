"""Detect near-duplicate embeddings by counting collisions on sorted projections.

A window on one projection contains a fixed fraction of all vectors, so counting across an entire
label would take quadratic time. Large labels are therefore partitioned into cells (random
hyperplane LSH buckets), using as many independent hash tables as the target recall requires, and
`collisions` searches each cell. Tasks return link counts and local components rather than pairs.

Cells that remain oversized because their vectors are similar are split into tiles (block pairs).
Identical vectors are deduplicated first. Pairs within the core of a large cluster are never
compared, since they are all guaranteed to be linked.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from devpulse.llm import arrays, tasks
from devpulse.llm.collisions import CollisionSearch
from devpulse.operators.graphs import connected_components
from devpulse.operators.joins import skew_join
from devpulse.operators.ranking import min_row_per_key, top_k_per_group
from devpulse.sources.workspace import MaterializedResult

_CELL_KEYS = ["space", "depth", "table", "cell"]
_CORE_KEYS = ["space", "core"]
_LINKED_NODE_SCHEMA = "node long, n_links long, root long"
_CENTROID_SCHEMA = "space long, centres array<array<double>>"
# Multiple of the target cell size that indicates a dense cluster, and its centroid sample size.
_CROWDED, _CENTRE_SAMPLE = 4, 256
# Maximum clusters per space that get a core. Smaller clusters use the regular tiled search.
_MAX_CORES = 16


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    n_projections: int = 32,
    cell_rows: int = 4096,
) -> DataFrame:
    """Link same-label (vec_id, embedding, label) rows with cosine similarity >= `threshold`.

    Returns each vec_id with `n_links`, `component_id` (the minimum id in its connected component)
    and `kept` (true for that id). There are no false positives. A pair exactly at the threshold is
    found with probability `recall` at any input size, and closer pairs with higher probability.
    Each task holds about 2 * `cell_rows` vectors.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite value, or
    has a null label. Vectors of different dimensions are never linked to each other. Identical
    vectors are deduplicated for the search and all linked. Only the minimum row per id is used,
    and rows with a null id are dropped. Empty input produces an empty result.
    """
    if not (
        0 < threshold <= 1
        and 0 < recall < 1
        and 0 < n_projections < 256
        and cell_rows > 0
    ):
        raise ValueError(
            "Need a threshold in (0, 1], a recall in (0, 1) and 1 to 255 projections"
        )
    # Split the false negative budget evenly between LSH bucketing and collision counting.
    search = CollisionSearch(threshold, (1 + recall) / 2, n_projections)
    vectors = tasks.checkpoint_step(_digest_embeddings(embeddings))
    digests = tasks.checkpoint_step(vectors.rows.select("vec_id", "digest")).rows
    distinct = tasks.checkpoint_step(
        vectors.rows.filter(col("digest").isNotNull())
        .groupBy("digest", "label", "vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    vectors.discard()
    bucketed = tasks.checkpoint_step(_with_cells(distinct.rows, search, cell_rows))
    distinct.discard()

    nodes = _with_cores(bucketed, threshold, cell_rows)
    tiles = _tiles(_explode_by_table(nodes), cell_rows).groupBy(
        *_CELL_KEYS, "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(search, tile), _LINKED_NODE_SCHEMA
    )
    links = tasks.checkpoint_step(tile_links.union(_link_within_cores(nodes))).rows
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    node_results = (
        nodes.select("digest", "node", "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(skew_join(components, min_ids, "component"), "node", "left")
    )
    valid = skew_join(digests, node_results, "digest").select(
        "vec_id",
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("least", "node").alias("component_id"),
    )
    invalid = digests.filter(col("digest").isNull()).select("vec_id", lit(0), "vec_id")
    return valid.union(invalid).withColumn("kept", col("vec_id") == col("component_id"))


def _digest_embeddings(embeddings: DataFrame) -> DataFrame:
    """Deduplicate by id and add a `digest` of the label and vector, null if it cannot be linked.

    Single-precision input is preserved for storage and shuffles. Arithmetic uses double precision.
    """
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vectors = embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        "label",
        col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    digest = when(
        _is_comparable(), unhex(sha2(to_json(struct("label", "vector")), 256))
    )
    return min_row_per_key(vectors, ["vec_id"], []).withColumn("digest", digest)


def _is_comparable() -> Column:
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return col("label").isNotNull() & is_finite & exists("vector", lambda x: x != 0)


def _with_cells(nodes: DataFrame, search: CollisionSearch, cell_rows: int) -> DataFrame:
    """Add each node's `space` (its label and dimension group) and `cells` (one per hash table)."""
    with_length = nodes.withColumn("length", size("vector"))
    depth = greatest(ceil(log2(count("*") / cell_rows)), lit(0)).cast("int")
    spaces = with_length.groupBy("label", "length").agg(
        F.min("node").alias("space"), depth.alias("depth")
    )
    members = skew_join(with_length, spaces, ["label", "length"])
    members = members.select("digest", "node", "copies", "vector", "space", "depth")
    schema = f"{members.schema.toDDL()}, cells array<long>"
    return tasks.map_slices(
        members, partial(_assign_cells, search), schema, sized_by="vector"
    )


def _explode_by_table(nodes: DataFrame) -> DataFrame:
    """Explode to one row per node and hash table. The result is shuffled but never persisted."""
    return nodes.select("*", posexplode("cells").alias("table", "cell")).drop("cells")


def _assign_cells(search: CollisionSearch, batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by("space")
    space_offsets = arrays.run_offsets(batch["space"].to_numpy())
    output_batches = []
    for start, stop in zip(space_offsets, space_offsets[1:]):
        members = batch[start:stop]
        depth = members["depth"][0].as_py()
        cells = _compute_lsh_codes(
            _to_scaled_matrix(members["vector"]), depth, _table_count(search, depth)
        )
        cells_col = tasks.build_list_column(
            len(cells) * np.arange(len(members) + 1), cells.T.ravel()
        )
        output_batches.append(members.append_column("cells", cells_col))
    return pa.concat_batches(output_batches)


def _table_count(search: CollisionSearch, depth: int) -> int:
    """Return the number of hash tables needed to meet the recall for a pair at the threshold."""
    p_collision = (1 - math.acos(search.threshold) / math.pi) ** depth
    return (
        math.ceil(math.log1p(-search.recall) / math.log1p(-p_collision))
        if p_collision < 1
        else 1
    )


def _compute_lsh_codes(vectors: np.ndarray, depth: int, n_tables: int) -> np.ndarray:
    """Return (table, vector) LSH codes, with a sign bit for each of `depth` random hyperplanes."""
    codes = np.empty((n_tables, len(vectors)), np.int64)
    for table in range(n_tables):
        normals = np.random.default_rng([1, table]).standard_normal(
            (vectors.shape[1], depth)
        )
        codes[table] = (vectors @ normals > 0) @ (1 << np.arange(depth))
    return codes


def _with_cores(
    bucketed: MaterializedResult, threshold: float, cell_rows: int
) -> DataFrame:
    """Add `core`: the space's first centroid (1-based) within half the threshold angle, or 0.

    Any two vectors in a core are linked regardless of its centroid, so the choice of centroids
    only affects performance.
    """
    cells = bucketed.rows.withColumn("cell", col("cells")[0])
    dense_cells = (
        cells.groupBy("space", "cell")
        .count()
        .filter(col("count") > _CROWDED * cell_rows)
    )
    by_size = [desc("count"), asc("cell")]
    top_cells = tasks.checkpoint_step(
        top_k_per_group(dense_cells, ["space"], by_size, _MAX_CORES, "crowd")
    )
    if not top_cells.count:
        return bucketed.rows.withColumn("core", lit(0))

    def dot_product(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
        )

    vector = col("vector").cast("array<double>")
    sq_norm = col("square")
    min_dot = (math.sqrt((1 + threshold) / 2) + 1e-9) * sqrt(sq_norm)
    is_near = transform(
        "centres", lambda centroid: dot_product(vector, centroid) >= min_dot
    )
    core = when(sq_norm.between(1e-200, 1e200), array_position(is_near, True))
    centroids = _compute_centroids(skew_join(cells, top_cells.rows, ["space", "cell"]))
    with_cores = tasks.checkpoint_step(
        skew_join(bucketed.rows, centroids, "space", "left")
        .withColumn("square", dot_product(vector, vector))
        .select(*bucketed.rows.columns, coalesce(core, lit(0)).alias("core"))
    )
    bucketed.discard()
    return with_cores.rows


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Estimate each space's cluster centroids, largest cluster first. Each has norm at most 1."""

    def estimate_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("crowd", "ascending"), ("rank", "ascending")])
        vectors = _to_scaled_matrix(sample["vector"].combine_chunks())
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        sums = np.add.reduceat(
            unit_vectors, arrays.run_offsets(sample["crowd"].to_numpy())[:-1]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        return pa.table(
            {"space": sample["space"][:1], "centres": [list(sums / norms.clip(1))]}
        )

    samples = top_k_per_group(
        members, ["space", "crowd"], [xxhash64("node")], _CENTRE_SAMPLE, "rank"
    )
    return samples.groupBy("space").applyInArrow(estimate_centroids, _CENTROID_SCHEMA)


def _link_within_cores(nodes: DataFrame) -> DataFrame:
    members = nodes.filter(col("core") > 0)
    cores = members.groupBy(_CORE_KEYS).agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    n_links = col("size") - col("copies")
    return skew_join(members, cores, _CORE_KEYS).select("node", n_links, "root")


def _tiles(cells: DataFrame, cell_rows: int) -> DataFrame:
    """Hash-partition each cell's nodes into blocks, and pair the blocks into (low, high) tiles.

    Each core has its own range of blocks, which are paired only with blocks outside that range.
    """
    cell_window = Window.partitionBy(_CELL_KEYS)
    n_blocks = col("n_own")
    first_block = col("first")
    block_ranges = (
        cells.groupBy(*_CELL_KEYS, "core")
        .agg(ceil(count("*") / cell_rows).alias("n_own"))
        .withColumn(
            "first", F.sum(n_blocks).over(cell_window.orderBy("core")) - n_blocks
        )
        .withColumn("n_skipped", when(col("core") > 0, n_blocks).otherwise(0))
        .withColumn("n_met", F.sum(n_blocks).over(cell_window) - col("n_skipped"))
    )
    pair_idx = col("met")
    return (
        skew_join(cells, block_ranges.filter(col("n_met") > 0), [*_CELL_KEYS, "core"])
        .withColumn("block", first_block + pmod(xxhash64("node"), n_blocks))
        .withColumn("met", explode(sequence(lit(0), col("n_met") - 1)))
        .withColumn(
            "other",
            when(pair_idx < first_block, pair_idx).otherwise(
                pair_idx + col("n_skipped")
            ),
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select(*_CELL_KEYS, "low", "high", "block", "node", "copies", "vector")
    )


def _search_tile(search: CollisionSearch, tile: pa.Table) -> pa.Table:
    """Return each linked node in a tile with its link count and its local component's root."""
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    depth, table, low, high = (
        tile[name][0].as_py() for name in ("depth", "table", "low", "high")
    )
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
    earlier_cells = _compute_lsh_codes(vectors, depth, table).T
    n_queries = np.count_nonzero(tile["block"].to_numpy() == low)
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for a, b in search.similar_pairs(
        vectors, n_queries, 0 if low == high else n_queries
    ):
        # To avoid double counting, keep a pair only in the first table where it shares a cell.
        is_new = (earlier_cells[a] != earlier_cells[b]).all(axis=1)
        a, b = a[is_new], b[is_new]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        _merge_components(roots, a, b)
    return pa.table({"node": nodes, "n_links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the components of each pair (a, b) in place, using union-find.

    On entry and exit, `roots` maps each node to the lowest index in its component.
    """
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _to_scaled_matrix(column: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
