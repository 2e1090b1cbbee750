"""Graph algorithms as joins and aggregations.

Every step is stored in the shared folder, so a lost executor costs one step at most and plans stay
short. Neighbours are combined by aggregation and never gathered, so a node may have any degree.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    stack,
    struct,
    when,
    xxhash64,
)

from devpulse.functions.columns import all_not_null
from devpulse.operators.joins import skew_join
from devpulse.sources.schemas import INT, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult, Workspace, materialize

# Steps that share a plan also share the shuffles of the edges.
_STEPS_PER_PLAN = 5


def connected_components(edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Give the nodes of an undirected graph (a, b) a `component`, equal for connected nodes.

    The columns `within` tell separate graphs apart. This is randomised contraction, after Bögeholz,
    Brand and Todor (2020). A fixed share of the nodes is merged away in every pass, so the number
    of passes grows with the logarithm of the graph's size, however long its paths are.
    """
    graph = MaterializedResult(_simplify_edges(edges, within))
    merges: list[MaterializedResult] = []
    while graph.count or not merges:
        merges.append(
            MaterializedResult(
                _choose_merge_targets(graph.rows, within, seed=len(merges))
            )
        )
        contracted = graph.rows
        for end in "a", "b":
            renamed = contracted.withColumnRenamed(end, "node")
            merged = skew_join(renamed, merges[-1].rows, [*within, "node"])
            contracted = merged.drop("node").withColumnRenamed("component", end)
        graph, previous = MaterializedResult(_simplify_edges(contracted, within)), graph
        previous.discard()

    def follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
        onward = later.withColumnsRenamed({"node": "via", "component": "final"})
        joined = skew_join(
            earlier.withColumnRenamed("component", "via"),
            onward,
            [*within, "via"],
            "left",
        )
        return joined.select(
            *within, "node", coalesce("final", "via").alias("component")
        )

    components = materialize(reduce(follow, (merge.rows for merge in reversed(merges))))
    for stored in graph, *merges:
        stored.discard()
    return components


def group_by_shared_items(
    memberships: DataFrame, within: tuple[str, ...] = ()
) -> DataFrame:
    """Group the members of (member, item) pairs that are connected through shared items.

    Returns each member with `group_id`, its group's least member, and `n_members` and `n_items`.
    Members are linked to their item's least member only: that connects them as well as all pairs
    would, with one edge each.
    """
    pairs = materialize(memberships.select(*within, "member", "item").distinct())
    anchors = materialize(
        pairs.groupBy(*within, "item").agg(F.min("member").alias("a"))
    )
    edges = skew_join(
        pairs.withColumnRenamed("member", "b"), anchors, [*within, "item"]
    )
    components = connected_components(edges, within).withColumnRenamed("node", "member")

    # Each item is counted with its least member, and so exactly once.
    owned = anchors.select(*within, col("a").alias("member"), lit(1).alias("n_items"))
    members = (
        pairs.select(*within, "member", lit(0).alias("n_items"))
        .unionByName(owned)
        .groupBy(*within, "member")
        .agg(F.sum("n_items").alias("n_items"))
    )
    labelled = materialize(
        members.join(components, [*within, "member"], "left").withColumn(
            "component", coalesce("component", "member")
        )
    )
    groups = labelled.groupBy(*within, "component").agg(
        F.min("member").alias("group_id"),
        count("*").alias("n_members"),
        F.sum("n_items").alias("n_items"),
    )
    joined = skew_join(labelled.drop("n_items"), groups, [*within, "component"])
    return joined.drop("component")


def bipartite_page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """PageRank of the items in an undirected graph of distinct (member, item) edges.

    Returns item, degree and score after exactly `iterations` simultaneous updates of all nodes.
    An item's score depends only on the members' one update earlier, and theirs only on the items'
    before that, so each update is computed for one side alone, at half the cost.
    """
    links = materialize(edges.select("member", "item"))
    degrees = {
        side: MaterializedResult(links.groupBy(side).count())
        for side in ("item", "member")
    }
    n_nodes = max(sum(stored.count for stored in degrees.values()), 1)

    giver, taker = ("member", "item") if iterations % 2 else ("item", "member")
    scores = (
        degrees[giver].rows.toDF(giver, "degree").withColumn("score", lit(1 / n_nodes))
    )
    for step in range(1, iterations + 1):
        shares = scores.select(giver, (col("score") / col("degree")).alias("share"))
        score = (1 - damping) / n_nodes + damping * F.sum("share")
        received = skew_join(links, shares, giver).groupBy(taker)
        scores = received.agg(count("*").alias("degree"), score.alias("score"))
        if step % _STEPS_PER_PLAN == 0 and step < iterations:
            scores = materialize(scores)
        giver, taker = taker, giver
    return scores


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Add `root` and `depth` to (node, parent) rows, one for each node; null behind a cycle.

    Every pass doubles the distance that a node has looked up its chain. A chain of any finite depth
    has a node that each pass settles, so a pass that settles none leaves only cycles.
    """
    links = materialize(parents.select("node", "parent"))
    reached = links.select(
        "*", col("parent").alias("top"), lit(1).cast("long").alias("depth")
    ).withColumn("settled", lit(False))
    stored, open_before = None, None
    while True:
        ahead = reached.select(
            col("node").alias("top"), struct("top", "depth", "settled").alias("ahead")
        )
        advanced = skew_join(
            reached.filter(~col("settled")), ahead, "top", "left"
        ).select(
            "node",
            "parent",
            coalesce("ahead.top", "top").alias("top"),
            (col("depth") + coalesce("ahead.depth", lit(0))).alias("depth"),
            coalesce("ahead.settled", lit(True)).alias("settled"),
        )
        previous = stored
        stored = MaterializedResult(
            reached.filter("settled").unionByName(advanced), counting=~col("settled")
        )
        if previous:
            previous.discard()
        reached = stored.rows
        if stored.count in (0, open_before):
            break
        open_before = stored.count
    return reached.select(
        "node",
        "parent",
        when(col("settled"), col("top")).alias("root"),
        when(col("settled"), col("depth")).cast("int").alias("depth"),
    )


def find_nearest_labels(memberships: DataFrame, labels: DataFrame) -> DataFrame:
    """Spread (item, label) outward through the members that items share, breadth first.

    Returns each unlabelled item with `hops` to the nearest labelled ones and their least `label`,
    both null if there is no path. The links are stored once, and a pass writes only the items that
    it newly reaches. Neighbours are at most one hop apart, so it looks back two passes only.
    """
    least = F.min("label").alias("label")
    all_links = materialize(memberships.select("member", "item"))
    sources = materialize(labels)
    links = materialize(skew_join(all_links, sources, "item", "left_anti"))

    def next_to(frontier: DataFrame, through: DataFrame) -> DataFrame:
        carriers = skew_join(through, frontier, "item").groupBy("member").agg(least)
        return skew_join(links, carriers, "member").groupBy("item").agg(least)

    folder = Workspace(links.sparkSession, "frontiers")
    folder.remove_at_exit()
    schema = build_schema(sources.select("item", "label").schema, hops=INT)
    reached = Table(links.sparkSession, folder.path, schema, ("hops",))
    hops, frontier = 1, next_to(sources.select("item", "label"), all_links)
    while reached.append(frontier.withColumn("hops", lit(hops))):
        latest = reached.read([(hops,)])
        recent = reached.read([(hops - 1,), (hops,)])
        hops, frontier = hops + 1, next_to(latest, links).join(
            recent, "item", "left_anti"
        )
    return links.select("item").distinct().join(reached.read(), "item", "left")


def _simplify_edges(edges: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """Each edge once, and no loops."""
    ends = F.least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*within, *ends).distinct()


def _choose_merge_targets(
    edges: DataFrame, within: tuple[str, ...], seed: int
) -> DataFrame:
    """Each node picks its neighbour of least hash, and merges into it or into its own pick.

    Thanks to the second step a hub and all its leaves merge at once. A new seed for each pass keeps
    any numbering of the nodes from being a bad case.
    """

    def rank(node: str) -> Column:
        return xxhash64(lit(seed), node)

    both_ways = edges.select(
        *within, stack(lit(2), "a", "b", "b", "a").alias("node", "pick")
    )
    # With this filter both sides of the join have the same plan, and share its shuffle.
    neighbours = both_ways.filter(all_not_null(*within, "node")).groupBy(
        *within, "node"
    )
    picks = neighbours.agg(min_by("pick", rank("pick")).alias("pick"))
    chains = skew_join(picks, picks.toDF(*within, "pick", "onward"), [*within, "pick"])
    target = when(rank("pick") <= rank("onward"), col("pick")).otherwise(col("onward"))
    return chains.select(*within, "node", target.alias("component"))
