"""Community detection in a bipartite member-item graph using label propagation.

Item and member labels are updated alternately (Barber and Clark, 2009) to prevent oscillation.
Members are never linked directly, so an item with many members costs only one edge per member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64

from devpulse.operators.joins import shuffle_join
from devpulse.sources.workspace import MaterializedResult


def propagate_labels(
    edges: DataFrame, within: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return member and item labels for materialized (member, item, integer weight) edges.

    Each member starts with its own `label`. In each iteration, every item takes the highest-weight
    label among its members, then every member takes the highest-weight label among its items, until
    no label changes. Convergence is guaranteed: a member keeps its label on a tie, so each change
    increases the total weight of edges whose endpoints share a label. The `within` columns identify
    independent graphs.
    """
    member_keys = [*within, "member"]
    item_keys = [*within, "item"]
    members = MaterializedResult(
        edges.select(member_keys).distinct().withColumn("label", col("member"))
    )

    def compute_item_labels() -> DataFrame:
        return _select_top_label(
            _sum_label_weights(
                shuffle_join(edges, members.rows, member_keys), item_keys
            ),
            item_keys,
        )

    while members.count:
        previous_labels = members.rows.select(
            *member_keys, col("label").alias("before")
        )
        label_weights = _sum_label_weights(
            shuffle_join(edges, compute_item_labels(), item_keys), member_keys
        )
        is_unchanged = col("label") == col("before")
        new_labels = _select_top_label(
            shuffle_join(label_weights, previous_labels, member_keys),
            [*member_keys, "before"],
            is_unchanged,
        )
        previous, members = members, MaterializedResult(
            new_labels, counting=~is_unchanged
        )
        previous.discard()
    return members.rows.drop("before"), compute_item_labels()


def _sum_label_weights(labeled_edges: DataFrame, node_keys: list[str]) -> DataFrame:
    return labeled_edges.groupBy(*node_keys, "label").agg(
        F.sum("weight").alias("weight")
    )


def _select_top_label(
    label_weights: DataFrame, node_keys: list[str], *tie_breakers: Column
) -> DataFrame:
    """Select the highest-weight label for each node.

    Ties left after `tie_breakers` are broken by label hash, which is deterministic and avoids a
    bias toward small ids.
    """
    sort_key = struct("weight", *tie_breakers, xxhash64("label"))
    return label_weights.groupBy(node_keys).agg(
        max_by("label", sort_key).alias("label")
    )
