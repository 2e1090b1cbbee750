"""Collaboration networks of people who contribute to the same repositories."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    trunc,
    when,
)

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.operators import graphs
from devpulse.operators.bots import filter_contributions
from devpulse.operators.joins import shuffle_join
from devpulse.operators.propagation import propagate_labels
from devpulse.sources.workspace import materialize


def find_connected_groups(events: DataFrame, split_date: date) -> DataFrame:
    """Group contributors connected through shared repositories, before and after `split_date`."""
    memberships = (
        filter_contributions(events)
        .filter(all_not_null("created_at"))
        .select(
            when(col("event_date") < split_date, "before")
            .otherwise("after")
            .alias("period"),
            col("actor_id").alias("member"),
            col("repo_id").alias("item"),
        )
    )
    return graphs.group_by_shared_items(
        memberships, within=("period",)
    ).withColumnsRenamed(
        {"member": "actor_id", "n_members": "group_actors", "n_items": "group_repos"}
    )


def build_monthly_edges(events: DataFrame) -> DataFrame:
    """Build monthly contributor-repository edges: month_start, member, item, weight (active days).

    Repositories with only one contributor in a month connect no one and are excluded.
    """
    edges = materialize(
        filter_contributions(events)
        .filter(all_not_null("created_at"))
        .groupBy(
            trunc("event_date", "month").alias("month_start"),
            col("actor_id").alias("member"),
            col("repo_id").alias("item"),
        )
        .agg(bit_count(bit_or(expr("shiftleft(1L, day(event_date))"))).alias("weight"))
    )
    shared_repos = edges.groupBy("month_start", "item").count().filter(col("count") > 1)
    return materialize(
        shuffle_join(edges, shared_repos, ["month_start", "item"], "left_semi")
    )


def detect_monthly_communities(events: DataFrame) -> DataFrame:
    """Assign each (month_start, actor_id) a `community_id` using label propagation.

    `community_id` is the community's minimum actor id. `days` sums the actor's active days on
    shared repositories, and `days_inside` only those on the community's own repositories.
    """
    edges = build_monthly_edges(events)
    member_labels, item_labels = propagate_labels(edges, within=("month_start",))
    labelled_edges = shuffle_join(edges, member_labels, ["month_start", "member"])
    labelled_edges = shuffle_join(
        labelled_edges,
        item_labels.withColumnRenamed("label", "home"),
        ["month_start", "item"],
    )
    internal_weight = when(col("label") == col("home"), col("weight"))
    members = materialize(
        labelled_edges.groupBy(
            "month_start", col("member").alias("actor_id"), "label"
        ).agg(
            F.sum("weight").alias("days"),
            zero_if_null(F.sum(internal_weight)).alias("days_inside"),
        )
    )
    community_ids = members.groupBy("month_start", "label").agg(
        F.min("actor_id").alias("community_id")
    )
    return shuffle_join(members, community_ids, ["month_start", "label"]).drop("label")


def build_community_history(
    members: DataFrame, split_date: date, min_overlap: float = 0.3
) -> DataFrame:
    """Return one row per monthly community of two or more members, with its origin and fate.

    Communities in consecutive months are linked if they share at least two members, who make up at
    least `min_overlap` of the smaller one. `origin` is `formed` with no predecessor, `merged` with
    several, `split_off` if the only predecessor has other successors, and `continued` otherwise.
    The corresponding `fate` values are `dissolved`, `split`, `merged` and `continued`. `origin` is
    null in the first month and `fate` in the last. `predecessor_id` is the predecessor with the
    most shared members, and `cohesion` is the fraction of the members' active days spent within
    the community. The month containing `split_date` is its own `period`.
    """
    keys = ["month_start", "community_id"]
    members = materialize(members)
    communities = materialize(
        members.groupBy(keys)
        .agg(
            count("*").alias("n_actors"),
            (F.sum("days_inside") / F.sum("days")).alias("cohesion"),
        )
        .filter(col("n_actors") > 1)
    )
    links = materialize(_link_communities(members, communities, min_overlap))
    predecessor_keys = ["earlier_month", "earlier_id"]
    in_degrees = links.groupBy(keys).agg(count("*").alias("n_from"))
    out_degrees = links.groupBy(predecessor_keys).agg(count("*").alias("n_to"))
    links = shuffle_join(
        shuffle_join(links, in_degrees, keys), out_degrees, predecessor_keys
    )

    is_merge = F.max("n_from") > 1
    is_split = F.max("n_to") > 1
    origins = links.groupBy(keys).agg(
        when(is_merge, "merged")
        .when(is_split, "split_off")
        .otherwise("continued")
        .alias("came"),
        F.min(struct(-col("shared"), "earlier_id"))["earlier_id"].alias(
            "predecessor_id"
        ),
    )
    fates = links.groupBy(predecessor_keys).agg(
        when(is_split, "split").when(is_merge, "merged").otherwise("continued")
    )
    month = col("month_start")
    split_month = split_date.replace(day=1)
    period = when(month < split_month, "before").when(month > split_month, "after")
    first_month, last_month = (
        members.agg(agg_fn("month_start")).scalar() for agg_fn in (F.min, F.max)
    )
    return (
        communities.join(origins.hint("merge"), keys, "left")
        .join(fates.toDF(*keys, "went").hint("merge"), keys, "left")
        .select(
            *keys,
            period.otherwise("during").alias("period"),
            "n_actors",
            "cohesion",
            when(month > first_month, coalesce("came", lit("formed"))).alias("origin"),
            "predecessor_id",
            when(month < last_month, coalesce("went", lit("dissolved"))).alias("fate"),
        )
    )


def _link_communities(
    members: DataFrame, communities: DataFrame, min_overlap: float
) -> DataFrame:
    """Match communities in consecutive months. Each member yields at most one pair per month."""
    keys = ["month_start", "community_id"]
    members_with_size = shuffle_join(members, communities, keys).select(
        *keys, "n_actors", "actor_id"
    )
    previous_members = members_with_size.toDF(
        "earlier_month", "earlier_id", "earlier_actors", "actor_id"
    )
    lagged_members = previous_members.withColumn(
        "month_start", add_months("earlier_month", 1)
    )
    return (
        members_with_size.join(
            lagged_members.hint("merge"), ["month_start", "actor_id"]
        )
        .groupBy(*keys, "earlier_month", "earlier_id")
        .agg(
            count("*").alias("shared"),
            F.min(least("n_actors", "earlier_actors")).alias("smaller"),
        )
        .filter((col("shared") > 1) & (col("shared") >= min_overlap * col("smaller")))
    )
