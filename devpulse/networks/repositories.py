"""Relationships between repositories: shared names, forks and shared contributors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, col

from devpulse.functions import payloads
from devpulse.functions.columns import all_not_null, evaluate_once
from devpulse.operators import graphs
from devpulse.operators.bots import filter_human_events, filter_contributions
from devpulse.operators.events import filter_by_event_types
from devpulse.operators.joins import skew_join
from devpulse.operators.languages import get_language_sizes
from devpulse.operators.ranking import min_row_per_key
from devpulse.operators.similarity import find_similar_sets
from devpulse.sources.schemas import FORK_EVENT
from devpulse.sources.workspace import materialize

_AS_MEMBERSHIPS = {"actor_id": "member", "repo_id": "item"}


def find_identity_groups(events: DataFrame) -> DataFrame:
    """Group repository ids that are connected by having used the same name at any time."""
    repo_names = events.filter(all_not_null("repo_id", "repo_name")).select(
        "repo_id", "repo_name"
    )
    groups = graphs.group_by_shared_items(repo_names.toDF("member", "item"))
    return groups.withColumnsRenamed(
        {"member": "repo_id", "n_members": "group_repos", "n_items": "group_names"}
    )


def resolve_fork_lineage(events: DataFrame) -> DataFrame:
    """Return each fork's parent, root repository and depth in the fork tree.

    A repository that is reported as a fork several times keeps its earliest parent.
    """
    edges = filter_by_event_types(events, FORK_EVENT).select(
        evaluate_once(payloads.forkee_id("payload")).alias("node"),
        "created_at",
        col("repo_id").alias("parent"),
    )
    valid_edges = edges.filter(col("node") != col("parent"))
    roots = graphs.find_tree_roots(
        min_row_per_key(valid_edges, ["node"], ["created_at", "parent"])
    )
    return roots.withColumnsRenamed(
        {"node": "repo_id", "parent": "parent_id", "root": "root_id"}
    )


def compute_repo_page_rank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute repository PageRank on the unweighted actor-repository graph, excluding bots."""
    actor_repos = (
        filter_human_events(events)
        .filter(all_not_null("repo_id"))
        .select("actor_id", "repo_id")
        .distinct()
    )
    edges = actor_repos.withColumnsRenamed(_AS_MEMBERSHIPS)
    scores = graphs.bipartite_page_rank(edges, iterations, damping)
    return scores.withColumnsRenamed({"item": "repo_id", "degree": "n_actors"})


def find_similar_by_contributors(
    events: DataFrame, min_jaccard: float = 0.5, min_actors: int = 3
) -> DataFrame:
    """Find all repository pairs whose contributor sets meet the Jaccard similarity threshold."""
    memberships = filter_contributions(events).withColumnsRenamed(_AS_MEMBERSHIPS)
    return find_similar_sets(memberships, min_jaccard, min_actors).withColumnsRenamed(
        {"item_a": "repo_a", "item_b": "repo_b", "shared": "shared_actors"}
    )


def infer_languages(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Infer missing languages from the primary language of the nearest repositories that have one.

    Repositories are neighbours if they share a contributor. The primary language is the one with
    the most bytes.
    """
    contributions = materialize(
        filter_contributions(events)
        .select("actor_id", "repo_id", "repo_name")
        .distinct()
    )
    repo_names = contributions.select("repo_id", "repo_name").distinct()
    repo_languages = skew_join(
        repo_names, get_language_sizes(snapshot), "repo_name"
    ).select(
        col("repo_id").alias("item"),
        bitwise_not("bytes").alias("largest_first"),
        col("language_name").alias("label"),
    )
    primary_languages = min_row_per_key(
        repo_languages, ["item"], ["largest_first", "label"]
    )
    memberships = contributions.drop("repo_name").withColumnsRenamed(_AS_MEMBERSHIPS)
    nearest_labels = graphs.find_nearest_labels(memberships, primary_languages)
    return nearest_labels.withColumnsRenamed(
        {"item": "repo_id", "label": "language_name"}
    )
