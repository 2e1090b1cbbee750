"""Entry points for running the graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from devpulse import study
from devpulse.inputs import read_events
from devpulse.networks import people, repositories
from devpulse.sources.dataset import Dataset


def repo_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group repository ids that share names, which makes joining languages by name ambiguous."""
    return repositories.find_identity_groups(read_events(spark, data_dir))


def fork_lineage_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each fork to its root repository."""
    return repositories.resolve_fork_lineage(read_events(spark, data_dir))


def repo_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories by PageRank centrality among human actors, regardless of event volume."""
    return repositories.compute_repo_page_rank(read_events(spark, data_dir))


def similar_repos_by_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories with similar contributors, which may double-count one active project."""
    return repositories.find_similar_by_contributors(read_events(spark, data_dir))


def spread_repo_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a language for each repository missing from the snapshot."""
    snapshot = Dataset(spark, data_dir).repo_languages
    return repositories.infer_languages(read_events(spark, data_dir), snapshot)


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected groups of contributors before and after the split date."""
    return people.find_connected_groups(read_events(spark, data_dir), study.SPLIT_DATE)


def developer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly developer communities and track how they form, merge and split."""
    members = people.detect_monthly_communities(read_events(spark, data_dir))
    return people.build_community_history(members, study.SPLIT_DATE)
