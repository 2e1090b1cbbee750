"""Audits of the language snapshot: join coverage and changes between snapshots."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    translate,
    trunc,
    when,
)

from devpulse.functions.columns import all_not_null
from devpulse.operators.joins import skew_join
from devpulse.operators.languages import get_language_sizes

# Match quality of a repository name against the snapshot, from best to worst.
_COVERAGE_CLASSES = ("matched", "listed_empty", "case_only", "unlisted")


def compute_join_coverage(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute the language fact table's monthly coverage of active repositories, by match class.

    A repository is `matched` if any of its names that month has a language, `listed_empty` if one is
    listed with no languages, `case_only` if one matches only case-insensitively, and otherwise
    `unlisted`.
    """
    lowercase_name = translate("repo_name", ascii_uppercase, ascii_lowercase)
    has_language = array_size(array_compact("language.name")) > 0
    snapshot_repos = snapshot.filter(all_not_null("repo_name"))
    exact_lookup = snapshot_repos.groupBy("repo_name").agg(
        F.min(when(has_language, 0).otherwise(1)).alias("exact_class")
    )
    lowercase_lookup = snapshot_repos.select(
        lowercase_name.alias("folded"), lit(2).alias("folded_class")
    ).distinct()

    month = trunc("event_date", "month").alias("month_start")
    active_repos = events.filter(all_not_null("created_at", "repo_id")).select(
        month, "repo_id", "repo_name"
    )
    name_matches = skew_join(active_repos.distinct(), exact_lookup, "repo_name", "left")
    name_matches = skew_join(
        name_matches.withColumn("folded", lowercase_name),
        lowercase_lookup,
        "folded",
        "left",
    )
    best_class = F.min(coalesce("exact_class", "folded_class", lit(3))).alias("best")
    class_counts = (
        count_if(col("best") == rank).alias(name)
        for rank, name in enumerate(_COVERAGE_CLASSES)
    )
    return (
        name_matches.groupBy("month_start", "repo_id")
        .agg(best_class)
        .groupBy("month_start")
        .agg(count("*").alias("active_repos"), *class_counts)
        .withColumn("coverage", col("matched") / col("active_repos"))
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the (repository name, language) pairs that were `added`, `removed` or `resized`."""

    def prepare_snapshot(snapshot: DataFrame, label: str) -> DataFrame:
        sizes = get_language_sizes(snapshot).withColumnRenamed(
            "bytes", f"{label}_bytes"
        )
        return sizes.withColumn(f"in_{label}", lit(True))

    join_keys = ["repo_name", "language_name"]
    change_kind = (
        when(isnull("in_old"), "added")
        .when(isnull("in_new"), "removed")
        .when(~col("old_bytes").eqNullSafe(col("new_bytes")), "resized")
    )
    joined = prepare_snapshot(old_snapshot, "old").join(
        prepare_snapshot(new_snapshot, "new"), join_keys, "full"
    )
    changes = joined.select(
        *join_keys, change_kind.alias("change_kind"), "old_bytes", "new_bytes"
    )
    return changes.filter(all_not_null("change_kind"))
