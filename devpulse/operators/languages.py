"""Repository language transformations and joins to events on the exact repository name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline

from devpulse.functions.columns import all_not_null


def unnest_languages(snapshot: DataFrame) -> DataFrame:
    """Explode each language array into (repo_name, language_name) rows.

    Empty or null arrays produce no rows. Null elements and duplicates are preserved.
    """
    return snapshot.select("repo_name", explode("language.name").alias("language_name"))


def get_distinct_repo_languages(languages: DataFrame) -> DataFrame:
    """Return the distinct (repo_name, language_name) pairs where neither is null."""
    keys = ["repo_name", "language_name"]
    return languages.filter(all_not_null(*keys)).select(keys).distinct()


def find_repos_with_changed_languages(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each `repo_name` whose set of languages differs between two unnested snapshots."""
    combined = get_distinct_repo_languages(old).unionByName(
        get_distinct_repo_languages(new)
    )
    changed_pairs = (
        combined.groupBy("repo_name", "language_name").count().filter(col("count") == 1)
    )
    return changed_pairs.select("repo_name").distinct()


def get_language_sizes(snapshot: DataFrame) -> DataFrame:
    """Return the maximum `bytes` for each non-null (repo_name, language_name) in a snapshot."""
    keys = ["repo_name", "language_name"]
    repo_languages = snapshot.select(
        "repo_name", inline("language").alias("language_name", "bytes")
    )
    return (
        repo_languages.filter(all_not_null(*keys))
        .groupBy(keys)
        .agg(F.max("bytes").alias("bytes"))
    )


def inner_join_languages(df: DataFrame, languages: DataFrame) -> DataFrame:
    """Inner join to the distinct languages on `repo_name`, dropping rows without a language.

    The join fans out to one row per language, so first reduce `df` to the grain being counted.
    """
    return df.join(get_distinct_repo_languages(languages), "repo_name")


def left_join_languages(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Left join events to every snapshot entry on `repo_name`, with a null language if none."""
    repo_languages = languages.select("repo_name", "language_name")
    return events.join(repo_languages, "repo_name", "left").select(
        *events.columns, "language_name"
    )
