"""The two daily fact tables. A repository is active on any day it has an event."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if

from devpulse.operators.languages import inner_join_languages
from devpulse.sources.schemas import CREATE_EVENT


def daily_activity(events: DataFrame) -> DataFrame:
    """Count distinct active repositories and create-event rows per day."""
    return events.groupBy(col("event_date").alias("report_date")).agg(
        count_distinct("repo_id").alias("active_repos_number"),
        count_if(col("type") == CREATE_EVENT).alias("create_events_number"),
    )


def daily_language_activity(events: DataFrame, languages: DataFrame) -> DataFrame:
    """Count distinct active repository ids per day and language, joining on `repo_name`.

    Events are deduplicated by day and repository first, so even a repository with a third of all
    events does not skew the join.
    """
    report_date = col("event_date").alias("report_date")
    daily_repos = events.select(report_date, "repo_name", "repo_id").distinct()
    return (
        inner_join_languages(daily_repos, languages)
        .groupBy("report_date", "language_name")
        .agg(count_distinct("repo_id").alias("active_repos_number"))
    )
