"""Jobs that repair tables after duplicate loads, late-arriving data and snapshot changes."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from devpulse.functions.columns import all_not_null, zero_if_null
from devpulse.operators.events import (
    collect_distinct_days,
    flatten_events,
    nest_events,
    filter_by_days,
)
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.operators.languages import find_repos_with_changed_languages
from devpulse.operators.uniqueness import deduplicate_by_id
from devpulse.sources.tables import Table
from devpulse.sources.workspace import materialize


@dataclass(frozen=True)
class DedupeReport:
    """Row counts from a deduplication run. The three counts sum to the source row count."""

    rows_kept: int
    repeats_removed: int
    rows_quarantined: int


def write_deduplicated_events(
    events: DataFrame, table: Table, quarantine_table: Table
) -> DedupeReport:
    """Write one row per id to `table`, and rows with a null id to `quarantine_table`."""
    rows_quarantined = quarantine_table.overwrite(events.filter(~all_not_null("id")))
    rows_written = table.overwrite(deduplicate_by_id(events.select(table.schema.names)))
    return DedupeReport(
        rows_written, events.count() - rows_written - rows_quarantined, rows_quarantined
    )


def write_repaired_source(source: DataFrame, table: Table) -> int:
    """Write a copy of a nested source, projected to the table's columns and deduplicated by id."""
    flat_events = flatten_events(source.select(table.schema.names))
    return table.overwrite(nest_events(deduplicate_by_id(flat_events)))


def recompute_late_days(
    fact_table: Table, events: DataFrame, loaded_since: datetime
) -> list[date]:
    """Recompute the activity fact for every day with rows loaded at or after `loaded_since`."""
    new_events = events.filter(
        all_not_null("created_at") & (col("loaded_at") >= loaded_since)
    )
    affected_days = collect_distinct_days(new_events, "event_date")
    fact_table.replace_partitions(
        daily_activity(filter_by_days(events, "event_date", affected_days))
    )
    return affected_days


def restate_languages(
    fact_table: Table,
    events: DataFrame,
    languages: DataFrame,
    previous_languages: DataFrame | None = None,
) -> DataFrame:
    """Restate the language fact with a new snapshot, overwriting only the partitions that change.

    Returns the changed counts: report_date, language_name, old_repos, new_repos, difference.

    Pass `previous_languages` only if the entire fact table is consistent with the events and that
    snapshot. Only days with events for repository names whose languages changed are then read and
    recomputed.
    """
    affected_partitions = None
    if previous_languages is not None:
        repo_days = events.select("event_date", "repo_name").distinct()
        affected_repo_days = repo_days.join(
            find_repos_with_changed_languages(previous_languages, languages),
            "repo_name",
            "left_semi",
        )
        affected_days = collect_distinct_days(affected_repo_days, "event_date")
        events = filter_by_days(events, "event_date", affected_days)
        affected_partitions = [(day,) for day in affected_days]
    restated = materialize(daily_language_activity(events, languages))
    old_counts, new_counts = (
        df.withColumnRenamed("active_repos_number", name)
        for df, name in (
            (fact_table.read(affected_partitions), "old_repos"),
            (restated, "new_repos"),
        )
    )
    changes = materialize(
        old_counts.unionByName(new_counts, allowMissingColumns=True)
        .groupBy("report_date", "language_name")
        .agg(
            F.max("old_repos").alias("old_repos"), F.max("new_repos").alias("new_repos")
        )
        .filter(~col("old_repos").eqNullSafe(col("new_repos")))
    )
    changed_days = collect_distinct_days(changes, "report_date")
    fact_table.replace_partitions(
        filter_by_days(restated, "report_date", changed_days),
        [(day,) for day in changed_days],
    )
    counts = changes.withColumns(
        {name: zero_if_null(name) for name in ("old_repos", "new_repos")}
    )
    return counts.withColumn("difference", col("new_repos") - col("old_repos"))
