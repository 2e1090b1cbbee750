"""Entry points for running the model jobs on a dataset directory.

Each function runs its job in a new workspace and returns the stored output. The incremental jobs
replay history: each run reads the source as of that run's timestamp.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct

from devpulse import study
from devpulse.errors import NotUniqueError
from devpulse.functions.columns import all_not_null
from devpulse.functions.dates import utc_day
from devpulse.inputs import read_events, read_languages, read_next_languages
from devpulse.operators.events import (
    flatten_events,
    filter_loaded_before,
    filter_by_event_types,
    filter_by_date_range,
)
from devpulse.operators.facts import daily_activity
from devpulse.operators.uniqueness import deduplicate_by_id
from devpulse.plans import incremental, repairs
from devpulse.plans.build import build_models
from devpulse.plans.models import Namespace
from devpulse.plans.payload_models import PayloadModels
from devpulse.plans.routing import separate_bad_lines
from devpulse.plans.upsert import UNCHANGED, upsert_events
from devpulse.sources import schemas
from devpulse.sources.dataset import Dataset
from devpulse.sources.schemas import CREATE_EVENT, FLAT_EVENT_COLUMNS, INT, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import Workspace, materialize

log = logging.getLogger(__name__)


def event_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every source row into the day-partitioned event table."""
    table = _create_namespace(spark).event_model
    table.overwrite(read_events(spark, data_dir))
    return table.read()


def repo_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the snapshot into a table of repository names and languages."""
    table = _create_namespace(spark).language_model
    table.overwrite(read_languages(spark, data_dir))
    return table.read()


def daily_activity_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table of active repositories and create events from all event types."""
    fact_table = _create_namespace(spark).activity_fact
    incremental.update_activity_fact(fact_table, read_events(spark, data_dir))
    return fact_table.read()


def daily_language_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily fact table of active repositories by language from all event types."""
    fact_table = _create_namespace(spark).language_fact
    events = read_events(spark, data_dir)
    languages = read_languages(spark, data_dir)
    incremental.update_language_fact(fact_table, events, languages)
    return fact_table.read()


def build_models_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and publish all models from the create events, and return both fact tables."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "models")
    target = Namespace(spark, workspace.path, database=workspace.name)
    create_events = filter_by_event_types(dataset.repo_events, CREATE_EVENT)
    build_models(create_events, dataset.repo_languages, target, full_refresh=True)
    return target.read_facts()


def build_models_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two scheduled builds, stopping the second after the event model and then resuming it."""
    dataset = Dataset(spark, data_dir)
    target = _create_namespace(spark)
    create_events = filter_by_event_types(dataset.repo_events, CREATE_EVENT)
    build_models(
        filter_loaded_before(create_events, study.FIRST_BUILD_AT),
        dataset.repo_languages,
        target,
    )
    build_models(
        create_events, dataset.repo_languages, target, stop_after="event_model"
    )
    build_models(create_events, dataset.repo_languages, target, resume=True)
    return target.read_facts()


def build_models_since_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with a quarter missing, backfill it, and return both facts with old and new counts."""
    dataset = Dataset(spark, data_dir)
    target = _create_namespace(spark)
    create_events = filter_by_event_types(dataset.repo_events, CREATE_EVENT)
    in_backfill_range = utc_day("created_at").between(
        study.BACKFILL_FIRST_DAY, study.BACKFILL_LAST_DAY
    )
    build_models(
        create_events.filter(~in_backfill_range.eqNullSafe(True)),
        dataset.repo_languages,
        target,
    )
    join_key = struct("report_date", "language_name").alias("key")
    old_count = col("active_repos_number").alias("old_active_repos_number")
    counts_before = materialize(target.read_facts().select(join_key, old_count))
    build_models(
        create_events, dataset.repo_languages, target, since=study.BACKFILL_FIRST_DAY
    )
    return (
        target.read_facts()
        .select("*", join_key)
        .join(counts_before, "key", "left")
        .drop("key")
    )


def build_payload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payloads to one typed table per event type and return the union of those tables."""
    models = PayloadModels(spark, Workspace(spark, "payloads").path)
    models.build(read_events(spark, data_dir))
    return models.read()


def build_retry_after_failed_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict build, retry on a deduplicated source copy, and return both attempts' results."""
    dataset = Dataset(spark, data_dir)
    target = _create_namespace(spark)
    create_events = filter_by_event_types(dataset.repo_events, CREATE_EVENT).filter(
        all_not_null("id", "created_at")
    )
    try:
        build_models(create_events, dataset.repo_languages, target, strict=True)
    except NotUniqueError as error:
        log.info("Repairing the source: %s", error)
    repaired_source = Table(
        spark, f"{target.root}/repaired_source", schemas.EVENT_SCHEMA
    )
    repairs.write_repaired_source(create_events, repaired_source)
    build_models(
        repaired_source.read(), dataset.repo_languages, target, strict=True, resume=True
    )
    return target.build_ledger.read().drop("entry_no")


def event_model_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table, then run the same incremental update twice to show idempotency."""
    events = read_events(spark, data_dir)
    table = _create_namespace(spark).event_model
    for run_at in study.FIRST_BUILD_AT, None, None:
        incremental.update_event_model(table, filter_loaded_before(events, run_at))
    return table.read().select(*FLAT_EVENT_COLUMNS)


def event_model_append_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the event table in append-only mode and return daily counts showing the duplicates."""
    events = read_events(spark, data_dir)
    table = _create_namespace(spark).event_model
    initial_events = filter_loaded_before(events, study.FIRST_BUILD_AT)
    incremental.append_incremental(table, partial(filter_by_date_range, initial_events))
    # read() resolves the file list now, and the next append does not modify those files.
    before_df = table.read().select(
        "event_date", lit(None).alias("id"), lit(1).alias("before")
    )
    incremental.append_incremental(table, partial(filter_by_date_range, events))
    after_df = table.read().select("event_date", "id", lit(0).alias("before"))
    rows_before = F.sum("before")
    rows_after = F.sum(1 - col("before"))
    by_day = before_df.unionByName(after_df).groupBy("event_date")
    return by_day.agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_appended"),
        rows_after.alias("rows_after"),
        count_distinct("id").alias("n_ids"),
    )


def daily_activity_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay three runs of the activity fact table, recording which run last wrote each day."""
    events = filter_by_date_range(
        read_events(spark, data_dir), incremental.MIN_HIGH_WATER_MARK
    )
    schema = build_schema(schemas.ACTIVITY_FACT_SCHEMA, written_by_run=INT)
    fact_table = Table(
        spark, Workspace(spark, "models") / "daily_activity", schema, ("report_date",)
    )

    def compute_rows(
        run_no: int, loaded_events: DataFrame, mark: date | None
    ) -> DataFrame:
        return daily_activity(filter_by_date_range(loaded_events, mark)).withColumn(
            "written_by_run", lit(run_no)
        )

    for run_no, run_at in enumerate(
        [study.FIRST_BUILD_AT, study.INCREMENTAL_BUILD_AT, None], start=1
    ):
        loaded_events = filter_loaded_before(events, run_at)
        incremental.overwrite_incremental(
            fact_table, partial(compute_rows, run_no, loaded_events)
        )
    return fact_table.read()


def daily_language_fact_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay two runs of the language fact table, each with a different language snapshot."""
    events = read_events(spark, data_dir).filter(all_not_null("created_at"))
    target = _create_namespace(spark)
    for run_at, read_snapshot in (study.FIRST_BUILD_AT, read_languages), (
        None,
        read_next_languages,
    ):
        target.language_model.overwrite(read_snapshot(spark, data_dir))
        loaded_events = filter_loaded_before(events, run_at)
        languages = target.language_model.read()
        incremental.update_language_fact(target.language_fact, loaded_events, languages)
    return target.language_fact.read()


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one flattened row per event id and log the number of duplicates removed."""
    workspace = Workspace(spark, "dedupe")
    table = Table(spark, workspace / "unique_events", schemas.FLAT_EVENT_SCHEMA)
    quarantine_table = Table(
        spark, workspace / "quarantined_events", schemas.FLAT_EVENT_SCHEMA
    )
    report = repairs.write_deduplicated_events(
        read_events(spark, data_dir), table, quarantine_table
    )
    log.info("%s", report)
    return table.read()


def upsert_events_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert archive events into the event table and return each row with its merge outcome."""
    workspace = Workspace(spark, "upsert")
    table = Namespace(spark, workspace.path).event_model
    table.overwrite(
        deduplicate_by_id(read_events(spark, data_dir).select(table.schema.names))
    )
    staging_table = Table(spark, workspace / "landed", schemas.EVENT_SCHEMA)
    quarantine_table = Table(spark, workspace / "bad_lines", schemas.BAD_LINE_SCHEMA)
    separate_bad_lines(
        Dataset(spark, data_dir).archive_lines, staging_table, quarantine_table
    )
    changes = upsert_events(table, flatten_events(staging_table.read())).select(
        "id", "outcome"
    )
    merged = table.read().select(*FLAT_EVENT_COLUMNS).join(changes, "id", "left")
    return merged.fillna({"outcome": UNCHANGED})


def repair_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the activity fact as of the first build, then recompute days with newly loaded rows."""
    events = read_events(spark, data_dir).filter(all_not_null("created_at"))
    fact_table = _create_namespace(spark).activity_fact
    initial_activity = materialize(
        daily_activity(filter_loaded_before(events, study.FIRST_BUILD_AT))
    )
    fact_table.overwrite(initial_activity)
    recomputed_days = repairs.recompute_late_days(
        fact_table, events, study.FIRST_BUILD_AT
    )
    old_count = col("active_repos_number").alias("old_active_repos_number")
    repaired_activity = fact_table.read().withColumn(
        "recomputed", col("report_date").isin(recomputed_days)
    )
    return repaired_activity.join(
        initial_activity.select("report_date", old_count), "report_date", "left"
    )


def restate_language_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language fact, restate it with the next snapshot, and return the changed counts."""
    events = read_events(spark, data_dir).filter(all_not_null("created_at", "repo_id"))
    fact_table = _create_namespace(spark).language_fact
    previous_languages = read_languages(spark, data_dir)
    incremental.update_language_fact(fact_table, events, previous_languages)
    return repairs.restate_languages(
        fact_table, events, read_next_languages(spark, data_dir), previous_languages
    )


def _create_namespace(spark: SparkSession) -> Namespace:
    return Namespace(spark, Workspace(spark, "models").path)
