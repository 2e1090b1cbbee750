"""Predefined audit queries that run against a dataset directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from devpulse import study
from devpulse.audits import loads, raw_lines, snapshots, storage_gaps
from devpulse.inputs import read_events
from devpulse.operators.uniqueness import UniquenessTest
from devpulse.sources.dataset import Dataset
from devpulse.sources.schemas import CONTRIBUTION_TYPES

log = logging.getLogger(__name__)


def unique_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event ids. The uniqueness test passes if and only if there are none."""
    test = UniquenessTest(read_events(spark, data_dir))
    log.info("Uniqueness test %s: %s", "passed" if test.passed else "failed", test)
    return test.violations()


def hour_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hourly files expected for the study period and their status in raw storage."""
    downloads = Dataset(spark, data_dir).hour_files
    return storage_gaps.build_hour_manifest(downloads, study.FIRST_DAY, study.LAST_DAY)


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly gaps in create events and in push events during the study period."""
    return storage_gaps.find_event_gaps(
        read_events(spark, data_dir),
        CONTRIBUTION_TYPES,
        study.FIRST_DAY,
        study.LAST_DAY,
    )


def plan_catch_up_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline step to resume from, if any, for each day of the study period."""
    dataset = Dataset(spark, data_dir)
    return storage_gaps.build_catch_up_plan(
        read_events(spark, data_dir),
        dataset.hour_files,
        dataset.bucket_objects,
        study.FIRST_DAY,
        study.LAST_DAY,
        study.AS_OF,
    )


def reconcile_landing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pending hourly file's lines by their expected outcome in a create event load."""
    dataset = Dataset(spark, data_dir)
    return raw_lines.reconcile_line_counts(dataset.archive_lines, dataset.repo_events)


def raw_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types found in pending raw lines, by day."""
    return raw_lines.compute_schema_drift(Dataset(spark, data_dir).archive_lines)


def source_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, duplicates, malformed payloads and late rows per load date."""
    return loads.compute_load_quality(read_events(spark, data_dir))


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of events loaded, by days since the event date."""
    return loads.compute_completeness_by_delay(read_events(spark, data_dir))


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loads added new events and which only reloaded existing ones."""
    return loads.compute_load_overlap(read_events(spark, data_dir))


def late_events_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows missed by incremental model runs, by day."""
    return loads.count_missed_late_rows(read_events(spark, data_dir))


def language_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of active repositories that have language data."""
    snapshot = Dataset(spark, data_dir).repo_languages
    return snapshots.compute_join_coverage(read_events(spark, data_dir), snapshot)


def language_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between the current and next language snapshots."""
    dataset = Dataset(spark, data_dir)
    return snapshots.diff_snapshots(dataset.repo_languages, dataset.repo_languages_next)
