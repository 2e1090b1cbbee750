"""Read and flatten the sources in a dataset directory for use in reports."""

from pyspark.sql import DataFrame, SparkSession

from devpulse.operators.events import flatten_events
from devpulse.operators.languages import unnest_languages
from devpulse.sources.dataset import Dataset


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten all source table rows. Spark prunes columns that a report does not use."""
    return flatten_events(Dataset(spark, data_dir).repo_events)


def read_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and unnest the current language snapshot."""
    return unnest_languages(Dataset(spark, data_dir).repo_languages)


def read_next_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and unnest the language snapshot that will replace the current one."""
    return unnest_languages(Dataset(spark, data_dir).repo_languages_next)


def read_events_and_languages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the events and language entries used by every per-language report."""
    return read_events(spark, data_dir), read_languages(spark, data_dir)
