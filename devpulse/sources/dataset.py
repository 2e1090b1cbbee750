"""Named input sources for jobs and reports."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from devpulse.sources import schemas

# A DataFrame, a catalog table name, or the path to a Parquet file or directory.
Source = DataFrame | str


def read_source(spark: SparkSession, source: Source) -> DataFrame:
    """Read a source. Strings containing a slash are Parquet paths; others are table names."""
    if isinstance(source, DataFrame):
        return source
    return spark.read.parquet(source) if "/" in source else spark.table(source)


@dataclass(frozen=True)
class Dataset:
    """A directory of sources, each stored as a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def repo_events(self) -> DataFrame:
        """The ingested source table, with one nested row per event per load."""
        return self._read("repo_events", schemas.SOURCE_EVENT_SCHEMA)

    @property
    def repo_languages(self) -> DataFrame:
        """The snapshot of each repository's languages."""
        return self._read("repo_languages", schemas.LANGUAGE_SNAPSHOT_SCHEMA)

    @property
    def repo_languages_next(self) -> DataFrame:
        """The incoming snapshot that will replace `repo_languages`."""
        return self._read("repo_languages_next", schemas.LANGUAGE_SNAPSHOT_SCHEMA)

    @property
    def archive_lines(self) -> DataFrame:
        """Raw lines from hourly files awaiting ingestion."""
        return self._read("archive_lines", schemas.ARCHIVE_LINE_SCHEMA)

    @property
    def hour_files(self) -> DataFrame:
        """The log of hourly files downloaded into raw storage."""
        return self._read("hour_files", schemas.DOWNLOAD_SCHEMA)

    @property
    def bucket_objects(self) -> DataFrame:
        """The listing of the daily packs in the object store."""
        return self._read("bucket_objects", schemas.BUCKET_OBJECT_SCHEMA)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
