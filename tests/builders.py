"""Builders for small test inputs. All rows, names and malformed lines are synthetic."""

import gzip
import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from devpulse.operators.events import flatten_events
from devpulse.operators.languages import unnest_languages
from devpulse.sources import schemas

SOURCE_SCHEMAS = {
    "repo_events": schemas.SOURCE_EVENT_SCHEMA,
    "repo_languages": schemas.LANGUAGE_SNAPSHOT_SCHEMA,
    "repo_languages_next": schemas.LANGUAGE_SNAPSHOT_SCHEMA,
    "archive_lines": schemas.ARCHIVE_LINE_SCHEMA,
    "hour_files": schemas.DOWNLOAD_SCHEMA,
    "bucket_objects": schemas.BUCKET_OBJECT_SCHEMA,
}


def to_utc(timestamp: str | datetime | None) -> datetime | None:
    if isinstance(timestamp, str):
        timestamp = datetime.fromisoformat(timestamp)
    return timestamp and timestamp.replace(tzinfo=UTC)


def make_event(
    event_id,
    at,
    kind="CreateEvent",
    repo=1,
    actor=1,
    name=...,
    login=...,
    payload=None,
    loaded=None,
) -> dict:
    """Build a source event row. By default, the repo name and actor login derive from their ids."""
    return {
        "id": None if event_id is None else str(event_id),
        "created_at": to_utc(at),
        "type": kind,
        "repo": {"name": f"repo{repo}" if name is ... else name, "id": repo},
        "org": None,
        "actor": {"login": f"actor{actor}" if login is ... else login, "id": actor},
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
        "loaded_at": to_utc(loaded or at or "2020-01-01"),
    }


def make_archive_line(
    event_id, at="2020-06-07T10:00:00Z", kind="CreateEvent", repo=1, **extra_fields
) -> str:
    """Build a valid JSON line for an hourly archive file."""
    fields = {"id": str(event_id), "type": kind, "created_at": at}
    return json.dumps(
        {**fields, "repo": {"id": repo, "name": f"repo{repo}"}, **extra_fields}
    )


def make_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = (dict(zip(schema.names, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(records, schema))


def source(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schemas.SOURCE_EVENT_SCHEMA))


def make_flattened_events_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return flatten_events(source(spark, rows))


def snapshot(spark: SparkSession, **languages_by_repo: list[str]) -> DataFrame:
    rows = (
        {
            "repo_name": repo_name,
            "language": [{"name": name, "bytes": 1} for name in language_names],
        }
        for repo_name, language_names in languages_by_repo.items()
    )
    return spark.createDataFrame(
        make_arrow_table(rows, schemas.LANGUAGE_SNAPSHOT_SCHEMA)
    )


def languages(spark: SparkSession, **languages_by_repo: list[str]) -> DataFrame:
    return unnest_languages(snapshot(spark, **languages_by_repo))


def archive(spark: SparkSession, lines_by_hour: dict[str, list[str]]) -> DataFrame:
    """Archive lines from a mapping of hours, like `2020-06-07-5`, to their lines."""
    rows = (
        (f"{hour}.json.gz", line)
        for hour, lines in lines_by_hour.items()
        for line in lines
    )
    rows_with_ids = ((line_id, *row) for line_id, row in enumerate(rows))
    return make_df(
        spark, rows_with_ids, "line_id long, file_name string, raw_line string"
    )


def gzip_lines(lines: Iterable[str]) -> bytes:
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def write_hourly_file(directory: Path | str, hour: str, lines: Iterable[str]) -> Path:
    path = Path(directory, f"{hour}.json.gz")
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip_lines(lines))
    return path


def write_dataset(data_dir: Path, **tables: list[dict]) -> str:
    """Write the source tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each data file under a directory to its mtime, to detect which files a job modified."""
    paths = Path(directory).rglob("part-*")
    return {
        str(path): path.stat().st_mtime_ns
        for path in paths
        if "_staged" not in path.parts
    }
