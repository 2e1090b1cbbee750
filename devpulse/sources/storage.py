"""File listing and metadata file helpers for any Hadoop-compatible file system."""

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path so the catalog does not resolve it against its warehouse directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, fetched from the JVM in a single transfer."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def find_existing_paths(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> list[str]:
    """Return paths for the `names` that exist in `folder`, without listing the directory.

    Hadoop looks up glob alternatives individually when they contain a slash.
    """
    alternatives = ",".join(f"./{name}" for name in names)
    return glob(spark, f"{folder}/{{{alternatives}}}") if alternatives else []


def create_file_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively.

    Late-arriving files can keep their original modification time, so none are skipped based on age.
    """
    reader = spark.readStream.option("recursiveFileLookup", True).option(
        "maxFileAge", "36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a fully written file or directory. The destination must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, path)
    _, target_path = resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Cannot rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Write a small metadata dictionary to a JSON file."""
    write_text(spark, path, json.dumps(note, default=str))


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read metadata written by `write_note`. Returns `{}` if the file is missing or incomplete."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
