"""Temporary directories and intermediate results in storage shared by all executors."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from devpulse.session import using_settings
from devpulse.sources.storage import resolve_hadoop_path

# A task that writes several partitions uses concurrent writers to avoid sorting its rows. Divide
# Parquet's default buffer sizes among the open files to keep total memory use the same.
_MAX_OPEN_FILES = 16
_PARQUET_BUFFER_OPTIONS = {
    "parquet.block.size": 128 * 2**20 // _MAX_OPEN_FILES,
    "parquet.page.size": 2**20 // _MAX_OPEN_FILES,
    "parquet.dictionary.page.size": 2**20 // _MAX_OPEN_FILES,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session can do without it."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    file_system, temp_path = resolve_hadoop_path(
        spark, f"file:{tempfile.mkdtemp(prefix='devpulse-')}"
    )
    file_system.deleteOnExit(temp_path)
    sc.setCheckpointDir(temp_path.toString())
    return sc.getCheckpointDir()


class Workspace:
    """A new, uniquely named working directory. The library only deletes inside workspaces."""

    def __init__(
        self, spark: SparkSession, label: str, parent: str | None = None
    ) -> None:
        self.spark = spark
        self.name = f"{label}_{uuid4().hex}"
        self._path = f"{parent or get_checkpoint_dir(spark) + '/devpulse'}/{self.name}"
        file_system, hadoop_path = resolve_hadoop_path(spark, self._path)
        file_system.mkdirs(hadoop_path)

    @property
    def path(self) -> str:
        """The path of the workspace directory."""
        return self._path

    def __truediv__(self, child: str) -> str:
        return f"{self._path}/{child}"

    def remove(self, child: str = "") -> None:
        """Recursively delete a child path, or the entire workspace by default."""
        if ".." in child.split("/"):
            raise ValueError(f"{child!r} is not inside the workspace")
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self / child)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)

    def remove_at_exit(self) -> None:
        """Mark the workspace for deletion when the application exits."""
        file_system, hadoop_path = resolve_hadoop_path(self.spark, self._path)
        file_system.deleteOnExit(hadoop_path)


class MaterializedResult:
    """An intermediate result, written once to shared storage and read back from there.

    Materializing survives executor loss, truncates lineage and gives the planner accurate sizes.
    `rows` reads the stored data. `count` is the number of rows matching `counting` (all rows by
    default), observed during the write. The files are kept until `discard` or application exit.

    `split_by` names a low-cardinality column to partition by, so that filters on that column
    benefit from partition pruning.
    """

    def __init__(
        self,
        rows: DataFrame,
        counting: Column | None = None,
        split_by: str | None = None,
    ) -> None:
        spark = rows.sparkSession
        self._folder = Workspace(spark, "intermediate")
        self._folder.remove_at_exit()
        observation = Observation()
        count_expr = count_if(lit(True) if counting is None else counting).alias(
            "count"
        )
        writer = rows.observe(observation, count_expr).write
        if split_by is None:
            writer.parquet(self._folder / "rows")
        else:
            settings = {
                "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)
            }
            with using_settings(spark, settings):
                writer = writer.partitionBy(split_by).options(**_PARQUET_BUFFER_OPTIONS)
                writer.parquet(self._folder / "rows")
        self.count: int = observation.get["count"]
        self.rows = spark.read.schema(rows.schema).parquet(self._folder / "rows")

    def discard(self) -> None:
        """Delete the stored files. Call only once nothing will read `rows` again."""
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so reuse does not recompute it."""
    return MaterializedResult(rows).rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
