"""The raw archive: one gzip JSON-lines file for each hour, named like `2020-06-07-5.json.gz`.

An hour can also be a folder of that name holding several gzip parts. Files made of several gzip
members are read to their end.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from devpulse.functions.columns import zero_if_null
from devpulse.functions.dates import HOURS_PER_DAY
from devpulse.functions.file_names import extract_file_day, extract_hour_file_name
from devpulse.session import limit_listing_parallelism
from devpulse.sources import storage

# For gzip files up to this size, parsing in a single task is faster than shuffling the lines.
SMALL_FILE_BYTES = 2 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def find_hour_files(
    spark: SparkSession, root: str, days: Iterable[date]
) -> dict[date, list[str]]:
    """Return the hourly file paths for each day, without listing the rest of the archive."""
    paths_by_day: dict[date, list[str]] = {day: [] for day in days}
    day_by_file_name = {
        f"{day}-{hour}.json.gz": day
        for day in paths_by_day
        for hour in range(HOURS_PER_DAY)
    }
    for path in storage.find_existing_paths(spark, root, day_by_file_name):
        paths_by_day[day_by_file_name[path.rpartition("/")[2]]].append(path)
    return paths_by_day


def read_hour_files(
    spark: SparkSession, paths: Sequence[str], small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read hourly files as (file_name, file_date, raw_line) rows, including blank lines.

    Gzip is not splittable, but parsing costs far more than decompression. Lines from files larger
    than both `small_file_bytes` and the average bytes per core are therefore rebalanced across all
    cores. A long range of similarly sized files needs no shuffle.
    """
    with limit_listing_parallelism(spark):
        text_df = spark.read.text(list(paths))
        files_df = spark.read.format("binaryFile").load(list(paths))
    max_bytes, total_bytes = files_df.agg(
        zero_if_null(F.max("length")), zero_if_null(F.sum("length"))
    ).first()
    threshold_bytes = max(
        small_file_bytes, total_bytes // spark.sparkContext.defaultParallelism
    )
    if max_bytes <= threshold_bytes:
        return _with_file_metadata(text_df)
    is_large = col("_metadata.file_size") > threshold_bytes
    rebalanced_df = _with_file_metadata(text_df.filter(is_large)).hint("rebalance")
    return _with_file_metadata(text_df.filter(~is_large)).unionByName(rebalanced_df)


def stream_hour_files(
    spark: SparkSession, root: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each hourly file that arrives under `root`.

    Streaming paths instead of lines lets `read_hour_files` check the file sizes in each
    micro-batch and shuffle only the lines of oversized files.
    """
    reader = storage.create_file_stream_reader(spark, max_files_per_batch).option(
        "pathGlobFilter", "*.gz"
    )
    files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(root)
    return files_df.filter(extract_hour_file_name("path") != "").select("path")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    lines_df = text_df.select(
        extract_hour_file_name("_metadata.file_path").alias("file_name"), "value"
    )
    return lines_df.select(
        "file_name",
        extract_file_day("file_name").alias("file_date"),
        col("value").alias("raw_line"),
    )
