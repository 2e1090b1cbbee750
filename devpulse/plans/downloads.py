"""Integrity-checked ingestion of hourly files. Damaged files are loaded once re-downloaded."""

import gzip
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from devpulse.functions.file_names import extract_hour_file_name
from devpulse.operators.lines import (
    parse_and_validate_lines,
    filter_invalid_lines,
    filter_valid_lines,
    clear_valid_raw_lines,
)
from devpulse.session import limit_listing_parallelism
from devpulse.sources import storage
from devpulse.sources.hour_files import find_hour_files, read_hour_files
from devpulse.sources.ledger import Ledger
from devpulse.sources.schemas import (
    BAD_LINE_SCHEMA,
    DAY,
    SOURCE_EVENT_SCHEMA,
    TEXT,
    build_schema,
)
from devpulse.sources.tables import Table
from devpulse.sources.workspace import cached

INTACT = "intact"
EMPTY = "empty"
NOT_GZIP = "not_gzip"
CUT_OFF = "cut_off"
CORRUPT = "corrupt"


@dataclass(frozen=True)
class FileCheckResult:
    """Result of the integrity check for one hourly file."""

    file_name: str
    verdict: str


@dataclass(frozen=True)
class ValidatedLanding:
    """Loads events of all types. Each file has its own partitions, which a rerun overwrites."""

    spark: SparkSession
    archive: str
    root: str

    @property
    def table(self) -> Table:
        schema = build_schema(SOURCE_EVENT_SCHEMA, event_date=DAY, file_name=TEXT)
        return Table(
            self.spark, f"{self.root}/all_events", schema, ("event_date", "file_name")
        )

    @property
    def quarantine(self) -> Table:
        return Table(
            self.spark,
            f"{self.root}/bad_lines_by_file",
            BAD_LINE_SCHEMA,
            ("file_name",),
        )

    @property
    def ledger(self) -> Ledger:
        """History of integrity check results. An intact file is recorded only after it loads."""
        return Ledger(
            self.spark,
            f"{self.root}/verdicts",
            build_schema(file_name=TEXT, verdict=TEXT),
        )

    def to_fetch_again(self) -> DataFrame:
        """Return file_name and verdict for files that failed their latest integrity check."""
        return self.ledger.latest("file_name").filter(col("verdict") != INTACT)

    def land_days(self, days: Sequence[date]) -> int:
        """Check the files for `days` and load the intact ones, skipping damaged files entirely."""
        files_by_day = find_hour_files(self.spark, self.archive, days)
        return self._land(list(chain.from_iterable(files_by_day.values())))

    def land_fetched_again(self) -> int:
        """Recheck only the files listed by `to_fetch_again` and load those that are now intact."""
        file_names = [row.file_name for row in self.to_fetch_again().collect()]
        return self._land(
            storage.find_existing_paths(self.spark, self.archive, file_names)
        )

    def _land(self, paths: list[str]) -> int:
        results = verify_file_integrity(self.spark, paths)
        rows_loaded = 0
        intact_paths = [
            path for path, result in zip(paths, results) if result.verdict == INTACT
        ]
        if intact_paths:
            lines = parse_and_validate_lines(
                read_hour_files(self.spark, intact_paths), with_payload=True
            )
            timestamped_lines = clear_valid_raw_lines(lines).withColumn(
                "loaded_at", lit(datetime.now(UTC))
            )
            with cached(timestamped_lines) as cached_lines:
                partitions = [
                    (result.file_name,)
                    for result in results
                    if result.verdict == INTACT
                ]
                self.quarantine.replace_partitions(
                    filter_invalid_lines(cached_lines), partitions
                )
                rows_loaded = self.table.replace_partitions(
                    filter_valid_lines(cached_lines), in_place=lit(True)
                )
        self.ledger.add(results)
        return rows_loaded


def verify_file_integrity(
    spark: SparkSession, paths: Sequence[str]
) -> list[FileCheckResult]:
    """Fully decompress each hourly file in a Spark task, verifying every gzip member's checksum."""

    def detect_gzip_error(content: pa.Buffer) -> str | None:
        if not b"\x1f\x8b".startswith(content[:2].to_pybytes()):
            return NOT_GZIP
        if len(content) < 2:
            return CUT_OFF if len(content) else EMPTY
        try:
            with gzip.open(pa.BufferReader(content)) as stream:
                while stream.read(1 << 20):
                    continue
        except EOFError:
            return CUT_OFF
        except (gzip.BadGzipFile, zlib.error):
            return CORRUPT
        return None

    @arrow_udf("string")
    def detect_gzip_error_udf(contents: pa.Array) -> pa.Array:
        return pa.array(
            [detect_gzip_error(content.as_buffer()) for content in contents],
            pa.string(),
        )

    if not paths:
        return []
    with limit_listing_parallelism(spark):
        binary_files = spark.read.format("binaryFile").load(list(paths))
    checked_files = binary_files.select(
        extract_hour_file_name("path").alias("name"),
        detect_gzip_error_udf("content").alias("damage"),
    )
    status_by_file = dict(
        checked_files.groupBy("name")
        .agg(coalesce(F.min("damage"), lit(INTACT)))
        .collect()
    )
    # Spark returns no row for a zero-byte file.
    file_names = (path.rpartition("/")[2] for path in paths)
    return [
        FileCheckResult(name, status_by_file.get(name, EMPTY)) for name in file_names
    ]
