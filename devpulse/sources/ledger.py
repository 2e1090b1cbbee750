"""A persistent, append-only log of job activity."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from devpulse.sources import storage
from devpulse.sources.schemas import LONG, build_schema
from devpulse.sources.tables import Table


@dataclass(frozen=True)
class Ledger:
    """A directory of numbered JSON Lines files. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    schema: StructType

    def add(self, entries: Iterable[Any]) -> None:
        """Atomically append a batch of dataclass instances."""
        entry_no = len(storage.glob(self.spark, f"{self.path}/entry-*.json")) + 1
        lines = (
            json.dumps({**asdict(entry), "entry_no": entry_no}, default=str)
            for entry in entries
        )
        temp_path = f"{self.path}/_draft.json"
        final_path = f"{self.path}/entry-{entry_no:08d}.json"
        storage.write_text(self.spark, temp_path, "\n".join(lines))
        storage.rename(self.spark, temp_path, final_path)

    def read(self) -> DataFrame:
        """Read all entries, with an `entry_no` that increments on each call to `add`."""
        entry_schema = build_schema(self.schema, entry_no=LONG)
        return Table(self.spark, self.path, entry_schema, file_format="json").read()

    def latest(self, key_column: str) -> DataFrame:
        """Return the latest entry for each value of `key_column`."""
        latest_entry = max_by(struct(*self.schema.names), "entry_no").alias("last")
        return self.read().groupBy(key_column).agg(latest_entry).select("last.*")
