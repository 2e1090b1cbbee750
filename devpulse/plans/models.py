"""Table definitions for the model layer."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from devpulse.sources import schemas
from devpulse.sources.ledger import Ledger
from devpulse.sources.schemas import INT, LONG, TEXT, build_schema
from devpulse.sources.tables import Table, create_database


@dataclass(frozen=True)
class Namespace:
    """The model tables under a root directory, optionally registered in a catalog database."""

    spark: SparkSession
    root: str
    database: str | None = None

    @property
    def event_model(self) -> Table:
        table = self._table(
            "events",
            schemas.EVENT_MODEL_SCHEMA,
            "One flat row for each event, with its repository, organisation and actor.",
            "event_date",
        )
        return replace(table, sort_by=("id",))

    @property
    def language_model(self) -> Table:
        return self._table(
            "repo_languages",
            schemas.LANGUAGE_MODEL_SCHEMA,
            "One row for each language that the snapshot lists for a repository name.",
        )

    @property
    def activity_fact(self) -> Table:
        return self._table(
            "daily_activity",
            schemas.ACTIVITY_FACT_SCHEMA,
            "Active repositories and create events of each UTC day.",
            "report_date",
        )

    @property
    def language_fact(self) -> Table:
        return self._table(
            "daily_language_activity",
            schemas.LANGUAGE_FACT_SCHEMA,
            "Active repositories of each UTC day and language.",
            "report_date",
        )

    @property
    def quarantine(self) -> Table:
        return self._table(
            "quarantined_events",
            schemas.EVENT_MODEL_SCHEMA,
            "Source rows that lack the id or the time that the event model needs.",
            "event_date",
        )

    @property
    def repeated_source_ids(self) -> Table:
        return self._table(
            "repeated_source_ids",
            build_schema(id=TEXT, n_records=LONG),
            "The ids that occurred more than once in the source at its latest test.",
        )

    @property
    def build_ledger(self) -> Ledger:
        """The audit log of node results for every build attempt."""
        schema = build_schema(attempt=INT, node=TEXT, status=TEXT, n_rows=LONG)
        return Ledger(self.spark, f"{self.root}/build_results", schema)

    def read_facts(self) -> DataFrame:
        """Return the union of both fact tables.

        Activity rows have a null language, and language rows have a null event count.
        """
        language_df = self.language_fact.read()
        activity_df = self.activity_fact.read()
        return language_df.unionByName(activity_df, allowMissingColumns=True)

    def publish(self) -> None:
        """Register the built models and their descriptions in the catalog, if `database` is set."""
        if not self.database:
            return
        create_database(self.spark, self.database, self.root)
        for table in (
            self.event_model,
            self.language_model,
            self.activity_fact,
            self.language_fact,
        ):
            if table.is_built():
                table.register(f"{self.database}.{table.path.rpartition('/')[2]}")

    def _table(
        self, name: str, schema: StructType, description: str, *partition_by: str
    ) -> Table:
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, description
        )
