"""Typed tables built from JSON event payloads, so downstream models don't have to reparse them."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, posexplode, when
from pyspark.sql.types import ArrayType, BooleanType

from devpulse.functions.columns import all_not_null
from devpulse.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    is_object,
    with_typed_fields,
)
from devpulse.operators.events import filter_by_event_types
from devpulse.operators.uniqueness import deduplicate_by_id
from devpulse.session import map_concurrently, using_settings
from devpulse.sources.schemas import INSTANT, INT, LONG, PUSH_EVENT, TEXT, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult

_QUARANTINE_TABLE = "quarantined_events"
_EVENT_SCHEMA = build_schema(
    id=TEXT, created_at=INSTANT, type=TEXT, repo_id=LONG, payload=TEXT
)
_MODEL_COLUMNS_SCHEMA = build_schema(
    ref=TEXT,
    ref_type=TEXT,
    push_size=LONG,
    n_commits=INT,
    action=TEXT,
    number=LONG,
    merged=BooleanType(),
    forkee_id=LONG,
)
_PAYLOAD_SCHEMA = build_schema(
    ref=TEXT,
    ref_type=TEXT,
    size=LONG,
    commits=ArrayType(build_schema(sha=TEXT, message=TEXT)),
    action=TEXT,
    number=LONG,
    pull_request=build_schema(merged=BooleanType()),
    issue=build_schema(number=LONG),
    forkee=build_schema(id=LONG),
    release=build_schema(tag_name=TEXT),
)

# Event type -> {type-specific column: source payload field}.
FIELDS_BY_TYPE = {
    "CreateEvent": {"ref": "ref", "ref_type": "ref_type"},
    "DeleteEvent": {"ref": "ref", "ref_type": "ref_type"},
    "PushEvent": {"ref": "ref", "push_size": "size", "n_commits": "commits"},
    "PullRequestEvent": {
        "action": "action",
        "number": "number",
        "merged": "pull_request.merged",
    },
    "IssuesEvent": {"action": "action", "number": "issue.number"},
    "ForkEvent": {"forkee_id": "forkee.id"},
    "ReleaseEvent": {"action": "action", "ref": "release.tag_name"},
}


@dataclass(frozen=True)
class PayloadModels:
    """The payload tables under a root directory: one per event type, plus one for push commits."""

    spark: SparkSession
    root: str

    def table(self, event_type: str) -> Table:
        """Return the table for an event type, with one row per event and only that type's columns."""
        payload_fields = {
            name: _MODEL_COLUMNS_SCHEMA[name].dataType
            for name in FIELDS_BY_TYPE[event_type]
        }
        schema = build_schema(
            id=TEXT, type=TEXT, created_at=INSTANT, repo_id=LONG, **payload_fields
        )
        return Table(self.spark, f"{self.root}/{event_type}", schema)

    @property
    def commits(self) -> Table:
        """The table with one row per commit in a push event, with its zero-based `position`."""
        schema = build_schema(event_id=TEXT, position=INT, sha=TEXT, message=TEXT)
        return Table(self.spark, f"{self.root}/commits", schema)

    @property
    def quarantine(self) -> Table:
        """The table of supported events that lack an id, a timestamp or a well-formed payload."""
        return Table(self.spark, f"{self.root}/{_QUARANTINE_TABLE}", _EVENT_SCHEMA)

    def build(self, events: DataFrame) -> None:
        """Overwrite all tables from flattened events, keeping the valid row that sorts first per id.

        Fields that are missing, null or of an incompatible JSON type are stored as null.
        """
        supported_events = filter_by_event_types(events, *FIELDS_BY_TYPE).select(
            _EVENT_SCHEMA.names
        )
        is_valid = all_not_null("id", "created_at") & is_object("payload")
        is_rejected = col("rejected")
        routed_events = deduplicate_by_id(
            supported_events, _EVENT_SCHEMA.names[1:], is_valid
        ).withColumns(
            {
                "target": when(is_rejected, _QUARANTINE_TABLE).otherwise(col("type")),
                "to_parse": when(~is_rejected, col("payload")),
                "payload": when(is_rejected, col("payload")),
            }
        )
        with using_settings(self.spark, ALLOW_DUPLICATE_KEYS_CONF):
            parsed_events = with_typed_fields(
                routed_events, "to_parse", _PAYLOAD_SCHEMA
            ).drop("to_parse")
            materialized = MaterializedResult(parsed_events, split_by="target")

        def filter_by_target(target: str) -> DataFrame:
            return materialized.rows.filter(col("target") == target)

        def write_table(event_type: str) -> int:
            payload_columns = {
                name: _extract_payload_field(field)
                for name, field in FIELDS_BY_TYPE[event_type].items()
            }
            return self.table(event_type).overwrite(
                filter_by_target(event_type).withColumns(payload_columns)
            )

        self.quarantine.overwrite(filter_by_target(_QUARANTINE_TABLE))
        map_concurrently(self.spark, write_table, list(FIELDS_BY_TYPE))
        commits = filter_by_target(PUSH_EVENT).select(
            col("id").alias("event_id"),
            posexplode("commits").alias("position", "commit"),
        )
        self.commits.overwrite(commits.select("event_id", "position", "commit.*"))
        materialized.discard()

    def read(self) -> DataFrame:
        """Return the union of all event type tables, with nulls in columns that don't apply."""
        dfs = (self.table(event_type).read() for event_type in FIELDS_BY_TYPE)
        union_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
        return union_df.select(
            "id", "type", "created_at", "repo_id", *_MODEL_COLUMNS_SCHEMA.names
        )


def _extract_payload_field(field: str) -> Column:
    """Return a payload column. For `commits`, which have their own table, return only the count."""
    return array_size(field) if field == "commits" else col(field)
