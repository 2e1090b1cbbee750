"""Source and model schemas. The library never uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event type names as they appear in the archive.
CREATE_EVENT = "CreateEvent"
DELETE_EVENT = "DeleteEvent"
PUSH_EVENT = "PushEvent"
FORK_EVENT = "ForkEvent"
WATCH_EVENT = "WatchEvent"
PULL_REQUEST_EVENT = "PullRequestEvent"

# Event types that indicate contributions to a repository, and those that indicate interest in it.
CONTRIBUTION_TYPES = (CREATE_EVENT, PUSH_EVENT)
INTEREST_TYPES = (WATCH_EVENT, FORK_EVENT)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DAY, INSTANT = DateType(), TimestampType()


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema of nullable fields, appended to the fields of `base` if provided."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


EVENT_SCHEMA = build_schema(
    id=TEXT,
    created_at=INSTANT,
    type=TEXT,
    repo=build_schema(name=TEXT, id=LONG),
    org=build_schema(login=TEXT, id=LONG),
    actor=build_schema(login=TEXT, id=LONG),
)
NESTED_FIELDS = {
    name: EVENT_SCHEMA[name].dataType.names for name in ("repo", "org", "actor")
}
SOURCE_EVENT_SCHEMA = build_schema(EVENT_SCHEMA, payload=TEXT, loaded_at=INSTANT)
LANGUAGE_SNAPSHOT_SCHEMA = build_schema(
    repo_name=TEXT, language=ArrayType(build_schema(name=TEXT, bytes=LONG))
)

ARCHIVE_LINE_SCHEMA = build_schema(line_id=LONG, file_name=TEXT, raw_line=TEXT)
BAD_LINE_SCHEMA = build_schema(file_name=TEXT, raw_line=TEXT, reason=TEXT)
DOWNLOAD_SCHEMA = build_schema(file_name=TEXT, fetched_at=INSTANT, size_bytes=LONG)
BUCKET_OBJECT_SCHEMA = build_schema(
    object_name=TEXT, uploaded_at=INSTANT, size_bytes=LONG
)

FLAT_EVENT_SCHEMA = build_schema(
    id=TEXT,
    created_at=INSTANT,
    type=TEXT,
    repo_name=TEXT,
    repo_id=LONG,
    org_login=TEXT,
    org_id=LONG,
    actor_login=TEXT,
    actor_id=LONG,
)
FLAT_EVENT_COLUMNS = tuple(FLAT_EVENT_SCHEMA.names)

EVENT_MODEL_SCHEMA = build_schema(FLAT_EVENT_SCHEMA, event_date=DAY)
LANGUAGE_MODEL_SCHEMA = build_schema(repo_name=TEXT, language_name=TEXT)
ACTIVITY_FACT_SCHEMA = build_schema(
    report_date=DAY, active_repos_number=LONG, create_events_number=LONG
)
LANGUAGE_FACT_SCHEMA = build_schema(
    report_date=DAY, language_name=TEXT, active_repos_number=LONG
)
