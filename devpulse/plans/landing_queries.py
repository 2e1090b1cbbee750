"""Entry points for running the ingestion jobs on a dataset directory.

Each function runs its job in a new workspace and returns the stored output.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    from_json,
    isnull,
    lit,
)
from pyspark.sql.types import BooleanType

from devpulse import study
from devpulse.functions.columns import evaluate_once, zero_if_null
from devpulse.functions.file_names import (
    extract_file_day,
    extract_file_hour,
    hour_file_name,
    hourly_output_name,
)
from devpulse.operators.lines import collect_file_days
from devpulse.operators.sampling import sample_repositories
from devpulse.plans.loading import load_packs, read_packs, get_source_table
from devpulse.plans.retention import RETENTION_DAYS, LandingArea
from devpulse.plans.routing import pack_days, separate_bad_lines, split_by_type
from devpulse.plans.widening import EvolvingSource, write_schema_file
from devpulse.sources import schemas
from devpulse.sources.dataset import Dataset
from devpulse.sources.schemas import (
    CONTRIBUTION_TYPES,
    CREATE_EVENT,
    TEXT,
    build_schema,
)
from devpulse.sources.tables import Table
from devpulse.sources.workspace import Workspace, materialize


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events and invalid lines to separate tables, and return the latter with reasons."""
    workspace = Workspace(spark, "quarantine")
    events_table = Table(
        spark, workspace / "events", build_schema(schemas.EVENT_SCHEMA, payload=TEXT)
    )
    quarantine_table = Table(
        spark,
        workspace / "bad_lines",
        build_schema(schemas.ARCHIVE_LINE_SCHEMA, reason=TEXT),
    )
    separate_bad_lines(
        Dataset(spark, data_dir).archive_lines, events_table, quarantine_table
    )
    return quarantine_table.read()


def split_events_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each hour's create and push events as plain JSON lines, and return counts per output."""
    lines = Dataset(spark, data_dir).archive_lines
    outputs = split_by_type(
        lines, CONTRIBUTION_TYPES, "plain", Workspace(spark, "hourly").path
    )
    output_lines = reduce(DataFrame.unionByName, outputs.values())
    file_name = hour_file_name("file_date", "file_hour").alias("file_name")
    counts = (
        output_lines.groupBy("file_date", "file_hour", "type")
        .agg(
            count("*").alias("n_events"),
            count_distinct(from_json("raw_line", "id string")["id"]).alias("n_ids"),
        )
        .select(file_name, "type", "n_events", "n_ids")
    )
    event_type = explode(lit(list(outputs))).alias("type")
    expected_outputs = (
        lines.select("file_name").distinct().select("file_name", event_type)
    )
    output_name = hourly_output_name(
        "type", extract_file_day("file_name"), extract_file_hour("file_name")
    )
    return expected_outputs.join(counts, ["file_name", "type"], "left").select(
        "file_name",
        "type",
        output_name.alias("output_name"),
        zero_if_null("n_events").alias("n_events"),
        zero_if_null("n_ids").alias("n_ids"),
    )


def pack_daily_type_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack create and push events by day, repack the latest day, and read every event back.

    The result includes three fields outside the event schema to show that packs retain full events.
    """
    lines = Dataset(spark, data_dir).archive_lines
    days = collect_file_days(lines)
    path = Workspace(spark, "packs").path
    pack_days(lines, days, CONTRIBUTION_TYPES, path)
    store = pack_days(lines, days[-1:], CONTRIBUTION_TYPES, path)
    extras_schema = (
        "repo struct<url string>, payload struct<ref string, commits array<string>>"
    )
    events = read_packs(store, days, CONTRIBUTION_TYPES, with_payload=False)
    return events.withColumn(
        "extras", evaluate_once(from_json("raw_line", extras_schema))
    ).select(
        col("file_name").alias("pack_name"),
        "id",
        "created_at",
        col("extras.repo.url").alias("repo_url"),
        col("extras.payload.ref").alias("payload_ref"),
        array_size("extras.payload.commits").alias("n_commits"),
    )


def append_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's pack of create events, then append the last again to simulate a retry.

    Returns the number of rows each load added and the table's row count after that load.
    """
    lines = Dataset(spark, data_dir).archive_lines
    workspace = Workspace(spark, "append_loads")
    days = collect_file_days(lines)
    store = pack_days(lines, days, [CREATE_EVENT], workspace / "packs")
    table = get_source_table(spark, workspace / "source_events")
    report_rows = []
    for load_no, day in enumerate(days + days[-1:], start=1):
        report = load_packs(store, [day], [CREATE_EVENT], table, mode="append")
        report_rows.append(
            (load_no, day, report.mode, report.rows_loaded, report.table_rows)
        )
    schema = "load_no int, file_date date, load_mode string, rows_loaded long, table_rows long"
    return spark.createDataFrame(report_rows, schema)


def widen_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier file dates with the event schema and later ones with an extended schema."""
    lines = Dataset(spark, data_dir).archive_lines
    workspace = Workspace(spark, "widening")
    base_fields = {field.name: field.dataType for field in schemas.EVENT_SCHEMA}
    new_fields = {
        "repo": build_schema(base_fields["repo"], url=TEXT),
        "via": TEXT,
        "public": BooleanType(),
    }
    is_before_cutoff = extract_file_day("file_name") < study.EXPANDED_COVERAGE_FIRST_DAY
    source = EvolvingSource(spark, workspace.path)
    for name, columns, date_filter in ("first", base_fields, is_before_cutoff), (
        "wider",
        base_fields | new_fields,
        ~is_before_cutoff,
    ):
        write_schema_file(spark, workspace / f"{name}.json", build_schema(**columns))
        source.load(lines.filter(date_filter), workspace / f"{name}.json")
    repo_columns = (
        col(f"repo.{name}").alias(f"repo_{name}") for name in ("name", "id", "url")
    )
    return source.table.read().select(
        "file_date",
        "id",
        "created_at",
        "type",
        *repo_columns,
        col("public").alias("is_public"),
        "via",
    )


def expire_landed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the source by landing date and count rows per day before and after retention."""
    landing_area = LandingArea(spark)
    landing_area.add(Dataset(spark, data_dir).repo_events)

    def count_rows_by_day(alias: str) -> DataFrame:
        return (
            landing_area.table.read()
            .groupBy("landing_date")
            .agg(count("*").alias(alias))
        )

    counts_before = materialize(count_rows_by_day("rows_before"))
    landing_area.expire(study.AS_OF, RETENTION_DAYS)
    return counts_before.join(
        count_rows_by_day("rows_after"), "landing_date", "left"
    ).select(
        "landing_date",
        datediff(lit(study.AS_OF), "landing_date").alias("age_days"),
        isnull("rows_after").alias("expired"),
        "rows_before",
        zero_if_null("rows_after").alias("rows_after"),
    )


def sample_repo_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all rows for a 10% sample of repositories and return summary statistics for each."""
    source = Dataset(spark, data_dir).repo_events
    table = Table(spark, Workspace(spark, "slice") / "repo_events", source.schema)
    table.overwrite(sample_repositories(source, 0.1))
    by_repo = table.read().groupBy(col("repo.id").alias("repo_id"))
    return by_repo.agg(
        count("*").alias("n_rows"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
