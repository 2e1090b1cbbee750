"""Tests for catch-up, corrupt downloads and schema evolution. The corrupt files are synthetic."""

from datetime import date

import pytest
from pyspark.sql.types import ArrayType, DoubleType

from devpulse.errors import MissingInputError, SchemaError
from devpulse.plans.catch_up import catch_up
from devpulse.plans.downloads import ValidatedLanding
from devpulse.plans.landing import LandingPaths
from devpulse.plans.loading import get_source_table
from devpulse.plans.retention import LandingArea, review_retention
from devpulse.plans.routing import pack_days
from devpulse.plans.widening import EvolvingSource, write_schema_file
from devpulse.sources.schemas import EVENT_SCHEMA, LONG, TEXT, build_schema
from tests.builders import (
    archive,
    get_data_file_mtimes,
    make_event,
    make_df,
    gzip_lines,
    make_archive_line,
    source,
    to_utc,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows

SUNDAY, MONDAY, TUESDAY = (date(2020, 6, day) for day in (7, 8, 9))
BUCKET_OBJECTS_SCHEMA = "object_name string, uploaded_at timestamp, size_bytes long"


def test_catch_up_resumes_each_day_from_stored_data_and_is_idempotent(spark, tmp_path):
    paths = LandingPaths.under(str(tmp_path / "lake"), str(tmp_path / "archive"))
    write_hourly_file(
        paths.hour_files, "2020-06-08-0", [make_archive_line("late for Sunday"), "{cut"]
    )
    download_rows = [
        (f"2020-06-08-{hour}.json.gz", to_utc("2020-06-09"), 5) for hour in range(24)
    ]
    downloads_df = make_df(
        spark, download_rows, "file_name string, fetched_at timestamp, size_bytes long"
    )
    objects_df = make_df(
        spark,
        [("CreateEvent_20200607.json.gz", to_utc("2020-06-08"), 5)],
        BUCKET_OBJECTS_SCHEMA,
    )
    args = SUNDAY, TUESDAY, paths, downloads_df, objects_df, TUESDAY
    with pytest.raises(MissingInputError):
        catch_up(*args)
    assert not get_source_table(spark, paths.table).is_built()

    pack_days(
        archive(spark, {"2020-06-07-0": [make_archive_line(1)]}),
        [SUNDAY],
        ["CreateEvent"],
        paths.packs,
    )
    later_days = [(MONDAY, "pack", 1, 0, 0), (TUESDAY, "download", 0, 0, 0)]
    assert collect_sorted_rows(catch_up(*args)) == [
        (SUNDAY, "load", 1, 0, 2),
        *later_days,
    ]
    assert collect_sorted_rows(catch_up(*args)) == [
        (SUNDAY, "none", 0, 2, 2),
        *later_days,
    ]


def test_corrupt_files_are_skipped_and_retried_without_reloading_valid_files(
    spark, tmp_path
):
    valid_gzip = gzip_lines([make_archive_line(1)]) + gzip_lines(
        [make_archive_line(2), "{cut"]
    )
    contents = [
        valid_gzip,
        b"",
        valid_gzip[:-12],
        valid_gzip[:-8] + bytes(8),
        b"Not found",
        valid_gzip[:1],
    ]
    files = [
        write_hourly_file(tmp_path / "archive", f"2020-06-07-{hour}", [])
        for hour in range(6)
    ]
    for path, content in zip(files, contents):
        path.write_bytes(content)
    job = ValidatedLanding(spark, str(tmp_path / "archive"), str(tmp_path / "lake"))
    assert job.land_days([SUNDAY, MONDAY]) == 2 and job.quarantine.read().count() == 1
    statuses = [status for _, status in collect_sorted_rows(job.to_fetch_again())]
    assert statuses == ["empty", "cut_off", "corrupt", "not_gzip", "cut_off"]

    initial_mtimes = get_data_file_mtimes(job.table.path)
    for path in files[:-1]:
        path.write_bytes(valid_gzip)
    assert (job.land_fetched_again(), job.land_fetched_again()) == (8, 0)
    assert job.table.read().count() == 10 and job.to_fetch_again().count() == 1
    assert initial_mtimes.items() < get_data_file_mtimes(job.table.path).items()


def test_schema_evolution_allows_new_fields_and_rejects_drops_and_type_changes(
    spark, tmp_path
):
    evolving_source = EvolvingSource(spark, str(tmp_path))
    schema_path = str(tmp_path / "schema.json")

    def load(hour: str, lines: list[str], **extra_fields) -> None:
        write_schema_file(
            spark, schema_path, build_schema(EVENT_SCHEMA, **extra_fields)
        )
        evolving_source.load(archive(spark, {hour: lines}), schema_path)

    load("2020-06-07-0", [make_archive_line(1, via="too early")])
    initial_mtimes = get_data_file_mtimes(evolving_source.table.path)
    origin_schema = build_schema(hops=ArrayType(DoubleType()))
    lines = [
        make_archive_line(2, via="web", origin={"hops": [1, 2.5, "3"]}),
        make_archive_line(3, via=7, origin="far"),
    ]
    load("2020-06-08-0", lines, via=TEXT, origin=origin_schema)
    evolved_mtimes = get_data_file_mtimes(evolving_source.table.path)
    for incompatible_fields in {"via": TEXT}, {"via": LONG, "origin": origin_schema}:
        with pytest.raises(SchemaError, match="drops or retypes"):
            load("2020-06-09-0", [make_archive_line(4)], **incompatible_fields)
    assert (
        initial_mtimes.items()
        < evolved_mtimes.items()
        == get_data_file_mtimes(evolving_source.table.path).items()
    )
    assert collect_sorted_rows(
        evolving_source.table.read().select("id", "via", "origin")
    ) == [
        ("1", None, None),
        ("2", "web", {"hops": [1, 2.5, None]}),
        ("3", None, None),
    ]


def test_retention_identifies_packs_by_full_name_match_valid_date_and_nonzero_size(
    spark, tmp_path
):
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.add(source(spark, [make_event(1, "2020-01-01", "PushEvent")]))
    expected = {
        "2020-01-01.json.gz": True,
        "CreateEvent_20200101.json.gz": False,
        "2020-01-02.json.gz": False,
        **dict.fromkeys(
            ["2020-02-30.json.gz", "20200101.json.gz", "2020-01-01.json.gz\n", "x"]
        ),
    }
    object_rows = [(name, to_utc("2020-01-02"), 1) for name in expected]
    objects_df = make_df(
        spark,
        [*object_rows, ("2020-01-03.json.gz", to_utc("2020-01-01"), 0)],
        BUCKET_OBJECTS_SCHEMA,
    )
    review_df = review_retention(
        landing_area.table.path, objects_df, to_utc("2020-01-31")
    )
    assert collect_sorted_rows(
        review_df.select("name", "is_due", "day_loaded")
    ) == sorted(
        [(name, False, loaded) for name, loaded in expected.items()]
        + [("2020-01-01", True, None), ("2020-01-03.json.gz", True, None)]
    )
