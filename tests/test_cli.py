import os
from datetime import datetime

import pytest

from devpulse.catalogue import QUERIES, get_query_description
from devpulse.cli import main
from devpulse.operators.lines import collect_file_days
from devpulse.plans.retention import LandingArea
from devpulse.plans.routing import pack_days
from devpulse.plans.widening import write_schema_file
from devpulse.sources.schemas import EVENT_SCHEMA, TEXT, build_schema
from tests.builders import (
    archive,
    get_data_file_mtimes,
    make_event,
    make_archive_line,
    snapshot,
    source,
    to_utc,
    write_dataset,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands `@` to `tmp_path`."""
    snapshot(spark, repo1=["Go"]).write.parquet(str(tmp_path / "languages"))
    write_hourly_file(
        tmp_path / "archive",
        "2020-06-07-10",
        [make_archive_line(1), make_archive_line(1), make_archive_line(2, kind="Wiki")],
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


def test_land_and_build_succeed_but_strict_checks_fail_on_duplicate_ids(
    spark, run, tmp_path, capsys
):
    assert run("land 2020-06-07 --archive @/archive --root @/lake") == 0
    assert "rows_loaded=2" in capsys.readouterr().out
    build_command = (
        "build --events @/lake/source_events --languages @/languages --models @/models"
    )
    assert (
        run(f"{build_command} --strict") == run("check-ids @/lake/source_events") == 1
    )
    assert run(build_command) == run("check-ids @/models/events") == 0
    assert run("compact @/lake/source_events") == 0
    fact_df = spark.read.parquet(str(tmp_path / "models" / "daily_language_activity"))
    assert [
        (row.language_name, row.active_repos_number) for row in fact_df.collect()
    ] == [("Go", 1)]


def test_daily_and_land_all_commands_report_row_counts(run, capsys):
    model_args = "--languages @/languages --models @/models"
    assert run(f"daily 2020-06-07 --archive @/archive --root @/lake {model_args}") == 0
    assert "node='language_fact', status='ok', n_rows=1" in capsys.readouterr().out
    assert run("land-all 2020-06-07 --archive @/archive --root @/all") == 0
    assert "rows_loaded=3" in capsys.readouterr().out


def test_load_registers_stored_pack_as_named_source_for_build(spark, run, tmp_path):
    lines_df = archive(spark, {"2020-06-09-0": [make_archive_line(1)]})
    pack_days(
        lines_df,
        collect_file_days(lines_df),
        ["CreateEvent"],
        str(tmp_path / "lake" / "packs"),
    )
    assert run("load 2020-06-08 --root @/lake") == 1
    assert run("load 2020-06-09 --root @/lake --source-name landed.creates") == 0
    assert (
        run("build --events landed.creates --languages @/languages --models @/models")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "models" / "events")).count() == 1
    assert (
        "loaded from the archive"
        in spark.catalog.getTable("landed.creates").description
    )


def test_loaded_at_defaults_to_current_time_and_can_be_overridden(spark, run, tmp_path):
    def read_load_timestamps() -> set[datetime]:
        landed_df = spark.read.parquet(str(tmp_path / "lake" / "source_events"))
        return {
            loaded_at
            for (loaded_at,) in collect_sorted_rows(landed_df.select("loaded_at"))
        }

    run("land 2020-06-07 --archive @/archive --root @/lake")
    assert [
        abs(datetime.now() - loaded_at).days for loaded_at in read_load_timestamps()
    ] == [0]
    run(
        "land 2020-06-07 --archive @/archive --root @/lake --loaded-at 2020-06-08T03:00"
    )
    assert read_load_timestamps() == {datetime(2020, 6, 8, 3)}


def test_lists_expired_partitions_of_existing_landing_area(
    spark, run, tmp_path, capsys
):
    landing_area = LandingArea(spark, str(tmp_path))
    landing_area.add(
        source(spark, [make_event(1, "2020-01-01"), make_event(2, "2020-01-02")])
    )
    assert (
        run(f"expired {landing_area.table.path} --landing-area --as-of 2020-01-31") == 0
    )
    assert (
        capsys.readouterr().out
        == f"{landing_area.table.path}/landing_date=2020-01-01\n"
    )
    assert landing_area.table.read().count() == 2


def test_checked_landing_fails_until_corrupt_download_is_replaced(
    run, tmp_path, capsys
):
    path_args = "--archive @/archive --root @/lake"
    write_hourly_file(tmp_path / "archive", "2020-06-07-3", []).write_bytes(b"")
    assert run(f"land-checked 2020-06-07 {path_args}") == 1
    assert capsys.readouterr().out == "3 rows landed\n2020-06-07-3.json.gz empty\n"
    write_hourly_file(tmp_path / "archive", "2020-06-07-3", [make_archive_line(3)])
    assert run(f"land-fetched-again {path_args}") == 0
    assert capsys.readouterr().out == "1 rows landed\n"
    assert run("build-payloads --events @/lake/all_events --models @/typed") == 0


def test_land_wide_catch_up_and_load_all_commands(spark, run, tmp_path, capsys):
    day_args = "2020-06-07 --archive @/archive"
    write_schema_file(
        spark, str(tmp_path / "schema.json"), build_schema(EVENT_SCHEMA, via=TEXT)
    )
    assert run(f"land-wide {day_args} --root @/wide --schema @/schema.json") == 0
    write_dataset(tmp_path / "data")
    listing_args = (
        "--downloads @/data/hour_files.parquet --objects @/data/bucket_objects.parquet"
    )
    assert (
        run(f"catch-up {day_args} --root @/lake {listing_args} --as-of 2020-06-14") == 1
    )
    assert capsys.readouterr().out == "3 rows landed\n2020-06-07 download\n"
    assert run("load-all 2020-06-07 --root @/all") == 1
    assert (
        run(f"land-all {day_args} --root @/all")
        == run("load-all 2020-06-07 --root @/all")
        == 0
    )


def test_unloadable_days_return_nonzero_exit_code(run, capsys):
    assert run("land 2020-06-08 --archive @/archive --root @/lake") == 1
    assert run("backfill 2020-06-07 2020-06-08 --archive @/archive --root @/lake") == 1
    assert (
        capsys.readouterr().out
        == "2020-06-07 missing_hours\n2020-06-08 missing_hours\n"
    )


def test_downstream_streams_consume_landing_stream_output(spark, run, tmp_path):
    assert run("stream-landing --inbox @/archive --root @/landed") == 0
    assert run("compact-stream @/landed") == 0
    downstream_args = "--inbox @/landed/source_events --root @/live"
    assert run(f"stream unique-events {downstream_args}") == 0
    assert run(f"stream-language-fact {downstream_args} --languages @/languages") == 0
    for table in "unique_events", "daily_language_activity":
        assert spark.read.parquet(str(tmp_path / "live" / table)).count() == 1


def test_packs_expire_by_mtime_and_are_listed_but_not_deleted(
    spark, run, tmp_path, capsys
):
    lines_df = archive(
        spark,
        {
            "2019-01-01-0": [make_archive_line(1)],
            "2019-01-02-0": [make_archive_line(2)],
        },
    )
    pack_days(
        lines_df, collect_file_days(lines_df), ["CreateEvent"], str(tmp_path / "packs")
    )
    expired_dir = tmp_path / "packs" / "type=CreateEvent" / "file_date=2019-01-02"
    for path in get_data_file_mtimes(expired_dir):
        os.utime(path, (0, to_utc("2020-01-01T23:00").timestamp()))
    assert run("expired @/packs --as-of 2020-01-30") == 0
    assert capsys.readouterr().out == ""
    assert run("expired @/packs --as-of 2020-01-31") == 0
    assert capsys.readouterr().out == f"{expired_dir}\n" and get_data_file_mtimes(
        expired_dir
    )


def test_query_command_prints_or_writes_results(
    spark, run, sample_dir, tmp_path, capsys
):
    assert run(f"query compare_periods --data {sample_dir}") == 0
    assert "create_events_number" in capsys.readouterr().out
    assert run(f"query compare_periods --data {sample_dir} --output @/result") == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_help_lists_every_query_with_its_description(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = "".join(capsys.readouterr().out.split())
    assert all(
        name + "".join(get_query_description(query).split()) in help_text
        for name, query in QUERIES.items()
    )
