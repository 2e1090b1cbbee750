"""Test landing, packing, loading and backfill. Malformed lines and corrupt files are synthetic."""

import gzip
from datetime import date, timedelta
from pathlib import Path

import pytest

from devpulse.errors import InvalidLineError, MissingInputError
from devpulse.plans.backfill import backfill, get_backfill_ledger
from devpulse.plans.landing import (
    LandingPaths,
    land_days,
    land_days_unfiltered,
    load_daily_files,
    get_quarantine_table,
)
from devpulse.plans.loading import LoadReport, load_packs, get_source_table
from devpulse.plans.routing import pack_days, split_by_type
from devpulse.sources.hour_files import find_hour_files, read_hour_files
from devpulse.sources.ledger import Ledger
from devpulse.sources.tables import Table
from tests.builders import (
    archive,
    get_data_file_mtimes,
    gzip_lines,
    make_archive_line,
    to_utc,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows
from tests.faults import inject_crash, corrupt_data_files

SUNDAY, MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (
    date(2020, 6, day) for day in range(7, 12)
)
CREATES = ["CreateEvent"]
BOTH_TYPES = ["CreateEvent", "PushEvent"]


@pytest.fixture
def paths(tmp_path) -> LandingPaths:
    return LandingPaths.under(str(tmp_path / "lake"), str(tmp_path / "archive"))


def read_loaded_ids(spark, paths: LandingPaths) -> list[str]:
    return sorted(
        row.id
        for row in get_source_table(spark, paths.table).read().select("id").collect()
    )


def read_compressed_lines(directory: str) -> list[str]:
    contents = (
        gzip.decompress(path.read_bytes()).decode()
        for path in Path(directory).rglob("*.gz")
    )
    return sorted("".join(contents).splitlines())


def write_complete_day(paths: LandingPaths, day: date) -> None:
    """Write 24 valid hourly files, with a CreateEvent in the first and a PushEvent in the rest."""
    for hour in range(24):
        line = make_archive_line(
            day.day, f"{day}T{hour:02d}:00:00Z", "PushEvent" if hour else "CreateEvent"
        )
        write_hourly_file(paths.hour_files, f"{day}-{hour}", [line])


def test_reads_all_gzip_members_and_ignores_non_matching_files(spark, tmp_path):
    write_hourly_file(tmp_path, "2020-06-07-5", []).write_bytes(
        gzip_lines(["a", ""]) + gzip_lines(["b"])
    )
    write_hourly_file(tmp_path, "2020-06-07-6", [])
    for ignored_name in "2020-06-07-05", "2020-06-07-24", "2020-06-07", "2020-06-09-1":
        write_hourly_file(tmp_path, ignored_name, ["stray"])
    files_by_day = find_hour_files(spark, str(tmp_path), [SUNDAY, MONDAY])
    assert (len(files_by_day[SUNDAY]), files_by_day[MONDAY]) == (2, [])
    expected = [("2020-06-07-5.json.gz", SUNDAY, line) for line in ("", "a", "b")]
    assert collect_sorted_rows(read_hour_files(spark, files_by_day[SUNDAY])) == expected


def test_landing_filters_packs_quarantines_and_reports(spark, paths):
    valid_line = make_archive_line(1, payload={"ref": "é"}, public=True)
    write_hourly_file(
        paths.hour_files,
        "2020-06-07-0",
        [valid_line, valid_line, make_archive_line(2, kind="PushEvent")],
    )
    write_hourly_file(
        paths.hour_files,
        "2020-06-07-13",
        ["{cut", make_archive_line(3, kind="createevent")],
    )
    assert land_days(spark, [SUNDAY], CREATES, paths) == LoadReport("create", 2, 2)
    assert read_loaded_ids(spark, paths) == ["1", "1"]
    assert read_compressed_lines(paths.packs) == [valid_line, valid_line]
    quarantined_rows = collect_sorted_rows(
        get_quarantine_table(spark, paths.quarantine).read()
    )
    assert quarantined_rows == [("2020-06-07-13.json.gz", "{cut", "not_object", SUNDAY)]


def test_landing_rerun_replaces_only_rows_from_that_file_date(spark, paths):
    late_line = make_archive_line(2, "2020-06-01T00:00:00Z")
    write_hourly_file(
        paths.hour_files, "2020-06-07-0", [make_archive_line(1), late_line, ""]
    )
    write_hourly_file(
        paths.hour_files, "2020-06-08-0", [make_archive_line("late for Sunday")]
    )
    load_kwargs = {"loaded_at": to_utc("2020-06-09")}
    land_days(spark, [SUNDAY, MONDAY], CREATES, paths, **load_kwargs)
    rows_before = collect_sorted_rows(get_source_table(spark, paths.table).read())
    assert land_days(spark, [SUNDAY], CREATES, paths, **load_kwargs) == LoadReport(
        "replace", 2, 3
    )
    assert (
        collect_sorted_rows(get_source_table(spark, paths.table).read()) == rows_before
    )

    write_hourly_file(
        paths.hour_files, "2020-06-07-0", [make_archive_line(9, kind="PushEvent")]
    )
    land_days(spark, [SUNDAY], CREATES, paths)
    assert read_loaded_ids(spark, paths) == ["late for Sunday"]
    assert get_quarantine_table(spark, paths.quarantine).read().isEmpty()


def test_row_counts_stay_exact_after_crash_without_rescanning_old_files(spark, paths):
    for day in SUNDAY, MONDAY, TUESDAY, WEDNESDAY:
        write_hourly_file(
            paths.hour_files, f"{day}-0", [make_archive_line(day, f"{day}T00:00:00Z")]
        )
    land_days(spark, [SUNDAY], CREATES, paths)
    with inject_crash(Table, "load", call=3, after=True):
        land_days(spark, [MONDAY], CREATES, paths)
    assert land_days(spark, [TUESDAY], CREATES, paths).table_rows == 3
    corrupt_data_files(paths.table)
    assert land_days(spark, [WEDNESDAY], CREATES, paths) == LoadReport("replace", 1, 4)


def test_incremental_load_does_not_read_historical_partitions(spark, paths):
    historical_days = [SUNDAY - timedelta(days=offset) for offset in range(300)]
    historical_lines = [
        make_archive_line(day, f"{day}T00:00:00Z") for day in historical_days
    ]
    write_hourly_file(paths.hour_files, f"{SUNDAY}-0", historical_lines)
    write_hourly_file(
        paths.hour_files,
        f"{MONDAY}-0",
        [make_archive_line(MONDAY, f"{MONDAY}T00:00:00Z")],
    )
    land_days(spark, [SUNDAY], CREATES, paths)
    corrupt_data_files(paths.table)
    assert land_days(spark, [MONDAY], CREATES, paths) == LoadReport("replace", 1, 301)


def test_long_date_range_lands_in_batches_with_combined_report(
    spark, paths, monkeypatch
):
    monkeypatch.setattr("devpulse.plans.landing.DAYS_PER_STEP", 2)
    for day in SUNDAY, MONDAY, TUESDAY:
        write_hourly_file(paths.hour_files, f"{day}-0", [make_archive_line(day)])
    report = land_days(spark, [TUESDAY, SUNDAY, MONDAY, SUNDAY], CREATES, paths)
    assert (report, report.first_day) == (LoadReport("create", 3, 3), SUNDAY)


def test_landing_writes_nothing_when_validation_fails(spark, paths, tmp_path):
    write_hourly_file(paths.hour_files, "2020-06-07-4", [make_archive_line(1), "oops"])
    with pytest.raises(InvalidLineError, match="2020-06-07-4.json.gz"):
        land_days(spark, [SUNDAY], CREATES, paths, strict=True)
    with pytest.raises(MissingInputError, match="2020-06-08"):
        land_days(spark, [SUNDAY, MONDAY], CREATES, paths)
    with pytest.raises(MissingInputError):
        load_daily_files(spark, [SUNDAY], paths)
    for invalid_types in "CreateEvent", [], ["../up"]:
        with pytest.raises(ValueError):
            land_days(spark, [SUNDAY], invalid_types, paths)
    assert not (tmp_path / "lake").exists()


def test_unfiltered_landing_keeps_every_line_and_loads_every_type(spark, paths):
    lines = [make_archive_line(1), make_archive_line(2, kind="WikiEvent"), "", "{cut"]
    write_hourly_file(paths.hour_files, "2020-06-07-2", lines)
    assert land_days_unfiltered(spark, [SUNDAY], paths).rows_loaded == 2
    assert read_compressed_lines(paths.packs) == sorted(lines)
    assert get_quarantine_table(spark, paths.quarantine).read().count() == 2


def test_loads_daily_file_of_concatenated_hourly_gzips(spark, paths):
    partition_dir = Path(paths.packs, f"file_date={SUNDAY}")
    partition_dir.mkdir(parents=True)
    (partition_dir / "2020-06-07.json.gz").write_bytes(
        gzip_lines([make_archive_line(1)]) + gzip_lines([make_archive_line(2)])
    )
    load_daily_files(spark, [SUNDAY], paths)
    assert read_loaded_ids(spark, paths) == ["1", "2"]


def test_repeated_append_duplicates_rows_and_missing_pack_leaves_table_unchanged(
    spark, paths
):
    lines_df = archive(
        spark,
        {
            "2020-06-07-0": [make_archive_line(1)],
            "2020-06-08-0": [make_archive_line(2, kind="PushEvent")],
        },
    )
    pack_store = pack_days(lines_df, [SUNDAY, MONDAY], CREATES, paths.packs)
    table = get_source_table(spark, paths.table)
    reports = [
        load_packs(pack_store, [day], CREATES, table, "append")
        for day in (SUNDAY, MONDAY, SUNDAY)
    ]
    assert reports == [
        LoadReport("create", 1, 1),
        LoadReport("append", 0, 1),
        LoadReport("append", 1, 2),
    ]
    mtimes_before = get_data_file_mtimes(paths.table)
    with pytest.raises(MissingInputError, match="2020-06-09"):
        load_packs(pack_store, [SUNDAY, TUESDAY], CREATES, table)
    with pytest.raises(ValueError, match="merge"):
        load_packs(pack_store, [SUNDAY], CREATES, table, "merge")
    assert get_data_file_mtimes(paths.table) == mtimes_before


def test_repacking_a_day_leaves_other_partitions_unchanged(spark, paths):
    lines_df = archive(
        spark,
        {
            "2020-06-07-0": [make_archive_line(1)],
            "2020-06-08-0": [make_archive_line(2)],
        },
    )
    pack_store = pack_days(lines_df, [SUNDAY, MONDAY], CREATES, paths.packs)
    sunday_dir = pack_store.table.folder(("CreateEvent", SUNDAY))
    mtimes_before = get_data_file_mtimes(sunday_dir)
    pack_days(lines_df, [MONDAY], CREATES, paths.packs)
    assert read_compressed_lines(paths.packs) == [
        make_archive_line(1),
        make_archive_line(2),
    ]
    assert get_data_file_mtimes(sunday_dir) == mtimes_before


@pytest.mark.parametrize(
    "output, suffixes", [("plain", {".txt"}), ("gzip", {".gz"}), ("unwritten", set())]
)
def test_every_output_mode_routes_the_same_lines(spark, tmp_path, output, suffixes):
    lines_df = archive(
        spark,
        {
            "2020-06-08-5": [
                make_archive_line(1),
                make_archive_line(2, kind="ForkEvent"),
                make_archive_line(3)[:-1],
            ]
        },
    )
    dfs_by_type = split_by_type(lines_df, BOTH_TYPES, output, str(tmp_path))
    assert collect_sorted_rows(dfs_by_type["CreateEvent"]) == [
        (make_archive_line(1), "CreateEvent", MONDAY, 5)
    ]
    assert dfs_by_type["PushEvent"].isEmpty()
    assert {Path(name).suffix for name in get_data_file_mtimes(tmp_path)} == suffixes


@pytest.mark.parametrize("output, path", [("csv", "somewhere"), ("gzip", None)])
def test_invalid_output_options_fail_fast(output, path):
    with pytest.raises(ValueError, match=output):
        split_by_type(None, BOTH_TYPES, output, path)


def test_backfill_loads_only_complete_days_and_retries_failed_days(spark, paths):
    for day in SUNDAY, MONDAY, TUESDAY:
        write_complete_day(paths, day)
    write_hourly_file(
        paths.hour_files,
        "2020-06-07-3",
        [make_archive_line("beside a bad line"), "{cut"],
    )
    write_hourly_file(paths.hour_files, "2020-06-08-3", []).write_bytes(
        gzip_lines([make_archive_line(0)])[:-12]
    )
    write_hourly_file(
        paths.hour_files, "2020-06-10-3", [make_archive_line("of a short day")]
    )
    assert collect_sorted_rows(backfill(spark, SUNDAY, THURSDAY, CREATES, paths)) == [
        (SUNDAY, 24, 1, "bad_lines", 0),
        (MONDAY, None, None, "unreadable", 0),
        (TUESDAY, 24, 0, "loaded", 1),
        (WEDNESDAY, 1, 0, "missing_hours", 0),
        (THURSDAY, 0, 0, "missing_hours", 0),
    ]
    assert read_loaded_ids(spark, paths) == ["9"]

    mtimes_before = get_data_file_mtimes(paths.table)
    for day in SUNDAY, MONDAY:
        write_complete_day(paths, day)
    backfill(spark, SUNDAY, THURSDAY, CREATES, paths)
    assert read_loaded_ids(spark, paths) == ["7", "8", "9"]
    assert mtimes_before.items() < get_data_file_mtimes(paths.table).items()


def test_backfill_is_idempotent_after_crash_between_load_and_ledger_write(spark, paths):
    for day in SUNDAY, MONDAY:
        write_complete_day(paths, day)
    with inject_crash(Ledger, "add", call=3):
        backfill(spark, SUNDAY, TUESDAY, CREATES, paths, days_per_step=1)
    ledger_df = (
        get_backfill_ledger(spark, paths)
        .latest("file_date")
        .select("file_date", "status")
    )
    assert collect_sorted_rows(ledger_df) == [
        (SUNDAY, "loaded"),
        (TUESDAY, "missing_hours"),
    ]
    backfill(spark, SUNDAY, TUESDAY, CREATES, paths)
    assert read_loaded_ids(spark, paths) == ["7", "8"]


def test_backfill_rejects_end_date_before_start_date(spark, paths):
    with pytest.raises(ValueError, match="before it starts"):
        backfill(spark, MONDAY, SUNDAY, CREATES, paths)
