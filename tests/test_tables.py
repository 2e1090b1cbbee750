from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from devpulse.plans.compaction import compact, get_partition_file_stats
from devpulse.session import using_settings
from devpulse.sources.schemas import DAY, LONG, build_schema
from devpulse.sources.tables import Table
from devpulse.sources.workspace import MaterializedResult, Workspace, get_checkpoint_dir
from tests.builders import get_data_file_mtimes, make_df
from tests.comparing import collect_sorted_rows
from tests.faults import inject_crash

MONDAY = date(2020, 6, 8)
TUESDAY = date(2020, 6, 9)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "numbers"),
        build_schema(n=LONG, day=DAY),
        ("day",),
        "It's ours.",
    )


def make_numbers_df(spark, *rows):
    return make_df(spark, rows, "n long, day date")


def test_table_is_empty_until_built(spark, table):
    assert not table.is_built() and table.read().count() == 0
    assert table.overwrite(make_numbers_df(spark)) == 0
    assert table.is_built() and table.read().columns == ["n", "day"]
    assert table.stored_description() == "It's ours."


def test_overwrite_replaces_all_rows_and_append_preserves_existing_files(spark, table):
    table.overwrite(make_numbers_df(spark, (1, MONDAY)))
    table.overwrite(make_numbers_df(spark, (2, TUESDAY), (3, None)))
    initial_mtimes = get_data_file_mtimes(table.path)
    assert table.append(make_numbers_df(spark, (2, TUESDAY))) == 1
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (2, TUESDAY), (3, None)]
    assert initial_mtimes.items() < get_data_file_mtimes(table.path).items()


def test_replace_partitions_clears_covered_partitions_and_preserves_others(
    spark, table
):
    table.overwrite(make_numbers_df(spark, (1, MONDAY), (2, TUESDAY), (3, None)))
    monday_mtimes = get_data_file_mtimes(table.folder((MONDAY,)))
    table.replace_partitions(
        make_numbers_df(spark, (4, None)), covering=[(TUESDAY,), (None,)]
    )
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (4, None)]
    assert get_data_file_mtimes(table.folder((MONDAY,))) == monday_mtimes


def test_each_file_is_written_in_sorted_order(spark, table):
    unsorted_df = make_numbers_df(
        spark, *((n * 7 % 100, (MONDAY, TUESDAY)[n % 2]) for n in range(100))
    )
    replace(table, sort_by=("n",)).overwrite(unsorted_df.repartition(4))
    values_per_file = [
        pq.ParquetFile(path).read()["n"].to_pylist()
        for path in get_data_file_mtimes(table.path)
    ]
    assert sorted(values_per_file) == [list(range(0, 100, 2)), list(range(1, 100, 2))]


def test_merge_combines_existing_and_new_rows_in_affected_partitions(spark, table):
    table.overwrite(make_numbers_df(spark, (1, MONDAY), (2, MONDAY), (7, TUESDAY)))
    table.merge(
        make_numbers_df(spark, (5, TUESDAY)),
        lambda df: df.groupBy("day").agg(F.max("n").alias("n")),
    )
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (2, MONDAY), (7, TUESDAY)]


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.append(make_numbers_df(spark, (1, MONDAY), (2, TUESDAY), (3, None)))
    table.append(make_numbers_df(spark, (1, MONDAY), (4, None)))
    expected = collect_sorted_rows(table.read())
    tuesday_mtimes = get_data_file_mtimes(table.folder((TUESDAY,)))
    assert compact(table) == 2
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(get_partition_file_stats(table).select("n_files"))
        == [(1,)] * 3
    )
    assert get_data_file_mtimes(table.folder((TUESDAY,))) == tuesday_mtimes
    assert compact(table) == 0


def test_compaction_keeps_large_partition_in_multiple_files(spark, table):
    duplicates_df = spark.range(12_000, numPartitions=12).select(
        lit(1).cast("long").alias("n")
    )
    duplicates_df.write.parquet(table.folder((MONDAY,)))
    partition_bytes = get_partition_file_stats(table).first().n_bytes
    compact(table, target_file_bytes=partition_bytes // 4 + 1)
    assert 1 < get_partition_file_stats(table).first().n_files <= 4
    assert table.read().count() == 12_000


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_compaction_is_completed_by_next_run(spark, table, published):
    for n in range(3):
        table.append(make_numbers_df(spark, (n, MONDAY), (n, TUESDAY)))
    expected = collect_sorted_rows(table.read())
    with inject_crash(Table, "_publish", after=published):
        compact(table)
    # Worst case: a partition's old files are deleted but its new files are not yet in place.
    for path in get_data_file_mtimes(table.folder((MONDAY,))):
        Path(path).unlink()
    compact(table)
    assert collect_sorted_rows(table.read()) == expected
    assert len(get_data_file_mtimes(table.path)) == 2


def test_append_after_interrupted_compaction_is_preserved(spark, table):
    for n in range(2):
        table.append(make_numbers_df(spark, (n, MONDAY)))
    with inject_crash(Table, "_publish"):
        compact(table)
    table.append(make_numbers_df(spark, (2, MONDAY)))
    compact(table)
    assert collect_sorted_rows(table.read()) == [(n, MONDAY) for n in range(3)]


def test_materialized_result_is_stored_in_checkpoint_dir_until_discarded(spark):
    result = MaterializedResult(spark.range(10), counting=col("id") < 3)
    paths = [Path(uri.removeprefix("file:")) for uri in result.rows.inputFiles()]
    assert (result.count, result.rows.count()) == (3, 10)
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )
    result.discard()
    assert not any(path.exists() for path in paths)


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_workspace_does_not_delete_outside_its_directory(spark, tmp_path):
    (tmp_path / "precious").touch()
    workspace = Workspace(spark, "scratch", parent=str(tmp_path))
    with pytest.raises(ValueError):
        workspace.remove("../precious")
    workspace.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_using_settings_restores_config_after_exception(spark):
    original_conf = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    with pytest.raises(ZeroDivisionError), using_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf


def test_overlapping_settings_contexts_can_exit_in_entry_order(spark):
    key = "spark.sql.files.maxPartitionBytes"
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(using_settings(spark, {key: "1m"}))
        second.enter_context(using_settings(spark, {key: "2m"}))
        first.close()
        assert spark.conf.get(key) == "2m"
    assert spark.conf.get(key, None) is None
