"""Tests for cluster-scale behaviour: scan pruning, skew handling and task retries."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark import Accumulator, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    left,
    sha1,
    spark_partition_id,
    when,
    xxhash64,
)

from devpulse.analytics.actors import sessionize_events
from devpulse.inputs import read_events, read_events_and_languages
from devpulse.operators.events import filter_by_date_range
from devpulse.operators.facts import daily_activity, daily_language_activity
from devpulse.operators.joins import skew_join, filter_by_batch_keys
from devpulse.operators.lines import parse_and_validate_lines, filter_valid_lines
from devpulse.operators.ranking import top_k_per_group
from devpulse.operators.uniqueness import (
    deduplicate_by_id,
    resolve_known_duplicates,
    find_duplicate_values,
)
from devpulse.plans.models import Namespace
from devpulse.plans.payload_models import PayloadModels
from devpulse.session import using_settings
from devpulse.sources.dataset import Dataset
from devpulse.sources.hour_files import read_hour_files
from devpulse.sources.schemas import FLAT_EVENT_COLUMNS, LONG, build_schema
from devpulse.sources.tables import PARALLEL_WRITE_SETTINGS, Table
from devpulse.sources.workspace import materialize
from devpulse.streaming import unique_events
from tests.builders import (
    get_data_file_mtimes,
    make_event,
    make_flattened_events_df,
    make_df,
    write_hourly_file,
)
from tests.comparing import collect_sorted_rows

# Low thresholds make Spark treat small test datasets like large tables.
LARGE_SCALE_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    return spark.range(90_000, numPartitions=8).select(key, xxhash64("id").alias("n"))


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_language_fact_prunes_unused_columns(spark, sample_dir, plan_of):
    plan = plan_of(
        daily_language_activity(*read_events_and_languages(spark, sample_dir))
    )
    assert set(re.findall(r"ReadSchema: (.*)", plan)) == {
        "struct<created_at:timestamp,repo:struct<name:string,id:bigint>>",
        "struct<repo_name:string,language:array<struct<name:string>>>",
    }


def test_incremental_run_prunes_partitions_before_watermark(spark, tmp_path, plan_of):
    table = Namespace(spark, str(tmp_path)).event_model
    table.overwrite(
        make_flattened_events_df(
            spark, [make_event(1, "2020-01-01"), make_event(2, "2020-01-02")]
        )
    )
    plan = plan_of(daily_activity(filter_by_date_range(table.read(), date(2020, 1, 2))))
    assert re.search(r"PartitionFilters: .*event_date#\d+ >= 2020-01-02", plan)


def test_payload_models_scan_source_once_and_prune_by_target(spark, tmp_path, plan_of):
    events_df, rows_read = with_read_counter(
        make_flattened_events_df(
            spark, [make_event(n, "2020-01-01", payload={}) for n in (1, None)]
        )
    )
    with patch.object(
        Table, "overwrite", autospec=True, side_effect=Table.overwrite
    ) as overwrite_spy:
        PayloadModels(spark, str(tmp_path)).build(events_df)
    assert rows_read.value == 2
    plans = [plan_of(call.args[1]) for call in overwrite_spy.call_args_list]
    assert len(plans) == 9
    assert all(re.search(r"PartitionFilters: .*target#\d+ = ", plan) for plan in plans)


def test_micro_batch_is_read_once_and_skips_lookup_when_table_is_empty(spark, tmp_path):
    job = unique_events.EventDeduplicator(spark, str(tmp_path))
    with patch.object(
        unique_events, "not_yet_in", wraps=unique_events.not_yet_in
    ) as lookup_spy:
        for batch_id in range(2):
            events_df, rows_read = with_read_counter(
                make_flattened_events_df(
                    spark, [make_event(n, "2020-01-01") for n in (1, 1, None)]
                )
            )
            job.write_batch(events_df, batch_id)
            assert (rows_read.value, lookup_spy.call_count) == (3, batch_id)
    assert job.table.read().count() == 1


def test_events_with_known_unique_ids_are_not_shuffled(spark, sample_dir, plan_of):
    events_df = read_events(spark, sample_dir).select(*FLAT_EVENT_COLUMNS)
    deduplicated_df = resolve_known_duplicates(
        events_df, materialize(find_duplicate_values(events_df))
    )
    first_branch = "".join(
        re.findall(r"^ +:.*", plan_of(deduplicated_df), re.MULTILINE)
    )
    assert "BroadcastHashJoin LeftAnti" in first_branch
    assert not re.search(r"\b(Exchange|Sort)", first_branch)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        deduplicate_by_id(events_df)
    )


def test_lookup_pushes_down_id_range_filter(spark, sample_dir, plan_of):
    batch_df = make_df(spark, [("120",), ("125",)], "id string")
    plan = plan_of(filter_by_batch_keys(read_events(spark, sample_dir), batch_df, "id"))
    assert "GreaterThanOrEqual(id,120), LessThanOrEqual(id,125)" in plan


def test_lookup_uses_separate_range_for_outlier_id(spark, sample_dir, plan_of):
    recent_ids = [(str(12_000_000_000 + n),) for n in range(1000)]
    batch_df = make_df(spark, [("10000000007",), *recent_ids], "id string")
    plan = plan_of(filter_by_batch_keys(read_events(spark, sample_dir), batch_df, "id"))
    assert "LessThanOrEqual(id,10000000007)" in plan
    assert "GreaterThanOrEqual(id,12000000000)" in plan


def test_lookup_matches_semi_join_for_sparse_ids(spark):
    ids_df = spark.range(3000).select(
        left(sha1(F.bin("id")), col("id") % 41).alias("id")
    )
    for batch_df in (
        ids_df.filter("length(id) = 12"),
        ids_df.filter("id < '8'"),
        ids_df.limit(0),
    ):
        assert collect_sorted_rows(
            filter_by_batch_keys(ids_df, batch_df, "id")
        ) == collect_sorted_rows(ids_df.join(batch_df, "id", "left_semi"))


def test_lines_are_parsed_once_regardless_of_filters(spark, sample_dir, plan_of):
    events_df = filter_valid_lines(
        parse_and_validate_lines(Dataset(spark, sample_dir).archive_lines)
    )
    plan = plan_of(
        events_df.filter((col("type") == "CreateEvent") & (col("repo.id") > 0))
    )
    assert plan.count("StructField(created_at,") == 1


def test_skew_join_splits_hot_key_despite_downstream_aggregation_on_join_key(
    spark, skewed, plan_of
):
    with using_settings(spark, LARGE_SCALE_CONFIG):
        joined_df = skew_join(skewed, spark.range(100).toDF("key"), "key")
        aggregated_df = joined_df.groupBy("key").agg(F.max("n"))
        aggregated_df.collect()
        assert "skew=true" in plan_of(aggregated_df)


@pytest.mark.parametrize("n_actors", [100, 1])
def test_sessionize_uses_one_shuffle_unless_actors_are_skewed(spark, n_actors, plan_of):
    events_df = spark.range(20_000, numPartitions=4).selectExpr(
        f"id % {n_actors} AS actor_id",
        "timestamp_seconds(id) AS created_at",
        "id",
        "id AS repo_id",
    )
    sessions_df = sessionize_events(materialize(events_df))
    assert len(sessions_df.collect()) == n_actors
    final_plan = plan_of(sessions_df).partition("Initial Plan")[0]
    if n_actors == 1:
        assert "Expand" in final_plan and "ObjectHashAggregate" not in final_plan
    else:
        assert "Expand" not in final_plan and final_plan.count("ShuffleQueryStage") == 1


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    table = Table(spark, str(tmp_path), build_schema(n=LONG, key=LONG), ("key",))
    with using_settings(spark, LARGE_SCALE_CONFIG):
        assert table.overwrite(skewed.withColumn("key", col("key") % 50)) == 90_000
    assert len(get_data_file_mtimes(table.folder((0,)))) > 3


def test_top_k_applies_partial_limit_before_shuffle(skewed, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        top_k_per_group(skewed, ["key"], [asc("n")], 3, "rank")
    )


def test_only_oversized_gzip_files_are_repartitioned(spark, tmp_path, plan_of):
    paths = [
        str(write_hourly_file(tmp_path, f"2020-06-07-{hour}", map(str, range(n_lines))))
        for hour, n_lines in enumerate((100_000, 50))
    ]
    lines_df = read_hour_files(spark, paths, small_file_bytes=100)
    by_file = lines_df.withColumn("task", spark_partition_id()).groupBy("file_name")
    with using_settings(spark, LARGE_SCALE_CONFIG | PARALLEL_WRITE_SETTINGS):
        large_stats, small_stats = collect_sorted_rows(
            by_file.agg(count("raw_line"), count_distinct("task"))
        )
    assert (
        large_stats[1] == 100_000 and large_stats[2] > 1 and small_stats[1:] == (50, 1)
    )
    assert "Exchange" not in plan_of(read_hour_files(spark, paths))


def test_replace_partitions_shuffles_only_rows_not_marked_in_place(spark, tmp_path):
    table = Table(spark, str(tmp_path), build_schema(id=LONG, key=LONG), ("key",))
    key = when(col("id") % 10 > 1, 1).when(col("id") % 10 == 1, 2)
    df = spark.range(300, numPartitions=3).withColumn("key", key)
    assert table.replace_partitions(df, in_place=col("key") == 1) == 300
    assert [
        len(get_data_file_mtimes(table.folder((value,)))) for value in (1, 2, None)
    ] == [3, 1, 1]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    table = Table(spark, str(tmp_path), build_schema(id=LONG))
    df = spark.range(50_000, numPartitions=2).mapInArrow(fail_first_attempt, "id long")
    assert table.append(df) == table.read().count() == 50_000
