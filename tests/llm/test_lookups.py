"""Tests for bitmap-prefiltered joins, where most unmatched documents bypass the join."""

import pytest
from pyspark.sql.functions import lit, nullif

from devpulse.llm import lookups, tasks
from tests.comparing import collect_sorted_rows


@pytest.fixture
def docs(spark):
    return spark.range(-5, 60_000).select(
        nullif("id", lit(7)).cast("int").alias("doc_id")
    )


@pytest.fixture
def results(spark):
    return spark.range(0, 90_000, 3).selectExpr("id AS doc_id", "-id AS result")


def test_prefilter_excludes_most_unmatched_documents(docs, results):
    candidates_df, _ = lookups.split_by_id(docs, results)
    assert 20_000 <= candidates_df.count() < 21_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_bitmap_collisions_do_not_change_join_results(docs, results, how, monkeypatch):
    monkeypatch.setattr(lookups, "_MAX_PAGES", 2)
    expected = collect_sorted_rows(docs.join(results, "doc_id", how))
    assert collect_sorted_rows(lookups.join_by_id(docs, results, how)) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_highly_compressed_results_are_not_broadcast(spark, docs, how, capsys):
    spans_expr = "array_repeat(named_struct('start', 0, 'stop', 35), 2000) AS spans"
    checkpoint = tasks.checkpoint_step(
        spark.range(1000).selectExpr("id AS doc_id", spans_expr)
    )
    lookups.join_by_id(docs, checkpoint.rows, how).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
