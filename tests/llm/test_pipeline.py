"""Tests for the pipeline stages from documents to token IDs. Injected documents are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import avg, count, count_distinct

import corpus_pipeline
from devpulse.llm.corpus import DOCUMENT_COLUMNS, read_table
from devpulse.sources.workspace import materialize
from tests.builders import make_df
from tests.comparing import collect_sorted_rows, run_sql
from tests.llm.builders import with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_each_stage_removes_expected_documents(spark, data_dir):
    sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND lang = 'en'"
    vocabulary = [
        word
        for (text,) in collect_sorted_rows(run_sql(data_dir, sql))
        for word in text.split()
    ]
    rng = Random(10)

    def sample_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    benchmark_text = read_table(spark, data_dir, "benchmark").first().text
    original = sample_text(400)
    passage = sample_text(60)
    prefix = sample_text(100)
    texts = {
        1: original,
        2: "&&& $$$ ".join(sample_text(100).split()),
        3: original,
        4: f"{original} indeed",
        5: f"{prefix}\n{passage}",
        6: passage,
        7: f"{sample_text(200)} {benchmark_text} {sample_text(200)}",
    }
    records = [(doc_id, text, None, None, len(text)) for doc_id, text in texts.items()]
    docs_df, remaining_ids_by_stage = make_df(spark, records * 2, DOCUMENT_SCHEMA), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, with_conflicting_columns(docs_df), data_dir))
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        remaining_ids_by_stage.append({row.doc_id for row in docs_df.collect()})
    assert remaining_ids_by_stage == [
        {1, 3, 4, 5, 6, 7},
        {1, 5, 6, 7},
        {1, 5, 7},
        {1, 5},
    ]
    assert collect_sorted_rows(docs_df) == [
        records[0],
        (5, f"{prefix}\n", None, None, len(prefix) + 1),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_all_null_rows(spark, data_dir, name, stage):
    docs_df = make_df(spark, [(None,) * 5, (1, "", None, None, None)], DOCUMENT_SCHEMA)
    assert collect_sorted_rows(stage(spark, docs_df, data_dir).select("doc_id")) == [
        (1,),
        (None,),
    ]


def test_full_pipeline_encodes_deduplicated_high_quality_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    retained_df = encoded_df.join(docs_df, "doc_id").join(labels_df, "doc_id", "left")
    summary_df = retained_df.agg(count("*"), count_distinct("text"), avg("quality"))
    n_retained, n_distinct_texts, mean_quality = summary_df.first()
    assert docs_df.count() / 2 < n_retained == n_distinct_texts and mean_quality > 0.95


def test_empty_corpus_produces_empty_output(spark, data_dir, tmp_path):
    for name in "documents", "labels", "benchmark":
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
