"""Tests for the byte-level CNN and GRU: gradients, input coverage and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, when

from devpulse.llm import queries
from devpulse.llm.byte_cnn import ByteCnn
from devpulse.llm.byte_gru import ByteGru
from devpulse.llm.chunks import PADDING, chunk_texts
from devpulse.llm.corpus import is_held_out, read_table
from devpulse.llm.language_id import fit_language_model, identify_languages
from devpulse.llm.quality import fit_quality_model, filter_high_quality, score_quality
from devpulse.llm.texts import Texts
from devpulse.llm.training import TrainingLimits, collect_training_sample
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents_df, rows

FAST_TRAINING_BOUNDS = TrainingLimits(steps=60)


def make_random_networks() -> list[ByteCnn | ByteGru]:
    rng = np.random.default_rng(0)
    networks = [ByteCnn.untrained(rng), ByteGru.untrained(["a", "b", "c"], rng)]
    for weights in (network.weights for network in networks):
        weights |= {
            name: w + rng.normal(0, 0.1, w.shape) for name, w in weights.items()
        }
    return networks


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=40), max_size=4), st.integers(0, 4))
def test_chunks_cover_each_byte_once_excluding_overlap(texts, overlap):
    chunks = chunk_texts(Texts.of(pa.array(texts, pa.binary())), 8, overlap)
    new_bytes = [
        row[n_seen:][row[n_seen:] != PADDING]
        for row, n_seen in zip(chunks.symbols, chunks.seen)
    ]
    for text, start, stop in zip(texts, chunks.offsets, chunks.offsets[1:]):
        assert bytes(np.concatenate(new_bytes[start:stop]).tolist()) == text


@pytest.mark.parametrize(
    "network", make_random_networks(), ids=["convolutional", "recurrent"]
)
def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    shape = (6, 2, 20) if isinstance(network, ByteCnn) else (6, 20)
    batch = rng.choice([1, 2, 3, PADDING], shape), rng.integers(0, 2, 6)
    _, gradients = network.gradients(*batch)
    for name, values in network.weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        loss_plus, loss_minus = (
            replace(network, weights=network.weights | {name: perturbed}).gradients(
                *batch
            )[0]
            for perturbed in (values + step, values - step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            np.sum(gradients[name] * step), rel=1e-3
        )


@pytest.mark.parametrize(
    "network", make_random_networks(), ids=["convolutional", "recurrent"]
)
def test_prediction_uses_end_of_long_text_and_is_independent_of_batch(network):
    long_text = "some words here " * 5000
    batch_probs = network.probabilities(
        Texts.of(pa.array(["before", long_text + "a", long_text + "Z"]))
    )
    single_probs = network.probabilities(Texts.of(pa.array([long_text + "a"])))
    assert np.any(batch_probs[1] != batch_probs[2]) and batch_probs[1] == pytest.approx(
        single_probs[0]
    )


def test_training_sample_respects_limits(spark):
    docs_df = make_documents_df(spark, ["x" * 10_000] * 50)
    labels_df = docs_df.select("doc_id", (col("doc_id") < 3).alias("label"))
    sample = collect_training_sample(
        docs_df, labels_df, 16, TrainingLimits(docs_per_label=5, chunks_per_doc=4)
    )
    assert np.diff(sample.label_offsets).tolist() == [
        5,
        3,
    ] and sample.symbols.shape == (32, 16)


def test_quality_model_is_accurate_on_held_out_documents(spark, large_dir):
    scores_df = queries.score_document_quality(spark, large_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, large_dir, "labels"), "doc_id")
    acceptance_rates = dict(labeled_df.groupBy("quality").avg("predicted").collect())
    assert acceptance_rates[0] < 0.05 and acceptance_rates[1] > 0.99


def test_language_detection_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.detect_document_languages(spark, sample_dir).filter(
        "held_out"
    )
    labeled_df = predictions_df.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        labeled_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    for table, column, wrong_label in ("documents", "lang", "xx"), (
        "labels",
        "quality",
        0,
    ):
        corrupted_label = when(is_held_out(), wrong_label).otherwise(col(column))
        corrupted_df = read_table(spark, data_dir, table).withColumn(
            column, corrupted_label
        )
        corrupted_df.write.parquet(f"{tmp_path}/{table}.parquet")
    scores = [
        collect_sorted_rows(queries.score_document_quality(spark, d))
        for d in (data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]
    assert (
        queries.detect_document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'xx'")
        .isEmpty()
    )


def test_every_edge_case_row_gets_a_quality_score(spark):
    docs_df = rows(
        spark,
        [(20, "plain words " * 30), (21, "$$$ ### " * 30), *enumerate(EDGE_CASE_TEXTS)],
    )
    labels = [(20, 1), (20, 1), (21, 0), (0, None), (99, 0)]
    model = fit_quality_model(
        docs_df,
        make_df(spark, labels, "doc_id long, quality int"),
        FAST_TRAINING_BOUNDS,
    )
    scores_df = score_quality(docs_df.union(rows(spark, [(None, "x")] * 2)), model)
    actual = collect_sorted_rows(scores_df.select("doc_id", "score", "predicted"))
    assert len(actual) == len(EDGE_CASE_TEXTS) + 4 and actual[0][1] == pytest.approx(
        actual[1][1]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in actual
    )
    assert collect_sorted_rows(
        filter_high_quality(docs_df, model).filter("doc_id >= 20").select("doc_id")
    ) == [(20,)]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_quality_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs_df = make_documents_df(spark, ["one", "two"])
    model = fit_quality_model(
        docs_df, make_df(spark, labels, "doc_id long, quality int")
    )
    assert [row.score for row in score_quality(docs_df, model).collect()] == [
        pytest.approx(score)
    ] * 2
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_language_is_undetermined_without_letters_or_training_data(spark):
    training_rows = [
        (1, "aaa aa " * 30, "a"),
        (2, "ööö öö " * 30, "o"),
        (3, "123", "n"),
        (4, "x", None),
    ]
    training_rows += [training_rows[0], (5, None, "n")]
    training_df = make_df(spark, training_rows, "doc_id long, text string, lang string")
    model = fit_language_model(training_df, FAST_TRAINING_BOUNDS)
    docs_df = make_documents_df(spark, ["aa a", "öö " * 100_000, None, "", "12 + 3 🙂"])
    actual = collect_sorted_rows(
        identify_languages(docs_df, model).select("doc_id", "lang_pred", "score")
    )
    assert model.labels == [row[1] for row in actual[:2]] == ["a", "o"]
    assert [row[1:] for row in actual[2:]] == [("und", 0)] * 3
    untrained_predictions_df = identify_languages(
        docs_df, fit_language_model(training_df.limit(0))
    )
    assert collect_sorted_rows(
        untrained_predictions_df.select("lang_pred").distinct()
    ) == [("und",)]
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()
