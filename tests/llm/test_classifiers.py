"""Tests for the toxicity and quality classifiers on held-out documents. The toxic term is made up for the tests."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from statmart.llm.cotraining import LabelledExamples, co_train
from statmart.llm.quality_classifier import (
    build_quality_features,
    quality_score_report,
    score_quality,
    train_quality_model,
)
from statmart.llm.toxicity import (
    CharNgramConfig,
    score_toxicity,
    toxicity_report,
    train_toxicity_model,
)
from tests.llm.support import collect_row_counts, make_documents_df, generate_text
from tests.support import tuples


@pytest.fixture
def odd_labels(spark):
    rows = [
        (1, 1, 0),
        (1, 0, 1),
        (None, 1, 1),
        (2, None, None),
        (-5, 0, 0),
        (6, 0, 0),
        (4, 1, 1),
        (77, 1, 1),
    ]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def test_ngrams_are_deduplicated_per_document():
    texts = ["Ababab", "", "é🏀\nx", "a"]
    doc_indices, _ = CharNgramConfig((2, 4), bits=40).present(pa.array(texts))
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts]
    ngrams = [
        {text[n : n + size] for size in (2, 4) for n in range(len(text) - size + 1)}
        for text in padded
    ]
    assert np.bincount(doc_indices).tolist() == list(map(len, ngrams))


def test_detects_toxic_term_at_any_position(spark):
    rng = Random(0)
    texts = [
        generate_text(rng, 30) + " zurtwyx " * (n % 4 == 0) + generate_text(rng, 5)
        for n in range(200)
    ]
    train_df = make_documents_df(spark, list(enumerate(texts)))
    model = train_toxicity_model(
        train_df, train_df.select("doc_id", (col("doc_id") % 4 == 0).alias("toxic"))
    )
    long_text = generate_text(rng, 30_000)
    held_out_df = make_documents_df(
        spark,
        list(enumerate(["ZURTWYX!", f"{long_text} zurtwyxes", long_text, "", None])),
    )
    assert tuples(score_toxicity(held_out_df, model), "doc_id", "predicted") == list(
        enumerate([1, 1, 0, 0, 0])
    )


def test_toxicity_handles_edge_cases_and_empty_input(odd, odd_labels, empty):
    for labels_df in (odd_labels, odd_labels.filter("toxic = 1"), odd_labels.limit(0)):
        model = train_toxicity_model(odd, labels_df, min_evidence=1)
        assert (
            score_toxicity(odd, model).filter("score BETWEEN 0 AND 1").count()
            == odd.count()
        )
    assert set(collect_row_counts(score_toxicity(odd, model), "predicted")) == {(0,)}
    assert (
        score_toxicity(empty, train_toxicity_model(empty, odd_labels)).collect() == []
    )


def test_toxicity_held_out_accuracy_and_recall(with_inputs):
    report_df = with_inputs(toxicity_report)
    assert list(report_df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in report_df.doc_id
    ]
    assert (report_df.predicted == (report_df.score >= 0.5)).all()
    held_out_df = report_df[report_df.held_out].dropna(subset="toxic")
    assert (
        held_out_df.predicted == held_out_df.toxic
    ).mean() >= 0.93 and held_out_df.predicted[held_out_df.toxic == 1].mean() >= 0.5


def test_co_training_learns_feature_absent_from_labelled_data(spark):
    """The second view's feature appears only in unlabelled rows, where it correlates with a known feature."""

    def extract_views(batch):
        known = batch["known"].to_numpy()
        new = batch["new"].to_numpy()
        intercept = np.ones(batch.num_rows)
        return np.column_stack([intercept, known]), np.column_stack([intercept, new])

    labelled = LabelledExamples(
        extract_views(pa.record_batch({"known": [-1, 1] * 50, "new": [0] * 100})),
        np.array([0, 1] * 50),
    )
    unlabelled_df = spark.range(400).selectExpr(
        "2 * (id % 2) - 1 AS known", "2 * (id % 2) - 1 AS new"
    )
    new_feature_views = extract_views(
        pa.record_batch({"known": [0, 0], "new": [-1, 1]})
    )
    baseline, co_trained = (
        co_train(labelled, labelled, unlabelled_df, extract_views, iterations)
        for iterations in (0, 3)
    )
    assert baseline.probabilities(new_feature_views)[2] == pytest.approx([0.5, 0.5])
    assert co_trained.probabilities(new_feature_views)[2] == pytest.approx(
        [0, 1], abs=0.1
    )
    assert co_trained.exchanged[0] == (0, 400)


def test_quality_handles_edge_cases_and_empty_input(spark, odd, odd_labels, empty):
    pages = [
        (1, "https://a.example/1", "<title>A</title><p>"),
        (1, None, None),
        (None, "", "<title"),
        (2, "?", ""),
    ]
    features_df = build_quality_features(
        odd, spark.createDataFrame(pages, "doc_id bigint, url string, html string")
    )
    model, untrained_model = (
        train_quality_model(features_df, odd_labels.limit(n), iterations=1)
        for n in (99, 0)
    )
    assert collect_row_counts(
        score_quality(features_df, model).filter("score BETWEEN 0 AND 1"), "doc_id"
    ) == collect_row_counts(odd, "doc_id")
    assert set(
        collect_row_counts(score_quality(features_df, untrained_model), "score")
    ) == {(0.5,)}
    empty_features_df = build_quality_features(empty)
    assert (
        score_quality(
            empty_features_df,
            train_quality_model(empty_features_df, odd_labels, iterations=1),
        ).collect()
        == []
    )


def test_quality_held_out_accuracy_and_brier_score(with_inputs):
    report_df = with_inputs(quality_score_report)
    held_out_df = report_df[report_df.held_out].dropna(subset="quality")
    assert (held_out_df.kept == held_out_df.quality).mean() >= 0.98
    assert ((held_out_df.score - held_out_df.quality) ** 2).mean() < 0.02
    assert (
        held_out_df.metadata_score[held_out_df.quality == 1].mean()
        > held_out_df.metadata_score[held_out_df.quality == 0].mean()
    )
