"""Tests for co-training: held-out accuracy, pseudo-labelling across views, and edge cases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from hectoscope.functions.frames import literal_frame
from hectoscope.llm import queries
from hectoscope.llm.logistic import SparseModel, calibrate, sigmoid
from hectoscope.llm.quality import QualityModel, cotrain
from tests.llm.support import documents, edge_case_rows, random_text
from tests.support import assert_same_table


def test_logistic_regression_recovers_informative_feature_and_log_odds():
    rng = np.random.default_rng(1)
    has_feature = rng.random(20_000) < 0.5
    labels = rng.random(20_000) < sigmoid(2.0 * has_feature - 1)
    feature_sets = pa.array(
        [[7] * int(flag) + [100 + i % 50] for i, flag in enumerate(has_feature)]
    )
    model = SparseModel.fit(feature_sets, labels)
    assert model.features.tolist() == [7]
    assert [*model.weights, model.bias] == pytest.approx([2, -1], abs=0.1)


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=20_000)
    slopes, bias = calibrate(
        (4 * logits + 2)[:, None], rng.random(20_000) < sigmoid(logits)
    )
    assert [*slopes, bias] == pytest.approx([0.25, -0.5], abs=0.05)


def test_held_out_documents_are_classified_accurately(spark, larger_sample):
    docs = queries.read_corpus_table(spark, larger_sample)
    labels = queries.read_quality_labels(spark, larger_sample)
    model = cotrain(docs, labels.where("doc_id % 4 != 0"))
    scored = (
        model.score(docs)
        .drop("document")
        .join(labels.where("doc_id % 4 = 0"), "doc_id")
    )
    rows = scored.toPandas()
    assert model.n_pseudo_labels > 200 and len(rows) > 80
    assert ((rows.quality_score >= 0.5) == rows.quality).mean() >= 0.97
    assert ((rows.quality_score - rows.quality) ** 2).mean() < 0.02
    assert rows.kept[rows.quality & rows.harmless].mean() >= 0.98
    assert (rows.harmless_score[~rows.harmless] < 0.5).mean() > 0.5


def test_text_view_learns_unseen_word_from_metadata_pseudo_labels(spark):
    # Synthetic data: all labelled spam has "casino"; unlabelled spam from that source has "lottery".
    def make_row(i):
        word = "science" if i % 2 else "casino" if i < 300 else "lottery"
        return i, f"{word:>7} {random_text(i, 20)}", "journal" if i % 2 else "farm"

    docs = documents(spark, map(make_row, range(900)))
    labels = spark.range(300).selectExpr("id AS doc_id", "id % 2 = 1 AS good")
    test_doc = documents(spark, [(1, f"lottery {random_text(-1, 20)}", "elsewhere")])
    baseline, cotrained = (
        cotrain(docs, labels, exchanges=n).score(test_doc).first() for n in (0, 1)
    )
    assert cotrained.good_score < 0.2 < baseline.good_score and not cotrained.kept


def test_save_and_load_preserves_scores(spark, sample, tmp_path):
    docs = queries.read_corpus_table(spark, sample)
    model = cotrain(docs, queries.read_quality_labels(spark, sample), exchanges=0)
    model.save(spark, str(tmp_path))
    loaded = QualityModel.load(spark, str(tmp_path))
    assert_same_table(
        loaded.score(docs).drop("document"), model.score(docs).drop("document")
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], [(1, True)]),
        (edge_case_rows(), []),
        (
            edge_case_rows(),
            [(None, False), (901, None), (903, True), (903, False), (12, False)],
        ),
    ],
    ids=["no documents", "no labels", "no usable labels"],
)
def test_keeps_all_rows_without_usable_training_data(spark, rows, labels):
    docs = documents(spark, rows).drop("lang")
    labels = literal_frame(spark, labels, doc_id="long", good="boolean")
    scored = cotrain(docs, labels, exchanges=1).score(docs)
    assert_same_table(
        scored.where("kept AND good_score = 0.5").select("document.*"), docs
    )
