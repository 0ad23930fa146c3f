"""Tests for the co-trained quality classifier, evaluated on documents with held-out labels."""

import random

import numpy as np
import pytest

from fleetmeter.llm.logistic import fit_logistic, probability
from fleetmeter.llm.quality_classifier import TrainingConfig, classify, co_train
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.views import SparseFeatures
from tests.compare import values
from tests.llm.corpus import documents, table, words


def test_logistic_regression_recovers_true_weights():
    matrix = np.random.default_rng(0).normal(size=(500, 2))
    features = SparseFeatures(np.tile([0, 1], 500), matrix.ravel(), np.arange(501) * 2)
    weights = fit_logistic(
        features, 2, probability(matrix @ [1.5, -0.5] + 0.3), ridge=1e-6
    )
    assert list(weights) == pytest.approx([1.5, -0.5, 0.3], abs=0.1)


def test_text_view_learns_unseen_vocabulary_from_metadata_pseudo_labels(spark):
    rng = random.Random(0)

    def make_row(doc_id: int, lexicon_seed: str, has_source: bool) -> tuple:
        is_high_quality = doc_id % 2
        # Low-quality documents use the same words reversed, so character frequencies don't leak the label.
        lexicon = [
            word if is_high_quality else word[::-1] for word in words(30, lexicon_seed)
        ]
        source = ("forum", "library")[is_high_quality] if has_source else None
        return doc_id, " ".join(rng.choices(lexicon, k=40)), "en", source, None

    rows = [
        make_row(i, "old" if i < 600 else "new", has_source=i < 800) for i in range(900)
    ]
    docs = table(spark, "documents", rows)
    labels = table(spark, "labels", [(i, i % 2, None) for i in range(600)])

    def evaluate_accuracy(exchanges: int) -> float:
        classifier = co_train(
            docs,
            labels,
            ["quality"],
            training=TrainingConfig(exchanges=exchanges, confidence=0.9),
        )
        assert (classifier.pseudo_label_counts["quality", "text"] > 0) == (
            exchanges > 0
        )
        scores = values(
            classify(docs.filter("doc_id >= 800"), classifier),
            "doc_id",
            "quality_score",
        )
        return sum((score > 0.5) == doc_id % 2 for doc_id, score in scores) / len(
            scores
        )

    assert evaluate_accuracy(0) < 0.75 and evaluate_accuracy(1) > 0.95


def test_null_conflicting_and_unmatched_labels_have_no_effect(spark):
    docs = documents(spark, ["some text", "other text", None, ""])
    labels = table(
        spark,
        "labels",
        [(0, 1, 0), (0, 0, 1), (1, None, None), (99, 1, 1), (None, 1, 1)],
    )
    assert (
        values(classify(docs, co_train(docs, labels)), "quality_score", "toxic_score")
        == [(0.5, 0.5)] * 4
    )


def test_held_out_accuracy_and_calibration_on_sample_corpus(spark, sample_dir):
    docs, labels = (
        read_text_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scored = classify(docs, co_train(docs, labels.filter("doc_id % 4 != 0")))
    rows = scored.join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    for name in ("quality", "toxic"):
        true_labels, scores = (
            np.array([row[column] for row in rows])
            for column in (name, f"{name}_score")
        )
        assert np.mean((scores > 0.5) == true_labels) >= 0.95
        assert np.mean((scores - true_labels) ** 2) < 0.4 * true_labels.var()
