"""Tests for raked sampling probabilities against a dense reference fit, and for the resulting sample."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmeter.llm import mixing
from fleetmeter.llm.mixing import (
    TARGETS,
    keyword_topic,
    plan_mixture,
    rake,
    run_source_mixture,
    sample_mixture,
)
from fleetmeter.sources.tables import create_literal_df
from tests.compare import values
from tests.llm.corpus import documents, table


def sum_tokens_by(rows, dimension, weight=lambda row: 1):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += row.n_tokens * weight(row)
    return totals


def test_distributed_raking_matches_iterative_proportional_fitting(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 5)
    tokens = np.random.default_rng(0).integers(50, 1000, (3, 2, 2))
    shares = [np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4]), np.array([0.25, 0.75])]
    fitted = tokens.astype(float)
    for axis in [0, 1, 2] * 100:
        other_axes = tuple({0, 1, 2} - {axis})
        fitted *= np.expand_dims(
            0.1 * tokens.sum() * shares[axis] / fitted.sum(other_axes), other_axes
        )

    cells = [(*cell, int(tokens[cell])) for cell in product(*map(range, tokens.shape))]
    targets = {name: dict(enumerate(10 * share)) for name, share in zip("abc", shares)}
    raked = rake(
        create_literal_df(spark, cells, "a int, b int, c int, tokens bigint"),
        targets,
        token_share=0.1,
    )
    actual = [row[-1] for row in values(raked, "a", "b", "c", "probability")]
    assert actual == pytest.approx(list((fitted / tokens).ravel()), abs=1e-3)


def test_raking_caps_probability_at_one_and_excludes_values_without_target(spark):
    cells = create_literal_df(
        spark,
        [("big", 890), (None, 10), ("unnamed", 100)],
        "source string, tokens bigint",
    )
    raked = rake(cells, {"source": {"big": 1, None: 1, "absent": 5}}, token_share=0.5)
    assert values(raked, "source", "probability") == [
        (None, 1),
        ("big", pytest.approx(250 / 890)),
        ("unnamed", 0),
    ]


def test_sample_meets_targets_and_matches_plan(spark):
    rng = random.Random(0)
    rows = [
        (
            i,
            rng.choice(["word ", "court "]) * rng.randint(0, 9),
            rng.choice("eeeef"),
            rng.choice("aaab"),
            0,
        )
        for i in range(8000)
    ]
    docs = table(spark, "documents", [*rows, (8000, None, "e", "a", 0)])
    targets = {
        "source": 0.0,
        "lang": {"e": 0.6, "f": 0.4},
        "topic": {"legal": 0.3, "general": 0.7},
    }
    sampled_rows = [
        row
        for row in plan_mixture(docs, targets, token_share=0.15).collect()
        if row.sampled
    ]
    total_tokens = sum(row.n_tokens for row in sampled_rows)
    assert total_tokens == pytest.approx(
        0.15 * sum(len(row[1].split()) for row in rows), rel=0.1
    )
    for dimension, value, share in (
        ("source", "b", 0.5),
        ("lang", "f", 0.4),
        ("topic", "legal", 0.3),
    ):
        assert sum_tokens_by(sampled_rows, dimension)[
            value
        ] / total_tokens == pytest.approx(share, abs=0.04)
    assert all(row.n_tokens for row in sampled_rows)

    sample = sample_mixture(docs.repartition(5), targets, token_share=0.15)
    assert sample.dtypes == docs.dtypes
    assert values(sample, "doc_id") == sorted(row.doc_id for row in sampled_rows)


def test_selects_topic_with_most_whole_word_keyword_matches(spark):
    docs = documents(
        spark, ["Doctor, patient and COURT.", "court or doctor", "courtesy", "", None]
    )
    topics = values(
        docs.select("doc_id", keyword_topic(F.col("text")).alias("found")),
        "doc_id",
        "found",
    )
    assert [topic for _, topic in topics] == [
        "health",
        "health",
        "general",
        "general",
        "general",
    ]


def test_expected_tokens_match_target_marginals_on_sample_corpus(spark, sample_dir):
    rows = run_source_mixture(spark, sample_dir).collect()
    for dimension, exponent in TARGETS.items():
        available, expected = sum_tokens_by(rows, dimension), sum_tokens_by(
            rows, dimension, lambda row: row.probability
        )
        scale = (
            available.total()
            / 2
            / sum(tokens**exponent for tokens in available.values())
        )
        assert expected == pytest.approx(
            {value: scale * n**exponent for value, n in available.items()}, rel=0.01
        )
