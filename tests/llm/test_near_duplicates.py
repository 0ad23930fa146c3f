"""Tests for near-duplicate grouping against a brute-force, all-pairs SQL reference."""

import random

import duckdb

from fleetmeter.llm import near_duplicates
from fleetmeter.llm.near_duplicates import (
    drop_near_duplicates,
    group_near_duplicates,
    min_collisions,
    run_near_duplicates,
)
from fleetmeter.llm.shingles import SIGNATURE_LENGTH
from fleetmeter.llm.tables import read_text_table
from fleetmeter.plain_sql import render_statement
from tests.compare import assert_same_table, values
from tests.llm.corpus import documents, replace_words, generate_text, table, words


def brute_force_duplicate_groups(docs):
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return conn.sql(render_statement("near_duplicate_groups")).to_arrow_table()


def test_grouping_handles_threshold_transitive_matches_short_texts_and_tiled_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_BLOCK", 20_000)
    rng = random.Random(0)
    at_threshold, below_threshold, chain_words, cluster_words, long_doc_words = (
        words(n, seed) for seed, n in enumerate((104, 105, 400, 120, 9000))
    )
    texts = [
        *(
            " ".join(doc_words[:n])
            for doc_words in (at_threshold, below_threshold)
            for n in (None, 79)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(290, 0, -10)),
        *(
            replace_words(
                cluster_words, rng.sample(range(120), rng.randint(1, 6)), seed=i % 3
            )
            for i in range(200)
        ),
        *(
            replace_words(long_doc_words, positions)
            for positions in ((), range(0, 9000, 50))
        ),
        *(
            "Two\tWords\n",
            "two words",
            "two words more",
            "É",
            "é",
            "x " * 5,
            "x " * 50,
            "a\u00a0b",
            "a b",
        ),
        *(None, None, "", " \n"),
    ]
    docs = documents(spark, texts)
    actual = group_near_duplicates(docs).toArrow()
    assert_same_table(actual, brute_force_duplicate_groups(docs))
    assert actual.sort_by("doc_id")["component_id"].to_pylist()[:33] == [
        0,
        0,
        2,
        3,
        *[4] * 29,
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    original_words = words(100, 1)
    other_text = generate_text(100, 2)
    rows = [
        (5, " ".join(original_words), None, None, None),
        (2, replace_words(original_words, [50]), "en", "a", 1),
        (7, other_text, "en", "a", 2),
        (7, other_text, "en", "a", 2),
        (8, None, "en", "a", 3),
        (None, generate_text(100, 3), "en", "a", 4),
    ]
    docs = table(spark, "documents", rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated, "doc_id", "n_chars") == [(2, 1), (7, 2), (8, 3)]


def test_min_collisions_is_below_expected_collisions_at_threshold():
    assert 0.5 * SIGNATURE_LENGTH < min_collisions(0.75) < 0.6 * SIGNATURE_LENGTH
    assert (min_collisions(0.01), min_collisions(1.0)) == (1, SIGNATURE_LENGTH)


def test_groups_match_brute_force_on_sample_corpus(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        read_text_table(spark, sample_dir, "documents")
    )
    assert_same_table(run_near_duplicates(spark, sample_dir), expected)
