"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetmeter.llm.lm_scoring import (
    _pack_segments,
    _unpack_integers,
    run_cross_entropy_difference,
    score_documents,
)
from fleetmeter.llm.tables import read_text_table
from tests.llm.corpus import index_by_id, documents, words

BOUNDARY_TOKEN = " edge"


def reference_cross_entropy(
    doc_tokens: list[str],
    corpus: list[list[str]],
    target_size: int,
    vocabulary_size: int,
    smoothing: float,
):
    unigrams = Counter(token for tokens in corpus for token in tokens)
    bigrams = Counter(
        pair for tokens in corpus for pair in pairwise([BOUNDARY_TOKEN, *tokens])
    )
    scale = target_size / unigrams.total()

    def neg_log_prob(first: str, second: str) -> float:
        unigram_prob = (scale * unigrams[second] + 1) / (target_size + vocabulary_size)
        return math.log2(
            (scale * unigrams[first] + smoothing)
            / (scale * bigrams[first, second] + smoothing * unigram_prob)
        )

    return sum(
        neg_log_prob(*pair) for pair in pairwise([BOUNDARY_TOKEN, *doc_tokens])
    ) / len(doc_tokens)


def test_entropies_match_reference_bigram_models(spark):
    rng, lexicon = random.Random(0), words(60, 0)
    word_pools = (lexicon[:40] if i % 2 else lexicon[20:] for i in range(40))
    texts = [" ".join(rng.choices(pool, k=rng.randint(1, 50))) for pool in word_pools]
    texts += [texts[1], " ".join(lexicon * 100)]
    target_ids = set(range(1, 20, 2))
    docs = documents(spark, [*texts, None, " "])
    actual = index_by_id(
        score_documents(
            docs, F.when(F.col("doc_id").isin(target_ids), True), smoothing=5.0
        )
    )

    vocabulary = {
        word
        for word, n in Counter(w for i in target_ids for w in texts[i].split()).items()
        if n > 1
    }
    tokens = [
        [
            *(word if word in vocabulary else " unknown" for word in text.split()),
            BOUNDARY_TOKEN,
        ]
        for text in texts
    ]
    for i, doc_tokens in enumerate(tokens):
        corpora = [
            [tokens[j] for j in ids if j != i]
            for ids in (target_ids, range(len(tokens)))
        ]
        expected = [
            reference_cross_entropy(
                doc_tokens, corpus, sum(map(len, corpora[0])), len(vocabulary) + 2, 5.0
            )
            for corpus in corpora
        ]
        assert tuple(actual[i]) == pytest.approx(
            (i, len(doc_tokens), *expected, expected[0] - expected[1])
        )
    assert [tuple(actual[i])[1:] for i in (len(texts), len(texts) + 1)] == [
        (0, None, None, None)
    ] * 2


def test_word_seen_twice_is_in_vocabulary_regardless_of_target_size(spark):
    texts = [
        "rare pair",
        "never seen",
        "rare pair once",
        "rare pair",
        *["a b " * 275_000] * 4,
    ]
    actual = index_by_id(score_documents(documents(spark, texts), F.col("doc_id") >= 2))

    vocabulary = {"a", "b", "rare", "pair"}
    tokens = [
        [
            *(word if word in vocabulary else " unknown" for word in text.split()),
            BOUNDARY_TOKEN,
        ]
        for text in texts
    ]
    for i in range(3):
        corpora = [
            [tokens[j] for j in range(first_id, len(tokens)) if j != i]
            for first_id in (2, 0)
        ]
        expected = [
            reference_cross_entropy(
                tokens[i],
                corpus,
                sum(map(len, corpora[0])),
                len(vocabulary) + 2,
                1000.0,
            )
            for corpus in corpora
        ]
        assert [
            actual[i].target_entropy,
            actual[i].background_entropy,
        ] == pytest.approx(expected)
    assert actual[0].target_entropy < actual[1].target_entropy


def test_count_packing_is_lossless_and_compact():
    rng = np.random.default_rng(0)
    counts = np.stack(
        [np.sort(rng.integers(1 << 36, size=5000)), *rng.geometric(0.8, (2, 5000))]
    )
    counts[:, 0] = [-(1 << 63), (1 << 63) - 1, (1 << 24) + 1]
    packed = _pack_segments(counts, np.array([0, 0, 1, 5000]))
    assert np.array_equal(np.hstack(_unpack_integers(packed, 3)), counts)
    assert packed.nbytes < 5 * 5000


def test_handles_empty_corpus_blank_texts_and_empty_target(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []
    assert [
        row.score
        for row in score_documents(documents(spark, [None, " "]), F.lit(True)).collect()
    ] == [None] * 2
    assert [
        row.score
        for row in score_documents(
            documents(spark, ["a a", "b"]), F.lit(False)
        ).collect()
    ] == [0] * 2


def test_high_quality_documents_score_lower_on_sample_corpus(spark, sample_dir):
    labels = read_text_table(spark, sample_dir, "labels")
    rows = (
        run_cross_entropy_difference(spark, sample_dir).join(labels, "doc_id").collect()
    )
    high_quality_scores, low_quality_scores = (
        [row.score for row in rows if row.quality == quality] for quality in (1, 0)
    )
    assert sum(
        a < b for a in high_quality_scores for b in low_quality_scores
    ) > 0.7 * len(high_quality_scores) * len(low_quality_scores)
