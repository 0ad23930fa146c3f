"""Tests for suffix sorting and repeated span removal against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm.repeated_spans import (
    find_repeated_spans,
    remove_repeated_spans,
    run_repeated_spans,
)
from fleetmeter.llm.suffix_array import common_prefix_lengths, build_suffix_array
from fleetmeter.llm.tables import read_text_table
from tests.compare import values
from tests.llm.corpus import index_by_id, documents, generate_text, table


def brute_force_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text)), removal_mask.tolist().__getitem__
            )
            if is_removed
        ]
        results.append(
            (
                [(run[0], run[-1] + 1) for run in runs],
                np.frombuffer(text, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    actual = index_by_id(
        find_repeated_spans(documents(spark, texts), length, **options)
    )
    for i, (spans, kept_bytes) in enumerate(brute_force_repeated_spans(texts, length)):
        assert (list(map(tuple, actual[i].spans)), bytes(actual[i].kept_bytes)) == (
            spans,
            kept_bytes,
        ), i


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=60),
    st.integers(1, 8),
    st.randoms(),
)
def test_two_stage_sort_orders_any_subset_of_suffixes(byte_values, depth, rng):
    text = bytes(byte_values)
    starts = np.array(
        [i for i in range(len(text) - depth + 1) if rng.random() < 0.7], np.int64
    )
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8), starts, depth)
    prefixes = [text[i : i + depth] for i in suffix_array]
    assert sorted(suffix_array) == list(starts) and prefixes == sorted(prefixes)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert (
        list(
            common_prefix_lengths(np.frombuffer(text, np.uint8), suffix_array, depth)[
                1:
            ]
        )
        == expected_lcp
    )


def test_handles_length_threshold_overlaps_and_long_texts(spark):
    at_threshold, below_threshold, passage = (
        generate_text(100, seed, letters="abcdef")[:n]
        for seed, n in ((1, 200), (2, 199), (3, 500))
    )
    long_text = generate_text(12_000, 4, letters="ghijkl")
    texts = [
        *(
            f"{delimiter}{shared}{delimiter}"
            for shared in (at_threshold, below_threshold)
            for delimiter in "<>"
        ),
        "a" * 200,
        "b" * 201,
        "é" * 3000,
        f"{generate_text(50, 5)} {'one line again. ' * 30}{generate_text(50, 6)}",
        long_text[:32_600] + passage + long_text[32_600:],
        passage,
        # Two halves of a passage, which must not match across a document boundary.
        long_text[1000:1150],
        long_text[1150:1300],
        None,
        "",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("length", [1, 13])
def test_finds_all_repeats_when_skewed_anchors_exceed_shard_size(spark, length):
    rng = random.Random(length)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 30))) for _ in range(300)]
    texts = [f"{left}a common passage here{right}" for left, right in pairwise(noise)]
    assert_matches_brute_force(spark, texts, length, pieces_per_shard=12)


def test_removal_preserves_schema_utf8_boundaries_and_unaffected_rows(spark):
    passage = generate_text(60, 1)
    duplicate_text = generate_text(60, 2)
    rows = [
        # é and è share their first UTF-8 byte, so the repeated span ends mid-character.
        (1, f"one{passage}é end", "en", "a", 0),
        (1, f"two{passage}è end", None, None, None),
        (None, None, "en", "a", 7),
        (3, duplicate_text, "en", "a", 0),
        (3, duplicate_text, "en", "a", 0),
    ]
    docs = table(spark, "documents", rows)
    cleaned = remove_repeated_spans(docs)
    assert cleaned.dtypes == docs.dtypes
    assert values(cleaned, "doc_id", "text", "n_chars") == [
        (None, None, 7),
        (1, "one end", 7),
        (1, "two end", 7),
    ]


def test_spans_match_brute_force_on_sample_corpus(spark, sample_dir):
    ids, texts = zip(
        *read_text_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = index_by_id(run_repeated_spans(spark, sample_dir))
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, brute_force_repeated_spans(texts, 200)
    ):
        n_bytes = len((text or "").encode())
        assert tuple(actual[doc_id]) == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
