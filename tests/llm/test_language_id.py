"""Tests for language identification, checked against a naive cross-parser and on held-out documents."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetmeter.llm.language_id import (
    BLOCK_BYTES,
    identify_languages,
    run_language_id,
    build_suffix_automaton,
    train_languages,
)
from fleetmeter.llm.tables import read_text_table
from tests.compare import values
from tests.llm.corpus import index_by_id, documents, generate_text, table


def count_phrases(text: bytes, sample: bytes) -> int:
    count = 0
    for block in (text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)):
        start, count = 0, count + 1
        for stop in range(2, len(block) + 1):
            if block[start:stop] not in sample:
                start, count = stop - 1, count + 1
    return count


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=30), st.text("abc", max_size=5))
def test_suffix_automaton_accepts_exactly_the_substrings(text, pattern):
    transitions = build_suffix_automaton(text.encode())
    state = 0
    for byte in pattern.encode():
        state = None if state is None else transitions[state].get(byte)
    assert (state is not None) == (pattern in text)


def test_predicts_language_with_lowest_encoding_cost(spark):
    alphabets = {"aa": "abcdé", "bb": "cdefg", "ru": "абвгд"}
    samples = {
        lang: generate_text(100 * (i + 1), lang, letters=letters)
        for i, (lang, letters) in enumerate(alphabets.items())
    }
    invalid_samples = [(None, "zzz"), ("no", "123"), ("no", None)]
    rows = [
        (1, text, lang, None, None)
        for lang, text in [*samples.items(), *invalid_samples]
    ]
    texts = [
        generate_text(n, n, letters=letters)
        for letters in (*alphabets.values(), "abxyz")
        for n in (1, 9, 300, 3000)
    ]
    predictions = index_by_id(
        identify_languages(
            documents(spark, texts),
            train_languages(table(spark, "documents", rows * 2)),
        )
    )
    for i, text in enumerate(text.encode() for text in texts):
        padded_samples = {
            lang: f"{sample} ".encode() for lang, sample in samples.items()
        }
        bits_by_lang = {
            lang: count_phrases(text, sample) * (math.log2(len(sample) + 1) + 8)
            for lang, sample in padded_samples.items()
        }
        assert predictions[i].lang_pred == min(bits_by_lang, key=bits_by_lang.get)
        assert predictions[i].bits_per_byte == pytest.approx(
            min(bits_by_lang.values()) / len(text)
        )


def test_handles_texts_without_letters_ties_and_empty_model(spark):
    identical_samples_df = table(
        spark,
        "documents",
        [(1, "same words", "yy", None, None), (2, "same words", "xx", None, None)],
    )
    docs_df = documents(spark, [None, "", "12 — 3!", "SAME, words", "µ"])
    predictions = values(
        identify_languages(docs_df, train_languages(identical_samples_df)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert predictions == [
        (0, "und", 0),
        (1, "und", 0),
        (2, "und", 0),
        (3, "xx", 0.5),
        (4, "xx", 0.5),
    ]
    assert set(
        values(
            identify_languages(docs_df, train_languages(identical_samples_df.limit(0))),
            "lang_pred",
        )
    ) == {"und"}


def test_limits_training_sample_size_per_language(spark):
    docs_df = documents(spark, [generate_text(500, seed) for seed in range(30)])
    assert (
        900
        < train_languages(docs_df, rows_per_language=5, bytes_per_language=1000)
        .first()
        .n_bytes
        <= 1000
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = index_by_id(
        read_text_table(spark, sample_dir, "documents").select("doc_id", "lang")
    )
    held_out = run_language_id(spark, sample_dir).filter("held_out").collect()
    assert 0.2 < len(held_out) / len(labels) < 0.3
    assert sum(
        row.lang_pred == labels[row.doc_id].lang for row in held_out
    ) >= 0.97 * len(held_out)
