"""Tests for quality metrics against a pure Python reference, and for per-group thresholds."""

import random
import re
from collections import Counter

from fleetmeter.llm.quality_rules import (
    GROUP_KEY,
    drop_low_quality,
    evaluate_quality,
    measure,
    merge_sketches,
    run_quality_rules,
    sketch_signals,
)
from fleetmeter.llm.tables import read_text_table
from fleetmeter.llm.words import WORD_PATTERN
from tests.compare import assert_same_table, values
from tests.llm.corpus import index_by_id, documents, generate_text, table, words


def plain_counts(text: str | None) -> tuple:
    tokens = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a",
        "B",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(60)]
    texts += [
        None,
        "",
        "a b",
        "a a a",
        "a a a a",
        generate_text(49, 1),
        generate_text(50, 1),
        generate_text(30_000, 2) + " " + generate_text(9, 2),
    ]
    texts += [
        f"{generate_text(25, 3)} {generate_text(n, 4)} {generate_text(25, 3)}"
        for n in (49, 50)
    ]
    actual = index_by_id(evaluate_quality(documents(spark, texts)))
    assert [tuple(actual[i])[1:7] for i in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_per_source_thresholds_fall_back_to_language_then_corpus(spark):
    def make_symbol_text(seed):
        return " ".join(f"${word}" for word in words(60, seed))

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in words(60, seed))

    baseline_rows = [
        *((generate_text(60, i), "en", "news") for i in range(60)),
        *((make_symbol_text(i), "en", None) for i in range(20)),
        *((make_long_word_text(i), None, "news") for i in range(20)),
    ]
    cases = [
        (make_symbol_text("a"), "en", "news", ["symbols_per_word"]),
        (make_symbol_text("a"), "en", None, []),
        (make_long_word_text("b"), "en", "news", ["word_length"]),
        (make_long_word_text("b"), None, "rare source", []),
        (generate_text(60, "c"), None, "rare source", ["word_length"]),
        (generate_text(60, "c"), "rare language", "news", []),
        (
            generate_text(90, "d") + "\nMenu" * 9,
            "rare language",
            "news",
            ["duplicate_line_share"],
        ),
    ]
    docs = table(
        spark,
        "documents",
        [(i, *row[:3], None) for i, row in enumerate([*cases, *baseline_rows])],
    )
    actual = index_by_id(evaluate_quality(docs, min_group_size=20))
    assert [actual[i].outliers for i in range(len(cases))] == [
        case[3] for case in cases
    ]
    filtered = drop_low_quality(docs, min_group_size=20)
    assert filtered.dtypes == docs.dtypes
    assert values(filtered, "doc_id") == [1, 3, 5, *range(len(cases), len(actual))]


def test_merged_partial_sketches_match_full_sketch(spark):
    metrics = measure(
        documents(spark, [generate_text(50 + i, i) for i in range(40)]),
        "doc_id",
        *GROUP_KEY,
    )
    partial_sketches = sketch_signals(metrics.filter("doc_id < 9")).union(
        sketch_signals(metrics.filter("doc_id >= 9"))
    )
    assert_same_table(
        merge_sketches(partial_sketches, GROUP_KEY), sketch_signals(metrics)
    )


def test_drops_low_quality_and_keeps_high_quality_on_sample_corpus(spark, sample_dir):
    rows = (
        run_quality_rules(spark, sample_dir)
        .join(read_text_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in rows if row.quality == quality and not row.base_failed]
        for quality in (1, 0)
    )
    assert (
        sum(high_quality_kept) >= 0.99 * len(high_quality_kept)
        and low_quality_kept
        and not any(low_quality_kept)
    )
