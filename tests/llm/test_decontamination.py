"""Tests for benchmark contamination detection, checked against a brute-force sliding-window comparison."""

import math
import random
import re
from itertools import combinations

from fleetmeter.llm.decontamination import (
    MASKS_BY_WINDOW,
    MAX_SUBSTITUTIONS,
    SEED_MASKS,
    WINDOW,
    drop_contaminated,
    find_contamination,
    run_benchmark_contamination,
)
from fleetmeter.llm.tables import read_text_table
from tests.compare import values
from tests.llm.corpus import (
    index_by_id,
    documents,
    replace_words,
    generate_text,
    table,
    words,
)


def overlaps(text: str | None, item: str | None) -> bool:
    text_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    min_matches = math.ceil(
        min(WINDOW, len(item_words)) * (WINDOW - MAX_SUBSTITUTIONS) / WINDOW
    )
    for offset in range(-len(item_words), len(text_words)):
        matches = [
            0 <= offset + i < len(text_words) and text_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if sum(matches) >= min_matches and any(
            sum(matches[i : i + WINDOW]) >= min_matches for i in range(len(item_words))
        ):
            return True
    return False


def test_seed_masks_cover_all_substitution_patterns():
    for substituted_positions in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(
            all(
                bit == "0" or start + i not in substituted_positions
                for i, bit in enumerate(mask)
            )
            for mask in SEED_MASKS
            for start in range(WINDOW - len(mask) + 1)
        )


def test_short_window_masks_tolerate_20_percent_substitutions():
    for window in range(1, WINDOW):
        for substituted_positions in combinations(range(window), window // 5):
            assert any(
                all(
                    bit == "0" or start + i not in substituted_positions
                    for i, bit in enumerate(mask)
                )
                for mask in MASKS_BY_WINDOW[window]
                for start in range(window - len(mask) + 1)
            )


def test_detects_short_items_when_80_percent_of_words_match(spark):
    # The items and their corrupted copies are synthetic.
    items = {length: words(length, f"item {length}") for length in range(1, WINDOW)}
    cases = [
        (n, positions)
        for n in items
        for count in range(n // 5 + 2)
        for positions in combinations(range(n), count)
    ]
    texts = [
        f"{generate_text(i % 3, 'a')} {replace_words(items[n], positions)} {generate_text(i % 2, 'b')}"
        for i, (n, positions) in enumerate(cases)
    ]
    benchmark_df = table(
        spark, "benchmark", [(n, " ".join(item)) for n, item in items.items()]
    )
    results = index_by_id(find_contamination(documents(spark, texts), benchmark_df))
    expected = [
        (n, n - len(positions)) if 5 * len(positions) <= n else (None, 0)
        for n, positions in cases
    ]
    assert [
        (results[i].item_id, results[i].matched_words) for i in range(len(cases))
    ] == expected


def test_overlaps_with_substitutions_match_brute_force(spark):
    rng = random.Random(0)
    long_item = words(24, "item")
    short_item = words(9, "short")
    phrase = words(7, "phrase")
    items = [" ".join(long_item), " ".join(short_item), " ".join(phrase), None, ""]
    passages = [
        *(
            replace_words(long_item, rng.sample(range(24), rng.randint(0, 10)))
            for _ in range(150)
        ),
        *(
            " ".join(long_item[start:stop])
            for start, stop in ((0, 11), (0, 12), (12, 24), (13, 24))
        ),
        "“" + "”,\u00a0".join(long_item).upper(),
        *(replace_words(short_item, positions) for positions in ((), (4,))),
        " ".join(phrase),
    ]
    texts = [
        f"{generate_text(rng.choice([0, 3, 245]), i)} {text} {generate_text(i % 3, -i)}"
        for i, text in enumerate(passages)
    ]
    texts += [f"{generate_text(20_000, 'long')} {items[0]}", None, ""]
    results = index_by_id(
        find_contamination(
            documents(spark, texts), table(spark, "benchmark", enumerate(items))
        )
    )
    expected = [any(overlaps(text, item) for item in items) for text in texts]
    assert [results[i].contaminated for i in range(len(texts))] == expected
    assert 30 < sum(expected) < len(texts) - 30


def test_handles_null_and_duplicate_ids_in_documents_and_benchmark(spark):
    first_item = generate_text(20, 1)
    second_item = generate_text(30, 2)
    clean_text = generate_text(40, 3)
    benchmark_df = table(
        spark,
        "benchmark",
        [(None, first_item), (9, second_item), (4, second_item), (4, second_item)],
    )
    rows = [
        (1, f"{first_item} {second_item}"),
        (1, clean_text),
        (None, first_item),
        (None, clean_text),
        (2, clean_text),
        (2, clean_text),
    ]
    docs_df = table(spark, "documents", [(*row, None, None, None) for row in rows])
    contaminated_df = find_contamination(docs_df, benchmark_df).filter("contaminated")
    assert values(contaminated_df, "doc_id", "n_items", "matched_words", "item_id") == [
        (None, 1, 20, None),
        (1, 2, 30, 4),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (2, clean_text),
        (2, clean_text),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)


def test_detects_contamination_in_sample_corpus(spark, sample_dir):
    items = values(read_text_table(spark, sample_dir, "benchmark"), "text")
    results = index_by_id(run_benchmark_contamination(spark, sample_dir))
    for doc_id, text in (
        read_text_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ):
        has_exact_match = any(item in text for item in items)
        assert (
            results[doc_id].contaminated == has_exact_match
            or not has_exact_match
            and any(overlaps(text, item) for item in items)
        )
    assert any(row.contaminated for row in results.values())
