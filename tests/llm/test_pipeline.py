"""Tests for the end-to-end pipeline, and for every job and stage on edge-case and empty tables."""

import pytest

import corpus_pipeline
from fleetmeter.llm.chat import audit_examples, expand_examples
from fleetmeter.llm.decontamination import run_benchmark_contamination
from fleetmeter.llm.language_id import run_language_id
from fleetmeter.llm.lm_scoring import run_cross_entropy_difference
from fleetmeter.llm.mixing import run_source_mixture
from fleetmeter.llm.near_duplicates import run_near_duplicates
from fleetmeter.llm.quality_classifier import run_quality_classifier
from fleetmeter.llm.quality_rules import run_quality_rules
from fleetmeter.llm.repeated_spans import run_repeated_spans
from fleetmeter.llm.tables import TEXT_TABLES, read_text_table
from fleetmeter.llm.url_filter import run_url_filter
from fleetmeter.sources.tables import table_path
from tests.compare import submit_cases, get_selected_params, values
from tests.llm.corpus import replace_words, generate_text, table, words

EDGE_CASE_ROWS = {
    "documents": [
        (None, None, None, None, None),
        (None, generate_text(60, 0), "en", None, 1),
        (1, "", "en", "a", 0),
        (2, generate_text(60, 2), None, "a", None),
        (2, generate_text(60, 2), None, "a", None),
        (3, generate_text(40_000, 3), "en", "a", 5),
        (4, "w" * 300_000, "de", "a", 5),
    ],
    "benchmark": [
        (None, None),
        (1, ""),
        (2, generate_text(20, 0)),
        (2, generate_text(20, 0)),
    ],
    "labels": [(None, None, None), (1, 0, None), (2, 1, 0), (2, 1, 0), (3, None, 1)],
    "pages": [
        (None, None, None),
        (1, "", ""),
        (1, "", ""),
        (2, "http://" + "a." * 50_000 + "net/", "<a " * 50_000),
    ],
    "conversations": [
        (None, None, None, None),
        (1, 0, "assistant", ""),
        (1, 0, "assistant", ""),
    ],
}


def chat_examples(spark, data_dir):
    return audit_examples(
        expand_examples(
            read_text_table(spark, data_dir, "conversations"), keep_unanswered=True
        )
    )


def make_document_job(stage):
    return lambda spark, data_dir: stage(
        spark, read_text_table(spark, data_dir, "documents"), data_dir
    )


# Every job and stage, with its allowed output row counts for EDGE_CASE_ROWS.
JOBS = {
    "contamination": (run_benchmark_contamination, [7]),
    "languages": (run_language_id, [7]),
    "entropies": (run_cross_entropy_difference, [7]),
    "groups": (run_near_duplicates, [4]),
    "mixture": (run_source_mixture, [7]),
    "classifier": (run_quality_classifier, [7]),
    "spans": (run_repeated_spans, [7]),
    "rules": (run_quality_rules, [7]),
    "chat": (chat_examples, [2]),
    "urls": (run_url_filter, [4]),
    **{
        f"stage {name}": (make_document_job(stage), row_counts)
        for (name, stage), row_counts in zip(
            corpus_pipeline.STAGES, ([4], [4], [4], [6], range(6)), strict=True
        )
    },
}


def write_folder(spark, folder, tables) -> str:
    for name in TEXT_TABLES:
        table(spark, name, tables.get(name, [])).write.parquet(table_path(folder, name))
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    folders = [
        write_folder(spark, tmp_path_factory.mktemp("texts"), tables)
        for tables in (EDGE_CASE_ROWS, {})
    ]
    jobs = [job for job, in get_selected_params(request, "job")]
    return submit_cases(
        lambda job: [JOBS[job][0](spark, folder).toArrow() for folder in folders], jobs
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_edge_case_and_empty_tables(results, job):
    edge_case_result, empty_result = results[job].result()
    assert len(edge_case_result) in JOBS[job][1]
    assert (
        len(empty_result) == 0
        and empty_result.schema.types == edge_case_result.schema.types
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    original_words = words(200, "original")
    passage = generate_text(60, "passage")
    benchmark_words = words(20, "item")
    texts = {
        0: "too short",
        1: " ".join(f"{word}###" for word in words(80, 1)),
        2: " ".join(original_words),
        3: replace_words(original_words, [100]),
        4: f"{generate_text(60, 4)}. {passage}",
        5: f"{generate_text(60, 5)}! {passage}",
        6: f"{generate_text(60, 6)} {replace_words(benchmark_words, [5, 12])}",
        **{i: generate_text(60, i) for i in range(7, 200)},
    }
    rows = [
        (i, text, "en", "large" if i % 5 else "small", len(text))
        for i, text in texts.items()
    ]
    folder = write_folder(
        spark,
        tmp_path,
        {"documents": rows, "benchmark": [(0, " ".join(benchmark_words))]},
    )
    monkeypatch.setattr(
        corpus_pipeline, "new_work_folder", lambda *_: str(tmp_path / "stages")
    )
    mixture = corpus_pipeline.run(spark, folder)

    stage_outputs = [
        spark.read.parquet(str(tmp_path / "stages" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    stage_texts = [dict(values(docs, "doc_id", "text")) for docs in stage_outputs]
    assert [
        sorted(texts.keys() - texts_by_id.keys()) for texts_by_id in stage_texts[:4]
    ] == [[0, 1], [0, 1, 3], [0, 1, 3], [0, 1, 3, 6]]
    assert stage_texts[3] == {
        i: texts[i].removesuffix(f" {passage}") for i in stage_texts[3]
    }
    assert (
        stage_texts[4].items() < stage_texts[3].items()
        and 75 < len(stage_texts[4]) < 120
    )
    assert mixture.dtypes == read_text_table(spark, folder, "documents").dtypes
