"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm.tables import TEXT_TABLES
from fleetmeter.sources.tables import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "id_hash",
    "kept",
    "score",
    "words",
    "start",
    "spans",
    "place",
    "cell",
    "topic",
    "draw",
    "n_words",
    "group",
    "probability",
    "component",
    "example",
    "facts",
    "in_target",
    "host",
    "path",
    "stop",
)


def words(
    count: int, seed: object, letters: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(count)]


def generate_text(word_count: int, seed: object, **options: str) -> str:
    return " ".join(words(word_count, seed, **options))


def replace_words(
    original_words: list[str], positions: Iterable[int], seed: object = 0
) -> str:
    """Replace the words at `positions` with random ones and return the joined text."""
    modified_words = list(original_words)
    for position in positions:
        modified_words[position] = generate_text(1, (seed, position)) + "x"
    return " ".join(modified_words)


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        create_literal_df(spark, rows, TEXT_TABLES[table_name])
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its id."""
    return table(
        spark,
        "documents",
        [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)],
    )


def index_by_id(df: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}
