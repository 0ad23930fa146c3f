"""Document hashes for joining results computed on narrow rows back to their source, and for deterministic sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.joins import prepare_lookup

DOCUMENT_KEY = ["id_hash", "text_hash"]


def document_key() -> list[Column]:
    """Return hashes of doc_id and text, which distinguish documents even when IDs are null or duplicated."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def anti_join_by_key(
    df: DataFrame, key: Sequence[Column], excluded_keys: DataFrame
) -> DataFrame:
    """Return the rows of `df` whose `key` is not in `excluded_keys`, avoiding column name collisions."""
    keyed = df.select(F.struct("*").alias("row"), *key)
    return keyed.join(
        prepare_lookup(excluded_keys.distinct()), excluded_keys.columns, "left_anti"
    ).select("row.*")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53
