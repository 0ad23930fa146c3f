"""Trip deduplication that avoids shuffling every column.

distinct() shuffles all columns, however few are used downstream. Here a trip is identified by a fingerprint:
its start timestamp, a 64-bit hash of its key and another of the remaining columns. This lets Spark prune unused
columns. A false match requires two trips with the same start that match on one hash and collide on the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetmeter.sources.schemas import START

FINGERPRINT_COLUMNS = ("key_hash", "content_hash", START)

_SALT_BUCKETS = 1024

# When filtered to row number 1, Spark keeps one row per fingerprint in each task before the shuffle.
_DEDUP_ROW_NUMBER_SQL = f"row_number() OVER (PARTITION BY {', '.join(FINGERPRINT_COLUMNS)} ORDER BY key_hash)"


def with_fingerprint(cleaned: DataFrame) -> DataFrame:
    """Add key_hash and content_hash to cleaned trips."""
    # xxhash64 skips nulls, so without the null flags (x, NULL) and (NULL, x) would have the same hash.
    hash_inputs = ", ".join(
        f"{name}, isnull({name})" for name in cleaned.columns if name != "unique_key"
    )
    return cleaned.selectExpr(
        "*",
        "xxhash64(unique_key) AS key_hash",
        f"xxhash64({hash_inputs}) AS content_hash",
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in a stream, no matter how late its duplicates arrive.

    Streaming dropDuplicates() shuffles every row, which would send all duplicates of a hot key to one task. Rows are
    first deduplicated with the input partition ID as a salt, so at most one per key and salt reaches the final pass.
    """
    salted = stream.withColumn(
        "salt", F.spark_partition_id() % _SALT_BUCKETS
    ).dropDuplicates([*keys, "salt"])
    return salted.drop("salt").dropDuplicates(list(keys))


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Keep one row per fingerprint in a batch or streaming DataFrame."""
    if trips.isStreaming:
        return deduplicate_stream(trips, FINGERPRINT_COLUMNS)
    return (
        trips.selectExpr("*", f"{_DEDUP_ROW_NUMBER_SQL} AS copy_number")
        .filter("copy_number = 1")
        .drop("copy_number")
    )


def is_duplicate_of_previous(window: WindowSpec, *columns: str) -> Column:
    """Return whether a row matches the previous row on `columns`, which must be non-null; null for the first row.

    This lets rows already sorted for another purpose be deduplicated without an extra shuffle.
    """
    is_duplicate, *other_conditions = (
        F.lag(name).over(window) == F.col(name) for name in columns
    )
    for condition in other_conditions:
        is_duplicate &= condition
    return is_duplicate
