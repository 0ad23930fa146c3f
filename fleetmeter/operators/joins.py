"""Join helpers that broadcast small lookup tables and allow skew handling for larger ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.lineage import materialize

# About 80 MB when every row holds a taxi id.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a lookup table if `row_count` is within the limit; larger tables use a shuffle join."""
    return F.broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize and count a narrow lookup table for a join with a larger table, and broadcast it if it is small.

    Materializing also helps a shuffle join: Spark splits a hot key across tasks only if both sides come
    directly from a shuffle, not if one ends in an aggregation on the join key.
    """
    lookup = materialize(lookup)
    return broadcast_if_small(lookup, lookup.count())
