"""Bloom filter prefiltering that isolates join or deduplication candidates so the other rows avoid a shuffle.

The filter is stored as a table: each key sets four bits in one of a fixed number of 64-bit words, so it can be
broadcast regardless of the key count. It has no false negatives, but its false positive rate grows as it fills.
An exact check on the candidates must follow; the filter only affects how many rows that check shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Must be a power of two. The theoretical false positive rate is about 1% at 2.5 million keys and 6% at 5 million.
SIEVE_WORDS = 1 << 19

_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(sieve_hash, {shift}) & 63))"
    for shift in (34, 40, 46, 52)
)
_MIGHT_CONTAIN_SQL = f"(({_BLOOM_MASK_SQL}) & ~coalesce(sieve_bits, 0L)) = 0"


def _word_index_sql() -> str:
    return f"(sieve_hash & {SIEVE_WORDS - 1})"


def split_by_bloom_filter(
    df: DataFrame, key: Sequence[Column | str], lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup_keys` and rows whose key definitely is not.

    Rows with the same key stay together. Each output rescans `df`, without a shuffle.
    """
    joined = _join_bloom_filter(df, key, lookup_keys)
    return joined.filter(_MIGHT_CONTAIN_SQL).select(*df.columns), joined.filter(
        f"NOT ({_MIGHT_CONTAIN_SQL})"
    ).select(*df.columns)


def _join_bloom_filter(
    df: DataFrame, key: Sequence[Column | str], lookup_keys: DataFrame
) -> DataFrame:
    key_types = (field.dataType for field in df.select(*key).schema)
    cast_keys = (
        F.col(name).try_cast(data_type)
        for name, data_type in zip(lookup_keys.columns, key_types, strict=True)
    )
    bloom_filter = (
        lookup_keys.select(F.xxhash64(*cast_keys).alias("sieve_hash"))
        .groupBy(F.expr(_word_index_sql()).alias("sieve_word"))
        .agg(F.expr(f"bit_or({_BLOOM_MASK_SQL}) AS sieve_bits"))
    )
    hashed = df.withColumn("sieve_hash", F.xxhash64(*key))
    return hashed.join(
        F.broadcast(bloom_filter), F.expr(f"{_word_index_sql()} = sieve_word"), "left"
    )


def _find_duplicate_hashes(df: DataFrame, key_hash: Column) -> DataFrame:
    return (
        df.groupBy(key_hash.alias("repeated")).count().filter("count > 1").drop("count")
    )


def split_duplicate_candidates(
    df: DataFrame, key: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be duplicated and rows whose key is unique. Only key hashes are shuffled."""
    return split_by_bloom_filter(
        df, [F.xxhash64(key)], _find_duplicate_hashes(df, F.xxhash64(key))
    )


def flag_duplicate_candidates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a may_repeat flag, covering both outputs of `split_duplicate_candidates` in one read."""
    key_hash = F.xxhash64(*key)
    joined = _join_bloom_filter(df, [key_hash], _find_duplicate_hashes(df, key_hash))
    return joined.select(*df.columns, F.expr(_MIGHT_CONTAIN_SQL).alias("may_repeat"))


def bloom_filter_sql(table: str, key: str, keys_query: str) -> str:
    """Build the SQL version of `split_by_bloom_filter` for a view: the table's rows with an is_caught flag.

    `keys_query` must return a single column of the same type as `key`.
    """
    return f"""SELECT /*+ BROADCAST(sieve) */ hashed.* EXCEPT (sieve_hash), {_MIGHT_CONTAIN_SQL} AS is_caught
        FROM (SELECT *, xxhash64({key}) AS sieve_hash FROM {table}) hashed
        LEFT JOIN (
            SELECT {_word_index_sql()} AS sieve_word, bit_or({_BLOOM_MASK_SQL}) AS sieve_bits
            FROM (SELECT xxhash64(sieve_key) AS sieve_hash FROM ({keys_query}) AS wanted(sieve_key))
            GROUP BY {_word_index_sql()}
        ) sieve ON {_word_index_sql()} = sieve_word"""
