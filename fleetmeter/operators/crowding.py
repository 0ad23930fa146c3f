"""Skew handling: detect groups that are too large for one task and split them into slices.

Sorting by group key is the cheapest way to process groups, provided none is very large. A skew profile of the
key columns checks this by counting rows per hash bucket. The bucket count depends on the shuffle settings,
not on the data. Slicing only affects how rows are partitioned, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.lineage import materialize

# The target row count per task is the average shuffle partition size, assuming at least 64 partitions.
MIN_PARTITIONS = 64
MIN_SHARE_ROWS = 10_000
_BUCKETS_PER_PARTITION = 4
_MAX_SKEW_FACTOR = 4


@dataclass(frozen=True)
class SlicePlan:
    """Each row's slice `number` within its group, and whether all resulting slices are within the skew limit."""

    number: Column
    is_even: bool
    in_crowded_group: Column


def _get_partition_count(df: DataFrame) -> int:
    return max(
        MIN_PARTITIONS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


class SkewProfile:
    """The distribution of rows across group keys. Counts are computed lazily and cached for reuse across plans."""

    def __init__(self, df: DataFrame, keys: Sequence[Column]):
        self._rows, self._keys = df, keys
        self._slot = F.pmod(
            F.xxhash64(*keys), F.lit(_get_partition_count(df) * _BUCKETS_PER_PARTITION)
        )
        self._counts: dict[int, int] | None = None
        self._counting = Lock()

    def plan_slices(self, position: Column) -> SlicePlan:
        """Plan how to split groups that exceed the target row count by `position`, a value in [0, 1).

        All other groups are assigned to slice 0. Rows with the same position cannot be separated, so a large
        number of ties leaves the slices skewed. The caller must then pre-aggregate those rows before the shuffle,
        or use `with_range_slices` instead.
        """
        skew_factors = self._loads()
        skewed_buckets = [
            bucket for bucket, factor in skew_factors.items() if factor > 1
        ]
        if not skewed_buckets:
            return SlicePlan(F.lit(0), is_even=True, in_crowded_group=F.lit(False))
        num_slices = math.ceil(max(skew_factors.values()) * _BUCKETS_PER_PARTITION)
        is_skewed = self._slot.isin(skewed_buckets)
        slice_number = F.when(is_skewed, (position * num_slices).cast("int")).otherwise(
            0
        )
        skew_factors = SkewProfile(self._rows, [*self._keys, slice_number])._loads()
        return SlicePlan(
            slice_number, max(skew_factors.values()) <= _MAX_SKEW_FACTOR, is_skewed
        )

    def _loads(self) -> dict[int, float]:
        """Return each hash bucket's skew factor: its row count divided by the target row count per task."""
        with self._counting:
            if self._counts is None:
                self._counts = dict(
                    self._rows.groupBy(self._slot.alias("slot")).count().collect()
                )
        target_rows = max(
            MIN_SHARE_ROWS,
            sum(self._counts.values()) / _get_partition_count(self._rows),
        )
        return {bucket: count / target_rows for bucket, count in self._counts.items()}


def with_range_slices(
    df: DataFrame, sort_columns: Sequence[str], slice_plan: SlicePlan
) -> DataFrame:
    """Add a `slice` column that splits skewed groups evenly by `sort_columns`, which must form a unique key.

    The slices are Spark range partitions. Their boundaries come from nondeterministic sampling, so the
    result is checkpointed to ensure that every downstream branch and retry sees the same slices.
    """
    repartitioned = df.repartitionByRange(
        _get_partition_count(df) * _BUCKETS_PER_PARTITION, *sort_columns
    )
    slice_number = F.when(
        slice_plan.in_crowded_group, F.spark_partition_id()
    ).otherwise(0)
    return materialize(repartitioned.withColumn("slice", slice_number))
