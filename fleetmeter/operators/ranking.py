"""Exact ranks, percentiles and medians without sorting a large table or group in a single task.

Rows are first counted per distinct value, so even a heavily skewed value collapses to one row. The values are
then assigned to narrow buckets (the `band` column) on a fixed logarithmic scale. Each bucket is sorted separately,
and only bucket totals are accumulated per group. The number of buckets is bounded by the range of a double.
"""

import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.lineage import materialize

# A bucket's width is about 0.4% of the magnitude of its values.
_BUCKETS_PER_LOG_UNIT = 256


@dataclass(frozen=True)
class RankSpec:
    """A `value` to rank by and a SQL `formula` over the output of `compute_value_positions`. Nulls sort lowest."""

    value: Column
    formula: str


def dense_rank(value: Column) -> RankSpec:
    """Return a spec for the descending, 1-based dense rank: ties share a rank and there are no gaps."""
    return RankSpec(value, "values_above + 1")


def percent_rank(value: Column) -> RankSpec:
    """Return a spec for the fraction of the group's other rows with a strictly lower value; 0 for a single row."""
    return RankSpec(value, "rows_below / greatest(group_rows - 1, 1)")


def mean_rank(value: Column) -> RankSpec:
    """Return a spec for the ascending, 1-based rank in which ties get the mean of their positions."""
    return RankSpec(value, "rows_below + (value_rows + 1) / 2")


def share_below(value: Column) -> RankSpec:
    """Return a spec for the fraction of the group's rows with a strictly lower value."""
    return RankSpec(value, "rows_below / group_rows")


def share_up_to(value: Column) -> RankSpec:
    """Return a spec for the fraction of the group's rows with a lower or equal value, like cume_dist()."""
    return RankSpec(value, "(rows_below + value_rows) / group_rows")


def count_values(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Count rows per group and `value`, producing the input for `compute_value_positions`."""
    return df.groupBy(*within, "value").agg(F.expr("count(*) AS value_rows"))


def compute_value_positions(
    value_counts: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Compute the sort position of each distinct value within its group.

    `value_counts` must have one row per group and `value`, all non-null, with the row count in
    `value_rows`. Adds `rows_below`, `values_above` and `group_rows` (the group size).
    """
    bucketed = value_counts.selectExpr(
        "*",
        f"int(signum(value)) * floor(log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}) AS band",
    )
    group_window = f"PARTITION BY {', '.join(within)}"
    running_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    running_window = f"{group_window} ORDER BY band {running_frame}"
    bucket_window = f"{group_window}, band ORDER BY value"
    bucket_offsets = (
        bucketed.groupBy(*within, "band")
        .agg(
            F.expr("sum(value_rows) AS band_rows"),
            F.expr("count(value_rows) AS band_values"),
        )
        .selectExpr(
            *within,
            "band",
            f"sum(band_rows) OVER ({running_window}) - band_rows AS rows_below_band",
            f"sum(band_values) OVER ({group_window}) - sum(band_values) OVER ({running_window}) + band_values AS values_from_band",
            f"sum(band_rows) OVER ({group_window}) AS group_rows",
        )
    )
    return bucketed.join(bucket_offsets, [*within, "band"]).selectExpr(
        *value_counts.columns,
        f"rows_below_band + sum(value_rows) OVER ({bucket_window} {running_frame}) - value_rows AS rows_below",
        f"values_from_band - row_number() OVER ({bucket_window}) AS values_above",
        "group_rows",
    )


def _unpivot_measures(df: DataFrame, rank_specs: Mapping[str, RankSpec]) -> DataFrame:
    """Unpivot each row to one (`measure`, `value`) row per rank spec, so all ranks are computed in a single pass."""
    measure_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.coalesce(spec.value.cast("double"), F.lit(-sys.float_info.max)).alias(
                "value"
            ),
        )
        for name, spec in rank_specs.items()
    ]
    return df.select("*", F.inline(F.array(*measure_structs)))


def _pivot_measures(
    positions: DataFrame, columns: Sequence[str], rank_specs: Mapping[str, RankSpec]
) -> DataFrame:
    if len(rank_specs) == 1:
        return positions.selectExpr(
            *columns,
            *(f"{spec.formula} AS {name}" for name, spec in rank_specs.items()),
        )
    agg_exprs = [
        f"max({spec.formula}) FILTER (WHERE measure = '{name}') AS {name}"
        for name, spec in rank_specs.items()
    ]
    return positions.groupBy(*columns).agg(*map(F.expr, agg_exprs))


def with_ranks(
    df: DataFrame, rank_specs: Mapping[str, RankSpec], within: Sequence[str] = ()
) -> DataFrame:
    """Add one rank column per entry in `rank_specs`, partitioned by the `within` columns.

    Rows must be distinct, and the `within` columns must be non-null.
    """
    unpivoted = _unpivot_measures(materialize(df), rank_specs)
    group_keys = [*within, "measure"]
    positions = unpivoted.join(
        compute_value_positions(count_values(unpivoted, group_keys), group_keys),
        [*group_keys, "value"],
    )
    return _pivot_measures(positions, df.columns, rank_specs)


def filter_top_ranks(
    df: DataFrame, value: Column, max_rank: int, output_column: str
) -> DataFrame:
    """Keep the rows in the top `max_rank` dense ranks by `value`, adding the rank as `output_column`.

    `value` must be non-null. Each task emits only its local top values, so lower values are never ranked.
    """
    df = materialize(df)
    top_values = (
        df.select(value.alias("value"))
        .distinct()
        .orderBy(F.desc("value"))
        .limit(max_rank)
    )
    rank = F.array_position(
        top_values.agg(F.sort_array(F.collect_list("value"), asc=False)).scalar(), value
    )
    return df.withColumn(output_column, rank).filter(F.col(output_column) > 0)


def compute_medians(
    value_counts: DataFrame, within: Sequence[str], output_column: str
) -> DataFrame:
    """Return each group's exact median and `group_rows`, averaging the two middle values for an even count.

    See `compute_value_positions` for the `value_counts` requirements. Spark's built-in median() would hold
    an entire group in one task's memory.
    """
    return (
        compute_value_positions(value_counts, within)
        .filter("group_rows / 2 BETWEEN rows_below AND rows_below + value_rows")
        .groupBy(*within, "group_rows")
        .agg(F.expr(f"(min(value) + max(value)) / 2 AS {output_column}"))
    )
