"""Per-taxi earning factors, controlling for pickup location and time.

The model is a ridge regression of log trip earnings on a taxi effect and a *slot* effect, where a slot is a
pickup area and hour. Given the slot effects, each taxi's effect depends only on its own trips, so only the slot
effects are solved for. Taxis and slots both stay in DataFrames; each iteration collects four sums to the driver.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import ratio, row_total
from fleetmeter.models.staging import EARNINGS_COLUMNS, read_staged_trips, start_hour
from fleetmeter.operators.joins import broadcast_if_small
from fleetmeter.operators.lineage import materialize, materialize_as_parquet
from fleetmeter.sources.schemas import PICKUP_AREA

PENALTY = 10.0
# Convergence threshold for the residual norm, relative to its initial value.
_TOLERANCE = 1e-10

_SLOT_KEY = [PICKUP_AREA, "start_hour"]


def _solve_conjugate_gradient(
    slots: DataFrame, apply_coupling: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Solve weight * effect - apply_coupling(effect) = target for each slot's `effect`, preconditioned by weight.

    `apply_coupling` multiplies the slots' `value` vector by the coupling matrix, returning the terms as `pull`.
    """
    state = slots.selectExpr(
        *_SLOT_KEY,
        "weight",
        "0d AS effect",
        "target AS residual",
        "target / weight AS value",
    )
    initial_error = None
    while True:
        coupled_state = state.unionByName(
            apply_coupling(state.select(*_SLOT_KEY, "value")), allowMissingColumns=True
        )
        state = materialize(
            coupled_state.groupBy(*_SLOT_KEY)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in coupled_state.columns
                    if name not in _SLOT_KEY
                )
            )
            .withColumn("product", F.expr("weight * value - pull"))
        )
        curvature, error, cross_term, product_norm_sq = state.selectExpr(
            "sum(value * product)",
            "sum(residual * residual / weight)",
            "sum(residual * product / weight)",
            "sum(product * product / weight)",
        ).first()
        initial_error = initial_error or error
        if not error or error <= _TOLERANCE**2 * initial_error:
            return state.select(*_SLOT_KEY, "effect")
        step_size = error / curvature
        next_error = max(
            error - 2 * step_size * cross_term + step_size**2 * product_norm_sq, 0.0
        )
        residual = F.col("residual") - step_size * F.col("product")
        state = state.select(
            *_SLOT_KEY,
            "weight",
            (F.col("effect") + step_size * F.col("value")).alias("effect"),
            residual.alias("residual"),
            (residual / F.col("weight") + next_error / error * F.col("value")).alias(
                "value"
            ),
        )


def taxi_earning_factors(trips: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Decompose each taxi's earnings per trip into a taxi-specific factor and a factor due to its slots."""
    earnings = row_total(*EARNINGS_COLUMNS)
    taxi_slots = materialize_as_parquet(
        trips.filter(F.col(PICKUP_AREA).isNotNull() & (earnings > 0))
        .groupBy("taxi_id", PICKUP_AREA, start_hour())
        .agg(F.count("*").alias("trips"), F.sum(F.log(earnings)).alias("log_sum"))
    )
    log_mean, taxi_count, slot_count = taxi_slots.agg(
        ratio(F.sum("log_sum"), F.sum("trips")),
        F.count_distinct("taxi_id"),
        F.count_distinct(*_SLOT_KEY),
    ).first()
    taxi_slots = taxi_slots.withColumn(
        "excess", F.col("log_sum") - F.col("trips") * (log_mean or 0.0)
    )

    def join_slot_values(slot_values: DataFrame) -> DataFrame:
        return taxi_slots.join(broadcast_if_small(slot_values, slot_count), _SLOT_KEY)

    def join_taxi_effects(df: DataFrame, residual_expr: str) -> DataFrame:
        """Fit each taxi's effect to `residual_expr` over its rows in `df` and join it to `taxi_slots`."""
        effects = df.groupBy("taxi_id").agg(
            F.expr(f"sum({residual_expr}) / (sum(trips) + {penalty}d) AS taxi_effect")
        )
        return taxi_slots.join(broadcast_if_small(effects, taxi_count), "taxi_id")

    def apply_coupling(slot_values: DataFrame) -> DataFrame:
        return join_taxi_effects(
            join_slot_values(slot_values), "trips * value"
        ).selectExpr(*_SLOT_KEY, "trips * taxi_effect AS pull")

    slots = materialize(
        join_taxi_effects(taxi_slots, "excess")
        .groupBy(*_SLOT_KEY)
        .agg(
            (F.sum("trips") + penalty).alias("weight"),
            F.expr("sum(excess - trips * taxi_effect) AS target"),
        )
    )
    total_slot_effect = F.sum(F.col("trips") * F.col("effect"))
    return (
        join_slot_values(_solve_conjugate_gradient(slots, apply_coupling))
        .groupBy("taxi_id")
        .agg(
            F.sum("trips").alias("trips"),
            F.exp(
                (F.sum("excess") - total_slot_effect) / (F.sum("trips") + penalty)
            ).alias("taxi_factor"),
            F.exp(total_slot_effect / F.sum("trips")).alias("slot_factor"),
        )
    )


def run_taxi_earning_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each taxi's earning factor, controlling for pickup location and time."""
    return taxi_earning_factors(read_staged_trips(spark, data_dir))
