"""PageRank over the graph of trips between census tracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import zero_if_null, ratio
from fleetmeter.models.staging import has_both_tracts, read_staged_trips
from fleetmeter.operators.graphs import page_rank
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.schemas import DROPOFF_TRACT, PICKUP_TRACT

DAMPING_FACTOR = 0.85


def _compute_transition_probabilities(
    routes: DataFrame, tracts: DataFrame
) -> DataFrame:
    """Compute the probability that a visit to a tract ends with a trip to each other tract.

    Self-loops (trips within a tract) only scale the visit length by `steps_per_visit`, so they are excluded to
    speed up convergence.
    """
    transitions = (
        routes.filter(F.col(PICKUP_TRACT) != F.col(DROPOFF_TRACT))
        .join(tracts, F.col(PICKUP_TRACT) == F.col("census_tract"))
        .select(
            F.col(PICKUP_TRACT).alias("source"),
            F.col(DROPOFF_TRACT).alias("target"),
            (
                DAMPING_FACTOR * ratio("trips", "pickups") * F.col("steps_per_visit")
            ).alias("probability"),
        )
    )
    return transitions.union(tracts.select("census_tract", "census_tract", F.lit(0.0)))


def area_flow_rank(trips: DataFrame) -> DataFrame:
    """Compute each tract's stationary probability under a random walk that follows trips, with teleportation."""
    route_key = [PICKUP_TRACT, DROPOFF_TRACT]
    routes = materialize(
        trips.dropna(subset=route_key)
        .groupBy(*route_key)
        .agg(F.count("*").alias("trips"))
    )

    def sum_trips_if(condition: str) -> Column:
        return F.sum(F.expr(f"IF({condition}, trips, 0)"))

    self_loop_probability = DAMPING_FACTOR * zero_if_null(
        ratio("inner_trips", "pickups")
    )
    tracts = materialize(
        routes.selectExpr(
            "*",
            f"stack(2, {PICKUP_TRACT}, true, {DROPOFF_TRACT}, false) AS (census_tract, is_pickup)",
        )
        .groupBy("census_tract")
        .agg(
            sum_trips_if("is_pickup").alias("pickups"),
            sum_trips_if("NOT is_pickup").alias("dropoffs"),
            sum_trips_if(f"is_pickup AND {PICKUP_TRACT} = {DROPOFF_TRACT}").alias(
                "inner_trips"
            ),
        )
        .withColumn("steps_per_visit", 1 / (1 - self_loop_probability))
    )
    ranks = page_rank(
        _compute_transition_probabilities(routes, tracts)
    ).withColumnRenamed("node", "census_tract")
    tract_steps = tracts.join(ranks, "census_tract").withColumn(
        "steps", F.col("mass") * F.col("steps_per_visit")
    )
    score = ratio("steps", tract_steps.agg(F.sum("steps")).scalar())
    return tract_steps.select(
        "census_tract", "pickups", "dropoffs", score.alias("score")
    )


def run_area_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score census tracts by PageRank over trip flows to guide taxi positioning."""
    return area_flow_rank(read_staged_trips(spark, data_dir, where=has_both_tracts()))
