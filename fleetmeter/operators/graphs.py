"""Connected components and PageRank on edge DataFrames. Both iterate to convergence with periodic checkpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.operators.lineage import materialize, materialize_as_parquet

_STEPS_PER_CHECKPOINT = 6


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node (child) to the smaller (parent), dropping self-loops and duplicates."""
    oriented = edges.select(
        F.greatest(*edges.columns).alias("child"),
        F.least(*edges.columns).alias("parent"),
    )
    return oriented.filter(F.col("child") != F.col("parent")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's children to its smallest parent, if it has one."""
    # One parent may be a hot key; Spark can split the skewed join only if the other side is already materialized.
    min_parents = materialize(
        edges.groupBy(F.col("child").alias("node")).agg(F.min("parent").alias("lowest"))
    )
    return edges.join(min_parents, F.col("parent") == F.col("node"), "left").select(
        "child", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("lowest"))
    node_to_attach = F.when(
        F.col("parent") == F.col("lowest"), F.col("child")
    ).otherwise(F.col("parent"))
    return _orient_edges(
        edges.join(min_parents, "child").select(node_to_attach.alias("moved"), "lowest")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    return (
        edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
        .groupBy("node")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to the smallest node in its `component`, which itself has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which converge in a logarithmic number of iterations even on a long chain.
    """
    edges = materialize_as_parquet(_orient_edges(undirected_edges))
    while not _is_forest_of_stars(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def page_rank(transitions: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return the stationary probability `mass` per `node` of a random walk that teleports if it takes no transition.

    `transitions` has the columns source, target and probability, and must include a self-loop for every node, even
    if its probability is 0. Teleports are not stored as edges: each batch of iterations propagates the masses along
    with a unit added to every node per iteration. The total missing mass then gives that unit's scale factor.
    """
    transitions = materialize(transitions)

    def propagate(ranks: DataFrame) -> DataFrame:
        # Ranks are already partitioned by node and the transitions' shuffle is reused: one shuffle per iteration.
        mass, teleport_weight = (
            F.sum(F.col("probability") * F.col(name)) for name in ("mass", "landed")
        )
        previous_mass = F.max(
            F.when(F.col("source") == F.col("target"), F.col("before"))
        )
        return (
            transitions.join(
                ranks.hint("shuffle_hash"), F.col("source") == F.col("node")
            )
            .groupBy(F.col("target").alias("node"))
            .agg(
                mass.alias("mass"),
                (teleport_weight + 1).alias("landed"),
                previous_mass.alias("before"),
            )
        )

    ranks = transitions.select(
        F.col("target").alias("node"), F.lit(0.0).alias("mass")
    ).distinct()
    while True:
        ranks = ranks.withColumns({"landed": F.lit(0.0), "before": F.col("mass")})
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = propagate(ranks)
        ranks = materialize(ranks)
        teleport_scale = (
            ranks.agg((1 - F.sum("mass")) / F.sum("landed")).first()[0] or 0.0
        )
        ranks = ranks.withColumn(
            "mass", F.col("mass") + teleport_scale * F.col("landed")
        )
        if ranks.filter(
            F.abs(F.col("mass") - F.col("before")) > tolerance * F.col("mass")
        ).isEmpty():
            return ranks.select("node", "mass")
