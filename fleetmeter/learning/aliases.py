"""Fuzzy matching of cleaned company names that differ only by spaces or a chain of single-character edits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.models.staging import read_staged_trips
from fleetmeter.operators.graphs import connected_components
from fleetmeter.operators.lineage import materialize


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build graph edges that connect all names within edit distance 1, without pairwise comparison.

    Patterns are generated by putting a wildcard in place of each character, before it, and at the end of the name.
    Two names are one edit apart if and only if they share a pattern, and each is linked to that pattern's
    smallest name_id. A pattern matches at most 37 names, since the wildcard is a letter, a digit or empty.
    Patterns are shuffled as SHA-256 digests, so shuffle size is linear rather than quadratic in name length.
    """
    pattern_hash = F.expr(
        "unhex(sha2(concat(left(compact, cut), '?', substring(compact, cut + 1 + hidden)), 256))"
    )
    return (
        names.select("name_id", "compact")
        .distinct()
        .withColumn("cut", F.explode(F.sequence(F.lit(0), F.length("compact"))))
        .withColumn("hidden", F.explode(F.lit([0, 1])))
        .select("name_id", pattern_hash.alias("pattern"))
        .select(
            "name_id",
            F.min("name_id").over(Window.partitionBy("pattern")).alias("neighbour_id"),
        )
    )


def company_alias_groups(trips: DataFrame) -> DataFrame:
    """Cluster near-duplicate company names and map each to its group's most frequent spelling and totals."""
    names = materialize(
        trips.groupBy("taxi_company")
        .agg(F.count("*").alias("trips"))
        .withColumn("compact", F.replace("taxi_company", F.lit(" "), F.lit("")))
        .filter(F.col("compact") != "")
        .withColumn("name_id", F.unhex(F.sha2("compact", 256)))
    )
    components = connected_components(_build_single_edit_edges(names))
    members = names.join(components, F.col("name_id") == F.col("node"), "left").select(
        "taxi_company", "trips", F.coalesce("component", "name_id").alias("group_id")
    )
    groups = members.groupBy("group_id").agg(
        F.min_by("taxi_company", F.struct(-F.col("trips"), "taxi_company")).alias(
            "main_company"
        ),
        F.count("*").alias("group_names"),
        F.sum("trips").alias("group_trips"),
    )
    return members.join(materialize(groups), "group_id").drop("group_id")


def run_company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company names that differ only by spaces or typos under their most frequent spelling."""
    return company_alias_groups(read_staged_trips(spark, data_dir))
