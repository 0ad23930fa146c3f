"""Cluster near-duplicate documents using an inverted-index join on their MinHash signatures.

Documents with identical shingle sets are reduced to one representative, which is indexed under each (position, value)
pair of its signature. Two documents are a candidate pair if they collide in enough posting lists, and form an edge if
their full shingle sets meet the similarity threshold. Collisions are counted by prefix and skip merging (Li, Lu and
Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches", 2008): a candidate pair must collide
in both documents' *prefixes*, their shortest posting lists. Only those lists are merged; long lists are skipped and
checked against the candidates' signatures instead.

Posting lists are never expanded into all pairs. The first pass compares each list's *leader*, the member with the most
collisions overall, with the other members, which connects most of a duplicate cluster in linear time. The second pass
compares the members outside the largest component under each leader with all of that leader's members. Both passes
run in bounded-size tiles and emit only edges that merge two components, so connectivity is preserved and no task has
to hold an entire posting list.
"""

import math
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.llm.arrays import flatten_values, slice_batches
from fleetmeter.llm.shingles import (
    SIGNATURE_LENGTH,
    is_similar,
    shingle_sets,
    compute_minhash_sketches,
)
from fleetmeter.llm.steps import checkpoint_and_release_shuffle
from fleetmeter.llm.tables import read_text_table
from fleetmeter.operators.graphs import connected_components
from fleetmeter.operators.lineage import materialize_as_parquet

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# False negative probability for a pair exactly at the threshold. It drops quickly as similarity increases.
MISS_PROBABILITY = 1e-6

# A tile pairs one probe block with one member block. Each document costs its shingle count plus a fixed overhead.
_SHINGLES_PER_BLOCK = 200_000
_SHINGLES_PER_ROW = 600


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return n_shingles, `component_id` (the smallest id in the component) and a `kept` flag for each doc_id.

    Text is split on whitespace, with A-Z lowercased. Documents are connected if the Jaccard similarity of their
    shingle sets is at least `threshold`. A text shorter than one shingle counts as a single shingle. Texts that are
    null or have no words match nothing. Rows are deduplicated by id, keeping the text with the smallest hash.
    Rows with a null id are dropped, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text"
    )
    sketches = checkpoint_and_release_shuffle(
        _deduplicate_by_key(
            "doc_id", compute_minhash_sketches(texts, shingle_words), F.col("text_hash")
        )
    )
    representatives = checkpoint_and_release_shuffle(
        _deduplicate_by_key(
            "digest", sketches.filter(F.col("n_shingles") > 0), F.col("doc_id")
        )
    )
    components = _find_connected_components(
        representatives, texts, Fraction(str(threshold)), shingle_words
    )

    components_by_digest = representatives.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select("digest", F.coalesce("component", "doc_id").alias("component"))
    return (
        sketches.join(components_by_digest, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return one row, with all columns, for each id kept by group_near_duplicates."""
    retained_ids = checkpoint_and_release_shuffle(
        group_near_duplicates(documents, threshold, shingle_words)
        .filter("kept")
        .select("doc_id")
    )
    retained_rows = documents.select("doc_id", F.struct("*").alias("row")).join(
        retained_ids, "doc_id", "left_semi"
    )
    return _deduplicate_by_key("doc_id", retained_rows, F.xxhash64("row.text")).select(
        "row.*"
    )


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return group_near_duplicates(read_text_table(spark, data_dir, "documents"))


def min_collisions(threshold: float) -> int:
    """Return the highest collision cutoff whose binomial false negative rate is within MISS_PROBABILITY."""
    probabilities = (
        math.comb(SIGNATURE_LENGTH, k)
        * threshold**k
        * (1 - threshold) ** (SIGNATURE_LENGTH - k)
        for k in range(SIGNATURE_LENGTH)
    )
    return max(
        1,
        sum(cumulative <= MISS_PROBABILITY for cumulative in accumulate(probabilities)),
    )


def _deduplicate_by_key(key: str, df: DataFrame, order_by: Column) -> DataFrame:
    """Keep the first row for each non-null key. Spark keeps only one row per key and task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return (
        df.filter(F.col(key).isNotNull())
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )


def _find_connected_components(
    sketches: DataFrame, texts: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return the `component` of each `node` that is connected to a smaller id."""
    prefixes = checkpoint_and_release_shuffle(
        _build_prefixes(sketches, min_collisions(float(threshold)))
    )
    assignments = checkpoint_and_release_shuffle(_assign_to_leaders(prefixes))
    doc_details = checkpoint_and_release_shuffle(
        prefixes.join(sketches, "doc_id")
        .join(texts, ["doc_id", "text_hash"])
        .select("doc_id", "prefix", "signature", "text")
        .dropDuplicates(["doc_id"])
    )
    components = connected_components(
        _find_component_edges(
            _build_first_pass_members(assignments),
            doc_details,
            threshold,
            shingle_words,
        )
    )
    second_pass_edges = checkpoint_and_release_shuffle(
        _find_component_edges(
            _build_second_pass_members(assignments, components),
            doc_details,
            threshold,
            shingle_words,
        )
    )
    return (
        components
        if second_pass_edges.isEmpty()
        else connected_components(components.union(second_pass_edges))
    )


def _build_prefixes(sketches: DataFrame, required_collisions: int) -> DataFrame:
    """Build the `prefix` of each document that shares enough posting lists to be a candidate.

    The prefix is the document's shared posting lists, sorted by length, without the last `required_collisions` - 1.
    """
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("signature").alias("list")
    )
    shared_lists = checkpoint_and_release_shuffle(
        postings.groupBy("list")
        .agg(F.count("*").alias("length"))
        .filter(F.col("length") > 1)
    )
    return (
        postings.join(shared_lists, "list")
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"),
            F.sum("length").alias("reach"),
        )
        .filter(F.size("lists") >= required_collisions)
        .select(
            "doc_id",
            "n_shingles",
            "reach",
            F.slice("lists.list", 1, F.size("lists") - required_collisions + 1),
        )
        .toDF("doc_id", "size", "reach", "prefix")
    )


def _assign_to_leaders(prefixes: DataFrame) -> DataFrame:
    """Assign each document to every distinct `leader` of its prefix lists. Leaders are also assigned to themselves."""
    postings = prefixes.withColumn("list", F.explode("prefix"))
    leaders = checkpoint_and_release_shuffle(
        postings.groupBy("list")
        .agg(
            F.max_by("doc_id", F.struct("reach", "doc_id")).alias("leader"),
            F.count("*").alias("length"),
        )
        .filter(F.col("length") > 1)
    )
    return postings.join(leaders, "list").select("leader", "doc_id", "size").distinct()


def _block_count() -> Column:
    """Return an aggregate expression for the fractional number of blocks a group of documents needs."""
    return F.sum(F.col("size") + _SHINGLES_PER_ROW) / _SHINGLES_PER_BLOCK


def _build_first_pass_members(assignments: DataFrame) -> DataFrame:
    """Build the first-pass members, with each document starting in its own component."""
    grids = assignments.groupBy("leader").agg(
        F.least(F.ceil(_block_count()), F.count("*")).alias("member_blocks")
    )
    return assignments.join(materialize_as_parquet(grids), "leader").withColumns(
        {
            "component": F.col("doc_id"),
            "is_probe": F.col("doc_id") == F.col("leader"),
            "probe_blocks": F.lit(1).cast("bigint"),
        }
    )


def _build_second_pass_members(
    assignments: DataFrame, components: DataFrame
) -> DataFrame:
    """Build the second-pass members for leaders whose assigned documents still span multiple components."""
    members = materialize_as_parquet(
        assignments.filter(F.col("doc_id") != F.col("leader"))
        .join(components, F.col("doc_id") == F.col("node"), "left")
        .select(
            *assignments.columns, F.coalesce("component", "doc_id").alias("component")
        )
    )
    largest = F.max(F.struct("count", "component", "load"))
    n_blocks = F.sum("load")
    n_members = F.sum("count")
    grids = (
        members.groupBy("leader", "component")
        .agg(F.count("*").alias("count"), _block_count().alias("load"))
        .groupBy("leader")
        .agg(
            largest["component"].alias("largest"),
            F.least(
                F.ceil(n_blocks - largest["load"]), n_members - largest["count"]
            ).alias("probe_blocks"),
            F.least(F.ceil(n_blocks), n_members).alias("member_blocks"),
        )
        .filter(F.col("probe_blocks") > 0)
    )
    return members.join(materialize_as_parquet(grids), "leader").withColumn(
        "is_probe", F.col("component") != F.col("largest")
    )


def _find_component_edges(
    members: DataFrame, doc_details: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Compare each leader's `is_probe` members with all its members and return the edges between components.

    Each leader's comparisons are partitioned into a grid of `probe_blocks` by `member_blocks` tiles.
    """
    required_collisions = min_collisions(float(threshold))

    def assign_tiles(
        is_probe: bool, own_blocks_col: str, other_blocks_col: str
    ) -> Column:
        own_block = F.pmod(F.xxhash64("doc_id"), own_blocks_col)
        return F.transform(
            F.sequence(F.lit(0), F.col(other_blocks_col) - 1),
            lambda block: F.struct(
                F.xxhash64(
                    "leader", *((own_block, block) if is_probe else (block, own_block))
                ).alias("tile"),
                F.lit(is_probe).alias("probing"),
            ),
        )

    member_tiles = assign_tiles(False, "member_blocks", "probe_blocks")
    probe_tiles = assign_tiles(True, "probe_blocks", "member_blocks")
    all_tiles = F.when(
        F.col("is_probe"), F.concat(member_tiles, probe_tiles)
    ).otherwise(member_tiles)

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, required_collisions, threshold, shingle_words)

    return (
        members.join(doc_details, "doc_id")
        .select("component", "prefix", "signature", "text", F.inline(all_tiles))
        .groupBy("tile")
        .applyInArrow(find_edges, "left bigint, right bigint")
    )


def _find_tile_edges(
    tile: pa.Table, required_collisions: int, threshold: Fraction, shingle_words: int
) -> pa.Table:
    signatures = flatten_values(tile["signature"])[0].reshape(
        len(tile), SIGNATURE_LENGTH
    )
    prefixes = np.split(*flatten_values(tile["prefix"]))[1:-1]
    doc_shingles = [
        shingles
        for batch in slice_batches(tile.to_batches())
        for shingles in shingle_sets(batch["text"], shingle_words)
    ]
    initial_components = tile["component"].to_numpy()
    components = initial_components.copy()
    is_probe = tile["probing"].to_numpy()
    hashes_by_position = signatures.T.copy()

    for probe in np.flatnonzero(is_probe):
        probe_signature = signatures[probe]
        in_prefix = (probe_signature[:, None] == prefixes[probe]).any(axis=1)
        has_prefix_collision = (
            hashes_by_position[in_prefix] == probe_signature[in_prefix, None]
        ).any(axis=0)
        candidates = np.flatnonzero(
            has_prefix_collision & ~is_probe & (components != components[probe])
        )
        for candidate in candidates[
            (signatures[candidates] == probe_signature).sum(axis=1)
            >= required_collisions
        ]:
            if components[candidate] != components[probe] and is_similar(
                doc_shingles[probe], doc_shingles[candidate], threshold
            ):
                smaller_id, larger_id = sorted(
                    (components[probe], components[candidate])
                )
                components[components == larger_id] = smaller_id
    return pa.table({"left": initial_components, "right": components}).filter(
        initial_components != components
    )
