"""Test the generic operators against brute-force reference results."""

import statistics
from decimal import Decimal
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import exact_sum
from fleetmeter.operators.copies import deduplicate_stream
from fleetmeter.operators.graphs import connected_components
from fleetmeter.operators.lineage import (
    CHECKPOINT_SETTING,
    materialize,
    get_checkpoint_dir,
)
from fleetmeter.operators.ranking import (
    count_values,
    dense_rank,
    mean_rank,
    compute_medians,
    percent_rank,
    share_below,
    share_up_to,
    filter_top_ranks,
    with_ranks,
)
from fleetmeter.sources.tables import create_literal_df
from fleetmeter.storage.warehouse import Warehouse
from tests.compare import values

NUMBERS = [
    None,
    0.0,
    0.0,
    0.0,
    -0.0,
    1e-300,
    -1e300,
    1e300,
    5.0,
    5.0,
    5.000001,
    5.000002,
    -5.0,
    -5.000001,
    17.25,
]


@pytest.fixture(scope="module")
def numbers():
    rng = Random(3)
    return [
        (row_id, "abb"[row_id % 3], rng.choice(NUMBERS)) for row_id in range(120)
    ] + [(120, "alone", 1.0)]


def test_ranks_match_brute_force(spark, numbers):
    rank_fns = (dense_rank, percent_rank, mean_rank, share_below, share_up_to)
    ranks = {rank_fn.__name__: rank_fn(F.col("number")) for rank_fn in rank_fns}
    ranked_df = with_ranks(
        create_literal_df(spark, numbers, "id int, part string, number double"),
        ranks,
        ["part"],
    )

    null_filled_rows = [
        (row_id, key, -float("inf") if number is None else number)
        for row_id, key, number in numbers
    ]
    expected = []
    for row_id, key, row_value in null_filled_rows:
        group = [
            number for _, other_key, number in null_filled_rows if other_key == key
        ]
        num_below = sum(number < row_value for number in group)
        num_tied = group.count(row_value)
        size = len(group)
        expected_dense_rank = len({number for number in group if number >= row_value})
        rank_stats = (
            num_below / max(size - 1, 1),
            num_below + (num_tied + 1) / 2,
            num_below / size,
            (num_below + num_tied) / size,
        )
        expected.append((row_id, expected_dense_rank, *rank_stats))
    assert values(ranked_df, "id", *ranks) == expected


def test_filter_top_ranks_keeps_ties(spark):
    df = create_literal_df(
        spark, enumerate([5.0, 9.0, 7.0, 9.0, 7.0, -1.0]), "id int, number double"
    ).repartition(3)
    assert values(filter_top_ranks(df, F.col("number"), 2, "place"), "id", "place") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_medians_match_statistics_module(spark, numbers):
    non_null_rows = [
        (key, number) for _, key, number in numbers if number is not None
    ] + [("pair", 1.0), ("pair", 900.0)]
    counts_df = count_values(
        create_literal_df(spark, non_null_rows, "part string, value double"), ["part"]
    )
    expected = {
        key: statistics.median(
            number for row_key, number in non_null_rows if row_key == key
        )
        for key, _ in non_null_rows
    }
    assert (
        dict(values(compute_medians(counts_df, ["part"], "median"), "part", "median"))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_is_independent_of_partitioning(spark, partitions):
    amounts = ["0.1", "0.2", "-0.3", "123456789.654321", "0.000001", "-7.07"] * 50
    df = create_literal_df(
        spark, [(float(amount),) for amount in amounts], "amount double"
    ).repartition(partitions)
    assert df.agg(exact_sum("amount")).first()[0] == float(sum(map(Decimal, amounts)))


@pytest.mark.parametrize("amount", [5e12, 2.0**100])
def test_exact_sum_does_not_overflow(spark, amount):
    assert (
        spark.range(1000)
        .withColumn("amount", F.lit(amount))
        .agg(exact_sum("amount"))
        .first()[0]
        == 1000 * amount
    )


def test_deduplicate_keeps_one_full_row_per_key_including_null_and_nearly_equal_keys(
    spark,
):
    rows = [
        (key, text, str(key))
        for key in (None, 2**62, 2**62 + 1)
        for text in (None, "", "é")
    ]
    duplicated_df = create_literal_df(
        spark, rows * 3, "number bigint, text string, label string"
    ).repartition(2)
    assert (
        values(
            deduplicate_stream(duplicated_df, ["number", "text"]),
            *duplicated_df.columns
        )
        == rows
    )


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        (300, 300),
    ]
    actual = dict(
        values(
            connected_components(create_literal_df(spark, edges, "a int, b int")),
            "node",
            "component",
        )
    )
    assert actual == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        range(201, 251), 200
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert materialize(spark.range(3)).count() == 3
    assert spark.conf.get(CHECKPOINT_SETTING) in spark.sparkContext.getCheckpointDir()
    assert spark.conf.get(CHECKPOINT_SETTING) in Warehouse.empty(spark).root


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(cluster_session)
