"""Tests for read consistency across table replacements, upserts and failed writes."""

import pytest
from pyspark.sql import functions as F

from fleetmeter.sources.tables import create_literal_df
from fleetmeter.storage.tables import PartitionLayout, MissingTable, Table
from fleetmeter.storage.warehouse import Warehouse
from tests.compare import values

FIRST_LETTER_SQL = "left(id, 1)"


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_literal_df(
        spark, amounts.items(), "id string, amount int"
    )


def content(table: Table) -> dict:
    records = values(table.read(), "id", "amount")
    assert len(records) == len(dict(records))
    return dict(records)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse, rows):
    snapshot_df = warehouse.replace_table("marts", "amounts", rows(a=1))
    warehouse.replace_table("marts", "amounts", rows(b=2))
    assert values(snapshot_df, "id") == ["a"]
    assert values(spark.table(warehouse.name("marts", "amounts")), "id") == ["b"]
    assert warehouse.table("marts", "amounts").unused_folders() == [
        warehouse.path("marts", "amounts/version=1")
    ]


def test_adding_column_updates_catalog_schema(spark, warehouse, rows):
    warehouse.replace_table("marts", "amounts", rows(a=1))
    warehouse.replace_table(
        "marts", "amounts", rows(a=1).withColumn("unit", F.lit("cent"))
    )
    assert spark.table(warehouse.name("marts", "amounts")).collect() == [
        ("a", 1, "cent")
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows):
    table = Table(spark, tmp_path, PartitionLayout(F.expr(FIRST_LETTER_SQL)))
    with pytest.raises(MissingTable):
        table.read()
    table.replace(rows(a=1))
    failing_df = (
        rows(a=2)
        .repartition(2)
        .withColumn("amount", F.raise_error("lost disk").cast("int"))
    )
    for write in (table.replace, lambda updates_df: table.upsert(updates_df, ["id"])):
        with pytest.raises(Exception, match="lost disk"):
            write(failing_df)
        assert content(table) == {"a": 1}
    table.upsert(rows(b=3), ["id"])
    assert content(table) == {"a": 1, "b": 3}


def test_upserts_and_deletes_are_idempotent_and_visible_to_other_readers(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path)
    table.upsert(rows(a=1, b=1, c=1), ["id"])
    for _ in range(2):
        table.upsert(rows(b=2, d=2), ["id"])
        table.replace_keys(
            rows(c=0, d=0).select("id"), rows(d=3), table.partitions_of(rows(c=0, d=0))
        )
    assert content(Table(spark, tmp_path)) == {"a": 1, "b": 2, "d": 3}


def test_upsert_rewrites_only_affected_partitions_and_updates_catalog(
    spark, warehouse, rows
):
    table = warehouse.table(
        "live", "amounts", PartitionLayout(F.expr(FIRST_LETTER_SQL))
    )
    name = warehouse.name("live", "amounts")
    table.replace(rows())
    assert (
        spark.table(name).dtypes == [("id", "string"), ("amount", "int")]
        and spark.table(name).isEmpty()
    )

    table.upsert(rows(a1=1, a2=1, b1=1, c1=1), ["id"])
    folders_before = table.folders()
    table.upsert(rows(a2=2, d1=2), ["id"])
    table.replace_partitions(rows(), ["c"])
    with pytest.raises(ValueError, match="not to be replaced: b"):
        table.replace_partitions(rows(b2=1), ["a"])
    assert (
        content(table)
        == dict(values(spark.table(name), "id", "amount"))
        == {"a1": 1, "a2": 2, "b1": 1, "d1": 2}
    )
    assert table.folders()["b"] == folders_before["b"]
    assert warehouse.unused_folders() == [
        warehouse.path("live", "amounts/version=1"),
        folders_before["a"],
        folders_before["c"],
    ]


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, tmp_path / "the team's data", "awkward_")
    warehouse.replace_table("marts", "amounts", rows(a=1))
    warehouse.table(
        "marts", "parted", PartitionLayout(F.expr(FIRST_LETTER_SQL))
    ).replace(rows(a=1, b=1))
    assert values(spark.table("awkward_marts.amounts"), "id") == ["a"]
    assert values(spark.table("awkward_marts.parted"), "id") == ["a", "b"]
