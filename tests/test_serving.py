"""Test the warehouse serving layer: mart reports, the nightly refresh and SQL catalog registration."""

import shutil

import pytest

from fleetmeter.incremental.nightly import run_nightly_refresh, summarize_table_changes
from fleetmeter.sources.tables import create_literal_df
from fleetmeter.storage.warehouse import Warehouse
from tests.compare import values


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse directory with a prefix that is not yet registered in the catalog."""
    return Warehouse(warehouse.spark, warehouse.root, f"later_{warehouse.prefix}")


def test_changes_are_counted_by_key_with_null_safe_equality_and_float_tolerance(spark):
    schema = "id int, total_trips bigint, amount double"
    old_rows = [
        (1, 1, None),
        (2, 1, 1e12),
        (3, 1, 0.0),
        (4, 1, 1.0),
        (5, 1, 1.0),
        (6, 1, 1.0),
        (7, 1, 1.0),
    ]
    new_rows = [
        (1, 1, None),
        (2, 1, 1e12 + 1),
        (3, 1, 1e-10),
        (4, 1, None),
        (5, 2, 1.0),
        (6, 1, 1.00001),
        (8, 5, 1.0),
    ]
    changes_df = summarize_table_changes(
        create_literal_df(spark, old_rows, schema),
        create_literal_df(spark, new_rows, schema),
        ("id",),
    )
    assert changes_df.collect() == [(7, 12, 1, 1, 3)]


def test_nightly_refresh_reports_empty_tables_for_empty_input(spark, empty_dir):
    assert [
        tuple(row)[1:] for row in run_nightly_refresh(spark, empty_dir).collect()
    ] == [(0,) * 6] * 5
