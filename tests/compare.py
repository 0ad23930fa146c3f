"""Helpers for running jobs and their reference SQL, and comparing the results."""

import math
import os
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetmeter.plain_sql import render_statement
from fleetmeter.sources.schemas import TABLE_SCHEMAS
from fleetmeter.sources.tables import table_path


def query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = table_path(data_dir, name)
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected(data_dir: str, name: str) -> pa.Table:
    """Return the result of one of the library's reference SQL statements."""
    return query(data_dir, render_statement(name))


def load_expected_frame(data_dir: str, name: str) -> pd.DataFrame:
    return expected(data_dir, name).to_pandas()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order, nulls first: scalars for one column, otherwise tuples."""
    sorted_rows = sorted(map(tuple, df.select(*columns).collect()), key=_sort_key)
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _sort_key(row: Iterable) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual_value, expected_value) -> bool:
    if isinstance(actual_value, float) and isinstance(expected_value, float):
        return math.isclose(actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-9)
    return actual_value == expected_value


def assert_same_table(
    actual_table: pa.Table | DataFrame, expected_table: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same columns and types in the same order, and the same rows in any order."""
    actual_table, expected_table = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual_table, expected_table)
    )
    actual_columns = _columns(actual_table)
    expected_columns = _columns(expected_table)
    assert actual_columns == expected_columns, f"{actual_columns} != {expected_columns}"
    assert len(actual_table) == len(
        expected_table
    ), f"{len(actual_table)} rows instead of {len(expected_table)}"

    names = [
        name
        for name, data_type in sorted(
            expected_columns, key=lambda column: column[1] == "double"
        )
    ]
    sorted_tables = (
        sorted(zip(*(table[name].to_pylist() for name in names)), key=_sort_key)
        for table in (actual_table, expected_table)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        differences = {
            name: pair
            for name, *pair in zip(names, actual_row, expected_row)
            if not _values_match(*pair)
        }
        assert (
            not differences
        ), f"{differences} (found, wanted) in {dict(zip(names, expected_row))}"


def submit_cases(
    run_case: Callable, cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Run cases concurrently to speed up small Spark jobs. Each gets a future, so a failure surfaces in its own test."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}


def get_selected_params(request, *param_names: str) -> list[tuple]:
    """Return the distinct value tuples of the given parameters across the requesting module's selected tests."""
    specs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    cases = (
        tuple(spec.params[name] for name in param_names)
        for spec in specs
        if spec and param_names[0] in spec.params
    )
    return list(dict.fromkeys(cases))
