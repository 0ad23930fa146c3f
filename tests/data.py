"""Helpers for building small input tables. All rows are synthetic."""

from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetmeter.sources.schemas import TABLE_SCHEMAS

_keys = count(1)


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(start="2023-03-01 08:00", end=..., taxi="cab", **columns) -> dict:
    """Build a valid raw trip with a unique key. By default it lasts ten minutes and has a fare of 10."""
    start = at(start)
    if end is ...:
        end = start and start + timedelta(minutes=10)
    return {
        "unique_key": f"trip-{next(_keys)}",
        "taxi_id": taxi,
        "trip_start_timestamp": start,
        "trip_end_timestamp": at(end),
        "trip_seconds": 600,
        "fare": 10.0,
        **columns,
    }


def update(update_id: int, received_at, row: dict) -> dict:
    """Build an update record that inserts or corrects a trip."""
    return {
        **row,
        "update_id": update_id,
        "received_at": at(received_at),
        "is_deleted": False,
    }


def make_delete_update(update_id: int, received_at, key: str | None) -> dict:
    return {
        "update_id": update_id,
        "received_at": at(received_at),
        "is_deleted": True,
        "unique_key": key,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark, rows: list[dict], table_name: str = "taxi_trips"):
    """Create a DataFrame with the schema of the given input table; missing values are null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_holiday_rows(**dates_by_name: str) -> list[dict]:
    return [
        {"holiday_date": at(day).date(), "holiday_name": name}
        for name, day in dates_by_name.items()
    ]


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder`. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
