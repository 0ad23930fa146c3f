"""Parquet write helpers that reduce disk usage by compressing output and avoiding unnecessary sorts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter

# The default dictionary page fills up at 8,000 taxi IDs, after which Parquet falls back to plain encoding.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": 8 << 20,
    "parquet.enable.dictionary#unique_key": False,
}

# Each open file uses a few MB of heap. A task that writes to more partitions than this sorts its remaining rows.
_MAX_OPEN_FILES = 32


@contextmanager
def unsorted_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer with COMPACT_WRITE_OPTIONS whose tasks keep one file open per partition to avoid sort spills.

    Concurrent output writers can only be enabled per session, so the write runs in a copy of the session to avoid
    affecting other writes.
    """
    spark = rows.sparkSession
    view_name = f"unsorted_{uuid.uuid4().hex}"
    write_session = spark.newSession()
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES,
        **spark.conf.getAll,
    }
    for key, value in settings.items() - write_session.conf.getAll.items():
        # Keys without the "spark." prefix are Hadoop settings, such as file system credentials.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            write_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield write_session.table(
            f"{write_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write.options(**COMPACT_WRITE_OPTIONS)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
