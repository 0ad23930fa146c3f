"""Readers for the input tables, each stored in the data directory as <name>.parquet (a file or directory)."""

import re
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.sources.schemas import TABLE_SCHEMAS, require_schema


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips.

    Spark cannot push TIMESTAMP_NTZ filters down to Parquet. Partition large sources by trip_date (the trip's start
    date) so that jobs reading only some dates benefit from partition pruning.
    """
    return read_table(spark, data_dir, "taxi_trips")


def validate_file_schemas(spark: SparkSession, path: str, table_name: str) -> None:
    """Raise SchemaMismatch if any Parquet file at `path` does not match the table's declared schema."""
    for file in _one_file_per_schema(
        spark, spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path).inputFiles()
    ):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file))
        require_schema(
            f"{table_name} ({unquote(file)})",
            spark.read.parquet(escaped_path).schema,
            TABLE_SCHEMAS[table_name],
        )


def _one_file_per_schema(spark: SparkSession, files: list[str]) -> list[str]:
    """Return one file per distinct schema, reading the Parquet footers on the executors.

    Files that Arrow cannot open are always returned so they can be validated with Spark.
    """
    if len(files) < 2:
        return files

    def read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            try:
                fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", file))
                schema = repr(
                    [
                        (field.name, str(field.type))
                        for field in pq.read_schema(path, filesystem=fs)
                    ]
                )
            except (OSError, pa.ArrowException):
                schema = file
            yield pa.record_batch({"schema": [schema], "file": [file]})

    footers = create_literal_df(spark, zip(files), "file string").mapInArrow(
        read_footers, "schema string, file string"
    )
    return sorted(
        file for _, file in footers.groupBy("schema").agg(F.min("file")).collect()
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples and a DDL schema string.

    Converting through Arrow embeds the rows in the query plan. A plain list would start Python workers to read them.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
