"""Schemas and reader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.sources.tables import table_path

TEXT_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table with all columns in its Parquet files, which include those listed in TEXT_TABLES."""
    return spark.read.parquet(table_path(data_dir, name))
