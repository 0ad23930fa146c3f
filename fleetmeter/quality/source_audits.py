"""Audits of the raw trips: schema validation, column profiling, rows rejected by staging, and company spellings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fleetmeter.functions.numbers import zero_if_null, ratio, row_total
from fleetmeter.functions.text import normalize_company_name_sql, has_text, trim
from fleetmeter.models.staging import REVENUE_COLUMNS, VALIDATION_RULES, is_valid_trip
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.schemas import START, TRIPS_SCHEMA
from fleetmeter.sources.tables import (
    validate_file_schemas,
    create_literal_df,
    read_trips,
    table_path,
)
from fleetmeter.storage.warehouse import Warehouse


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank, padded, negative and exact distinct value counts.

    All columns are profiled in one scan. Each cell is unpivoted into a narrow row with one column per data type,
    and equal values are pre-aggregated before the shuffle, so every distinct value is inspected only once.
    """
    data_types = list(
        dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)])
    )
    value_columns = {
        data_type: f"slot_{index}" for index, data_type in enumerate(data_types)
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(
                    (
                        f"`{name}`"
                        if column_type == value_type
                        else f"CAST(NULL AS {value_type})"
                    )
                    for value_type in data_types
                ),
            ]
        )
        for position, (name, column_type) in enumerate(df.dtypes, start=1)
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(value_columns.values())})"
    )

    string_column = value_columns["string"]
    numeric_columns = {
        value_columns[field.dataType.simpleString()]
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    is_null = F.expr(
        " AND ".join(f"{column} IS NULL" for column in value_columns.values())
    )
    conditions = {
        "row_count": F.lit(True),
        "null_count": is_null,
        "blank_count": ~has_text(string_column),
        "padded_count": has_text(string_column)
        & (trim(string_column) != F.col(string_column)),
        "negative_count": F.expr(
            " OR ".join(
                ["false", *(f"{column} < 0" for column in sorted(numeric_columns))]
            )
        ),
    }
    column_stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
            F.count_if(~is_null).alias("distinct_count"),
        )
    )
    column_names = create_literal_df(
        df.sparkSession,
        enumerate(df.columns, start=1),
        "position int, column_name string",
    )
    return column_names.join(column_stats, "position", "left").select(
        "column_name",
        "position",
        *(zero_if_null(name).alias(name) for name in (*conditions, "distinct_count")),
    )


def rejected_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the full raw rows rejected by staging, with total_charges, the first failed rule and the failure count."""
    failed_rules = F.array_compact(
        F.array(
            *(
                F.expr(f"IF({rule}, NULL, '{reason}')")
                for reason, rule in VALIDATION_RULES.items()
            )
        )
    )
    return raw_trips.filter(~is_valid_trip()).withColumns(
        {
            "total_charges": row_total(
                *(f"coalesce({charge}, 0)" for charge in REVENUE_COLUMNS)
            ),
            "reason": F.get(failed_rules, 0),
            "rules_broken": F.size(failed_rules),
        }
    )


def list_company_spellings(raw_trips: DataFrame) -> DataFrame:
    """Return each raw company value with its normalized name and its share of that name's rows."""
    spellings = materialize(
        raw_trips.filter(F.col("company").isNotNull())
        .groupBy("company")
        .agg(F.count("*").alias("row_count"))
        .withColumn("taxi_company", F.expr(normalize_company_name_sql("company")))
    )
    company_stats = materialize(
        spellings.groupBy("taxi_company").agg(
            F.count("*").alias("spellings"),
            F.sum("row_count").alias("name_rows"),
            F.min_by("company", F.struct(-F.col("row_count"), "company")).alias(
                "main_spelling"
            ),
        )
    )
    return spellings.join(company_stats, "taxi_company").select(
        "company",
        "taxi_company",
        "row_count",
        "spellings",
        ratio("row_count", "name_rows").alias("share"),
        (F.col("company") == F.col("main_spelling")).alias("is_main"),
    )


def run_validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw trips' schema, raising SchemaMismatch on failure, and profile each column before a build."""
    validate_file_schemas(spark, table_path(data_dir, "taxi_trips"), "taxi_trips")
    return profile_columns(read_trips(spark, data_dir).select(*TRIPS_SCHEMA.names))


def run_quarantine_rejected_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine the trips rejected by staging, with the rule each failed, so that none is dropped silently."""
    rejected = rejected_trips(read_trips(spark, data_dir))
    quarantined = (warehouse or Warehouse.empty(spark)).replace_table(
        "quarantine", "rejected_trips", rejected
    )
    return quarantined.select(
        "unique_key",
        "taxi_id",
        START,
        "trip_seconds",
        "total_charges",
        "reason",
        "rules_broken",
    )


def run_company_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw spellings of each normalized company name to show which values cleaning merges."""
    return list_company_spellings(read_trips(spark, data_dir))
