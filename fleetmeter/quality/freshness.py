"""Freshness check that detects reporting gaps for companies that regularly report trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_literal
from fleetmeter.functions.text import normalize_company_name_sql
from fleetmeter.models.staging import trip_date
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import get_latest_date
from fleetmeter.sources.schemas import START
from fleetmeter.sources.tables import read_trips

# A company reports regularly if it has rows on at least MIN_REPORTING_DAYS of the LOOKBACK_DAYS before a gap.
LOOKBACK_DAYS = 28
MIN_REPORTING_DAYS = 21


def find_company_reporting_gaps(raw_trips: DataFrame) -> DataFrame:
    """Return each date range in which a regularly reporting company has no raw rows, valid or invalid.

    A gap that extends to the source's latest date is flagged `is_open`. A company's window holds one row per date.
    """
    daily_counts = materialize(
        raw_trips.filter(F.col(START).isNotNull())
        .groupBy("company", trip_date())
        .count()
    )
    latest_source_date = date_literal(get_latest_date(daily_counts, "trip_date"))
    company_window = Window.partitionBy("taxi_company").orderBy(
        F.unix_date("trip_date")
    )
    lookback_window = company_window.rangeBetween(1 - LOOKBACK_DAYS, Window.currentRow)
    gap_end = F.coalesce(
        F.date_sub(F.lead("trip_date").over(company_window), 1), latest_source_date
    )
    return (
        daily_counts.groupBy(
            F.expr(normalize_company_name_sql("company")).alias("taxi_company"),
            "trip_date",
        )
        .agg(F.sum("count").alias("rows"))
        .filter(F.trim("taxi_company") != "")
        .select(
            "taxi_company",
            F.date_add("trip_date", 1).alias("gap_start"),
            gap_end.alias("gap_end"),
            F.datediff(gap_end, "trip_date").cast("bigint").alias("gap_days"),
            F.count("*").over(lookback_window).alias("reporting_days"),
            (F.sum("rows").over(lookback_window) / LOOKBACK_DAYS).alias(
                "baseline_daily_rows"
            ),
            (gap_end == latest_source_date).alias("is_open"),
        )
        .filter(
            (F.col("gap_days") > 0) & (F.col("reporting_days") >= MIN_REPORTING_DAYS)
        )
    )


def run_company_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check source freshness by finding the days on which a regularly reporting company sent no trips."""
    return find_company_reporting_gaps(read_trips(spark, data_dir))
