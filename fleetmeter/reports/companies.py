"""Company reports: rankings, shift patterns, taxi affiliation history, peer benchmarks and revenue rollups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import date_of, hours_to_minutes, month_of
from fleetmeter.functions.numbers import round_for_ranking, exact_sum, ratio
from fleetmeter.models.daily import TAXI_DAY_KEY, read_taxi_days, taxi_days
from fleetmeter.models.sessions import (
    SESSION_START,
    read_work_sessions,
    build_trip_sequence,
)
from fleetmeter.models.staging import (
    EARNINGS_COLUMNS,
    REVENUE_COLUMNS,
    clean_trips,
    get_latest_trips,
    with_trip_date,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.ranking import (
    count_values,
    dense_rank,
    compute_medians,
    with_ranks,
)
from fleetmeter.sources.tables import read_trips


def rank_companies(trips: DataFrame) -> DataFrame:
    """Rank companies by all-time revenue and trips. The revenue share denominator includes trips with no company."""
    companies = materialize(
        with_trip_date(trips)
        .groupBy("taxi_company", "taxi_id")
        .agg(
            F.count_distinct("trip_date").alias("days"),
            F.count("*").alias("trips"),
            exact_sum(*REVENUE_COLUMNS).alias("revenue"),
            exact_sum(*EARNINGS_COLUMNS).alias("earnings"),
        )
        .groupBy("taxi_company")
        .agg(
            F.count("*").alias("taxis"),
            F.sum("days").alias("taxi_days"),
            F.sum("trips").alias("total_trips"),
            exact_sum("revenue").alias("total_revenue"),
            exact_sum("earnings").alias("total_driver_earnings"),
        )
    )
    known_companies = companies.filter(F.col("taxi_company").isNotNull()).withColumns(
        {
            "earnings_per_taxi_day": ratio("total_driver_earnings", "taxi_days"),
            "revenue_share": ratio(
                "total_revenue", companies.agg(exact_sum("total_revenue")).scalar()
            ),
        }
    )
    rank_specs = {
        f"rank_by_{name}": dense_rank(F.col(f"total_{name}"))
        for name in ("revenue", "trips")
    }
    return with_ranks(known_companies, rank_specs)


def rank_companies_by_long_shifts(sessions: DataFrame, trips: DataFrame) -> DataFrame:
    """Rank companies by long-shift share, attributing each session to the taxi's company on its start date.

    The company is derived from `trips` as in the daily metrics. `trips` may hold cleaned trips or daily rows.
    """
    affiliations = trips.groupBy(*TAXI_DAY_KEY).agg(
        F.min("taxi_company").alias("taxi_company")
    )
    sum_columns = (
        "sessions",
        "long_shift_count",
        "short_break_count",
        "minutes",
        "timed_sessions",
    )
    daily_sessions = sessions.groupBy(
        "taxi_id", date_of(SESSION_START).alias("trip_date")
    ).agg(
        F.count("*").alias("sessions"),
        F.sum("is_long_shift").alias("long_shift_count"),
        F.sum("is_short_break").alias("short_break_count"),
        F.sum(hours_to_minutes("session_duration_hours")).alias("minutes"),
        F.count("session_duration_hours").alias("timed_sessions"),
    )
    companies = (
        daily_sessions.join(affiliations, list(TAXI_DAY_KEY))
        .groupBy("taxi_company", "taxi_id")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .groupBy("taxi_company")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.count("*").alias("taxis"),
            F.sum("long_shift_count").alias("long_shift_count"),
            F.sum("short_break_count").alias("short_break_count"),
            F.count_if(F.col("long_shift_count") > 0).alias("taxis_with_long_shift"),
            ratio(F.sum("long_shift_count"), F.sum("sessions")).alias("long_shift_pct"),
            ratio(F.sum("short_break_count"), F.sum("sessions")).alias(
                "short_break_pct"
            ),
            ratio(F.sum("minutes") / 60, F.sum("timed_sessions")).alias(
                "avg_session_hours"
            ),
        )
    )
    return with_ranks(
        companies, {"rank_by_long_shift_pct": dense_rank(F.col("long_shift_pct"))}
    )


def build_taxi_company_history(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each taxi's company. Idle days and null companies do not close an interval."""
    date_window = Window.partitionBy("taxi_id").orderBy("trip_date")
    interval_window = Window.partitionBy("taxi_id").orderBy("spell_no")
    return (
        daily.filter(F.col("taxi_company").isNotNull())
        .withColumn(
            "has_moved",
            ~F.col("taxi_company").eqNullSafe(F.lag("taxi_company").over(date_window)),
        )
        .withColumn("spell_no", F.count_if("has_moved").over(date_window))
        .groupBy("taxi_id", "spell_no", "taxi_company")
        .agg(
            F.min("trip_date").alias("valid_from"),
            F.max("trip_date").alias("last_active_date"),
            F.count("*").alias("active_days"),
            F.sum("total_trips").alias("total_trips"),
        )
        .select(
            "taxi_id",
            "spell_no",
            "taxi_company",
            F.lag("taxi_company").over(interval_window).alias("previous_company"),
            "valid_from",
            F.lead("valid_from").over(interval_window).alias("valid_to"),
            "last_active_date",
            "active_days",
            "total_trips",
        )
    )


def compute_company_peer_benchmark(daily: DataFrame) -> DataFrame:
    """Compare each taxi's earnings per active day in `daily` with the median for its most frequent company."""
    measure = "driver_earnings_per_active_day"
    company_sort_key = F.struct(
        F.isnull("taxi_company"), -F.col("days"), "taxi_company"
    )
    taxis = materialize(
        daily.groupBy("taxi_id", "taxi_company")
        .agg(
            F.count("*").alias("days"),
            exact_sum("total_driver_earnings").alias("earnings"),
        )
        .groupBy("taxi_id")
        .agg(
            F.min_by("taxi_company", company_sort_key).alias("taxi_company"),
            ratio(exact_sum("earnings"), F.sum("days")).alias(measure),
        )
    )
    company_key = ["taxi_company"]
    affiliated_taxis = taxis.filter(F.col("taxi_company").isNotNull())
    peer_medians = compute_medians(
        count_values(affiliated_taxis.withColumnRenamed(measure, "value"), company_key),
        company_key,
        "peer_median",
    )
    benchmarked = (
        with_ranks(
            affiliated_taxis,
            {"rank_in_company": dense_rank(round_for_ranking(measure))},
            company_key,
        )
        .join(peer_medians, company_key)
        .select(
            *taxis.columns,
            F.col("group_rows").alias("peers"),
            "peer_median",
            ratio(measure, "peer_median").alias("ratio_to_median"),
            "rank_in_company",
        )
    )
    return benchmarked.unionByName(
        taxis.filter(F.col("taxi_company").isNull()), allowMissingColumns=True
    )


def build_revenue_rollup(daily: DataFrame) -> DataFrame:
    """Aggregate taxis, trips and revenue by month and company with all subtotals; `level` names the grouping set."""
    amount_columns = ("total_revenue", "total_driver_earnings", "total_tips")
    sum_exprs = [
        *(F.sum(name).alias(name) for name in ("taxi_days", "total_trips")),
        *(exact_sum(name).alias(name) for name in amount_columns),
    ]
    level = F.lit(["month_company", "month", "company", "all"])[F.grouping_id()]
    return (
        daily.withColumn("taxi_days", F.lit(1))
        .groupBy(month_of("trip_date").alias("month"), "taxi_company", "taxi_id")
        .agg(*sum_exprs)
        .cube("month", "taxi_company")
        .agg(
            level.alias("level"), F.count_distinct("taxi_id").alias("taxis"), *sum_exprs
        )
        .select(
            "level",
            "month",
            "taxi_company",
            "taxis",
            "taxi_days",
            "total_trips",
            *amount_columns,
            ratio("total_revenue", "total_trips").alias("revenue_per_trip"),
        )
    )


def run_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by revenue and trips, and report their fleet size and earnings per taxi-day."""
    return rank_companies(build_trip_sequence(read_trips(spark, data_dir)).trips)


def run_company_long_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which companies' taxis most often drive long shifts or start after short breaks."""
    return rank_companies_by_long_shifts(
        read_work_sessions(spark, data_dir), clean_trips(read_trips(spark, data_dir))
    )


def run_taxi_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each taxi's effective-dated company history to track moves between companies."""
    return build_taxi_company_history(read_taxi_days(spark, data_dir))


def run_company_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each taxi's daily earnings over the latest three months against its company peers."""
    recent_trips, _ = get_latest_trips(read_trips(spark, data_dir))
    return compute_company_peer_benchmark(taxi_days(recent_trips))


def run_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard extract of taxis, trips and revenue by month and company, including all subtotals."""
    return build_revenue_rollup(read_taxi_days(spark, data_dir))
