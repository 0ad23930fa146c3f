"""Joint ridge regression of weekday, month and holiday effects on daily metrics."""

from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.clock import month_of
from fleetmeter.models.holidays import read_fleet_days
from fleetmeter.sources.tables import create_literal_df

HOLIDAY_PENALTY = 0.01


def calendar_terms(*kinds: str) -> Column:
    """Return the regression terms that apply to a trip_date as an array of (kind, level) structs.

    Supported kinds are weekday, month, holiday (one level per holiday_name) and any_holiday (one shared level).
    """
    levels = {
        "weekday": F.weekday("trip_date"),
        "month": month_of("trip_date"),
        "holiday": F.col("holiday_name"),
        "any_holiday": F.when(F.col("holiday_name").isNotNull(), ""),
    }
    terms = (
        F.struct(F.lit(kind).alias("kind"), levels[kind].cast("string").alias("level"))
        for kind in kinds
    )
    return F.filter(F.array(*terms), lambda term: term["level"].isNotNull())


def _solve_normal_equations(entries: list[Row], penalty: float) -> list[tuple]:
    """Solve the normal equations for one series and return (kind, level, occurrences, effect) tuples."""
    diagonal = sorted(
        (entry for entry in entries if entry.term == entry.other),
        key=lambda entry: entry.term,
    )
    term_index = {entry.term: position for position, entry in enumerate(diagonal)}
    gram_matrix = penalty * np.eye(len(term_index))
    for entry in entries:
        gram_matrix[term_index[entry.term], term_index[entry.other]] += entry.days
    weekday_entries = [entry for entry in diagonal if entry.term.kind == "weekday"]
    log_mean = sum(entry.log_sum for entry in weekday_entries) / sum(
        entry.days for entry in weekday_entries
    )
    effects = np.linalg.solve(
        gram_matrix, [entry.log_sum - entry.days * log_mean for entry in diagonal]
    )
    return [
        (*entry.term, entry.days, float(effect))
        for entry, effect in zip(diagonal, effects)
    ]


def fit_calendar_effects(
    observations: DataFrame, holiday_kinds: tuple[str, ...], penalty: float
) -> DataFrame:
    """Fit log(value) = mean + weekday + month + holiday effects for each series of daily observations.

    `observations` must have series, trip_date, holiday_name and a positive value. Returns series, kind, level,
    occurrences and effect. The normal equations are aggregated in Spark and are safe to collect, as their size
    depends only on the calendar.
    """
    terms = calendar_terms("weekday", "month", *holiday_kinds)
    entries = (
        observations.withColumn("term", F.explode(terms))
        .withColumn("other", F.explode(terms))
        .groupBy("series", "term", "other")
        .agg(F.count("*").alias("days"), F.sum(F.log("value")).alias("log_sum"))
        .collect()
    )
    effects = [
        (series, *effect)
        for series, series_entries in groupby(
            sorted(entries), key=lambda entry: entry.series
        )
        for effect in _solve_normal_equations(list(series_entries), penalty)
    ]
    schema = (
        "series string, kind string, level string, occurrences bigint, effect double"
    )
    return create_literal_df(observations.sparkSession, effects, schema)


def holiday_effect_model(
    fleet_days: DataFrame, penalty: float = HOLIDAY_PENALTY
) -> DataFrame:
    """Estimate each named holiday's multiplier on daily fleet trips, controlling for weekday and month."""
    observations = fleet_days.withColumns(
        {"series": F.lit("trips"), "value": F.col("total_trips")}
    )
    return (
        fit_calendar_effects(observations, ("holiday",), penalty)
        .filter(F.col("kind") == "holiday")
        .select(
            F.col("level").alias("holiday_name"),
            "occurrences",
            F.exp("effect").alias("trip_factor"),
        )
    )


def run_holiday_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each named holiday's effect on trip volume, controlling for weekday and month."""
    return holiday_effect_model(read_fleet_days(spark, data_dir))
