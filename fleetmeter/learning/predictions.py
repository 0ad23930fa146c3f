"""Trip- and session-level predictions for a holdout of the latest four weeks, trained on earlier data."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.clock import HOURS_PER_DAY, date_literal, date_of
from fleetmeter.functions.numbers import exact_sum, zero_if_null, ratio, relative_change
from fleetmeter.models.sessions import SESSION_START, read_work_sessions
from fleetmeter.models.staging import (
    get_latest_trip_date,
    is_tip_recording_payment,
    stage_by_fingerprint,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.periods import get_latest_date
from fleetmeter.operators.ranking import count_values, compute_medians
from fleetmeter.quality.ranking_audits import is_overcharged
from fleetmeter.sources.schemas import START
from fleetmeter.sources.tables import read_trips

HOLDOUT_DAYS = 28
# Prior strengths: the trip count at which a fare band's or taxi's own data weighs as much as the overall estimate.
BAND_PRIOR_TRIPS = 200
TAXI_PRIOR_TRIPS = 20
# Lookback windows, in days, for a taxi's short-term and long-term session history.
HISTORY_DAYS = (7, 365)
# Cap on session length in the history features, so that a single bad timestamp cannot skew them.
FEATURE_CAP_HOURS = 16
BREAK_STEP_HOURS = (6, 8, 12, 16, 24)


def _is_held_out(column: str, last_date: date | None, holdout_days: int) -> Column:
    return date_of(column) > F.date_sub(date_literal(last_date), holdout_days)


def predict_tips(raw_trips: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> DataFrame:
    """Predict the tip for each holdout trip whose payment type records tips.

    The prediction is the fare times the median tip rate of earlier trips in the same fare band; the median
    minimizes absolute error. The taxi is deliberately not a feature, so the result can be a baseline for its tips.
    """
    is_held_out = _is_held_out(START, get_latest_trip_date(raw_trips), holdout_days)
    # Some meters record the fare under extras. Tips do not scale with outlier fares, so use trip minutes for those.
    fare = F.when(F.col("fare") > 0, F.col("fare")).otherwise(
        F.greatest("extras", F.lit(0))
    )
    adjusted_fare = F.when(is_overcharged(fare), F.col("trip_seconds") / 60).otherwise(
        fare
    )

    def prepare_trips(date_filter: Column) -> DataFrame:
        trips = stage_by_fingerprint(
            raw_trips, where=is_tip_recording_payment() & date_filter
        )
        return trips.withColumns(
            {"base": adjusted_fare, "fare_band": F.floor(F.log2(adjusted_fare + 1))}
        )

    overall_band_id = -1
    tip_rates = prepare_trips(~is_held_out).select(
        F.explode(F.array("fare_band", F.lit(overall_band_id))).alias("fare_band"),
        (F.rint(zero_if_null(ratio("tips", "base")) * 1000) / 1000).alias("value"),
    )
    # At most one row per power of two, so safe to broadcast.
    band_medians = materialize(
        compute_medians(
            materialize(count_values(tip_rates, ["fare_band"])), ["fare_band"], "rate"
        )
    )
    overall_rate = (
        band_medians.filter(F.col("fare_band") == overall_band_id)
        .select("rate")
        .scalar()
    )
    band_weight = ratio("group_rows", F.col("group_rows") + BAND_PRIOR_TRIPS)
    predicted_tip = F.col("base") * (
        overall_rate + zero_if_null(band_weight * (F.col("rate") - overall_rate))
    )
    return (
        prepare_trips(is_held_out)
        .join(F.broadcast(band_medians), "fare_band", "left")
        .withColumn(
            "predicted_tips", F.when(predicted_tip < 0, 0.0).otherwise(predicted_tip)
        )
        .select("unique_key", "taxi_id", START, "fare", "tips", "predicted_tips")
    )


def taxi_tip_performance(predictions: DataFrame) -> DataFrame:
    """Compare actual and expected tips per taxi, given the output of `predict_tips`.

    Expected tips are scaled to sum to the fleet's actual tips. tip_index is 1 for a typical taxi and is
    shrunk toward 1 more strongly for taxis with fewer trips.
    """
    taxi_totals = materialize(
        predictions.groupBy("taxi_id").agg(
            F.count("*").alias("trips"),
            exact_sum("tips").alias("tips"),
            F.sum("predicted_tips").alias("expected_tips"),
        )
    )
    scale = taxi_totals.agg(ratio(F.sum("tips"), F.sum("expected_tips"))).scalar()
    taxi_weight = ratio("trips", F.col("trips") + TAXI_PRIOR_TRIPS)
    return taxi_totals.withColumn(
        "expected_tips", F.col("expected_tips") * scale
    ).withColumn(
        "tip_index", 1 + taxi_weight * relative_change("tips", "expected_tips")
    )


def _history_features(lookback_days: int) -> list[Column]:
    """Return a taxi's long-shift log odds, mean session hours and no-history flag over the preceding days."""
    window = (
        Window.partitionBy("taxi_id").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    count, long_shifts, hours = (
        zero_if_null(F.sum(name).over(window))
        for name in ("sessions", "long_shifts", "hours")
    )
    return [
        F.log((long_shifts + 0.5) / (count - long_shifts + 0.5)),
        zero_if_null(ratio(hours, count)),
        count == 0,
    ]


def _to_double_array(features: list[Column]) -> Column:
    return F.array(*(feature.cast("double") for feature in features))


def _with_shift_features(sessions: DataFrame) -> DataFrame:
    """Add a `features` vector from data available at session start: start hour, preceding break and history.

    History is pre-aggregated per taxi-day, so each window partition has at most one row per date.
    """
    capped_hours = F.least(
        F.greatest("session_duration_hours", F.lit(0)), F.lit(FEATURE_CAP_HOURS)
    )
    dated_sessions = sessions.withColumn("day", F.unix_date(date_of(SESSION_START)))
    history = _to_double_array(
        [
            feature
            for lookback_days in HISTORY_DAYS
            for feature in _history_features(lookback_days)
        ]
    )
    daily_history = (
        dated_sessions.groupBy("taxi_id", "day")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("is_long_shift").alias("long_shifts"),
            F.sum(capped_hours).alias("hours"),
        )
        .select("taxi_id", "day", history.alias("history"))
    )

    angle = F.radians(F.hour(SESSION_START) * 360 / HOURS_PER_DAY)
    break_hours = F.col("break_before_session_hours")
    session_features = [
        F.sin(angle),
        F.cos(angle),
        break_hours.isNull(),
        *((break_hours < cutoff).eqNullSafe(True) for cutoff in BREAK_STEP_HOURS),
    ]
    features = array_to_vector(F.concat("history", _to_double_array(session_features)))
    return dated_sessions.join(daily_history, ["taxi_id", "day"]).select(
        *sessions.columns, features.alias("features")
    )


def predict_long_shifts(
    sessions: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Predict each holdout session's long-shift probability as of its start, using logistic regression."""
    output_columns = ("taxi_id", "session_id", SESSION_START, "is_long_shift")
    examples = materialize(
        _with_shift_features(materialize(sessions)).select(*output_columns, "features")
    )
    is_held_out = _is_held_out(
        SESSION_START, get_latest_date(examples, SESSION_START), holdout_days
    )
    training = examples.filter(~is_held_out)

    session_count, long_shift_count = training.agg(
        F.count("*"), zero_if_null(F.sum("is_long_shift"))
    ).first()
    if 0 < long_shift_count < session_count:
        # Newton's method converges in a few passes over the sessions, whereas LogisticRegression needs dozens.
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="is_long_shift", regParam=0.01, tol=1e-4
        )
        scored = regression.fit(training).transform(examples)
        probability = F.col("prediction")
    else:
        # The training set is empty or has only one class, so fall back to Laplace's rule of succession.
        scored = examples
        probability = F.lit((long_shift_count + 1) / (session_count + 2))
    return scored.filter(is_held_out).select(
        *output_columns, probability.alias("long_shift_probability")
    )


def run_predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips for card and mobile trips in the latest four weeks, based on earlier trips."""
    return predict_tips(read_trips(spark, data_dir))


def run_taxi_tip_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each taxi's recent tips with those expected for its trips, so performance is recognized fairly."""
    return taxi_tip_performance(run_predict_tips(spark, data_dir))


def run_predict_long_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the long-shift probability at the start of each session in the latest four weeks."""
    return predict_long_shifts(read_work_sessions(spark, data_dir))
