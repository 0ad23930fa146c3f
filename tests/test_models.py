"""Test daily metrics, sessions and the three marts against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from fleetmeter.models.daily import daily_metrics
from fleetmeter.models.earners import top_earners
from fleetmeter.models.holidays import fleet_days, holiday_activities
from fleetmeter.models.overworkers import HOURS_PERCENTILE, top_overworkers
from fleetmeter.models.sessions import DEFAULT_SHIFT_RULES, ShiftRules, work_sessions
from fleetmeter.operators.periods import Period
from fleetmeter.reports.demand import score_demand_anomalies
from fleetmeter.reports.holiday_impact import run_federal_holiday_activities
from fleetmeter.sources.federal_holidays import build_federal_holidays
from tests.compare import values
from tests.data import at, make_df, make_holiday_rows, trip, write_data_folder


def make_daily_metrics(spark, rows, **holidays):
    return daily_metrics(
        make_df(spark, rows), make_df(spark, make_holiday_rows(**holidays), "holidays")
    )


def sessions(spark, rows, *columns, rules=DEFAULT_SHIFT_RULES):
    return values(work_sessions(make_df(spark, rows), rules), "session_id", *columns)


def shift(taxi, start, hours):
    return trip(start, at(start) + timedelta(hours=hours), taxi)


def test_duplicate_key_counts_once_per_day_but_all_rows_are_summed(spark):
    rows = [
        trip(unique_key="k", fare=0.1, company="Zeta"),
        trip(unique_key="k", fare=0.2, company="Alpha"),
        trip("2023-03-02 23:59", unique_key="k"),
    ]
    actual = values(
        make_daily_metrics(spark, rows),
        "trip_date",
        "total_trips",
        "total_fare",
        "taxi_company",
        "total_miles",
    )
    assert actual == [
        (date(2023, 3, 1), 1, 0.3, "ALPHA", None),
        (date(2023, 3, 2), 1, 10, None, None),
    ]


def test_daily_metrics_include_weekday_and_holiday(spark):
    daily_df = make_daily_metrics(
        spark,
        [trip("2021-01-03 12:00"), trip("2021-01-04 12:00")],
        **{" fête\xa0": "2021-01-03"},
    )
    assert values(daily_df, "day_of_week", "is_holiday", "holiday_name") == [
        ("Monday", 0, None),
        ("Sunday", 1, "FÊTE"),
    ]


def test_new_session_requires_241_minute_gap_even_across_midnight(spark):
    rows = [
        trip("2023-03-01 21:00", "2023-03-01 22:00"),
        trip("2023-03-02 02:00:59", "2023-03-02 03:00"),
        trip("2023-03-02 07:01"),
    ]
    assert sessions(spark, rows, "total_trips", "break_before_session_hours") == [
        (1, 2, None),
        (2, 1, 241 / 60),
    ]


def test_break_is_measured_from_previous_trip_not_max_end_time(spark):
    rows = [
        trip("2023-03-01 01:00", "2023-03-01 23:00"),
        trip("2023-03-01 02:00"),
        trip("2023-03-01 07:10"),
    ]
    assert sessions(spark, rows, "total_trips", "is_short_break") == [
        (1, 2, 0),
        (2, 1, 1),
    ]


def test_null_end_time_sorts_first_and_makes_next_break_null(spark):
    null_end_trip = trip(end=None)
    actual = sessions(
        spark,
        [trip(), null_end_trip, null_end_trip],
        "session_duration_hours",
        "break_before_session_hours",
    )
    assert actual == [(1, None, None), (2, 10 / 60, None)]


def test_long_shift_and_short_break_thresholds_are_exclusive(spark):
    rows = [
        trip("2023-03-01 00:00", "2023-03-01 12:00:59"),
        trip("2023-03-01 20:00:59", "2023-03-02 08:01:59"),
        trip("2023-03-02 16:01:58"),
    ]
    assert sessions(spark, rows, "is_long_shift", "is_short_break") == [
        (1, 0, 0),
        (2, 1, 0),
        (3, 0, 1),
    ]


def test_daylight_saving_does_not_affect_session_durations(spark):
    rows = [
        trip("2023-03-12 00:00", "2023-03-12 02:30"),
        trip("2023-03-12 06:31"),
        shift("cab", "2023-11-05", 12),
    ]
    assert sessions(spark, rows, "session_duration_hours") == [
        (1, 2.5),
        (2, 10 / 60),
        (3, 12),
    ]


def test_sessions_apply_custom_shift_rules(spark):
    rows = [shift("cab", "2023-03-01 00:00", 10), trip("2023-03-01 13:30")]
    assert sessions(
        spark, rows, "is_long_shift", "is_short_break", rules=ShiftRules(3, 9, 3)
    ) == [(1, 1, 0), (2, 0, 0)]


@pytest.mark.parametrize(
    ("end", "start"),
    [
        ("2023-05-31", "2023-02-28"),
        ("2024-05-31", "2024-02-29"),
        ("2023-02-28", "2022-11-28"),
    ],
)
def test_period_start_is_clamped_to_month_end(end, start):
    assert Period.ending(date.fromisoformat(end), 3).start == date.fromisoformat(start)


def test_top_earners_include_period_bounds_and_tie_on_exact_sums(spark):
    rows = [
        trip("2023-02-27 23:59", taxi="gone", tips=50),
        trip("2023-02-28 00:00", taxi="a", tips=0.1, trip_miles=0),
        trip("2023-05-31 23:59", taxi="a", tips=0.2),
        trip(taxi="b", tips=0.3, fare=0, trip_miles=2),
        trip(taxi="c"),
    ]
    mart_df = top_earners(make_daily_metrics(spark, rows))
    actual = values(
        mart_df, "taxi_id", "rank_by_total_tips", "tips_per_mile", "tips_pct_of_fare"
    )
    assert actual == [("a", 1, None, 0.015), ("b", 1, 0.15, None), ("c", 2, None, 0)]


def test_hours_percentile_is_computed_before_filtering_to_overworkers(spark):
    rows = [
        *(shift("steady", f"2023-03-0{day} 08:00", 8) for day in range(1, 6)),
        shift("tired", "2023-03-01 00:00", 13),
        shift("tired", "2023-03-01 19:00", 1),
        trip(taxi="endless", end=None),
    ]
    mart_df = top_overworkers(work_sessions(make_df(spark, rows)))
    actual = values(
        mart_df,
        "taxi_id",
        HOURS_PERCENTILE,
        "avg_break_hours",
        "overworker_score",
        "overworker_rank",
    )
    assert actual == [("tired", 0.5, 3, 0.5, 1)]


def test_baseline_excludes_holidays_and_zero_trip_days_without_extending_window(spark):
    trips_by_day = {1: 9, 2: 50, 3: 2, 20: 70, 30: 4, 31: 6}
    rows = [
        trip(datetime(2023, 3, day, 12))
        for day, count in trips_by_day.items()
        for _ in range(count)
    ]
    daily_df = make_daily_metrics(
        spark,
        rows,
        first="2023-03-01",
        middle="2023-03-20",
        quiet="2023-03-25",
        last="2023-03-31",
    )
    actual = (
        holiday_activities(daily_df)
        .select("holiday_name", "baseline_4w_avg_daily_trips", "pct_change_trips")
        .collect()
    )
    assert actual == [("FIRST", None, None), ("MIDDLE", 26, 44 / 26), ("LAST", 3, 1)]


def test_constant_baseline_has_zero_stddev_and_null_z_score(spark):
    rows = [
        trip(datetime(2023, 3, day, 12))
        for day in range(1, 30)
        for _ in range(7 if day < 29 else 8)
    ]
    last_day_df = score_demand_anomalies(
        fleet_days(make_daily_metrics(spark, rows)).repartition(5)
    ).filter("trip_date = DATE'2023-03-29'")
    assert values(last_day_df, "baseline_stddev", "z_score") == [(0, None)]


def test_federal_holidays_use_observed_dates(spark):
    calendar_df = build_federal_holidays(spark)
    dates_2021 = [
        day.strftime("%m-%d")
        for day in values(calendar_df, "holiday_date")
        if day.year == 2021
    ]
    assert (
        " ".join(dates_2021)
        == "01-01 01-18 01-20 02-15 05-31 06-18 07-05 09-06 10-11 11-11 11-25 12-24 12-31"
    )
    assert calendar_df.count() == calendar_df.select("holiday_date").distinct().count()


def test_federal_holidays_can_replace_holiday_table(spark, odd_dir):
    actual = values(
        run_federal_holiday_activities(spark, odd_dir), "trip_date", "holiday_name"
    )
    assert actual[0] == (date(2022, 12, 26), "CHRISTMAS DAY")
    assert actual[-1] == (date(2023, 5, 29), "MEMORIAL DAY")


def test_federal_holidays_cover_all_trip_years(spark, tmp_path):
    days = [
        *["2012-07-02"] * 3,
        *["2012-07-03"] * 5,
        "2012-07-04",
        "2017-01-20",
        "2060-12-31",
    ]
    actual_df = run_federal_holiday_activities(
        spark, write_data_folder(tmp_path, taxi_trips=[trip(day) for day in days])
    )
    assert values(
        actual_df,
        "trip_date",
        "holiday_name",
        "baseline_4w_avg_daily_trips",
        "pct_change_trips",
    ) == [
        (date(2012, 7, 4), "INDEPENDENCE DAY", 4, -0.75),
        (date(2017, 1, 20), "INAUGURATION DAY", None, None),
        (date(2060, 12, 31), "NEW YEAR'S DAY", None, None),
    ]
