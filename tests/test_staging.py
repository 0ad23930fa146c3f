"""Tests for filtering, cleaning and deduplicating raw trips in staging."""

from fleetmeter.functions.text import WHITE_SPACE
from fleetmeter.models.daily import taxi_days
from fleetmeter.models.staging import (
    is_tip_recording_payment,
    stage_by_fingerprint,
    stage_trips,
)
from fleetmeter.sources.schemas import START, TRIPS_SCHEMA
from fleetmeter.sources.tables import read_trips
from tests.compare import assert_same_table, values
from tests.data import make_df, trip


def stage_and_collect(spark, rows, *columns):
    raw_df = make_df(spark, rows)
    by_value, by_fingerprint = (
        values(stage(raw_df), *columns) for stage in (stage_trips, stage_by_fingerprint)
    )
    assert by_value == by_fingerprint
    return by_value


def test_trims_unicode_whitespace_from_ids_and_drops_blank_ids(spark):
    keys = [
        None,
        "",
        WHITE_SPACE,
        f"{WHITE_SPACE}a b{WHITE_SPACE}",
        "é\xa0",
        "~",
        "\u200bz",
    ]
    assert stage_and_collect(
        spark, [trip(unique_key=key) for key in keys], "unique_key"
    ) == ["a b", "~", "é", "\u200bz"]


def test_requires_taxi_id_start_time_and_duration_over_thirty_seconds(spark):
    rows = [
        trip(taxi=" "),
        trip(start=None),
        *(trip(trip_seconds=seconds) for seconds in (None, -60, 30, 31)),
    ]
    assert stage_and_collect(spark, rows, "trip_seconds") == [31]


def test_requires_strictly_positive_total_charges(spark):
    rows = [
        trip(fare=None),
        trip(fare=-1),
        trip(fare=0.1, tips=0.2, extras=-0.3),
        trip(fare=None, tolls=0.01),
    ]
    assert stage_and_collect(spark, rows, "fare", "tips", "tolls", "extras") == [
        (0, 0, 0.01, 0)
    ]


def test_large_offsetting_charges_preserve_cent_precision(spark):
    rows = [
        trip(taxi=str(amount), fare=amount, tips=0.01, tolls=-amount)
        for amount in (1e12, 1e15)
    ]
    assert (
        stage_and_collect(spark, rows, "tips")
        == values(taxi_days(make_df(spark, rows)), "total_revenue")
        == [0.01, 0.01]
    )


def test_company_names_are_not_trimmed_again_after_removing_special_characters(spark):
    rows = [trip(company=name) for name in (None, "***", "\t- Föo & Co. ", "x" * 5000)]
    assert stage_and_collect(spark, rows, "taxi_company") == [
        None,
        "",
        " FO  CO",
        "X" * 5000,
    ]


def test_deduplicates_rows_after_cleaning(spark):
    original = trip(company="Blue Cab", tips=0.0, trip_miles=0.0)
    variants = [
        {},
        {"taxi_id": " cab"},
        {"company": "blue cab."},
        {"tips": None},
        {"trip_miles": -0.0},
    ]
    assert (
        len(
            stage_and_collect(
                spark,
                [original, *(original | variant for variant in variants)],
                "unique_key",
            )
        )
        == 1
    )


def test_deduplication_compares_all_columns_even_if_not_selected(spark):
    original = trip()
    replacements_by_type = {
        "string": "x",
        "bigint": 77,
        "double": 7.5,
        "timestamp_ntz": original[START].replace(microsecond=1),
    }
    variants = [
        original | {field.name: replacements_by_type[field.dataType.simpleString()]}
        for field in TRIPS_SCHEMA
    ]
    assert (
        len(stage_and_collect(spark, [original, *variants], "taxi_id"))
        == len(TRIPS_SCHEMA) + 1
    )


def test_filter_returns_same_rows_before_and_after_shuffle(spark, odd_dir):
    raw_df = read_trips(spark, odd_dir)
    assert_same_table(
        stage_by_fingerprint(raw_df, where=is_tip_recording_payment()),
        stage_trips(raw_df).filter(is_tip_recording_payment()),
    )
