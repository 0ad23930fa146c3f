"""Test model builds: full and selective builds, data quality gates and resuming after an interruption."""

import pyarrow.parquet as pq
import pytest

from fleetmeter.models.daily import taxi_days
from fleetmeter.models.sessions import work_sessions
from fleetmeter.models.staging import stage_trips
from fleetmeter.quality.reconciliation import check_invariants, reconcile_layers
from fleetmeter.quality.source_audits import run_validate_source
from tests.compare import values
from tests.data import make_df, make_holiday_rows, trip, write_data_folder

TABLE_MODELS = [
    "daily_metrics",
    "work_sessions",
    "top_earners",
    "top_overworkers",
    "holiday_activities",
]


@pytest.fixture
def data_folder(tmp_path_factory):
    return lambda *trips: write_data_folder(
        tmp_path_factory.mktemp("data"),
        taxi_trips=list(trips),
        holidays=make_holiday_rows(fair="2023-03-01"),
    )


def test_missing_staged_row_violates_reconciliation_invariant(spark):
    trips = [trip(), trip()]
    raw_df = make_df(spark, trips * 2)
    incomplete_df = make_df(spark, trips[1:])
    for source_df, expected_failures in ((raw_df, []), (incomplete_df, ["raw_rows"])):
        metrics_df = reconcile_layers(
            raw_df,
            stage_trips(source_df),
            taxi_days(source_df),
            work_sessions(source_df),
        )
        assert values(metrics_df, "duplicate_rows") == [2]
        assert [
            failure.column_name for failure in check_invariants(metrics_df).failed
        ] == expected_failures
