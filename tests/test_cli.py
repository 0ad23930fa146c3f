"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from fleetmeter.cli import main
from fleetmeter.jobs import JOBS
from fleetmeter.sources.schemas import TRIPS_SCHEMA
from fleetmeter.sources.tables import table_path
from fleetmeter.streaming.jobs import LIVE_LAYER
from tests.compare import values
from tests.data import make_df, trip, write_data_folder
from tests.odd_data import to_csv_line


@pytest.fixture
def target(warehouse):
    return ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    job_lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in job_lines if len(words) > 5] == list(JOBS)


def test_run_writes_output_and_exit_code_reflects_failed_tests(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", taxi_trips=[trip(end=None)])
    output = str(tmp_path / "result")
    assert main(["run", "work_sessions", "--data", data_dir, "--output", output]) == 1
    assert values(spark.read.parquet(output), "total_trips") == [1]
    assert main(["run", "suspect_trip_times", "--data", data_dir]) == 0


def test_build_uses_loaded_files_and_reports_failed_tests(
    warehouse, target, tmp_path, capsys
):
    (tmp_path / "holidays.csv").write_text("2023-03-01,Fair\n")
    (tmp_path / "trips.csv").write_text(
        to_csv_line(map(trip(end=None).get, TRIPS_SCHEMA.names))
    )
    with pytest.raises(SystemExit, match="No table has been built"):
        main(["build", *target])

    for dataset in ("holidays", "trips"):
        assert main(["load", dataset, str(tmp_path / f"{dataset}.csv"), *target]) == 0
    assert main(["build", *target]) == 1
    assert "not_null on session_end_timestamp: 1 failures" in capsys.readouterr().out
    assert main(["test", *target, "--select", "marts"]) == 0
    assert values(
        warehouse.table("marts", "holiday_activities").read(), "holiday_name"
    ) == ["FAIR"]


def test_commands_on_built_warehouse_do_not_require_source_argument(
    target, tmp_path, capsys
):
    data_dir = write_data_folder(tmp_path, taxi_trips=[trip(taxi="built", tips=1)])
    (tmp_path / "export.csv").write_text(
        to_csv_line(map(trip(taxi="exported", tips=2).get, TRIPS_SCHEMA.names))
    )
    assert main(["build", "--trips", table_path(data_dir, "taxi_trips"), *target]) == 0
    assert main(["refresh", "--exports", str(tmp_path / "export.csv"), *target]) == 0
    for command, expected_output in (
        (["run", "top_tip_earners"], "exported"),
        (["catalog"], "marts.top_earners"),
        (
            [
                "catalog",
                "--sql",
                f"SELECT taxi_id FROM {target[-1]}staging.stage_trips",
            ],
            "exported",
        ),
        (["unused"], "top_earners/version=1"),
    ):
        capsys.readouterr()
        assert main([*command, *target]) == 0
        assert expected_output in capsys.readouterr().out


def test_rule_based_holiday_calendar_covers_new_trip_years(warehouse, target, tmp_path):
    for year in ("2012", "2030"):
        data_dir = write_data_folder(
            tmp_path / year, taxi_trips=[trip(f"{year}-07-04")]
        )
        main(
            [
                "build",
                "--trips",
                table_path(data_dir, "taxi_trips"),
                "--select",
                "seeds",
                "daily_metrics",
                *target,
            ]
        )
        assert values(
            warehouse.table("intermediate", "daily_metrics").read(), "holiday_name"
        ) == ["INDEPENDENCE DAY"]


def test_stream_processes_pending_inbox_files(spark, warehouse, target, tmp_path):
    make_df(spark, [trip("2023-07-04 12:00")]).write.parquet(str(tmp_path / "first"))
    assert main(["stream", "daily_metrics", "--inbox", str(tmp_path), *target]) == 0
    assert values(
        warehouse.table(LIVE_LAYER, "daily_metrics").read(), "holiday_name"
    ) == ["INDEPENDENCE DAY"]
