"""Jobs that publish a single model directly from a data directory, without persisting its upstream models.

Each job overwrites its model in `warehouse` (by default a new one in the cluster's shared directory), runs the
model's data tests and returns the published rows. Failed tests are reported as a DataTestWarning.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.models.daily import read_daily_metrics
from fleetmeter.models.earners import read_top_earners
from fleetmeter.models.holidays import compare_holidays_to_baseline, read_fleet_days
from fleetmeter.models.overworkers import read_top_overworkers
from fleetmeter.models.sessions import read_work_sessions
from fleetmeter.plans.project import MODELS, Project
from fleetmeter.quality.data_tests import check_model, warn_of_failures
from fleetmeter.sources.tables import table_path
from fleetmeter.storage.warehouse import Warehouse


def _write_and_test(
    model_name: str, df: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    model = MODELS[model_name]
    published = model.table(warehouse or Warehouse.empty(df.sparkSession)).replace(df)
    warn_of_failures([check_model(model_name, published, model.not_null, model.unique)])
    return published


def run_stage_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the staging view. It is evaluated lazily, so its data tests are left to the project."""
    project = Project(
        warehouse or Warehouse.empty(spark), table_path(data_dir, "taxi_trips")
    )
    project.run("stage_trips")
    return project.read("stage_trips")


def run_daily_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the table of trip counts, distance, duration and revenue per taxi and day."""
    return _write_and_test(
        "daily_metrics", read_daily_metrics(spark, data_dir), warehouse
    )


def run_work_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the work sessions table."""
    return _write_and_test(
        "work_sessions", read_work_sessions(spark, data_dir), warehouse
    )


def run_top_earners(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of every taxi's earnings and ranks for the latest three months."""
    return _write_and_test("top_earners", read_top_earners(spark, data_dir), warehouse)


def run_top_overworkers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart of overworkers for the latest three months."""
    return _write_and_test(
        "top_overworkers", read_top_overworkers(spark, data_dir), warehouse
    )


def run_holiday_activities(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the mart comparing holidays to their baselines, and return it in date order."""
    comparison = compare_holidays_to_baseline(read_fleet_days(spark, data_dir))
    return _write_and_test("holiday_activities", comparison, warehouse).orderBy(
        "trip_date"
    )
