"""Nightly refresh: merge CSV exports and trip updates into the source table and rebuild all published models."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.functions.numbers import zero_if_null
from fleetmeter.incremental.trip_store import LatestUpdates, apply_winners
from fleetmeter.plans.project import Model, Project, select_models
from fleetmeter.quality.data_tests import warn_of_failures
from fleetmeter.session import map_concurrently, run_concurrently
from fleetmeter.sources.csv_files import TripExports
from fleetmeter.sources.schemas import TRIPS_SCHEMA
from fleetmeter.sources.tables import create_literal_df, read_table
from fleetmeter.storage.warehouse import Warehouse

# Absolute and relative tolerance within which doubles are treated as unchanged.
TOLERANCE = 1e-9

_REPORT_METRICS = (
    "row_count",
    "total_trips",
    "rows_added",
    "rows_removed",
    "rows_changed",
    "tests_failed",
)


def summarize_table_changes(
    old_df: DataFrame, new_df: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    """Diff two tables on `join_keys` into one row: new row and trip totals, and rows added, removed and changed."""

    def column_matches_sql(name: str, data_type: str) -> str:
        is_close = f"abs(old.{name} - new.{name}) <= {TOLERANCE} * greatest(1, abs(old.{name}), abs(new.{name}))"
        return f"(old.{name} <=> new.{name} OR ({is_close if data_type == 'double' else 'false'}) IS TRUE)"

    is_unchanged = F.expr(
        " AND ".join(column_matches_sql(*column) for column in new_df.dtypes)
    )
    before, after = (
        df.select(*join_keys, F.struct("*").alias(side))
        for df, side in ((old_df, "old"), (new_df, "new"))
    )
    return before.join(after, list(join_keys), "full").agg(
        F.count("new").alias("row_count"),
        zero_if_null(F.sum("new.total_trips")).alias("total_trips"),
        F.count_if(F.isnull("old")).alias("rows_added"),
        F.count_if(F.isnull("new")).alias("rows_removed"),
        F.count_if(F.isnotnull("old") & F.isnotnull("new") & ~is_unchanged).alias(
            "rows_changed"
        ),
    )


def refresh_warehouse(
    warehouse: Warehouse, csv_lines: DataFrame | None, updates: DataFrame | None
) -> DataFrame:
    """Ingest CSV lines and updates into a built warehouse, rebuild and test its models, and report what changed.

    The source becomes sources.merged_trips: the union of the last full build's trips and all loaded exports, with
    all updates applied. Updates therefore take precedence over exported rows regardless of arrival order, and
    replaying either is idempotent. Test failures are non-blocking; they are counted and emit a DataTestWarning.
    """
    project = Project(warehouse)
    models = select_models(["intermediate", "marts"])
    previous_snapshots = {model.name: project.read(model.name) for model in models}
    exports = TripExports(warehouse)
    latest_updates = LatestUpdates(warehouse, "nightly_updates")
    run_concurrently(
        warehouse.spark,
        lambda: csv_lines and exports.load(csv_lines),
        lambda: updates and latest_updates.merge(updates),
    )

    source_tables = (
        name
        for name in ("taxi_trips", "exported_trips")
        if warehouse.table("sources", name).exists()
    )
    trips = reduce(
        DataFrame.union,
        (
            warehouse.read("sources", name).select(*TRIPS_SCHEMA.names)
            for name in source_tables
        ),
    )
    if latest_updates.table.exists():
        trips = apply_winners(trips, latest_updates.table.read())
    warehouse.replace_table("sources", "merged_trips", trips)
    project.use_table("sources", "merged_trips")
    project.run("staging", "intermediate", "marts")

    reports = {report.model: report for report in project.test()}
    warn_of_failures(reports.values())

    def summarize_model(model: Model) -> tuple:
        changes = summarize_table_changes(
            previous_snapshots[model.name], project.read(model.name), model.key
        ).first()
        return model.name, *changes, len(reports[model.name].failed)

    schema = ", ".join(
        ["model string", *(f"{metric} bigint" for metric in _REPORT_METRICS)]
    )
    return create_literal_df(
        warehouse.spark,
        map_concurrently(warehouse.spark, summarize_model, models),
        schema,
    )


def run_nightly_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh all models from a data directory's exports and updates, building the warehouse first if needed."""
    warehouse = warehouse or Warehouse.empty(spark)
    if not all(
        model.table(warehouse).exists()
        for model in select_models(["intermediate", "marts"])
    ):
        Project.of_data_folder(warehouse, data_dir).run()
    input_dfs = (
        read_table(spark, data_dir, name) for name in ("trip_csv_lines", "trip_updates")
    )
    return refresh_warehouse(warehouse, *input_dfs)
