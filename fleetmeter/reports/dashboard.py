"""The five dashboard reports, served from stored warehouse marts without scanning trip data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.plans.project import MODELS, Project, select_models
from fleetmeter.reports.earnings import efficient_earners, top_tip_earners
from fleetmeter.reports.holiday_impact import holiday_impact_summary
from fleetmeter.reports.overwork import leading_overworkers, overworker_revenue_overlap
from fleetmeter.session import map_concurrently
from fleetmeter.storage.warehouse import Warehouse

# Maps each report name to its function and input marts.
REPORTS = {
    "top_100_tip_earners": (top_tip_earners, "top_earners"),
    "top_100_overworkers": (leading_overworkers, "top_overworkers"),
    "holiday_impact_summary": (holiday_impact_summary, "holiday_activities"),
    "overworker_revenue_overlap": (
        overworker_revenue_overlap,
        "top_overworkers",
        "top_earners",
    ),
    "efficient_earners": (efficient_earners, "top_earners"),
}


def serve_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Return a report with all columns. Raises ValueError for an unknown name and MissingTable for a missing mart."""
    if name not in REPORTS:
        raise ValueError(f"Unknown report {name}; choose from {', '.join(REPORTS)}")
    report_fn, *marts = REPORTS[name]
    return report_fn(*(MODELS[mart].table(warehouse).read() for mart in marts))


def build_dashboard_extract(warehouse: Warehouse) -> DataFrame:
    """Union all reports in long format, with one row per report, `item` (a taxi or holiday) and numeric `measure`."""

    def unpivot_report(name: str) -> DataFrame:
        report = serve_report(warehouse, name)
        measures = [
            column
            for column, data_type in report.dtypes
            if data_type in ("bigint", "double")
        ]
        wide_df = report.select(
            F.col("taxi_id" if "taxi_id" in report.columns else "holiday_name").alias(
                "item"
            ),
            (
                F.col("segment")
                if "segment" in report.columns
                else F.lit(None).cast("string")
            ).alias("segment"),
            *(F.col(measure).cast("double") for measure in measures),
        )
        long_df = wide_df.unpivot(["item", "segment"], measures, "measure", "value")
        return long_df.select(
            F.lit(name).alias("report"), "item", "measure", "value", "segment"
        )

    return reduce(
        DataFrame.union,
        map_concurrently(warehouse.spark, unpivot_report, list(REPORTS)),
    )


def run_serve_dashboard(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Serve all dashboard reports as one extract from the stored marts, which are built only if missing."""
    warehouse = warehouse or Warehouse.empty(spark)
    if not all(mart.table(warehouse).exists() for mart in select_models(["marts"])):
        Project.of_data_folder(warehouse, data_dir).run()
    return build_dashboard_extract(warehouse)
