"""A log of the trips a stream has ingested, for models that recompute a taxi-day whenever it receives a trip."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.functions.clock import month_of
from fleetmeter.incremental.touched import TouchedDays
from fleetmeter.storage.parquet import unsorted_writer
from fleetmeter.storage.warehouse import Warehouse


class TripLog:
    """A log of raw or cleaned trips with their trip_date, partitioned by month and micro-batch without a shuffle."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._path = warehouse.path("_streams", name)

    def add(self, trips_df: DataFrame, batch_id: int) -> tuple[TouchedDays, DataFrame]:
        """Append a micro-batch, and return its taxi-days and `TouchedDays.trips_on_them` over the whole log.

        Appending a micro-batch again after a crash only adds duplicates.
        """
        batch_df = trips_df.withColumns(
            {"month": month_of("trip_date"), "batch": F.lit(batch_id).cast("long")}
        )
        with unsorted_writer(batch_df) as writer:
            writer.mode("append").partitionBy("month", "batch").parquet(self._path)

        log_df = self._spark.read.schema(batch_df.schema).parquet(self._path)
        touched_days = TouchedDays(log_df.filter(F.col("batch") == batch_id))
        return touched_days, touched_days.trips_on_them(
            log_df.filter(F.col("month").cast("string").isin(touched_days.months))
        )
