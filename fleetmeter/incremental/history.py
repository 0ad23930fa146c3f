"""SCD Type 2 history of staged trips, for reproducing past metrics and auditing corrections."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmeter.functions.text import has_text, trim
from fleetmeter.incremental.trip_store import (
    arrival_batches,
    join_keys_of,
    with_keys_of,
)
from fleetmeter.models.staging import (
    CLEANED_COLUMNS,
    STAGED_COLUMNS,
    is_valid_trip,
    stage_trips,
)
from fleetmeter.operators.lineage import materialize
from fleetmeter.sources.schemas import START
from fleetmeter.sources.tables import read_table, read_trips
from fleetmeter.storage.tables import monthly_layout
from fleetmeter.storage.warehouse import INTERNAL, Warehouse

_VALIDITY_COLUMN_TYPES = {
    "update_id": "bigint",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "ended_by": "string",
}


def _get_version_end_events(messages: DataFrame) -> DataFrame:
    """Return the `version` (key and update_id) that each message closes, with its valid_to and ended_by.

    Each key's messages are sorted within one-minute buckets; only the last per bucket enters the per-key window.
    """
    minute_bucket = F.expr(
        "bigint(CAST(received_at - TIMESTAMP_NTZ'1970-01-01 00:00:00' AS INTERVAL MINUTE))"
    )
    bucketed_messages = messages.withColumn("minute", minute_bucket)
    bucket_boundaries = (
        bucketed_messages.groupBy("unique_key", "minute")
        .agg(F.max(F.struct("received_at", "update_id")).alias("last"))
        .withColumn(
            "id_before",
            F.lag("last.update_id").over(
                Window.partitionBy("unique_key").orderBy("minute")
            ),
        )
    )
    bucket_window = Window.partitionBy("unique_key", "minute").orderBy(
        "received_at", "update_id"
    )
    previous_id = F.coalesce(F.lag("update_id").over(bucket_window), "id_before")
    return bucketed_messages.join(bucket_boundaries, ["unique_key", "minute"]).select(
        F.struct("unique_key", previous_id.alias("update_id")).alias("version"),
        F.col("received_at").alias("valid_to"),
        F.col("effect").alias("ended_by"),
    )


class TripHistory:
    """Maintains history.trip_versions: staged trips with update_id, valid_from, valid_to and ended_by.

    Initial versions have a null update_id and an unbounded valid_from. The next message for the same key sets a
    version's valid_to (exclusive) and ended_by: "replaced" for a new version, "withdrawn" for a delete, or
    "voided" for an update that fails staging validation.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("history", "trip_versions", monthly_layout(START))
        self._messages = warehouse.table(
            INTERNAL, "history_messages", monthly_layout("received_at")
        )

    def start_from(self, raw_trips: DataFrame) -> "TripHistory":
        """Stage the raw trips and load them as the initial versions, unless the table already exists."""
        if not self.table.exists():
            null_validity_columns = {
                name: F.lit(None).cast(data_type)
                for name, data_type in _VALIDITY_COLUMN_TYPES.items()
            }
            self.table.load(stage_trips(raw_trips).withColumns(null_validity_columns))
        return self

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates, including late and duplicate ones, rewriting the affected monthly partitions."""
        batch = materialize(
            updates.filter(has_text("unique_key")).dropDuplicates(["update_id"])
        )
        change_type = (
            F.when(F.col("is_deleted"), "withdrawn")
            .when(is_valid_trip(), "replaced")
            .otherwise("voided")
        )
        key = trim("unique_key").alias("unique_key")
        self._messages.upsert(
            batch.select(key, "update_id", "received_at", change_type.alias("effect")),
            ["update_id"],
        )

        new_versions = batch.filter(change_type == "replaced").selectExpr(
            *CLEANED_COLUMNS, "update_id", "received_at AS valid_from"
        )
        existing_versions = with_keys_of(self.table.read(), batch).join(
            batch.select("update_id"), "update_id", "left_anti"
        )
        versions = materialize(
            new_versions.unionByName(existing_versions.drop("valid_to", "ended_by"))
            .withColumn("version", F.struct("unique_key", "update_id"))
            .join(
                _get_version_end_events(with_keys_of(self._messages.read(), batch)),
                "version",
                "left",
            )
            .select(*STAGED_COLUMNS, *_VALIDITY_COLUMN_TYPES)
        )
        affected_months = self.table.partitions_of(versions)
        unchanged_versions, rest = join_keys_of(
            self.table.read(affected_months), batch, "left_anti"
        )
        self.table.replace_partitions(
            unchanged_versions.union(versions), affected_months, rest
        )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of staged trips, reflecting updates received at or before `timestamp`."""
        timestamp_sql = f"TIMESTAMP_NTZ'{timestamp.isoformat(' ')}'"
        validity_filter = (
            f"(valid_from > {timestamp_sql} OR valid_to <= {timestamp_sql}) IS NOT TRUE"
        )
        return self.table.read().filter(validity_filter).select(*STAGED_COLUMNS)


def run_trip_version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the SCD Type 2 trip history, applying updates batch by batch."""
    history = TripHistory(warehouse or Warehouse.empty(spark)).start_from(
        read_trips(spark, data_dir)
    )
    for batch in arrival_batches(read_table(spark, data_dir, "trip_updates")):
        history.apply(batch)
    return history.table.read()
