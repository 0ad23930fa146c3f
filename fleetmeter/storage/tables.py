"""Parquet tables whose partitions can be replaced without affecting concurrent readers.

Overwriting a folder in place would expose a partial table to readers, during the write and after a crash. Instead,
every write puts its partitions in new folders, version=<n>/partition=<name>, and then commits a record mapping each
partition to its version. Reading is a plain scan of those folders. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmeter.functions.clock import date_of
from fleetmeter.operators.lineage import materialize
from fleetmeter.operators.sieve import split_by_bloom_filter
from fleetmeter.storage.folders import Folder, Versions
from fleetmeter.storage.parquet import COMPACT_WRITE_OPTIONS, unsorted_writer

DEFAULT_PARTITION = "all"
_UNDATED_PARTITION = "undated"


class MissingTable(LookupError):
    """Raised when a table is read before any write has been committed."""


@dataclass(frozen=True)
class PartitionLayout:
    """The `partition` name expression (letters, digits and dashes only) and the sort `order` for new rows."""

    partition: Column
    order: tuple[str, ...] = ()


def monthly_layout(column: str) -> PartitionLayout:
    """Partition by the month of a date or timestamp column. Partition names sort chronologically."""
    return _period_layout(column, "month")


def weekly_layout(column: str) -> PartitionLayout:
    """Partition by week, for tables where rewriting a whole month is too expensive."""
    return _period_layout(column, "week")


def month_partition(day: date | None) -> str:
    """Return the name of the monthly partition that contains a date."""
    return day.replace(day=1).isoformat() if day else _UNDATED_PARTITION


def week_partition(day: date | None) -> str:
    """Return the name of the weekly partition that contains a date."""
    return (day - timedelta(day.weekday())).isoformat() if day else _UNDATED_PARTITION


def _period_layout(column: str, unit: str) -> PartitionLayout:
    return PartitionLayout(
        F.coalesce(
            F.trunc(date_of(column), unit).cast("string"), F.lit(_UNDATED_PARTITION)
        ),
        (column,),
    )


class Table:
    """A versioned table at `path`, which may not exist yet. Without a `layout`, all rows go to DEFAULT_PARTITION."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        on_change: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.versions = Versions(spark, path)
        self._on_change = on_change

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.versions.latest_record() is not None

    def folders(self) -> dict[str, str]:
        """Return the current folder of each non-empty partition, sorted by partition name."""
        return self._folders(self._record())

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given partitions. Later writes do not affect the result."""
        record = self._record()
        paths = [
            path
            for name, path in self._folders(record).items()
            if partitions is None or name in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(record["schema"])).parquet(
            *paths
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition names for the rows of `df`."""
        return (
            [name for name, in df.select(self.layout.partition).distinct().collect()]
            if self.layout
            else [DEFAULT_PARTITION]
        )

    def replace(
        self, df: DataFrame, parquet_options: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Overwrite the whole table with `df` and return the stored rows."""
        self._write(df, {}, **parquet_options or {})
        return self.read()

    def load(self, df: DataFrame) -> None:
        """Overwrite the table without a shuffle, for data read directly from files: each task writes its own input."""
        self._write(df.limit(0), {}, df)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        passthrough_df: DataFrame | None = None,
    ) -> None:
        """Atomically overwrite the given partitions with `df`, leaving the files of other partitions untouched.

        Existing rows to retain in those partitions can be passed as `passthrough_df` to avoid shuffling them.
        """
        current_versions = self._record()["partitions"] if self.exists() else {}
        self._write(
            df,
            {
                name: version
                for name, version in current_versions.items()
                if name not in partitions
            },
            passthrough_df,
        )

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Delete the existing rows that match `keys_df` and insert `df`. Both must fall within the given partitions."""
        passthrough_df = None
        if self.exists():
            candidates_df, passthrough_df = split_by_bloom_filter(
                self.read(partitions), keys_df.columns, keys_df
            )
            df = (
                candidates_df.join(keys_df, keys_df.columns, "left_anti")
                .select(*df.columns)
                .union(df)
            )
        self.replace_partitions(df, partitions, passthrough_df)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` on `key_columns`, which must be non-null and must determine the partition."""
        df = materialize(df)
        self.replace_keys(df.select(*key_columns), df, self.partitions_of(df))

    def unused_folders(self) -> list[str]:
        """Return the folders superseded by later writes, for a retention job to delete once their readers finish."""
        record = self._record()
        in_use = set(self._folders(record).values())
        unused = []
        for version in (
            version
            for version in self.versions.numbers("version")
            if version < record["version"]
        ):
            folder = Folder(self.spark, f"{self.versions.path}/version={version}")
            partition_paths = {f"{folder.path}/{name}" for name in folder.names()}
            unused += (
                sorted(partition_paths - in_use)
                if partition_paths & in_use
                else [folder.path]
            )
        return unused

    def _record(self) -> dict:
        record = self.versions.latest_record()
        if record is None or "partitions" not in record:
            raise MissingTable(f"No table has been built at {self.versions.path}")
        return record

    def _folders(self, record: dict) -> dict[str, str]:
        versions = sorted(record["partitions"].items())
        return {
            name: f"{self.versions.path}/version={version}/partition={name}"
            for name, version in versions
        }

    def _write(
        self,
        df: DataFrame,
        retained_versions: dict[str, int],
        passthrough_df: DataFrame | None = None,
        **options: int,
    ) -> None:
        version = self.versions.next_number()
        folder = Folder(self.spark, f"{self.versions.path}/version={version}")
        if self.layout:
            # Rebalancing gives a small partition one file and splits a large one over many tasks.
            rebalanced_df = df.withColumn("partition", self.layout.partition).hint(
                "rebalance", "partition"
            )
            sorted_df = rebalanced_df.sortWithinPartitions(
                "partition", *self.layout.order
            )
            if passthrough_df is None:
                sorted_df.write.options(**COMPACT_WRITE_OPTIONS | options).partitionBy(
                    "partition"
                ).parquet(folder.path)
            else:
                with unsorted_writer(
                    sorted_df.union(
                        passthrough_df.select(*df.columns, self.layout.partition)
                    )
                ) as writer:
                    writer.options(**options).partitionBy("partition").parquet(
                        folder.path
                    )
        else:
            combined_df = (
                df
                if passthrough_df is None
                else df.union(passthrough_df.select(*df.columns))
            )
            combined_df.write.options(**COMPACT_WRITE_OPTIONS | options).parquet(
                f"{folder.path}/partition={DEFAULT_PARTITION}"
            )
        written_versions = dict.fromkeys(
            (name.removeprefix("partition=") for name in folder.names()), version
        )
        if unexpected_partitions := sorted(
            written_versions.keys() & retained_versions.keys()
        ):
            raise ValueError(
                f"Some rows belong in partitions that were not to be replaced: {', '.join(unexpected_partitions)}"
            )
        record = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "partitions": retained_versions | written_versions,
        }
        self.versions.commit(version, record)
        if self._on_change:
            self._on_change()
