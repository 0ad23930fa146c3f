"""Shared logic for starting and resuming streaming jobs, and backfilling them from a stored table.

Duplicates and late trips can arrive arbitrarily late and must still be handled, so the jobs set no watermark.
State is kept on disk rather than on the heap: in RocksDB, as two entries of about forty bytes per trip, or in a
Parquet log. Every sink is idempotent, so reprocessing a micro-batch after a crash does not change the result.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetmeter.sources.schemas import TABLE_SCHEMAS
from fleetmeter.sources.tables import read_table, table_path
from fleetmeter.storage.folders import Folder
from fleetmeter.storage.parquet import COMPACT_WRITE_OPTIONS
from fleetmeter.storage.tables import monthly_layout
from fleetmeter.storage.warehouse import Warehouse

LIVE_LAYER = "live"
REPLAY_BATCHES = 3
_MAX_BATCH_FILES_PER_CORE = 16

# State partition size limits for a replay: each partition costs a commit per micro-batch and must fit an executor's disk.
_MIN_PARTITION_ROWS = 5_000
_MAX_PARTITION_ROWS = 50_000_000

# A file sink ignores Parquet-specific options set on its writer. Each row group starts a new dictionary of taxi ids,
# so small row groups reset the dictionary before it fills up.
_SINK_DEFAULTS = {
    name: value for name, value in COMPACT_WRITE_OPTIONS.items() if "." in name
} | {"parquet.block.size": 32 << 20}

# By default Spark silently skips files that are a week older than the newest it has seen.
_FILE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress reports costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batching settings for a streaming job. None of them affects the result.

    With a trigger interval `every`, such as "1 minute", the job keeps running; otherwise it stops after processing
    the available files. `max_files` limits the files per micro-batch. `partitions` is the number of state
    partitions, which defaults to the cluster's core count and is fixed by Spark on the first run.
    """

    every: str | None = None
    max_files: int | None = None
    partitions: int | None = None


DEFAULT_TRIGGER = Pace()


def _create_stream_session(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Clone the session and add the state store and file sink settings, which Spark only reads from session config."""
    settings = _STATE_DEFAULTS | _SINK_DEFAULTS
    for name, value in spark.conf.getAll.items():
        # Keys without the "spark." prefix are Hadoop settings, such as file system credentials.
        if spark.conf.isModifiable(name) or not name.startswith("spark."):
            settings[name] = value
    session = spark.newSession()
    for name, value in {
        **settings,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        session.conf.set(name, value)
    return session


class StreamJob(ABC):
    """Base class for jobs that maintain live/<name> from incoming Parquet files with the schema of table `source`."""

    name: str
    source: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._appended: set[str] = set()

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return a writer, with its sink configured, for each of the job's queries over `stream`."""

    def result(self) -> DataFrame:
        """Return the output as of the latest completed micro-batch."""
        return self.warehouse.table(LIVE_LAYER, self.name).read()

    def start(
        self, input_dir: str, trigger_config: Pace = DEFAULT_TRIGGER
    ) -> list[StreamingQuery]:
        """Start the job on the files in `input_dir`, resuming from this warehouse's checkpoints if they exist."""
        session = _create_stream_session(
            self.spark,
            trigger_config.partitions or self.spark.sparkContext.defaultParallelism,
        )
        reader = session.readStream.schema(TABLE_SCHEMAS[self.source]).options(
            **_FILE_OPTIONS
        )
        if trigger_config.max_files:
            reader = reader.option("maxFilesPerTrigger", trigger_config.max_files)
        trigger_options = (
            {"processingTime": trigger_config.every}
            if trigger_config.every
            else {"availableNow": True}
        )
        checkpoint_dir = self.warehouse.path("_streams", self.name)
        return [
            writer.trigger(**trigger_options)
            .option("checkpointLocation", f"{checkpoint_dir}/{index}")
            .start()
            for index, writer in enumerate(self.writers(reader.parquet(str(input_dir))))
        ]

    def catch_up(
        self, input_dir: str, trigger_config: Pace = DEFAULT_TRIGGER
    ) -> DataFrame:
        """Start the job, await termination and return its output. If one query fails, the others are stopped."""
        queries = self.start(input_dir, trigger_config)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
                for name in self._appended:
                    self.spark.catalog.refreshTable(
                        self.warehouse.name(LIVE_LAYER, name)
                    )
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def replay(self, data_dir: str, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill the job from a data folder's source table in several micro-batches, however few files it has.

        Spark copies each new source file exactly once, split into smaller files, to the job's staging folder. That
        folder is fixed for the life of the checkpoint, so a later call ingests only the files added since.
        """
        row_count = read_table(self.spark, data_dir, self.source).count()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = max(
            min(num_cores, row_count // _MIN_PARTITION_ROWS + 1),
            math.ceil(row_count / _MAX_PARTITION_ROWS),
        )
        staging_folder = Folder(
            self.spark, self.warehouse.path("_streams", f"{self.name}_inbox")
        )
        staging_folder.create()
        # Use a glob pattern so that the source path can also be a single file.
        source_glob = (
            f"{table_path(data_dir, self.source).removesuffix('.parquet')}[.]parquet"
        )
        staging_query = (
            _create_stream_session(self.spark, num_partitions)
            .readStream.schema(TABLE_SCHEMAS[self.source])
            .options(**_FILE_OPTIONS)
            .parquet(source_glob)
            .writeStream.trigger(availableNow=True)
            .options(**COMPACT_WRITE_OPTIONS)
            .option(
                "maxRecordsPerFile", math.ceil(row_count / num_batches / num_partitions)
            )
            .option(
                "checkpointLocation",
                self.warehouse.path("_streams", f"{self.name}_intake"),
            )
            .start(staging_folder.path, "parquet")
        )
        try:
            staging_query.awaitTermination()
        finally:
            staging_query.stop()
        num_files = len(
            self.spark.read.schema(TABLE_SCHEMAS[self.source])
            .parquet(staging_folder.path)
            .inputFiles()
        )
        max_files = min(
            math.ceil(num_files / num_batches), num_cores * _MAX_BATCH_FILES_PER_CORE
        )
        return self.catch_up(
            staging_folder.path, Pace(max_files=max_files, partitions=num_partitions)
        )

    def _upserting(
        self, aggregated_df: DataFrame, time_column: str, *other_keys: str
    ) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregate's updated groups into the output, partitioned by month."""
        output_table = self.warehouse.table(
            LIVE_LAYER, self.name, monthly_layout(time_column)
        )
        key_columns = [time_column, *other_keys]
        return aggregated_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, _: output_table.upsert(batch_df, key_columns)
        )

    def _appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends a stream to the table live.<name> with exactly-once semantics."""
        output_folder = Folder(
            self.spark, f"{self.warehouse.path(LIVE_LAYER, name)}/files"
        )
        output_folder.create()
        self.warehouse.attach_files(LIVE_LAYER, name, output_folder.path, df.schema)
        self._appended.add(name)
        return (
            df.writeStream.format("parquet")
            .options(**COMPACT_WRITE_OPTIONS)
            .option("path", output_folder.path)
        )
