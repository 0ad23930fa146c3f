"""Checkpointing of intermediate results to shared storage, so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in spark.checkpoint.dir.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fleetmeter-")
    if current_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint so that downstream branches can reuse it without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame, **parquet_options: str | int) -> DataFrame:
    """Materialize `df` as Parquet in the checkpoint directory, giving Spark accurate size statistics.

    A checkpoint inherits Spark's size estimate. An iterative self-join squares that estimate on every
    iteration, until multiplying the estimates dominates query planning time.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
