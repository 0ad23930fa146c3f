"""Helpers for checkpointing between the steps of a long job and sizing its shuffles."""

from pyspark.sql import DataFrame

from fleetmeter.operators.lineage import materialize


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to a reliable checkpoint and let Spark release its upstream shuffle files immediately.

    A job that shuffles the corpus in several steps then needs disk space for the largest step, not for their sum.
    """
    # Use a separate DataFrame so that `df` never references the released shuffle files.
    step_df = df.select("*")
    checkpointed_df = materialize(step_df)
    # This cleans up only the completed shuffles that the result was read from, not any that adaptive query
    # execution abandoned and that may still be running.
    step_df.rdd.cleanShuffleDependencies()
    return checkpointed_df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
