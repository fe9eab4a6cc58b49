"""Idempotent writers: rerunning a job overwrites its earlier output instead of duplicating it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import lit


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows by ``columns`` before a partitioned write.

    Adaptive query execution splits a skewed key (say, a third of all rows) across many tasks, and a
    rare key doesn't produce a small file in every task.
    """
    return df.hint("rebalance", *columns)


def overwrite_writer(
    df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites existing output and writes a ``_SUCCESS`` marker."""
    return (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def batch_append_writer(
    df: DataFrame,
    batch_id: int,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrameWriter:
    """Return a writer that adds a ``batch=N`` subpartition to each partition. Reruns overwrite it."""
    batch_df = df.withColumn("batch", lit(batch_id))
    partition_cols = [*partition_by, "batch"]
    writer = overwrite_writer(
        (
            batch_df.sortWithinPartitions(*partition_cols, *sort_by)
            if sort_by
            else batch_df
        ),
        partition_cols,
    )
    return writer.option("partitionOverwriteMode", "dynamic")


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``."""
    overwrite_writer(df, partition_by).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved_df.select(df.columns) if partition_by else saved_df
