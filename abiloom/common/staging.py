"""Persist intermediate results so they survive executor loss, and collect metrics on them.

There are three ways to compute a DataFrame once and reuse it:

- ``materialize`` takes a reliable checkpoint. It is fastest for results that are read in full.
- ``save_step`` writes Parquet, giving downstream steps accurate size statistics and column pruning.
- ``cached`` persists on the executors, for results that are cheap to recompute if lost.

The first two write under ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from abiloom.common.writing import save_table


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="abiloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path on shared storage."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def save_step(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back.

    Use this in loops: a checkpoint propagates its size estimate, which each later join multiplies.
    """
    return save_table(df, work_dir(df.sparkSession, "step"))


def materialize_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Write ``df`` as ``save_step`` does, but read it back in ``target_session``."""
    staging_dir = work_dir(df.sparkSession, "step")
    return target_session.read.schema(save_table(df, staging_dir).schema).parquet(
        staging_dir
    )


def run_with_metrics(
    df: DataFrame, action: Callable[[DataFrame], Any], **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Run one action on ``df`` and compute aggregates over its rows in the same pass.

    Returns the action's result and the values of the ``metrics`` by name.
    """
    observation = Observation()
    observed = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return action(observed), observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
