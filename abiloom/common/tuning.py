"""Performance helpers for cases where Spark's defaults are slow. None of them affects results."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from abiloom.common.folders import file_size

# On-disk bytes per core below which a table has too few row groups to keep all cores busy, and
# the minimum on-disk bytes that justify the overhead of an extra task.
_UNDER_SPLIT_BYTES = 32 << 20
_TASK_BYTES = 64 << 10
_FEW_FILES = 16


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated only once per row.

    Catalyst inlines a regular column's expression into every filter that references it. It does not
    inline generator output, and can still push down filters on the other columns.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a DataFrame backed by a few small files; return any other unchanged.

    Such files have one row group each, which Spark can't split, so most cores would stay idle.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if not 0 < len(files) <= min(cores // 2, _FEW_FILES):
        return df
    total_bytes = sum(file_size(spark, file) for file in files)
    num_partitions = min(cores, total_bytes // _TASK_BYTES)
    if total_bytes < cores * _UNDER_SPLIT_BYTES and 2 * len(files) <= num_partitions:
        return df.repartition(num_partitions, *keys)
    return df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs can use idle executors."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_isolated_session(
    spark: SparkSession, overrides: dict[str, object]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``overrides``, isolated from other jobs."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | overrides).items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can leave static configs in a running session; these can't be copied over.
            if key in overrides or error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, object]) -> Iterator[None]:
    """Temporarily override the session config for jobs that run inside the block."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
