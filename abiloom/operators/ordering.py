"""Skew-resistant window operations over logs in chain order.

Partitioning a window by contract alone would sort a third of the chain in a single task. These
helpers split each key's history into block buckets (``span``), whose size is bounded by the chain's
gas limit. Windows run within buckets, and one summary row per bucket carries state between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    struct,
)

from abiloom.schema import CHAIN_ORDER

BLOCKS_PER_BUCKET = 1000


def position() -> Column:
    """Return a log's chain position as a sortable struct."""
    return struct(*CHAIN_ORDER)


def with_max_before(
    df: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` of the key's ``updates`` strictly before a row."""
    bucket_keys = [*keys, "span"]
    df = _with_block_bucket(df)
    updates = _with_block_bucket(updates).select(
        *bucket_keys, *CHAIN_ORDER, value.alias(output_col)
    )
    bucket_max = (
        df.select(*bucket_keys)
        .unionByName(updates.select(*bucket_keys, output_col), allowMissingColumns=True)
        .groupBy(*bucket_keys)
        .agg(F.max(output_col).alias(output_col))
    )
    bucket_window = Window.partitionBy(*keys).orderBy("span")
    prior_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max = bucket_max.withColumn(
        output_col, F.max(output_col).over(prior_buckets)
    ).filter(isnotnull(output_col))
    # The maximum from prior buckets has a null position and sorts first; updates lose ties to rows.
    row_window = Window.partitionBy(*bucket_keys).orderBy(
        *CHAIN_ORDER, desc_nulls_last("is_row")
    )
    return (
        df.withColumn("is_row", lit(True))
        .unionByName(updates, allowMissingColumns=True)
        .unionByName(prior_max, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.max(output_col).over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .filter("is_row")
        .drop("is_row", "span")
    )


def asof_join(
    df: DataFrame, states: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the key's latest record in ``states`` strictly before each row, as a struct."""
    state = struct(*CHAIN_ORDER, *states.drop(*keys, *CHAIN_ORDER).columns)
    return with_max_before(df, states, keys, state, output_col)


def with_sequence(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based row ``number`` per key in chain order, and the ``next`` row's position."""
    bucket_keys = [*keys, "span"]
    df = _with_block_bucket(df).withColumn("position", position())
    bucket_window = Window.partitionBy(*keys).orderBy("span")
    bucket_stats = df.groupBy(*bucket_keys).agg(
        count("*").alias("size"), F.min("position").alias("start")
    )
    summary = struct(
        (F.sum("size").over(bucket_window) - col("size")).alias("earlier"),
        lead("start").over(bucket_window).alias("next"),
    )
    # A bucket's summary row has a null position, so it sorts before the bucket's data rows.
    row_window = Window.partitionBy(*bucket_keys).orderBy("position")
    bucket_summary = first("summary").over(row_window)
    summaries = bucket_stats.select(*bucket_keys, summary.alias("summary"))
    combined = df.unionByName(summaries, allowMissingColumns=True)
    sequenced = combined.withColumns(
        {
            "number": bucket_summary["earlier"] + row_number().over(row_window) - 1,
            "next": coalesce(lead("position").over(row_window), bucket_summary["next"]),
        }
    )
    return sequenced.filter(isnull("summary")).drop("span", "position", "summary")


def _with_block_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("span", expr(f"block_number DIV {BLOCKS_PER_BUCKET}"))
