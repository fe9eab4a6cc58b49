"""Data quality checks for logs: completeness, referential integrity and export reconciliation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import run_with_metrics, save_step
from abiloom.functions.hexes import uniform_hex
from abiloom.schema import CHAIN_ORDER


def find_incomplete_blocks(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return blocks to reload because of log index gaps, duplicate logs or missing transactions."""
    row_counts = logs.groupBy(*CHAIN_ORDER, "transaction_hash").count()
    transaction_stats = row_counts.groupBy("block_number", "transaction_hash").agg(
        count("*").alias("logs"),
        F.sum("count").alias("rows"),
        F.max("log_index").alias("highest"),
    )
    hashes = transactions.select("hash")
    joined = transaction_stats.join(
        hashes, col("transaction_hash") == col("hash"), "left"
    )
    block_stats = joined.groupBy("block_number").agg(
        F.sum("logs").alias("n_logs"),
        (F.sum("rows") - F.sum("logs")).alias("n_repeats"),
        (F.max("highest") - F.sum("logs") + 1).alias("n_missing"),
        F.sum(when(isnull("hash"), col("logs")).otherwise(0)).alias("n_orphans"),
    )
    return block_stats.filter("n_repeats > 0 OR n_missing > 0 OR n_orphans > 0")


def reconcile_exports(
    exported: DataFrame, logs: DataFrame, file_order: Sequence[str]
) -> DataFrame:
    """Return logs that are only in an export, only in the warehouse, or differ between the two.

    A log is only reported as missing from a side if it is within that side's block range and, for an
    export, belongs to one of its contracts. Contents are compared by hash.
    """
    content = struct(
        lower("address").alias("address"), _content_hash().alias("exported")
    )
    deduplicated = (
        exported.groupBy("export_name", *CHAIN_ORDER)
        .agg(min_by(content, struct(*file_order)).alias("line"))
        .select("export_name", *CHAIN_ORDER, "line.*")
    )
    block = col("block_number")
    export_logs, bounds = run_with_metrics(
        deduplicated, save_step, lowest=F.min(block), highest=F.max(block)
    )
    # Literal bounds are pushed down to the scan, which skips warehouse blocks outside the range.
    logs_in_range = logs.filter(block.between(bounds["lowest"], bounds["highest"]))
    warehouse_range = logs.agg(_block_range()).scalar()
    return _find_extra_or_mismatched_logs(
        export_logs, logs_in_range, warehouse_range
    ).union(_find_missing_logs(export_logs, logs_in_range))


def _find_extra_or_mismatched_logs(
    export_logs: DataFrame, logs: DataFrame, warehouse_range: Column
) -> DataFrame:
    """Return exported logs that are missing from the warehouse or have different content there."""
    matched_logs = logs.join(export_logs, list(CHAIN_ORDER), "semi")
    stored_hashes = matched_logs.select(
        *CHAIN_ORDER, _content_hash().alias("stored")
    ).distinct()
    finding = when(col("stored") != col("exported"), "differs").when(
        isnull("stored") & _in_block_range(warehouse_range), "export_only"
    )
    return (
        export_logs.join(stored_hashes, list(CHAIN_ORDER), "left")
        .select("export_name", *CHAIN_ORDER, finding.alias("finding"))
        .filter(isnotnull("finding"))
    )


def _find_missing_logs(export_logs: DataFrame, logs: DataFrame) -> DataFrame:
    """Return warehouse logs missing from an export that covers their contract and block."""
    block_ranges = export_logs.groupBy("export_name").agg(
        _block_range().alias("blocks")
    )
    scopes = (
        export_logs.select("export_name", "address")
        .distinct()
        .join(block_ranges, "export_name")
    )
    scope = struct("export_name", "blocks")
    exports_by_address = scopes.groupBy("address").agg(
        collect_list(scope).alias("exports")
    )
    expected = (
        Lookup(exports_by_address, ["address"])
        .join(logs.select(*CHAIN_ORDER, lower("address").alias("address")), "inner")
        .select(*CHAIN_ORDER, inline("exports"))
        .filter(_in_block_range(col("blocks")))
    )
    join_keys = ["export_name", *CHAIN_ORDER]
    missing = expected.select(join_keys).distinct().join(export_logs, join_keys, "anti")
    return missing.withColumn("finding", lit("warehouse_only"))


def _content_hash() -> Column:
    content = struct(uniform_hex("block_hash").alias("block_hash"), "data", "topics")
    return sha2(lower(to_json(content, {"ignoreNullFields": "false"})), 256)


def _block_range() -> Column:
    return struct(
        F.min("block_number").alias("lowest"), F.max("block_number").alias("highest")
    )


def _in_block_range(bounds: Column) -> Column:
    return col("block_number").between(bounds["lowest"], bounds["highest"])
