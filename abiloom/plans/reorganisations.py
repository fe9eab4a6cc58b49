"""A store of raw and decoded logs that handles chain reorganisations (reorgs).

The store is a set of chain tables bucketed by block range (the ``lot`` column). A reorg rewrites
the partitions that span an orphaned block without that block's logs, writes the new logs as
separate partitions, and then commits both to the catalogue atomically.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize, save_step
from abiloom.operators.decoding import filter_by_status
from abiloom.operators.labelling import EventIndex
from abiloom.operators.logs import deduplicate_logs
from abiloom.plans.chain_tables import (
    RAW,
    filter_active_partitions,
    in_place_of,
    open_catalogue,
    read_stored_logs,
    table_totals,
    rewrite_without_blocks,
    write_pieces,
)
from abiloom.plans.outputs import report
from abiloom.schema import CHAIN_ORDER

BLOCKS_PER_LOT = 100_000


def create_store(
    logs: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    out: str,
    lot_blocks: int = BLOCKS_PER_LOT,
    checksum: bool = False,
) -> DataFrame:
    """Deduplicate logs and write them, raw and per event, to a store that supports reorgs.

    A smaller ``lot_blocks`` makes reorgs cheaper but produces more files. Returns ``table_totals``.
    """
    unique_logs = deduplicate_logs(logs, wide=True)
    unique_logs = unique_logs.withColumns(
        {"origin": lit("warehouse"), "lot": _lot_column(lot_blocks)}
    )
    partitions = write_pieces(
        unique_logs, transactions, EventIndex.by_address(registry), out, checksum
    )
    return table_totals(open_catalogue(logs.sparkSession, out).replace(partitions))


def apply_reorganisation(
    notices: DataFrame,
    fork_logs: DataFrame,
    registry: DataFrame,
    out: str,
    checksum: bool = False,
) -> DataFrame:
    """Replace the stored logs of orphaned blocks with those of the canonical blocks.

    A block's latest notice gives its canonical hash. Stored logs with a different hash are deleted,
    and fork logs with that hash are inserted unless already stored. Returns a report of the logs
    removed and added per block. Idempotent: reapplying the same notices returns an empty report.
    """
    catalogue = open_catalogue(notices.sparkSession, out)
    active_partitions = materialize(filter_active_partitions(catalogue.read()))
    lot = _lot_column(_get_lot_size(active_partitions))
    latest_hash = max_by("block_hash", struct("noticed_at", "notice_id")).alias(
        "final_hash"
    )
    canonical_hashes = Lookup(
        notices.groupBy("block_number").agg(latest_hash), ["block_number"]
    )
    affected_partitions = active_partitions.join(
        canonical_hashes.table.select(lot).distinct(), "lot", "semi"
    )

    is_canonical = expr("coalesce(block_hash = final_hash, true)")
    affected_logs = canonical_hashes.join(
        read_stored_logs(filter_by_status(affected_partitions, RAW))
    ).filter(isnotnull("final_hash"))
    orphaned_hash = when(~is_canonical, col("block_hash")).alias("block_hash")
    affected_logs = save_step(
        affected_logs.select(*CHAIN_ORDER, orphaned_hash, is_canonical.alias("stays"))
    )
    removed = affected_logs.filter("NOT stays")
    added = save_step(
        deduplicate_logs(canonical_hashes.join(fork_logs, "inner").filter(is_canonical))
        .join(affected_logs.filter("stays"), list(CHAIN_ORDER), "anti")
        .withColumns({"origin": lit("fork"), "lot": lot})
    )
    report_name = f"reorganisations/version={len(catalogue.versions())}"
    changes = report(_count_changes_by_block(removed, added), out, report_name)
    if not changes.isEmpty():
        removed_by_block = removed.groupBy(lot, "block_number", "block_hash")
        old_partitions, new_partitions = rewrite_without_blocks(
            active_partitions, removed_by_block.agg(count("*").alias("n_logs")), out
        )
        if not added.isEmpty():
            index = EventIndex.by_address(registry, wanted=added)
            new_partitions = new_partitions.unionByName(
                write_pieces(added, None, index, out, checksum)
            )
        catalogue.upsert(in_place_of(old_partitions, new_partitions))
    return changes


def read_store(spark: SparkSession, out: str) -> DataFrame:
    """Read a store's raw logs, each with its ``origin``: 'warehouse' or 'fork'."""
    return read_stored_logs(
        filter_by_status(open_catalogue(spark, out).read(), RAW)
    ).drop("lot")


def _lot_column(lot_blocks: int) -> Column:
    return expr(f"concat(block_number DIV {lot_blocks}, 'x', {lot_blocks}) AS lot")


def _get_lot_size(partitions: DataFrame) -> int:
    """Return the number of blocks per lot, parsed from the suffix of the ``lot`` values."""
    sizes = partitions.select(substring_index("lot", "x", -1)).distinct().take(2)
    if len(sizes) > 1 or not all(size.isdigit() for (size,) in sizes):
        raise ValueError("only the tables of create_store can be reorganised")
    return int(sizes[0][0]) if sizes else BLOCKS_PER_LOT


def _count_changes_by_block(removed: DataFrame, added: DataFrame) -> DataFrame:
    changes = removed.selectExpr("block_number", "false AS added").union(
        added.selectExpr("block_number", "true")
    )
    return changes.groupBy("block_number").agg(
        count_if(~col("added")).alias("n_removed"), count_if("added").alias("n_added")
    )
