"""Detect wash trading: groups of accounts that cycle the same assets to inflate volume.

A *lot* is one NFT, or a fungible token amount that stays roughly constant across transfers.
Tracking each lot yields transfer chains. When a chain returns to an account it has already visited,
the transfers in between have no net effect and are *circular*. Accounts connected by circular
transfers of one contract form a ring. Neither cycles nor rings have a size limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, min_by

from abiloom.analytics.networks import exclude_mints_and_burns
from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.operators.graphs import connected_components, resolve_link_chains
from abiloom.operators.logs import attach_sender
from abiloom.operators.ordering import position, asof_join, with_max_before
from abiloom.schema import CHAIN_ORDER

_TRANSFER_COLUMNS = ("contract", "payer", "payee", "transaction_hash", *CHAIN_ORDER)


def wash_trading_rings(
    transfers: DataFrame,
    nft_transfers: DataFrame,
    transactions: DataFrame,
    size_tolerance: float = 0.05,
    min_transfers: int = 3,
) -> DataFrame:
    """Return one row per ring member, with the ring's summary metrics.

    ``ring`` is the smallest member address. ``n_transfers`` and ``volume`` cover the circular
    transfers, and ``transfer_share`` is their fraction of all the contract's transfers. ``laps`` is
    transfers per member. Fewer ``n_senders`` than ``n_accounts`` suggests that one party controls
    several accounts. Rings with fewer than ``min_transfers`` are dropped, since a single payment
    and its refund are not wash trading.
    """
    lot_transfers = save_step(
        _assign_lots(
            exclude_mints_and_burns(transfers), exclude_mints_and_burns(nft_transfers)
        )
    )
    circular = attach_sender(
        detect_circular_transfers(lot_transfers, size_tolerance), transactions, "left"
    )
    circular = save_step(
        circular.selectExpr(
            "*", "contract || payer AS source", "contract || payee AS target"
        )
    )
    labels = connected_components(circular.select("source", "target"))
    # Every account in a cycle pays at least once, so joining on the payer covers the whole ring.
    ring_transfers = circular.join(labels, col("source") == col("node"))
    contract_counts = (
        lot_transfers.filter(col("lot") != "any").groupBy("contract").count()
    )
    rings = (
        ring_transfers.groupBy("contract", "label")
        .agg(
            F.min("payer").alias("ring"),
            count_distinct("payer").alias("n_accounts"),
            count_distinct("msg_sender").alias("n_senders"),
            count("*").alias("n_transfers"),
            F.sum("size").alias("volume"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .filter(col("n_transfers") >= min_transfers)
        .join(contract_counts, "contract")
        .withColumn("laps", col("n_transfers") / col("n_accounts"))
        .withColumn("transfer_share", col("n_transfers") / col("count"))
    )
    members = ring_transfers.select("label", col("payer").alias("account")).distinct()
    metric_columns = rings.drop("contract", "label", "ring", "count").columns
    ring_members = Lookup(rings, ["label"]).join(members, "inner")
    return ring_members.select("contract", "ring", "account", *metric_columns)


def detect_circular_transfers(
    lot_transfers: DataFrame, size_tolerance: float
) -> DataFrame:
    """Return the transfers from when a lot leaves an account until it returns to that account."""
    chained = save_step(_build_transfer_chains(lot_transfers, size_tolerance))
    visits = chained.withColumn("at", position()).selectExpr(
        "chain",
        "stack(2, payer, at, NULL, payee, NULL, at) AS (account, paid, received)",
    )
    # Start each cycle just before its outgoing transfer, so that transfer is included.
    cycles = (
        visits.groupBy("chain", "account")
        .agg(F.min("paid").alias("gone"), F.max("received").alias("back"))
        .filter("back > gone")
        .selectExpr(
            "chain", "gone.block_number", "gone.log_index - 1 AS log_index", "back"
        )
    )
    with_cycle_end = with_max_before(
        chained, cycles, ["chain"], col("back"), "open_until"
    )
    return (
        with_cycle_end.filter(position() <= col("open_until"))
        .select(*_TRANSFER_COLUMNS, "size")
        .distinct()
    )


def _assign_lots(transfers: DataFrame, nft_transfers: DataFrame) -> DataFrame:
    """Return one row per transfer and candidate lot.

    Fungible transfers are matched in two ways: by exact amount, which tolerates unrelated transfers
    in between, and by the payer's latest incoming transfer, which tolerates a fee at each hop.
    """
    fungible_lots = transfers.withColumnRenamed("token", "contract").selectExpr(
        *_TRANSFER_COLUMNS,
        "double(amount) AS size",
        "explode(array(amount, 'any')) AS lot"
    )
    nft_lots = nft_transfers.selectExpr(
        *_TRANSFER_COLUMNS, "1D AS size", "concat('#', token_id) AS lot"
    )
    return fungible_lots.unionByName(nft_lots).filter("payer != payee AND size > 0")


def _build_transfer_chains(
    lot_transfers: DataFrame, size_tolerance: float
) -> DataFrame:
    """Link successive transfers of a lot into chains, dropping transfers with no link.

    ``chain`` identifies the first transfer in each chain.
    """
    lot_transfers = lot_transfers.withColumn(
        "node", concat_ws("/", *CHAIN_ORDER, col("lot") == "any")
    )
    shared_columns = ["contract", "lot", *CHAIN_ORDER, "node", "size"]
    outgoing = lot_transfers.select(*shared_columns, col("payer").alias("holder"))
    incoming = lot_transfers.select(*shared_columns, col("payee").alias("holder"))
    links = (
        asof_join(outgoing, incoming, ["contract", "lot", "holder"], "got")
        .filter(
            F.abs(col("size") - col("got.size")) <= size_tolerance * col("got.size")
        )
        .groupBy(col("got.node").alias("target"))
        .agg(min_by("node", position()).alias("node"))
    )
    chain_members = resolve_link_chains(links).selectExpr(
        "explode(IF(hops = 1, array(node, end), array(node))) AS node", "end AS chain"
    )
    return lot_transfers.join(chain_members, "node").select(
        "chain", *_TRANSFER_COLUMNS, "size"
    )
