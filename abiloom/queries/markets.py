"""Queries for token, pool and transfer network analytics."""

from pyspark.sql import DataFrame, SparkSession

from abiloom.analytics import networks, pools, rings, tokens
from abiloom.sources.tables import Tables


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact net balance of every account in every token.

    One row per token and account, excluding the zero address. Logs are deduplicated. The log
    history may start after a token's first transfers, so a balance can be negative.
    """
    return tokens.compute_balances(_load_transfers(spark, data_dir))


def daily_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's daily net change and closing balance per token.

    One row per token, account and UTC day with a transfer. An account's last closing balance equals
    its balance in ``token_balances``.
    """
    return tokens.balance_history(_load_transfers(spark, data_dir))


def top_token_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holders of each token and their share of total holdings.

    Holders are accounts with a positive balance. They are ranked by exact balance, with ties broken
    by address.
    """
    return tokens.top_holders(token_balances(spark, data_dir), k=10)


def daily_token_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume, minted and burned amounts, and cumulative supply change per token.

    One row per token and UTC day with a transfer. Transfers from the zero address are mints and
    transfers to it are burns.
    """
    return tokens.daily_flows(_load_transfers(spark, data_dir))


def open_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active token allowances, flagging unlimited ones.

    One row per token, owner and spender whose latest approval is nonzero. Unlimited allowances put
    all of an owner's tokens at risk. Logs don't show how much of an allowance was spent.
    """
    return tokens.open_allowances(Tables(spark, data_dir).logs)


def collectible_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current owner of every NFT.

    One row per contract and token ID, excluding burned tokens. The owner is the payee of the latest
    transfer.
    """
    return tokens.nft_owners(tokens.extract_nft_transfers(Tables(spark, data_dir).logs))


def multi_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net balances in multi-token contracts from single and batch transfers.

    One row per contract, token ID and account with a nonzero balance. Batches whose ID and amount
    arrays differ in length are ignored.
    """
    return tokens.multi_token_balances(Tables(spark, data_dir).logs)


def sender_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net token flow of each transaction's sender.

    A trade may be routed through many intermediaries; this is the net effect on the sending
    account. One row per transaction and token that the sender paid or received.
    """
    tables = Tables(spark, data_dir)
    return tokens.sender_net_flows(
        tokens.extract_transfers(tables.spread_logs), tables.transactions
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the transfer amounts of each token.

    One row per token, with its exact transfer count and the approximate median, 90th and 99th
    percentile amounts in raw units.
    """
    return tokens.amount_quantiles(_load_transfers(spark, data_dir))


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.1% of all appearances in transfers.

    These are the exchanges and routers that skew every other analysis. Each transfer counts once
    for its payer and once for its payee; the zero address is excluded.
    """
    return tokens.heavy_hitter_accounts(_load_transfers(spark, data_dir), one_in=1000)


def pool_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly open, high, low, close and volume (OHLCV) candles per pool.

    A swap's price is ``abs(amount1 / amount0)`` in raw units. Swaps with a zero amount have no
    price and are excluded. Hours are in UTC.
    """
    return pools.price_candles(pools.extract_swaps(Tables(spark, data_dir).logs))


def swaps_with_prior_reserves(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each swap to its pool's most recently reported reserves.

    ``pool_share`` is the trade size relative to the pool. Reserves may be arbitrarily stale, and
    ``blocks_since`` gives their age. They are null before a pool's first report.
    """
    return pools.swaps_with_reserves(Tables(spark, data_dir).logs)


def sandwich_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swaps that another trader front-ran and back-ran in the same block.

    One row per victim swap: the middle of three consecutive swaps in a pool, from three distinct
    transactions, where one attacker trades in the same direction before it and in the opposite
    direction after it.
    """
    return pools.detect_sandwich_attacks(
        pools.extract_swaps(Tables(spark, data_dir).logs)
    )


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the token transfer graph.

    One row per account. Small components are isolated groups that never transact with the main
    network. Mints and burns don't create edges.
    """
    return networks.components(_load_transfers(spark, data_dir))


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by PageRank in the token transfer graph.

    One row per account. The damping factor is 0.85 and edges are weighted by transfer count.
    Scores sum to 1 and each is within 1% of its converged value.
    """
    return networks.account_ranks(_load_transfers(spark, data_dir))


def trace_watched_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts that tokens sent by the watched contracts could have reached.

    A path follows transfers of a single token in strictly increasing chain order. One row per token
    and reachable account, with the earliest transfer that reaches it.
    """
    tables = Tables(spark, data_dir)
    return networks.trace_funds(
        tokens.extract_transfers(tables.spread_logs), tables.watched
    )


def wash_trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts whose token or NFT transfers form cycles.

    One row per ring member, with the ring's transfers, volume and senders. Results need analyst
    review, since high-activity accounts also form cycles by chance.
    """
    tables = Tables(spark, data_dir)
    nft_transfers = tokens.extract_nft_transfers(tables.logs)
    return rings.wash_trading_rings(
        _load_transfers(spark, data_dir), nft_transfers, tables.transactions
    )


def _load_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.extract_transfers(Tables(spark, data_dir).spread_logs)
