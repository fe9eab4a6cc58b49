"""Token balances, flows, allowances and owners. Amounts are arbitrary-precision base-10 strings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lower,
    max_by,
    percentile_approx,
    row_number,
    size,
    struct,
    when,
    zeroifnull,
)

from abiloom.analytics.events import decode_distinct_events
from abiloom.common.staging import materialize, run_with_metrics
from abiloom.common.tuning import with_column_evaluated_once
from abiloom.functions import bigint
from abiloom.functions.times import utc_date
from abiloom.operators.logs import deduplicate_logs
from abiloom.operators.ordering import position
from abiloom.operators.typed import decode_event, decode_events
from abiloom.schema import CHAIN_ORDER, ZERO_ADDRESS

_PAYER_PAYEE_ARGS = "address indexed payer, address indexed payee"
TRANSFER_EVENT = f"Transfer({_PAYER_PAYEE_ARGS}, uint256 amount)"
NFT_TRANSFER_EVENT = f"Transfer({_PAYER_PAYEE_ARGS}, uint256 indexed token_id)"
TRANSFER_SINGLE_EVENT = f"TransferSingle(address indexed, {_PAYER_PAYEE_ARGS}, uint256 token_id, uint256 amount)"
TRANSFER_BATCH_EVENT = f"TransferBatch(address indexed, {_PAYER_PAYEE_ARGS}, uint256[] token_id, uint256[] amount)"
APPROVAL_EVENT = (
    "Approval(address indexed owner, address indexed spender, uint256 amount)"
)

UNLIMITED_ALLOWANCE = str(2**256 - 1)


def extract_transfers(logs: DataFrame) -> DataFrame:
    """Decode and deduplicate fungible token transfers, with the contract address as ``token``."""
    return decode_distinct_events(logs, TRANSFER_EVENT, "token")


def extract_nft_transfers(logs: DataFrame) -> DataFrame:
    """Decode and deduplicate NFT transfers.

    They have the same signature hash as fungible token transfers, but have 4 topics.
    """
    return decode_distinct_events(logs, NFT_TRANSFER_EVENT, "contract")


def to_ledger_entries(transfers: DataFrame) -> DataFrame:
    """Split each transfer into credit and debit entries with an ``account`` and signed ``change``.

    ``counted`` is false on the debit entry of a self-transfer, so that it is only counted once.
    """
    entries_sql = "stack(2, payee, gain, true, payer, loss, payer != payee) AS (account, change, counted)"
    return (
        with_column_evaluated_once(transfers, "gain", bigint.to_limbs("amount"))
        .withColumn("loss", bigint.negate("gain"))
        .selectExpr(*transfers.columns, entries_sql)
    )


def to_holder_entries(transfers: DataFrame) -> DataFrame:
    """Return ledger entries excluding the zero address, which only represents mints and burns."""
    return to_ledger_entries(transfers).filter(col("account") != ZERO_ADDRESS)


def compute_balances(
    transfers: DataFrame, opening: DataFrame | None = None
) -> DataFrame:
    """Compute the amount received minus the amount sent per token and account.

    Balances can be negative if the transfer history is incomplete. To update incrementally, pass
    the result for earlier transfers as ``opening``.
    """
    changes = to_holder_entries(transfers).selectExpr(
        "token",
        "account",
        "change",
        "bigint(counted) AS n_transfers",
        "block_number AS last_block",
    )
    if opening is not None:
        opening_entries = with_column_evaluated_once(
            opening, "change", bigint.to_limbs("balance")
        )
        changes = changes.unionByName(opening_entries.drop("balance"))
    totals = changes.groupBy("token", "account").agg(
        bigint.total("change").alias("balance"),
        F.sum("n_transfers").alias("n_transfers"),
        F.max("last_block").alias("last_block"),
    )
    return _totals_to_text(totals, "balance")


def balance_history(transfers: DataFrame) -> DataFrame:
    """Compute the net change and closing balance per token, account and active UTC day."""
    running_window = "PARTITION BY token, account ORDER BY block_date"
    history = (
        to_holder_entries(_with_block_date(transfers))
        .groupBy("token", "account", "block_date")
        .agg(bigint.total("change").alias("net_change"))
        .withColumn("closing_balance", bigint.total("net_change", over=running_window))
    )
    return _totals_to_text(history, "net_change", "closing_balance")


def top_holders(balances: DataFrame, k: int = 10) -> DataFrame:
    """Return each token's top ``k`` holders and their share of all positive balances.

    Each task keeps only its local top ``k`` per token before the shuffle.
    """
    is_positive = ~col("balance").startswith("-") & (col("balance") != "0")
    holders = materialize(balances.select("token", "account", "balance")).filter(
        is_positive
    )
    approx_balance = col("balance").cast("double")
    totals = holders.groupBy("token").agg(
        F.sum(approx_balance).alias("held"), count("*").alias("n_holders")
    )
    rank_window = Window.partitionBy("token").orderBy(
        *bigint.numeric_desc_sort_keys("balance"), "account"
    )
    top_k = holders.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= k
    )
    return top_k.join(totals, "token").select(
        "token",
        "place",
        "account",
        "balance",
        (approx_balance / col("held")).alias("share"),
        "n_holders",
    )


def daily_flows(transfers: DataFrame) -> DataFrame:
    """Compute volume, mints, burns and cumulative supply change per token and UTC day."""
    sum_columns = ("volume", "minted", "burned")
    running_window = "PARTITION BY token ORDER BY block_date"
    daily_totals = (
        with_column_evaluated_once(
            _with_block_date(transfers), "volume", bigint.to_limbs("amount")
        )
        .withColumn("minted", when(col("payer") == ZERO_ADDRESS, col("volume")))
        .withColumn("burned", when(col("payee") == ZERO_ADDRESS, col("volume")))
        .groupBy("token", "block_date")
        .agg(
            count("*").alias("n_transfers"),
            *[bigint.total(name).alias(name) for name in sum_columns],
        )
        .withColumn("supply_change", bigint.difference("minted", "burned"))
        .withColumn("supply_change", bigint.total("supply_change", over=running_window))
    )
    return _totals_to_text(daily_totals, *sum_columns, "supply_change")


def sender_net_flows(transfers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the sender's net balance change per transaction and token."""
    net_flows = (
        to_ledger_entries(transfers)
        .groupBy("transaction_hash", "token", col("account").alias("msg_sender"))
        .agg(
            bigint.total("change").alias("net_amount"),
            count_if("counted").alias("n_transfers"),
        )
    )
    is_sender = expr("transaction_hash = hash AND msg_sender = from_address")
    return _totals_to_text(
        net_flows.join(transactions, is_sender).select(net_flows.columns), "net_amount"
    )


def open_allowances(logs: DataFrame) -> DataFrame:
    """Return the latest approval per token, owner and spender, unless its amount is zero."""
    latest_approvals = (
        decode_event(logs, APPROVAL_EVENT)
        .select(*CHAIN_ORDER, lower("address").alias("token"), "args.*")
        .groupBy("token", "owner", "spender")
        .agg(F.max(struct(*CHAIN_ORDER, "amount")).alias("last"))
        .select("token", "owner", "spender", "last.*")
    )
    is_unlimited = (col("amount") == UNLIMITED_ALLOWANCE).alias("unlimited")
    active_approvals = latest_approvals.filter(col("amount") != "0")
    return active_approvals.select(
        "token", "owner", "spender", "amount", is_unlimited, *CHAIN_ORDER
    )


def nft_owners(nft_transfers: DataFrame) -> DataFrame:
    """Return the current owner (latest recipient) of each NFT, excluding burned tokens."""
    owners = nft_transfers.groupBy("contract", "token_id").agg(
        max_by("payee", position()).alias("owner"),
        F.max("block_number").alias("since_block"),
        count("*").alias("n_transfers"),
    )
    return owners.filter(col("owner") != ZERO_ADDRESS)


def multi_token_balances(logs: DataFrame) -> DataFrame:
    """Compute non-zero balances in multi-token (ERC-1155) contracts.

    Batches whose ``token_id`` and ``amount`` arrays differ in length are ignored.
    """
    batches = decode_events(
        logs, single=TRANSFER_SINGLE_EVENT, batch=TRANSFER_BATCH_EVENT
    ).select(
        *CHAIN_ORDER,
        lower("address").alias("contract"),
        coalesce("batch.payer", "single.payer").alias("payer"),
        coalesce("batch.payee", "single.payee").alias("payee"),
        coalesce("batch.token_id", array("single.token_id")).alias("token_id"),
        coalesce("batch.amount", array("single.amount")).alias("amount"),
    )
    transfers = (
        deduplicate_logs(batches)
        .filter(size("token_id") == size("amount"))
        .select("contract", "payer", "payee", inline(arrays_zip("token_id", "amount")))
    )
    balances = (
        to_holder_entries(transfers)
        .groupBy("contract", "token_id", "account")
        .agg(bigint.total("change").alias("balance"))
    )
    return with_column_evaluated_once(
        balances, "balance", bigint.to_text("balance")
    ).filter("balance != '0'")


def amount_quantiles(transfers: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate the p50, p90 and p99 transfer amounts per token using mergeable sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy
    )
    return transfers.groupBy("token").agg(
        count("*").alias("n_transfers"),
        *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def heavy_hitter_accounts(transfers: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return accounts that make up at least ``1 / one_in`` of all payer and payee appearances.

    Exact counts are used because they are partially aggregated before the shuffle, whereas
    sketches from a hundred thousand tasks would all have to be merged in a single task.
    """
    accounts = transfers.select(explode(array("payer", "payee")).alias("account"))
    counts = accounts.filter(col("account") != ZERO_ADDRESS).groupBy("account").count()
    counts, metrics = run_with_metrics(
        counts, materialize, total=zeroifnull(F.sum("count"))
    )
    heavy_hitters = counts.filter(col("count") * one_in >= metrics["total"])
    return heavy_hitters.withColumnRenamed("count", "appearances")


def _with_block_date(transfers: DataFrame) -> DataFrame:
    return transfers.withColumn("block_date", utc_date("block_timestamp"))


def _totals_to_text(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: bigint.to_text(name) for name in columns})
