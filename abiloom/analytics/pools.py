"""Liquidity pool analytics: prices, trade sizes and sandwich attacks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    replace,
    signum,
    struct,
    try_divide,
)

from abiloom.analytics.events import decode_distinct_events
from abiloom.common.staging import materialize
from abiloom.functions import bigint
from abiloom.functions.times import utc_hour
from abiloom.operators.ordering import position, asof_join
from abiloom.operators.typed import decode_events
from abiloom.schema import CHAIN_ORDER

SWAPPED_EVENT = (
    "Swapped(address indexed trader, int256 amount0, int256 amount1, uint160 quote)"
)
RESERVES_EVENT = "Reserves(uint112 reserve0, uint112 reserve1)"


def extract_swaps(logs: DataFrame) -> DataFrame:
    """Return deduplicated swaps with their ``pool`` and signed amounts as exact decimal strings."""
    return decode_distinct_events(logs, SWAPPED_EVENT, "pool")


def price_candles(swaps: DataFrame) -> DataFrame:
    """Compute OHLC prices (amount1 per amount0) and exact volume per pool and UTC hour."""
    by_pool_hour = (
        swaps.filter("amount0 != '0' AND amount1 != '0'")
        .withColumn("price", try_divide(_abs_amount("amount1"), _abs_amount("amount0")))
        .withColumn("volume0", replace("amount0", lit("-")))
        .withColumn("volume0", bigint.to_limbs("volume0"))
        .groupBy("pool", utc_hour("block_timestamp").alias("hour_start"))
    )
    candles = by_pool_hour.agg(
        min_by("price", position()).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", position()).alias("close_price"),
        bigint.total("volume0").alias("volume0"),
        count("*").alias("n_swaps"),
    )
    return candles.withColumn("volume0", bigint.to_text("volume0"))


def swaps_with_reserves(logs: DataFrame) -> DataFrame:
    """Enrich each swap with its pool's last reported reserves and its size as a share of them."""
    events = decode_events(logs, swap=SWAPPED_EVENT, report=RESERVES_EVENT).select(
        *CHAIN_ORDER, lower("address").alias("pool"), "swap.amount0", "report.*"
    )
    # The as-of join reads each side twice, so materialize to avoid scanning the logs four times.
    events = materialize(events.distinct())
    enriched_swaps = asof_join(
        events.filter(isnotnull("amount0")).drop("reserve0", "reserve1"),
        events.filter(isnull("amount0")).drop("amount0"),
        ["pool"],
        "report",
    )
    return enriched_swaps.select(
        *CHAIN_ORDER,
        "pool",
        "amount0",
        col("report.reserve0").cast("string").alias("reserve0"),
        col("report.reserve1").cast("string").alias("reserve1"),
        (col("block_number") - col("report.block_number")).alias("blocks_since"),
        try_divide(_abs_amount("amount0"), _abs_amount("report.reserve0")).alias(
            "pool_share"
        ),
    )


def detect_sandwich_attacks(swaps: DataFrame) -> DataFrame:
    """Find swaps that another trader immediately front-ran and back-ran in the same block.

    The window is partitioned by pool and block, so the block gas limit bounds partition size.
    """
    side = signum(col("amount0").cast("double")).alias("side")
    swap = struct("log_index", "transaction_hash", "trader", side)
    block_window = Window.partitionBy("pool", "block_number").orderBy(
        "middle.log_index"
    )
    triples = swaps.select("pool", "block_number", swap.alias("middle")).withColumns(
        {
            "front": lag("middle").over(block_window),
            "back": lead("middle").over(block_window),
        }
    )
    attacks = triples.filter(
        """front.trader = back.trader AND middle.trader != front.trader
        AND middle.side != 0 AND front.side = middle.side AND back.side = -middle.side
        AND front.transaction_hash != back.transaction_hash
        AND middle.transaction_hash NOT IN (front.transaction_hash, back.transaction_hash)"""
    )
    return attacks.selectExpr(
        "block_number",
        "middle.log_index AS victim_index",
        "pool",
        "front.trader AS attacker",
        "middle.trader AS victim",
        "front.log_index AS front_index",
        "back.log_index AS back_index",
    )


def _abs_amount(amount_col: str) -> Column:
    return F.abs(col(amount_col).cast("double"))
