"""Contract usage metrics: daily activity, retention, active senders and event patterns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    size,
    sort_array,
    struct,
    trunc,
    unix_date,
    zeroifnull,
)

from abiloom.operators.columns import add_block_date
from abiloom.operators.decoding import decode_logs
from abiloom.operators.labelling import EventIndex
from abiloom.operators.logs import attach_sender, deduplicate_logs
from abiloom.schema import CHAIN_ORDER

# 2^13 registers give a standard error of about 1.2%; small counts are practically exact.
_SKETCH_BITS = 13
_LOGS_PER_CHUNK = 1024


def daily_activity(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Count logs, transactions and distinct senders per contract and UTC day.

    ``prior_week_mean`` is the mean daily log count over the preceding seven days.
    """
    by_transaction = _contract_interactions(deduplicate_logs(logs)).groupBy(
        "address", "block_date", "transaction_hash"
    )
    daily_counts = (
        attach_sender(
            by_transaction.agg(count("*").alias("logs")), transactions, "left"
        )
        .groupBy("address", "block_date")
        .agg(
            F.sum("logs").alias("n_logs"),
            count("*").alias("n_transactions"),
            count_distinct("msg_sender").alias("n_senders"),
        )
    )
    contract_window = Window.partitionBy("address").orderBy(unix_date("block_date"))
    prior_week_logs = F.sum("n_logs").over(contract_window.rangeBetween(-7, -1))
    return daily_counts.withColumn("prior_week_mean", zeroifnull(prior_week_logs) / 7)


def sender_retention(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute weekly retention per contract, with sender cohorts based on first active week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    cohorts = (
        attach_sender(_contract_interactions(logs), transactions)
        .groupBy("address", "msg_sender")
        .agg(collect_set(trunc("block_date", "week")).alias("weeks"))
        .selectExpr(
            "address", "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy("address", "cohort_week", weeks_later)
        .agg(count("*").alias("n_senders"))
    )
    cohort_size = F.max("n_senders").over(Window.partitionBy("address", "cohort_week"))
    return cohorts.withColumn("retention", col("n_senders") / cohort_size)


def active_senders(logs: DataFrame, transactions: DataFrame) -> DataFrame:
    """Estimate distinct senders per contract and UTC day. Null keys mark totals over that key.

    Totals are unions of the daily HyperLogLog sketches, so the logs are scanned only once.
    """
    by_day = attach_sender(_contract_interactions(logs), transactions).groupBy(
        "address", "block_date"
    )
    sketches = by_day.agg(hll_sketch_agg("msg_sender", _SKETCH_BITS).alias("senders"))
    estimate = hll_sketch_estimate(hll_union_agg("senders"))
    return sketches.cube("address", "block_date").agg(estimate.alias("n_senders"))


def event_patterns(labelled_logs: DataFrame) -> DataFrame:
    """Count transactions per event sequence, collapsing consecutive repeats of an event.

    Repeats are collapsed per chunk of logs first, so a huge transaction is never collected in full.
    """
    chunk_id = expr(f"log_index DIV {_LOGS_PER_CHUNK}").alias("stretch")
    sorted_events = sort_array(collect_set(struct("log_index", "event")))["event"]
    merged_events = flatten(
        sort_array(collect_list(struct("stretch", "events")))["events"]
    )
    transactions = (
        labelled_logs.groupBy("transaction_hash", chunk_id)
        .agg(sorted_events.alias("events"))
        .withColumns({"logs": size("events"), "events": _collapse_runs("events")})
        .groupBy("transaction_hash")
        .agg(merged_events.alias("events"), F.sum("logs").alias("logs"))
    )
    return transactions.groupBy(
        array_join(_collapse_runs("events"), ">").alias("pattern")
    ).agg(
        count("*").alias("n_transactions"),
        F.sum("logs").alias("n_logs"),
        F.max("logs").alias("max_logs"),
    )


def address_mentions(logs: DataFrame, index: EventIndex) -> DataFrame:
    """Count, per account and event, the logs with that account in any argument, nested or not."""
    mentions = decode_logs(logs, index, ["addresses"]).selectExpr(
        *CHAIN_ORDER,
        "lower(address) AS address",
        "event",
        "explode(addresses) AS account",
    )
    return (
        mentions.distinct()
        .groupBy("account", "event")
        .agg(
            count("*").alias("n_logs"),
            count_distinct("address").alias("n_contracts"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )


def _contract_interactions(logs: DataFrame) -> DataFrame:
    address = lower("address").alias("address")
    return add_block_date(logs).select("transaction_hash", address, "block_date")


def _collapse_runs(events_col: str) -> Column:
    return expr(
        f"filter({events_col}, (event, i) -> NOT event <=> get({events_col}, i - 1))"
    )
