"""Filter, combine and count raw logs, and enrich them with transaction context."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    lower,
    min_by,
    row_number,
    struct,
    xxhash64,
)

from abiloom.common.lookup import Lookup
from abiloom.operators.registry import get_address_abis
from abiloom.schema import CHAIN_ORDER

_TX_CONTEXT_COLUMNS = ("block_timestamp", "msg_sender")


def filter_contract(
    logs: DataFrame, addresses: Sequence[str], normalized: bool = False
) -> DataFrame:
    """Filter logs by contract address, ignoring case.

    If the table stores lowercase addresses, set ``normalized`` to enable predicate pushdown.
    """
    address_col = col("address") if normalized else lower("address")
    return logs.filter(address_col.isin([address.lower() for address in addresses]))


def build_watch_list(watched: DataFrame) -> Lookup:
    """Build a lookup from each watched address to its contract names."""
    by_address = watched.groupBy(lower("address").alias("watched_address"))
    names = by_address.agg(collect_list("contract_name").alias("contract_names"))
    return Lookup(names, ["watched_address"])


def filter_watched_logs(logs: DataFrame, names: Lookup) -> DataFrame:
    """Return logs of the contracts from ``build_watch_list``, once per ``contract_name``."""
    matched = names.join(logs.withColumn("watched_address", lower("address")), "inner")
    return matched.select(
        explode("contract_names").alias("contract_name"), *logs.columns
    )


def resolve_watched_abis(watched: DataFrame, registry: DataFrame) -> DataFrame:
    """Build a registry keyed by ``contract_name``, matching by keyword if set, else by address.

    A keyword that is missing from the registry doesn't fall back to the address.
    """
    has_keyword = coalesce("abi_keyword", lit("")) != ""
    by_keyword = watched.filter(has_keyword).withColumn("abi_key", col("abi_keyword"))
    by_address = watched.filter(~has_keyword).withColumn("abi_key", lower("address"))
    entries = by_keyword.join(registry, "abi_key").unionByName(
        by_address.join(get_address_abis(registry, wanted=watched), "abi_key")
    )
    return entries.select(col("contract_name").alias("abi_key"), "abi_json")


def deduplicate_logs(logs: DataFrame, wide: bool = False) -> DataFrame:
    """Deduplicate logs by chain position. Only the columns used downstream are shuffled.

    Set ``wide`` if rows are large and cheap to rescan: positions are then counted first, so that
    only duplicated logs are shuffled.
    """
    key_columns = list(CHAIN_ORDER)
    if wide:
        # Hash collisions are shuffled too, but dropDuplicates tells them apart by the full key.
        hashed = logs.withColumn("_position", xxhash64(*key_columns))
        counts = hashed.groupBy("_position").count()
        duplicates = Lookup(
            counts.filter("count > 1").select("_position"), ["_position"]
        )
        if duplicates.fits:
            deduplicated = duplicates.join(hashed, "semi").dropDuplicates(key_columns)
            return (
                duplicates.join(hashed, "anti")
                .unionByName(deduplicated)
                .drop("_position")
            )
    return logs.dropDuplicates(key_columns)


def union_logs(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def with_optional_sender(logs: DataFrame) -> DataFrame:
    """Add a null ``msg_sender`` column if it is missing."""
    if "msg_sender" in logs.columns:
        return logs
    return logs.withColumn("msg_sender", lit(None).cast("string"))


def attach_sender(
    logs: DataFrame, transactions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``msg_sender``. Logs with no matching transaction are dropped unless ``how`` is "left".

    Both sides are large, so the join has no hint; AQE handles skew from very large transactions.
    """
    senders = transactions.selectExpr(
        "hash AS transaction_hash", "from_address AS msg_sender"
    )
    return logs.join(senders, "transaction_hash", how).select(
        *logs.columns, "msg_sender"
    )


def get_tx_context(
    logs: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the timestamp and sender of each transaction's first log by ``order_by``.

    Null values are preserved. ``disputed`` flags transactions whose logs have conflicting values.
    """
    context = struct(*_TX_CONTEXT_COLUMNS)
    per_tx = logs.groupBy(*within, "transaction_hash").agg(
        min_by(context, struct(*order_by)).alias("context"),
        (F.min(context) != F.max(context)).alias("disputed"),
    )
    return per_tx.select(*within, "transaction_hash", "context.*", "disputed")


def attach_tx_context(logs: DataFrame, context: DataFrame) -> DataFrame:
    """Apply the timestamp and sender from ``get_tx_context`` to the logs it was computed from.

    Consistent logs already have these values, so only the few conflicting transactions are joined.
    """
    join_keys = context.drop(*_TX_CONTEXT_COLUMNS, "disputed").columns
    conflicts = context.filter("disputed").select(
        *join_keys, struct(*_TX_CONTEXT_COLUMNS).alias("context")
    )
    resolved = coalesce("context", struct(*_TX_CONTEXT_COLUMNS))
    joined = Lookup(conflicts, join_keys).join(logs)
    return joined.withColumns(
        {name: resolved[name] for name in _TX_CONTEXT_COLUMNS}
    ).select(logs.columns)


def infer_contract(
    logs: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the contract of the first log by ``order_by``, and count logs of other contracts."""
    contracts = logs.groupBy(*within, lower("address").alias("address")).agg(
        F.min(struct(*order_by)).alias("first"), count("*").alias("logs")
    )
    return contracts.groupBy(*within).agg(
        min_by("address", "first").alias("address"),
        F.sum("logs").alias("n_logs"),
        count("*").alias("n_addresses"),
        (F.sum("logs") - min_by("logs", "first")).alias("n_other_logs"),
    )


def event_counts(labelled_logs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count logs and contracts per event name; ``place`` ranks names by descending log count.

    The window runs over aggregates only: one small row per name, regardless of log volume.
    """
    counts = labelled_logs.groupBy(*within, "event").agg(
        count("*").alias("n_logs"),
        count_distinct(lower("address")).alias("n_contracts"),
    )
    rank_window = Window.partitionBy(*within).orderBy(desc("n_logs"), "event")
    return counts.withColumn("place", row_number().over(rank_window).cast("bigint"))
