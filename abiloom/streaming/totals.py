"""Streaming jobs that incrementally maintain keyed tables: counts, balances and the registry.

The output table is the state store. Each micro-batch is merged with the stored rows for its keys,
and only those rows are rewritten. Writes are tagged with the batch ID, so replays are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, pmod, xxhash64
from pyspark.sql.types import StructType

from abiloom.analytics import tokens
from abiloom.common.staging import materialize
from abiloom.common.tuning import run_concurrently
from abiloom.functions.times import parse_timestamp, utc_hour
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.operators.registry import (
    edits_to_candidates,
    entries_to_candidates,
    select_top_candidates,
)
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.keyed_table import KeyedTable
from abiloom.streaming.feeds import run_batches
from abiloom.streaming.history import History, HistoryBatch
from abiloom.streaming.matching import filter_new_logs

_COUNTS_SCHEMA = "hour_start timestamp_ltz, address string, event string, n_logs bigint"
_BALANCES_SCHEMA = "token string, account string, balance string, n_transfers bigint, last_block bigint"
_COUNT_KEY_COLUMNS = ["hour_start", "address", "event"]
_SECONDS_PER_PARTITION = 7 * 86_400
_NUM_BALANCE_PARTITIONS = 16
# Above this many edited keys, a key filter would match every registry file and prune nothing.
_MAX_FILTER_KEYS = 200


def open_counts(spark: SparkSession, out: str) -> History:
    """Open the output table of ``count_hourly``, partitioned by week."""
    week = expr(f"coalesce(unix_seconds(hour_start) DIV {_SECONDS_PER_PARTITION}, 0)")
    return History(
        spark,
        f"{out}/counts",
        StructType.fromDDL(_COUNTS_SCHEMA),
        week,
        _COUNT_KEY_COLUMNS,
    )


def open_balances(spark: SparkSession, out: str) -> History:
    """Open the output table of ``keep_balances``, hash-partitioned by token."""
    schema = StructType.fromDDL(_BALANCES_SCHEMA)
    partition = pmod(xxhash64("token"), _NUM_BALANCE_PARTITIONS)
    return History(spark, f"{out}/balances", schema, partition, ["token", "account"])


def count_hourly(
    logs: DataFrame, registry: DataFrame, out: str, every: str | None = None
) -> DataFrame:
    """Maintain the ``counts`` table of logs per UTC hour, contract and event, including late logs."""
    table = open_counts(logs.sparkSession, out)
    index = EventIndex.by_address(registry)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour = utc_hour(parse_timestamp("block_timestamp")).alias("hour_start")
        counts = (
            label_events(batch_df, index)
            .groupBy(hour, lower("address").alias("address"), "event")
            .agg(count("*").alias("n_logs"))
        )
        counts = materialize(counts)
        counts_batch = HistoryBatch(table, batch_id, near=counts)
        combined = counts.unionByName(counts_batch.earlier())
        counts_batch.append(
            combined.groupBy(_COUNT_KEY_COLUMNS).agg(F.sum("n_logs").alias("n_logs"))
        )

    run_batches(logs, process_batch, out, every)
    return table.read()


def keep_balances(logs: DataFrame, out: str, every: str | None = None) -> DataFrame:
    """Maintain the ``balances`` table, deduplicating transfers so each is applied exactly once."""
    spark = logs.sparkSession
    processed_table = History.by_block(
        spark, f"{out}/counted", logs.select(*CHAIN_ORDER).schema
    )
    table = open_balances(spark, out)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_batch = HistoryBatch(processed_table, batch_id, near=batch_df)
        new_transfers = tokens.extract_transfers(
            filter_new_logs(batch_df, processed_batch)
        )
        new_transfers = materialize(
            new_transfers.drop("transaction_hash", "block_timestamp")
        )
        affected_keys = new_transfers.selectExpr(
            "token", "explode(array(payer, payee)) AS account"
        )
        balances_batch = HistoryBatch(table, batch_id, near=affected_keys)
        run_concurrently(
            batch_df.sparkSession,
            lambda: balances_batch.append(
                tokens.compute_balances(new_transfers, opening=balances_batch.earlier())
            ),
            lambda: processed_batch.append(new_transfers),
        )

    run_batches(logs, process_batch, out, every)
    return table.read()


def keep_registry(
    edits: DataFrame, registry: DataFrame, out: str, every: str | None = None
) -> DataFrame:
    """Upsert edits into the ``registry`` table in event-time order, regardless of arrival order."""
    table = KeyedTable(edits.sparkSession, f"{out}/registry", ["abi_key"])
    table.create(lambda: entries_to_candidates(registry))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = edits_to_candidates(batch_df)
        edited_keys = candidates.select("abi_key").distinct()
        keys = [row.abi_key for row in edited_keys.take(_MAX_FILTER_KEYS + 1)]
        key_filter = (
            col("abi_key").isin(keys) if len(keys) <= _MAX_FILTER_KEYS else None
        )
        existing = table.read_keys(edited_keys, bounds=key_filter)
        table.upsert(select_top_candidates(candidates.unionByName(existing)), batch_id)

    run_batches(edits, process_batch, out, every)
    return table.read().drop("claim")
