"""Backfills for the streaming jobs, which replay the stored tables as micro-batches.

Results are independent of arrival order, batch size and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from abiloom.common.staging import work_dir
from abiloom.common.tuning import run_concurrently
from abiloom.operators.columns import parse_block_time
from abiloom.operators.decoding import filter_by_status
from abiloom.queries.exports import restore_shards
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.tables import Tables
from abiloom.streaming import chain, decoding, labelling, matching, totals
from abiloom.streaming.feeds import compute_files_per_batch, replay_as_stream


def stream_label_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each shard exactly once as it arrives, and return the labelled table.

    Returns the same rows as ``label_export_shards``, each with its source file. Malformed lines are
    quarantined and don't fail the stream.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "stream")
    shards = restore_shards(tables)
    files_per_batch = compute_files_per_batch(spark, shards, "*/*")
    return labelling.label_shards(
        spark, shards, tables.registry, output_dir, files_per_batch
    )


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode incoming logs of the watched contracts and append them to their event tables.

    Returns one row per contract name and successfully decoded log row. Labelled logs that don't
    match their event definition are quarantined with a reason.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "stream")
    results = decoding.decode_watched(
        _replay_as_stream(tables.logs), tables.watched, tables.registry, output_dir
    )
    return filter_by_status(results, "decoded").selectExpr(
        "owner AS contract_name",
        "event",
        "blockNumber AS block_number",
        "logIndex AS log_index",
        "arg_values",
        "block_timestamp",
    )


def stream_decode_all_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming logs of all contracts to the typed tables of ``decode_all_contracts``.

    Updates the tables incrementally instead of rewriting them, and fills in each sender when its
    transaction arrives. Returns one row per table, with log and block statistics over all batches.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "stream")
    logs, transactions = run_concurrently(
        spark,
        lambda: _replay_as_stream(tables.logs),
        lambda: _replay_as_stream(tables.transactions),
    )
    return chain.decode_chain_incremental(
        logs, transactions, tables.registry, output_dir
    )


def stream_dedup_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once log stream and return the stored table.

    Duplicates are dropped no matter how late they arrive. Late logs that are new are always kept.
    """
    return matching.store_once(
        _replay_as_stream(Tables(spark, data_dir).logs), work_dir(spark, "stream")
    )


def stream_attach_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logs to their transactions, regardless of arrival order, and return the matched logs.

    Returns one row per log row whose transaction has arrived. Unmatched logs stay pending across
    restarts and never expire.
    """
    tables = Tables(spark, data_dir)
    logs, transactions = run_concurrently(
        spark,
        lambda: _replay_as_stream(tables.logs),
        lambda: _replay_as_stream(tables.transactions),
    )
    logs = parse_block_time(logs).select(
        *CHAIN_ORDER,
        lower("address").alias("address"),
        "transaction_hash",
        "block_timestamp"
    )
    return matching.pair_with_senders(
        logs, transactions, work_dir(spark, "stream")
    ).select(
        *CHAIN_ORDER, "address", "transaction_hash", "msg_sender", "block_timestamp"
    )


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update and return hourly log counts per contract and event.

    Returns one row per UTC hour, contract and event, including 'Unknown'. Late logs are counted by
    event time, and duplicates are counted every time they occur.
    """
    tables = Tables(spark, data_dir)
    return totals.count_hourly(
        _replay_as_stream(tables.logs), tables.registry, work_dir(spark, "stream")
    )


def stream_token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update and return exact token balances, handling late and duplicate logs.

    The result matches ``token_balances``. Each batch writes only the balances that it changes.
    """
    logs = _replay_as_stream(Tables(spark, data_dir).logs)
    return totals.keep_balances(logs, work_dir(spark, "stream")).drop("n_transfers")


def stream_abi_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return the registry, handling late, duplicate and out-of-order edits.

    Edits are applied in event-time order, so the result matches ``apply_abi_edits``.
    """
    tables = Tables(spark, data_dir)
    return totals.keep_registry(
        _replay_as_stream(tables.edits), tables.registry, work_dir(spark, "stream")
    )


def _replay_as_stream(df: DataFrame) -> DataFrame:
    return replay_as_stream(df, work_dir(df.sparkSession, "feed"))
