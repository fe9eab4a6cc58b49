"""Streaming deduplication and stream-stream joins that tolerate arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from abiloom.common.folders import make_dir
from abiloom.common.staging import materialize
from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import overwrite_writer
from abiloom.operators.logs import deduplicate_logs
from abiloom.schema import CHAIN_ORDER
from abiloom.streaming.feeds import run_batches
from abiloom.streaming.history import History, HistoryBatch


def filter_new_logs(logs: DataFrame, history_batch: HistoryBatch) -> DataFrame:
    """Return the logs in a batch that no earlier batch has stored."""
    return logs.join(
        history_batch.earlier().select(*CHAIN_ORDER), list(CHAIN_ORDER), "anti"
    )


def store_once(logs: DataFrame, out: str, every: str | None = None) -> DataFrame:
    """Deduplicate an at-least-once stream into the ``logs`` table and return that table."""
    history = History.by_block(logs.sparkSession, f"{out}/logs", logs.schema)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_batch = HistoryBatch(history, batch_id, near=batch_df)
        history_batch.append(deduplicate_logs(filter_new_logs(batch_df, history_batch)))

    run_batches(logs, handle_batch, out, every)
    return history.read()


def pair_with_senders(
    logs: DataFrame, transactions: DataFrame, out: str, every: str | None = None
) -> DataFrame:
    """Append each log, with ``msg_sender``, to the ``paired`` table once its transaction arrives.

    Either side may arrive first. The ``waiting`` table holds the join state: all transactions, since
    a later log may need any of them, and logs that preceded their transaction. Returns ``paired``.
    """
    spark = logs.sparkSession
    senders = transactions.selectExpr(
        "hash AS transaction_hash", "block_number", "from_address AS msg_sender"
    )
    combined_stream = logs.unionByName(senders, allowMissingColumns=True)
    join_state = History.by_block(spark, f"{out}/waiting", combined_stream.schema)
    is_log = isnotnull("log_index")

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_batch = HistoryBatch(join_state, batch_id, near=batch_df)
        stored_matches = history_batch.earlier().join(
            batch_df, "transaction_hash", "semi"
        )
        previous_df = materialize(stored_matches.withColumn("is_new", lit(False)))
        candidates_df = batch_df.withColumn("is_new", lit(True)).unionByName(
            previous_df
        )
        known_senders = candidates_df.filter(~is_log).selectExpr(
            "transaction_hash", "msg_sender", "is_new AS new_tx"
        )
        matched_df = (
            candidates_df.filter(is_log)
            .drop("msg_sender")
            .join(known_senders, "transaction_hash")
        )
        matched_df = matched_df.filter("is_new OR new_tx").select(
            combined_stream.columns
        )
        unmatched_df = batch_df.filter(is_log).join(
            known_senders, "transaction_hash", "anti"
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: overwrite_writer(matched_df).parquet(
                f"{out}/paired/batch={batch_id}"
            ),
            lambda: history_batch.append(
                batch_df.filter(~is_log).unionByName(unmatched_df)
            ),
        )

    run_batches(combined_stream, handle_batch, out, every)
    return (
        spark.read.schema(combined_stream.schema)
        .parquet(make_dir(spark, f"{out}/paired"))
        .drop("batch")
    )
