"""Incrementally update the typed tables for the whole chain, handling late-arriving transactions.

A log without a sender is written to its table immediately, in a pending (``waiting``) lot for its
block range. When a sender arrives for such a lot, its few logs are rewritten to replace it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from abiloom.common.staging import materialize, save_step
from abiloom.operators.columns import parse_block_time
from abiloom.operators.decoding import filter_by_status
from abiloom.operators.labelling import EventIndex
from abiloom.operators.logs import attach_sender
from abiloom.plans import chain_tables
from abiloom.plans.chain_tables import RAW, SETTLED
from abiloom.streaming.feeds import run_batches
from abiloom.streaming.history import RANGE_BLOCKS, History, HistoryBatch

_PENDING_LOT_EXPR = f"concat('waiting', block_number DIV {RANGE_BLOCKS})"


def decode_chain_incremental(
    logs: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    out: str,
    every: str | None = None,
    checksum: bool = False,
) -> DataFrame:
    """Append streamed logs of all contracts to one typed Parquet table per event definition.

    If ``transactions`` is also a stream, a late sender is backfilled by the batch it arrives in. If
    it is a static table, the backfill runs at the start of the next run. Returns per-table totals.
    """
    spark = logs.sparkSession
    index = EventIndex.by_address(registry)
    senders = transactions.select("hash", "from_address", "block_number")
    if senders.isStreaming:
        history = History.by_block(spark, f"{out}/senders", senders.schema)
        stream = logs.unionByName(senders, allowMissingColumns=True)
    else:
        history, stream = None, logs
        _process_batch(
            spark.read.schema(logs.schema).parquet(),
            senders,
            senders,
            index,
            out,
            checksum,
        )

    def handle_batch(batch_df: DataFrame, batch: int) -> None:
        if chain_tables.open_catalogue(spark, out).has_batch(batch):
            return
        # This only affects the stream's cloned session. Hex hashes compress poorly with Snappy.
        batch_df.sparkSession.conf.set("spark.sql.parquet.compression.codec", "zstd")
        if history:
            history_batch = HistoryBatch(history, batch, near=batch_df)
            late_senders = batch_df.filter(isnotnull("hash")).select(senders.columns)
            history_batch.append(late_senders)
            known_senders = late_senders.unionByName(history_batch.earlier())
        else:
            min_block, max_block = batch_df.agg(
                F.min("block_number"), F.max("block_number")
            ).first()
            late_senders = senders.limit(0)
            known_senders = senders.filter(
                col("block_number").between(min_block, max_block)
            )
        new_logs = batch_df.filter(isnotnull("log_index")).select(logs.columns)
        _process_batch(
            new_logs, known_senders, late_senders, index, out, checksum, batch
        )

    run_batches(stream, handle_batch, out, every)
    return chain_tables.table_totals(chain_tables.open_catalogue(spark, out).read())


def _process_batch(
    logs: DataFrame,
    known_senders: DataFrame,
    late_senders: DataFrame,
    index: EventIndex,
    out: str,
    checksum: bool,
    batch: int | None = None,
) -> None:
    """Append ``logs`` joined to ``known_senders``; backfill pending logs from ``late_senders``."""
    catalogue = chain_tables.open_catalogue(logs.sparkSession, out)
    candidate_lots = late_senders.selectExpr(f"{_PENDING_LOT_EXPR} AS lot").distinct()
    partitions = materialize(
        chain_tables.filter_active_partitions(catalogue.read()).join(
            candidate_lots, "lot", "semi"
        )
    )
    pending_logs = chain_tables.read_stored_logs(
        filter_by_status(partitions, RAW)
    ).drop("msg_sender")
    pending_logs = save_step(attach_sender(pending_logs, late_senders, "left"))
    matched_lots = materialize(
        pending_logs.filter(isnotnull("msg_sender")).select("lot").distinct()
    )
    if batch is None and matched_lots.isEmpty():
        return
    new_logs = attach_sender(parse_block_time(logs), known_senders, "left").withColumn(
        "origin", lit("feed")
    )
    output_df = new_logs.unionByName(
        pending_logs.join(matched_lots, "lot", "semi").drop("lot")
    )
    output_df = output_df.withColumn(
        "lot", expr(f"IF(msg_sender IS NULL, {_PENDING_LOT_EXPR}, '{SETTLED}')")
    )
    new_partitions = chain_tables.write_pieces(
        save_step(output_df), None, index, out, checksum
    )
    catalogue.upsert(
        chain_tables.in_place_of(
            partitions.join(matched_lots, "lot", "semi"), new_partitions
        ),
        batch,
    )
