"""Decode logs as they arrive and append them to their event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from abiloom.common.tuning import run_concurrently
from abiloom.operators.decoding import decode_logs
from abiloom.operators.labelling import EventIndex, bind_abi, drop_unknown
from abiloom.operators.logs import (
    build_watch_list,
    resolve_watched_abis,
    filter_watched_logs,
    with_optional_sender,
)
from abiloom.plans.outputs import TABLE_VIEWS, read_outcomes, store_decoded
from abiloom.sources import csv_logs
from abiloom.streaming.feeds import create_file_stream_reader, run_batches
from abiloom.streaming.labelling import LABELLED_CSV_COLUMNS


def decode_incremental(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    abi_key: str,
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
    checksum: bool = False,
) -> DataFrame:
    """Decode labelled CSV with a single ABI in micro-batches (stage two for large CSV archives).

    Each batch is appended to one CSV table per event. Returns the outcomes for logs of known events.
    """
    index = EventIndex.shared(registry, abi_key)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = bind_abi(csv_logs.cast_logs(drop_unknown(batch_df)), abi_key)
        store_decoded(
            decode_logs(labelled_df, index, TABLE_VIEWS, checksum),
            out,
            lit(abi_key),
            batch_id,
        )

    schema = csv_logs.string_schema_from_header(
        spark, source, if_empty=LABELLED_CSV_COLUMNS
    )
    options = csv_logs.read_options(line_breaks=False)
    reader = (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .options(**options)
    )
    run_batches(with_optional_sender(reader.csv(source)), handle_batch, out, every)
    return read_outcomes(spark, out)


def decode_watched(
    logs: DataFrame,
    watched: DataFrame,
    registry: DataFrame,
    out: str,
    every: str | None = None,
    checksum: bool = False,
) -> DataFrame:
    """Append streamed logs of the watched contracts to one CSV table per contract and event.

    ``msg_sender`` is empty unless the stream provides it. Returns the decoding outcomes.
    """
    index = EventIndex(resolve_watched_abis(watched, registry))
    watch_list, _ = run_concurrently(
        logs.sparkSession,
        lambda: build_watch_list(watched),
        lambda: index.for_decoding(into_tables=True),
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        contract_name = col("contract_name")
        watched_logs = bind_abi(
            filter_watched_logs(batch_df, watch_list), contract_name
        )
        store_decoded(
            decode_logs(watched_logs, index, TABLE_VIEWS, checksum),
            out,
            contract_name,
            batch_id,
        )

    run_batches(with_optional_sender(logs), handle_batch, out, every)
    return read_outcomes(logs.sparkSession, out)
