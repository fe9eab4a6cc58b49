"""Decode logs from any number of contracts and events in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    isnotnull,
    isnull,
    lower,
    map_from_arrays,
    posexplode,
    when,
)

from abiloom.common.tuning import with_column_evaluated_once
from abiloom.functions.hexes import checksummed_list
from abiloom.functions.payloads import decode_payload
from abiloom.operators.labelling import EventIndex, first_topic, with_event_layout
from abiloom.schema import CHAIN_ORDER, UNKNOWN

STATUSES = ("decoded", "unknown", "failed")


def decode_logs(
    logs: DataFrame,
    index: EventIndex,
    views: Sequence[str] = ("arg_values",),
    checksum: bool = False,
) -> DataFrame:
    """Label and decode every log, returning exactly one row per input row.

    Each log is matched to the last event in its ABI with the same topic hash and topic count. The
    result has ``event``, ``status`` (decoded, unknown or failed), the failure ``reason`` and the
    requested ``views`` of the arguments (see ``decode_payload``). The ``cells`` view also adds the
    target ``table``. ``checksum`` converts address arguments to EIP-55 checksum format.
    """
    labelled = with_event_layout(
        logs.drop("event"), index.for_decoding(into_tables="cells" in views)
    )
    has_event = isnotnull("event")
    decoded = apply_layouts(labelled, views, checksum, only=has_event)
    status = (
        when(~has_event, "unknown")
        .when(isnull("reason"), "decoded")
        .otherwise("failed")
    )
    return decoded.withColumn("status", status).fillna({"event": UNKNOWN})


def apply_layouts(
    logs: DataFrame,
    views: Sequence[str],
    checksum: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Decode each log, replacing ``layout`` with the failure ``reason`` and requested ``views``.

    These columns are null for rows that don't satisfy the optional ``only`` predicate. Checksumming
    adds a first pass that extracts each log's addresses, so only those are sent to Python workers.
    """
    checksum_column = "spellings" if checksum and views else None
    if checksum_column:
        logs = with_column_evaluated_once(
            logs, "lower_case", decode_payload(["addresses"])["addresses"]
        )
        checksum_map = map_from_arrays("lower_case", checksummed_list("lower_case"))
        logs = with_column_evaluated_once(logs, checksum_column, checksum_map)
    result = decode_payload(views, checksum_column)
    decoded = with_column_evaluated_once(
        logs, "outcome", result if only is None else when(only, result)
    )
    return decoded.select("*", "outcome.*").drop(
        "layout", "outcome", "lower_case", "spellings"
    )


def raise_on_failure(decoded: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing the job on the first log with a non-null ``reason``."""
    message = format_string(
        "log %d/%d does not fit its event: %s", *CHAIN_ORDER, "reason"
    )
    return decoded.filter(isnull(assert_true(isnull("reason"), message)))


def filter_by_status(decoded: DataFrame, status: str) -> DataFrame:
    """Return the logs with the given ``status``, one of ``STATUSES``."""
    return decoded.filter(col("status") == status)


def explode_arguments(
    logs: DataFrame, index: EventIndex, checksum: bool = False
) -> DataFrame:
    """Return one row per argument value of each decoded log, with its ``position`` and ``path``."""
    exploded = decode_logs(logs, index, ["arguments"], checksum).select(
        *CHAIN_ORDER,
        lower("address").alias("address"),
        "event",
        posexplode("arguments").alias("position", "argument"),
    )
    return exploded.select("*", "argument.*").drop("argument")


def decode_failures(logs: DataFrame, index: EventIndex) -> DataFrame:
    """Return the raw logs that match an event but fail to decode, with ``event`` and ``reason``."""
    failed = filter_by_status(decode_logs(logs, index, views=()), "failed")
    return failed.select(*logs.drop("event").columns, "event", "reason")


def decode_coverage(logs: DataFrame, index: EventIndex) -> DataFrame:
    """Count decoded, unknown and failed logs per contract, to help identify incorrect ABIs."""
    status = col("status")
    status_counts = (
        decode_logs(logs, index, views=())
        .groupBy(
            lower("address").alias("address"),
            status,
            when(status == "unknown", first_topic()).alias("unknown_topic"),
        )
        .count()
    )
    count_exprs = {
        name: F.sum(when(status == name, col("count")).otherwise(0))
        for name in STATUSES
    }
    return status_counts.groupBy("address").agg(
        F.sum("count").alias("n_logs"),
        *[count.alias(f"n_{name}") for name, count in count_exprs.items()],
        (count_exprs["decoded"] / F.sum("count")).alias("decoded_share"),
        F.count("unknown_topic").alias("n_unknown_topics"),
    )
