"""Jobs over the logs of every contract on the chain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from abiloom.common.staging import materialize
from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import clustered, save_table
from abiloom.operators.decoding import decode_failures, decode_logs
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.operators.proxies import (
    bind_through_proxies,
    resolve_implementations,
    filter_proxies,
)
from abiloom.plans.outputs import drop_decoded_payloads


def partition_by_event(
    labelled_logs: DataFrame, path: str, *leading_columns: str
) -> DataFrame:
    """Write logs partitioned by ``event``, so that reading one event scans only its own files.

    Event names in an ABI are arbitrary, so the partition directory ``event_key=...`` uses a
    sanitized prefix of the name followed by a hash of the full name.
    """
    prefix_sql = "regexp_replace(left(event, 64), '[^A-Za-z0-9_]', '_')"
    keyed_logs = labelled_logs.withColumn(
        "event_key", expr(f"{prefix_sql} || '_' || left(sha2(event, 256), 12)")
    )
    partition_columns = [*leading_columns, "event_key"]
    return save_table(
        clustered(keyed_logs, *partition_columns), path, partition_columns
    ).drop("event_key")


def label_chain(logs: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Label every log with its own contract's ABI and write ``labelled``, partitioned by event."""
    return partition_by_event(
        label_events(logs, EventIndex.by_address(registry)), f"{out}/labelled"
    )


def quarantine_failures(logs: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Write logs of known events that fail to decode to ``quarantine``, raw and with a reason."""
    return save_table(
        decode_failures(logs, EventIndex.by_address(registry)), f"{out}/quarantine"
    )


def decode_through_proxies(
    logs: DataFrame, registry: DataFrame, slots: DataFrame, beacons: DataFrame, out: str
) -> DataFrame:
    """Decode all logs, using for each proxy the ABI of its implementation in the snapshot.

    Writes ``outcomes/status=.../event_key=...``. The ``status=failed`` partition is the quarantine;
    logs that weren't decoded keep their raw data and topics.
    """

    def bind_proxy_abis() -> DataFrame:
        proxies = materialize(filter_proxies(resolve_implementations(slots, beacons)))
        return bind_through_proxies(logs, registry, proxies)

    index = EventIndex.by_address(registry)
    bound_logs, _ = run_concurrently(
        logs.sparkSession,
        bind_proxy_abis,
        lambda: index.for_decoding(into_tables=False),
    )
    outcomes = drop_decoded_payloads(decode_logs(bound_logs, index))
    return partition_by_event(outcomes, f"{out}/outcomes", "status")
