"""The history of upgradeable proxies, rebuilt from their own upgrade logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    inline,
    isnotnull,
    lower,
    struct,
    transform,
    when,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize
from abiloom.common.tuning import run_concurrently
from abiloom.functions.times import parse_timestamp
from abiloom.operators.catalogue import non_anonymous_events, with_events
from abiloom.operators.decoding import decode_logs
from abiloom.operators.labelling import EventIndex, bind_abi, with_definition_id
from abiloom.operators.logs import deduplicate_logs
from abiloom.operators.ordering import asof_join, with_sequence
from abiloom.operators.registry import get_address_abis
from abiloom.operators.typed import decode_event
from abiloom.schema import CHAIN_ORDER

UPGRADED = "Upgraded(address indexed implementation)"


def extract_upgrades(logs: DataFrame) -> DataFrame:
    """Return the distinct upgrade events, materialized so that the logs are scanned only once."""
    upgrades = decode_event(logs, UPGRADED).select(
        *CHAIN_ORDER,
        lower("address").alias("proxy"),
        "args.implementation",
        "block_timestamp"
    )
    return materialize(upgrades.distinct())


def build_upgrade_history(upgrades: DataFrame) -> DataFrame:
    """Return each proxy's numbered versions, with the block and log index range each was active."""
    return with_sequence(upgrades, ["proxy"]).select(
        "proxy",
        col("number").alias("version"),
        "implementation",
        col("block_number").alias("from_block"),
        col("log_index").alias("from_log_index"),
        parse_timestamp("block_timestamp").alias("from_time"),
        col("next.block_number").alias("to_block"),
        col("next.log_index").alias("to_log_index"),
    )


def decode_by_effective_abi(
    logs: DataFrame, upgrades: DataFrame, index: EventIndex
) -> DataFrame:
    """Decode each log of an upgraded proxy with the implementation that was active at the time.

    Events that this implementation doesn't declare fall back to the proxy's own ABI.
    """
    proxy_states = upgrades.select(
        col("proxy").alias("address"), *CHAIN_ORDER, "implementation"
    )
    proxies, decoding_index = run_concurrently(
        logs.sparkSession,
        lambda: Lookup(proxy_states.select("address").distinct(), ["address"]),
        lambda: index.for_decoding(into_tables=False),
    )
    logs = logs.select(
        *CHAIN_ORDER, lower("address").alias("address"), "topics", "data"
    )
    proxy_logs = deduplicate_logs(proxies.join(logs, "semi"))
    logs_with_state = materialize(
        asof_join(proxy_logs, proxy_states, ["address"], "state")
    )
    implementation = col("state.implementation")
    joined = with_definition_id(
        logs_with_state.withColumn("abi_key", implementation), decoding_index.routes
    )
    bound_logs = bind_abi(joined, when(isnotnull("definition_id"), implementation))
    decoded = decode_logs(bound_logs, index)
    return decoded.select(
        *CHAIN_ORDER, "address", implementation, "event", "arg_values"
    )


def diff_upgrade_events(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the events added or removed by each upgrade whose old and new ABIs are both usable."""
    transitions = (
        history.selectExpr(
            "proxy",
            "stack(2, version, implementation, NULL, version + 1, NULL, implementation)"
            " AS (version, newer, older)",
        )
        .groupBy("proxy", "version")
        .agg(F.max("newer").alias("newer"), F.max("older").alias("older"))
        .filter("newer != older")
    )
    usable_abis = with_events(get_address_abis(registry)).filter("n_entries > 0")
    events = transform(
        non_anonymous_events(), lambda e: struct(e.signature, e.indexed_flags)
    )
    events = array_distinct(events).cast(
        "array<struct<signature string, indexed_flags string>>"
    )
    event_sets = Lookup(
        usable_abis.select("abi_key", events.alias("events")), ["abi_key"]
    )
    for side in ("newer", "older"):
        transitions = event_sets.join(
            transitions.withColumnRenamed(side, "abi_key"), "inner"
        )
        transitions = transitions.drop("abi_key").withColumnRenamed("events", side)
    changes = transitions.selectExpr(
        "proxy",
        "version",
        "stack(2, 'added', array_except(newer, older), 'removed', array_except(older, newer))"
        " AS (change, events)",
    )
    return changes.select("proxy", "version", inline("events"), "change")
