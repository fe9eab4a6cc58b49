"""Recovery of logs that don't match a named event in their own contract's ABI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    inline,
    isnull,
    lower,
    min_by,
    size,
    sort_array,
    struct,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.functions.abi_entries import entry_to_layout
from abiloom.functions.hexes import is_address
from abiloom.operators.catalogue import (
    event_catalogue,
    non_anonymous_events,
    with_events,
)
from abiloom.operators.decoding import apply_layouts
from abiloom.operators.labelling import (
    EventIndex,
    first_topic,
    label_events,
    filter_unknown,
)
from abiloom.operators.registry import get_address_abis, filter_missing_abis
from abiloom.schema import CHAIN_ORDER


def match_candidate_events(
    logs: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    views: Sequence[str] = (),
) -> DataFrame:
    """Join logs to candidate events on ``join_keys`` and return one row per pair that decodes.

    ``candidates`` has the join keys, ``n_topics``, ``entry`` and any pass-through columns. A topic
    hash determines all types, so a key has at most one candidate per choice of indexed inputs.
    """
    join_keys = [*join_keys, "n_topics"]
    candidates = candidates.withColumn("layout", entry_to_layout()).drop("entry")
    candidates_by_key = candidates.groupBy(*join_keys).agg(
        collect_list(struct(*candidates.drop(*join_keys).columns)).alias("candidates")
    )
    keyed_logs = logs.withColumn("n_topics", array_size("topics"))
    joined = Lookup(candidates_by_key, join_keys).join(keyed_logs, "inner")
    exploded = joined.select(*logs.columns, inline("candidates"))
    return apply_layouts(exploded, views).filter(isnull("reason")).drop("reason")


def recover_unknown_logs(
    logs: DataFrame, index: EventIndex, directory: DataFrame
) -> DataFrame:
    """Decode each 'Unknown' log with the most common matching layout in a signature directory."""
    candidates = directory.drop("n_abis", "ambiguous")
    unknown_logs = _select_with_join_keys(filter_unknown(label_events(logs, index)))
    matches = match_candidate_events(
        unknown_logs, candidates, ["topic0"], ["arg_values"]
    )
    return matches.groupBy(*CHAIN_ORDER, "address", "signature").agg(
        min_by("indexed_flags", "place").alias("indexed_flags"),
        size(collect_set("place")).alias("n_candidates"),
        min_by("arg_values", "place").alias("arg_values"),
    )


def decode_anonymous(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """Decode the 'Unknown' logs that match exactly one anonymous event in their contract's ABI."""
    candidates = (
        with_events(get_address_abis(registry))
        .select(
            col("abi_key").alias("address"),
            non_anonymous_events()["topic0"].alias("named"),
            expr("inline(filter(events, e -> e.anonymous))"),
        )
        .select("address", "n_topics", "named", "signature", "indexed_flags", "entry")
    )
    matches = match_candidate_events(
        _select_with_join_keys(logs), candidates, ["address"], ["arg_values"]
    )
    matches = matches.filter("array_contains(named, topic0) IS NOT TRUE")
    matches_by_log = matches.groupBy(*CHAIN_ORDER, "address").agg(
        collect_set(struct("signature", "indexed_flags", "arg_values")).alias(
            "readings"
        )
    )
    unambiguous = matches_by_log.filter(size("readings") == 1)
    return unambiguous.select(*CHAIN_ORDER, "address", inline("readings")).drop(
        "indexed_flags"
    )


def suggest_shared_abi(logs: DataFrame, registry: DataFrame) -> DataFrame:
    """For each contract without a usable ABI, return the keyword ABI that decodes the most logs."""
    logs = _select_with_join_keys(logs)
    contracts = logs.groupBy("address").agg(
        count_distinct(*CHAIN_ORDER).alias("n_logs")
    )
    missing_abis = Lookup(
        filter_missing_abis(contracts, registry).drop("reason"), ["address"]
    )
    keyword_abis = registry.filter(~is_address("abi_key"))
    keyword_events = save_step(event_catalogue(keyword_abis).filter("NOT anonymous"))
    layouts = keyword_events.groupBy("topic0", "n_topics", "indexed_flags").agg(
        F.min("entry").alias("entry")
    )
    # Test each log once per distinct layout and pre-aggregate before joining to keyword ABIs.
    match_counts = (
        match_candidate_events(missing_abis.join(logs, "semi"), layouts, ["topic0"])
        .groupBy(*CHAIN_ORDER, "address", "topic0")
        .agg(sort_array(collect_set("indexed_flags")).alias("fitting"))
        .groupBy("address", "topic0", "fitting")
        .count()
    )
    abis_by_topic = (
        keyword_events.groupBy("abi_key", "topic0")
        .agg(collect_set("indexed_flags").alias("offered"))
        .groupBy("topic0")
        .agg(collect_list(struct("abi_key", "offered")).alias("offers"))
    )
    # Most contracts and keyword ABIs share one topic hash, so partition by address to avoid skew.
    best_matches = (
        Lookup(abis_by_topic, ["topic0"])
        .join(match_counts.repartition("address"), "inner")
        .select("address", "fitting", "count", inline("offers"))
        .filter(arrays_overlap("fitting", "offered"))
        .groupBy("address", "abi_key")
        .agg(F.sum("count").alias("score"))
        .groupBy("address")
        .agg(
            min_by("abi_key", struct(-col("score"), "abi_key")).alias("abi_keyword"),
            F.max("score").alias("n_fitting"),
        )
    )
    suggestions = missing_abis.table.join(best_matches, "address", "left").fillna(
        {"n_fitting": 0}
    )
    return suggestions.select("address", "abi_keyword", "n_fitting", "n_logs")


def _select_with_join_keys(logs: DataFrame) -> DataFrame:
    address = lower("address").alias("address")
    return logs.select(
        *CHAIN_ORDER, address, first_topic().alias("topic0"), "topics", "data"
    )
