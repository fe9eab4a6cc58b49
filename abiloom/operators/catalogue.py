"""The event catalogue: every event declared by the ABIs in the registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    inline,
    isnull,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from abiloom.common.tuning import with_column_evaluated_once
from abiloom.functions.abi_entries import entry_to_columns, describe_events
from abiloom.functions.hexes import to_checksum_address, is_address
from abiloom.functions.json_text import json_entries
from abiloom.operators.registry import canonical_key

# Nulls out entries that can't be events, such as functions. Entries with a backslash are kept
# because "event" could be written with JSON escapes.
_CANDIDATE_ENTRIES_SQL = """transform(entries, entry ->
    IF(contains(entry, '"event"') OR contains(entry, char(92)), entry, NULL))"""


def with_events(registry: DataFrame) -> DataFrame:
    """Add each ABI's ``n_entries`` and its ``events`` array, without a shuffle.

    An unusable ABI has 0 entries and no events. See ``describe_events`` for the event fields.
    """
    parsed = with_column_evaluated_once(
        registry, "entries", coalesce(json_entries("abi_json"), array())
    )
    candidates = parsed.withColumns(
        {"n_entries": size("entries"), "entries": expr(_CANDIDATE_ENTRIES_SQL)}
    )
    return with_column_evaluated_once(
        candidates, "events", describe_events("entries")
    ).drop("entries")


def non_anonymous_events() -> Column:
    """Filter ``events`` to the non-anonymous ones, whose logs have a signature hash as topic 0."""
    return expr("filter(events, e -> NOT e.anonymous)")


def event_catalogue(
    registry: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per event of each usable ABI, optionally filtered to the given ``names``."""
    events = with_events(registry).select(
        *registry.drop("abi_json").columns, inline("events")
    )
    return events if names is None else events.filter(col("event").isin(list(names)))


def derive_table_schemas(catalogue: DataFrame) -> DataFrame:
    """Return one row per argument column of each event's table, without reading any logs."""
    columns = posexplode(entry_to_columns()).alias("position", "argument")
    return catalogue.select("abi_key", "entry_index", columns).select(
        "abi_key", "entry_index", "position", "argument.*"
    )


def with_event_counts(registry: DataFrame) -> DataFrame:
    """Add ``n_entries`` and ``n_events``, both 0 for an unusable ABI."""
    return with_events(registry).withColumn("n_events", size("events")).drop("events")


def event_args(
    registry: DataFrame, scopes: dict[str, Sequence[str] | None]
) -> DataFrame:
    """Return the sorted event names and top-level argument names per usable ABI and scope.

    ``scopes`` maps a label to the event names that it covers, or to None for all events.
    """

    def build_scope_struct(scope: str, names: Sequence[str] | None) -> Column:
        scoped_events = col("events")
        if names is not None:
            scoped_events = F.filter(
                scoped_events, lambda event: event["event"].isin(list(names))
            )
        return struct(
            lit(scope).alias("scope"),
            sort_array(array_distinct(scoped_events["event"])).alias("event_names"),
            sort_array(array_distinct(flatten(scoped_events["arg_names"]))).alias(
                "arg_names"
            ),
        )

    inputs_sql = "from_json(e.entry, 'inputs array<struct<name: string>>').inputs"
    arg_names_sql = f"transform({inputs_sql}, input -> coalesce(input.name, ''))"
    events = expr(
        f"transform(events, e -> struct(e.event, {arg_names_sql} AS arg_names))"
    )
    usable_abis = (
        with_events(registry).filter("n_entries > 0").withColumn("events", events)
    )
    scope_structs = array(
        *[build_scope_struct(scope, names) for scope, names in scopes.items()]
    )
    return usable_abis.select("abi_key", inline(scope_structs))


def audit_registry(registry: DataFrame) -> DataFrame:
    """Flag unusable ABIs, invalid checksums and keys shadowed by one with the same canonical form."""
    key = col("abi_key")
    key_is_address = is_address("abi_key")
    preferred_keys = registry.groupBy(canonical_key().alias("serves")).agg(
        F.min(key).alias("abi_key")
    )
    entries = with_event_counts(registry).join(preferred_keys, "abi_key", "left")
    return entries.select(
        key,
        key_is_address.alias("is_address"),
        when(key_is_address, to_checksum_address(key) == key).alias("checksum_ok"),
        isnull("serves").alias("shadowed"),
        (col("n_entries") > 0).alias("usable"),
        "n_events",
    )


def build_signature_directory(catalogue: DataFrame) -> DataFrame:
    """Return one row per non-anonymous event signature and indexed flags, with a sample ``entry``.

    ``place`` ranks a signature's layouts by the number of ABIs that declare them. A layout is
    ``ambiguous`` if another has the same signature and topic count, because the two can't be
    distinguished from a log alone.
    """
    layouts = (
        catalogue.filter(~col("anonymous"))
        .groupBy("signature", "indexed_flags", "topic0", "n_topics")
        .agg(count_distinct("abi_key").alias("n_abis"), F.min("entry").alias("entry"))
    )
    topic_count_window = Window.partitionBy("signature", "n_topics")
    rank_window = Window.partitionBy("signature").orderBy(
        desc("n_abis"), "indexed_flags"
    )
    ranked = layouts.withColumn("place", row_number().over(rank_window))
    return ranked.withColumn("ambiguous", count("*").over(topic_count_window) > 1)
