"""Bind logs to their contract's ABI and look up each log's event."""

from collections.abc import Callable
from functools import cache, cached_property, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    min_by,
    nullif,
    reverse,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import materialize, save_step
from abiloom.common.tuning import run_concurrently
from abiloom.functions import words
from abiloom.functions.abi_entries import entry_to_layout, entry_to_table
from abiloom.operators.catalogue import non_anonymous_events, with_events
from abiloom.operators.registry import get_address_abis, canonical_key
from abiloom.schema import UNKNOWN

# Compare topic hashes as bytes, which halves their size and makes matching case-insensitive.
_LOG_TOPIC0_SQL = words.hex_to_bytes("get(topics, 0)")
_EVENT_TOPIC0_SQL = "unhex(substr(e.topic0, 3))"


class DecodingLookups(NamedTuple):
    """The two lookups that map a log to its decoding layout."""

    routes: Lookup
    definitions: Lookup


class EventIndex:
    """A reusable index of non-anonymous ABI events for labelling and decoding.

    ``abis`` has one ``abi_json`` per ``abi_key``; ``bind_abi`` assigns each log its key. The
    lookups hold one small row per ABI, and the much larger layouts are stored once per distinct
    definition. Each is built lazily and cached, so one index can serve many jobs or batches.
    """

    def __init__(self, abis: DataFrame) -> None:
        # Reverse the events so that a first-match lookup returns the last declaration.
        events = reverse(non_anonymous_events()).alias("events")
        self._abis = with_events(abis.select("abi_key", "abi_json")).select(
            "abi_key", events
        )
        self._decodings: dict[bool, DecodingLookups] = {}

    @classmethod
    def by_address(
        cls, registry: DataFrame, wanted: DataFrame | None = None
    ) -> "EventIndex":
        """Build an index keyed by contract address, optionally limited to ``wanted`` addresses."""
        return cls(get_address_abis(registry, wanted, wide=True))

    @classmethod
    def shared(cls, registry: DataFrame, abi_key: str) -> "EventIndex":
        """Build an index for all contracts from one entry, selected by keyword or address."""
        matches = registry.filter(canonical_key() == canonical_key(lit(abi_key)))
        entry = matches.agg(min_by("abi_json", "abi_key").alias("abi_json"))
        return cls(entry.withColumn("abi_key", lit(abi_key)))

    @cached_property
    def names(self) -> Lookup:
        """Lookup from ``abi_key`` to parallel arrays of event ``hashes`` and ``names``."""
        hashes = f"transform(events, e -> {_EVENT_TOPIC0_SQL}) AS hashes"
        names = self._abis.selectExpr("abi_key", hashes, "events.event AS names")
        return Lookup(names, ["abi_key"])

    def signatures(self) -> DataFrame:
        """Return one row per ``abi_key``, ``topic0`` and ``event``."""
        pairs = "inline(array_distinct(arrays_zip(hashes, names))) AS (hash, event)"
        topic0 = "concat('0x', lower(hex(hash))) AS topic0"
        return self.names.table.selectExpr("abi_key", pairs).selectExpr(
            "abi_key", topic0, "event"
        )

    def for_decoding(self, into_tables: bool) -> DecodingLookups:
        """Return the lookups for ``decode_logs``, including each event's table if ``into_tables``.

        Definitions that differ only in names that don't become columns share a table. One of them
        is used for all, so that structs inside arrays have a consistent schema.
        """
        if into_tables not in self._decodings:
            self._decodings[into_tables] = self._build_decoding(into_tables)
        return self._decodings[into_tables]

    def _build_decoding(self, into_tables: bool) -> DecodingLookups:
        """Parse the ABIs once, then build both lookups concurrently."""
        abis = self._abis.selectExpr(
            "abi_key",
            f"transform(events, e -> struct({_EVENT_TOPIC0_SQL} AS hash, e.n_topics)) AS shapes",
            f"events.{'table_name' if into_tables else 'definition_id'} AS ids",
            "events.event AS names",
            "events.entry AS entries",
        )
        # Many ABIs declare the same events, which Parquet's dictionary encoding stores only once.
        abis = save_step(abis)
        events = (
            "inline(arrays_zip(ids, names, entries)) AS (definition_id, event, entry)"
        )
        definitions = (
            abis.selectExpr(events)
            .distinct()
            .groupBy("definition_id", "event")
            .agg(F.min("entry").alias("entry"))
            .withColumn("layout", entry_to_layout())
        )
        if into_tables:
            definitions = definitions.withColumn("table", entry_to_table())
        lookups = run_concurrently(
            abis.sparkSession,
            lambda: Lookup(abis.select("abi_key", "shapes", "ids"), ["abi_key"]),
            lambda: Lookup(definitions.drop("entry"), ["definition_id"]),
        )
        return DecodingLookups(*lookups)


def first_topic() -> Column:
    """Return a log's lowercase topic hash, or null if it has no topics."""
    return lower(get("topics", 0))


def bind_abi(logs: DataFrame, abi_key: Column | str | None = None) -> DataFrame:
    """Add each log's ``abi_key``: the given keyword, falling back to the log's address."""
    keyword = nullif(lit(abi_key).cast("string"), lit(""))
    return logs.withColumn("abi_key", coalesce(keyword, lower("address")))


def label_events(logs: DataFrame, index: EventIndex) -> DataFrame:
    """Add ``event``: the name of the ABI event matching the log's first topic, or 'Unknown'.

    Logs without an ``abi_key`` use the ABI of their own address.
    """
    name_sql = f"get(names, int(array_position(hashes, {_LOG_TOPIC0_SQL})) - 1)"
    event = coalesce(expr(name_sql), lit(UNKNOWN)).alias("event")
    return index.names.join(_bound(logs)).select(*logs.drop("event").columns, event)


def with_definition_id(
    logs: DataFrame, routes: Lookup, tally: Callable[[], DataFrame] | None = None
) -> DataFrame:
    """Add the ``definition_id`` of the ABI's last event matching the log's hash and topic count.

    Falls back to matching on the hash alone, which labels the log but cannot decode it. The ID is
    null if the ABI has no event with that hash.
    """
    match_key = f"struct({_LOG_TOPIC0_SQL} AS hash, array_size(topics) AS n_topics)"
    definition_id_sql = f"""coalesce(
        get(ids, int(array_position(shapes, {match_key})) - 1),
        get(ids, int(array_position(shapes.hash, {_LOG_TOPIC0_SQL})) - 1)) AS definition_id"""
    joined = routes.join(_bound(logs), tally=tally)
    return joined.select(*logs.drop("definition_id").columns, expr(definition_id_sql))


def with_event_layout(logs: DataFrame, lookups: DecodingLookups) -> DataFrame:
    """Add each log's ``event`` and ``layout``. If both lookups are large, they share key counts."""

    @cache
    def count_keys() -> DataFrame:
        topic_key = expr("array_repeat(get(topics, 0), array_size(topics)) AS topics")
        return materialize(
            _bound(logs).groupBy("abi_key", topic_key).agg(count("*").alias("demand"))
        )

    tally = None if lookups.definitions.fits else count_keys
    add_definition_id = partial(with_definition_id, routes=lookups.routes, tally=tally)
    joined = lookups.definitions.join(
        add_definition_id(logs), tally=lambda: add_definition_id(count_keys())
    )
    return joined.drop("definition_id")


def drop_unknown(labelled_logs: DataFrame) -> DataFrame:
    """Return the logs that match an event in their ABI."""
    return labelled_logs.filter(col("event") != UNKNOWN)


def filter_unknown(labelled_logs: DataFrame) -> DataFrame:
    """Return the logs that match no event in their ABI."""
    return labelled_logs.filter(col("event") == UNKNOWN)


def _bound(logs: DataFrame) -> DataFrame:
    return logs if "abi_key" in logs.columns else bind_abi(logs)
