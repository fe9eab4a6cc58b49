"""The ABI registry: a table that maps ``abi_key`` (an address or a keyword) to ``abi_json``."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from abiloom.common.folders import file_size
from abiloom.common.lookup import Lookup
from abiloom.common.tuning import spread, with_column_evaluated_once
from abiloom.functions.hexes import is_address
from abiloom.functions.json_text import json_array_size, json_fields

# Priority tiers for resolving key conflicts. The lowest value takes precedence.
_OVERWRITING_EDIT, _EXISTING_ENTRY, _ADDING_EDIT = range(3)
# Size on disk up to which shuffling the whole registry is cheaper than counting its keys first.
_SMALL_REGISTRY_BYTES = 2 << 20


def canonical_key(key: Column | str = "abi_key") -> Column:
    """Lowercase addresses. Keywords are case-sensitive and are left unchanged."""
    return coalesce(when(is_address(key), lower(key)), key)


def is_usable(abi_json: str = "abi_json") -> Column:
    """Check whether the column holds a non-empty JSON array."""
    return json_array_size(abi_json) > 0


def resolve_spellings(registry: DataFrame) -> DataFrame:
    """Deduplicate entries by canonical key, keeping the case variant that is first in byte order."""
    normalized = registry.withColumns(
        {"spelling": col("abi_key"), "abi_key": canonical_key()}
    )
    first_abi = min_by("abi_json", "spelling").alias("abi_json")
    return spread(normalized, "abi_key").groupBy("abi_key").agg(first_abi)


def get_address_abis(
    registry: DataFrame, wanted: DataFrame | None = None, wide: bool = False
) -> DataFrame:
    """Return the ABI of each address, keyed by lowercase address.

    If ``wanted`` is given, only the ABIs for its ``address`` column are parsed.
    Otherwise ``wide`` avoids shuffling a large registry's ABI JSON, at the cost of extra scans.
    """
    if wanted is not None:
        addresses = wanted.select(lower("address").alias("wanted")).distinct()
        registry = registry.join(addresses, lower("abi_key") == col("wanted"), "semi")
    elif wide:
        return _resolve_key_conflicts(
            registry.filter(is_address("abi_key")), resolve_spellings
        )
    return resolve_spellings(registry.filter(is_address("abi_key")))


def upsert_abis(
    registry: DataFrame, updates: DataFrame, overwrite: bool = True
) -> DataFrame:
    """Upsert ``updates`` (at most one per key). Without ``overwrite``, only insert new keys.

    Extra columns of ``updates`` are preserved, and are null for unchanged entries.
    """
    existing = resolve_spellings(registry).withColumn("claim", lit(_EXISTING_ENTRY))
    priority = lit(_OVERWRITING_EDIT if overwrite else _ADDING_EDIT)
    updates = updates.withColumns({"abi_key": canonical_key(), "claim": priority})
    return select_top_candidates(
        existing.unionByName(updates, allowMissingColumns=True)
    ).drop("claim")


def select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Return the highest-priority row (lowest ``claim``) for each ``abi_key``."""
    entry = struct(*[name for name in candidates.columns if name != "abi_key"])
    top_candidates = candidates.groupBy("abi_key").agg(
        min_by(entry, "claim").alias("entry")
    )
    return top_candidates.select("abi_key", "entry.*")


def entries_to_candidates(registry: DataFrame) -> DataFrame:
    """Convert registry entries to the schema returned by ``edits_to_candidates``."""
    zero = lit(0).cast("bigint")
    return resolve_spellings(registry).withColumns(
        {
            "edit_id": lit(None).cast("bigint"),
            "claim": _priority_key(_EXISTING_ENTRY, zero, zero),
        }
    )


def edits_to_candidates(edits: DataFrame) -> DataFrame:
    """Rank edits so that the lowest ``claim`` per key is the result of applying them in order.

    The order of precedence is the latest overwriting edit, then the existing entry, then the
    earliest edit. Taking a minimum requires neither sorted nor deduplicated input.
    """
    edit_time = unix_micros("edited_at")
    edit_id = col("edit_id")
    latest_first = _priority_key(
        _OVERWRITING_EDIT, bitwise_not(edit_time), bitwise_not(edit_id)
    )
    priority = when(
        ~col("may_overwrite"), _priority_key(_ADDING_EDIT, edit_time, edit_id)
    )
    return edits.select(
        canonical_key().alias("abi_key"),
        "abi_json",
        "edit_id",
        priority.otherwise(latest_first).alias("claim"),
    )


def apply_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the registry after all edits, with the ``edit_id`` that last set each entry."""

    def merge_edits(entries: DataFrame) -> DataFrame:
        return select_top_candidates(
            entries_to_candidates(entries).unionByName(edits_to_candidates(edits))
        ).drop("claim")

    return _resolve_key_conflicts(registry, merge_edits, edits)


def refused_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the insert-only edits whose key is already in the registry or an earlier edit."""
    edits = edits.select(
        "edit_id", "edited_at", canonical_key().alias("abi_key"), "may_overwrite"
    )
    first_inserts = (
        edits.groupBy("abi_key")
        .agg(min_by("edit_id", struct("edited_at", "edit_id")).alias("edit_id"))
        .join(registry.select(canonical_key().alias("abi_key")), "abi_key", "anti")
    )
    insert_only_edits = (
        edits.filter(~col("may_overwrite")).drop("may_overwrite").distinct()
    )
    return insert_only_edits.join(first_inserts.select("edit_id"), "edit_id", "anti")


def extract_fetched_abis(responses: DataFrame) -> DataFrame:
    """Return each address's earliest explorer response whose ``result`` string is a usable ABI."""
    result = expr(json_fields("body", {"result": "variant"}))["result"]
    parsed = with_column_evaluated_once(responses, "result", result).filter(
        "schema_of_variant(result) = 'STRING'"
    )
    parsed = with_column_evaluated_once(
        parsed, "abi_json", col("result").cast("string")
    ).filter(is_usable())
    earliest = min_by(
        struct("abi_json", "response_id"), struct("fetched_at", "response_id")
    )
    first_responses = parsed.groupBy(lower("address").alias("abi_key")).agg(
        earliest.alias("answer")
    )
    return first_responses.select("abi_key", "answer.*")


def fill_missing_abis(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Fill missing and unusable entries with fetched ABIs. ``response_id`` records the source."""
    entry_priority = when(is_usable(), _EXISTING_ENTRY).otherwise(_ADDING_EDIT + 1)
    entries = resolve_spellings(registry).withColumn("claim", entry_priority)
    fetched = extract_fetched_abis(responses).withColumn("claim", lit(_ADDING_EDIT))
    return select_top_candidates(
        entries.unionByName(fetched, allowMissingColumns=True)
    ).drop("claim")


def with_missing_abi_reason(
    contracts: DataFrame, registry: DataFrame, key: str = "address"
) -> DataFrame:
    """Add ``reason``: 'absent', 'unusable', or null if the lowercase ``key`` has a usable ABI."""
    entries = (
        get_address_abis(registry).select("abi_key", is_usable()).toDF(key, "usable")
    )
    reason = when(isnull("usable"), "absent").when(~col("usable"), "unusable")
    return (
        contracts.join(entries, key, "left").withColumn("reason", reason).drop("usable")
    )


def filter_missing_abis(
    contracts: DataFrame, registry: DataFrame, key: str = "address"
) -> DataFrame:
    """Return the rows whose lowercase ``key`` has no usable ABI, with a ``reason`` column."""
    return with_missing_abi_reason(contracts, registry, key).filter(isnotnull("reason"))


def _resolve_key_conflicts(
    registry: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
    edits: DataFrame | None = None,
) -> DataFrame:
    """Compute ``resolve(registry)``, where ``resolve`` selects one entry per canonical key.

    For a large registry, keys are counted first. An entry whose key conflicts with neither another
    case variant nor one of the ``edits`` bypasses ``resolve``, so its ABI JSON isn't shuffled.
    """
    cumulative_sizes = accumulate(
        file_size(registry.sparkSession, file) for file in registry.inputFiles()
    )
    if all(size <= _SMALL_REGISTRY_BYTES for size in cumulative_sizes):
        return resolve(registry)
    keys = registry.select("abi_key")
    if edits is not None:
        keys = keys.union(edits.select("abi_key"))
    # Null keys and hash collisions are also passed to ``resolve``.
    key_hash = xxhash64(canonical_key()).alias("key_hash")
    conflict_flags = keys.groupBy(key_hash).agg(
        expr("count(*) > 1 OR count(abi_key) = 0 AS contested")
    )
    conflicts = Lookup(
        conflict_flags.filter("contested").select("key_hash"), ["key_hash"]
    )
    if not conflicts.fits:
        return resolve(registry)
    entries = registry.select("abi_key", "abi_json", key_hash)
    unique_entries = conflicts.join(entries, "anti").select(
        canonical_key().alias("abi_key"), "abi_json"
    )
    resolved = resolve(conflicts.join(entries, "semi").drop("key_hash"))
    return resolved.unionByName(
        spread(unique_entries, "abi_key"), allowMissingColumns=True
    )


def _priority_key(tier: int, edit_time: Column, edit_id: Column) -> Column:
    return struct(lit(tier).alias("tier"), edit_time.alias("time"), edit_id.alias("id"))
