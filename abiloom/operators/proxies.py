"""Detect and resolve proxy contracts from a snapshot of storage slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullifzero,
    right,
    when,
)

from abiloom.common.lookup import Lookup
from abiloom.functions.hexes import is_word
from abiloom.operators.graphs import resolve_link_chains
from abiloom.operators.registry import get_address_abis, is_usable, upsert_abis
from abiloom.schema import ZERO_ADDRESS

# Well-known storage slots that hold a proxy's target, in order of precedence: EIP-1967
# implementation, EIP-1967 beacon, ZeppelinOS, EIP-1822, and a legacy slot used by older proxies.
PROXY_SLOTS = (
    "0x360894a13ba1a3210667c828492db98dca3e2076cc3735a920a3ca505d382bbc",
    "0xa3f0ad74e5423aebfd80d3ef4346578335a9a72aeaee59ff6cb3582b35133d50",
    "0x7050c9e0f4ca769c69bd3a8ef740bc37934f8e2c036e5a723fd8ee048ed3f8c3",
    "0xc5f16f0fcc639fa48a6947836d9850f504798523bf8c9a3a87d5876cf622bcf7",
    "0x5f3b5dfeb7b28cdbd7faba78963ee202a494e2a2cc8c9978d5e30d2aebb8c197",
)
BEACON_RANK = 2


def resolve_proxies(slots: DataFrame) -> DataFrame:
    """Return the ``slot_rank`` and ``target`` of each address's highest-precedence non-zero slot.

    Both are null for non-proxy contracts. Failed reads are skipped.
    """
    target = concat(lit("0x"), lower(right("value", lit(40))))
    rank = when(is_word("value") & (target != ZERO_ADDRESS), _slot_rank())
    return slots.groupBy(lower("address").alias("address")).agg(
        F.min(rank).alias("slot_rank"), min_by(target, rank).alias("target")
    )


def resolve_beacons(resolved: DataFrame, beacons: DataFrame) -> DataFrame:
    """Resolve each ``target`` to an ``implementation``, following a ``beacon`` one hop.

    A beacon with no valid response is itself used as the implementation. Non-proxy contracts
    resolve to their own address.
    """
    beacon = when(col("slot_rank") == BEACON_RANK, col("target"))
    joined = Lookup(_valid_beacon_responses(beacons), ["beacon"]).join(
        resolved.withColumn("beacon", beacon)
    )
    implementation = coalesce("answer", "target", "address")
    return joined.select(
        "address", "slot_rank", "beacon", implementation.alias("implementation")
    )


def resolve_implementations(slots: DataFrame, beacons: DataFrame) -> DataFrame:
    """Resolve the implementation of every address in the snapshot."""
    return resolve_beacons(resolve_proxies(slots), beacons)


def filter_proxies(resolved: DataFrame) -> DataFrame:
    """Return the resolved addresses that have a target in a proxy slot."""
    return resolved.filter(isnotnull("slot_rank"))


def unreadable_slots(slots: DataFrame) -> DataFrame:
    """Return proxy slot reads with no valid 32-byte word. Each could be an undetected proxy."""
    failed = slots.filter(
        isnotnull(_slot_rank()) & ~coalesce(is_word("value"), lit(False))
    )
    return failed.withColumn("address", lower("address")).distinct()


def silent_beacons(resolved: DataFrame, beacons: DataFrame) -> DataFrame:
    """Return referenced beacons whose response is missing, null or zero, with their proxy count."""
    by_beacon = resolved.filter(isnotnull("beacon")).groupBy("beacon")
    return by_beacon.agg(count("*").alias("n_proxies")).join(
        _valid_beacon_responses(beacons), "beacon", "anti"
    )


def get_inherited_abis(
    registry: DataFrame, resolved: DataFrame, with_text: bool = True
) -> DataFrame:
    """Return proxies whose implementation has a usable ABI, with ``inherited_from`` and that ABI.

    A factory's clones all share one implementation, so the join uses a lookup to avoid skew.
    """
    proxies = filter_proxies(resolved).select(
        col("address").alias("abi_key"), col("implementation").alias("inherited_from")
    )
    implementations = proxies.select(col("inherited_from").alias("address"))
    abis = (
        get_address_abis(registry, implementations)
        .filter(is_usable())
        .toDF("inherited_from", "abi_json")
    )
    abis = abis if with_text else abis.drop("abi_json")
    return Lookup(abis, ["inherited_from"]).join(proxies, "inner")


def inherit_proxy_abis(registry: DataFrame, resolved: DataFrame) -> DataFrame:
    """Upsert each usable implementation ABI under its proxy, leaving other proxies unchanged."""
    return upsert_abis(registry, get_inherited_abis(registry, resolved))


def bind_through_proxies(
    logs: DataFrame, registry: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Add an ``abi_key`` that selects the same ABI as ``inherit_proxy_abis`` without copying it."""
    proxy_lookup = Lookup(
        get_inherited_abis(registry, resolved, with_text=False), ["abi_key"]
    )
    joined = proxy_lookup.join(logs.withColumn("abi_key", lower("address")))
    return joined.select(
        *logs.columns, coalesce("inherited_from", "abi_key").alias("abi_key")
    )


def resolve_proxy_chains(resolved: DataFrame) -> DataFrame:
    """Follow each proxy chain to its final implementation, which is null for cyclic chains."""
    links = filter_proxies(resolved).select(
        col("address").alias("node"), col("implementation").alias("target")
    )
    return resolve_link_chains(links).select(
        col("node").alias("address"),
        col("end").alias("final_implementation"),
        col("hops").cast("int"),
        isnull("end").alias("cyclic"),
    )


def _slot_rank() -> Column:
    return nullifzero(array_position(lit(list(PROXY_SLOTS)), lower("slot"))).cast("int")


def _valid_beacon_responses(beacons: DataFrame) -> DataFrame:
    responses = beacons.selectExpr(
        "lower(beacon) AS beacon", "lower(implementation) AS answer"
    )
    return responses.filter(col("answer") != ZERO_ADDRESS)
