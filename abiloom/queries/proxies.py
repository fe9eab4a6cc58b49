"""Queries for proxy contracts, based on the storage snapshot and upgrade logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower

from abiloom.common.staging import work_dir
from abiloom.operators import proxies, upgrades
from abiloom.operators.labelling import EventIndex
from abiloom.plans import chain, registry_upkeep
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.tables import Tables


def resolve_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each contract's implementation from its proxy slots, following beacons one hop.

    One row per address in the snapshot. ``slot_rank`` identifies the well-known slot that held the
    target. It is null for non-proxy contracts, which resolve to themselves.
    """
    tables = Tables(spark, data_dir)
    return proxies.resolve_implementations(tables.slots, tables.beacons)


def follow_proxy_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each proxy to its final implementation, or flag its chain as cyclic.

    Proxies may point to other proxies, and only the final implementation's ABI can decode their
    logs. Chains of any length are followed; ``hops`` is the chain length.
    """
    return proxies.resolve_proxy_chains(resolve_proxies(spark, data_dir))


def inherit_proxy_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with each implementation's ABI upserted under its proxies' addresses.

    A proxy emits its implementation's events, which its own ABI lacks. Only usable ABIs are
    inherited, and only over one hop. ``inherited_from`` marks the entries that changed.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "inherit")
    return registry_upkeep.inherit_abis(
        tables.registry, tables.slots, tables.beacons, output_dir
    )


def decode_through_proxies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log's decoding outcome, using the current implementation's ABI for proxies.

    One row per log row. ``abi_address`` is the contract whose ABI was used. The snapshot is assumed
    to be valid for all blocks; use ``decode_by_abi_in_force`` to account for upgrades.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "proxied")
    logs = tables.spread_logs
    return chain.decode_through_proxies(
        logs, tables.registry, tables.slots, tables.beacons, output_dir
    ).select(
        *CHAIN_ORDER,
        lower("address").alias("address"),
        col("abi_key").alias("abi_address"),
        "event",
        "status",
        "arg_values",
    )


def proxy_upgrade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each proxy's implementation history, with the validity interval of each version.

    One row per distinct Upgraded log, numbered by ``version``. Each version is effective until the
    proxy's next upgrade; the latest is open-ended.
    """
    return upgrades.build_upgrade_history(
        upgrades.extract_upgrades(Tables(spark, data_dir).logs)
    )


def decode_by_abi_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each log of an upgraded proxy with the implementation ABI effective at that time.

    One row per distinct log of a contract that has emitted an Upgraded event. Events that the
    implementation doesn't declare, and logs before the first upgrade, fall back to the proxy's own
    ABI.
    """
    tables = Tables(spark, data_dir)
    upgrade_events = upgrades.extract_upgrades(tables.logs)
    addresses = upgrade_events.select(
        explode(array("proxy", "implementation")).alias("address")
    )
    event_index = EventIndex.by_address(tables.registry, wanted=addresses)
    return upgrades.decode_by_effective_abi(tables.logs, upgrade_events, event_index)


def upgrade_event_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that each upgrade added or removed.

    These changes create decoded tables or stop their updates, which affects the table owners. One
    row per upgrade and event; upgrades whose old or new ABI is unusable are skipped.
    """
    history = proxy_upgrade_history(spark, data_dir)
    return upgrades.diff_upgrade_events(history, Tables(spark, data_dir).registry)
