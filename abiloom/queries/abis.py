"""Queries that inspect and maintain the ABI registry."""

from pyspark.sql import DataFrame, SparkSession

from abiloom.common.staging import work_dir
from abiloom.common.tuning import spread
from abiloom.operators import catalogue, families, gaps
from abiloom.operators.labelling import EventIndex
from abiloom.plans import registry_upkeep
from abiloom.sources.archives import restore_files
from abiloom.sources.tables import Tables


def event_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every event of every ABI with its signature and topic hash.

    One row per ABI entry of type event, including duplicate, overloaded and anonymous events.
    Keys are not normalized.
    """
    out = work_dir(spark, "catalogue")
    return registry_upkeep.publish_catalogue(
        _load_registry(spark, data_dir), out
    ).select(
        "abi_key",
        "entry_index",
        "event",
        "signature",
        "topic0",
        "indexed_flags",
        "anonymous",
    )


def abi_event_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each ABI's event and argument names, for all events and for Transfer and Approval only.

    Two rows per usable ABI, with ``scope`` 'all' or 'target'. The sorted lists preview a
    contract's table names and contents without reading any logs.
    """
    scopes = {"all": None, "target": ["Transfer", "Approval"]}
    return catalogue.event_args(_load_registry(spark, data_dir), scopes)


def event_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the argument columns of every event table from its ABI.

    One row per ABI entry and column. Indexed inputs come first, tuples are flattened into their
    members, and a column whose name would collide is named by its path.
    """
    return catalogue.derive_table_schemas(_load_catalogue(spark, data_dir))


def audit_abi_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registry entry for an unusable ABI, an invalid checksum and a shadowed key.

    The registry is edited manually, so a key whose letter case doesn't match its checksum may be a
    typo. An entry is ``shadowed``, and never used, if another case variant of its address sorts
    first.
    """
    return catalogue.audit_registry(_load_registry(spark, data_dir))


def signature_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from topic hash to signature across all ABIs, ranking each hash's layouts.

    A hash doesn't encode which inputs are indexed, so there is one row per signature and indexed
    flags. ``place`` ranks them by the number of ABIs that declare them.
    """
    return catalogue.build_signature_directory(_load_catalogue(spark, data_dir)).select(
        "signature",
        "indexed_flags",
        "topic0",
        "n_topics",
        "n_abis",
        "ambiguous",
        "place",
    )


def abi_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ABIs that declare the same events, so that one ABI can be reused across contracts.

    One row per ABI with a non-anonymous event. Only signatures and indexed flags are compared;
    order, duplicates, argument names and functions are ignored.
    """
    return families.assign_abi_families(_load_catalogue(spark, data_dir))


def similar_abi_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of ABI families with a similarity of at least 0.75, such as forks.

    ``similarity`` is the Jaccard similarity of their event sets. Every qualifying pair is returned
    exactly once, without an all-pairs comparison.
    """
    return families.find_similar_families(_load_catalogue(spark, data_dir))


def missing_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the emitting contracts whose ABI still needs fetching, with their affected log counts.

    One row per contract whose entry is 'absent' or 'unusable', with the number of its log rows and
    their first and last block.
    """
    tables = Tables(spark, data_dir)
    return gaps.missing_abis(tables.logs, tables.registry)


def plan_abi_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of missing ABIs to fetch, covering events that no known ABI declares.

    One row per contract to fetch, with the topic hashes assigned to it and the chain-wide number of
    logs they would cover. Fetch in descending order of ``n_logs``.
    """
    return gaps.select_abis_to_fetch(
        Tables(spark, data_dir).logs, _load_registry(spark, data_dir)
    )


def find_stale_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose logs no longer decode and whose ABI should be fetched again.

    One row per contract whose last decoded log is followed by three or more unknown or failed
    logs.
    """
    tables = Tables(spark, data_dir)
    return gaps.detect_stale_abis(
        tables.spread_logs, EventIndex.by_address(tables.registry)
    )


def fill_abi_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with missing ABIs filled from saved explorer responses.

    An address without a usable ABI takes the earliest response that contains one, recorded in
    ``response_id``. Usable entries are never overwritten, and error responses are ignored.
    """
    tables = Tables(spark, data_dir)
    return registry_upkeep.fill_cache(
        tables.registry, tables.responses, work_dir(spark, "fill")
    )


def apply_abi_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry with all manual edits applied.

    Equivalent to applying the edits sequentially in time order. A non-overwriting edit only inserts
    a key that is absent. ``edit_id`` identifies the edit that last set an entry.
    """
    tables = Tables(spark, data_dir)
    return registry_upkeep.edit_registry(
        tables.registry, tables.edits, work_dir(spark, "edit")
    )


def import_abi_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the analysts' ABI cache files into one registry.

    One row per key, from the last file by name that has a usable ABI for it. Malformed files are
    reported and skipped.
    """
    cache_dir = restore_files(
        Tables(spark, data_dir).cache_files, work_dir(spark, "caches")
    )
    imported = registry_upkeep.import_cache_files(
        spark, cache_dir, work_dir(spark, "import")
    )
    return imported.select(
        "abi_key", "file_name", "abi_json", "n_entries", "n_events", "n_files"
    )


def export_abi_cache_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable ABIs as cache files for manual editing, and summarize their contents.

    One row per key, with its entry and event counts computed from the written files.
    """
    exported = registry_upkeep.export_cache_files(
        Tables(spark, data_dir).registry, work_dir(spark, "export")
    )
    return catalogue.with_event_counts(exported).select(
        "abi_key", "n_entries", "n_events"
    )


def _load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(Tables(spark, data_dir).registry, "abi_key")


def _load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.event_catalogue(_load_registry(spark, data_dir))
