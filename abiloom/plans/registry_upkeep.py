"""Jobs that maintain the ABI registry.

Each job that modifies it writes a new version of ``registry`` in its output folder and returns
that version. The output table may be the same as the input table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lower

from abiloom.common.staging import cached, materialize
from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import save_table
from abiloom.operators import proxies
from abiloom.operators.catalogue import event_catalogue, with_event_counts
from abiloom.operators.registry import (
    apply_edits,
    fill_missing_abis,
    refused_edits,
    filter_missing_abis,
)
from abiloom.plans.outputs import report
from abiloom.sources.abi_files import (
    find_broken_cache_files,
    merge_cache_files,
    read_cache_files,
    write_abi_registry,
    write_cache_files,
)


def fill_cache(registry: DataFrame, responses: DataFrame, out: str) -> DataFrame:
    """Fill missing ABIs from saved explorer responses; report requested addresses still missing."""
    filled = write_abi_registry(
        fill_missing_abis(registry, responses), f"{out}/registry"
    )
    request_counts = responses.groupBy(lower("address").alias("address")).agg(
        count("*").alias("n_requests")
    )
    report(filter_missing_abis(request_counts, filled), out, "still_missing")
    return filled


def edit_registry(registry: DataFrame, edits: DataFrame, out: str) -> DataFrame:
    """Apply manual edits in order, and report those rejected because their key already existed."""
    edited, _ = run_concurrently(
        registry.sparkSession,
        lambda: write_abi_registry(apply_edits(registry, edits), f"{out}/registry"),
        lambda: report(refused_edits(registry, edits), out, "refused_edits"),
    )
    return edited


def inherit_abis(
    registry: DataFrame, slots: DataFrame, beacons: DataFrame, out: str
) -> DataFrame:
    """Store implementation ABIs under their proxy addresses, and report resolution failures."""
    proxy_df = materialize(
        proxies.filter_proxies(proxies.resolve_implementations(slots, beacons))
    )
    proxies_without_abi = filter_missing_abis(proxy_df, registry, key="implementation")
    updated_registry, *_ = run_concurrently(
        registry.sparkSession,
        lambda: write_abi_registry(
            proxies.inherit_proxy_abis(registry, proxy_df), f"{out}/registry"
        ),
        lambda: report(proxies.unreadable_slots(slots), out, "unreadable_slots"),
        lambda: report(
            proxies.silent_beacons(proxy_df, beacons), out, "silent_beacons"
        ),
        lambda: report(proxies_without_abi, out, "proxies_without_abi"),
    )
    return updated_registry


def import_cache_files(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Merge the ABI cache files under ``source`` into one registry, and report malformed files."""
    with cached(read_cache_files(spark, source)) as files:
        merged = with_event_counts(materialize(merge_cache_files(files)))
        imported, _ = run_concurrently(
            spark,
            lambda: write_abi_registry(merged, f"{out}/registry"),
            lambda: report(
                find_broken_cache_files(spark, source, files), out, "broken_files"
            ),
        )
    return imported


def export_cache_files(registry: DataFrame, out: str) -> DataFrame:
    """Write the usable ABIs to ``cache_files``, where they can be edited and imported again.

    Returns the registry read back from those files.
    """
    write_cache_files(registry, f"{out}/cache_files")
    return merge_cache_files(
        read_cache_files(registry.sparkSession, f"{out}/cache_files")
    )


def publish_catalogue(registry: DataFrame, out: str) -> DataFrame:
    """Write every event of every ABI, with its signature and topic hash, to ``event_catalogue``."""
    return save_table(event_catalogue(registry), f"{out}/event_catalogue")
