"""Pipeline from warehouse tables to event tables for watched contracts: export, label, decode."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower

from abiloom.common.folders import is_complete
from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import overwrite_writer
from abiloom.operators.decoding import decode_logs
from abiloom.operators.labelling import EventIndex, bind_abi, label_events
from abiloom.operators.logs import event_counts, resolve_watched_abis
from abiloom.operators.proxies import (
    resolve_implementations,
    inherit_proxy_abis,
    filter_proxies,
)
from abiloom.operators.registry import is_usable
from abiloom.plans.exports import export_contracts
from abiloom.plans.outputs import TABLE_VIEWS, read_outcomes, report, store_decoded
from abiloom.sources.abi_files import write_abi_registry
from abiloom.sources.shards import read_exported_logs

_PINNED_ABIS_SCHEMA = "abi_key string, abi_json string, source_key string"


def run_watched(
    watched: DataFrame,
    logs: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    out: str,
    checksum: bool = False,
    slots: DataFrame | None = None,
    beacons: DataFrame | None = None,
) -> DataFrame:
    """Run every stage that hasn't completed in ``out`` yet, and return the outcome of every log.

    Each output folder holds one run: calling this again after an interruption resumes it, using the
    ABIs pinned when it started. Use a new folder for newer data.

    Given a snapshot of ``slots`` and ``beacons``, a watched proxy without a keyword is decoded with
    its implementation's ABI, if usable. ``abi_key`` identifies the registry entry that was used.
    """
    if (slots is None) != (beacons is None):
        raise ValueError("a proxy snapshot needs both its slots and its beacons")
    spark = logs.sparkSession
    contract_name = col("contract_name")

    def run_stage(folder: str, write_fn: Callable[[], object]) -> None:
        if not is_complete(spark, f"{out}/{folder}"):
            write_fn()

    def pin_abis() -> tuple[DataFrame, EventIndex]:
        def write_abis() -> None:
            resolved_abis = _resolve_contract_abis(
                watched, registry, slots, beacons, out
            )
            overwrite_writer(resolved_abis).parquet(f"{out}/abis")

        run_stage("abis", write_abis)
        pinned_abis = spark.read.schema(_PINNED_ABIS_SCHEMA).parquet(f"{out}/abis")
        index = EventIndex(pinned_abis)
        run_concurrently(
            spark, lambda: index.names, lambda: index.for_decoding(into_tables=True)
        )
        return pinned_abis, index

    def export_shards() -> None:
        run_stage("shards", lambda: export_contracts(watched, logs, transactions, out))

    (abis, index), _ = run_concurrently(spark, pin_abis, export_shards)

    exported = read_exported_logs(spark, f"{out}/shards", ["contract_name"])
    labelled = label_events(bind_abi(exported, contract_name), index)
    run_stage(
        "labelled",
        lambda: overwrite_writer(labelled, ["contract_name"]).parquet(
            f"{out}/labelled"
        ),
    )
    staged_logs = spark.read.schema(labelled.schema).parquet(f"{out}/labelled")

    def decode_and_write() -> None:
        store_decoded(
            decode_logs(staged_logs, index, TABLE_VIEWS, checksum), out, contract_name
        )

    def write_report_once(report_name: str, df: DataFrame) -> None:
        run_stage(f"reports/{report_name}", lambda: report(df, out, report_name))

    run_concurrently(
        spark,
        lambda: run_stage("tables", decode_and_write),
        lambda: write_report_once(
            "event_counts", event_counts(staged_logs, ["contract_name"])
        ),
        lambda: write_report_once(
            "idle_contracts", _find_contracts_without_tables(watched, staged_logs, abis)
        ),
    )
    source_keys = abis.selectExpr("abi_key AS owner", "source_key AS abi_key")
    return read_outcomes(spark, out).join(source_keys, "owner", "left")


def _resolve_contract_abis(
    watched: DataFrame,
    registry: DataFrame,
    slots: DataFrame | None,
    beacons: DataFrame | None,
    out: str,
) -> DataFrame:
    """Return the ABI for each contract name, with its registry key as ``source_key``.

    Given a proxy snapshot, also reports the watched proxies and writes a ``registry`` with their ABIs.
    """
    watched = watched.withColumn("address", lower("address"))
    if slots is not None:
        watched_slots = slots.withColumn("address", lower("address")).join(
            watched, "address", "semi"
        )
        proxy_df = report(
            filter_proxies(resolve_implementations(watched_slots, beacons)),
            out,
            "proxies",
        )
        updated_registry = write_abi_registry(
            inherit_proxy_abis(registry, proxy_df), f"{out}/registry"
        )
        proxy_mapping = updated_registry.selectExpr(
            "abi_key AS address", "inherited_from"
        ).dropna()
        watched = watched.join(proxy_mapping, "address", "left")
        watched = watched.withColumn("address", coalesce("inherited_from", "address"))
    source_keys = watched.selectExpr(
        "contract_name AS abi_key",
        "coalesce(nullif(abi_keyword, ''), address) AS source_key",
    )
    return source_keys.join(resolve_watched_abis(watched, registry), "abi_key", "left")


def _find_contracts_without_tables(
    watched: DataFrame, labelled: DataFrame, abis: DataFrame
) -> DataFrame:
    """Return the watched contracts with no logs or no usable ABI, with the cause in ``problem``."""
    with_usable_abi = abis.filter(is_usable()).select(
        col("abi_key").alias("contract_name")
    )
    without_logs = watched.join(
        labelled.select("contract_name").distinct(), "contract_name", "anti"
    )
    without_abi = watched.join(with_usable_abi, "contract_name", "anti")
    return without_logs.withColumn("problem", lit("no_logs")).unionByName(
        without_abi.withColumn("problem", lit("no_usable_abi"))
    )
