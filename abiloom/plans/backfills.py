"""Backfill jobs that correct a stored log table, writing only the rows that change.

Each job maintains a table with one row per log in its output directory, initialized from the
warehouse if it doesn't exist. An interrupted job leaves the table readable, and a rerun completes it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, lower, min_by, struct

from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.common.tuning import run_concurrently
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.operators.logs import attach_sender, deduplicate_logs
from abiloom.operators.registry import apply_edits
from abiloom.plans.outputs import report
from abiloom.schema import CHAIN_ORDER, LOG_FIELDS
from abiloom.sources.keyed_table import KeyedTable
from abiloom.sources.lines import FILE_ORDER_COLUMNS
from abiloom.sources.shards import read_logs_json


def merge_shards(
    spark: SparkSession, source: str, logs: DataFrame, transactions: DataFrame, out: str
) -> DataFrame:
    """Merge the shards under ``source`` into the ``logs`` table, keeping one row per log."""
    return merge_exports(
        read_logs_json(spark, source), FILE_ORDER_COLUMNS, logs, transactions, out
    )


def merge_exports(
    exported_logs: DataFrame,
    order_columns: Sequence[str],
    logs: DataFrame,
    transactions: DataFrame,
    out: str,
) -> DataFrame:
    """Upsert exported logs into the ``logs`` table, report the change counts and return the table.

    Exports are deduplicated by keeping each log's first row by ``order_columns``. New logs are
    inserted; existing ones keep their values, except that a null sender is filled in.
    """
    spark = logs.sparkSession
    key_columns = list(CHAIN_ORDER)
    table = KeyedTable(spark, f"{out}/logs", key_columns)

    def load_warehouse_logs() -> DataFrame:
        rows = attach_sender(deduplicate_logs(logs, wide=True), transactions, "left")
        # In chain order, adjacent rows share hashes and timestamps, so the files compress better.
        return rows.withColumn("origin", lit("warehouse")).sortWithinPartitions(
            key_columns
        )

    first_row = min_by(struct(*LOG_FIELDS), struct(*order_columns)).alias("line")
    deduplicated, _ = run_concurrently(
        spark,
        lambda: save_step(
            exported_logs.groupBy(key_columns).agg(first_row).select("line.*")
        ),
        lambda: table.create(load_warehouse_logs),
    )
    existing = table.read()
    inserts = deduplicated.join(existing, key_columns, "anti").selectExpr(
        "*", "'export' AS origin", "true AS new"
    )
    senders = deduplicated.filter(isnotnull("msg_sender")).selectExpr(
        *key_columns, "msg_sender", "false AS new"
    )
    updates = (
        existing.filter(isnull("msg_sender"))
        .drop("msg_sender")
        .join(senders, key_columns)
    )
    changes = save_step(inserts.unionByName(updates))
    counts = changes.selectExpr(
        "count_if(new) AS n_inserted", "count_if(NOT new) AS n_updated"
    )
    run_concurrently(
        spark,
        lambda: table.upsert(changes.select(existing.columns)),
        lambda: report(counts, out, "merge_counts"),
    )
    return table.read()


def relabel(
    logs: DataFrame, registry: DataFrame, edits: DataFrame, out: str
) -> DataFrame:
    """Update the labels in the ``labelled`` table to match the registry after applying ``edits``.

    Only the edited contracts' logs and ABIs are processed. Returns the logs whose label changed,
    with both ``old_event`` and the new ``event``.
    """
    spark = logs.sparkSession
    table = KeyedTable(spark, f"{out}/labelled", CHAIN_ORDER)
    edited_keys = edits.select(lower("abi_key").alias("abi_key")).distinct()
    index = EventIndex.by_address(
        apply_edits(registry, edits), wanted=edited_keys.toDF("address")
    )

    def build_initial_labels() -> DataFrame:
        return label_events(
            deduplicate_logs(logs, wide=True), EventIndex.by_address(registry)
        )

    edited_lookup, *_ = run_concurrently(
        spark,
        lambda: Lookup(edited_keys, ["abi_key"]),
        lambda: table.create(build_initial_labels),
        lambda: index.names,
    )
    existing = table.read()
    affected = edited_lookup.join(
        existing.withColumn("abi_key", lower("address")), "semi"
    )
    relabelled = label_events(affected.withColumnRenamed("event", "old_event"), index)
    changed = save_step(relabelled.filter(col("event") != col("old_event")))
    table.upsert(changed.select(existing.columns))
    return changed
