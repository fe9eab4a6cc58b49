"""The two-stage pipeline from exported files to event tables, and other jobs on exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    lower,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.lookup import Lookup
from abiloom.common.staging import cached
from abiloom.common.tuning import run_concurrently, with_column_evaluated_once
from abiloom.common.writing import clustered, overwrite_writer, save_table
from abiloom.operators.columns import add_block_date, normalize_hex, parse_block_time
from abiloom.operators.decoding import decode_logs
from abiloom.operators.labelling import (
    EventIndex,
    bind_abi,
    drop_unknown,
    label_events,
    filter_unknown,
)
from abiloom.operators.logs import (
    attach_sender,
    attach_tx_context,
    event_counts,
    get_tx_context,
    build_watch_list,
    filter_watched_logs,
    with_optional_sender,
)
from abiloom.plans.outputs import (
    TABLE_VIEWS,
    check_row_counts,
    read_outcomes,
    report,
    store_decoded,
)
from abiloom.schema import CHAIN_ORDER, LOG_FIELDS
from abiloom.sources import csv_logs, shards, wide_csv
from abiloom.sources.lines import (
    FILE_ORDER_COLUMNS,
    LINE_ORDER_COLUMNS,
    read_lines,
    filter_valid_lines,
    filter_invalid_lines,
    with_line_order,
    with_source_file,
)

_LABELLED_COLUMNS = (*LOG_FIELDS, "event", *FILE_ORDER_COLUMNS)


def export_contracts(
    watched: DataFrame, logs: DataFrame, transactions: DataFrame, out: str
) -> DataFrame:
    """Export each watched contract's logs, with senders, to ``shards/contract_name=...``."""
    exported = attach_sender(
        filter_watched_logs(logs, build_watch_list(watched)), transactions
    )
    shards.export_logs_json(exported, f"{out}/shards", ["contract_name"])
    return shards.read_exported_logs(
        logs.sparkSession, f"{out}/shards", ["contract_name"]
    )


def preprocess(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    out: str,
    abi_key: str | None = None,
    extra_keys: bool = False,
) -> DataFrame:
    """Stage one: label each log in the shards under ``source`` (one folder per export) by event.

    Writes CSV to ``labelled/export_name=...``. Each row records its source file and line order,
    which stage two needs. Reports list the skipped lines, the events of the ABIs used and the
    counts per event. Each log is labelled with its own contract's ABI, or with ``abi_key`` if set.
    With ``extra_keys``, each additional JSON key in an export becomes a column of its CSV, and the
    source file and line order columns are omitted.
    """
    lines, write_fn = read_lines(spark, source), write_labelled_logs
    if extra_keys:
        lines = with_column_evaluated_once(lines, "extras", wide_csv.extra_keys("line"))
        write_fn = wide_csv.write_wide_csv
    with cached(shards.parse_json_lines(lines)) as parsed:
        logs = bind_abi(filter_valid_lines(parsed), abi_key)
        index = _build_index_for_logs(logs, registry, abi_key)
        labelled = label_events(logs, index)
        run_concurrently(
            spark,
            lambda: write_fn(labelled, f"{out}/labelled"),
            lambda: report(filter_invalid_lines(parsed), out, "skipped_lines"),
            lambda: report(index.signatures(), out, "event_signatures"),
            lambda: report(
                event_counts(labelled, ["export_name"]), out, "event_counts"
            ),
        )
    return read_labelled_logs(spark, f"{out}/labelled")


def write_labelled_logs(labelled: DataFrame, folder: str) -> None:
    """Write labelled logs as CSV with headers, partitioned by export, overwriting prior output."""
    csv_df = csv_logs.serialize_topics(labelled.select(*_LABELLED_COLUMNS))
    csv_logs.write_csv(overwrite_writer(csv_df, ["export_name"]), folder)


def read_labelled_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled CSV from stage one or an external tool, matching columns by name.

    External files may be of any size, must have one log per line and may omit ``msg_sender``.
    Their export name is taken from their folder.
    """
    if wide_csv.is_wide_csv(spark, folder):
        return csv_logs.cast_logs(wide_csv.read_wide_csv(spark, folder))
    schema = csv_logs.string_schema_from_header(
        spark, folder, if_empty=_LABELLED_COLUMNS
    )
    from_stage_one = "line_order" in schema.names
    raw = csv_logs.read_csv(spark, folder, schema, line_breaks=from_stage_one)
    if not from_stage_one:
        raw = with_line_order(with_source_file(raw.drop(*FILE_ORDER_COLUMNS)))
    order_casts = {name: col(name).cast("bigint") for name in LINE_ORDER_COLUMNS}
    return csv_logs.cast_logs(with_optional_sender(raw)).withColumns(order_casts)


def decode_all(
    spark: SparkSession,
    source: str,
    registry: DataFrame,
    out: str,
    abi_key: str | None = None,
    checksum: bool = False,
) -> DataFrame:
    """Stage two: decode the labelled CSV under ``source`` into one table per export and event.

    Within an export, all logs of a transaction get the timestamp and sender of its first log with a
    known event. ``abi_key`` should match the one used in stage one. Returns every log's outcome.
    """
    with cached(
        parse_block_time(normalize_hex(read_labelled_logs(spark, source)))
    ) as labelled:
        n_logs = labelled.count()
        known = bind_abi(drop_unknown(labelled), abi_key)
        tx_context = get_tx_context(
            known, [*CHAIN_ORDER, *FILE_ORDER_COLUMNS], within=["export_name"]
        )
        index = _build_index_for_logs(known, registry, abi_key)
        enriched, _ = run_concurrently(
            spark,
            lambda: attach_tx_context(known, tx_context),
            lambda: index.for_decoding(into_tables=True),
        )
        unknown = filter_unknown(labelled).withColumn("status", lit("unknown"))
        decoded = decode_logs(enriched, index, TABLE_VIEWS, checksum)
        outcomes = decoded.unionByName(unknown, allowMissingColumns=True)
        check_row_counts(n_logs, store_decoded(outcomes, out, col("export_name")))
    return read_outcomes(spark, out)


def consolidate_to_csv(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Copy each export's ``.json`` shards into ``consolidated/export_name=...`` as CSV.

    All lines are validated first, and an export with any malformed line is skipped entirely.
    Returns the status of each export.
    """
    folder = f"{out}/consolidated"
    with cached(
        shards.parse_json_lines(read_lines(spark, source, shards.JSON_SUFFIX))
    ) as parsed:
        per_export = shards.count_lines_per_file(spark, source, parsed).groupBy(
            "export_name"
        )
        export_stats = per_export.agg(
            count_if("has_json_suffix").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.min(when(col("n_rejected") > 0, col("file_name"))).alias("bad_file"),
        )
        stats_lookup = Lookup(export_stats, ["export_name"])
        accepted = stats_lookup.join(parsed).filter(isnull("bad_file"))
        csv_df = csv_logs.serialize_topics(accepted.select(*LOG_FIELDS, "export_name"))
        csv_logs.write_csv(overwrite_writer(csv_df, ["export_name"]), folder)
    schema = StructType([StructField(name, StringType()) for name in csv_df.columns])
    written_counts = (
        csv_logs.read_csv(spark, folder, schema).groupBy("export_name").count()
    )
    return stats_lookup.table.join(written_counts, "export_name", "left").select(
        "export_name",
        when(isnull("bad_file"), "written").otherwise("aborted").alias("status"),
        "n_files",
        "n_lines",
        zeroifnull("count").alias("n_rows"),
        "bad_file",
    )


def quarantine_rejected(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write the shard lines under ``source`` that fail to load to ``quarantine``."""
    return save_table(shards.read_rejected_lines(spark, source), f"{out}/quarantine")


def convert_csv(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Convert CSV files to a typed ``logs`` table with normalized hex, partitioned by UTC date."""
    with cached(csv_logs.parse_csv_files(read_lines(spark, source))) as parsed:
        logs = filter_valid_lines(parsed).select(*LOG_FIELDS)
        logs = normalize_hex(
            logs, ["transaction_hash", "block_hash", "address", "msg_sender"]
        )
        logs = logs.withColumns(
            {"data": lower("data"), "topics": transform("topics", lower)}
        )
        logs_by_date = clustered(add_block_date(logs), "block_date")
        table, _ = run_concurrently(
            spark,
            lambda: save_table(logs_by_date, f"{out}/logs", ["block_date"]),
            lambda: save_table(csv_logs.skipped_lines(parsed), f"{out}/quarantine"),
        )
    return table


def _build_index_for_logs(
    logs: DataFrame, registry: DataFrame, abi_key: str | None
) -> EventIndex:
    """Index the shared ABI if ``abi_key`` is set, otherwise only the contracts in ``logs``."""
    if abi_key:
        return EventIndex.shared(registry, abi_key)
    return EventIndex.by_address(registry, wanted=logs)
