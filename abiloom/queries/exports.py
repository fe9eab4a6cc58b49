"""Queries that run the jobs for exported JSON shards and CSV files.

The ``export_lines`` and ``csv_lines`` tables archive those files line by line. For file-based jobs,
the files are first restored to a working directory; other jobs read the archive tables directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_entries, sort_array

from abiloom.common.staging import work_dir
from abiloom.common.tuning import spread
from abiloom.operators import audits, logs
from abiloom.operators.columns import add_block_date, add_unix_time, normalize_hex
from abiloom.operators.decoding import filter_by_status
from abiloom.plans import backfills, exports, stores
from abiloom.plans.watched import run_watched
from abiloom.schema import CHAIN_ORDER, ENVELOPE_COLUMNS, LOG_FIELDS
from abiloom.sources import csv_logs, shards
from abiloom.sources.archives import restore_lines
from abiloom.sources.lines import normalize_archived_lines, filter_valid_lines
from abiloom.sources.tables import Tables
from abiloom.streaming.decoding import decode_incremental
from abiloom.streaming.feeds import compute_files_per_batch
from abiloom.streaming.labelling import label_incremental

SHARED_ABI = "erc20"
_ARCHIVE_SORT_COLUMNS = ("export_name", "file_name", "line_no")
_N_CSV_CHUNKS = 2


def export_contract_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the watched contracts' logs with their senders, and return the exported rows.

    Use this to extract a few contracts from the warehouse. One row per contract name and log row:
    duplicates are kept, and logs without a matching transaction are dropped.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "export")
    return exports.export_contracts(
        tables.watched, tables.logs, tables.transactions, output_dir
    )


def store_and_export_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all logs sorted by contract, then export the watched contracts from that store.

    The store lets later exports avoid a full scan of the chain. Returns the same rows as
    ``export_contract_logs``, with lowercase addresses.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "store")
    stores.store_by_contract(tables.logs, output_dir)
    return stores.export_from_store(
        tables.watched, f"{output_dir}/logs", tables.transactions, output_dir
    )


def label_export_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one: label every valid line of every shard with its event name.

    Files are read regardless of extension, and malformed lines are reported instead of failing the
    job. Text is kept as downloaded. Logs with no matching event in their own contract's ABI are
    labelled 'Unknown'.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "label")
    labelled = exports.preprocess(
        spark, restore_shards(tables), tables.registry, output_dir
    )
    return labelled.select("export_name", *LOG_FIELDS, "event")


def label_shards_keeping_extra_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage one losslessly, writing each extra JSON key of an export as a column of its CSV.

    Returns the same rows as ``label_export_shards``, plus the names and values of each row's
    non-null extra keys. String values are unquoted; all other values are serialized as JSON.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "label")
    labelled = exports.preprocess(
        spark, restore_shards(tables), tables.registry, output_dir, extra_keys=True
    )
    extras = sort_array(map_entries("extras"))
    extra_columns = extras["key"].alias("extra_names"), extras["value"].alias(
        "extra_values"
    )
    return labelled.select("export_name", *LOG_FIELDS, "event", *extra_columns)


def decode_exports_to_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both stages, write one CSV table per export and event, and return the decoded logs.

    One row per successfully decoded log, with values in declaration order and normalized hex
    metadata. Logs of one transaction may have conflicting timestamps and senders, so within an
    export they all use the values from the transaction's first log with a known event.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "decode")
    exports.preprocess(spark, restore_shards(tables), tables.registry, output_dir)
    outcomes = exports.decode_all(
        spark, f"{output_dir}/labelled", tables.registry, output_dir
    )
    decoded = filter_by_status(outcomes, "decoded")
    return decoded.select(
        col("owner").alias("export_name"), "arg_values", *ENVELOPE_COLUMNS
    )


def consolidate_shards_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate each export's ``.json`` shards into CSV, and return one status row per export.

    A download with one malformed line may be missing others, so the whole export is marked
    'aborted' and ``bad_file`` names the first affected file.
    """
    source_dir = restore_shards(Tables(spark, data_dir))
    return exports.consolidate_to_csv(spark, source_dir, work_dir(spark, "strict"))


def label_csv_with_shared_abi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every valid line of the CSV files using the shared token ABI.

    Token contracts all emit the same events, so the registry's 'erc20' entry applies regardless of
    address. Columns are mapped using each file's own header.
    """
    return _label_csv(Tables(spark, data_dir), work_dir(spark, "label"))


def decode_csv_with_shared_abi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the CSV files, decode them into one table per event, and return the decoded logs.

    Both stages use the registry's 'erc20' entry and run in micro-batches. Logs that fail to decode,
    such as NFT transfers, are quarantined. Each line keeps its own timestamp and sender.
    """
    tables = Tables(spark, data_dir)
    label_dir = work_dir(spark, "label")
    decode_dir = work_dir(spark, "decode")
    _label_csv(tables, label_dir)
    source_dir = f"{label_dir}/labelled"
    files_per_batch = compute_files_per_batch(
        spark, source_dir, "*/part-*", _N_CSV_CHUNKS
    )
    outcomes = decode_incremental(
        spark, source_dir, tables.registry, SHARED_ABI, decode_dir, files_per_batch
    )
    return filter_by_status(outcomes, "decoded").select("arg_values", *ENVELOPE_COLUMNS)


def watched_contracts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, label and decode the watched contracts, and return the outcome of each exported log.

    A contract's ABI is looked up by its keyword if it has one, otherwise by its address.
    ``status`` is decoded, unknown or failed, and only decoded logs have ``arg_values``.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "watched")
    outcomes = run_watched(
        tables.watched, tables.logs, tables.transactions, tables.registry, output_dir
    )
    return _select_watched_outcomes(outcomes).drop("address", "abi_key")


def watched_proxies_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export, label and decode the watched contracts, resolving proxies to their implementations.

    A proxy's own ABI lacks the events that it emits. A proxy without a keyword uses the ABI of its
    implementation in the snapshot, if usable. ``abi_key`` identifies the registry entry used.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "watched")
    input_dfs = tables.watched, tables.logs, tables.transactions, tables.registry
    return _select_watched_outcomes(
        run_watched(*input_dfs, output_dir, slots=tables.slots, beacons=tables.beacons)
    )


def rejected_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the shard lines that fail to load, with their file and reject reason.

    One row per rejected line, unmodified, with the reason 'blank', 'not_object' or 'bad_field'.
    Every input line is either loaded or rejected, so nothing is silently dropped.
    """
    source_dir = restore_shards(Tables(spark, data_dir))
    return exports.quarantine_rejected(spark, source_dir, work_dir(spark, "rejects"))


def shard_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and valid lines per shard to audit a download.

    One row per file, including empty files, which may indicate failed downloads.
    ``has_json_suffix`` indicates whether the strict load would read the file.
    """
    return shards.count_lines_per_file(spark, restore_shards(Tables(spark, data_dir)))


def csv_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, invalid rows and chunks required per stage to audit the CSV files.

    One row per file, plus a grand total row with a null name. Every line after the header counts as
    a row. The chunk size is 100,000 rows for labelling and 500,000 for decoding.
    """
    archive = Tables(spark, data_dir).csv_lines
    return csv_logs.compute_row_counts(
        archive, label_chunks=100_000, decode_chunks=500_000
    )


def convert_csv_to_dated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV files to a typed table partitioned by date, and return it.

    Hex strings are lowercased and timestamps are parsed, so that the archive can be joined and
    queried by UTC day. Rows with an unparseable timestamp are kept with a null date.
    """
    source_dir = restore_csv_files(Tables(spark, data_dir))
    return exports.convert_csv(spark, source_dir, work_dir(spark, "dated"))


def union_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union warehouse logs, JSON shards and CSV files into one schema, with a ``source`` column.

    Rows are not deduplicated or normalized, so the sources can be compared. Malformed lines are
    skipped, and fields missing from a source are null.
    """
    tables = Tables(spark, data_dir)
    sources = {
        "warehouse": tables.logs,
        "json": _load_exported_logs(tables),
        "csv": filter_valid_lines(csv_logs.parse_csv_archive(tables.csv_lines)),
    }
    tagged_dfs = [df.withColumn("source", lit(name)) for name, df in sources.items()]
    return logs.union_logs(*tagged_dfs).select("source", *LOG_FIELDS)


def infer_export_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the contract of each export and count its logs from other contracts.

    The inferred contract is the emitter of the export's first log in chain order. If
    ``n_other_logs`` is nonzero, that contract's ABI may not cover the whole export.
    """
    exported_logs = _load_exported_logs(Tables(spark, data_dir))
    return logs.infer_contract(
        exported_logs, [*CHAIN_ORDER, *_ARCHIVE_SORT_COLUMNS], within=["export_name"]
    )


def transaction_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, date and sender of each exported transaction, from its first line.

    Lines are sorted in chain order and then by file. The first line is used even if it has no
    sender or an unparseable timestamp, so the result doesn't depend on input row order.
    """
    exported_logs = normalize_hex(_load_exported_logs(Tables(spark, data_dir)))
    tx_context = logs.get_tx_context(
        exported_logs, [*CHAIN_ORDER, *_ARCHIVE_SORT_COLUMNS]
    )
    return add_block_date(add_unix_time(tx_context), "yyyy-MM-dd").select(
        "transaction_hash",
        "block_timestamp",
        "block_timestamp_unix",
        "block_date",
        "msg_sender",
    )


def merge_exports_into_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the warehouse logs, merge in the exports, and return the deduplicated table.

    The warehouse takes precedence: an export only inserts missing logs and backfills missing
    senders. ``origin`` records each row's original source.
    """
    tables = Tables(spark, data_dir)
    output_dir = work_dir(spark, "merge")
    exported_logs = _load_exported_logs(tables)
    return backfills.merge_exports(
        exported_logs,
        _ARCHIVE_SORT_COLUMNS,
        tables.logs,
        tables.transactions,
        output_dir,
    )


def reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logs that are missing from an export or the warehouse, or that differ between them.

    One row per export and log with a ``finding``: 'export_only', 'warehouse_only' or 'differs'.
    A log is only reported as missing from a source if that source covers its block.
    """
    tables = Tables(spark, data_dir)
    return audits.reconcile_exports(
        _load_exported_logs(tables), tables.logs, _ARCHIVE_SORT_COLUMNS
    )


def restore_shards(tables: Tables) -> str:
    """Restore the shards to a new directory, one subdirectory per export, and return its path."""
    shards_dir = work_dir(tables.spark, "shards")
    return restore_lines(tables.export_lines, shards_dir, ["export_name", "file_name"])


def restore_csv_files(tables: Tables) -> str:
    """Restore the CSV files to a new directory and return its path."""
    return restore_lines(tables.csv_lines, work_dir(tables.spark, "csv"), ["file_name"])


def _label_csv(tables: Tables, output_dir: str) -> DataFrame:
    source_dir = restore_csv_files(tables)
    files_per_batch = compute_files_per_batch(
        tables.spark, source_dir, "*", _N_CSV_CHUNKS
    )
    return label_incremental(
        tables.spark,
        source_dir,
        tables.registry,
        SHARED_ABI,
        output_dir,
        files_per_batch,
    )


def _select_watched_outcomes(outcomes: DataFrame) -> DataFrame:
    return outcomes.selectExpr(
        "owner AS contract_name",
        "blockNumber AS block_number",
        "logIndex AS log_index",
        *(
            "address",
            "abi_key",
            "event",
            "status",
            "arg_values",
            "msg_sender",
            "block_timestamp",
        ),
    )


def _load_exported_logs(tables: Tables) -> DataFrame:
    lines = normalize_archived_lines(spread(tables.export_lines, "line_no"))
    return filter_valid_lines(shards.parse_json_lines(lines))
