"""Queries that label, decode and audit every log on the chain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from abiloom.common.staging import materialize, work_dir
from abiloom.common.tuning import spread, run_concurrently
from abiloom.operators import audits, catalogue, columns, decoding, logs, recovery
from abiloom.operators.labelling import EventIndex, first_topic, label_events
from abiloom.operators.registry import apply_edits
from abiloom.plans import backfills, chain, chain_tables, reorganisations, stores
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.tables import Tables


def label_chain_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every log using its own contract's ABI, and write the logs partitioned by event.

    One row per input row. Only the first topic is matched, and proxies aren't resolved. A log with
    no matching event in the ABI is labelled 'Unknown'.
    """
    tables = Tables(spark, data_dir)
    return chain.label_chain(
        tables.logs, tables.registry, work_dir(spark, "label")
    ).select(
        *CHAIN_ORDER,
        lower("address").alias("address"),
        first_topic().alias("topic0"),
        "event",
    )


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs and contracts per event name, in descending order.

    'Unknown' has its own row and duplicates are counted, so the log counts sum to the table's row
    count and show the registry's coverage.
    """
    tables = Tables(spark, data_dir)
    return logs.event_counts(
        label_events(tables.logs, EventIndex.by_address(tables.registry))
    )


def relabel_after_abi_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled logs, backfill them after the ABI edits, and return the changed labels.

    One row per distinct log whose label changed, to or from 'Unknown'. Only those rows are
    rewritten.
    """
    tables = Tables(spark, data_dir)
    changed = backfills.relabel(
        tables.logs, tables.registry, tables.edits, work_dir(spark, "relabel")
    )
    return changed.selectExpr(
        *CHAIN_ORDER, "lower(address) AS address", "old_event", "event AS new_event"
    )


def decode_all_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the argument values of all decodable logs as lossless strings in long format.

    One row per value, with a ``path`` such as ``calls[2].body``, so that any argument of any event
    can be searched without knowing its table. Duplicate logs are kept.
    """
    tables = Tables(spark, data_dir)
    return decoding.explode_arguments(
        tables.spread_logs, EventIndex.by_address(tables.registry)
    )


def decode_checksummed_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-format argument values with all addresses, even nested ones, in EIP-55 form.

    The rows are the same as in ``decode_all_arguments``. Only values of type address change, and
    only in letter case.
    """
    tables = Tables(spark, data_dir)
    index = EventIndex.by_address(tables.registry)
    return decoding.explode_arguments(tables.spread_logs, index, checksum=True)


def decode_all_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed table per event definition, and list the tables.

    Contracts with the same event definition share a table. One row per table, with its log and
    contract counts and block range computed from the written files.
    """
    tables = Tables(spark, data_dir)
    out = work_dir(spark, "chain")
    table_stats = chain_tables.decode_chain(
        tables.spread_logs, tables.transactions, tables.registry, out
    )
    stat_columns = (
        "n_logs",
        "n_without_sender",
        "n_contracts",
        "first_block",
        "last_block",
    )
    return table_stats.select(
        *chain_tables.DEFINITION_COLUMNS, "table_name", *stat_columns
    )


def redecode_after_abi_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed tables, then retry the undecoded logs with the edited registry.

    Registry improvements are thus applied incrementally, without decoding the whole chain again.
    One row per table, with its log count and block range after both steps.
    """
    tables = Tables(spark, data_dir)
    out = work_dir(spark, "chain")
    chain_tables.decode_chain(
        tables.spread_logs, tables.transactions, tables.registry, out
    )
    return chain_tables.retry_undecoded(
        spark, apply_edits(tables.registry, tables.edits), out
    )


def apply_chain_reorganisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a log store, replace the logs of orphaned blocks, and return the store's contents.

    One row per log, with its ``origin`` and decoding result. A block's latest notice gives its
    canonical hash, and an orphaned block's logs are deleted even if nothing replaces them.
    """
    tables = Tables(spark, data_dir)
    out = work_dir(spark, "store")
    reorganisations.create_store(tables.logs, tables.transactions, tables.registry, out)
    reorganisations.apply_reorganisation(
        tables.notices, tables.fork_logs, tables.registry, out
    )
    stored_logs = reorganisations.read_store(spark, out)
    return decoding.decode_logs(
        stored_logs, EventIndex.by_address(tables.registry)
    ).select(
        *CHAIN_ORDER,
        *("block_hash", "transaction_hash", "address", "msg_sender"),
        *("origin", "event", "status", "arg_values"),
    )


def archive_logs_as_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the logs as binary, publish the archive as hex-encoded CSV, and return the CSV rows.

    One row per input row whose data and topics are valid even-length hex; the rest are quarantined.
    The round trip changes only letter case.
    """
    out = work_dir(spark, "archive")
    stores.archive_as_bytes(Tables(spark, data_dir).logs, out)
    published = stores.publish_archive(spark, f"{out}/archive", out)
    return published.withColumn("n_data_bytes", expr("octet_length(data) DIV 2 - 1"))


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the logs that match a known event but fail to decode, with the reason.

    One row per failed input row. The reason is the first that applies of bad_hex, topic_count,
    short_data, bad_offset, bad_padding and bad_utf8.
    """
    tables = Tables(spark, data_dir)
    out = work_dir(spark, "failures")
    failed = chain.quarantine_failures(tables.spread_logs, tables.registry, out)
    return failed.select(
        *CHAIN_ORDER, lower("address").alias("address"), "event", "reason"
    )


def decode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the decoded, unknown and failed logs per contract.

    Many failures suggest a wrong ABI; many unknown topics suggest an incomplete ABI or a proxy.
    Logs are not deduplicated.
    """
    tables = Tables(spark, data_dir)
    return decoding.decode_coverage(
        tables.spread_logs, EventIndex.by_address(tables.registry)
    )


def recover_unknown_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode 'Unknown' logs using event definitions from other contracts' ABIs.

    One row per distinct log that decodes with a known layout of its topic hash. The matching layout
    declared by the most ABIs is used, and ``n_candidates`` is the number of matching layouts.
    """
    tables = Tables(spark, data_dir)
    events = catalogue.event_catalogue(spread(tables.registry, "abi_key"))
    index = EventIndex.by_address(tables.registry)
    signature_directory, _ = run_concurrently(
        spark,
        lambda: materialize(catalogue.build_signature_directory(events)),
        lambda: index.names,
    )
    return recovery.recover_unknown_logs(tables.spread_logs, index, signature_directory)


def suggest_shared_abi(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contract without an ABI, suggest the keyword ABI that decodes the most logs.

    A log counts for a keyword only if it decodes with one of its events; a matching topic hash is
    not enough. The keyword is null if no log decodes with any keyword ABI.
    """
    tables = Tables(spark, data_dir)
    return recovery.suggest_shared_abi(tables.logs, tables.registry)


def decode_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logs without a topic hash whose layout matches exactly one anonymous event.

    One row per distinct 'Unknown' log that matches exactly one anonymous event of its contract's
    ABI. Logs that match several are ambiguous and are skipped.
    """
    tables = Tables(spark, data_dir)
    return recovery.decode_anonymous(tables.logs, tables.registry)


def audit_block_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks with log index gaps, duplicate logs or missing transactions.

    One row per block to reload. A gap is a missing log index below the block's maximum; an orphan
    is a log with no matching transaction, which an export would drop.
    """
    tables = Tables(spark, data_dir)
    return audits.find_incomplete_blocks(tables.logs, tables.transactions)


def checksum_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction's sender as an EIP-55 checksummed address.

    One row per transaction. Wallets and explorers display addresses in this format, which encodes a
    checksum in the letter case.
    """
    senders = Tables(spark, data_dir).transactions.selectExpr(
        "hash", "from_address AS sender"
    )
    return columns.checksum_addresses(senders, ["sender"])
