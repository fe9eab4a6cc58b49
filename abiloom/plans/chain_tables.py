"""Typed Parquet tables for a whole chain: one per event definition, shared by all contracts.

Every write goes to a new directory under ``tables``, with one partition for each table and ``lot``
(batch of logs) that has rows. Undecoded logs are stored raw in two more tables, ``unknown`` and
``failed``. The ``catalogue`` lists the partitions with their ``location`` and counts. It is updated
only after a write's row counts are reconciled, so a failure never exposes a partial write.

Finalized logs belong to the ``settled`` lot. Logs in any other lot are also kept in the ``raw``
table, so that the lot can be corrected when a sender arrives late or a block is dropped.
"""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.abi.columns import types_from_json, types_to_json
from abiloom.common.folders import make_dir
from abiloom.common.lookup import Lookup
from abiloom.common.packing import pack_hex, unpack_hex
from abiloom.common.staging import materialize, run_with_metrics
from abiloom.common.tuning import settings, run_concurrently
from abiloom.operators.columns import with_envelope, without_envelope
from abiloom.operators.decoding import decode_logs, filter_by_status
from abiloom.operators.labelling import EventIndex
from abiloom.operators.logs import attach_sender
from abiloom.plans.outputs import check_row_counts
from abiloom.schema import ENVELOPE_SCHEMA, LOG_SCHEMA
from abiloom.sources.event_tables import read_envelope_columns, write_parquet_tables
from abiloom.sources.keyed_table import KeyedTable
from abiloom.sources.piece_copies import copy_excluding_blocks

DEFINITION_COLUMNS = ("signature", "indexed_flags", "column_names")
SETTLED, RAW = "settled", "raw"

_REPLACED = "replaced"
_CATALOGUE_SCHEMA = """
    table_name string, status string, signature string, indexed_flags string, column_names string,
    column_types string, location string, lot string, n_logs bigint, n_without_sender bigint,
    n_contracts bigint, first_block bigint, last_block bigint"""
# Tables that store raw logs, each mapped to the column that precedes data and topics.
_RAW_TABLES = {"unknown": "reason", "failed": "reason", RAW: "origin"}
# Each task sorts its decoded logs by output partition, and they are many times larger than stored
# logs. To avoid spilling, use small input splits, and hash join the senders when they are small
# enough instead of using a sort-merge join.
_WRITE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def decode_chain(
    logs: DataFrame,
    transactions: DataFrame,
    registry: DataFrame,
    out: str,
    checksum: bool = False,
) -> DataFrame:
    """Decode all logs into one typed Parquet table per event definition, replacing earlier tables.

    A log whose transaction is missing has a null sender. Returns the catalogue of the event tables.
    """
    index = EventIndex.by_address(registry)
    partitions = write_pieces(logs, transactions, index, out, checksum)
    return filter_by_status(
        open_catalogue(logs.sparkSession, out).replace(partitions), "decoded"
    )


def retry_undecoded(
    spark: SparkSession, registry: DataFrame, out: str, checksum: bool = False
) -> DataFrame:
    """Retry decoding the unknown and failed logs of earlier runs with an updated registry.

    Logs that now decode are appended to their event tables; previously decoded logs aren't read.
    Returns ``table_totals``.
    """
    catalogue = open_catalogue(spark, out)
    undecoded = catalogue.read().filter("status IN ('unknown', 'failed')")
    if not undecoded.isEmpty():
        index = EventIndex.by_address(registry)
        partitions = write_pieces(
            read_stored_logs(undecoded), None, index, out, checksum
        )
        catalogue.upsert(in_place_of(undecoded, partitions))
    return table_totals(catalogue.read())


def open_catalogue(spark: SparkSession, out: str) -> KeyedTable:
    """Open the catalogue of active and replaced table partitions in an output directory."""
    return KeyedTable(spark, f"{out}/catalogue", ["location"], _CATALOGUE_SCHEMA)


def filter_active_partitions(partitions: DataFrame) -> DataFrame:
    """Return the catalogue rows of partitions that haven't been replaced."""
    return partitions.filter(col("status") != _REPLACED)


def in_place_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """Build a single catalogue upsert that replaces the ``old`` partitions with the ``new`` ones."""
    return new.unionByName(old.withColumn("status", lit(_REPLACED)))


def table_totals(catalogue: DataFrame) -> DataFrame:
    """Return one row per event table, with its log counts and block range across all partitions."""
    tables = filter_by_status(catalogue, "decoded").groupBy(
        *DEFINITION_COLUMNS, "table_name"
    )
    return tables.agg(
        F.sum("n_logs").alias("n_logs"),
        F.sum("n_without_sender").alias("n_without_sender"),
        F.min("first_block").alias("first_block"),
        F.max("last_block").alias("last_block"),
    )


def read_event_table(spark: SparkSession, out: str, table_name: str) -> DataFrame:
    """Read all rows of one table in the catalogue, which may also be 'unknown', 'failed' or 'raw'."""
    partitions = filter_active_partitions(open_catalogue(spark, out).read()).filter(
        col("table_name") == table_name
    )
    if partitions.isEmpty():
        raise FileNotFoundError(
            f"the catalogue under {out} has no table {table_name!r}"
        )
    return _read_partitions(partitions).select("row.*")


def read_stored_logs(partitions: DataFrame) -> DataFrame:
    """Read logs and their ``lot`` from raw table partitions, in the ``write_pieces`` input schema."""
    return without_envelope(
        _read_partitions(partitions).select("row.*", "lot").drop("reason")
    )


def write_pieces(
    logs: DataFrame,
    transactions: DataFrame | None,
    index: EventIndex,
    out: str,
    checksum: bool,
) -> DataFrame:
    """Decode logs into a new directory in one pass and return the catalogue rows of its partitions.

    Without ``transactions``, the logs must have a ``msg_sender`` column. A ``lot`` column is
    optional. If there is an ``origin`` column, logs in unsettled lots are also written to ``raw``.
    """
    spark = logs.sparkSession
    folder = make_dir(spark, f"{out}/tables/{uuid.uuid4().hex}")
    routed = decode_logs(logs, index, ["cells"], checksum)
    if "lot" not in logs.columns:
        routed = routed.withColumn("lot", lit(SETTLED))
    routed = _route_to_tables(routed)
    if transactions is not None:
        routed = _with_senders(routed, transactions)
    definitions = _table_definitions(index)
    schemas = Lookup(
        definitions.selectExpr("table_name AS table", "column_types"), ["table"]
    )
    if schemas.fits:
        # Reattach the column types here to keep them out of the shuffle for the sender join.
        routed = schemas.join(routed.drop("column_types"))
    default_conf = {
        key: value
        for key, value in _WRITE_SETTINGS.items()
        if not spark.conf.get(key, None)
    }
    with settings(spark, default_conf):
        write_parquet_tables(with_envelope(routed), folder)

    (partition_stats, metrics), n_logs = run_concurrently(
        spark,
        lambda: run_with_metrics(
            _read_partition_stats(spark, folder), materialize, logs=_total_log_count()
        ),
        logs.count,
    )
    check_row_counts(n_logs, metrics["logs"])
    return partition_stats.join(definitions, "table_name").select(
        StructType.fromDDL(_CATALOGUE_SCHEMA).names
    )


def rewrite_without_blocks(
    partitions: DataFrame, dropped_blocks: DataFrame, out: str
) -> tuple[DataFrame, DataFrame]:
    """Copy the ``partitions`` that span a dropped block to a new directory, excluding its logs.

    ``dropped_blocks`` has ``n_logs`` per ``lot``, ``block_number`` and ``block_hash``. Returns the
    catalogue rows of those partitions and of their copies. No log is shuffled or decoded again.
    """
    folder = make_dir(partitions.sparkSession, f"{out}/tables/{uuid.uuid4().hex}")
    blocks_by_lot = dropped_blocks.groupBy("lot").agg(
        collect_set("block_number").alias("blocks")
    )
    spans_dropped_block = (
        "exists(blocks, block -> block BETWEEN first_block AND last_block)"
    )
    old = materialize(
        Lookup(blocks_by_lot, ["lot"])
        .join(partitions, "inner")
        .filter(spans_dropped_block)
        .drop("blocks")
    )
    # Keep partitions from different writes in separate directories, as file names may collide.
    write_id = md5(regexp_replace("location", "(/[^/]*){2}$", ""))
    target_path = concat_ws(
        "/", lit(folder), write_id, substring_index("location", "/", -2)
    )
    copied = copy_excluding_blocks(
        old.withColumn("target", target_path), dropped_blocks
    )
    partition_stats = materialize(
        _aggregate_partition_stats(copied.groupBy("location"))
    )
    new = old.drop(*partition_stats.drop("location").columns).join(
        partition_stats, "location"
    )
    n_dropped = dropped_blocks.agg(zeroifnull(F.sum("n_logs"))).first()[0]
    check_row_counts(
        old.agg(_total_log_count()).first()[0] - n_dropped,
        new.agg(_total_log_count()).first()[0],
    )
    return old, new.withColumn("location", target_path).select(partitions.columns)


def _total_log_count() -> Column:
    """Sum ``n_logs`` over partitions, excluding ``raw``, whose logs are also in another table."""
    return zeroifnull(F.sum(when(col("status") != RAW, col("n_logs"))))


def _route_to_tables(outcomes: DataFrame) -> DataFrame:
    """Set each log's ``table``, ``column_types`` and ``cells``, so one write covers all tables."""

    def build_raw_row(table: Column, schema_table: str) -> Column:
        cells = array(_RAW_TABLES[schema_table], "data", to_json("topics"))
        column_types = lit(_raw_column_types(schema_table)).alias("column_types")
        return struct(table.alias("table"), column_types, cells.alias("cells"))

    typed_row = struct(col("table.name").alias("table"), "table.column_types", "cells")
    rows = [
        when(col("status") == "decoded", typed_row).otherwise(
            build_raw_row(col("status"), "failed")
        )
    ]
    if "origin" in outcomes.columns:
        rows.append(when(col("lot") != SETTLED, build_raw_row(lit(RAW), RAW)))
    other_columns = outcomes.drop("table", "cells").columns
    return outcomes.select(*other_columns, inline(array(*rows))).filter(
        isnotnull("table")
    )


def _with_senders(routed: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add ``msg_sender``. The join shuffles every log and transaction, so hex columns are packed."""
    hex_columns = ("transaction_hash", "block_hash", "address")
    senders = pack_hex(transactions, "hash", "from_address")
    joined = attach_sender(pack_hex(routed, *hex_columns), senders, "left")
    return unpack_hex(joined, *hex_columns, "msg_sender")


def _read_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute statistics for each partition under ``folder`` by reading its files."""
    table_name = col("table_name")
    grouped = read_envelope_columns(spark, folder).groupBy(
        col("table").alias("table_name"), "lot"
    )
    return _aggregate_partition_stats(grouped).withColumns(
        {
            "status": when(table_name.isin(*_RAW_TABLES), table_name).otherwise(
                "decoded"
            ),
            "location": concat(
                lit(f"{folder}/table="), table_name, lit("/lot="), "lot"
            ),
        }
    )


def _aggregate_partition_stats(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        count("*").alias("n_logs"),
        count_if(isnull("msg_sender")).alias("n_without_sender"),
        count_distinct("address").alias("n_contracts"),
        F.min("blockNumber").alias("first_block"),
        F.max("blockNumber").alias("last_block"),
    )


def _table_definitions(index: EventIndex) -> DataFrame:
    """Return the definition and column types of each event table in the index and each raw table."""
    event_tables = index.for_decoding(into_tables=True).definitions.table.select(
        col("table.name").alias("table_name"),
        "table.signature",
        "table.indexed_flags",
        array_join("table.column_names", ",").alias("column_names"),
        "table.column_types",
    )
    map_args = [
        lit(value) for name in _RAW_TABLES for value in (name, _raw_column_types(name))
    ]
    raw_tables = event_tables.sparkSession.range(1, numPartitions=1).select(
        explode(create_map(*map_args))
    )
    return event_tables.unionByName(
        raw_tables.toDF("table_name", "column_types"), allowMissingColumns=True
    )


def _raw_column_types(table_name: str) -> str:
    first_field = StructField(_RAW_TABLES[table_name], StringType())
    return types_to_json(
        StructType([first_field, LOG_SCHEMA["data"], LOG_SCHEMA["topics"]])
    )


def _read_partitions(partitions: DataFrame) -> DataFrame:
    """Read partitions that have the same columns, returning a ``row`` struct and its ``lot``.

    Only partition metadata is collected to the driver. Partitions written with different registries
    may name struct fields differently, so they are cast by position to a common schema. If there
    are no partitions, the result is an empty table of raw logs.
    """
    schema_groups = sorted(
        partitions.groupBy("column_types").agg(collect_list("location")).collect()
    )
    schema_groups = schema_groups or [(_raw_column_types(RAW), [])]
    schemas = [
        StructType([*types_from_json(types), *ENVELOPE_SCHEMA])
        for types, _ in schema_groups
    ]
    lot = regexp_extract("_metadata.file_path", "/lot=([^/]*)/[^/]*$", 1).alias("lot")
    dfs = []
    for schema, (_, paths) in zip(schemas, schema_groups):
        df = partitions.sparkSession.read.schema(schema).parquet(*paths)
        dfs.append(df.select(struct("*").cast(schemas[0]).alias("row"), lot))
    return reduce(DataFrame.union, dfs)
