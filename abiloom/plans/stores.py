"""Raw log storage: sorted by contract for fast exports, or archived in a compact binary form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lower, substring
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.tuning import run_concurrently
from abiloom.common.writing import overwrite_writer, save_table
from abiloom.functions.words import hex_to_bytes
from abiloom.operators.columns import binary_to_hex
from abiloom.operators.logs import filter_contract
from abiloom.plans.exports import export_contracts
from abiloom.schema import CHAIN_ORDER, LOG_SCHEMA
from abiloom.sources import csv_logs

# A longer address list would touch every file anyway, so it is joined without filter pushdown.
_MAX_FILTER_ADDRESSES = 10_000


def store_by_contract(logs: DataFrame, out: str) -> DataFrame:
    """Write all logs to ``logs``, sorted by lower-case address for efficient per-contract reads.

    Files cover contiguous address ranges, so their min/max statistics enable data skipping.
    The range key also includes the block, which avoids task skew on high-volume contracts.
    """
    df = logs.withColumn("address", lower("address"))
    df = df.withColumn("first_digit", substring("address", 3, 1))
    sort_keys = ["first_digit", "address", *CHAIN_ORDER]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return save_table(sorted_df, f"{out}/logs", ["first_digit"]).drop("first_digit")


def read_contract_logs(
    spark: SparkSession, store: str, contracts: DataFrame
) -> DataFrame:
    """Read a store's logs, pruning files that can't contain any address in ``contracts``."""
    schema = StructType(list(LOG_SCHEMA)).add("first_digit", "string")
    logs = spark.read.schema(schema).parquet(store)
    addresses = (
        contracts.select(lower("address")).distinct().take(_MAX_FILTER_ADDRESSES + 1)
    )
    if len(addresses) <= _MAX_FILTER_ADDRESSES:
        logs = logs.filter(
            col("first_digit").isin([address[2] for (address,) in addresses])
        )
        logs = filter_contract(
            logs, [address for (address,) in addresses], normalized=True
        )
    return logs.drop("first_digit")


def export_from_store(
    watched: DataFrame, store: str, transactions: DataFrame, out: str
) -> DataFrame:
    """Export the watched contracts' logs, with senders, from a store sorted by contract."""
    logs = read_contract_logs(watched.sparkSession, store, watched)
    return export_contracts(watched, logs, transactions, out)


def archive_as_bytes(logs: DataFrame, out: str) -> DataFrame:
    """Write logs to ``archive`` with hex columns converted to binary, which halves their size.

    Logs whose data or topics aren't valid even-length hex are written to ``quarantine`` unchanged.
    """
    binary_exprs = {
        name: hex_to_bytes(name)
        for name in ("transaction_hash", "address", "data", "block_hash")
    }
    binary_exprs["topics"] = f"transform(topics, topic -> {hex_to_bytes('topic')})"
    hex_values_sql = "array_append(coalesce(topics, array()), data)"
    has_invalid_hex = expr(
        f"exists({hex_values_sql}, text -> text IS NOT NULL AND {hex_to_bytes('text')} IS NULL)"
    )
    binary_logs = logs.filter(~has_invalid_hex).withColumns(
        {name: expr(sql) for name, sql in binary_exprs.items()}
    )
    archive, _ = run_concurrently(
        logs.sparkSession,
        lambda: save_table(binary_logs, f"{out}/archive"),
        lambda: save_table(logs.filter(has_invalid_hex), f"{out}/quarantine"),
    )
    return archive


def publish_archive(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write an archive to ``published`` as CSV, with all binary columns hex-encoded."""
    csv_df = csv_logs.serialize_topics(binary_to_hex(spark.read.parquet(source)))
    csv_logs.write_csv(overwrite_writer(csv_df), f"{out}/published")
    schema = StructType([StructField(name, StringType()) for name in csv_df.columns])
    published = csv_logs.read_csv(spark, f"{out}/published", schema, line_breaks=False)
    return csv_logs.cast_logs(published)
