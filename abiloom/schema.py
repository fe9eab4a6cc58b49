"""Schemas for input logs and for the trailing metadata columns of every decoded table."""

from pyspark.sql.types import ArrayType, LongType, StringType, StructType, TimestampType

LOG_SCHEMA = (
    StructType()
    .add("log_index", LongType())
    .add("transaction_hash", StringType())
    .add("transaction_index", LongType())
    .add("address", StringType())
    .add("data", StringType())
    .add("topics", ArrayType(StringType()))
    .add("block_timestamp", StringType())
    .add("block_number", LongType())
    .add("block_hash", StringType())
)
EXPORT_SCHEMA = StructType(list(LOG_SCHEMA)).add("msg_sender", StringType())

LOG_FIELDS = tuple(EXPORT_SCHEMA.names)
INTEGER_FIELDS = ("log_index", "transaction_index", "block_number")
REQUIRED_FIELDS = (*INTEGER_FIELDS, "transaction_hash", "address")

# Unique key of a log, and its sort order on the chain.
CHAIN_ORDER = ("block_number", "log_index")

# Log metadata columns, which follow the argument columns in a decoded table.
ENVELOPE_SCHEMA = (
    StructType()
    .add("event", StringType())
    .add("logIndex", LongType())
    .add("transactionIndex", LongType())
    .add("transactionHash", StringType())
    .add("address", StringType())
    .add("blockHash", StringType())
    .add("blockNumber", LongType())
    .add("block_timestamp", TimestampType())
    .add("msg_sender", StringType())
    .add("block_timestamp_unix", LongType())
)
ENVELOPE_COLUMNS = tuple(ENVELOPE_SCHEMA.names)

UNKNOWN = "Unknown"
ZERO_ADDRESS = "0x" + "0" * 40
