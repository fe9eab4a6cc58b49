"""Queries that decode individual event types into typed tables, across all emitting contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lower, when

from abiloom.abi.columns import EXACT_DECIMAL
from abiloom.analytics.tokens import APPROVAL_EVENT, TRANSFER_EVENT
from abiloom.common.staging import work_dir
from abiloom.common.writing import overwrite_writer
from abiloom.operators.columns import flatten_structs, project_envelope, with_envelope
from abiloom.operators.logs import attach_sender
from abiloom.operators.typed import decode_event, decode_events
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.csv_logs import read_csv, write_csv
from abiloom.sources.tables import Tables

ADJUSTED = "Adjusted(address indexed account, int256 amount, bool flag, bytes4 tag)"
BATCH = "Batch((uint8 kind, bytes body)[] calls)"
CONFIGURED = """Configured(
    address keeper, bool active, bytes4 selector,
    uint8 tier, int24 tick, uint64 nonce, int96 margin)"""
MATCHED = """Matched(
    (address buyer, uint256 amount) bid,
    (address seller, uint256 amount, (uint16 bps, address payee) fee) ask,
    uint32 blockNumber, bool)"""
RELAYED = "Relayed(uint32 indexed lane, string memo, bytes payload)"
ROUTED = """Routed(
    string indexed route, uint16 hops, int32 indexed shift,
    (address gate, uint8 lane) indexed via)"""
TALLIED = (
    "Tallied(uint16[3] weights, address[] voters, uint32[][] rounds, string[] choices)"
)


def token_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token transfer with its payer, payee, exact amount, sender and timestamp.

    One row per log row, from any contract, that decodes as the three-topic Transfer event and has a
    matching transaction. The sender is the transaction sender, which may differ from the payer.
    """
    tables = Tables(spark, data_dir)
    transfers = attach_sender(
        decode_event(tables.logs, TRANSFER_EVENT), tables.transactions
    )
    return project_envelope(transfers, "args.*")


def decode_indexed_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Routed events, whose arguments are mostly indexed and stored in the topics.

    An indexed string or tuple is logged as its hash, so ``route`` and ``via`` can be matched but
    not decoded. One row per successfully decoded log row.
    """
    return _decode_event_arguments(spark, data_dir, ROUTED)


def decode_static_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Configured events, which have address, bool, fixed-size bytes and narrow int arguments.

    Each argument maps to the narrowest Spark type that covers its range. One row per successfully
    decoded log row; logs with a value that exceeds its declared width are excluded.
    """
    return _decode_event_arguments(spark, data_dir, CONFIGURED)


def decode_wide_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode unsigned and signed 256-bit amounts as exact strings, and as decimals where they fit.

    One row per log row that decodes as Approval or Adjusted. ``amount_decimal`` is null for amounts
    over 38 digits; values are never rounded.
    """
    decoded = decode_events(
        Tables(spark, data_dir).logs, approval=APPROVAL_EVENT, adjusted=ADJUSTED
    )
    amounts = decoded.select(
        *CHAIN_ORDER,
        lower("address").alias("address"),
        when(isnotnull("approval"), "Approval").otherwise("Adjusted").alias("event"),
        coalesce("approval.amount", "adjusted.amount").alias("amount"),
    )
    return amounts.withColumn("amount_decimal", col("amount").try_cast(EXACT_DECIMAL))


def decode_transfers_as_decimals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log with the Transfer topic hash, with its decimal amount or failure reason.

    Intended for tools that can't aggregate numeric strings. Amounts over 38 digits fail with the
    reason 'overflow'.
    """
    logs = Tables(spark, data_dir).spread_logs
    decoded = decode_event(logs, TRANSFER_EVENT, wide_ints="decimal", on_error="keep")
    return decoded.select(
        *CHAIN_ORDER, lower("address").alias("address"), "args.*", "reason"
    )


def decode_dynamic_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Relayed events (variable-length string and bytes) and round-trip them through CSV.

    Quotes, commas, line breaks and empty strings are all preserved. One row per successfully
    decoded log row.
    """
    relayed = _decode_event_arguments(spark, data_dir, RELAYED)
    csv_dir = work_dir(spark, "relayed")
    write_csv(overwrite_writer(relayed), csv_dir)
    return read_csv(spark, csv_dir, relayed.schema)


def decode_array_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Tallied events, which have fixed-size, dynamic and nested arrays, to one row per log.

    Empty arrays decode to empty lists. A single invalid element fails decoding for the whole log.
    """
    return _decode_event_arguments(spark, data_dir, TALLIED)


def decode_tuple_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Batch events, which have an array of variable-length structs, to one row per log.

    Structs inside an array are not flattened. A single invalid element fails decoding for the
    whole log.
    """
    return _decode_event_arguments(spark, data_dir, BATCH)


def flatten_struct_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Matched events and flatten their nested structs, resolving column name collisions.

    The two ``amount`` fields and the ``blockNumber`` argument are named by their full paths, so no
    column overwrites another. One row per successfully decoded log row.
    """
    matched = with_envelope(decode_event(Tables(spark, data_dir).logs, MATCHED))
    return flatten_structs(matched.select("args", "logIndex", "address", "blockNumber"))


def _decode_event_arguments(
    spark: SparkSession, data_dir: str, declaration: str
) -> DataFrame:
    decoded = decode_event(Tables(spark, data_dir).logs, declaration)
    return decoded.select(*CHAIN_ORDER, lower("address").alias("address"), "args.*")
