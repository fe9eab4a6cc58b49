"""Event decoding and deduplication shared by the analytics modules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from abiloom.operators.columns import parse_block_time
from abiloom.operators.logs import deduplicate_logs
from abiloom.operators.typed import decode_event
from abiloom.schema import CHAIN_ORDER


def decode_distinct_events(
    logs: DataFrame, declaration: str, emitter_col: str
) -> DataFrame:
    """Decode and deduplicate the logs that match the declared event.

    Returns each log's chain position, transaction hash, timestamp, emitter and arguments.
    ``emitter_col`` names the output column for the lowercase address. Unused columns are pruned.
    """
    address = lower("address").alias(emitter_col)
    events = parse_block_time(decode_event(logs, declaration))
    return deduplicate_logs(
        events.select(
            *CHAIN_ORDER, "transaction_hash", "block_timestamp", address, "args.*"
        )
    )
