"""Input tables, each stored as a Parquet dataset under a common folder."""

from pyspark.sql import DataFrame, SparkSession

from abiloom.common.tuning import spread
from abiloom.schema import CHAIN_ORDER, EXPORT_SCHEMA, LOG_SCHEMA

SCHEMAS = {
    "chain_logs": LOG_SCHEMA,
    "chain_transactions": (
        "hash string, from_address string, block_number bigint, block_timestamp string"
    ),
    "export_lines": "export_name string, file_name string, line_no bigint, line string",
    "csv_lines": "file_name string, line_no bigint, line string",
    "abi_registry": "abi_key string, abi_json string",
    "abi_edits": (
        "edit_id bigint, edited_at timestamp_ltz, abi_key string, abi_json string, "
        "may_overwrite boolean"
    ),
    "abi_responses": "response_id bigint, address string, fetched_at timestamp_ltz, body string",
    "abi_cache_files": "file_name string, content string",
    "proxy_slots": "address string, slot string, value string",
    "proxy_beacons": "beacon string, implementation string",
    "contract_tags": "address string, category string",
    "watched_contracts": "contract_name string, address string, abi_keyword string",
    "block_notices": (
        "notice_id bigint, noticed_at timestamp_ltz, block_number bigint, block_hash string"
    ),
    "fork_logs": EXPORT_SCHEMA,
}


def _table_property(name: str) -> property:
    return property(lambda tables: tables.load(name))


class Tables:
    """Reads the tables at ``{folder}/{name}.parquet`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def load(self, name: str) -> DataFrame:
        """Load a table by its name in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    logs = _table_property("chain_logs")
    transactions = _table_property("chain_transactions")
    export_lines = _table_property("export_lines")
    csv_lines = _table_property("csv_lines")
    registry = _table_property("abi_registry")
    edits = _table_property("abi_edits")
    responses = _table_property("abi_responses")
    cache_files = _table_property("abi_cache_files")
    slots = _table_property("proxy_slots")
    beacons = _table_property("proxy_beacons")
    tags = _table_property("contract_tags")
    watched = _table_property("watched_contracts")
    notices = _table_property("block_notices")
    fork_logs = _table_property("fork_logs")

    @property
    def spread_logs(self) -> DataFrame:
        """The logs, repartitioned for work that costs far more per row than the scan."""
        return spread(self.logs, *CHAIN_ORDER)
