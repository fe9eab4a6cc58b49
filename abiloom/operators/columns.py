"""Column transformations for log tables: hex formats, timestamps, flattening and the envelope."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    struct,
    transform,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StructType, TimestampType

from abiloom.abi.columns import flatten_names
from abiloom.functions.hexes import to_checksum_address, uniform_hex
from abiloom.functions.times import parse_timestamp, utc_date, format_utc
from abiloom.schema import ENVELOPE_COLUMNS

_HEX_COLUMNS = ("transaction_hash", "address", "block_hash")
_ENVELOPE_NAMES = {
    "log_index": "logIndex",
    "transaction_index": "transactionIndex",
    "transaction_hash": "transactionHash",
    "block_hash": "blockHash",
    "block_number": "blockNumber",
}


def normalize_hex(df: DataFrame, columns: Sequence[str] = _HEX_COLUMNS) -> DataFrame:
    """Lowercase hex columns and add the ``0x`` prefix where it is missing."""
    return df.withColumns({name: uniform_hex(name) for name in columns})


def checksum_addresses(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert address columns to EIP-55 checksum format. Invalid addresses become null."""
    return df.withColumns({name: to_checksum_address(name) for name in columns})


def parse_block_time(df: DataFrame) -> DataFrame:
    """Parse ``block_timestamp`` from string to timestamp. Unparseable values become null."""
    if isinstance(df.schema["block_timestamp"].dataType, TimestampType):
        return df
    return df.withColumn("block_timestamp", parse_timestamp("block_timestamp"))


def add_unix_time(df: DataFrame) -> DataFrame:
    """Parse ``block_timestamp`` and add ``block_timestamp_unix``, its whole epoch seconds."""
    seconds = unix_seconds("block_timestamp")
    return parse_block_time(df).withColumn("block_timestamp_unix", seconds)


def add_block_date(df: DataFrame, pattern: str | None = None) -> DataFrame:
    """Parse ``block_timestamp`` and add its UTC date as ``block_date``.

    If a ``pattern`` such as ``yyyy-MM`` is given, the column is a string in that format.
    """
    block_date = (
        format_utc("block_timestamp", pattern)
        if pattern
        else utc_date("block_timestamp")
    )
    return parse_block_time(df).withColumn("block_date", block_date)


def with_envelope(logs: DataFrame) -> DataFrame:
    """Convert log metadata columns to the envelope names and formats used in decoded tables."""
    return add_unix_time(normalize_hex(logs)).withColumnsRenamed(_ENVELOPE_NAMES)


def without_envelope(logs: DataFrame) -> DataFrame:
    """Drop the envelope-only columns and restore the raw log column names."""
    raw_names = {
        envelope_name: raw_name for raw_name, envelope_name in _ENVELOPE_NAMES.items()
    }
    return logs.drop("event", "block_timestamp_unix").withColumnsRenamed(raw_names)


def project_envelope(logs: DataFrame, *leading_columns: Column | str) -> DataFrame:
    """Select ``leading_columns``, usually the event arguments, then the ten envelope columns."""
    return with_envelope(logs).select(*leading_columns, *ENVELOPE_COLUMNS)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten struct columns into their leaf fields. Arrays are left intact.

    A leaf keeps its field name unless that collides, case-insensitively, with another column. It is
    then named by its path, such as ``args_bid_amount``, so no value is overwritten.
    """
    leaves = [
        leaf
        for f in df.schema
        for leaf in _iter_leaf_fields((f.name,), _quoted_col(f.name), f.dataType)
    ]
    top_level_names = [path[0] for path, _ in leaves if len(path) == 1]
    names = iter(
        flatten_names(
            [path for path, _ in leaves if len(path) > 1], reserved=top_level_names
        )
    )
    return df.select(
        *[value.alias(next(names)) if path[1:] else value for path, value in leaves]
    )


def binary_to_hex(df: DataFrame) -> DataFrame:
    """Convert all binary values, including those in arrays and structs, to lowercase ``0x`` hex."""
    return df.select(
        *[_as_hex(_quoted_col(f.name), f.dataType).alias(f.name) for f in df.schema]
    )


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")


def _iter_leaf_fields(
    path: tuple[str, ...], value: Column, data_type: DataType
) -> Iterator[tuple[tuple[str, ...], Column]]:
    """Recursively yield the path and column of every non-struct field under ``value``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(
                (*path, field.name), value[field.name], field.dataType
            )
    else:
        yield path, value


def _as_hex(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, BinaryType):
        return concat(lit("0x"), lower(F.hex(value)))
    if isinstance(data_type, ArrayType):
        return transform(value, lambda element: _as_hex(element, data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [_as_hex(value[f.name], f.dataType).alias(f.name) for f in data_type]
        return when(value.isNotNull(), struct(*fields))
    return value
