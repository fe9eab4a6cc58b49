"""Column functions over ABI entries: signatures, topic hashes, layouts and table columns.

ABI types can nest to any depth and Spark has no Keccak-256, so these are Python Arrow UDFs. They
process each distinct entry once per batch and never run on logs.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, from_json
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from abiloom.abi.columns import (
    argument_columns,
    argument_schema,
    spark_type,
    table_name,
    types_to_json,
)
from abiloom.abi.events import Event
from abiloom.abi.layout import LAYOUT_TYPE, build_event_layout
from abiloom.functions.keccak import topic_hashes

_DESCRIPTION_SCHEMA = (
    StructType()
    .add("event", StringType())
    .add("signature", StringType())
    .add("topic0", StringType())
    .add("indexed_flags", StringType())
    .add("anonymous", BooleanType())
    .add("n_topics", IntegerType())
    .add("definition_id", StringType())
    .add("table_name", StringType())
)
_EVENT_SCHEMA = StructType(
    [StructField("entry_index", IntegerType()), *_DESCRIPTION_SCHEMA]
).add("entry", StringType())
_COLUMN_SCHEMA = (
    StructType()
    .add("column_name", StringType())
    .add("abi_type", StringType())
    .add("spark_type", StringType())
)
_TABLE_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("signature", StringType())
    .add("indexed_flags", StringType())
    .add("column_names", ArrayType(StringType()))
    .add("column_types", StringType())
)


@arrow_udf(ArrayType(_EVENT_SCHEMA))
def describe_events(abis: pa.Array) -> pa.Array:
    """Return metadata for the valid events in each array of ABI entries.

    The arrays may contain nulls but must not be null themselves. ``entry`` is the event's JSON and
    ``entry_index`` its index in the array. Events with the same ``definition_id`` have identical
    types, indexed flags and names.
    """
    entries = abis.flatten()
    lengths = abis.value_lengths().to_numpy()
    entry_offsets = np.append(0, lengths.cumsum())
    entry_indices = pa.array(
        np.arange(len(entries)) - entry_offsets[:-1].repeat(lengths), pa.int32()
    )
    descriptions = _map_events(entries, _describe_events, _DESCRIPTION_SCHEMA)
    is_event = descriptions.is_valid().to_numpy(zero_copy_only=False)
    events = pa.StructArray.from_arrays(
        [entry_indices, *descriptions.flatten(), entries], _EVENT_SCHEMA.names
    )
    event_offsets = pa.array(np.append(0, is_event.cumsum())[entry_offsets], pa.int32())
    return pa.ListArray.from_arrays(event_offsets, events.filter(is_event))


def entry_to_layout(entry: Column | str = "entry") -> Column:
    """Return the layout that ``decode_payload`` needs for an event's ABI entry."""
    return from_json(_layout_json_udf(entry), LAYOUT_TYPE)


def entry_to_table(entry: Column | str = "entry") -> Column:
    """Return an event's table metadata: ``name``, definition, and argument names and types.

    ``column_types`` is a JSON object that maps each column name to its Spark type.
    """
    return _table_udf(entry)


def entry_to_columns(entry: Column | str = "entry") -> Column:
    """Return the name, ABI type and Spark type of each argument column in an event's table."""
    return _columns_udf(entry)


@arrow_udf(StringType())
def _layout_json_udf(entries: pa.Array) -> pa.Array:
    def serialize_layouts(events: list[Event]) -> list[str]:
        return [json.dumps(build_event_layout(event)) for event in events]

    return _map_events(entries, serialize_layouts, StringType())


@arrow_udf(_TABLE_SCHEMA)
def _table_udf(entries: pa.Array) -> pa.Array:
    def describe_table(event: Event) -> tuple:
        schema = argument_schema(event)
        types_json = types_to_json(schema)
        return (
            table_name(event),
            event.signature,
            event.indexed_flags,
            schema.names,
            types_json,
        )

    return _map_events(
        entries, lambda events: list(map(describe_table, events)), _TABLE_SCHEMA
    )


@arrow_udf(ArrayType(_COLUMN_SCHEMA))
def _columns_udf(entries: pa.Array) -> pa.Array:
    def describe_columns(event: Event) -> list[tuple]:
        return [
            (name, abi_type.canonical, spark_type(abi_type).simpleString())
            for name, abi_type in argument_columns(event)
        ]

    return _map_events(
        entries,
        lambda events: list(map(describe_columns, events)),
        ArrayType(_COLUMN_SCHEMA),
    )


def _describe_events(events: list[Event]) -> list[tuple]:
    hashes = topic_hashes([event.signature for event in events])
    return [
        (
            e.name,
            e.signature,
            topic0,
            e.indexed_flags,
            e.anonymous,
            e.n_topics,
            e.id,
            table_name(e),
        )
        for e, topic0 in zip(events, hashes)
    ]


def _map_events(
    entries: pa.Array, convert: Callable[[list[Event]], list], result_type: DataType
) -> pa.Array:
    """Apply ``convert`` to the parsed events, returning null for entries that aren't valid events."""
    encoded = entries.dictionary_encode()
    events = [_try_parse_event(entry) for entry in encoded.dictionary.to_pylist()]
    converted = iter(convert([event for event in events if event]))
    results = [next(converted) if event else None for event in events]
    return pa.array(results, to_arrow_type(result_type)).take(encoded.indices)


def _try_parse_event(entry: str) -> Event | None:
    try:
        parsed = json.loads(entry)
        if not isinstance(parsed, dict) or parsed.get("type") != "event":
            return None
        # Reject lone surrogates: JSON can encode them, but they can't be hashed or stored.
        json.dumps(parsed, ensure_ascii=False).encode()
        return Event.of(parsed)
    except ValueError:
        return None
