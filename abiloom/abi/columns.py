"""Derive the order, names and Spark types of the argument columns in an event's table."""

import hashlib
import json
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from abiloom.abi.events import AbiType, Event
from abiloom.schema import ENVELOPE_COLUMNS

EXACT_DECIMAL = DecimalType(38, 0)
# Parquet and Arrow readers reject schemas nested much deeper than this.
_MAX_SCHEMA_DEPTH = 24


class ArgumentColumn(NamedTuple):
    """A column of an event's table and its ABI type as stored in the log."""

    name: str
    type: AbiType


def argument_columns(event: Event) -> list[ArgumentColumn]:
    """Return the argument columns, indexed inputs first. Tuples are flattened; arrays are not."""
    inputs = sorted(event.inputs, key=lambda arg: not arg.indexed)
    leaves = [
        leaf
        for arg in inputs
        for leaf in _flatten_tuples(("args", arg.name), arg.logged_type)
    ]
    names = flatten_names([path for path, _ in leaves], reserved=ENVELOPE_COLUMNS)
    return [
        ArgumentColumn(name, abi_type) for name, (_, abi_type) in zip(names, leaves)
    ]


def argument_schema(event: Event, wide_int_type: DataType = StringType()) -> StructType:
    """Return the Spark schema of the event's argument columns."""
    columns = argument_columns(event)
    return StructType(
        [StructField(c.name, spark_type(c.type, wide_int_type)) for c in columns]
    )


def types_to_json(schema: StructType) -> str:
    """Serialize a schema as a JSON object mapping column names to types."""
    return json.dumps({field.name: field.dataType.jsonValue() for field in schema})


def types_from_json(text: str) -> StructType:
    """Deserialize a schema produced by ``types_to_json``."""
    fields = [
        {"name": name, "type": data_type}
        for name, data_type in json.loads(text).items()
    ]
    return StructType.fromJson({"fields": fields})


def table_name(event: Event) -> str:
    """Return the event name suffixed with a hash of its signature, indexed flags and column names.

    The hash gives each overload its own table and keeps names stable as definitions are added.
    """
    names = ",".join(column.name for column in argument_columns(event))
    digest = hashlib.sha256(
        repr((event.signature, event.indexed_flags, names)).encode()
    )
    prefix = re.sub(r"\W", "_", event.name, flags=re.ASCII)[:64]
    return f"{prefix}_{digest.hexdigest()[:12]}"


def spark_type(abi_type: AbiType, wide_int_type: DataType = StringType()) -> DataType:
    """Map an ABI type to a Spark type that represents all of its values losslessly.

    Integers over 38 digits default to base-10 strings. Arrays nested too deeply for a schema are
    stored as JSON strings.
    """
    if abi_type.depth > _MAX_SCHEMA_DEPTH:
        return StringType()
    if abi_type.kind == "array":
        return ArrayType(spark_type(abi_type.element, wide_int_type))
    if abi_type.kind == "tuple":
        members = zip(member_names(abi_type), abi_type.members)
        return StructType(
            [StructField(n, spark_type(m.type, wide_int_type)) for n, m in members]
        )
    if abi_type.kind == "bool":
        return BooleanType()
    if abi_type.kind == "number" and not abi_type.scale:
        magnitude = 2 ** (8 * abi_type.width - abi_type.signed)
        if magnitude <= 2**63:
            return LongType()
        return EXACT_DECIMAL if magnitude < 10**38 else wide_int_type
    return StringType()


def member_names(abi_type: AbiType) -> list[str]:
    """Return unique struct field names for a tuple nested in an array."""
    return _deduplicate_names([member.name for member in abi_type.members], reserved=())


def flatten_names(paths: Sequence[Sequence[str]], reserved: Sequence[str]) -> list[str]:
    """Return a unique name for each leaf field, falling back to its full path on a collision."""
    counts = _count_names([path[-1] for path in paths], reserved)
    names = [
        path[-1] if counts[path[-1].lower()] == 1 else "_".join(path) for path in paths
    ]
    return _deduplicate_names(names, reserved)


def _deduplicate_names(names: list[str], reserved: Sequence[str]) -> list[str]:
    counts = _count_names(names, reserved)
    suffixed = [
        n if counts[n.lower()] == 1 else f"{n}_{index}" for index, n in enumerate(names)
    ]
    return names if suffixed == names else _deduplicate_names(suffixed, reserved)


def _count_names(names: Sequence[str], reserved: Sequence[str]) -> Counter:
    return Counter(name.lower() for name in (*names, *reserved))


def _flatten_tuples(
    path: tuple[str, ...], abi_type: AbiType
) -> Iterator[tuple[tuple[str, ...], AbiType]]:
    stack = [(path, abi_type)]
    while stack:
        path, abi_type = stack.pop()
        if abi_type.kind != "tuple":
            yield path, abi_type
        stack += [
            ((*path, member.name), member.type) for member in reversed(abi_type.members)
        ]
