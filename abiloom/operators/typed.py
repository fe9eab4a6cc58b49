"""Decoding the logs of known events into typed columns."""

import json
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from abiloom.abi.columns import EXACT_DECIMAL, argument_schema
from abiloom.abi.events import Event
from abiloom.abi.layout import LAYOUT_TYPE, build_event_layout
from abiloom.functions.flat_events import is_flat, build_flat_event_sql
from abiloom.functions.keccak import topic_hashes
from abiloom.operators.decoding import apply_layouts, raise_on_failure
from abiloom.operators.labelling import first_topic

_WIDE_INT_TYPES = {"string": StringType(), "decimal": EXACT_DECIMAL}
_HAS_OVERFLOW_SQL = """exists(arguments, argument ->
    argument.abi_type RLIKE '^u?int' AND length(replace(argument.value, '-', '')) > 38)"""


def decode_event(
    logs: DataFrame,
    event: Event | dict | str,
    wide_ints: str = "string",
    checksum: bool = False,
    on_error: str = "drop",
) -> DataFrame:
    """Decode one event's logs across all contracts, adding ``event`` and a typed ``args`` struct.

    ``event`` is an ABI entry or a declaration such as ``Paid(address indexed to, uint256 amount)``.
    Integers that may exceed 38 digits are exact base-10 strings. With ``wide_ints="decimal"`` they
    are decimals, and larger values fail with 'overflow'. ``checksum`` formats addresses per EIP-55.

    ``on_error`` controls how to handle a log that has the event's topic hash but fails to decode:
    "drop" filters it out, "keep" keeps it with null ``args`` and a ``reason``, "fail" fails the job.
    """
    if wide_ints not in _WIDE_INT_TYPES:
        raise ValueError(f"wide_ints must be 'string' or 'decimal', not {wide_ints!r}")
    if on_error not in ("drop", "keep", "fail"):
        raise ValueError(f"on_error must be 'drop', 'keep' or 'fail', not {on_error!r}")
    event = Event.of(event)
    logs = logs.filter(_matches_topic0(event)).withColumn("event", lit(event.name))
    if is_flat(event) and wide_ints == "string" and not checksum and on_error == "drop":
        is_valid, args = _decode_flat_event(event)
        return logs.filter(is_valid).withColumn("args", args)
    decoded = _decode_cells(logs, event, wide_ints, checksum)
    if on_error == "keep":
        return decoded
    valid_logs = (
        raise_on_failure(decoded)
        if on_error == "fail"
        else decoded.filter("reason IS NULL")
    )
    return valid_logs.drop("reason")


def decode_events(logs: DataFrame, **events: Event | dict | str) -> DataFrame:
    """Decode the logs that match any of several events, in a single scan.

    Each keyword argument names a struct column that holds its event's typed values, or null for a
    log that doesn't match that event.
    """
    events = {name: Event.of(event) for name, event in events.items()}
    logs = logs.filter(reduce(operator.or_, map(_matches_topic0, events.values())))
    match_conditions = []
    for name, event in events.items():
        if is_flat(event):
            is_valid, args = _decode_flat_event(event)
            match_conditions.append(_matches_topic0(event) & is_valid)
            logs = logs.withColumn(name, when(match_conditions[-1], args))
        else:
            decoded = _decode_cells(logs, event, only=_matches_topic0(event))
            logs = decoded.drop("reason").withColumnRenamed("args", name)
            match_conditions.append(isnotnull(name))
    return logs.filter(reduce(operator.or_, match_conditions))


def _matches_topic0(event: Event) -> Column:
    """Check whether a log has the event's topic hash. Always true for an anonymous event."""
    return (
        lit(True)
        if event.anonymous
        else first_topic() == topic_hashes([event.signature])[0]
    )


def _decode_flat_event(event: Event) -> tuple[Column, Column]:
    """Return a predicate for logs that decode as a flat event, and a struct of its typed values."""
    is_valid_sql, value_exprs = build_flat_event_sql(event)
    fields = argument_schema(event).fields
    args = [
        expr(sql).cast(f.dataType).alias(f.name) for sql, f in zip(value_exprs, fields)
    ]
    return expr(is_valid_sql), struct(*args)


def _decode_cells(
    logs: DataFrame,
    event: Event,
    wide_ints: str = "string",
    checksum: bool = False,
    only: Column | None = None,
) -> DataFrame:
    """Add ``reason`` and ``args`` using the generic decoder, casting or parsing its string cells."""
    layout = from_json(lit(json.dumps(build_event_layout(event))), LAYOUT_TYPE)
    views = ["cells", "arguments"] if wide_ints == "decimal" else ["cells"]
    decoded = apply_layouts(logs.withColumn("layout", layout), views, checksum, only)
    if wide_ints == "decimal":
        overflow = when(expr(_HAS_OVERFLOW_SQL), "overflow")
        decoded = decoded.withColumn("reason", coalesce("reason", overflow))
    fields = argument_schema(event, _WIDE_INT_TYPES[wide_ints]).fields
    args = [
        _cast_cell(get("cells", i), f.dataType).alias(f.name)
        for i, f in enumerate(fields)
    ]
    is_valid = isnull("reason") & isnotnull("cells")
    return decoded.withColumn("args", when(is_valid, struct(*args))).drop(*views)


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return from_json(cell, data_type)
    return cell.cast(data_type)
