"""A single Spark expression that decodes a log of any event, given the event's layout as a column.

Because the layout is data (see ``abiloom.abi.layout``), the same query plan decodes a single
contract or a chain with a million event definitions, entirely in the JVM. The expression has four
steps, each of which binds a variable for the next:

1. ``digits``: the log's topics and data as one lowercase string, after hex validation;
2. ``cursors``: the position of every value, found by expanding containers one level at a time;
3. ``texts``: the decoded value at each cursor, or null if it is invalid;
4. the requested *views* (output fields), or the reason why decoding failed.

Multiple offsets may point to the same content, so a few kilobytes can expand to billions of values.
When no view is requested, the log is therefore validated without being fully expanded: each
distinct container is visited once.

Like all higher-order functions, these steps are interpreted rather than code-generated. Well-formed
logs of the most common shapes take a fast path that does support code generation.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from abiloom.abi.events import Event
from abiloom.functions import words
from abiloom.functions.flat_events import build_flat_event_sql
from abiloom.functions.sql import let, named_struct

# A view is held in one row, which must fit in task memory. This caps expansion at about a million
# values, or 32 MB, beyond the log's own size. Logs that don't reuse offsets never come close.
_MAX_ROW_DIGITS = 1 << 26
# Errors that can occur within a log's data, highest priority first.
_ERROR_REASONS = ("bad_offset", "bad_padding", "bad_utf8")
# A container ID packs its member group index into the high bits and its position into these low bits.
_POSITION_BITS = 36

# The shapes of token transfers and approvals, which make up most of any chain's logs.
_FAST_PATH_EVENTS = (
    "Fungible(address indexed, address indexed, uint256)",
    "Collectible(address indexed, address indexed, uint256 indexed)",
)

# Cast to binary for constant-time indexing; Spark scans a string from the start to find a position.
_DIGITS_SQL = "binary(lower(concat_ws('', topics, data)))"
# The value at cursor ``c``, including its padding up to a multiple of 64 hex digits.
_PADDED_VALUE_SQL = "string(substr(digits, c.at, c.width + 63 & -64))"

_LEAVES_SQL = "zip_with(cursors, texts, (c, text) -> struct(c.slot.cell, {} AS json))".format(
    """CASE
        WHEN c.slot.quoted IS NOT TRUE THEN text
        WHEN c.slot.kind = 'string' THEN btrim(to_json(array(text)), '[]')
        ELSE concat('"', text, '"') END"""
)
_CELLS_WITH_ARRAYS_SQL = """transform(layout.cells, (_, cell) ->
    array_join(filter(leaves, leaf -> leaf.cell = cell).json, ''))"""
_VIEWS = {
    "arg_values": """IF(layout.depth = 0, texts,
                        filter(texts, (_, i) -> cursors[i].slot.mark IS NULL))""",
    "arguments": """filter(
        zip_with(cursors, texts, (c, value) -> struct(c.path, c.slot.abi_type, value)),
        argument -> argument.abi_type IS NOT NULL)""",
    "addresses": "array_distinct(filter(texts, (_, i) -> cursors[i].slot.kind = 'address'))",
    "cells": f"""IF(layout.depth = 0, transform(layout.cells, i -> texts[i]),
                    {let("leaves", _LEAVES_SQL, _CELLS_WITH_ARRAYS_SQL)})""",
}


def decode_payload(views: Sequence[str] = (), address_map: str | None = None) -> Column:
    """Decode the ``topics`` and ``data`` columns using the ``layout`` column.

    Returns a struct of ``reason``, which is null on success, and the requested views, which are
    null on failure:

    - ``arg_values``: every value as a string, depth-first in declaration order;
    - ``arguments``: the same values as structs of ``path``, ``abi_type`` and ``value``;
    - ``addresses``: the distinct values of type address;
    - ``cells``: one string per column of the event's table, with arrays as JSON.

    If reused offsets would make the views too large for one row, the reason is 'too_large'.
    ``address_map`` optionally names a map column from each address to its output form.
    """
    if unknown_views := set(views) - set(_VIEWS):
        raise ValueError(
            f"unknown views {sorted(unknown_views)}; choose from {sorted(_VIEWS)}"
        )

    def build_failure(reason: str) -> str:
        return named_struct({"reason": f"'{reason}'", **dict.fromkeys(views, "NULL")})

    success = named_struct({"reason": "NULL", **{view: _VIEWS[view] for view in views}})
    result_sql = f"""CASE
        WHEN texts IS NULL THEN {build_failure("bad_offset")}
        WHEN layout.depth > 0 AND size(texts) = 0 THEN {build_failure("too_large")}
        WHEN forall(texts, text -> text IS NOT NULL) THEN {success}
        WHEN {_has_bad_padding()} THEN {build_failure("bad_padding")}
        ELSE {build_failure("bad_utf8")} END"""

    kinds_to_decode = words.VALUE_KINDS if set(views) - {"addresses"} else ["address"]
    decoded = let(
        "texts",
        f"transform(cursors, c -> {_decode_cursor_value(kinds_to_decode, address_map)})",
        result_sql,
    )
    decoded = let("cursors", _value_cursors(with_paths="arguments" in views), decoded)
    decoded = let(
        "digits",
        _DIGITS_SQL,
        decoded if views else named_struct({"reason": _highest_priority_error()}),
    )
    return expr(
        f"""CASE {" ".join(_fast_path_branch(event, views, address_map) for event in _FAST_PATH_EVENTS)}
        WHEN {words.hex_to_bytes("data")} IS NULL OR exists(topics, t -> NOT {words.is_word("t")})
            THEN {build_failure("bad_hex")}
        WHEN NOT array_size(topics) <=> layout.n_topics THEN {build_failure("topic_count")}
        WHEN octet_length(data) - 2 < layout.head_size THEN {build_failure("short_data")}
        ELSE {decoded} END"""
    )


def _fast_path_branch(
    declaration: str, views: Sequence[str], address_map: str | None
) -> str:
    """Build a CASE branch for well-formed logs of one shape whose integer fits in 120 bits."""
    narrow_event = Event.of(declaration.replace("uint256", "uint120"))
    is_valid, (*addresses, number) = build_flat_event_sql(narrow_event)
    if address_map:
        addresses = [f"{address_map}[{address}]" for address in addresses]
    value_exprs = [*addresses, number]
    arguments = [
        f"struct(layout.groups[0][{i}].path, layout.groups[0][{i}].slot.abi_type, {value_expr} AS value)"
        for i, value_expr in enumerate(value_exprs)
    ]
    view_exprs = {
        "arg_values": f"array({', '.join(value_exprs)})",
        "arguments": f"array({', '.join(arguments)})",
        "addresses": f"array_distinct(array({', '.join(addresses)}))",
        "cells": f"array({', '.join(value_exprs)})",
    }
    result_sql = named_struct(
        {"reason": "NULL", **{view: view_exprs[view] for view in views}}
    )
    return f"WHEN layout.shape = '{Event.of(declaration).shape}' AND {is_valid} THEN {result_sql}"


def _highest_priority_error() -> str:
    """Build SQL for the log's highest-priority error in ``_ERROR_REASONS``, or null if it is valid.

    Each level is a set of distinct containers that are expanded one at a time, so memory scales
    with the size of the log rather than its number of values. Error codes are indices into
    ``_ERROR_REASONS``, and 3 means no error.
    """
    is_padded = words.has_valid_padding("string", _PADDED_VALUE_SQL, "c.width")
    error_code = f"""CASE
        WHEN c.slot.members IS NOT NULL OR {_decode_cursor_value((), None)} IS NOT NULL THEN 3
        WHEN c.slot.kind = 'string' AND {is_padded} THEN 2
        ELSE 1 END"""
    container_id = (
        f"shiftleft(bigint(c.slot.members), {_POSITION_BITS}) + {_container_start()}"
    )
    child_ids = f"transform(filter(cursors, c -> c.slot.members IS NOT NULL), c -> {container_id})"
    error_codes = f"transform(cursors, c -> {error_code})"
    next_state = {
        "fault": f"IF(cursors IS NULL, 0, least(found.fault, array_min({error_codes})))",
        "containers": f"array_union(found.containers, coalesce({child_ids}, array()))",
    }
    # Zero-size elements are all identical, so validating one is enough.
    element_count = "IF(c.slot.stride = 0, least(n, 1), n)"
    expanded = let(
        "frame",
        _element_bounds(element_count),
        f"IF(frame IS NULL, NULL, {_expand_cursor(False)})",
    )
    expanded = let("start", f"container & {(1 << _POSITION_BITS) - 1}", expanded)
    group_index = f"int(shiftright(container, {_POSITION_BITS}))"
    expanded = let(
        "c", f"owners[int(array_position(numbers, {group_index})) - 1]", expanded
    )
    cursors = f"CASE WHEN container = 0 THEN layout.groups[0] WHEN container > 0 THEN {expanded} END"
    next_level = f"""aggregate(
        level.containers, struct(level.fault, slice(level.containers, 1, 0) AS containers),
        (found, container) -> {let("cursors", cursors, named_struct(next_state))})"""
    error_reason = f"""aggregate(
        array_repeat(0, layout.depth + 1), struct(3 AS fault, array(0L) AS containers),
        (level, _) -> {next_level}, level -> get(array{_ERROR_REASONS}, level.fault))"""
    group_indices = "transform(owners, owner -> owner.slot.members)"
    return let(
        "owners", "flatten(layout.groups)", let("numbers", group_indices, error_reason)
    )


def _value_cursors(with_paths: bool) -> str:
    """Build SQL for the cursors of all values and marks (JSON punctuation), in order.

    The result is null if anything is out of bounds, and empty if it would exceed the row size limit.
    """
    leaf_frame = named_struct({"first": "0", "count": "0", "size": "2L"})
    frame = f"IF(c.slot.members IS NULL, {leaf_frame}, {let('start', _container_start(), _element_bounds('n'))})"
    total_size = "aggregate(frames, 0D, (total, frame) -> total + frame.size)"
    expanded = (
        f"flatten(zip_with(level, frames, (c, frame) -> {_expand_cursor(with_paths)}))"
    )
    next_level = let(
        "frames",
        f"transform(level, c -> {frame})",
        f"""CASE {total_size} <= {_MAX_ROW_DIGITS} + 2L * length(digits)
            WHEN true THEN {expanded} WHEN false THEN slice(level, 1, 0) END""",
    )
    levels = "array_repeat(0, layout.depth)"
    return f"aggregate({levels}, layout.groups[0], (level, _) -> {next_level})"


def _container_start() -> str:
    """Build SQL for the start of the container at cursor ``c``; null if its offset is unreadable."""
    return f"IF(c.slot.pointer, c.base + 2 * {_read_uint32_at('c.at')}, c.at)"


def _element_bounds(element_count: str) -> str:
    """Build SQL for the ``first`` position, ``count`` and total ``size`` of ``n`` elements at ``start``.

    The result is null if they are out of bounds, so a bogus declared length allocates no memory.
    """
    first_position = "start + IF(c.slot.count IS NULL, 64, 0)"
    frame = {
        "first": f"int({first_position})",
        "count": f"try_cast({element_count} AS int)",
        "size": "n * IF(c.slot.stride = 0, 64, c.slot.stride)",
    }
    in_bounds = (
        f"{first_position} + (n * c.slot.stride + 63 & -64) - 1 <= length(digits)"
    )
    checked_frame = f"IF({in_bounds}, {named_struct(frame)}, NULL)"
    return let(
        "n", f"coalesce(c.slot.count, {_read_uint32_at('start')})", checked_frame
    )


def _expand_cursor(with_paths: bool) -> str:
    """Build SQL that expands cursor ``c`` into its elements' cursors. A leaf expands to itself."""
    is_array = "c.slot.kind = 'array'"
    path = f"c.path || IF({is_array}, '[' || i || ']', '') || member.path"
    member_cursor = named_struct(
        {
            "slot": "member.slot",
            "path": path if with_paths else "''",
            "base": "frame.first",
            "at": "frame.first + i * c.slot.stride + member.at",
            "width": "coalesce(member.width, 2 * frame.count)",
        }
    )
    element = f"""transform(layout.groups[c.slot.members],
                            member -> IF(member.slot.mark IS NULL, {member_cursor}, member))"""
    elements = f"transform(array_repeat(0, IF({is_array}, frame.count, 1)), (_, i) -> {element})"
    # Every array element starts with a comma separator; drop it from the first one.
    trimmed = f"slice(flatten({elements}), IF({is_array}, 2, 1), {2**30})"
    return f"IF(c.slot.members IS NULL, array(c), {trimmed})"


def _read_uint32_at(position: str) -> str:
    """Build SQL that reads an offset or length word; null if out of bounds or wider than 32 bits."""
    fits_uint32 = f"substr(digits, int({position}), 56) = binary(repeat('0', 56))"
    number = f"bigint(conv(string(substr(digits, int({position}) + 56, 8)), 16, 10))"
    return f"IF({position} + 63 <= length(digits) AND {fits_uint32}, {number}, NULL)"


def _decode_cursor_value(
    kinds_to_decode: Sequence[str], address_map: str | None
) -> str:
    """Build SQL that decodes the value at cursor ``c`` to a string, or null if it is invalid.

    Kinds outside ``kinds_to_decode`` are only validated, which for strings still requires decoding.
    """
    cases = []
    for kind in words.VALUE_KINDS:
        is_padded = words.has_valid_padding(kind, "word", "c.width", "c.slot.signed")
        value_expr = words.value_text(
            kind, "word", "c.width", "c.slot.signed", "c.slot.scale"
        )
        if kind == "address" and address_map:
            value_expr = f"{address_map}[{value_expr}]"
        if kind != "string" and kind not in kinds_to_decode:
            value_expr = "''"
        cases.append(f"WHEN '{kind}' THEN IF({is_padded}, {value_expr}, NULL)")
    decoded = let("word", _PADDED_VALUE_SQL, f"CASE c.slot.kind {' '.join(cases)} END")
    return f"coalesce(c.slot.mark, {decoded})"


def _has_bad_padding() -> str:
    """Build SQL that checks whether any value failed to decode because of its padding.

    The only other cause of failure is a correctly padded string with invalid UTF-8.
    """
    is_padded = words.has_valid_padding("string", _PADDED_VALUE_SQL, "c.width")
    is_padding_error = f"text IS NULL AND NOT (c.slot.kind = 'string' AND {is_padded})"
    return f"array_contains(zip_with(cursors, texts, (c, text) -> {is_padding_error}), true)"
