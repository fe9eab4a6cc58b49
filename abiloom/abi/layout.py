"""Event layouts: the positions of an event's values in a log, as data that Spark can join on.

Positions refer to the log's *text*: its topics and data concatenated, each keeping its ``0x``
prefix. They are 1-based character positions, as in SQL, and all sizes are in hex digits.

A layout consists of *cursors*. Each has a ``path``, a position ``at``, and a ``slot`` describing
what it points to:

- a **value**, with the ``kind`` used to decode it and its output column index, ``cell``;
- a **container**: an array, a dynamic tuple, or the content of a string or bytes. ``members`` is
  the index of the cursor group that describes one element. If ``pointer`` is set, ``at`` holds an
  offset relative to the cursor's ``base``;
- a **mark**, which reads no data. It emits the punctuation that serializes an array as JSON.

Group 0 holds the event's top-level inputs. For ``Paid(address indexed to, uint8[] tiers)``::

    group 0:  value "to" at 69,  mark "[",  container "tiers" at 135 with members 1,  mark "]"
    group 1:  mark ",",  value at 0

``depth`` is the container nesting depth. At depth 0, ``cells`` maps each column to its cursor.
"""

import json
from itertools import count

from abiloom.abi.columns import member_names, spark_type
from abiloom.abi.events import AbiType, Event, Walk, run_trampoline

_SLOT_TYPE = """struct<
    kind: string, abi_type: string, signed: boolean, scale: int, cell: int, quoted: boolean,
    mark: string, pointer: boolean, count: int, stride: int, members: int>"""
_CURSOR_TYPE = (
    f"struct<slot: {_SLOT_TYPE}, path: string, base: int, at: int, width: int>"
)
LAYOUT_TYPE = f"""struct<
    shape: string, n_topics: int, head_size: int, depth: int, cells: array<int>,
    groups: array<array<{_CURSOR_TYPE}>>>"""

_HEX_PREFIX_LENGTH = len("0x")
TOPIC_LENGTH = _HEX_PREFIX_LENGTH + 64
# No log has this many digits, so larger declared sizes are all equivalent. Clamping to it keeps
# offset arithmetic from overflowing.
_MAX_POSITION = 2**30


def build_event_layout(event: Event) -> dict:
    """Build the event's layout as a JSON-serializable dict matching ``LAYOUT_TYPE``."""
    builder = _LayoutBuilder()
    topic_starts = count(
        _HEX_PREFIX_LENGTH + (0 if event.anonymous else TOPIC_LENGTH), TOPIC_LENGTH
    )
    data_start = event.n_topics * TOPIC_LENGTH + _HEX_PREFIX_LENGTH
    cursors, head_size = {}, 0
    # Cells are numbered in column order, with indexed inputs first; cursors keep declared order.
    for index, arg in sorted(
        enumerate(event.inputs), key=lambda item: not item[1].indexed
    ):
        if arg.indexed:
            position = 1 + next(topic_starts)
        else:
            position = 1 + data_start + head_size
            head_size += _head_digits(arg.type)
        cursors[index] = run_trampoline(
            builder.place(arg.logged_type, arg.name, position)
        )
    root_cursors = [cursor for index in sorted(cursors) for cursor in cursors[index]]
    builder.groups[0] = [cursor | {"base": 1 + data_start} for cursor in root_cursors]
    cursor_index_by_cell = {
        cursor["slot"].get("cell"): i for i, cursor in enumerate(root_cursors)
    }
    return {
        "shape": event.shape,
        "n_topics": event.n_topics,
        "head_size": min(head_size, _MAX_POSITION),
        "depth": builder.depth(root_cursors),
        "cells": [cursor_index_by_cell.get(cell) for cell in range(builder.n_cells)],
        "groups": builder.groups,
    }


class _LayoutBuilder:
    """Collects cursor groups and assigns cell indices while traversing an event's types."""

    def __init__(self) -> None:
        self.groups: list[list[dict]] = [[]]
        self.n_cells = 0
        self._depths = [0]

    def depth(self, cursors: list[dict]) -> int:
        """Return the maximum container nesting depth of the given cursors."""
        child_groups = [c["slot"]["members"] for c in cursors if "members" in c["slot"]]
        return max((1 + self._depths[group] for group in child_groups), default=0)

    def place(
        self, abi_type: AbiType, path: str, position: int, cell: int | None = None
    ) -> Walk:
        """Build cursors for a value at ``position`` in its parent. ``cell`` is set in arrays."""
        if abi_type.kind == "tuple":
            return (yield self._tuple(abi_type, path, position, cell))
        in_array = cell is not None
        if not in_array:
            cell, self.n_cells = self.n_cells, self.n_cells + 1
        if abi_type.kind == "array":
            return (yield self._array(abi_type, path, position, cell))
        slot = {
            "kind": abi_type.kind,
            "abi_type": abi_type.canonical,
            "signed": abi_type.signed,
            "scale": abi_type.scale,
            "cell": cell,
            "quoted": in_array
            and spark_type(abi_type).typeName() not in ("long", "boolean"),
        }
        if abi_type.width:
            return [_make_cursor(slot, path, position, width=2 * abi_type.width)]
        content = [_make_cursor(slot, "", 0, width=None)]
        container = self._container(
            "content", content, pointer=True, length=None, stride=2
        )
        return [_make_cursor(container, path, position)]

    def _array(self, abi_type: AbiType, path: str, position: int, cell: int) -> Walk:
        element = [
            _make_mark_cursor(",", cell),
            *(yield self.place(abi_type.element, "", 0, cell)),
        ]
        stride = _head_digits(abi_type.element)
        container = self._container(
            "array", element, abi_type.dynamic, abi_type.length, stride
        )
        return [
            _make_mark_cursor("[", cell),
            _make_cursor(container, path, position),
            _make_mark_cursor("]", cell),
        ]

    def _tuple(
        self, abi_type: AbiType, path: str, position: int, cell: int | None
    ) -> Walk:
        """Build cursors for a tuple: inline if static, as a single-element container if dynamic."""
        prefix, offset = ("", 0) if abi_type.dynamic else (path, position)
        cursors = []
        for index, (field, member) in enumerate(
            zip(member_names(abi_type), abi_type.members)
        ):
            if cell is not None:
                cursors.append(
                    _make_mark_cursor(
                        f"{',' if index else ''}{json.dumps(field)}:", cell
                    )
                )
            cursors += yield self.place(
                member.type, f"{prefix}.{member.name}", offset, cell
            )
            offset += _head_digits(member.type)
        if abi_type.dynamic:
            container = self._container(
                "tuple", cursors, pointer=True, length=1, stride=offset
            )
            cursors = [_make_cursor(container, path, position)]
        return (
            cursors
            if cell is None
            else [_make_mark_cursor("{", cell), *cursors, _make_mark_cursor("}", cell)]
        )

    def _container(
        self,
        kind: str,
        members: list[dict],
        pointer: bool,
        length: int | None,
        stride: int,
    ) -> dict:
        """Register a cursor group and return a slot for elements ``stride`` digits apart.

        If ``length`` is None, the element count is read from the log.
        """
        self.groups.append(members)
        self._depths.append(self.depth(members))
        return {
            "kind": kind,
            "pointer": pointer,
            "count": None if length is None else min(length, _MAX_POSITION),
            "stride": min(stride, _MAX_POSITION),
            "members": len(self.groups) - 1,
        }


def _head_digits(abi_type: AbiType) -> int:
    return 2 * abi_type.head_size


def _make_cursor(slot: dict, path: str, position: int, width: int | None = 0) -> dict:
    return {
        "slot": slot,
        "path": path,
        "base": 0,
        "at": min(position, _MAX_POSITION),
        "width": width,
    }


def _make_mark_cursor(text: str, cell: int) -> dict:
    return _make_cursor({"kind": "mark", "mark": text, "cell": cell}, "", 0)
