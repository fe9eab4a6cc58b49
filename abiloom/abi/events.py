"""Parse event definitions from ABI entries or Solidity-style declarations."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from typing import Any

WORD_BYTES = 32
# No log has this many bytes, so larger declared sizes can safely be clamped to it.
_MAX_HEAD_SIZE = 2**64

Walk = Generator["Walk", Any, Any]

# Solidity ABI type aliases mapped to their canonical types.
_ALIASES = {
    "uint": "uint256",
    "int": "int256",
    "fixed": "fixed128x18",
    "ufixed": "ufixed128x18",
}
# Types without a size suffix, mapped to (kind, width in bytes).
_UNSIZED = {
    "address": ("address", 20),
    "bool": ("bool", 1),
    "function": ("bytes", 24),
    "bytes": ("bytes", None),
    "string": ("string", None),
}


def run_trampoline(generator: Walk) -> Any:
    """Run a type tree traversal on an explicit stack, since types may nest to any depth.

    In place of each recursive call, the generator yields a sub-generator and is sent its result.
    """
    stack, result = [generator], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


@dataclass(frozen=True)
class AbiType:
    """A parsed ABI type, represented as a tree.

    ``kind`` is number, address, bool, bytes, string, array or tuple; the last two have no ``name``.
    ``width`` is set only for single-word types and is the number of bytes that hold the value.
    A ``dynamic`` type is referenced by an offset. ``head_size`` is the number of bytes a value
    occupies in the head of its enclosing tuple or array, and ``depth`` is its nesting depth.
    """

    name: str
    kind: str
    width: int | None = None
    signed: bool = False
    scale: int = 0
    element: AbiType | None = None
    length: int | None = None
    members: tuple[Argument, ...] = ()
    dynamic: bool = False
    head_size: int = WORD_BYTES
    depth: int = 0

    @property
    def canonical(self) -> str:
        """The canonical type string used in signatures."""
        return self.name or run_trampoline(_format_type(self))


@dataclass(frozen=True)
class Argument:
    """An event input or tuple member. The name defaults to ``arg`` followed by its index."""

    name: str
    type: AbiType
    indexed: bool = False

    @property
    def logged_type(self) -> AbiType:
        """The type stored in the log. Indexed strings, bytes, arrays and tuples are hashed."""
        return (
            parse_type("bytes32") if self.indexed and not self.type.width else self.type
        )


@dataclass(frozen=True)
class Event:
    """An event definition. Logs of an ``anonymous`` event omit the leading topic hash."""

    name: str
    inputs: tuple[Argument, ...]
    anonymous: bool = False

    @classmethod
    def of(cls, definition: Event | dict | str) -> Event:
        """Read an ABI entry, its JSON text, or text like ``Paid(address indexed to, uint8 tier)``.

        Raises ``ValueError`` unless it has a name and inputs of standard types.
        """
        if isinstance(definition, Event):
            return definition
        if isinstance(definition, str):
            is_json = definition.lstrip().startswith("{")
            definition = (
                json.loads(definition) if is_json else declaration_to_entry(definition)
            )
        name = definition.get("name")
        if not name or not isinstance(name, str):
            raise ValueError("an event needs a name")
        inputs = run_trampoline(_parse_arguments(definition.get("inputs")))
        return cls(name, inputs, definition.get("anonymous") is True)

    @property
    def signature(self) -> str:
        """The canonical ``Name(type,type)`` signature, whose hash is a log's first topic."""
        return f"{self.name}({','.join(arg.type.canonical for arg in self.inputs)})"

    @property
    def indexed_flags(self) -> str:
        """A bit string with 1 for each input stored in a topic and 0 for each in the data."""
        return "".join("1" if arg.indexed else "0" for arg in self.inputs)

    @property
    def shape(self) -> str:
        """A key that determines how a log is decoded. Events sharing it differ only in names."""
        return f"{self.signature.removeprefix(self.name)} {self.indexed_flags} {self.n_topics}"

    @property
    def id(self) -> str:
        """A hash of the types, indexed flags and all names."""
        key_parts = (self.name, self.shape, *_iter_argument_names(self.inputs))
        return hashlib.sha256(repr(key_parts).encode()).hexdigest()[:24]

    @property
    def n_topics(self) -> int:
        """The number of topics in each of the event's logs."""
        return sum(arg.indexed for arg in self.inputs) + (not self.anonymous)


def parse_type(text: str, components: list[dict] | None = None) -> AbiType:
    """Parse an ABI type string. ``components`` defines the members of a tuple type."""
    return run_trampoline(_parse_type_steps(text, components))


def _parse_type_steps(text: str, components: object) -> Walk:
    base, suffixes = re.fullmatch(r"([^\[]*)(.*)", text, re.DOTALL).groups()
    if not re.fullmatch(r"(\[(0|[1-9][0-9]*)?\])*", suffixes):
        raise ValueError(f"not a standard ABI type: {text!r}")
    parsed = (
        _make_tuple_type((yield _parse_arguments(components)))
        if base == "tuple"
        else _parse_elementary_type(base)
    )
    for length in re.findall(r"\[([0-9]*)\]", suffixes):
        parsed = _make_array_type(parsed, int(length) if length else None)
    return parsed


def _make_array_type(element: AbiType, length: int | None) -> AbiType:
    dynamic = length is None or element.dynamic
    size = WORD_BYTES if dynamic else min(length * element.head_size, _MAX_HEAD_SIZE)
    derived_fields = {"dynamic": dynamic, "head_size": size, "depth": 1 + element.depth}
    return AbiType("", "array", element=element, length=length, **derived_fields)


def _make_tuple_type(members: tuple[Argument, ...]) -> AbiType:
    dynamic = any(member.type.dynamic for member in members)
    size = WORD_BYTES if dynamic else sum(member.type.head_size for member in members)
    depth = 1 + max((member.type.depth for member in members), default=0)
    return AbiType(
        "", "tuple", members=members, dynamic=dynamic, head_size=size, depth=depth
    )


def _parse_elementary_type(text: str) -> AbiType:
    text = _ALIASES.get(text, text)
    if text in _UNSIZED:
        kind, width = _UNSIZED[text]
        return AbiType(text, kind, width, dynamic=width is None)
    if (match := re.fullmatch(r"bytes([1-9][0-9]?)", text)) and int(
        match[1]
    ) <= WORD_BYTES:
        return AbiType(text, "bytes", int(match[1]))
    if number_match := re.fullmatch(
        r"(u?)(?:int([1-9][0-9]*)|fixed([1-9][0-9]*)x([1-9][0-9]*))", text
    ):
        bits = int(number_match[2] or number_match[3])
        scale = int(number_match[4] or 0)
        if bits % 8 == 0 and bits <= 256 and scale <= 80:
            return AbiType(
                text, "number", bits // 8, signed=not number_match[1], scale=scale
            )
    raise ValueError(f"not a standard ABI type: {text!r}")


def _parse_arguments(entries: object) -> Walk:
    """Parse an ABI entry's ``inputs`` or a tuple's ``components``."""
    if not isinstance(entries, list) or not all(
        isinstance(entry, dict) for entry in entries
    ):
        raise ValueError("inputs and components must be lists of objects")
    arguments = []
    for index, entry in enumerate(entries):
        abi_type = yield _parse_type_steps(
            str(entry.get("type")), entry.get("components")
        )
        name = str(entry.get("name") or f"arg{index}")
        arguments.append(Argument(name, abi_type, entry.get("indexed") is True))
    return tuple(arguments)


def _format_type(abi_type: AbiType) -> Walk:
    if abi_type.kind == "array":
        length = "" if abi_type.length is None else abi_type.length
        return (yield _format_type(abi_type.element)) + f"[{length}]"
    members = []
    for member in abi_type.members:
        members.append((yield _format_type(member.type)))
    return abi_type.name or f"({','.join(members)})"


def _iter_argument_names(arguments: tuple[Argument, ...]) -> Iterator[str]:
    """Yield the names of the arguments and of all their nested members."""
    stack = [_make_tuple_type(arguments)]
    while stack:
        abi_type = stack.pop()
        yield from (member.name for member in abi_type.members)
        stack += (
            [abi_type.element]
            if abi_type.element
            else [m.type for m in abi_type.members]
        )


def declaration_to_entry(declaration: str) -> dict:
    """Convert text like ``Batch((uint8 kind, bytes body)[] calls) anonymous`` to an ABI entry."""
    match = re.fullmatch(
        r"\s*([\w$]+)\((.*)\)\s*(anonymous)?\s*", declaration, re.DOTALL
    )
    if not match:
        raise ValueError(f"not an event declaration: {declaration!r}")
    name, inputs, anonymous = match.groups()
    entry = {"type": "event", "name": name, "inputs": _parse_declarations(inputs)}
    return entry | {"anonymous": bool(anonymous)}


def _parse_declarations(text: str) -> list[dict]:
    """Parse argument declarations into ABI inputs, splitting only on top-level commas."""
    entries, buffer = [], []
    for fragment in text.split(",") if text.strip() else []:
        buffer.append(fragment)
        argument = ",".join(buffer).strip()
        if argument.count("(") != argument.count(")"):
            continue
        match = re.fullmatch(
            r"(?:\((.*)\))?(\S*)(\s+indexed\b)?\s*(\S*)", argument, re.DOTALL
        )
        if not match:
            raise ValueError(f"not an argument declaration: {argument!r}")
        members, type_text, indexed, name = match.groups()
        entry = {"name": name, "type": type_text, "indexed": bool(indexed)}
        if members is not None:
            entry.update(
                type=f"tuple{type_text}", components=_parse_declarations(members)
            )
        entries.append(entry)
        buffer = []
    if buffer:
        raise ValueError(f"unbalanced parentheses: {text!r}")
    return entries
