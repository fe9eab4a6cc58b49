"""Unoptimized reference implementation of Solidity ABI hashing, encoding and decoding."""

import json
import re
from functools import cache

FAILURE_REASONS = (
    "bad_hex",
    "topic_count",
    "short_data",
    "bad_offset",
    "bad_padding",
    "bad_utf8",
)
_ELEMENTARY_TYPES = {"address", "bool", "string", "bytes", "function"} | {
    f"bytes{n}" for n in range(1, 33)
}
for _bits in range(8, 257, 8):
    _ELEMENTARY_TYPES |= {f"uint{_bits}", f"int{_bits}"}
    _ELEMENTARY_TYPES |= {
        f"{sign}fixed{_bits}x{n}" for sign in ("", "u") for n in range(1, 81)
    }


@cache
def keccak(text):
    def rotate_left(lane, shift):
        return (lane << shift % 64 | lane >> 64 - shift % 64) % 2**64

    message = bytearray(text.encode() + b"\x01")
    message += bytes(-len(message) % 136)
    message[-1] |= 0x80
    lanes = {(x, y): 0 for x in range(5) for y in range(5)}
    for start in range(0, len(message), 136):
        for i in range(17):
            lanes[i % 5, i // 5] ^= int.from_bytes(
                message[start + 8 * i :][:8], "little"
            )
        lfsr = 1
        for _ in range(24):
            c = [0] * 5
            for (x, _), lane in lanes.items():
                c[x] ^= lane
            lanes = {
                (x, y): v ^ c[x - 1] ^ rotate_left(c[x - 4], 1)
                for (x, y), v in lanes.items()
            }
            x, y, current = 1, 0, lanes[1, 0]
            for t in range(24):
                x, y = y, (2 * x + 3 * y) % 5
                current, lanes[x, y] = lanes[x, y], rotate_left(
                    current, (t + 1) * (t + 2) // 2
                )
            lanes = {
                (x, y): v ^ ~lanes[(x + 1) % 5, y] & lanes[(x + 2) % 5, y]
                for (x, y), v in lanes.items()
            }
            for j in range(7):
                lfsr = (lfsr << 1 ^ (lfsr >> 7) * 0x71) % 256
                lanes[0, 0] ^= (lfsr >> 1 & 1) << 2**j - 1
    return "0x" + b"".join(lanes[x, 0].to_bytes(8, "little") for x in range(4)).hex()


def checksum(address):
    digits = address[2:].lower()
    return "0x" + "".join(
        d.upper() if h >= "8" else d for d, h in zip(digits, keccak(digits)[2:])
    )


def is_hex(text, n_digits):
    return isinstance(text, str) and bool(
        re.fullmatch(f"0x[0-9a-fA-F]{{{n_digits}}}", text)
    )


def parse_strict_json(text):
    """Return the parsed value, or None if the text is not standard JSON."""
    try:
        return json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return None


@cache
def usable(abi_json):
    abi = parse_strict_json(abi_json)
    return isinstance(abi, list) and bool(abi)


def canonical(arg):
    base, suffix = re.fullmatch(r"([a-z0-9]*)((?:\[\d*\])*)", arg["type"]).groups()
    if base == "tuple":
        return f"({','.join(map(canonical, arg['components']))}){suffix}"
    base += {"uint": "256", "int": "256", "fixed": "128x18", "ufixed": "128x18"}.get(
        base, ""
    )
    if base not in _ELEMENTARY_TYPES:
        raise KeyError(base)
    return base + suffix


def describe_event(entry):
    signature = f"{entry['name']}({','.join(map(canonical, entry['inputs']))})"
    indexed_flags = "".join(
        str(int(arg.get("indexed") is True)) for arg in entry["inputs"]
    )
    anonymous = entry.get("anonymous") is True
    n_topics = indexed_flags.count("1") + (not anonymous)
    derived_fields = {
        "signature": signature,
        "topic0": keccak(signature),
        "flags": indexed_flags,
    }
    return {**entry, **derived_fields, "anonymous": anonymous, "n_topics": n_topics}


@cache
def events_of(abi_json):
    events = []
    for index, entry in enumerate(json.loads(abi_json) if usable(abi_json) else []):
        if (
            isinstance(entry, dict)
            and entry.get("type") == "event"
            and entry.get("name")
        ):
            try:
                events.append({**describe_event(entry), "index": index})
            except (KeyError, TypeError, AttributeError):
                continue
    return events


def named(args):
    return [(arg.get("name") or f"arg{index}", arg) for index, arg in enumerate(args)]


def parse_array_type(arg):
    """Return ``(element, length)``, or None for non-array types. Dynamic arrays have length None."""
    match = re.fullmatch(r"(.*)\[(\d*)\]", arg["type"])
    return match and ({**arg, "type": match[1]}, int(match[2]) if match[2] else None)


def is_hashed(arg):
    return bool(parse_array_type(arg)) or arg["type"] in ("tuple", "string", "bytes")


def static_size(arg):
    """Return the encoded size of a static type in bytes, or None for a dynamic type."""
    if array := parse_array_type(arg):
        element_size = static_size(array[0])
        return None if None in (element_size, array[1]) else element_size * array[1]
    if arg["type"] == "tuple":
        sizes = [static_size(component) for component in arg["components"]]
        return None if None in sizes else sum(sizes)
    return None if arg["type"] in ("string", "bytes") else 32


def head_size(args):
    return sum(32 if static_size(arg) is None else static_size(arg) for arg in args)


def word(number):
    return (number % 2**256).to_bytes(32)


def encode(args, values):
    """ABI-encode the values as a tuple. Pass addresses, bools and numbers as integers."""
    head, tail = b"", b""
    for arg, value in zip(args, values, strict=True):
        if array := parse_array_type(arg):
            length_prefix = word(len(value)) if array[1] is None else b""
            encoded = length_prefix + encode([array[0]] * len(value), value)
        elif arg["type"] == "tuple":
            encoded = encode(arg["components"], value)
        elif arg["type"] in ("string", "bytes"):
            content = value.encode() if isinstance(value, str) else value
            encoded = word(len(content)) + content + bytes(-len(content) % 32)
        else:
            encoded = (
                value.ljust(32, b"\0") if isinstance(value, bytes) else word(value)
            )
        if static_size(arg) is None:
            head = head + word(head_size(args) + len(tail))
            tail = tail + encoded
        else:
            head += encoded
    return head + tail


def encode_log(entry, *values):
    """Encode event argument values into a log's ``topics`` and ``data`` fields."""
    topics = [] if entry.get("anonymous") else [describe_event(entry)["topic0"]]
    non_indexed = []
    for arg, value in zip(entry["inputs"], values, strict=True):
        if not arg.get("indexed"):
            non_indexed.append((arg, value))
        elif is_hashed(arg):
            topics.append(keccak(repr(value)))
        else:
            topics.append("0x" + encode([arg], [value]).hex())
    data = encode([arg for arg, _ in non_indexed], [value for _, value in non_indexed])
    return {"topics": topics, "data": "0x" + data.hex()}


class _AbiDecoder:
    def __init__(self, data):
        self.data = data
        self.leaves = []
        self.faults = set()

    def take(self, start, size):
        if start + size > len(self.data):
            raise IndexError
        return self.data[start : start + size]

    def member(self, arg, path, base_offset, offset):
        if static_size(arg) is None:
            offset = base_offset + int.from_bytes(self.take(offset, 32))
        if array := parse_array_type(arg):
            element, count = array
            if count is None:
                count = int.from_bytes(self.take(offset, 32))
                offset = offset + 32
            stride = head_size([element])
            self.take(offset, count * stride)
            for i in range(count):
                self.member(element, f"{path}[{i}]", offset, offset + i * stride)
        elif arg["type"] == "tuple":
            for index, (name, component) in enumerate(named(arg["components"])):
                self.member(
                    component,
                    f"{path}.{name}",
                    offset,
                    offset + head_size(arg["components"][:index]),
                )
        elif arg["type"] in ("string", "bytes"):
            size = int.from_bytes(self.take(offset, 32))
            self.content(
                arg["type"], path, self.take(offset + 32, size + -size % 32), size
            )
        else:
            self.word(canonical(arg), path, self.take(offset, 32))

    def content(self, abi_type, path, padded, size):
        value = "0x" + padded[:size].hex()
        if any(padded[size:]):
            self.faults.add("bad_padding")
        if abi_type == "string":
            try:
                value = padded[:size].decode()
            except UnicodeDecodeError:
                self.faults.add("bad_utf8")
        self.leaves.append((path, abi_type, value))

    def word(self, abi_type, path, raw):
        sizes = [int(n) for n in re.findall(r"\d+", abi_type)]
        if abi_type.startswith(("bytes", "function")):
            return self.content(abi_type, path, raw, sizes[0] if sizes else 24)
        signed = abi_type.startswith(("int", "fixed"))
        number = int.from_bytes(raw, signed=signed)
        bits = {"address": 160, "bool": 1}.get(abi_type) or sizes[0] - signed
        if not -(2**bits) <= number < 2**bits:
            self.faults.add("bad_padding")
        value = {"address": f"0x{number:040x}", "bool": str(number == 1).lower()}.get(
            abi_type
        )
        if len(sizes) == 2:
            integer_part, fractional_part = divmod(abs(number), 10 ** sizes[1])
            value = f"{'-' * (number < 0)}{integer_part}.{fractional_part:0{sizes[1]}d}"
        self.leaves.append((path, abi_type, value or str(number)))


def decode(event, log):
    """Decode a log, returning ``(None, leaves)`` on success or ``(reason, None)`` on failure.

    Each leaf is a ``(path, type, value)`` tuple.
    """
    topics, data = log["topics"], log["data"]
    if not re.fullmatch("0x([0-9a-fA-F]{2})*+", data or ""):
        return "bad_hex", None
    if not all(is_hex(topic, 64) for topic in topics):
        return "bad_hex", None
    if event is None or event["n_topics"] != len(topics):
        return "topic_count", None
    decoder = _AbiDecoder(bytes.fromhex(data[2:]))
    if len(decoder.data) < head_size(
        arg for arg in event["inputs"] if not arg.get("indexed")
    ):
        return "short_data", None
    indexed_topics = iter(topics[not event["anonymous"] :])
    offset = 0
    try:
        for name, arg in named(event["inputs"]):
            if arg.get("indexed"):
                abi_type = "bytes32" if is_hashed(arg) else canonical(arg)
                decoder.word(abi_type, name, bytes.fromhex(next(indexed_topics)[2:]))
            else:
                decoder.member(arg, name, 0, offset)
                offset += head_size([arg])
    except IndexError:
        return "bad_offset", None
    return (
        (min(decoder.faults, key=FAILURE_REASONS.index), None)
        if decoder.faults
        else (None, decoder.leaves)
    )


def topic0(log):
    first_topic = (log["topics"] or [None])[0]
    return first_topic and first_topic.lower()


def fit(event, log):
    """Return the decoded values, or None if the log does not match the event or fails to decode."""
    if log["topics"] is None or not (
        event["anonymous"] or topic0(log) == event["topic0"]
    ):
        return None
    _, leaves = decode(event, log)
    return None if leaves is None else [value for _, _, value in leaves]


def outcome(abi_json, log):
    """Decode a log with an ABI and return its event name, status, reason, definition, leaves and values."""
    candidates = [
        e
        for e in events_of(abi_json)
        if not e["anonymous"] and e["topic0"] == topic0(log)
    ]
    if not candidates:
        return {"event": "Unknown", "status": "unknown", "values": None, "leaves": []}
    definition = next(
        (e for e in reversed(candidates) if e["n_topics"] == len(log["topics"])), None
    )
    reason, leaves = decode(definition, log)
    return {
        "event": candidates[0]["name"],
        "status": "failed" if reason else "decoded",
        "reason": reason,
        "definition": definition,
        "leaves": leaves or [],
        "values": None if reason else [value for _, _, value in leaves],
    }
