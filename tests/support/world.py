"""In-memory input tables, plus the parsers and derived views shared by the reference models."""

import csv
import json
import re
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.support import codec

LOG_FIELDS = (
    "log_index",
    "transaction_hash",
    "transaction_index",
    "address",
    "data",
    "topics",
    "block_timestamp",
    "block_number",
    "block_hash",
    "msg_sender",
)
INTEGER_FIELDS = ("log_index", "transaction_index", "block_number")
ZERO_ADDRESS = "0x" + "0" * 40


def entry(name, *inputs, anonymous=False):
    """An ABI entry. Each input is a ready dict, or text like ``address indexed to``."""
    return {
        "type": "event",
        "name": name,
        "inputs": list(map(arg, inputs)),
        "anonymous": anonymous,
    }


def arg(text, *components):
    if isinstance(text, dict):
        return text
    abi_type, *tokens = text.split()
    name = "".join(token for token in tokens if token != "indexed")
    tuple_fields = {"components": list(map(arg, components))} if components else {}
    return {
        "type": abi_type,
        "name": name,
        "indexed": "indexed" in tokens,
        **tuple_fields,
    }


_TRANSFER_PARTY_ARGS = ("address indexed payer", "address indexed payee")
TRANSFER = entry("Transfer", *_TRANSFER_PARTY_ARGS, "uint256 amount")
COLLECTIBLE_TRANSFER = entry("Transfer", *_TRANSFER_PARTY_ARGS, "uint256 indexed item")
APPROVAL = entry(
    "Approval", "address indexed owner", "address indexed spender", "uint256 amount"
)
TRANSFER_SINGLE = entry(
    "TransferSingle",
    "address indexed by",
    *_TRANSFER_PARTY_ARGS,
    "uint256 item",
    "uint256 amount",
)
TRANSFER_BATCH = entry(
    "TransferBatch",
    "address indexed by",
    *_TRANSFER_PARTY_ARGS,
    "uint256[] ids",
    "uint256[] amounts",
)
SWAPPED = entry(
    "Swapped", "address indexed trader", "int256 a0", "int256 a1", "uint160 quote"
)
RESERVES = entry("Reserves", "uint112 r0", "uint112 r1")
UPGRADED = entry("Upgraded", "address indexed implementation")
ADJUSTED = entry(
    "Adjusted", "address indexed who", "int256 amount", "bool flag", "bytes4 tag"
)
RELAYED = entry("Relayed", "uint32 indexed lane", "string memo", "bytes payload")
TALLIED = entry("Tallied", "uint16[3] w", "address[] v", "uint32[][] r", "string[] c")
BATCH = entry("Batch", arg("tuple[] calls", "uint8 kind", "bytes body"))
ROUTED = entry(
    "Routed",
    "string indexed route",
    "uint16 hops",
    "int32 indexed shift",
    arg("tuple indexed via", "address gate", "uint8 lane"),
)
CONFIGURED = entry(
    "Configured", "address", "bool", "bytes4", "uint8", "int24", "uint64", "int96"
)
MATCHED = entry(
    "Matched",
    arg("tuple bid", "address buyer", "uint256 amount"),
    arg(
        "tuple ask",
        "address seller",
        "uint256 amount",
        arg("tuple fee", "uint16", "address"),
    ),
    "uint32 blockNumber",
    "bool",
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pick_fields(row, *names):
    return tuple(row.get(name) for name in names)


def place(log):
    return log["block_number"], log["log_index"]


def emitter(log):
    return log["address"].lower()


def key_of(abi_key):
    return abi_key.lower() if codec.is_hex(abi_key, 40) else abi_key


def uniform(text):
    return None if text is None else "0x" + text.lower().removeprefix("0x")


@cache
def instant(text):
    time_pattern = r"\d\d:\d\d:\d\d(\.\d+)?"
    if not re.fullmatch(
        rf"\d{{4}}-\d\d-\d\d( {time_pattern} UTC|T{time_pattern}(Z|[+-][\d:]+))",
        text or "",
    ):
        return None
    try:
        return datetime.fromisoformat(text.replace(" UTC", "Z")).astimezone(UTC)
    except ValueError:
        return None


def day(row):
    block_time = instant(row["block_timestamp"])
    return block_time and block_time.date()


def get_envelope_values(log, event):
    block_time = instant(log["block_timestamp"])
    hex_values = [
        uniform(log[name]) for name in ("transaction_hash", "address", "block_hash")
    ]
    indexes = pick_fields(log, "log_index", "transaction_index")
    epoch_seconds = block_time and int(block_time.timestamp() // 1)
    return (
        event,
        *indexes,
        *hex_values,
        log["block_number"],
        block_time,
        log.get("msg_sender"),
        epoch_seconds,
    )


def _parse_integer_fields(fields):
    if all(
        re.fullmatch("[0-9]+", str(fields[n])) and int(fields[n]) < 2**63
        for n in INTEGER_FIELDS
    ):
        return {**fields, **{name: int(fields[name]) for name in INTEGER_FIELDS}}
    return None


def parse_json_line(line):
    """Parse a JSON line into log fields, or return the rejection reason if it is invalid."""
    if not line.strip(" \t"):
        return "blank"
    parsed = codec.parse_strict_json(line)
    if not isinstance(parsed, dict):
        return "not_object"
    fields = {name: parsed.get(name) for name in LOG_FIELDS}
    topics = [] if fields["topics"] is None else fields["topics"]
    if not isinstance(topics, list) or None in pick_fields(
        fields, "transaction_hash", "address"
    ):
        return "bad_field"
    string_values = [
        fields[name] for name in LOG_FIELDS if name not in (*INTEGER_FIELDS, "topics")
    ] + topics
    if not all(value is None or isinstance(value, str) for value in string_values):
        return "bad_field"
    raw_fields = json.loads(line, parse_int=str)
    return (
        _parse_integer_fields(
            fields | {name: raw_fields.get(name) for name in INTEGER_FIELDS}
        )
        or "bad_field"
    )


def parse_csv_line(header, line):
    """Parse a CSV line into log fields, or return None if it is invalid."""
    try:
        columns, cells = csv.reader([header, line], strict=True)
    except csv.Error:
        return None
    fields = {name: dict(zip(columns, cells)).get(name) or None for name in LOG_FIELDS}
    if len(columns) != len(cells) or None in pick_fields(
        fields, "transaction_hash", "address"
    ):
        return None
    if fields["topics"]:
        fields["topics"] = topics = codec.parse_strict_json(
            fields["topics"].replace("'", '"')
        )
        if not isinstance(topics, list) or not all(
            isinstance(topic, str) for topic in topics
        ):
            return None
    return _parse_integer_fields(fields)


class ReferenceDataset:
    def __init__(self, data_dir):
        self.folder = data_dir

    @cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @property
    def logs(self):
        return self.table("chain_logs")

    @cached_property
    def distinct(self):
        """Logs deduplicated and sorted by block number and log index."""
        return sorted({place(log): log for log in self.logs}.values(), key=place)

    @cached_property
    def senders(self):
        return {
            row["hash"]: row["from_address"] for row in self.table("chain_transactions")
        }

    def with_sender(self, logs):
        matched_logs = [log for log in logs if log["transaction_hash"] in self.senders]
        return [
            {**log, "msg_sender": self.senders[log["transaction_hash"]]}
            for log in matched_logs
        ]

    @cached_property
    def stored(self):
        return {row["abi_key"]: row["abi_json"] for row in self.table("abi_registry")}

    @cached_property
    def registry(self):
        return {
            key_of(key): self.stored[key] for key in sorted(self.stored, reverse=True)
        }

    def read(self, logs, registry=None):
        """Decode each log with the ABI registered for its address and attach the outcome."""
        abis = self.registry if registry is None else registry
        abis = {key: abi for key, abi in abis.items() if codec.is_hex(key, 40)}
        return [{**log, **codec.outcome(abis.get(emitter(log)), log)} for log in logs]

    @cached_property
    def outcomes(self):
        return self.read(self.logs)

    @cached_property
    def distinct_outcomes(self):
        return sorted({place(log): log for log in self.outcomes}.values(), key=place)

    def fitting(self, event_abi, repeats=False):
        """Return the logs matching an event, with decoded ``values`` and one key per leaf path."""
        event = codec.describe_event(event_abi)
        matches = []
        for log in self.logs if repeats else self.distinct:
            if (values := codec.fit(event, log)) is not None:
                leaf_values = {
                    path: value for path, _, value in codec.decode(event, log)[1]
                }
                matches.append({**log, **leaf_values, "values": values})
        return matches

    @cached_property
    def shard_lines(self):
        """Non-null export lines in file order, each with its parse result in ``parsed``."""
        lines = [row for row in self.table("export_lines") if row["line"] is not None]
        without_bom = [
            row | {"line": row["line"].removeprefix("\ufeff")} for row in lines
        ]
        lines = [
            stripped if row["line_no"] == 1 else row
            for row, stripped in zip(lines, without_bom)
        ]
        lines.sort(
            key=lambda row: pick_fields(row, "export_name", "file_name", "line_no")
        )
        return [{**row, "parsed": parse_json_line(row["line"])} for row in lines]

    @cached_property
    def exported(self):
        valid_rows = [
            row for row in self.shard_lines if isinstance(row["parsed"], dict)
        ]
        return [{**row, **row["parsed"]} for row in valid_rows]

    @cached_property
    def csv_rows(self):
        lines = self.table("csv_lines")
        headers = {
            row["file_name"]: row["line"] for row in lines if row["line_no"] == 1
        }
        rows = [row for row in lines if row["line_no"] != 1]
        return [
            {**r, "parsed": parse_csv_line(headers[r["file_name"]], r["line"])}
            for r in rows
        ]

    @cached_property
    def csv_logs(self):
        return [{**row, **row["parsed"]} for row in self.csv_rows if row["parsed"]]

    def watched(self, logs):
        """Decode each watched contract's logs with its ABI and attach the outcome and contract name."""
        logs_by_address = group_by(logs, emitter)
        results = []
        for row in self.table("watched_contracts"):
            keyword = row["abi_keyword"]
            abi = (
                self.stored.get(keyword) if keyword else self.registry.get(emitter(row))
            )
            for log in logs_by_address[emitter(row)]:
                results.append(
                    {**log, **codec.outcome(abi, log), "name": row["contract_name"]}
                )
        return results
