"""Small sample input tables with many edge cases.

All addresses, hashes and ABIs are synthetic, and malformed values are intentional.
"""

import csv
import hashlib
import io
import json
import random
import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import codec, world as events
from tests.support.models import PROXY_SLOTS
from tests.support.world import (
    LOG_FIELDS,
    INTEGER_FIELDS,
    ZERO_ADDRESS,
    arg,
    entry,
    instant,
)

TABLE_COLUMNS = {
    "chain_logs": LOG_FIELDS[:-1],
    "chain_transactions": ("hash", "from_address", "block_number", "block_timestamp"),
    "export_lines": ("export_name", "file_name", "line_no", "line"),
    "csv_lines": ("file_name", "line_no", "line"),
    "abi_registry": ("abi_key", "abi_json"),
    "abi_edits": ("edit_id", "edited_at", "abi_key", "abi_json", "may_overwrite"),
    "abi_responses": ("response_id", "address", "fetched_at", "body"),
    "abi_cache_files": ("file_name", "content"),
    "proxy_slots": ("address", "slot", "value"),
    "proxy_beacons": ("beacon", "implementation"),
    "contract_tags": ("address", "category"),
    "watched_contracts": ("contract_name", "address", "abi_keyword"),
    "block_notices": ("notice_id", "noticed_at", "block_number", "block_hash"),
    "fork_logs": LOG_FIELDS,
}
_COLUMN_TYPES = {
    **dict.fromkeys(
        (*INTEGER_FIELDS, "line_no", "edit_id", "response_id", "notice_id"), pa.int64()
    ),
    **dict.fromkeys(
        ("edited_at", "fetched_at", "noticed_at"), pa.timestamp("us", "UTC")
    ),
    "topics": pa.list_(pa.string()),
    "may_overwrite": pa.bool_(),
}
START_TIME = datetime(2024, 3, 1, 22, 30, tzinfo=UTC)
EDGE_CASE_TEXTS = (
    *(
        "",
        " ",
        '""',
        '"',
        "\\",
        "\\N",
        "null",
        "#x",
        "[",
        "]",
        "a,b",
        ' say "hi" ',
        "\t",
        "\x00",
    ),
    *(
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        'x\\"',
        '\x00"',
        '"\x00,',
        "\ufeffé😀\u2028",
        "long " * 20,
    ),
)


def address(name):
    return "0x" + hashlib.sha256(name.encode()).hexdigest()[:40]


def shouted(text):
    return text and text[:2] + text[2:].upper()


ACCOUNTS = [
    ZERO_ADDRESS,
    address("token"),
    *(address(f"account {n}") for n in range(16)),
]
NESTED_EVENT = entry(
    "Nested",
    arg(
        "tuple[2][] grid",
        "string name",
        "string Name",
        arg("tuple", "int128[]", "bytes3"),
    ),
    "uint8[2][2]",
    arg("tuple note", "string text", "address[] cc", "uint96 event"),
    "string[2] indexed keys",
)
_NAME_CONFLICT_EVENT = entry(
    "Clash", "uint a", "int indexed A", "bool args_a", "bytes20 address", "bool x.y`z"
)
_RATED_EVENT = entry(
    "Rated", "ufixed128x18 rate", "fixed8x4 indexed drift", "function f", "fixed256x80"
)
_ANONYMOUS_EVENTS = [
    entry("Beat", "uint64 n", anonymous=True),
    entry("Beat", "uint64 again", anonymous=True),
    entry("Flag", "bool on", anonymous=True),
    entry("Trace", "bytes4 indexed selector", "string note", anonymous=True),
]
_INVALID_EVENT_ENTRIES = [
    *(
        7,
        None,
        "event",
        [],
        {"name": "Untyped", "inputs": []},
        {"type": "event", "inputs": []},
    ),
    *(
        entry("Odd", "uint7 x"),
        entry("Odd", "tuple x"),
        {"type": "event", "name": "NoInputs"},
    ),
    {**events.TRANSFER, "type": "error"},
    json.dumps(entry("Quoted")),
]
_TOKEN_EVENTS = [events.TRANSFER, events.APPROVAL]
_REINDEXED_TRANSFER_EVENT = entry(
    "Transfer", "address a", "address indexed b", "uint256 indexed c"
)
ABIS = {
    "token": [events.TRANSFER, *_TOKEN_EVENTS],
    "coin": [
        events.TRANSFER,
        entry("Transfer", "address indexed", "address indexed", "uint wad"),
    ],
    "art": [events.COLLECTIBLE_TRANSFER],
    "both": [
        events.TRANSFER,
        events.COLLECTIBLE_TRANSFER,
        entry("Transfer", "bytes b"),
        entry("transfer"),
    ],
    "swapped": [_REINDEXED_TRANSFER_EVENT],
    "multi": [events.TRANSFER_SINGLE, events.TRANSFER_BATCH],
    "pool": [events.SWAPPED, events.SWAPPED, events.RESERVES],
    "proxy": [events.UPGRADED],
    "market": [events.ADJUSTED, events.ROUTED, events.CONFIGURED, events.MATCHED],
    "relay": [events.RELAYED, events.TALLIED, events.BATCH, NESTED_EVENT],
    "twin": [
        entry("Batch", arg("tuple[] calls", "uint8 op", "bytes input")),
        _NAME_CONFLICT_EVENT,
        _RATED_EVENT,
    ],
    "names": [
        entry("1e5", "uint8 n"),
        entry("a/b c=d", "uint8 n,m"),
        entry("Ünï"),
        entry("_Low"),
    ],
    "quiet": _ANONYMOUS_EVENTS,
}
# Contracts that emit events not declared in their registry entry.
_EVENTS_BY_CONTRACT = {
    "proxy": [events.UPGRADED, *_TOKEN_EVENTS, events.RESERVES],
    "art": [events.COLLECTIBLE_TRANSFER] * 4 + [events.TRANSFER],
    "absent": [
        *_TOKEN_EVENTS,
        events.COLLECTIBLE_TRANSFER,
        entry("Secret", "address indexed", "uint", "string"),
    ],
    "hidden": [events.COLLECTIBLE_TRANSFER],
    "cut": [events.RELAYED],
}


def random_value(rng, argument):
    """Generate a random value of the argument's ABI type, biased toward boundary values."""
    if array_type := codec.parse_array_type(argument):
        length = rng.randrange(4) if array_type[1] is None else array_type[1]
        return [random_value(rng, array_type[0]) for _ in range(length)]
    if argument["type"] == "tuple":
        return [random_value(rng, component) for component in argument["components"]]
    base_type, size = re.match(r"([a-z]+)(\d*)", codec.canonical(argument)).groups()
    if base_type in ("address", "bool", "string"):
        accounts = [int(account, 16) for account in ACCOUNTS]
        return rng.choice(
            {"address": accounts, "bool": [0, 1], "string": EDGE_CASE_TEXTS}[base_type]
        )
    if base_type in ("bytes", "function"):
        return rng.randbytes(
            24 if base_type == "function" else int(size or rng.choice([0, 1, 32, 33]))
        )
    signed = not base_type.startswith("u")
    bound = 2 ** (int(size) - signed)
    number = (
        rng.choice(
            [0, 1, 16, bound - 1, 10**20, 10**38 - 1, 10**38, rng.randrange(bound)]
        )
        % bound
    )
    return rng.choice([number, -number, -bound]) if signed else number


def random_log(rng, event):
    return codec.encode_log(
        event, *(random_value(rng, argument) for argument in event["inputs"])
    )


def corrupt_log(rng, log):
    """Return a copy of the log with one random mutation, which may leave it valid."""
    data, topics = log["data"], log["topics"]
    word_pos = 2 + 64 * rng.randrange(max(1, len(data) // 64))
    byte_pos = 2 + 2 * rng.randrange(max(1, len(data) // 2 - 1))
    word_value = rng.choice(
        [2**255, 2**32 - 1, 2**31, 0, 1, 33, 64, len(data) // 2 - 1]
    )
    data_variants = [
        None,
        "",
        data[2:],
        data[:-1],
        data[:-2],
        data[:word_pos],
        data + "zz",
        data + "00ff",
    ]
    overwritten = f"{data[:word_pos]}{word_value:064x}{data[word_pos + 64 :]}"
    data_variants += [overwritten, f"{data[:byte_pos]}ff{data[byte_pos + 2 :]}"] * 5
    last_topics = [None, "0x12", "0x" + "f" * 64, "0x" + "é" * 32]
    topic_variants = [
        None,
        [],
        topics[:-1],
        topics + topics[:1],
        *([*topics[:-1], t] for t in last_topics),
    ]
    mutations = [{"data": d} for d in data_variants] + [
        {"topics": t} for t in topic_variants
    ]
    mutations += [{"data": shouted(data), "topics": list(map(shouted, topics))}] * 4
    return log | rng.choice(mutations)


def _random_emission(rng):
    name = rng.choice(
        ["token"] * 4 + ["relay", "market", "pool", *ABIS, *_EVENTS_BY_CONTRACT]
    )
    event = rng.choice(_EVENTS_BY_CONTRACT.get(name) or ABIS[name])
    log = random_log(rng, event)
    if event == events.UPGRADED:
        implementation = rng.choice(
            ["token", "pool", "both", "cut", "absent", "eventless"]
        )
        log = codec.encode_log(event, int(address(implementation), 16))
    return name, corrupt_log(rng, log) if rng.random() < 0.2 else log


def _scripted_emissions():
    """Yield ``(contract name, log)`` pairs for fixed scenarios.

    Covers a sandwich attack with near misses, an isolated component of the transfer graph,
    an account with only a self-transfer, and edge-case strings.
    """
    swaps = [(1, 5), (2, 7), (1, -5), (2, -1), (1, 3), (1, 3), (1, -3), (2, 0), (1, 3)]
    yield from (
        ("pool", codec.encode_log(events.SWAPPED, trader, amount, -9, 1))
        for trader, amount in swaps
    )
    pairs = [(101, 102), (103, 102), (104, 104)]
    yield from (
        ("coin", codec.encode_log(events.TRANSFER, *pair, 2**256 - 1)) for pair in pairs
    )
    yield from (
        ("relay", codec.encode_log(events.RELAYED, 1, text, b""))
        for text in EDGE_CASE_TEXTS
    )


def make_log_row(log, name, block_number, log_index, transaction_index=0):
    """Build a complete log table row, assuming a 12-second block time."""
    return log | {
        "log_index": log_index,
        "transaction_hash": "0x"
        + hashlib.sha256(b"%d/%d" % (block_number, transaction_index)).hexdigest(),
        "transaction_index": transaction_index,
        "address": address(name),
        "block_timestamp": f"{START_TIME + timedelta(seconds=12 * block_number):%Y-%m-%d %H:%M:%S} UTC",
        "block_number": block_number,
        "block_hash": "0x" + hashlib.sha256(b"%d" % block_number).hexdigest(),
    }


def _make_logs(rng):
    logs = [
        make_log_row(log, name, 0, n, n)
        for n, (name, log) in enumerate(_scripted_emissions())
    ]
    block_number = 0
    for _ in range(70):
        block_number = block_number + rng.choice([1, 1, 40, 999, 1000, 7000, 30_000])
        log_index = -1
        for n in range(rng.randrange(1, 24)):
            log_index += rng.choice([1] * 30 + [2, 1000])
            name, log = _random_emission(rng)
            logs.append(make_log_row(log, name, block_number, log_index, n // 4))
    for log in rng.sample(logs, 60):
        log["address"] = shouted(log["address"])
    logs += rng.choices(logs, k=60)
    rng.shuffle(logs)
    return logs


def _make_registry():
    token_abi = json.dumps(_TOKEN_EVENTS)
    entries = {
        codec.checksum(address(n)): json.dumps(abi, indent=1) for n, abi in ABIS.items()
    }
    entries[codec.checksum(address("names"))] = json.dumps(
        _INVALID_EVENT_ENTRIES + ABIS["names"]
    )
    invalid_abis = [
        None,
        "",
        "null",
        "[]",
        "[ ]",
        "{}",
        '"[1]"',
        "[NaN]",
        "['a']",
        "[1,]",
        "[1],[2]",
    ]
    invalid_abis += [
        token_abi + "]",
        token_abi + " x",
        token_abi + token_abi,
        token_abi + ',["0"]',
    ]
    entries |= {address(f"broken {n}"): text for n, text in enumerate(invalid_abis)}
    entries |= {
        shouted(address("hidden")): None,
        address("hidden"): json.dumps(ABIS["art"]),
    }
    entries |= {
        address("token"): "[]",
        address("cut"): token_abi[:-9],
        address("eventless"): " [0]\n",
    }
    entries |= {
        "erc20": token_abi,
        "ERC20": token_abi,
        "erc721": json.dumps(ABIS["art"]),
        "draft": None,
    }
    return entries | {
        f"fork {n}": json.dumps((ABIS["relay"] + _TOKEN_EVENTS)[:n]) for n in (3, 5, 6)
    }


def _make_dirty_copy(rng, log):
    """Simulate an exported copy of a log, whose fields may differ from the stored row."""
    block_time = instant(log["block_timestamp"]) + timedelta(
        seconds=rng.choice([0, 0.75])
    )
    timestamps = [
        block_time.isoformat(),
        f"{block_time:%FT%T}-09:30",
        f"{block_time:%F %T.%f} UTC",
    ]
    timestamps += [
        None,
        "",
        "pending",
        "2023-02-29 00:00:00 UTC",
        f"{block_time:%Y-%m-%d %H:%M:%S}",
    ]
    mutations = [{"block_timestamp": text} for text in timestamps] + [{}] * 8
    mutations += [
        {name: log[name][2:].upper()} for name in ("transaction_hash", "block_hash")
    ]
    mutations += [
        {"block_hash": None},
        {"data": "0x"},
        {"msg_sender": ' odd, "sender"'},
    ]
    mutations += [{"log_index": 9000}, {"block_number": 10**7}, {"address": "erc20"}]
    return (
        log
        | {"msg_sender": rng.choice([None, *map(shouted, ACCOUNTS)])}
        | rng.choice(mutations)
    )


_EXTRA_JSON_FIELDS = (
    '"log_index": -0',
    '"x": {"log_index": -0}, "event": "Mine"',
    '"tag": "a", "Tag": true, "tag": 12345678901234567890123, "": 1.5, "export_name": null',
    '"tag": [1], "tag": null, "a,\\"b\\n": "[1]"',
)


def _make_forks(rng, logs):
    """Build notices that confirm, orphan or restore blocks, plus the logs of the competing forks."""
    notices, fork_logs = [], []
    for block_number, block_logs in sorted(
        events.group_by(logs, lambda log: log["block_number"]).items()
    )[::4]:
        hashes = [
            block_logs[0]["block_hash"],
            *(f"0x{rng.getrandbits(256):064x}" for _ in range(3)),
        ]
        notices += [
            (START_TIME + timedelta(hours=rng.randrange(2)), block_number, h)
            for h in hashes
        ]
        for block_hash in hashes[:3]:
            for index in range(4):
                name, log = _random_emission(rng)
                log = make_log_row(log, name, block_number, 2 * index) | {
                    "block_hash": block_hash
                }
                log["msg_sender"] = rng.choice([None, *ACCOUNTS])
                fork_logs.append(events.pick_fields(log, *LOG_FIELDS))
    notices = [
        (n, *notice) for n, notice in enumerate(rng.sample(notices, len(notices) - 6))
    ]
    return {
        "block_notices": notices + notices[:3],
        "fork_logs": fork_logs + fork_logs[::5],
    }


def _make_shard_lines(rng, logs):
    def to_json_line(log):
        fields = _make_dirty_copy(rng, log) | {"extra": {"data": [1]}}
        fields |= {
            name: rng.choice([str, int])(fields[name]) for name in INTEGER_FIELDS
        }
        items = [
            item for item in fields.items() if item[1] is not None or rng.random() < 0.5
        ]
        return json.dumps(dict(rng.sample(items, len(items))))

    def sample_lines(contracts, count):
        contract_logs = [
            log for log in logs if log["address"].lower() in map(address, contracts)
        ]
        return [to_json_line(log) for log in rng.choices(contract_logs, k=count)]

    valid = json.dumps(logs[0])
    malformed = [
        "",
        " \t",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid[9:],
    ]
    malformed += [
        valid + valid,
        f"{valid},{valid}",
        valid + "]",
        valid + " x",
        valid.replace('"', "'"),
    ]
    index_variants = (
        -1,
        "-1",
        1.0,
        1e20,
        "1e2",
        "",
        " 1",
        "1\n",
        True,
        None,
        2**63,
        "٣",
        [1],
        "007",
    )
    mutations = [{"log_index": value} for value in (*index_variants, 2**63 - 1)]
    topic_variants = ("none", "[]", [1], ["a", 1], [["a"]], {}, [None], ["a", None])
    mutations += [{"topics": topics} for topics in topic_variants]
    mutations += [
        {"address": 5},
        {"transaction_hash": None},
        {"data": 5},
        {"msg_sender": ["a"]},
    ]
    mutations += [
        {"x": float("nan")},
        *({"data": text, "topics": [text]} for text in EDGE_CASE_TEXTS),
    ]
    edge_cases = [json.dumps(logs[0] | mutation) for mutation in mutations]
    edge_cases += [f" {valid}\t", '{"log_index":"x",' + valid[1:], f"\ufeff{valid}"]
    edge_cases += [
        f"{valid[:-1]}, {extra_fields}}}" for extra_fields in _EXTRA_JSON_FIELDS
    ]
    edge_cases += [json.dumps(logs[0] | {"note": text}) for text in EDGE_CASE_TEXTS]
    files = {
        ("coins", "coins_0.json"): sample_lines(["token", "coin"], 80),
        ("coins", "coins_1.json"): [
            *sample_lines(["token"], 60),
            None,
            *sample_lines(["token"], 20),
        ],
        ("coins", "coins_2.json.tmp"): ["", *sample_lines(["token"], 20)],
        ("coins", "empty.json"): [None],
        ("mixed bag", "a+b 100%.json"): sample_lines(ABIS, 150),
        ("mixed bag", "odd.json"): malformed + malformed[:2] + edge_cases,
        ("mixed bag", "Upper.JSON"): malformed[:1],
        ("mixed bag", "cut.json._COPYING_"): [*sample_lines(["token"], 3), "{"],
        ("mixed bag", "plain 100%.json.GZ"): [
            f"\ufeff{valid}",
            *sample_lines(["token"], 3),
        ],
        ("mixed bag", "marked.json"): [f"\ufeff{valid}"],
        ("relays", "part"): sample_lines(["relay", "twin", "names"], 80),
        ("void", "nothing.json"): [None],
    }
    return [
        (*file_key, n, line)
        for file_key, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _make_csv_lines(rng, logs):
    def to_csv_line(cells):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(cells)
        return buffer.getvalue().rstrip("\r\n")

    def make_file_lines(columns, count):
        rows = [_make_dirty_copy(rng, log) for log in rng.sample(logs, count)]
        for row in rows:
            row["topics"] = row["topics"] and rng.choice([repr, json.dumps])(
                row["topics"][:3]
            )
        lines = [
            to_csv_line(columns),
            *(to_csv_line(row[name] for name in columns) for row in rows),
        ]
        return [line for line in lines if "\\u" not in line]

    valid = "1,0xAB,2,0xcd,,,,3,,"
    edge_cases = [
        "",
        ",".join(LOG_FIELDS),
        valid,
        valid + ",",
        valid[:-1],
        valid + '"open',
        valid + 'a"b',
    ]
    edge_cases += [
        valid.replace("3", number)
        for number in ("5.6E+06", "-3", "", str(2**63), '"3"')
    ]
    edge_cases += [
        valid.replace(",,,,", f",,{t},,")
        for t in ("[]", "['a']", "[a]", "x", "\"['a', 'b\"")
    ]
    files = {
        "first.csv": make_file_lines(LOG_FIELDS, 120),
        "sorted.csv": make_file_lines(sorted(LOG_FIELDS), 120),
        "no senders": make_file_lines(LOG_FIELDS[:-1], 60),
        "header_only.csv": make_file_lines(LOG_FIELDS, 0),
        "odd.csv": [",".join(LOG_FIELDS), *edge_cases, valid.replace("0xcd", '""')],
    }
    return [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]


def _make_proxy_slots():
    def pad_address(name):
        return "0x" + "0" * 24 + address(name)[2:]

    reads = [("proxy", 0, pad_address("token")), ("proxy", 2, pad_address("pool"))]
    reads += [
        ("coin", 0, None),
        ("coin", 1, "timed out"),
        ("coin", 3, pad_address("proxy")),
    ]
    reads += [
        ("art", 0, "0x" + "f" * 24 + "0" * 40),
        ("art", 4, shouted(pad_address("cut"))),
    ]
    reads += [("pool", 0, pad_address("pool")), ("multi", 0, "0x" + "0" * 64)]
    reads += [("absent", 1, pad_address("b1")), ("tail", 2, pad_address("ring 0"))]
    reads += [
        (f"via {beacon}", 1, pad_address(beacon)) for beacon in ("b1", "b2", "b3", "b4")
    ]
    reads += [(f"link {n}", 0, pad_address(f"link {n + 1}")) for n in range(8)]
    reads += [(f"ring {n}", 3, pad_address(f"ring {(n + 1) % 3}")) for n in range(3)]
    rows = [(address(name), PROXY_SLOTS[slot], value) for name, slot, value in reads]
    non_proxy_row = (address("market"), "0x" + "0" * 64, pad_address("token"))
    return [*rows, *((shouted(row[0]), *row[1:]) for row in rows[:4]), non_proxy_row]


def _make_cache_files():
    token_abi = json.dumps(_TOKEN_EVENTS, indent=2)
    nft_abi = json.dumps(ABIS["art"] + _INVALID_EVENT_ENTRIES)
    lower_key = address("token")
    upper_key = shouted(address("token"))
    contents = {
        "a.json": f'{{"{lower_key}": {token_abi}, "k": {token_abi}, "gone": {nft_abi}, "K": [1]}}',
        "b.json": f'{{"{lower_key}": {token_abi},\n"{upper_key}": {nft_abi}, "k": {token_abi}, "k": {nft_abi}}}\n',
        "c d.json": (
            f'{{"gone": {token_abi}, "gone": null, "k": [ ], "s": {json.dumps(token_abi)}, "n": 1}}'
        ),
        "d.json": f'{{"{upper_key}": [], "twice": [{{"a": 1, "a": 2}}], "o": {{"x": [1]}}}}',
    }
    malformed = [
        None,
        "",
        "[]",
        "{}",
        f'{{"k": {nft_abi}, "z": [',
        f'{{"k": {token_abi}}} x',
        "{'k': [1]}",
    ]
    return [
        *contents.items(),
        *((f"z{n}.json", text) for n, text in enumerate(malformed)),
    ]


def make_sample_tables(seed=1):
    rng = random.Random(seed)
    logs, registry = _make_logs(rng), _make_registry()
    block_by_tx = {
        log["transaction_hash"]: (log["block_number"], log["block_timestamp"])
        for log in logs
    }
    block_by_tx["0x" + "1" * 64] = (logs[0]["block_number"], logs[0]["block_timestamp"])
    abi_texts = [
        None,
        "[]",
        "cut [",
        *(json.dumps(ABIS[name]) for name in ("token", "art", "relay")),
    ]
    contracts = list(
        map(address, ("token", "absent", "cut", "hidden", "pool", "new", "newer"))
    )
    abi_keys = [*contracts, *map(shouted, contracts), "draft", "Draft"]

    def random_timestamp():
        return START_TIME + timedelta(hours=rng.randrange(3))

    overwrite_flags = [True, None, *[False] * 5]
    edits = [
        (
            n,
            random_timestamp(),
            rng.choice(abi_keys),
            rng.choice(abi_texts),
            rng.choice(overwrite_flags),
        )
        for n in rng.sample(range(-20, 20), 30)
    ]
    bodies = [json.dumps({"status": "0", "result": text}) for text in abi_texts]
    valid_body = bodies[-1]
    bodies += [
        None,
        "<html>",
        "{}",
        json.dumps({"result": _TOKEN_EVENTS}),
        valid_body[:-1],
        valid_body + "}",
    ]
    tags = {
        "token": "token",
        "coin": "token",
        "art": "collectible",
        "pool": "pool",
        "new": "vault",
    }
    return {
        "chain_logs": [
            events.pick_fields(log, *TABLE_COLUMNS["chain_logs"]) for log in logs
        ],
        "chain_transactions": [
            (tx, rng.choice(ACCOUNTS), *block)
            for tx, block in block_by_tx.items()
            if rng.random() < 0.9
        ],
        "export_lines": _make_shard_lines(rng, logs),
        "csv_lines": _make_csv_lines(rng, logs),
        "abi_registry": list(registry.items()),
        "abi_edits": edits + edits[:5],
        "abi_responses": [
            (n, rng.choice(abi_keys[:-2]), random_timestamp(), body)
            for n, body in enumerate(bodies * 3)
        ],
        "abi_cache_files": _make_cache_files(),
        "proxy_slots": _make_proxy_slots(),
        "proxy_beacons": [
            (shouted(address("b1")), shouted(address("both"))),
            (address("b2"), None),
            (address("b3"), ZERO_ADDRESS),
        ],
        "contract_tags": [(address(name), category) for name, category in tags.items()],
        "watched_contracts": [
            ("token", shouted(address("token")), None),
            ("art", address("art"), ""),
            ("art as token", address("art"), "erc20"),
            ("relay", address("relay"), None),
            ("proxy", address("proxy"), None),
            ("by_spelling", address("hidden"), address("hidden")),
            ("lacking", address("pool"), "Erc20"),
            ("silent", address("new"), None),
        ],
        **_make_forks(rng, logs),
    }


def write_tables(output_dir, tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are empty."""
    for name, columns in TABLE_COLUMNS.items():
        schema = pa.schema(
            {column: _COLUMN_TYPES.get(column, pa.string()) for column in columns}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)
