"""Brute-force reference implementations of the deterministic queries. Each takes a World and yields rows."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise

from tests.support import codec, world as events
from tests.support.world import (
    LOG_FIELDS,
    ZERO_ADDRESS,
    day,
    emitter,
    get_envelope_values,
    group_by,
    instant,
    key_of,
    pick_fields,
    place,
    uniform,
)

# Proxy storage slots, in order of precedence. The first four are derived from their standards.
PROXY_SLOTS = (
    f"0x{int(codec.keccak('eip1967.proxy.implementation'), 16) - 1:064x}",
    f"0x{int(codec.keccak('eip1967.proxy.beacon'), 16) - 1:064x}",
    codec.keccak("org.zeppelinos.proxy.implementation"),
    codec.keccak("PROXIABLE"),
    "0x5f3b5dfeb7b28cdbd7faba78963ee202a494e2a2cc8c9978d5e30d2aebb8c197",
)
RESERVED_COLUMNS = (
    """event logindex transactionindex transactionhash address blockhash blocknumber
    block_timestamp msg_sender block_timestamp_unix""".split()
)


def _get_block_range(logs):
    return min(map(place, logs))[0], max(map(place, logs))[0]


def export_contract_logs(w):
    return [
        pick_fields(log, "name", *LOG_FIELDS)
        for log in w.watched(w.with_sender(w.logs))
    ]


def store_and_export_by_contract(w):
    return [(*row[:4], row[4].lower(), *row[5:]) for row in export_contract_logs(w)]


def label_shards_keeping_extra_keys(w):
    for log in w.read(w.exported):
        members = json.loads(log["line"]).items()
        extras = sorted(
            m
            for m in members
            if m[0] not in (*LOG_FIELDS, "event") and m[1] is not None
        )
        values = [
            same_json(v if isinstance(v, str) else json.dumps(v)) for _, v in extras
        ]
        yield *pick_fields(log, "export_name", *LOG_FIELDS, "event"), [
            key for key, _ in extras
        ], values


def same_json(text):
    """Normalize JSON formatting and key order. Return non-JSON text unchanged."""
    value = codec.parse_strict_json(text)
    return text if value is None else json.dumps(value, sort_keys=True)


def archive_logs_as_bytes(w):
    for log in w.logs:
        hex_values = [
            text for text in (log["data"], *(log["topics"] or ())) if text is not None
        ]
        if all(re.fullmatch("0[xX]([0-9a-fA-F]{2})*", text) for text in hex_values):
            data = log["data"] and log["data"].lower()
            topics = log["topics"] and [
                topic and topic.lower() for topic in log["topics"]
            ]
            row = log | {"address": emitter(log), "data": data, "topics": topics}
            yield *pick_fields(row, *LOG_FIELDS[:-1]), data and len(data) // 2 - 1


def reorganised_logs(w):
    notices = sorted(
        w.table("block_notices"),
        key=lambda row: pick_fields(row, "noticed_at", "notice_id"),
    )
    canonical_hashes = {row["block_number"]: row["block_hash"] for row in notices}
    canonical_logs = {}
    for log in w.distinct:
        if (
            canonical_hashes.get(log["block_number"], log["block_hash"])
            == log["block_hash"]
        ):
            sender = w.senders.get(log["transaction_hash"])
            canonical_logs[place(log)] = log | {
                "origin": "warehouse",
                "msg_sender": sender,
            }
    for log in w.table("fork_logs"):
        if canonical_hashes.get(log["block_number"]) == log["block_hash"]:
            canonical_logs.setdefault(place(log), log | {"origin": "fork"})
    return w.read(canonical_logs.values())


def apply_chain_reorganisation(w):
    for log in reorganised_logs(w):
        fields = pick_fields(log, "msg_sender", "origin", "event", "status", "values")
        yield *place(log), log["block_hash"], log["transaction_hash"], emitter(
            log
        ), *fields


def watched_proxies_end_to_end(w):
    keywords = {
        row["contract_name"]: row["abi_keyword"] for row in w.table("watched_contracts")
    }
    abi_sources = _get_proxy_abi_sources(w)
    for log in w.watched(w.with_sender(w.logs)):
        key = keywords[log["name"]] or abi_sources.get(emitter(log), emitter(log))
        if not keywords[log["name"]]:
            log |= codec.outcome(w.registry.get(key), log)
        fields = pick_fields(log, "event", "status", "values", "msg_sender")
        yield log["name"], *place(log), emitter(log), key, *fields, instant(
            log["block_timestamp"]
        )


def label_export_shards(w):
    return [
        pick_fields(log, "export_name", *LOG_FIELDS, "event")
        for log in w.read(w.exported)
    ]


def stream_label_shards(w):
    return [
        pick_fields(log, "export_name", "file_name", *LOG_FIELDS, "event")
        for log in w.read(w.exported)
    ]


def decode_exports_to_event_tables(w):
    contexts = {}
    for log in sorted(w.read(w.exported), key=place):
        if log["status"] != "unknown":
            context = {name: log[name] for name in ("block_timestamp", "msg_sender")}
            first = contexts.setdefault(
                (log["export_name"], uniform(log["transaction_hash"])), context
            )
            if log["status"] == "decoded":
                yield log["export_name"], log["values"], *get_envelope_values(
                    log | first, log["event"]
                )


def shard_line_counts(w):
    lines = group_by(
        w.shard_lines, lambda row: pick_fields(row, "export_name", "file_name")
    )
    for file in {
        pick_fields(row, "export_name", "file_name") for row in w.table("export_lines")
    }:
        n_valid = sum(isinstance(row["parsed"], dict) for row in lines[file])
        yield *file, file[1].endswith(".json"), len(lines[file]), n_valid, len(
            lines[file]
        ) - n_valid


def consolidate_shards_strict(w):
    for export, files in group_by(shard_line_counts(w), lambda file: file[0]).items():
        files = [file for file in files if file[2]]
        bad_file = min((file[1] for file in files if file[5]), default=None)
        n_lines = sum(file[3] for file in files)
        yield export, "aborted" if bad_file else "written", len(files), n_lines, (
            0 if bad_file else n_lines
        ), bad_file


def label_csv_with_shared_abi(w):
    for log in w.csv_logs:
        yield *pick_fields(log, "file_name", *LOG_FIELDS), codec.outcome(
            w.stored.get("erc20"), log
        )["event"]


def decode_csv_with_shared_abi(w):
    for log in w.csv_logs:
        result = codec.outcome(w.stored.get("erc20"), log)
        if result["status"] == "decoded":
            yield result["values"], *get_envelope_values(log, result["event"])


def watched_contracts_end_to_end(w):
    for log in w.watched(w.with_sender(w.logs)):
        fields = pick_fields(log, "event", "status", "values", "msg_sender")
        yield log["name"], *place(log), *fields, instant(log["block_timestamp"])


def stream_decode_events(w):
    for log in w.watched(w.logs):
        if log["status"] == "decoded":
            timestamp = instant(log["block_timestamp"])
            yield log["name"], log["event"], *place(log), log["values"], timestamp


def rejected_export_lines(w):
    rejected = [row for row in w.shard_lines if isinstance(row["parsed"], str)]
    return [
        pick_fields(row, "export_name", "file_name", "line", "parsed")
        for row in rejected
    ]


def csv_row_counts(w):
    files = group_by(w.csv_rows, lambda row: row["file_name"]) | {None: w.csv_rows}
    for name in {row["file_name"] for row in w.table("csv_lines")} | {None}:
        n = len(files[name])
        yield name, n, sum(not r["parsed"] for r in files[name]), -(-n // 100_000), -(
            -n // 500_000
        )


def convert_csv_to_dated_table(w):
    for log in w.csv_logs:
        hex_columns = ("transaction_hash", "block_hash", "address", "msg_sender")
        normalized = {name: uniform(log[name]) for name in hex_columns}
        normalized["data"] = log["data"] and log["data"].lower()
        normalized["topics"] = log["topics"] and [
            topic.lower() for topic in log["topics"]
        ]
        normalized["block_timestamp"] = instant(log["block_timestamp"])
        yield *pick_fields(log | normalized, *LOG_FIELDS), day(log)


def union_log_sources(w):
    sources = {"warehouse": w.logs, "json": w.exported, "csv": w.csv_logs}
    return [
        (name, *pick_fields(log, *LOG_FIELDS))
        for name, logs in sources.items()
        for log in logs
    ]


def infer_export_contract(w):
    for export, logs in group_by(w.exported, lambda log: log["export_name"]).items():
        first_address = emitter(min(logs, key=place))
        counts = Counter(map(emitter, logs))
        yield export, first_address, len(logs), len(counts), len(logs) - counts[
            first_address
        ]


def transaction_context(w):
    for tx, logs in group_by(
        w.exported, lambda log: uniform(log["transaction_hash"])
    ).items():
        *_, timestamp, sender, unix_seconds = get_envelope_values(
            min(logs, key=place), None
        )
        yield tx, timestamp, unix_seconds, timestamp and str(timestamp.date()), sender


def merge_exports_into_logs(w):
    merged = {}
    for log in w.distinct:
        sender = w.senders.get(log["transaction_hash"])
        merged[place(log)] = log | {"msg_sender": sender, "origin": "warehouse"}
    for key, (export_log, *_) in group_by(w.exported, place).items():
        if (
            merged.setdefault(key, export_log | {"origin": "export"})["msg_sender"]
            is None
        ):
            merged[key]["msg_sender"] = export_log["msg_sender"]
    return [pick_fields(log, *LOG_FIELDS, "origin") for log in merged.values()]


def reconcile_exports(w):
    def serialize_content(log):
        return json.dumps(
            [uniform(log["block_hash"]), log["data"], log["topics"]]
        ).lower()

    warehouse_logs = {place(log): log for log in w.distinct}
    min_block, max_block = _get_block_range(w.logs) if w.logs else (0, -1)
    for export, logs in group_by(w.exported, lambda log: log["export_name"]).items():
        export_logs = {
            key: duplicates[0] for key, duplicates in group_by(logs, place).items()
        }
        addresses, (first_block, last_block) = set(
            map(emitter, export_logs.values())
        ), _get_block_range(logs)
        for key, export_log in export_logs.items():
            if key not in warehouse_logs and min_block <= key[0] <= max_block:
                yield export, *key, "export_only"
            if key in warehouse_logs and serialize_content(
                export_log
            ) != serialize_content(warehouse_logs[key]):
                yield export, *key, "differs"
        for key, log in warehouse_logs.items():
            if (
                key not in export_logs
                and emitter(log) in addresses
                and first_block <= key[0] <= last_block
            ):
                yield export, *key, "warehouse_only"


def _get_declared_events(w):
    return [
        (key, event) for key, abi in w.stored.items() for event in codec.events_of(abi)
    ]


def _get_event_set(abi):
    declared = codec.events_of(abi)
    return frozenset(
        (e["signature"], e["flags"]) for e in declared if not e["anonymous"]
    )


def event_catalogue(w):
    fields = ("index", "name", "signature", "topic0", "flags", "anonymous")
    return [
        (key, *pick_fields(event, *fields)) for key, event in _get_declared_events(w)
    ]


def abi_event_arguments(w):
    for key, abi in w.stored.items():
        all_events = codec.events_of(abi)
        target_events = [
            event for event in all_events if event["name"] in ("Transfer", "Approval")
        ]
        for scope, in_scope in (
            (("all", all_events), ("target", target_events))
            if codec.usable(abi)
            else ()
        ):
            args = {
                arg.get("name") or "" for event in in_scope for arg in event["inputs"]
            }
            yield key, scope, sorted({event["name"] for event in in_scope}), sorted(
                args
            )


def get_event_columns(event):
    def flatten_arg(path, arg):
        if arg["type"] != "tuple":
            return [(path, codec.canonical(arg))]
        members = codec.named(arg["components"])
        return [
            leaf
            for name, member in members
            for leaf in flatten_arg([*path, name], member)
        ]

    indexed, non_indexed = [], []
    for name, arg in codec.named(event["inputs"]):
        if arg.get("indexed"):
            indexed.append(
                ([name], "bytes32" if codec.is_hashed(arg) else codec.canonical(arg))
            )
        else:
            non_indexed += flatten_arg([name], arg)
    paths = [path for path, _ in indexed + non_indexed]
    unqualified = [path[-1].lower() for path in paths] + RESERVED_COLUMNS
    names = [
        "_".join(["args", *p]) if unqualified.count(p[-1].lower()) > 1 else p[-1]
        for p in paths
    ]
    lower_names = [name.lower() for name in names]
    names = [
        f"{n}_{i}" if lower_names.count(n.lower()) > 1 else n
        for i, n in enumerate(names)
    ]
    return list(zip(names, [abi_type for _, abi_type in indexed + non_indexed]))


def event_table_schemas(w):
    for key, event in _get_declared_events(w):
        for position, column in enumerate(get_event_columns(event)):
            yield key, event["index"], position, *column


def audit_abi_registry(w):
    key_variants = group_by(sorted(w.stored), key_of)
    for key, abi in w.stored.items():
        is_address = codec.is_hex(key, 40)
        is_checksummed = codec.checksum(key) == key if is_address else None
        is_shadowed = key_variants[key_of(key)][0] != key
        yield key, is_address, is_checksummed, is_shadowed, codec.usable(abi), len(
            codec.events_of(abi)
        )


def _build_signature_directory(w):
    """Map each topic hash to its event layouts in rank order, each with its ABI count."""
    declared = [
        (key, event) for key, event in _get_declared_events(w) if not event["anonymous"]
    ]
    layouts = group_by(
        declared, lambda item: pick_fields(item[1], "signature", "flags")
    ).values()
    ranked = [
        items[0][1] | {"n_abis": len({key for key, _ in items})} for items in layouts
    ]
    ranked.sort(key=lambda event: (-event["n_abis"], event["flags"]))
    return group_by(ranked, lambda event: event["topic0"])


def signature_directory(w):
    for layouts in _build_signature_directory(w).values():
        layout_counts = Counter(event["n_topics"] for event in layouts)
        for rank, event in enumerate(layouts, 1):
            fields = pick_fields(
                event, "signature", "flags", "topic0", "n_topics", "n_abis"
            )
            yield *fields, layout_counts[event["n_topics"]] > 1, rank


def _group_abi_families(w):
    families = group_by(sorted(w.stored), lambda key: _get_event_set(w.stored[key]))
    return {event_set: keys for event_set, keys in families.items() if event_set}


def abi_families(w):
    for event_set, keys in _group_abi_families(w).items():
        yield from ((key, keys[0], len(keys), len(event_set)) for key in keys)


def similar_abi_families(w):
    for (left, left_keys), (right, right_keys) in combinations(
        _group_abi_families(w).items(), 2
    ):
        if 4 * len(left & right) >= 3 * len(left | right):
            yield left_keys[0], right_keys[0], len(left & right) / len(left | right)


def missing_abis(w):
    for address, logs in group_by(w.logs, emitter).items():
        if not codec.usable(w.registry.get(address)):
            reason = "unusable" if address in w.registry else "absent"
            yield address, reason, len(logs), *_get_block_range(logs)


def plan_abi_fetches(w):
    known_events = [
        event for abi in w.stored.values() for event in codec.events_of(abi)
    ]
    known_topics = {event["topic0"] for event in known_events if not event["anonymous"]}
    stats_by_address = defaultdict(list)
    for topic, logs in group_by(w.logs, codec.topic0).items():
        if codec.is_hex(topic, 64) and topic not in known_topics:
            counts = Counter(map(emitter, logs))
            candidates = [
                (-n, a)
                for a, n in counts.items()
                if not codec.usable(w.registry.get(a))
            ]
            if candidates:
                _, top_emitter = min(candidates)
                stats_by_address[top_emitter].append(
                    (1, len(logs), counts[top_emitter])
                )
    return [
        (address, *map(sum, zip(*stats))) for address, stats in stats_by_address.items()
    ]


def find_stale_abis(w):
    for address, logs in group_by(w.distinct_outcomes, emitter).items():
        trailing_undecoded = []
        while logs and logs[-1]["status"] != "decoded":
            trailing_undecoded.append(logs.pop())
        if logs and len(trailing_undecoded) >= 3:
            counts = Counter(log["status"] for log in trailing_undecoded)
            blocks = logs[-1]["block_number"], trailing_undecoded[-1]["block_number"]
            yield address, *blocks, counts["unknown"], counts["failed"]


def export_abi_cache_files(w):
    for key, abi in w.registry.items():
        if codec.usable(abi):
            yield key, len(json.loads(abi)), len(codec.events_of(abi))


def fill_abi_cache(w):
    entries = {key: (abi, None) for key, abi in w.registry.items()}
    for row in sorted(
        w.table("abi_responses"),
        key=lambda r: pick_fields(r, "fetched_at", "response_id"),
    ):
        body = codec.parse_strict_json(row["body"])
        result = body.get("result") if isinstance(body, dict) else None
        needs_abi = not codec.usable(entries.get(emitter(row), [None])[0])
        if needs_abi and isinstance(result, str) and codec.usable(result):
            entries[emitter(row)] = result, row["response_id"]
    return [(key, *entry) for key, entry in entries.items()]


def apply_abi_edits(w):
    entries = {key: (abi, None) for key, abi in w.registry.items()}
    for edit in sorted(
        w.table("abi_edits"), key=lambda row: pick_fields(row, "edited_at", "edit_id")
    ):
        if edit["may_overwrite"] is not False or key_of(edit["abi_key"]) not in entries:
            entries[key_of(edit["abi_key"])] = edit["abi_json"], edit["edit_id"]
    return [(key, *entry) for key, entry in entries.items()]


def stream_abi_edits(w):
    return apply_abi_edits(w)


def import_abi_cache_files(w):
    candidates = defaultdict(dict)
    for file in w.table("abi_cache_files"):
        content = codec.parse_strict_json(file["content"])
        for key in sorted(content) if isinstance(content, dict) else []:
            if isinstance(content[key], list) and content[key]:
                candidates[key_of(key)].setdefault(file["file_name"], content[key])
    for key, files in candidates.items():
        abi = files[max(files)]
        abi_json = json.dumps(abi, sort_keys=True)
        yield key, max(files), abi_json, len(abi), len(codec.events_of(abi_json)), len(
            files
        )


def resolve_proxies(w):
    beacon_targets = {
        row["beacon"].lower(): row["implementation"] for row in w.table("proxy_beacons")
    }
    for address, slot_reads in group_by(w.table("proxy_slots"), emitter).items():
        valid_reads = [
            r
            for r in slot_reads
            if r["slot"] in PROXY_SLOTS and codec.is_hex(r["value"], 64)
        ]
        candidates = [
            (PROXY_SLOTS.index(r["slot"]) + 1, "0x" + r["value"][-40:].lower())
            for r in valid_reads
        ]
        rank, target = min(
            (c for c in candidates if c[1] != ZERO_ADDRESS), default=(None, address)
        )
        if rank == 2:
            implementation = (beacon_targets.get(target) or ZERO_ADDRESS).lower()
            yield address, rank, target, (
                target if implementation == ZERO_ADDRESS else implementation
            )
        else:
            yield address, rank, None, target


def _get_proxy_targets(w):
    return {address: target for address, rank, _, target in resolve_proxies(w) if rank}


def _get_proxy_abi_sources(w):
    return {
        proxy: target
        for proxy, target in _get_proxy_targets(w).items()
        if codec.usable(w.registry.get(target))
    }


def follow_proxy_chains(w):
    targets = _get_proxy_targets(w)
    for start in targets:
        node, seen = start, set()
        while node in targets and node not in seen:
            seen.add(node)
            node = targets[node]
        yield (
            (start, None, None, True)
            if node in seen
            else (start, node, len(seen), False)
        )


def inherit_proxy_abis(w):
    abi_sources = _get_proxy_abi_sources(w)
    return [
        (key, w.registry[abi_sources.get(key, key)], abi_sources.get(key))
        for key in {*w.registry, *abi_sources}
    ]


def decode_through_proxies(w):
    abi_sources = _get_proxy_abi_sources(w)
    for log in w.logs:
        source = abi_sources.get(emitter(log), emitter(log))
        result = codec.outcome(w.registry.get(source), log)
        yield *place(log), emitter(log), source, *pick_fields(
            result, "event", "status", "values"
        )


def proxy_upgrade_history(w):
    for proxy, logs in group_by(w.fitting(events.UPGRADED), emitter).items():
        end_positions = [*map(place, logs[1:]), (None, None)]
        for version, (log, end_position) in enumerate(zip(logs, end_positions), 1):
            timestamp = instant(log["block_timestamp"])
            yield proxy, version, log["implementation"], *place(
                log
            ), timestamp, *end_position


def decode_by_abi_in_force(w):
    upgrades = w.fitting(events.UPGRADED)
    targets = {place(log): log["implementation"] for log in upgrades}
    current_impls = dict.fromkeys(map(emitter, upgrades))
    for log in w.distinct_outcomes:
        if (proxy := emitter(log)) in current_impls:
            result = codec.outcome(w.registry.get(current_impls[proxy]), log)
            result = log if result["status"] == "unknown" else result
            yield *place(log), proxy, current_impls[proxy], result["event"], result[
                "values"
            ]
            current_impls[proxy] = targets.get(place(log), current_impls[proxy])


def upgrade_event_changes(w):
    for proxy, logs in group_by(w.fitting(events.UPGRADED), emitter).items():
        abis = [w.registry.get(log["implementation"]) for log in logs]
        for version, (old, new) in enumerate(pairwise(abis), 2):
            if codec.usable(old) and codec.usable(new):
                for event in _get_event_set(old) ^ _get_event_set(new):
                    yield proxy, version, *event, (
                        "added" if event in _get_event_set(new) else "removed"
                    )


def label_chain_logs(w):
    return [
        (*place(log), emitter(log), codec.topic0(log), log["event"])
        for log in w.outcomes
    ]


def event_counts(w):
    by_event = group_by(w.outcomes, lambda log: log["event"])
    for rank, name in enumerate(
        sorted(by_event, key=lambda name: (-len(by_event[name]), name)), 1
    ):
        yield name, len(by_event[name]), len(set(map(emitter, by_event[name]))), rank


def relabel_after_abi_edits(w):
    edited_registry = {key: abi for key, abi, _ in apply_abi_edits(w)}
    for old, new in zip(w.distinct_outcomes, w.read(w.distinct, edited_registry)):
        if old["event"] != new["event"]:
            yield *place(old), emitter(old), old["event"], new["event"]


def decode_all_arguments(w):
    for log in w.outcomes:
        for position, leaf in enumerate(log["leaves"]):
            yield *place(log), emitter(log), log["event"], position, *leaf


def decode_checksummed_arguments(w):
    for *fields, abi_type, value in decode_all_arguments(w):
        yield *fields, abi_type, (
            codec.checksum(value) if abi_type == "address" else value
        )


def definition_of(log):
    names = ",".join(name for name, _ in get_event_columns(log["definition"]))
    return *pick_fields(log["definition"], "signature", "flags"), names


def decode_all_contracts(w):
    decoded = [log for log in w.outcomes if log["status"] == "decoded"]
    for definition, logs in group_by(decoded, definition_of).items():
        n_without_sender = len(logs) - len(w.with_sender(logs))
        yield *definition, len(logs), n_without_sender, len(
            set(map(emitter, logs))
        ), *_get_block_range(logs)


def table_totals(w, outcomes):
    decoded = [log for log in outcomes if log["status"] == "decoded"]
    for definition, logs in group_by(decoded, definition_of).items():
        yield *definition, len(logs), len(logs) - len(
            w.with_sender(logs)
        ), *_get_block_range(logs)


def retried_outcomes(w):
    """Return each log's original outcome if it decoded, otherwise its outcome after the ABI edits."""
    retried = w.read(w.logs, {key: abi for key, abi, _ in apply_abi_edits(w)})
    return [
        old if old["status"] == "decoded" else new
        for old, new in zip(w.outcomes, retried)
    ]


def stream_decode_all_contracts(w):
    return table_totals(w, w.outcomes)


def redecode_after_abi_edits(w):
    return table_totals(w, retried_outcomes(w))


def decode_failures(w):
    failed = [log for log in w.outcomes if log["status"] == "failed"]
    return [(*place(log), emitter(log), log["event"], log["reason"]) for log in failed]


def decode_coverage(w):
    for address, logs in group_by(w.outcomes, emitter).items():
        by_status = Counter(log["status"] for log in logs)
        unknown_topics = {
            codec.topic0(log) for log in logs if log["status"] == "unknown"
        } - {None}
        counts = by_status["decoded"], by_status["unknown"], by_status["failed"]
        yield address, len(logs), *counts, by_status["decoded"] / len(logs), len(
            unknown_topics
        )


def _get_unknown_logs(w):
    return [log for log in w.distinct_outcomes if log["status"] == "unknown"]


def _find_matching_events(candidates, log):
    return [event for event in candidates if codec.fit(event, log) is not None]


def recover_unknown_logs(w):
    directory = _build_signature_directory(w)
    for log in _get_unknown_logs(w):
        if matches := _find_matching_events(directory[codec.topic0(log)], log):
            best_match = pick_fields(matches[0], "signature", "flags")
            yield *place(log), emitter(log), *best_match, len(matches), codec.fit(
                matches[0], log
            )


def suggest_shared_abi(w):
    keywords = sorted(key for key in w.stored if not codec.is_hex(key, 40))
    for address, logs in group_by(w.distinct, emitter).items():
        if not codec.usable(w.registry.get(address)):
            scores = {None: 0}
            for keyword in keywords:
                candidates = [
                    e for e in codec.events_of(w.stored[keyword]) if not e["anonymous"]
                ]
                scores[keyword] = sum(
                    bool(_find_matching_events(candidates, log)) for log in logs
                )
            yield address, max(scores, key=scores.get), max(scores.values()), len(logs)


def decode_anonymous_events(w):
    for log in _get_unknown_logs(w):
        declared = codec.events_of(w.registry.get(emitter(log)))
        anonymous = {
            (e["signature"], e["flags"]): e for e in declared if e["anonymous"]
        }
        if len(matches := _find_matching_events(anonymous.values(), log)) == 1:
            yield *place(log), emitter(log), matches[0]["signature"], codec.fit(
                matches[0], log
            )


def audit_block_completeness(w):
    row_counts = Counter(log["block_number"] for log in w.logs)
    for block, logs in group_by(w.distinct, lambda log: log["block_number"]).items():
        n = len(logs)
        issue_counts = (
            row_counts[block] - n,
            logs[-1]["log_index"] + 1 - n,
            n - len(w.with_sender(logs)),
        )
        if any(issue_counts):
            yield block, n, *issue_counts


def checksum_addresses(w):
    return [(tx, codec.checksum(sender)) for tx, sender in w.senders.items()]


def token_transfers(w):
    for log in w.with_sender(w.fitting(events.TRANSFER, repeats=True)):
        yield *log["values"], *get_envelope_values(log, "Transfer")


def decode_indexed_arguments(w):
    for log in w.fitting(events.ROUTED, repeats=True):
        route, hops, shift, via = log["values"]
        yield *place(log), emitter(log), route, int(shift), via, int(hops)


def decode_static_arguments(w):
    for log in w.fitting(events.CONFIGURED, repeats=True):
        keeper, active, selector, *numbers = log["values"]
        yield *place(log), emitter(log), keeper, active == "true", selector, *map(
            int, numbers
        )


def decode_wide_integers(w):
    for event in (events.APPROVAL, events.ADJUSTED):
        for log in w.fitting(event, repeats=True):
            decimal_amount = (
                int(log["amount"]) if abs(int(log["amount"])) < 10**38 else None
            )
            yield *place(log), emitter(log), event["name"], log[
                "amount"
            ], decimal_amount


def decode_transfers_as_decimals(w):
    for log in w.logs:
        result = codec.outcome(json.dumps([events.TRANSFER]), log)
        if result["status"] == "decoded" and int(result["values"][2]) < 10**38:
            yield *place(log), emitter(log), *result["values"][:2], int(
                result["values"][2]
            ), None
        elif result["status"] != "unknown":
            yield *place(log), emitter(log), None, None, None, result[
                "reason"
            ] or "overflow"


def decode_dynamic_arguments(w):
    for log in w.fitting(events.RELAYED, repeats=True):
        yield *place(log), emitter(log), int(log["lane"]), log["memo"], log["payload"]


def _get_array_values(log, prefix):
    return [value for path, value in log.items() if path.startswith(prefix + "[")]


def decode_array_arguments(w):
    for log in w.fitting(events.TALLIED, repeats=True):
        data = bytes.fromhex(log["data"][2:])
        n_lists = int.from_bytes(data[int.from_bytes(data[128:160]) :][:32])
        lists = [
            [int(value) for value in _get_array_values(log, f"r[{i}]")]
            for i in range(n_lists)
        ]
        weights = [int(value) for value in _get_array_values(log, "w")]
        yield *place(log), emitter(log), weights, _get_array_values(
            log, "v"
        ), lists, _get_array_values(log, "c")


def decode_tuple_arrays(w):
    for log in w.fitting(events.BATCH, repeats=True):
        kinds = log["values"][::2]
        bodies = log["values"][1::2]
        yield *place(log), emitter(log), list(zip(map(int, kinds), bodies))


def flatten_struct_arguments(w):
    for log in w.fitting(events.MATCHED, repeats=True):
        *parties, bps, payee, number, flag = log["values"]
        metadata = log["log_index"], emitter(log), log["block_number"]
        yield *parties, int(bps), payee, int(number), flag == "true", *metadata


def _group_transfers_by_account(w):
    """Group transfers by token and account, in chain order."""
    transfers = defaultdict(list)
    for log in w.fitting(events.TRANSFER):
        for account in {log["payer"], log["payee"]} - {ZERO_ADDRESS}:
            transfers[emitter(log), account].append(log)
    return transfers


def _compute_net_flow(logs, account):
    return sum(
        int(t["amount"]) * ((t["payee"] == account) - (t["payer"] == account))
        for t in logs
    )


def token_balances(w):
    for (token, account), logs in _group_transfers_by_account(w).items():
        yield token, account, str(_compute_net_flow(logs, account)), len(logs), logs[
            -1
        ]["block_number"]


def stream_token_balances(w):
    return [(*row[:3], row[4]) for row in token_balances(w)]


def daily_balance_history(w):
    for (token, account), logs in _group_transfers_by_account(w).items():
        balance = 0
        for date, daily_logs in group_by(logs, day).items():
            balance += _compute_net_flow(daily_logs, account)
            yield token, account, date, str(
                _compute_net_flow(daily_logs, account)
            ), str(balance)


def top_token_holders(w):
    holdings = [
        (token, -int(n), account)
        for token, account, n, *_ in token_balances(w)
        if int(n) > 0
    ]
    for token, holders in group_by(sorted(holdings), lambda row: row[0]).items():
        neg_total = sum(neg_balance for _, neg_balance, _ in holders)
        for rank, (_, neg_balance, account) in enumerate(holders[:10], 1):
            yield token, rank, account, str(-neg_balance), neg_balance / neg_total, len(
                holders
            )


def daily_token_flows(w):
    supply = Counter()
    for key, logs in group_by(
        w.fitting(events.TRANSFER), lambda t: (emitter(t), day(t))
    ).items():
        minted = sum(int(log["amount"]) for log in logs if log["payer"] == ZERO_ADDRESS)
        burned = sum(int(log["amount"]) for log in logs if log["payee"] == ZERO_ADDRESS)
        supply[key[0]] += minted - burned
        volume = sum(int(log["amount"]) for log in logs)
        yield *key, len(logs), *map(str, (volume, minted, burned, supply[key[0]]))


def open_allowances(w):
    latest = {
        (emitter(log), log["owner"], log["spender"]): log
        for log in w.fitting(events.APPROVAL)
    }
    for key, log in latest.items():
        if log["amount"] != "0":
            yield *key, log["amount"], int(log["amount"]) == 2**256 - 1, *place(log)


def collectible_owners(w):
    by_nft = group_by(
        w.fitting(events.COLLECTIBLE_TRANSFER), lambda log: (emitter(log), log["item"])
    )
    for key, logs in by_nft.items():
        if logs[-1]["payee"] != ZERO_ADDRESS:
            yield *key, logs[-1]["payee"], logs[-1]["block_number"], len(logs)


def multi_token_balances(w):
    balances = Counter()
    transfers = [
        (log, [log["item"]], [log["amount"]])
        for log in w.fitting(events.TRANSFER_SINGLE)
    ]
    transfers += [
        (log, _get_array_values(log, "ids"), _get_array_values(log, "amounts"))
        for log in w.fitting(events.TRANSFER_BATCH)
    ]
    for log, token_ids, amounts in transfers:
        for token_id, amount in (
            zip(token_ids, amounts) if len(token_ids) == len(amounts) else ()
        ):
            balances[emitter(log), token_id, log["payee"]] += int(amount)
            balances[emitter(log), token_id, log["payer"]] -= int(amount)
    return [
        (*key, str(balance))
        for key, balance in balances.items()
        if balance and key[2] != ZERO_ADDRESS
    ]


def sender_net_flows(w):
    transfers = w.with_sender(w.fitting(events.TRANSFER))
    sender_transfers = [
        log for log in transfers if log["msg_sender"] in (log["payer"], log["payee"])
    ]
    flows = group_by(
        sender_transfers,
        lambda log: (log["transaction_hash"], emitter(log), log["msg_sender"]),
    )
    return [
        (*key, str(_compute_net_flow(logs, key[2])), len(logs))
        for key, logs in flows.items()
    ]


def _truncate_to_hour(log):
    return instant(log["block_timestamp"]).replace(minute=0, second=0)


def pool_price_candles(w):
    swaps = [
        log for log in w.fitting(events.SWAPPED) if "0" not in (log["a0"], log["a1"])
    ]
    for key, logs in group_by(
        swaps, lambda log: (emitter(log), _truncate_to_hour(log))
    ).items():
        prices = [abs(int(log["a1"]) / int(log["a0"])) for log in logs]
        volume = sum(abs(int(log["a0"])) for log in logs)
        yield *key, prices[0], max(prices), min(prices), prices[-1], str(volume), len(
            logs
        )


def swaps_with_prior_reserves(w):
    latest_reserves = {}
    for log in sorted(
        w.fitting(events.SWAPPED) + w.fitting(events.RESERVES), key=place
    ):
        if "r0" in log:
            latest_reserves[emitter(log)] = log
        elif reserves := latest_reserves.get(emitter(log)):
            share = (
                abs(int(log["a0"])) / int(reserves["r0"])
                if int(reserves["r0"])
                else None
            )
            age_blocks = log["block_number"] - reserves["block_number"]
            yield *place(log), emitter(log), log["a0"], reserves["r0"], reserves[
                "r1"
            ], age_blocks, share
        else:
            yield *place(log), emitter(log), log["a0"], None, None, None, None


def sandwich_swaps(w):
    blocks = group_by(
        w.fitting(events.SWAPPED), lambda log: (emitter(log), log["block_number"])
    )
    for (pool, _), logs in blocks.items():
        for front, victim, back in zip(logs, logs[1:], logs[2:]):
            if (
                len({log["transaction_hash"] for log in (front, victim, back)}) == 3
                and front["trader"] == back["trader"] != victim["trader"]
                and int(front["a0"]) * int(victim["a0"])
                > 0
                > int(front["a0"]) * int(back["a0"])
            ):
                traders = front["trader"], victim["trader"]
                yield *place(victim), pool, *traders, front["log_index"], back[
                    "log_index"
                ]


def get_payments(w):
    return [
        log
        for log in w.fitting(events.TRANSFER)
        if ZERO_ADDRESS not in (log["payer"], log["payee"])
    ]


def transfer_components(w):
    neighbours, seen = defaultdict(set), set()
    for log in get_payments(w):
        neighbours[log["payer"]].add(log["payee"])
        neighbours[log["payee"]].add(log["payer"])
    for start in sorted(neighbours):
        members, frontier = set(), {start} - seen
        while frontier:
            members |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - members
        seen |= members
        yield from ((member, start, len(members)) for member in members)


def trace_watched_funds(w):
    sources = set(map(emitter, w.table("watched_contracts")))
    reached = {}
    for log in get_payments(w):
        is_tainted = log["payer"] in sources or (emitter(log), log["payer"]) in reached
        if is_tainted and log["amount"] != "0":
            reached.setdefault((emitter(log), log["payee"]), place(log))
    return [
        (*key, *position) for key, position in reached.items() if key[1] not in sources
    ]


def daily_contract_activity(w):
    daily_logs = dict(group_by(w.distinct, lambda log: (emitter(log), day(log))))
    for (address, date), logs in daily_logs.items():
        transactions = {log["transaction_hash"] for log in logs}
        senders = {log["msg_sender"] for log in w.with_sender(logs)}
        prior_week_count = sum(
            len(daily_logs.get((address, date - timedelta(n)), [])) for n in range(1, 8)
        )
        yield address, date, len(logs), len(transactions), len(
            senders
        ), prior_week_count / 7


def sender_retention(w):
    cohorts = Counter()
    users = group_by(
        w.with_sender(w.distinct), lambda log: (emitter(log), log["msg_sender"])
    )
    for (address, _), logs in users.items():
        weeks = {day(log) - timedelta(day(log).weekday()) for log in logs}
        cohorts.update(
            (address, min(weeks), (week - min(weeks)).days // 7) for week in weeks
        )
    return [(*key, n, n / cohorts[*key[:2], 0]) for key, n in cohorts.items()]


def transaction_event_patterns(w):
    log_counts = defaultdict(list)
    for logs in group_by(
        w.distinct_outcomes, lambda log: log["transaction_hash"]
    ).values():
        log_counts[
            ">".join(name for name, _ in groupby(log["event"] for log in logs))
        ].append(len(logs))
    return [
        (pattern, len(counts), sum(counts), max(counts))
        for pattern, counts in log_counts.items()
    ]


def address_mentions(w):
    mentions = defaultdict(list)
    for log in w.distinct_outcomes:
        for account in {
            value for _, abi_type, value in log["leaves"] if abi_type == "address"
        }:
            mentions[account, log["event"]].append(log)
    for key, logs in mentions.items():
        yield *key, len(logs), len(set(map(emitter, logs))), *_get_block_range(logs)


def stream_dedup_logs(w):
    return [pick_fields(log, *LOG_FIELDS[:-1]) for log in w.distinct]


def stream_attach_senders(w):
    for log in w.with_sender(w.logs):
        tx_fields = (
            log["transaction_hash"],
            log["msg_sender"],
            instant(log["block_timestamp"]),
        )
        yield *place(log), emitter(log), *tx_fields


def stream_hourly_event_counts(w):
    counts = Counter(
        (_truncate_to_hour(log), emitter(log), log["event"]) for log in w.outcomes
    )
    return [(*key, n) for key, n in counts.items()]
