"""Tests for small operators with options that no query exercises."""

import json

from pyspark.sql.functions import lower, when

from abiloom.operators.catalogue import event_catalogue
from abiloom.operators.columns import add_block_date, binary_to_hex, flatten_structs
from abiloom.operators.labelling import EventIndex, bind_abi, label_events
from abiloom.operators.logs import filter_contract, union_logs
from abiloom.operators.registry import resolve_spellings, upsert_abis
from tests.support import codec
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.sample import address, shouted
from tests.support.world import TRANSFER, emitter, entry


def make_registry_df(spark, *entries):
    return spark.createDataFrame(entries, "abi_key string, abi_json string")


def test_filter_contract_is_case_insensitive(sample, world):
    addresses = [shouted(address("token")), address("pool")]
    expected = sum(
        emitter(log) in (address("token"), address("pool")) for log in world.logs
    )
    assert filter_contract(sample.logs, addresses).count() == expected > 0


def test_union_aligns_by_name_and_keeps_duplicates(spark):
    left = spark.sql("SELECT 1 AS a, 'x' AS b")
    right = spark.sql("SELECT true AS c, 1 AS a")
    expected = [(1, "x", None), (1, None, True), (1, "x", None)]
    assert_same_rows(collect_rows(union_logs(left, right, left)), expected)


def test_upsert_overwrite_and_insert_only_modes(spark):
    key = address("token")
    registry = make_registry_df(spark, (key, "old"), ("empty", None), ("kept", "old"))
    updates = make_registry_df(
        spark, (shouted(key), "new"), ("empty", "new"), ("Kept", "new")
    )
    common = {"kept": "old", "Kept": "new"}
    assert dict(upsert_abis(registry, updates).collect()) == common | {
        key: "new",
        "empty": "new",
    }
    insert_only = upsert_abis(registry, updates, overwrite=False)
    assert dict(insert_only.collect()) == common | {key: "old", "empty": None}


def test_event_filter_matches_exact_name(spark):
    abi = [entry("TransferBatch"), TRANSFER, entry("Trans")]
    registry = make_registry_df(spark, ("k", json.dumps(abi)))
    assert event_catalogue(registry, ["Transfer"]).select("entry_index").collect() == [
        (1,)
    ]


def test_index_tolerates_malformed_entries_and_keeps_deeply_nested_events(spark):
    abi = [
        entry("\ud800"),
        entry("Deep", "bool" + "[]" * 600),
        entry("Fine", "bool" + "[]" * 99),
    ]
    index = EventIndex(make_registry_df(spark, ("k", json.dumps(abi))))
    routes, definitions = index.for_decoding(into_tables=True)
    assert routes.table.count() == 1
    assert sorted(definitions.table.select("event").collect()) == [("Deep",), ("Fine",)]


def test_catalogue_keeps_only_event_objects_regardless_of_json_escaping(spark):
    escaped = json.dumps(entry("Escaped")).replace('"event"', r'"\u0065vent"')
    non_events = [
        json.dumps(TRANSFER),
        "event",
        ["event"],
        entry("event") | {"type": "error"},
        None,
    ]
    abi = f"[{', '.join(map(json.dumps, non_events))}, {escaped}]"
    events = event_catalogue(make_registry_df(spark, ("k", abi))).select(
        "entry_index", "event"
    )
    assert events.collect() == [(5, "Escaped")]


def test_shared_abi_address_key_is_case_insensitive(sample, world):
    key = shouted(address("token"))
    labelled = label_events(
        bind_abi(sample.logs, key), EventIndex.shared(sample.registry, key)
    )
    abi = world.registry[address("token")]
    expected = [(codec.outcome(abi, log)["event"],) for log in world.logs]
    assert_same_rows(collect_rows(labelled.select("event")), expected)


def test_non_empty_keyword_overrides_address(sample, world):
    index = EventIndex(resolve_spellings(sample.registry))
    keyword = when(lower("address") == address("absent"), "erc20").otherwise("")
    labelled = label_events(bind_abi(sample.logs, keyword), index).select(
        "address", "event"
    )
    registry = world.registry | {address("absent"): world.registry["erc20"]}
    expected = [
        (log["address"], log["event"]) for log in world.read(world.logs, registry)
    ]
    assert_same_rows(collect_rows(labelled), expected)


def test_block_date_supports_coarser_granularity(spark):
    logs = spark.sql("SELECT '2024-01-31 23:59:59 UTC' AS block_timestamp")
    assert add_block_date(logs, "yyyy-MM").first().block_date == "2024-01"


def test_flatten_structs_preserves_all_values(spark):
    nested = spark.sql(
        """SELECT struct(struct(1 AS amount, 2 AS `a.b`) AS bid, struct(3 AS Amount) AS ask,
                         4 AS event, array(struct(5 AS x)) AS list) AS args, 'E' AS event"""
    )
    assert flatten_structs(nested).first().asDict(recursive=True) == {
        "args_bid_amount": 1,
        "a.b": 2,
        "args_ask_Amount": 3,
        "args_event": 4,
        "list": [{"x": 5}],
        "event": "E",
    }


def test_binary_to_hex_converts_by_data_type_not_content(spark):
    df = spark.sql(
        r"SELECT X'41424344' AS a, X'' AS b, r'a\b' AS c, array(struct(X'FF' AS x), NULL) AS d"
    )
    assert collect_rows(binary_to_hex(df)) == [
        ("0x41424344", "0x", "a\\b", [{"x": "0xff"}, None])
    ]
