"""Tests that force the code paths and query plans for large or skewed data on small inputs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from abiloom.analytics import networks, tokens
from abiloom.common.lookup import BROADCAST_LIMIT_SETTING, Lookup
from abiloom.common.tuning import create_isolated_session, settings
from abiloom.operators.decoding import decode_logs
from abiloom.operators.families import find_similar_families
from abiloom.operators.graphs import connected_components, resolve_link_chains
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.operators.logs import (
    filter_contract,
    build_watch_list,
    filter_watched_logs,
)
from abiloom.operators.ordering import asof_join, with_sequence
from abiloom.operators.pagerank import pagerank
from abiloom.operators.proxies import bind_through_proxies, resolve_implementations
from abiloom.operators.typed import decode_event
from tests.support.checks import (
    assert_close_to_converged,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
)
from tests.support.world import group_by

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+)#",
            re.search(r"FileScan parquet \[(.*?)\]", get_executed_plan(df))[1],
        )
    )


def test_decode_logs_avoids_shuffle_and_python_udfs(sample):
    decoded_df = decode_logs(sample.logs, EventIndex.by_address(sample.registry))
    projected_df = decoded_df.filter("block_number > 5 AND status = 'decoded'").select(
        "arg_values"
    )
    plan = get_executed_plan(projected_df)
    assert not re.search(r"[ -]Exchange|Python", plan)
    assert "GreaterThan(block_number,5)" in plan
    assert plan.count("bad_utf8") == 1
    assert get_scanned_columns(projected_df) == {
        "address",
        "data",
        "topics",
        "block_number",
    }


def test_unused_arguments_and_columns_are_pruned(sample):
    payers_df = decode_event(sample.logs, tokens.TRANSFER_EVENT).select("args.payer")
    assert not re.search("Exchange|Python|reflect", get_executed_plan(payers_df))
    balances_df = tokens.compute_balances(tokens.extract_transfers(sample.logs))
    assert get_scanned_columns(balances_df) == {
        "address",
        "data",
        "topics",
        "block_number",
        "log_index",
    }


def test_multiple_events_are_decoded_in_single_scan(sample):
    assert (
        get_executed_plan(tokens.multi_token_balances(sample.logs)).count("FileScan")
        == 1
    )


def test_filter_watched_logs_avoids_shuffle_with_auto_broadcast_disabled(spark, sample):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        filtered_df = filter_watched_logs(sample.logs, build_watch_list(sample.watched))
        assert not re.search(r"[ -]Exchange", get_executed_plan(filtered_df))


def test_normalised_contract_filter_is_pushed_down(sample):
    filtered_df = filter_contract(sample.logs, ["0xAB"], normalized=True)
    assert "EqualTo(address,0xab)" in get_executed_plan(filtered_df)


def test_top_holders_applies_partial_limit_before_shuffle(sample):
    holders_df = tokens.top_holders(
        tokens.compute_balances(tokens.extract_transfers(sample.logs))
    )
    assert re.search(r"WindowGroupLimit .*Partial", get_executed_plan(holders_df))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_above_broadcast_limit_avoids_partition_skew(spark, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN IF(id % 2 = 0, NULL, -1) ELSE id END AS key"
    skewed_df = spark.range(0, 60_000, 1, 12).selectExpr(key_expr, "id")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS value")
    conf = {BROADCAST_LIMIT_SETTING: 400, "spark.sql.shuffle.partitions": 48}
    with settings(spark, SMALL_TASKS_CONF | conf):
        joined_df = Lookup(lookup_df, ["key"]).join(skewed_df, how)
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert_same_rows(
            collect_rows(joined_df), collect_rows(skewed_df.join(lookup_df, "key", how))
        )
        partition_sizes_df = joined_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 60_000 / 12


def test_logs_are_scanned_once_when_registry_exceeds_broadcast_limit(spark, sample):
    with settings(spark, {BROADCAST_LIMIT_SETTING: 200}):
        index = EventIndex.by_address(sample.registry)
        proxies_df = resolve_implementations(sample.slots, sample.beacons)
        bound_df = bind_through_proxies(sample.logs, sample.registry, proxies_df)
        for result_df in (
            label_events(sample.logs, index),
            decode_logs(bound_df, index),
        ):
            assert "SortMergeJoin" in get_executed_plan(result_df)
            assert get_executed_plan(result_df).count("FileScan") == 1


def test_large_lookup_is_pruned_to_referenced_keys(spark):
    keys_df = spark.range(1000).selectExpr("id % 5 - 1 AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "string(id) AS value")
    with settings(spark, {BROADCAST_LIMIT_SETTING: 400}):
        joined_df = Lookup(lookup_df, ["key"]).join(keys_df)
    assert not re.search(r"[ -]Exchange|Union", get_executed_plan(joined_df))
    assert_same_rows(
        collect_rows(joined_df), collect_rows(keys_df.join(lookup_df, "key", "left"))
    )


def test_windows_carry_state_across_block_ranges(spark):
    rng = random.Random(0)
    sampled = {
        (rng.choice("aab"), rng.randrange(30) * 333, rng.randrange(3))
        for _ in range(150)
    }
    positions = sorted(sampled)
    columns = ["key", "block_number", "log_index"]
    states = rng.sample(positions, 12)
    logs_df = spark.createDataFrame(positions, columns)
    states_df = spark.createDataFrame(states, columns)

    latest_states = [
        max((s[1:] for s in states if s[0] == p[0] and s < p), default=None)
        for p in positions
    ]
    joined_df = asof_join(logs_df, states_df, ["key"], "state")
    assert_same_rows(
        collect_rows(joined_df),
        [(*p, state) for p, state in zip(positions, latest_states)],
    )

    expected = [
        (*p, row_number, group[row_number][1:] if row_number < len(group) else None)
        for group in group_by(positions, lambda p: p[0]).values()
        for row_number, p in enumerate(group, 1)
    ]
    assert_same_rows(collect_rows(with_sequence(logs_df, ["key"])), expected)


def test_resolve_link_chains_handles_long_chains_and_cycles(spark):
    links = [(n, n + 1) for n in range(70)] + [
        (100, 101),
        (101, 102),
        (102, 101),
        (200, 200),
    ]
    expected = [(n, 70, 70 - n) for n in range(70)]
    expected += [(n, None, None) for n in (100, 101, 102, 200)]
    resolved_df = resolve_link_chains(spark.createDataFrame(links, ["node", "target"]))
    assert_same_rows(collect_rows(resolved_df), expected)


def test_connected_components_merges_across_chunks(spark):
    edges = [(f"path{n}", f"path{n + 1}") for n in range(400)] + [("self", "self")]
    edges += [("star", f"star{n}") for n in range(300)]
    random.Random(0).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        edges_df = spark.createDataFrame(edges, ["source", "target"])
        labels = collect_rows(connected_components(edges_df, batches_per_chunk=1))
    assert sorted(node for node, _ in labels) == sorted(
        {node for edge in edges for node in edge}
    )
    assert len({label for _, label in labels}) == 3
    assert all(node[:4] == label[:4] for node, label in labels)


def test_pagerank_converges_with_sharded_hub_long_path_and_rank_sink(
    spark, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *_: pytest.fail("changed the caller's session")
    )
    edges = [(0, n) for n in range(1, 60)] + [(n, 0) for n in range(1, 40)]
    edges += [(n, n + 1) for n in range(59, 90)] + [(90, 89), (5, 5)]
    edges_df = spark.createDataFrame(
        [(*edge, 1) for edge in edges], ["source", "target", "weight"]
    )
    assert_close_to_converged(collect_rows(pagerank(edges_df, shard_edges=10)), edges)


def test_isolated_session_skips_startup_only_configs(spark):
    session = spark.newSession()
    # Simulate a second builder applying its config to an already running session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", "elsewhere"
    )
    session.conf.set(BROADCAST_LIMIT_SETTING, 123)
    isolated_session = create_isolated_session(
        session, {"spark.sql.shuffle.partitions": 3}
    )
    assert isolated_session.conf.get(BROADCAST_LIMIT_SETTING) == "123"
    assert isolated_session.conf.get("spark.sql.shuffle.partitions") == "3"


def test_trace_funds_propagates_across_partitions_of_large_tokens(spark, monkeypatch):
    monkeypatch.setattr(networks, "_BATCHES_PER_SWEEP", 2)
    rng, reached = random.Random(3), {}
    transfers = [
        ("t", *(str(rng.randrange(300)) for _ in "ab"), "1", n, 0) for n in range(2500)
    ]
    transfers += [
        (token, *transfer[1:]) for token in "uv" for transfer in transfers[:1500:2]
    ]
    transfers.sort(key=lambda transfer: transfer[4])
    for token, payer, payee, _, *position in transfers:
        if (payer == "0" or (token, payer) in reached) and payee != "0":
            reached.setdefault((token, payee), position)
    columns = ["token", "payer", "payee", "amount", "block_number", "log_index"]
    with settings(spark, SMALL_TASKS_CONF):
        sources_df = spark.sql("SELECT '0' AS address")
        traced = collect_rows(
            networks.trace_funds(spark.createDataFrame(transfers, columns), sources_df)
        )
    assert len(reached) > 100
    assert_same_rows(traced, [(*key, *position) for key, position in reached.items()])


@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(3, 5)])
def test_find_similar_families_matches_brute_force_across_set_sizes(spark, threshold):
    rng, event_sets = random.Random(0), set()
    for size in (1, 3, 6, 11, 13, 22, 26, 62, 70):
        base = rng.sample(range(90), size)
        for _ in range(12):
            subset = rng.sample(base, size - rng.randrange(size // 4 + 1))
            event_sets.add(frozenset(subset + rng.sample(range(90), rng.randrange(3))))
    abis = [(f"{n:03d}", events) for n, events in enumerate(event_sets)]
    rows = [(key, str(event), "", False) for key, events in abis for event in events]
    catalogue_df = spark.createDataFrame(
        rows, ["abi_key", "signature", "indexed_flags", "anonymous"]
    )
    pairs = [
        (a, b, Fraction(len(x & y), len(x | y)))
        for (a, x), (b, y) in combinations(abis, 2)
    ]
    expected = [
        (a, b, float(similarity))
        for a, b, similarity in pairs
        if similarity >= threshold
    ]
    assert len(expected) > 100
    assert_same_rows(
        collect_rows(find_similar_families(catalogue_df, threshold)), expected
    )
