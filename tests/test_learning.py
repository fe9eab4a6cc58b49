"""Tests for analyses with no exact expected output, using held-out accuracy and synthetic cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size, when

from abiloom.analytics import segments, unknown_events
from abiloom.analytics.bayes import held_out_accuracy
from abiloom.analytics.categories import classify_contracts
from abiloom.operators.catalogue import event_catalogue, build_signature_directory
from abiloom.queries import markets, usage
from abiloom.sources.tables import Tables
from tests.support import codec
from tests.support.checks import (
    assert_expected_schema,
    compute_best_inertia,
    collect_rows,
    compute_inertia,
)
from tests.support.sample import address, make_log_row, write_tables
from tests.support.world import (
    COLLECTIBLE_TRANSFER,
    LOG_FIELDS,
    RELAYED,
    SWAPPED,
    TRANSFER,
    entry,
    group_by,
    pick_fields,
)


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


def overall_accuracy(predictions):
    return held_out_accuracy(predictions).filter("label IS NULL").first().accuracy


def test_classification_is_accurate_on_held_out_contracts(data):
    assert overall_accuracy(classify_contracts(data.logs, data.tags)) > 0.85


def test_prediction_is_independent_of_own_tag_and_row_order(data):
    baseline = (
        classify_contracts(data.logs, data.tags).filter("label = 'token'").first()
    )
    is_target = col("address") == baseline.address
    category = when(is_target, "pool").otherwise(col("category"))
    retagged = data.tags.withColumn("category", category)
    rerun = (
        classify_contracts(data.logs.repartition(5), retagged).filter(is_target).first()
    )
    assert (rerun.label, rerun.predicted, rerun.confidence) == ("pool", *baseline[2:])


def test_classification_supports_many_categories(spark):
    tags = spark.range(1000).selectExpr(
        "string(id) AS address", "string(id % 250) AS category"
    )
    logs = tags.selectExpr(
        "address", "explode(array(array('all'), array(category))) AS topics"
    )
    assert overall_accuracy(classify_contracts(logs, tags)) == 1


def test_segmenting_many_distinct_points_is_deterministic_with_low_inertia(spark):
    rng = np.random.default_rng(0)
    counts = np.exp(
        rng.choice(rng.uniform(3, 9, (12, 4)), 11_000) + rng.random((11_000, 4))
    )
    table = pa.table(
        {
            "sender": range(11_000),
            **dict(zip(segments.COUNT_COLUMNS, counts.astype(int).T)),
        }
    )
    profiles = spark.createDataFrame(table)
    runs = [segments.segment_senders(profiles.repartition(n)) for n in (1, 7)]
    rows, rerun_rows = (sorted(collect_rows(run)) for run in runs)
    points = np.log1p([row[1:5] for row in rows])
    labels = np.array([row[5] for row in rows])
    assert rows == rerun_rows
    assert set(labels) == set(range(8))
    assert compute_inertia(points, labels) <= 1.2 * compute_best_inertia(points, 8)


def test_infers_argument_types_of_held_out_events(data):
    expected = {
        codec.describe_event(TRANSFER)["topic0"]: (["address", "address"], ["uint"]),
        codec.describe_event(SWAPPED)["topic0"]: (["address"], ["int", "int", "uint"]),
        codec.describe_event(RELAYED)["topic0"]: (["uint"], ["string", "bytes"]),
    }
    directory = build_signature_directory(event_catalogue(data.registry))
    known_signatures = directory.filter(~col("topic0").isin(*expected))
    slots = unknown_events.infer_slot_types(data.logs, known_signatures)
    assert overall_accuracy(slots) > 0.8
    layouts = unknown_events.infer_layouts(slots).orderBy("n_logs").collect()
    most_common = {row.topic0: (row.indexed_types, row.data_types) for row in layouts}
    assert {topic0: most_common[topic0] for topic0 in expected} == expected


def test_layouts_include_unknown_events_with_no_arguments_or_null_data(spark, tmp_path):
    no_args = entry("Zzz")
    one_arg = entry("Yyy", "uint8 tier")
    logs = [codec.encode_log(no_args)] * 5 + [
        codec.encode_log(one_arg, 3),
        codec.encode_log(one_arg, 3) | {"data": None},
    ]
    rows = [
        pick_fields(make_log_row(log, "new", n, 0), *LOG_FIELDS[:-1])
        for n, log in enumerate(logs)
    ]
    layouts = usage.infer_unknown_event_layouts(
        spark, write_tables(tmp_path, {"chain_logs": rows})
    )
    assert_expected_schema("infer_unknown_event_layouts", layouts)
    sizes = layouts.select("n_logs", size("indexed_types"), size("data_types"))
    assert sorted(collect_rows(sizes)) == [(2, 0, 1), (5, 0, 0)]


def test_detects_wash_trading_rings_among_legitimate_transfers(spark, tmp_path):
    def make_transfers(contract, event, accounts, amounts):
        hops = zip(accounts, accounts[1:], amounts)
        return [(contract, codec.encode_log(event, *hop)) for hop in hops]

    rng = random.Random(0)
    scenarios = [
        make_transfers("coin", TRANSFER, [50, *[1, 2, 3] * 3, 1, 51], [10**30] * 11),
        make_transfers("fee", TRANSFER, [11, 12, 13, 14, 11], [1000, 990, 980, 970]),
        make_transfers(
            "art", COLLECTIBLE_TRANSFER, [0, *range(20, 32), 20, 52], [7] * 14
        ),
        make_transfers("art", COLLECTIBLE_TRANSFER, [40, 41, 42, 40], [1, 2, 3]),
        make_transfers("refund", TRANSFER, [60, 61, 60], [5, 5]),
        make_transfers("backwards", TRANSFER, [70, 71, 72, 70], [9] * 3)[::-1],
        make_transfers("unequal", TRANSFER, [80, 81, 82, 80], [1000, 10, 500]),
    ]
    for n in range(60):
        path_via_ring = [100 + n, rng.choice([1, 2, 3]), 300 + n]
        scenarios.append(make_transfers("coin", TRANSFER, path_via_ring, [n, n + 99]))
    schedule = [scenario for scenario in scenarios for _ in scenario]
    rng.shuffle(schedule)
    transfers = [scenario.pop(0) for scenario in schedule]
    logs = [
        make_log_row(log, contract, 400 * n, 0)
        for n, (contract, log) in enumerate(transfers)
    ]
    tables = {
        "chain_logs": [pick_fields(log, *LOG_FIELDS[:-1]) for log in logs + logs[::3]],
        "chain_transactions": [
            (
                log["transaction_hash"],
                "0xb07",
                *pick_fields(log, "block_number", "block_timestamp"),
            )
            for log in logs
        ],
    }
    rings = markets.wash_trading_rings(spark, write_tables(tmp_path, tables))
    assert_expected_schema("wash_trading_rings", rings)
    summary = {}
    for contract, members in group_by(
        rings.collect(), lambda member: member.contract
    ).items():
        accounts = sorted(int(member.account, 16) for member in members)
        summary[contract] = accounts, members[0].n_transfers, members[0].n_senders
    assert summary == {
        address("coin"): ([1, 2, 3], 9, 1),
        address("fee"): ([11, 12, 13, 14], 4, 1),
        address("art"): (list(range(20, 32)), 12, 1),
    }
