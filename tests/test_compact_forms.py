"""Tests that compact encodings and large-data code paths are lossless. All input is synthetic."""

import pyarrow as pa
import pytest

from abiloom import queries
from abiloom.common.lookup import BROADCAST_LIMIT_SETTING
from abiloom.common.packing import pack_hex, unpack_hex
from abiloom.common.staging import materialize
from abiloom.common.task_files import buffer_batches
from abiloom.common.tuning import settings
from abiloom.operators.registry import get_address_abis, apply_edits
from tests.support.checks import assert_same_rows, check_query, collect_rows


def test_hex_packing_round_trips_without_collisions(spark):
    texts = [
        None,
        "",
        "0x",
        "0X",
        "0x00",
        "0x0",
        "0xab",
        "0xAB",
        "0Xab",
        "ab",
        "0x0ab",
        "0x00ab",
    ]
    texts += [
        "0x6162",
        "0xzz",
        "0xé",
        "0xab\n",
        " 0xab",
        "\0",
        "\1ab",
        "0x" + "f" * 100_000,
    ]
    df = spark.createDataFrame(enumerate(texts), "id int, text string")
    packed_df = materialize(pack_hex(df, "text"))
    assert packed_df.select("text").distinct().count() == len(texts)
    assert collect_rows(packed_df.filter("text IS NULL").select("id")) == [(0,)]
    assert dict(unpack_hex(packed_df, "text").collect()) == dict(enumerate(texts))


@pytest.mark.parametrize("room", [1, 1 << 20])
def test_buffered_batches_round_trip_in_memory_and_spilled_to_disk(monkeypatch, room):
    monkeypatch.setattr("abiloom.common.task_files._HELD_BYTES", room)
    source_batch = pa.record_batch({"cells": [["a", None], None, [], ["b"]] * 50})
    batches = [source_batch.slice(start, 7) for start in range(0, len(source_batch), 7)]
    assert list(buffer_batches(iter(batches))) == batches
    assert list(buffer_batches(iter([]))) == []


@pytest.mark.parametrize("limit", [1, 1 << 20])
def test_large_registry_path_matches_small_registry_path(
    spark, sample, monkeypatch, limit
):
    edge_cases = [
        (None, "keyless"),
        ("0x" + "Ab" * 20, "first"),
        ("0x" + "ab" * 20, "hidden"),
    ]
    edge_cases += [
        ("0x" + "CD" * 20, "alone"),
        ("Word", None),
        ("word", "twice"),
        ("word", "twice"),
    ]
    registry_df = sample.registry.union(
        spark.createDataFrame(edge_cases, sample.registry.schema)
    )
    expected = [apply_edits(registry_df, sample.edits), get_address_abis(registry_df)]
    monkeypatch.setattr("abiloom.operators.registry._SMALL_REGISTRY_BYTES", 0)
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        actual = [
            apply_edits(registry_df, sample.edits),
            get_address_abis(registry_df, wide=True),
        ]
    for actual_df, expected_df in zip(actual, expected):
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_redecode_matches_reference_with_large_registry(spark, world, monkeypatch):
    monkeypatch.setattr("abiloom.operators.registry._SMALL_REGISTRY_BYTES", 0)
    query_name = "redecode_after_abi_edits"
    check_query(query_name, queries.available()[query_name](spark, world.folder), world)
