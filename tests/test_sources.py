"""Tests for readers and writers: round trips and recovery from interrupted writes."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from abiloom.common.folders import glob
from abiloom.common.staging import shared_dir, work_dir
from abiloom.common.writing import overwrite_writer
from abiloom.sources import csv_logs, shards
from abiloom.sources.abi_files import (
    read_abi_registry,
    write_abi_registry,
    write_cache_files,
)
from abiloom.sources.archives import restore_files, restore_lines
from abiloom.sources.keyed_table import KeyedTable
from tests.support import codec
from tests.support.checks import assert_same_rows, collect_rows
from tests.support.sample import EDGE_CASE_TEXTS, address, shouted
from tests.support.world import LOG_FIELDS, TRANSFER, group_by, pick_fields

TEXT_STRATEGY = (
    st.none()
    | st.sampled_from(EDGE_CASE_TEXTS)
    | st.text('",\\\r\n\x00 #a', max_size=6)
)


@pytest.fixture(scope="module")
def shard_folder(sample):
    folder = work_dir(sample.spark, "shards")
    return restore_lines(sample.export_lines, folder, ["export_name", "file_name"])


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert work_dir(spark, "a").startswith(shared_dir(spark))
    assert work_dir(spark, "a") != work_dir(spark, "a")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="local-cluster[2,1,1024]", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_restore_lines_concatenates_parts_in_order(spark, out):
    lines_df = spark.range(20_000).selectExpr(
        "'f' AS name", "id AS line_no", "string(id) AS line"
    )
    restore_lines(lines_df, out, ["name"])
    assert Path(out, "f").read_text().split() == list(map(str, range(20_000)))


def test_shard_compression_is_detected_from_content(spark, world, tmp_path):
    text = "".join(json.dumps(log) + "\n" for log in world.logs).encode()
    compressed = gzip.compress(text)
    files = {
        "a.gz": compressed,
        "b.json.gz": text,
        "c.json._COPYING_": text,
        "d.gz": compressed[:-9999],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    counts = (
        shards.count_lines_per_file(spark, str(tmp_path)).orderBy("file_name").collect()
    )
    assert [row[-2:] for row in counts[:3]] == [(len(world.logs), 0)] * 3
    assert counts[3].n_sound < len(world.logs) and counts[3].n_rejected == 1


def test_restored_files_match_archived_lines(world, shard_folder):
    archived = [row for row in world.table("export_lines") if row["line"] is not None]
    lines_by_file = group_by(
        archived, lambda row: pick_fields(row, "export_name", "file_name")
    )
    names = {
        pick_fields(row, "export_name", "file_name")
        for row in world.table("export_lines")
    }
    expected = {
        name: "".join(row["line"] + "\n" for row in lines_by_file[name]).encode()
        for name in names
    }
    assert {
        p.parts[-2:]: p.read_bytes() for p in Path(shard_folder).glob("*/*")
    } == expected


def test_restore_files_rejects_path_traversal(spark, out):
    with pytest.raises(Exception, match="leaves its folder"):
        restore_files(spark.sql("SELECT '../x' AS file_name, '' AS content"), out)


def test_every_line_is_loaded_or_rejected(spark, world, shard_folder):
    loaded_df = shards.read_logs_json(spark, shard_folder).select(*LOG_FIELDS)
    assert_same_rows(
        collect_rows(loaded_df),
        [pick_fields(log, *LOG_FIELDS) for log in world.exported],
    )
    rejected_df = shards.read_rejected_lines(spark, shard_folder)
    assert loaded_df.count() + rejected_df.count() == len(world.shard_lines)


def test_strict_read_fails_only_on_malformed_lines_under_input_path(
    spark, shard_folder
):
    assert shards.read_logs_strict(spark, f"{shard_folder}/coins").count() == 160
    with pytest.raises(Exception, match="unsound line in mixed bag/odd.json"):
        shards.read_logs_strict(spark, shard_folder).count()


def test_exported_shards_respect_line_limit_and_round_trip(spark, sample, world, out):
    logs_df = sample.logs.selectExpr("*", "'all' AS contract_name")
    shards.export_logs_json(logs_df, out, ["contract_name"], lines_per_shard=100)
    assert (
        max(len(p.read_text().splitlines()) for p in Path(out).glob("*/*.json")) == 100
    )
    loaded_df = shards.read_logs_json(spark, out).select("export_name", *LOG_FIELDS)
    assert_same_rows(
        collect_rows(loaded_df),
        [("all", *pick_fields(log, *LOG_FIELDS)) for log in world.logs],
    )


def test_csv_columns_are_mapped_by_per_file_header(spark, sample, world, out):
    loaded_df = csv_logs.read_logs_csv(
        spark, restore_lines(sample.csv_lines, out, ["file_name"])
    )
    expected = [pick_fields(log, *LOG_FIELDS) for log in world.csv_logs]
    assert_same_rows(collect_rows(loaded_df.select(*LOG_FIELDS)), expected)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY),
        min_size=200,
        max_size=200,
    )
)
def test_csv_round_trips_arbitrary_text(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    folder = work_dir(spark, "csv")
    csv_logs.write_csv(overwrite_writer(df), folder)
    assert_same_rows(collect_rows(csv_logs.read_csv_as_strings(spark, folder)), rows)


def test_cast_logs_is_strict_by_default(spark):
    raw_df = spark.createDataFrame(
        [("1", "5.6E+06", "3", "['0xa']")],
        ["log_index", "block_number", "transaction_index", "topics"],
    )
    assert collect_rows(csv_logs.cast_logs(raw_df, lenient=True)) == [
        (1, None, 3, ["0xa"])
    ]
    with pytest.raises(Exception, match="block_number is no integer"):
        csv_logs.cast_logs(raw_df).collect()


def test_read_abi_registry_supports_cache_file_and_table(spark, tmp_path, out):
    cache_file = tmp_path / "abis.json"
    cache_file.write_text(
        json.dumps({shouted(address("token")): [TRANSFER], "none": None}, indent=2)
    )
    write_abi_registry(read_abi_registry(spark, str(cache_file)), out)
    write_abi_registry(
        read_abi_registry(spark, out).union(spark.sql("SELECT 'k', '[1]'")), out
    )
    stored = {
        key: json.loads(abi) for key, abi in read_abi_registry(spark, out).collect()
    }
    assert stored == {address("token"): [TRANSFER], "k": [1]}


@pytest.mark.parametrize("content", ['{"k": [1],}', "", "[]"])
def test_read_abi_registry_raises_on_malformed_file(spark, tmp_path, content):
    (tmp_path / "abis.json").write_text(content)
    with pytest.raises(ValueError, match="JSON object"):
        read_abi_registry(spark, str(tmp_path / "abis.json"))


def test_registry_round_trips_through_multiple_cache_files(spark, sample, world, out):
    write_cache_files(sample.registry, out, bytes_per_file=3000)
    files = [
        json.loads(p.read_text()) for p in Path(out).glob("part-*") if p.stat().st_size
    ]
    usable_abis = {
        key: json.loads(abi) for key, abi in world.registry.items() if codec.usable(abi)
    }
    assert len(files) > 2
    assert sorted(key for file in files for key in file) == sorted(usable_abis)
    assert {key: abi for file in files for key, abi in file.items()} == usable_abis


def test_glob_escapes_special_characters_in_base_path(spark, tmp_path):
    (tmp_path / "a[1]{x}" / "found").mkdir(parents=True)
    assert len(glob(spark, str(tmp_path / "a[1]{x}"), "f*")) == 1


def test_keyed_table_with_schema_starts_empty(spark, out):
    with pytest.raises(FileNotFoundError):
        KeyedTable(spark, out, ["id"]).read()
    table = KeyedTable(spark, out, ["id"], "id bigint")
    assert (
        collect_rows(table.read())
        == collect_rows(table.read_keys(spark.range(3)))
        == []
    )
    for start in (0, 4):
        table.upsert(spark.range(start, start + 6))
    matched_df = table.read_keys(spark.range(5, 7), bounds=col("id") >= 5)
    assert_same_rows(collect_rows(matched_df), [(5,), (6,)])


def test_keyed_table_applies_upserts_in_order_and_compacts(spark, out):
    table, expected = KeyedTable(spark, out, ["key"], max_changes=2), {0: 0, 1: 0}
    table.create(
        lambda: spark.createDataFrame(list(expected.items()), "key int, value int")
    )
    for step in range(1, 6):
        changes = {1: step, 1 + step: None}
        table.upsert(spark.createDataFrame(list(changes.items()), "key int, value int"))
        expected |= changes
        assert_same_rows(
            collect_rows(KeyedTable(spark, out, ["key"]).read()), expected.items()
        )
    assert [v.is_snapshot for v in table.versions()] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert collect_rows(table.read_keys(spark.sql("SELECT 1 AS key"))) == [(1, 5)]


def test_keyed_table_upsert_is_atomic_and_skips_replayed_batch(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.create(lambda: spark.sql("SELECT 1L AS id, 'old' AS value"))
    failing_df = spark.range(8).selectExpr(
        "id", "IF(id < 7, 'x', raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df)
    assert collect_rows(table.read()) == [(1, "old")]
    for value in ("new", "replayed"):
        table.upsert(spark.sql(f"SELECT 1L AS id, '{value}' AS value"), batch=0)
    assert collect_rows(table.read()) == [(1, "new")]


def test_keyed_table_batch_deduplication_is_unaffected_by_other_writes(spark, out):
    table = KeyedTable(spark, out, ["id"], "id bigint")
    table.upsert(spark.range(0, 1), batch=0)
    table.replace(spark.range(10, 11))
    table.upsert(spark.range(11, 12))
    for batch in (0, 1):
        table.upsert(spark.range(batch, batch + 1), batch)
    assert_same_rows(collect_rows(table.read()), [(1,), (10,), (11,)])
