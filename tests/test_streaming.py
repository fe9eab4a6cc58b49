"""Incremental jobs match the batch result regardless of batching, failures and replays."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lower

from abiloom.operators.columns import parse_block_time
from abiloom.operators.registry import apply_edits
from abiloom.plans.chain_tables import retry_undecoded
from abiloom.queries.exports import restore_csv_files, restore_shards
from abiloom.schema import ENVELOPE_COLUMNS
from abiloom.sources.tables import SCHEMAS
from abiloom.streaming import chain, decoding, feeds, labelling, matching, totals
from abiloom.streaming.feeds import run_batches
from abiloom.streaming.history import FAN_IN, History, HistoryBatch
from tests.support import models
from tests.support.checks import assert_same_rows, check_query, collect_rows
from tests.support.outputs import assert_csv_tables_match, read_csv_tables
from tests.support.world import pick_fields


@pytest.fixture
def interrupted(monkeypatch):
    """Return a runner that fails a job after its second micro-batch is written but before it is
    committed to the checkpoint, then restarts the job to replay that batch."""

    def run_batches_with_failure(stream, process_batch, *args):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            assert batch_id != 1, "stopped on purpose"

        run_batches(stream, process_then_fail, *args)

    def run_with_restart(job):
        with monkeypatch.context() as patch:
            for module in (chain, decoding, feeds, matching, totals):
                patch.setattr(module, "run_batches", run_batches_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job()
        return job()

    return run_with_restart


@pytest.fixture
def feed(spark, world, tmp_path):
    """Return a factory that streams an unordered sample table in a given number of batches."""

    def create_stream(table_name, n_batches=3):
        table = pq.read_table(f"{world.folder}/{table_name}.parquet")
        (tmp_path / table_name).mkdir()
        for i in range(n_batches):
            pq.write_table(table[i::n_batches], tmp_path / table_name / f"{i}.parquet")
        return feeds.read_parquet_stream(
            spark, str(tmp_path / table_name), SCHEMAS[table_name], files_per_batch=1
        )

    return create_stream


def test_labels_shards_exactly_once_including_late_arrivals(
    spark, sample, world, out, interrupted
):
    restored_dir = Path(restore_shards(sample))
    source_dir = f"{out}/downloads"

    def job():
        return labelling.label_shards(
            spark, source_dir, sample.registry, out, files_per_batch=2
        )

    shutil.copytree(restored_dir / "coins", f"{source_dir}/coins")
    assert interrupted(job).count() == 180
    shutil.copytree(restored_dir, source_dir, dirs_exist_ok=True)
    assert_same_rows(collect_rows(job()), models.stream_label_shards(world))
    quarantine_df = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert_same_rows(collect_rows(quarantine_df), models.rejected_export_lines(world))


def test_labels_and_decodes_csv_files_exactly_once(
    spark, sample, world, out, interrupted
):
    source_dir = restore_csv_files(sample)
    label_dir = f"{out}/label"
    decode_dir = f"{out}/decode"

    def label():
        return labelling.label_incremental(
            spark, source_dir, sample.registry, "erc20", label_dir, 2
        )

    def decode():
        labelled_dir = f"{label_dir}/labelled"
        return decoding.decode_incremental(
            spark, labelled_dir, sample.registry, "erc20", decode_dir, 2
        )

    assert_same_rows(
        collect_rows(interrupted(label)), models.label_csv_with_shared_abi(world)
    )
    skipped_df = spark.read.parquet(f"{label_dir}/reports/skipped_lines").select(
        "file_name", "line"
    )
    malformed_rows = [
        pick_fields(row, "file_name", "line")
        for row in world.csv_rows
        if not row["parsed"]
    ]
    assert_same_rows(collect_rows(skipped_df), malformed_rows)

    interrupted(decode)
    decoded_rows = collect_rows(
        decode().filter("status = 'decoded'").select("arg_values", *ENVELOPE_COLUMNS)
    )
    assert_same_rows(decoded_rows, models.decode_csv_with_shared_abi(world))
    assert sum(map(len, read_csv_tables(f"{decode_dir}/tables").values())) == len(
        decoded_rows
    )


def test_writes_logs_to_event_tables_exactly_once(
    sample, world, out, feed, interrupted
):
    job = partial(
        decoding.decode_watched, feed("chain_logs"), sample.watched, sample.registry
    )
    outcomes_df = interrupted(lambda: job(out))
    expected = world.watched(world.logs)
    assert_csv_tables_match(f"{out}/tables", expected)
    assert_same_rows(
        collect_rows(outcomes_df.select("owner", "status", "reason")),
        [pick_fields(log, "name", "status", "reason") for log in expected],
    )


def test_writes_chain_tables_exactly_once_and_supports_retry(
    sample, world, out, feed, interrupted
):
    inputs = feed("chain_logs"), sample.transactions, sample.registry
    result_df = interrupted(lambda: chain.decode_chain_incremental(*inputs, out))
    check_query("stream_decode_all_contracts", result_df, world)
    retried_df = retry_undecoded(
        sample.spark, apply_edits(sample.registry, sample.edits), out
    )
    check_query("redecode_after_abi_edits", retried_df, world)


def test_backfills_late_arriving_senders(sample, world, out, feed, interrupted):
    inputs = feed("chain_logs", 1), feed("chain_transactions", 3), sample.registry
    result_df = interrupted(lambda: chain.decode_chain_incremental(*inputs, out))
    check_query("stream_decode_all_contracts", result_df, world)


def test_later_run_backfills_senders_from_static_table(sample, world, out, feed):
    logs = feed("chain_logs", 1)
    empty_transactions = sample.transactions.limit(0)
    chain.decode_chain_incremental(
        logs, empty_transactions, sample.registry.limit(0), out
    )
    retry_undecoded(sample.spark, sample.registry, out)
    result_df = chain.decode_chain_incremental(
        logs, sample.transactions, sample.registry, out
    )
    check_query("stream_decode_all_contracts", result_df, world)


def test_batch_io_stays_bounded_as_history_grows(spark, out):
    def make_batch_df(batch_id):
        keys_df = spark.range(10 * batch_id, 10 * batch_id + 11, numPartitions=1)
        return keys_df.selectExpr("IF(id = 3, -1, id) AS id", f"{batch_id} AS written")

    history = History(spark, out, make_batch_df(0).schema, col("id") < 0, ["id"])
    for batch_id in range(40):
        history_batch = HistoryBatch(history, batch_id, near=make_batch_df(batch_id))
        input_files = history_batch.earlier().inputFiles()
        assert len(input_files) < 2 * FAN_IN and not any(
            "part=1" in file for file in input_files
        )
        history_batch.append(make_batch_df(batch_id))
        output_files = Path(out).glob(f"*/*/batch={batch_id}/*.parquet")
        assert (
            sum(pq.read_metadata(file).num_rows for file in output_files) <= 11 * FAN_IN
        )
    expected = [(-1 if key == 3 else key, min(key // 10, 39)) for key in range(401)]
    assert_same_rows(collect_rows(history.read()), expected)


def test_replay_preserves_files_the_decode_stage_may_have_read(
    spark, sample, out, interrupted
):
    source_dir = restore_csv_files(sample)
    file_listings = []

    def label():
        file_listings.append(set(Path(out).glob("labelled/*/part-*")))
        return labelling.label_incremental(
            spark, source_dir, sample.registry, "erc20", out, 1
        )

    interrupted(label)
    assert {path.parent.name for path in file_listings[1]} == {"batch=0", "batch=1"}
    assert file_listings[1] <= set(Path(out).glob("labelled/*/part-*"))


def test_deduplicates_logs_across_batches(world, out, feed, interrupted):
    logs = feed("chain_logs", FAN_IN + 1)
    deduplicated_df = interrupted(lambda: matching.store_once(logs, out))
    assert_same_rows(collect_rows(deduplicated_df), models.stream_dedup_logs(world))


@pytest.mark.parametrize(("log_batches", "tx_batches"), [(1, 3), (4, 2)])
def test_sender_join_handles_either_arrival_order(
    world, out, feed, interrupted, log_batches, tx_batches
):
    logs = parse_block_time(feed("chain_logs", log_batches))
    logs = logs.withColumn("address", lower("address"))
    transactions = feed("chain_transactions", tx_batches)
    joined_df = interrupted(
        lambda: matching.pair_with_senders(logs, transactions, out)
    ).select(
        "block_number",
        "log_index",
        "address",
        "transaction_hash",
        "msg_sender",
        "block_timestamp",
    )
    assert_same_rows(collect_rows(joined_df), models.stream_attach_senders(world))


def test_hourly_counts_are_idempotent_on_replay(sample, world, out, feed, interrupted):
    logs = feed("chain_logs")
    counts_df = interrupted(lambda: totals.count_hourly(logs, sample.registry, out))
    assert_same_rows(collect_rows(counts_df), models.stream_hourly_event_counts(world))


def test_balances_do_not_double_count_duplicates_or_replays(
    world, out, feed, interrupted
):
    logs = feed("chain_logs")
    balances_df = interrupted(lambda: totals.keep_balances(logs, out))
    assert_same_rows(collect_rows(balances_df), models.token_balances(world))


def test_applies_out_of_order_abi_edits_in_sequence(
    sample, world, out, feed, interrupted
):
    edits = feed("abi_edits", 5)
    registry_df = interrupted(lambda: totals.keep_registry(edits, sample.registry, out))
    assert_same_rows(collect_rows(registry_df), models.apply_abi_edits(world))
