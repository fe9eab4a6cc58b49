"""Tests for the outputs of the batch jobs, including their behaviour on reruns."""

import json
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lower

from abiloom import cli, queries
from abiloom.common.task_files import new_file
from abiloom.common.tuning import settings
from abiloom.plans import (
    backfills,
    chain,
    exports,
    registry_upkeep,
    reorganisations,
    stores,
    watched,
)
from abiloom.plans.chain_tables import (
    decode_chain,
    open_catalogue,
    read_event_table,
    retry_undecoded,
)
from abiloom.plans.outputs import RowCountMismatchError, check_row_counts
from abiloom.queries.exports import restore_csv_files, restore_shards
from abiloom.schema import CHAIN_ORDER
from abiloom.sources.abi_files import read_abi_registry
from abiloom.sources.archives import restore_files
from abiloom.sources.event_tables import (
    read_csv_table,
    list_table_names,
    write_csv_tables,
)
from abiloom.sources.keyed_table import KeyedTable
from tests.support import codec, models
from tests.support.checks import (
    assert_same_rows,
    check_query,
    get_executed_plan,
    collect_rows,
)
from tests.support.outputs import (
    assert_csv_tables_match,
    read_csv_tables,
    get_values_in_column_order,
    flatten_values,
)
from tests.support.sample import address
from tests.support.world import (
    LOG_FIELDS,
    arg,
    emitter,
    entry,
    get_envelope_values,
    group_by,
    pick_fields,
)


def report(spark, out, name):
    return spark.read.parquet(f"{out}/reports/{name}")


def assert_raw_tables_match(spark, out, outcomes):
    for status in ("unknown", "failed"):
        raw_df = read_event_table(spark, out, status).select("reason", "data", "topics")
        logs = [log for log in outcomes if log["status"] == status]
        assert_same_rows(
            collect_rows(raw_df), [pick_fields(log, *raw_df.columns) for log in logs]
        )


def test_export_overwrites_previous_output(sample, out):
    exports.export_contracts(sample.watched, sample.logs, sample.transactions, out)
    subset_df = sample.watched.where("contract_name = 'art'")
    exports.export_contracts(subset_df, sample.logs, sample.transactions, out)
    assert [path.name for path in Path(out).glob("shards/*/")] == ["contract_name=art"]


def test_preprocess_and_decode_report_quarantine_and_overwrite(
    spark, sample, world, out
):
    source = restore_shards(sample)
    logs = world.read(world.exported)
    exports.preprocess(spark, source, sample.registry, out)
    skipped_df = report(spark, out, "skipped_lines")
    assert_same_rows(collect_rows(skipped_df), models.rejected_export_lines(world))
    counts = Counter(pick_fields(log, "export_name", "event") for log in logs)
    counts_df = report(spark, out, "event_counts").select(
        "export_name", "event", "n_logs"
    )
    assert_same_rows(collect_rows(counts_df), [(*key, n) for key, n in counts.items()])
    used_signatures = {
        (emitter(x), codec.topic0(x), x["event"])
        for x in logs
        if x["status"] != "unknown"
    }
    assert used_signatures <= set(collect_rows(report(spark, out, "event_signatures")))

    outcomes_df = exports.decode_all(spark, f"{out}/labelled", sample.registry, out)
    failed = [
        pick_fields(log, "reason", "data", "topics")
        for log in logs
        if log["status"] == "failed"
    ]
    quarantine_df = outcomes_df.where("status = 'failed'").select(
        "reason", "data", "topics"
    )
    assert_same_rows(collect_rows(quarantine_df), failed)
    name = next(
        name
        for name in list_table_names(spark, f"{out}/tables")
        if "relays_Relayed_" in name
    )
    expected = [
        row
        for row in models.decode_exports_to_event_tables(world)
        if row[0] == "relays"
    ]
    assert_same_rows(
        collect_rows(read_csv_table(spark, f"{out}/tables", name)),
        [(*values, *rest) for _, values, *rest in expected if rest[0] == "Relayed"],
    )

    exports.preprocess(spark, f"{source}/coins", sample.registry, out)
    exports.decode_all(spark, f"{out}/labelled", sample.registry, out)
    assert {
        name.split("_")[0] for name in list_table_names(spark, f"{out}/tables")
    } == {"coins"}


def test_decode_all_accepts_externally_labelled_csv(
    spark, sample, world, tmp_path, out
):
    decoded = [log for log in world.outcomes if log["status"] == "decoded"]
    logs = group_by(decoded, emitter)[address("token")]
    (tmp_path / "mine").mkdir()
    logs_pdf = pd.DataFrame(logs, columns=["event", *sorted(sample.logs.columns)])
    logs_pdf.to_csv(tmp_path / "mine" / "logs.csv", index=False)
    exports.decode_all(spark, str(tmp_path / "mine"), sample.registry, out)
    assert_csv_tables_match(f"{out}/tables", [log | {"name": "mine"} for log in logs])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_labelled_file_is_read_in_multiple_splits(
    spark, sample, world, tmp_path, line_end
):
    logs = [log for log in world.outcomes if log["status"] == "decoded"]
    logs_pdf = pd.DataFrame(logs, columns=[*sample.logs.columns, "event"])
    logs_pdf.to_csv(tmp_path / "logs.csv", index=False, lineterminator=line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        loaded_df = exports.read_labelled_logs(spark, str(tmp_path))
        assert loaded_df.select("split_start").distinct().count() > 3
        columns = (*CHAIN_ORDER, "topics", "event")
        assert_same_rows(
            collect_rows(loaded_df.select(*columns)),
            [pick_fields(log, *columns) for log in logs],
        )


def test_preprocess_and_decode_apply_abi_key_to_all_contracts(
    spark, sample, world, out
):
    exports.preprocess(
        spark, restore_shards(sample), sample.registry, out, abi_key="erc20"
    )
    outcomes_df = exports.decode_all(
        spark, f"{out}/labelled", sample.registry, out, abi_key="erc20"
    )
    expected = [codec.outcome(world.stored["erc20"], log) for log in world.exported]
    assert_same_rows(
        collect_rows(outcomes_df.select("event", "status", "arg_values")),
        [pick_fields(outcome, "event", "status", "values") for outcome in expected],
    )


def test_decode_all_raises_when_output_rows_are_missing(
    spark, sample, out, monkeypatch
):
    def write_without_approvals(decoded_df, *args):
        return write_csv_tables(decoded_df.where("event != 'Approval'"), *args)

    exports.preprocess(spark, restore_shards(sample), sample.registry, out)
    monkeypatch.setattr(
        "abiloom.plans.outputs.write_csv_tables", write_without_approvals
    )
    with pytest.raises(RowCountMismatchError):
        exports.decode_all(spark, f"{out}/labelled", sample.registry, out)


def test_check_row_counts_raises_on_mismatch():
    with pytest.raises(RowCountMismatchError):
        check_row_counts(n_logs=2, n_stored=1)


def test_extra_keys_become_columns_without_breaking_decode(spark, sample, world, out):
    exports.preprocess(
        spark, restore_shards(sample), sample.registry, out, extra_keys=True
    )
    tables = read_csv_tables(f"{out}/labelled")
    assert list(tables["export_name=coins"][0]) == [*LOG_FIELDS, "event", "extra"]
    assert {"", "Tag", "tag", "export_name"} < set(tables["export_name=mixed bag"][0])
    outcomes_df = exports.decode_all(spark, f"{out}/labelled", sample.registry, out)
    expected = [
        pick_fields(log, "status", "values") for log in world.read(world.exported)
    ]
    assert_same_rows(collect_rows(outcomes_df.select("status", "arg_values")), expected)


def test_read_contract_logs_uses_predicate_pushdown_and_partition_pruning(
    spark, sample, out
):
    stores.store_by_contract(sample.logs, out)
    contracts_df = sample.watched.where("contract_name = 'token'")
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(
            stores.read_contract_logs(spark, f"{out}/logs", contracts_df)
        )
    assert f"EqualTo(address,{address('token')})" in plan.partition("PushedFilters")[2]
    assert "PartitionFilters: []" not in plan


def test_reorg_updates_all_tables_and_recovers_from_failure(spark, sample, world, out):
    def apply_reorg():
        tables = sample.notices, sample.fork_logs, sample.registry
        return reorganisations.apply_reorganisation(*tables, out)

    reorganisations.create_store(
        sample.logs, sample.transactions, sample.registry, out, 20_000
    )
    catalogue_before = set(open_catalogue(spark, out).read().collect())
    with pytest.MonkeyPatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(reorganisations, "in_place_of", lambda *_: 1 / 0)
        apply_reorg()
    assert reorganisations.read_store(spark, out).count() == len(world.distinct)

    logs = models.reorganised_logs(world)
    change_counts = apply_reorg().groupBy().sum().first()
    n_added = sum(log["origin"] == "fork" for log in logs)
    assert change_counts[1:] == (len(world.distinct) + n_added - len(logs), n_added)
    assert apply_reorg().isEmpty()
    catalogue_after = open_catalogue(spark, out).read().collect()
    assert 0 < len(catalogue_before & set(catalogue_after)) < len(catalogue_before)
    assert_raw_tables_match(spark, out, logs)
    locations = [row.location for row in catalogue_after if row.status == "decoded"]
    typed_df = spark.read.schema("blockHash string, logIndex long").parquet(*locations)
    expected = [
        pick_fields(log, "block_hash", "log_index")
        for log in logs
        if log["status"] == "decoded"
    ]
    assert_same_rows(collect_rows(typed_df), expected)


def test_aborted_export_writes_no_csv(spark, sample, out):
    exports.consolidate_to_csv(spark, restore_shards(sample), out)
    tables = read_csv_tables(f"{out}/consolidated")
    assert {name: len(rows) for name, rows in tables.items()} == {
        "export_name=coins": 160
    }


def test_convert_csv_quarantines_malformed_lines_but_not_headers(
    spark, sample, world, out
):
    source = restore_csv_files(sample)
    for _ in range(2):
        assert exports.convert_csv(spark, source, out).count() == len(world.csv_logs)
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select("file_name", "line")
    malformed = [
        pick_fields(row, "file_name", "line")
        for row in world.csv_rows
        if not row["parsed"]
    ]
    assert_same_rows(collect_rows(quarantine_df), malformed)


def test_run_watched_skips_completed_stages_on_resume(
    spark, sample, world, out, monkeypatch
):
    def list_part_files():
        return set(Path(out).glob("shards/*/part-*")) | set(
            Path(out).glob("labelled/*/part-*")
        )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr("abiloom.plans.outputs.write_csv_tables", lambda *_: 1 / 0)
        watched.run_watched(
            sample.watched, sample.logs, sample.transactions, sample.registry, out
        )
    files_before = list_part_files()
    empty_registry_df = sample.registry.limit(0)
    watched.run_watched(
        sample.watched, sample.logs, sample.transactions, empty_registry_df, out
    )
    assert list_part_files() == files_before != set()
    assert_csv_tables_match(
        f"{out}/tables", world.watched(world.with_sender(world.logs))
    )
    assert_same_rows(
        collect_rows(
            report(spark, out, "idle_contracts").select("contract_name", "problem")
        ),
        [
            ("silent", "no_logs"),
            ("silent", "no_usable_abi"),
            ("lacking", "no_usable_abi"),
        ],
    )


def test_decode_chain_writes_lossless_typed_tables_and_replaces_all_on_rerun(
    spark, sample, world, out
):
    tables = decode_chain(
        sample.logs, sample.transactions, sample.registry, out
    ).collect()
    expected = group_by(
        (x for x in world.outcomes if x["status"] == "decoded"), models.definition_of
    )
    for table in tables:
        arrow_table = pq.read_table(
            table.location.removeprefix("file:"), partitioning=None
        )
        rows = [list(row.values()) for row in arrow_table.to_pylist()]
        logs = expected[table.signature, table.indexed_flags, table.column_names]
        logs = [
            log | {"msg_sender": world.senders.get(log["transaction_hash"])}
            for log in logs
        ]
        assert_same_rows(
            [(flatten_values(row[:-10]), *row[-10:]) for row in rows],
            [
                (
                    get_values_in_column_order(log),
                    *get_envelope_values(log, log["event"]),
                )
                for log in logs
            ],
        )
    tallied_df = spark.read.parquet(
        next(t.location for t in tables if "Tallied" in t.signature)
    )
    types = dict(tallied_df.dtypes)
    assert (types["r"], types["block_timestamp"]) == (
        "array<array<bigint>>",
        "timestamp",
    )
    assert tallied_df.collect()
    assert_raw_tables_match(spark, out, world.outcomes)

    pool_logs_df = sample.logs.where(lower("address") == address("pool"))
    decode_chain(pool_logs_df, sample.transactions, sample.registry, out)
    catalogue_df = open_catalogue(spark, out).read()
    assert catalogue_df.where("status = 'decoded'").count() == 2
    assert catalogue_df.agg(F.sum("n_logs")).first()[0] == pool_logs_df.count()


def test_retry_undecoded_with_complete_registry_matches_full_run(
    spark, sample, world, out
):
    partial_registry_df = sample.registry.where(lower("abi_key") == address("token"))
    decode_chain(
        sample.logs, sample.transactions, partial_registry_df, f"{out}/retried"
    )
    for _ in range(2):
        totals_df = retry_undecoded(spark, sample.registry, f"{out}/retried")
        check_query("stream_decode_all_contracts", totals_df, world)
    assert_raw_tables_match(spark, f"{out}/retried", world.outcomes)

    full_run_df = decode_chain(
        sample.logs, sample.transactions, sample.registry, f"{out}/full"
    )
    for table in full_run_df.where(
        "signature RLIKE '^(Transfer|Tallied)[(]'"
    ).collect():
        retried_df = read_event_table(spark, f"{out}/retried", table.table_name)
        assert_same_rows(
            collect_rows(retried_df), collect_rows(spark.read.parquet(table.location))
        )
    with pytest.raises(FileNotFoundError):
        read_event_table(spark, f"{out}/full", "Transfer")


def test_read_event_table_unions_parts_with_different_struct_field_names(
    spark, sample, world, out
):
    events = {
        address(n): entry("E", arg("tuple[] rows", f"uint8 {n}")) for n in ("a", "b")
    }
    logs = [
        world.logs[0] | codec.encode_log(event, [[n]]) | {"address": key}
        for n, (key, event) in enumerate(events.items())
    ]
    abis = [(key, json.dumps([event])) for key, event in events.items()]
    first_abi_df, both_abis_df = (
        spark.createDataFrame(abis[:n], sample.registry.schema) for n in (1, 2)
    )
    decode_chain(
        spark.createDataFrame(logs, sample.logs.schema),
        sample.transactions,
        first_abi_df,
        out,
    )
    [table] = retry_undecoded(spark, both_abis_df, out).collect()
    exploded_df = read_event_table(spark, out, table.table_name).select(inline("rows"))
    assert_same_rows(collect_rows(exploded_df), [(0,), (1,)])


def test_task_failure_during_write_leaves_no_partial_output(spark, world, monkeypatch):
    @contextmanager
    def flaky_new_file(folder_uri, name):
        with new_file(folder_uri, name) as stream:
            yield stream
            if TaskContext.get().attemptNumber() == 0 and (
                "Relayed" in name or "coins_1" in name
            ):
                stream.write(b"half a row")
                raise ConnectionError("lost on purpose")

    for module in ("archives", "event_tables"):
        monkeypatch.setattr(f"abiloom.sources.{module}.new_file", flaky_new_file)
    for name in ("decode_all_contracts", "shard_line_counts"):
        check_query(name, queries.available()[name](spark, world.folder), world)


def test_label_chain_partitions_output_by_event(spark, sample, world, out):
    chain.label_chain(sample.logs, sample.registry, out)
    approvals_df = spark.read.parquet(f"{out}/labelled/event_key=Approval_*")
    assert approvals_df.columns == [*sample.logs.columns, "event"]
    assert approvals_df.count() == sum(
        log["event"] == "Approval" for log in world.outcomes
    )


def test_label_chain_handles_path_unsafe_event_names(spark, sample, world, out):
    event = entry("../é" * 75)
    log = world.logs[0] | codec.encode_log(event)
    abis = [(log["address"], json.dumps([event]))]
    registry_df = spark.createDataFrame(abis, sample.registry.schema)
    stored_df = chain.label_chain(
        spark.createDataFrame([log], sample.logs.schema), registry_df, out
    )
    assert stored_df.first().event == event["name"]


def test_fill_cache_and_edit_registry_are_idempotent(spark, sample, out):
    jobs = {
        registry_upkeep.fill_cache: sample.responses,
        registry_upkeep.edit_registry: sample.edits,
    }
    for job, changes_df in jobs.items():
        first_run_df = job(sample.registry, changes_df, out).select(
            "abi_key", "abi_json"
        )
        second_run_df = job(
            read_abi_registry(spark, f"{out}/registry"), changes_df, out
        )
        assert_same_rows(
            collect_rows(second_run_df.select("abi_key", "abi_json")),
            collect_rows(first_run_df),
        )


def test_registry_jobs_report_rejected_and_unresolved_records(
    spark, sample, world, out
):
    registry_upkeep.fill_cache(sample.registry, sample.responses, out)
    usable_keys = {
        key for key, abi, _ in models.fill_abi_cache(world) if codec.usable(abi)
    }
    missing_addresses = {
        row.address for row in report(spark, out, "still_missing").collect()
    }
    assert (
        missing_addresses
        == set(map(emitter, world.table("abi_responses"))) - usable_keys
    )

    registry_upkeep.edit_registry(sample.registry, sample.edits, out)
    existing_keys = set(world.registry)
    rejected_edits = []
    edits = {
        pick_fields(edit, "edited_at", "edit_id"): edit
        for edit in world.table("abi_edits")
    }
    for _, edit in sorted(edits.items()):
        if (
            edit["may_overwrite"] is False
            and models.key_of(edit["abi_key"]) in existing_keys
        ):
            rejected_edits.append((edit["edit_id"],))
        existing_keys.add(models.key_of(edit["abi_key"]))
    assert_same_rows(
        collect_rows(report(spark, out, "refused_edits").select("edit_id")),
        rejected_edits,
    )

    registry_upkeep.inherit_abis(sample.registry, sample.slots, sample.beacons, out)
    assert report(spark, out, "unreadable_slots").count() == 2
    unresolved_beacons = [(address(name), 1) for name in ("b2", "b3", "b4")]
    assert_same_rows(
        collect_rows(report(spark, out, "silent_beacons")), unresolved_beacons
    )
    reasons = dict(
        report(spark, out, "proxies_without_abi").select("address", "reason").collect()
    )
    assert pick_fields(reasons, *map(address, ("art", "tail", "proxy"))) == (
        "unusable",
        "absent",
        None,
    )

    cache_dir = restore_files(sample.cache_files, f"{out}/files")
    registry_upkeep.import_cache_files(spark, cache_dir, out)
    malformed_files = [(f"z{n}.json",) for n in (0, 1, 2, 4, 5, 6)]
    assert_same_rows(collect_rows(report(spark, out, "broken_files")), malformed_files)


def test_merge_shards_is_idempotent(spark, sample, world, out):
    source, counts = restore_shards(sample), []
    for logs_df in (sample.logs, sample.logs.limit(0)):
        merged = collect_rows(
            backfills.merge_shards(spark, source, logs_df, sample.transactions, out)
        )
        assert_same_rows(merged, models.merge_exports_into_logs(world))
        counts.append(report(spark, out, "merge_counts").first())
    assert (
        counts[0].n_inserted
        == len(merged) - len(world.distinct)
        > 0
        < counts[0].n_updated
    )
    assert counts[1] == (0, 0)


def test_relabel_matches_full_recompute(spark, sample, world, out):
    table = KeyedTable(spark, f"{out}/labelled", CHAIN_ORDER)
    expected = world.read(
        world.distinct, {key: abi for key, abi, _ in models.apply_abi_edits(world)}
    )
    for is_rerun in (False, True):
        changed_df = backfills.relabel(sample.logs, sample.registry, sample.edits, out)
        assert changed_df.isEmpty() == is_rerun
        stored_df = table.read()
        assert_same_rows(
            collect_rows(stored_df),
            [pick_fields(log, *stored_df.columns) for log in expected],
        )


def test_cli_exports_labels_and_decodes_with_checksummed_addresses(spark, world, out):
    def run_job(job, *flags, **options):
        cli.main(
            [job, *flags, f"--out={out}", *(f"--{k}={v}" for k, v in options.items())],
            spark,
        )

    def get_table_path(name):
        return f"{world.folder}/{name}.parquet"

    chain_tables = {
        "logs": get_table_path("chain_logs"),
        "transactions": get_table_path("chain_transactions"),
    }
    run_job("export", watched=get_table_path("watched_contracts"), **chain_tables)
    run_job("label", source=f"{out}/shards", registry=get_table_path("abi_registry"))
    run_job(
        "decode",
        "--checksum",
        source=f"{out}/labelled",
        registry=get_table_path("abi_registry"),
    )
    tables = read_csv_tables(f"{out}/tables")
    [rows] = [
        tables[name] for name in tables if name.startswith("table=token_Transfer")
    ]
    transfers = [
        row for row in models.token_transfers(world) if row[7] == address("token")
    ]
    assert sorted(row["payer"] for row in rows) == sorted(
        codec.checksum(t[0]) for t in transfers
    )


def test_cli_decodes_shards_to_tables_in_batches(spark, sample, world, out):
    def run_job(job, source, *options):
        cli.main([job, f"--source={source}", f"--out={out}/{job}", *options], spark)

    abi_options = [f"--registry={world.folder}/abi_registry.parquet", "--abi-key=erc20"]
    run_job("consolidate", restore_shards(sample))
    run_job(
        "label-csv",
        f"{out}/consolidate/consolidated",
        *abi_options,
        "--files-per-batch=1",
    )
    run_job(
        "decode-csv", f"{out}/label-csv/labelled", *abi_options, "--files-per-batch=1"
    )
    accepted = [x for x in world.exported if x["export_name"] == "coins"]
    accepted = [x for x in accepted if x["file_name"].endswith(".json")]
    logs = [
        x | codec.outcome(world.stored["erc20"], x) | {"name": "erc20"}
        for x in accepted
    ]
    assert_csv_tables_match(f"{out}/decode-csv/tables", logs)


def test_cli_refuses_to_overwrite_unmanaged_output_dir(spark, world, tmp_path):
    (tmp_path / "logs").write_text("not ours")
    with pytest.raises(FileExistsError):
        cli.main(
            ["convert-csv", f"--source={world.folder}", f"--out={tmp_path}"], spark
        )
    assert [path.name for path in tmp_path.iterdir()] == ["logs"]


def test_cli_writes_query_result(spark, world, out):
    cli.main(
        ["query", "--name=missing_abis", f"--data-dir={world.folder}", f"--out={out}"],
        spark,
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{out}/missing_abis")),
        models.missing_abis(world),
    )


def test_cli_lists_all_queries(capsys):
    cli.main(["queries"])
    assert set(queries.available()) <= set(capsys.readouterr().out.splitlines())


@pytest.mark.parametrize("job", cli.JOBS)
def test_cli_prints_help_for_each_job(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "--out" in capsys.readouterr().out
