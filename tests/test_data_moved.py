"""Tests of shuffle and write volume when the registry is too large to broadcast."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length

from abiloom.common.lookup import BROADCAST_LIMIT_SETTING, Lookup
from abiloom.common.tuning import settings
from abiloom.common.writing import save_table
from abiloom.operators import decoding, gaps, labelling, proxies
from abiloom.operators.columns import with_envelope
from abiloom.operators.labelling import EventIndex, label_events
from abiloom.operators.logs import deduplicate_logs
from abiloom.operators.registry import apply_edits
from abiloom.plans import backfills, chain_tables, reorganisations
from abiloom.sources import event_tables, keyed_table
from abiloom.streaming import chain, feeds
from tests.support.checks import assert_same_rows, collect_rows

N_BUSY, N_QUIET = 100_000, 300
N_LOGS = N_BUSY + N_QUIET
TRANSFER_HASH = "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
ABI = """[{"type": "event", "name": "Transfer", "anonymous": false, "inputs": [
    {"name": "payer", "type": "address", "indexed": true},
    {"name": "payee", "type": "address", "indexed": true},
    {"name": "amount", "type": "uint256", "indexed": false}]}]"""


def hex_expr(number, digits=64):
    return f"concat('0x', lpad(lower(hex({number})), {digits}, '0'))"


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    limits = {BROADCAST_LIMIT_SETTING: 8000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, limits):
        yield


@pytest.fixture
def logs(spark):
    """Synthetic Transfer logs: one per low-volume contract, then many from one hot contract."""
    return spark.range(N_LOGS, numPartitions=4).selectExpr(
        "id % 100 AS log_index",
        f"{hex_expr('id')} AS transaction_hash",
        "id % 100 AS transaction_index",
        f"{hex_expr(f'least(id, {N_QUIET})', 40)} AS address",
        f"{hex_expr('id')} AS data",
        f"array('{TRANSFER_HASH}', {hex_expr(10)}, {hex_expr(11)}) AS topics",
        "'2024-01-01 00:00:00 UTC' AS block_timestamp",
        "id DIV 100 AS block_number",
        f"{hex_expr('id DIV 100')} AS block_hash",
    )


@pytest.fixture
def registry(spark):
    keys = spark.range(N_QUIET + 1, numPartitions=1).selectExpr(
        f"{hex_expr('id', 40)} AS abi_key"
    )
    return keys.withColumn("abi_json", lit(ABI))


def run(df, metric="shuffleRecordsWritten"):
    """Execute ``df`` and return its row count and the sum of ``metric`` over its shuffles."""

    def sum_metric(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_metric(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_metric(node.plan())
        node_value = node.metrics().apply(metric).value() if name == "Exchange" else 0
        return node_value + sum(
            sum_metric(node.children().apply(n)) for n in range(node.children().size())
        )

    execution = df.select("*")._jdf.queryExecution()
    return execution.toRdd().count(), sum_metric(execution.executedPlan())


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_large_lookup_does_not_shuffle_hot_keys(spark, how):
    key = "IF(id < 2000, id, CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN -1 END) AS key"
    rows = spark.range(110_000, numPartitions=4).selectExpr(key, "id")
    table = spark.range(1000).selectExpr("id AS key", "string(id) AS value")
    joined = Lookup(table, ["key"]).join(rows, how)
    expected = rows.join(table, "key", how)
    n_rows, n_shuffled = run(joined)
    assert n_shuffled <= 3000
    assert joined.columns == expected.columns
    assert n_rows == expected.count() and joined.exceptAll(expected).isEmpty()


def test_decode_failures_does_not_shuffle_hot_contracts(logs, registry):
    truncated = logs.withColumn("data", expr("IF(log_index = 0, '0x', data)"))
    n_rows, n_shuffled = run(
        decoding.decode_failures(truncated, EventIndex.by_address(registry))
    )
    assert n_rows == N_LOGS // 100 and 0 < n_shuffled <= 2 * N_QUIET


def spy_on_dataframes(monkeypatch, module, name):
    """Patch ``module.name`` to record the result of ``run`` on each call's input DataFrame."""
    original, results = getattr(module, name), []

    def spy(df, *args):
        results.append(run(df))
        return original(df, *args)

    monkeypatch.setattr(module, name, spy)
    return results


def make_transactions(logs):
    return logs.selectExpr(
        "transaction_hash AS hash", "address AS from_address", "block_number"
    )


def test_only_rows_of_small_pieces_are_clustered(
    spark, logs, registry, out, monkeypatch
):
    cluster_calls = spy_on_dataframes(monkeypatch, event_tables, "clustered")
    partial_registry = registry.filter(f"abi_key >= {hex_expr(50, 40)}")
    tables = chain_tables.decode_chain(
        logs, make_transactions(logs), partial_registry, out
    )
    assert [n_rows for n_rows, _ in cluster_calls] == [50]
    assert collect_rows(tables.select("n_logs", "n_without_sender")) == [
        (N_LOGS - 50, 0)
    ]
    assert len(chain_tables.read_event_table(spark, out, "unknown").inputFiles()) == 1


@pytest.mark.parametrize("n_repeated", [10, 1000])
def test_wide_logs_are_deduplicated_by_position_only(spark, n_repeated):
    position = "nullif(id % 1000, 0) AS block_number", "nullif(id % 5, 0) AS log_index"
    rows = spark.range(1000 + n_repeated).selectExpr("id", *position)
    deduplicated = deduplicate_logs(rows, wide=True)
    assert deduplicated.columns == rows.columns
    assert_same_rows(
        collect_rows(deduplicated.drop("id")), collect_rows(rows.drop("id").distinct())
    )


def test_relabel_shuffles_only_duplicates_and_low_volume_contracts(
    logs, registry, out, monkeypatch
):
    save_calls = spy_on_dataframes(monkeypatch, keyed_table, "save_table")
    edits = registry.filter(f"abi_key = {hex_expr(1, 40)}").selectExpr(
        *("1L AS edit_id", "timestamp_seconds(0) AS edited_at", "abi_key"),
        *(
            "replace(abi_json, 'Transfer', 'Moved') AS abi_json",
            "true AS may_overwrite",
        ),
    )
    changed = backfills.relabel(
        logs.union(logs.filter("block_number = 0")), registry, edits, out
    )
    assert collect_rows(changed.select("log_index", "event")) == [(1, "Unknown")]
    [(n_rows, n_shuffled)] = save_calls
    assert n_rows == N_LOGS and n_shuffled <= 2 * N_QUIET + 400


def test_reorganisation_decodes_only_new_logs(spark, logs, registry, out, monkeypatch):
    logs = logs.filter("block_number BETWEEN 3 AND 9")
    registry = registry.filter("abi_key LIKE '%c'")
    reorganisations.create_store(logs, make_transactions(logs), registry, out)
    decode_calls = spy_on_dataframes(monkeypatch, chain_tables, "decode_logs")
    for version, n_new in enumerate([7, 2]):
        fork = logs.filter(f"block_number = 5 AND log_index < {n_new}").withColumns(
            {
                "block_hash": expr(hex_expr(1000 + version)),
                "msg_sender": lit(None).cast("string"),
            }
        )
        notices = fork.selectExpr(
            "block_number", "block_hash", "0 AS noticed_at", "0 AS notice_id"
        )
        reorganisations.apply_reorganisation(notices, fork, registry, out)
    assert [n_rows for n_rows, _ in decode_calls] == [7, 2]
    [table] = chain_tables.table_totals(
        chain_tables.open_catalogue(spark, out).read()
    ).collect()
    assert (table.n_logs, table.n_without_sender) == (602, 2)
    amounts = chain_tables.read_event_table(spark, out, table.table_name).select(
        "amount"
    )
    assert sorted(int(amount) for (amount,) in amounts.collect()) == [
        *range(300, 502),
        *range(600, 1000),
    ]
    assert reorganisations.read_store(spark, out).count() == 602


def test_stream_stages_data_as_zstd_parquet(
    spark, logs, registry, tmp_path, monkeypatch
):
    write_pieces = chain_tables.write_pieces
    staged_files = []

    def spy(rows, *args):
        staged_files.extend(rows.inputFiles())
        return write_pieces(rows, *args)

    monkeypatch.setattr(chain_tables, "write_pieces", spy)
    logs = logs.filter("block_number = 5")
    registry = registry.filter("abi_key LIKE '%c'")
    log_stream = feeds.replay_as_stream(logs, f"{tmp_path}/logs", 1)
    sender_stream = feeds.replay_as_stream(
        make_transactions(logs), f"{tmp_path}/transactions", 1
    )
    tables = chain.decode_chain_incremental(
        log_stream, sender_stream, registry, f"{tmp_path}/out"
    )
    assert collect_rows(tables.select("n_logs", "n_without_sender")) == [(100, 0)]
    for files in (
        staged_files,
        tmp_path.glob("logs/part-*"),
        tmp_path.glob("out/senders/**/part-*"),
    ):
        non_empty = [
            footer for footer in map(pq.read_metadata, files) if footer.num_rows
        ]
        assert {footer.row_group(0).column(0).compression for footer in non_empty} == {
            "ZSTD"
        }


def test_large_upserts_do_not_shuffle_stored_values(spark, out):
    table = keyed_table.KeyedTable(spark, out, ["id"])
    table.replace(spark.range(2000).selectExpr("id", "repeat('old', 1000) AS value"))
    for start_id, value in [(1990, "new"), (1995, "newer")]:
        table.upsert(spark.range(start_id, 3000).withColumn("value", lit(value)))
    n_rows, n_bytes = run(table.read(), "dataSize")
    assert n_rows == 3000 and n_bytes < 2000 * 3000 / 5
    counts = collect_rows(table.read().groupBy("value").count())
    assert_same_rows(counts, [("old" * 1000, 1990), ("new", 5), ("newer", 1005)])


def test_hot_proxy_is_decoded_without_shuffle(spark, logs, registry):
    resolved = spark.range(2, N_QUIET + 1).selectExpr(
        f"{hex_expr('id', 40)} AS address",
        f"{hex_expr(1, 40)} AS implementation",
        "1 AS slot_rank",
    )
    bound = proxies.bind_through_proxies(logs, registry, resolved)
    outcomes = decoding.decode_logs(bound, EventIndex.by_address(registry))
    n_rows, n_shuffled = run(
        outcomes.filter(f"status = 'decoded' AND abi_key = {hex_expr(1, 40)}")
    )
    assert n_rows == N_LOGS - 1 and 0 < n_shuffled <= 2 * N_QUIET


def test_retry_shuffles_only_low_volume_contracts(
    spark, logs, registry, out, monkeypatch
):
    chain_tables.decode_chain(logs, make_transactions(logs), registry.limit(0), out)
    cluster_calls = spy_on_dataframes(monkeypatch, event_tables, "clustered")
    tables = chain_tables.retry_undecoded(spark, registry, out)
    assert collect_rows(tables.select("n_logs")) == [(N_LOGS,)]
    [(n_rows, n_shuffled)] = cluster_calls
    assert n_rows <= N_QUIET and n_shuffled <= 2 * N_QUIET


def test_only_conflicting_abis_are_shuffled(spark, out, monkeypatch):
    # Use pseudo-random hex strings so that the stored registry is several megabytes in size.
    text = (
        "concat_ws('', transform(sequence(1, 20), n -> sha2(concat(id, '/', n), 512)))"
    )
    entries = spark.range(2000, numPartitions=20)
    entries = entries.selectExpr(
        f"{hex_expr('id', 40)} AS abi_key", f"{text} AS abi_json"
    )
    edits = spark.range(5).selectExpr(
        *(
            "id AS edit_id",
            "timestamp_seconds(0) AS edited_at",
            f"{hex_expr('id', 40)} AS abi_key",
        ),
        *("'[]' AS abi_json", "true AS may_overwrite"),
    )
    parse_calls = spy_on_dataframes(monkeypatch, labelling, "with_events")
    EventIndex.by_address(apply_edits(save_table(entries, out), edits))
    [(n_rows, n_shuffled)] = parse_calls
    assert n_rows == 2000 and n_shuffled <= 15


def test_sender_join_uses_binary_hashes(logs, registry, out, monkeypatch):
    attach_sender = chain_tables.attach_sender
    sizes = []

    def spy(rows, senders, how):
        sizes.append(rows.agg(F.max(octet_length("transaction_hash"))).first()[0])
        sizes.append(senders.agg(F.max(octet_length("hash"))).first()[0])
        return attach_sender(rows, senders, how)

    monkeypatch.setattr(chain_tables, "attach_sender", spy)
    logs = logs.filter("block_number = 5")
    registry = registry.filter("abi_key LIKE '%c'")
    tables = chain_tables.decode_chain(logs, make_transactions(logs), registry, out)
    assert collect_rows(tables.select("n_logs", "n_without_sender")) == [(100, 0)]
    assert sizes == [33, 33]


def test_table_writer_consumes_all_input_before_yielding(logs, out, monkeypatch):
    map_in_arrow = type(logs).mapInArrow

    def spy(df, function, schema):
        def check_input_consumed(batches):
            remaining = iter(list(batches))
            for batch in function(remaining):
                if next(remaining, None) is not None:
                    raise RuntimeError("answered with input still waiting")
                yield batch

        return map_in_arrow(df, check_input_consumed, schema)

    monkeypatch.setattr(type(logs), "mapInArrow", spy)
    rows = with_envelope(logs.filter("block_number = 5")).selectExpr(
        *(
            "*",
            "'E' AS event",
            "address AS msg_sender",
            "string(logIndex % 10) AS table",
        ),
        *("'settled' AS lot", "'{}' AS column_types", "array_repeat('', 0) AS cells"),
    )
    with settings(
        logs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        event_tables.write_parquet_tables(rows, out)
    stored = event_tables.read_envelope_columns(logs.sparkSession, out)
    assert_same_rows(collect_rows(stored), collect_rows(rows.select(stored.columns)))


def test_labelling_shuffles_only_low_volume_contracts(logs, registry):
    labelled = label_events(logs, EventIndex.by_address(registry))
    n_rows, n_shuffled = run(labelled.filter("event = 'Transfer'"))
    assert n_rows == N_LOGS and 0 < n_shuffled <= 2 * N_QUIET


def test_detect_stale_abis_does_not_shuffle_hot_contracts(logs, registry, monkeypatch):
    save_calls = spy_on_dataframes(monkeypatch, gaps, "save_step")
    truncated = logs.withColumn(
        "data", expr(f"IF(block_number = {N_LOGS // 100 - 1}, '0x', data)")
    )
    stale = gaps.detect_stale_abis(truncated, EventIndex.by_address(registry))
    assert collect_rows(stale.select("n_unknown", "n_failed")) == [(0, 100)]
    [(_, n_shuffled)] = save_calls
    assert n_shuffled <= 4 * N_QUIET


def test_explode_arguments_does_not_shuffle_hot_contracts(logs, registry):
    n_rows, n_shuffled = run(
        decoding.explode_arguments(logs, EventIndex.by_address(registry))
    )
    assert n_rows == 3 * N_LOGS and 0 < n_shuffled <= 2 * N_QUIET


def test_checksum_encoding_does_not_shuffle_hot_contracts(logs, registry):
    values = decoding.explode_arguments(
        logs, EventIndex.by_address(registry), checksum=True
    )
    n_rows, n_shuffled = run(values.filter(col("value") == f"0x{10:040X}"))
    assert n_rows == N_LOGS and 0 < n_shuffled <= 2 * N_QUIET
