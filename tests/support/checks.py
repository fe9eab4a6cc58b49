"""Validate query results against brute-force reference models or guaranteed error bounds."""

import math
import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np

from tests.support import models
from tests.support.sample import TABLE_COLUMNS
from tests.support.world import TRANSFER, ZERO_ADDRESS, day, emitter, group_by

# The public output schema (column names and types) of each query.
_EXPECTED_SCHEMAS_PATH = Path(__file__).with_name("columns.txt")
_EXPECTED_SCHEMAS = dict(
    re.findall(r"(\w+):\n((?: .*\n)+)", _EXPECTED_SCHEMAS_PATH.read_text())
)
# Columns excluded from row comparison because their values are implementation-defined.
_DYNAMIC_SCHEMA_COLUMNS = {
    "decode_all_contracts": "table_name",
    "redecode_after_abi_edits": "table_name",
    "stream_decode_all_contracts": "table_name",
    "event_table_schemas": "spark_type",
}


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, (list, tuple, dict)):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    return int(value) if isinstance(value, Decimal) else value


def assert_same_rows(actual, expected):
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""

    def mask_floats(row):
        return tuple("float" if isinstance(value, float) else value for value in row)

    actual, expected = (
        group_by(map(_normalize_value, rows), mask_floats)
        for rows in (actual, expected)
    )
    extra = [
        rows[0]
        for key, rows in actual.items()
        if len(rows) > len(expected.get(key, ()))
    ]
    missing = [
        rows[0]
        for key, rows in expected.items()
        if len(rows) > len(actual.get(key, ()))
    ]
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
    for key, rows in actual.items():
        for actual_value, expected_value in zip(rows[0], expected[key][0]):
            assert not isinstance(actual_value, float) or math.isclose(
                actual_value, expected_value, rel_tol=1e-9
            ), key


def assert_matches_sql(df, sql, data_dir):
    with duckdb.connect() as conn:
        for table in TABLE_COLUMNS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        assert df.columns == [column[0] for column in result.description]
        assert_same_rows(collect_rows(df), result.fetchall())


def assert_expected_schema(name, df):
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        _EXPECTED_SCHEMAS[name].split()
    )


def check_query(name, df, w):
    assert_expected_schema(name, df)
    if name in _TOLERANCE_CHECKS:
        return _TOLERANCE_CHECKS[name](collect_rows(df), w)
    rows = collect_rows(df.drop(_DYNAMIC_SCHEMA_COLUMNS.get(name, "")))
    if name == "import_abi_cache_files":
        rows = [(*r[:2], models.same_json(r[2]), *r[3:]) for r in rows]
    if name == "label_shards_keeping_extra_keys":
        rows = [(*r[:-1], list(map(models.same_json, r[-1]))) for r in rows]
    return assert_same_rows(rows, getattr(models, name)(w))


def has_check(name):
    return name in _TOLERANCE_CHECKS or hasattr(models, name)


def compute_converged_pagerank(edges):
    nodes = {
        node: i for i, node in enumerate({node for edge in edges for node in edge})
    }
    sources, targets = (
        np.array([nodes[edge[end]] for edge in edges], dtype=int) for end in (0, 1)
    )
    out_degree = np.bincount(sources, minlength=len(nodes))
    scores = np.zeros(len(nodes))
    for _ in range(300 if nodes else 0):
        scores = np.bincount(
            targets, 0.85 * scores[sources] / out_degree[sources], len(nodes)
        )
        scores += (1 - scores.sum()) / len(nodes)
    return dict(zip(nodes, scores))


def assert_close_to_converged(rows, edges):
    converged = compute_converged_pagerank(edges)
    assert sorted(node for node, _ in rows) == sorted(converged)
    assert not rows or math.isclose(sum(score for _, score in rows), 1)
    assert all(abs(score / converged[node] - 1) <= 0.01 for node, score in rows)


def _check_account_pagerank(rows, w):
    assert_close_to_converged(
        rows, [(log["payer"], log["payee"]) for log in models.get_payments(w)]
    )


def _check_approx_active_senders(rows, w):
    senders = defaultdict(set)
    for log in w.with_sender(w.distinct):
        for key in (
            (emitter(log), day(log)),
            (emitter(log), None),
            (None, day(log)),
            (None, None),
        ):
            senders[key].add(log["msg_sender"])
    assert_same_rows([row[:2] for row in rows], senders)
    errors = [
        (abs(row[2] - len(senders[row[:2]])), len(senders[row[:2]])) for row in rows
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error > max(0.05 * exact_count, 1) for error, exact_count in errors
    ) <= 0.01 * len(rows)


def _check_approx_amount_quantiles(rows, w):
    transfers_by_token = group_by(w.fitting(TRANSFER), emitter)
    assert_same_rows(
        [row[:2] for row in rows],
        [(token, len(logs)) for token, logs in transfers_by_token.items()],
    )
    for token, _, *estimates in rows:
        amounts = np.array([float(log["amount"]) for log in transfers_by_token[token]])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (amounts <= estimate).mean() >= quantile - 0.01
            assert (amounts < estimate).mean() <= quantile + 0.01


def _check_approx_busiest_accounts(rows, w):
    counts = Counter(
        log[side] for log in w.fitting(TRANSFER) for side in ("payer", "payee")
    )
    del counts[ZERO_ADDRESS]
    total = counts.total()
    assert_same_rows(rows, [item for item in counts.items() if 1000 * item[1] >= total])


def _check_classify_contracts(rows, w):
    tags = {row["address"]: row["category"] for row in w.table("contract_tags")}
    assert_same_rows(
        [row[:2] for row in rows], {(a, tags.get(a)) for a in map(emitter, w.logs)}
    )
    assert {row[2] for row in rows} <= set(tags.values())
    assert all(0 <= row[3] <= 1 for row in rows)
    is_correct = [label == predicted for _, label, predicted, _ in rows if label]
    assert len(is_correct) < 100 or np.mean(is_correct) >= 0.8, np.mean(is_correct)


def compute_inertia(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def compute_best_inertia(points, k):
    """Return the lowest k-means inertia over 100 randomly initialized runs of Lloyd's algorithm."""
    unique_points, inverse, weights = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(1)
    best_inertia = math.inf
    for _ in range(100):
        centroids = rng.permutation(unique_points)[:k]
        for _ in range(30):
            labels = (
                ((unique_points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            )
            masks = [labels == label for label in set(labels)]
            centroids = np.array(
                [
                    np.average(unique_points[mask], axis=0, weights=weights[mask])
                    for mask in masks
                ]
            )
        best_inertia = min(
            best_inertia, compute_inertia(points, labels[inverse.ravel()])
        )
    return best_inertia


def _check_cluster_senders(rows, w):
    logs_by_sender = group_by(w.with_sender(w.distinct), lambda log: log["msg_sender"])
    txs_by_sender = group_by(
        w.table("chain_transactions"), lambda row: row["from_address"]
    )
    profiles = []
    for sender, txs in txs_by_sender.items():
        days = set(map(day, txs))
        contracts = set(map(emitter, logs_by_sender[sender]))
        profiles.append(
            (sender, len(txs), len(days), len(logs_by_sender[sender]), len(contracts))
        )
    assert_same_rows([row[:5] for row in rows], profiles)
    n_points = len({row[1:5] for row in rows})
    assert len({row[1:] for row in rows}) == n_points
    assert {row[5] for row in rows} == set(range(min(8, n_points)))
    if rows:
        points = np.log1p([row[1:5] for row in rows])
        labels = np.array([row[5] for row in rows])
        assert (
            compute_inertia(points, labels)
            <= 1.2 * compute_best_inertia(points, 8) + 1e-9
        )


_TOLERANCE_CHECKS = {
    "account_pagerank": _check_account_pagerank,
    "approx_active_senders": _check_approx_active_senders,
    "approx_amount_quantiles": _check_approx_amount_quantiles,
    "approx_busiest_accounts": _check_approx_busiest_accounts,
    "classify_contracts": _check_classify_contracts,
    "cluster_senders": _check_cluster_senders,
}
