"""PageRank with a guaranteed error bound on every score.

Each node starts with a residual (``in_flight``) of 1. It accumulates incoming mass (``kept``) and
propagates the damped fraction along its edges. Scores are the normalized totals, which distributes
teleportation and dangling-node mass uniformly.

A node's *scale* is the mean of its initial residual and the mass it receives in the first
iteration. If no residual exceeds e times its node's scale, no total can change by more than a
fraction e. A high-degree node's scale grows with the graph, so the iteration count doesn't.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, monotonically_increasing_id

from abiloom.common.staging import (
    cached,
    materialize_to_session,
    run_with_metrics,
    save_step,
)
from abiloom.common.tuning import create_isolated_session

_FEWEST_LINKS_PER_TASK = 20_000
_MOST_LINKS_PER_TASK = 4_000_000
_ITERATIONS_PER_STEP = 7
_ITERATION_COLUMNS = [f"pass{i}" for i in range(_ITERATIONS_PER_STEP + 1)]


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    shard_edges: int = 1_000_000,
) -> DataFrame:
    """Compute each ``node``'s ``score`` from distinct ``source``-``target`` edges with ``weight``.

    Scores sum to 1, and each is within the relative ``tolerance`` of its converged value. Edges are
    partitioned once and never reshuffled. To limit skew, a high-degree node's edges are salted into
    shards of about ``shard_edges``.
    """
    edges, edge_stats = run_with_metrics(edges, save_step, edges=count("*"))
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (name, weight)"
    )
    nodes = endpoints.groupBy("name").agg(
        F.sum("weight").alias("paid"),
        (floor(count("weight") / shard_edges) + 1).alias("n_shards"),
    )
    nodes_with_ids = nodes.withColumn("node", monotonically_increasing_id())
    nodes, node_stats = run_with_metrics(
        nodes_with_ids, save_step, nodes=count("*"), shards=F.max("n_shards")
    )
    join_keys = ["node"] if node_stats["shards"] == 1 else ["node", "shard"]
    spark = edges.sparkSession
    session = create_isolated_session(
        spark, _static_plan_settings(spark, edge_stats["edges"] + node_stats["nodes"])
    )
    links = materialize_to_session(_build_links(edges, nodes, damping), session)
    state = materialize_to_session(nodes.select("node", "n_shards"), session)
    state = state.selectExpr("*", "0D AS scale", "0D AS kept", "1D AS in_flight")
    with cached(links.repartition(*join_keys)) as partitioned_links:
        max_residual = 1.0 if node_stats["nodes"] else 0.0
        while max_residual > tolerance / (2 + tolerance):
            state, max_residual = _update_state(
                _propagate_residuals(state, partitioned_links, join_keys), damping
            )
    state = materialize_to_session(state.select("node", "kept"), spark)
    score = col("kept") / state.agg(F.sum("kept")).scalar()
    return nodes.join(state, "node").select(
        col("name").alias("node"), score.alias("score")
    )


def _static_plan_settings(spark: SparkSession, n_links: int) -> dict[str, object]:
    """Return settings that avoid replanning and recompiling, as iterations have a fixed size."""
    min_tasks, max_tasks = (
        1 + n_links // size for size in (_MOST_LINKS_PER_TASK, _FEWEST_LINKS_PER_TASK)
    )
    n_tasks = max(min_tasks, min(max_tasks, spark.sparkContext.defaultParallelism), 2)
    return {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.useIdInClassName": False,
        "spark.sql.constraintPropagation.enabled": False,
        "spark.sql.shuffle.partitions": n_tasks,
    }


def _build_links(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build edges between node IDs with their damped ``share``, plus self-loops to carry state."""
    source_nodes = nodes.withColumnRenamed("name", "source")
    target_nodes = nodes.selectExpr("name AS target", "node AS payee")
    transitions = (
        edges.join(source_nodes, "source")
        .join(target_nodes, "target")
        .selectExpr(
            "node",
            "pmod(xxhash64(target), n_shards) AS shard",
            "payee AS target",
            f"{damping}D * weight / paid AS share",
        )
    )
    self_loops = nodes.selectExpr(
        "node", "0L AS shard", "node AS target", "double(NULL) AS share"
    )
    return transitions.unionByName(self_loops)


def _propagate_residuals(
    state: DataFrame, links: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Propagate residuals, returning one column for the current residual and one per iteration.

    Each iteration shifts these columns by one, so all iterations reuse the same generated code.
    """
    *prior_cols, latest_col = _ITERATION_COLUMNS
    column_map = {name: name for name in ("n_shards", "scale", "kept")}
    column_map |= dict(zip(prior_cols, _ITERATION_COLUMNS[1:]))
    aggs = [
        expr(f"sum(IF(share IS NULL, {old}, 0)) AS {new}")
        for new, old in column_map.items()
    ]
    aggs.append(expr(f"sum(coalesce(share, 0) * {latest_col}) AS {latest_col}"))
    state = state.selectExpr(
        "*", *[f"0D AS {name}" for name in prior_cols], f"in_flight AS {latest_col}"
    )
    for _ in prior_cols:
        if "shard" in join_keys:
            state = state.withColumn(
                "shard", expr("explode(sequence(0L, n_shards - 1))")
            )
        joined = links.join(state.hint("shuffle_hash"), join_keys)
        state = joined.groupBy(col("target").alias("node")).agg(*aggs)
    return state


def _update_state(state: DataFrame, damping: float) -> tuple[DataFrame, float]:
    """Combine a step's iterations, returning the new state and its maximum residual-to-scale ratio.

    Any weighted mean of the iterations is a valid state. Choosing the one that minimizes the
    residual (reduced rank extrapolation) roughly halves the iteration count. Falls back to the last
    iteration if extrapolation stalls.
    """
    pairs = list(combinations_with_replacement(range(len(_ITERATION_COLUMNS)), 2))
    products = ", ".join(
        f"sum({_ITERATION_COLUMNS[i]} * {_ITERATION_COLUMNS[j]})" for i, j in pairs
    )
    state, metrics = run_with_metrics(
        state,
        save_step,
        products=expr(f"array({products})"),
        before=F.sum(F.abs("pass0")),
    )
    gram = np.zeros((len(_ITERATION_COLUMNS), len(_ITERATION_COLUMNS)))
    for (i, j), product in zip(pairs, metrics["products"]):
        gram[i, j] = gram[j, i] = product
    coeffs = np.linalg.solve(
        gram / gram.trace() + 1e-13 * np.eye(len(gram)), np.ones(len(gram))
    )
    for weights in (coeffs / coeffs.sum(), np.eye(len(gram))[-1]):
        new_state = state.selectExpr(
            "node",
            "n_shards",
            "IF(scale = 0, (pass0 + pass1) / 2, scale) AS scale",
            f"kept + {_weighted_sum_sql(1 - np.cumsum(weights))} AS kept",
            f"{_weighted_sum_sql(weights)} AS in_flight",
        )
        residual_stats = new_state.selectExpr(
            "max(abs(in_flight) / scale)", "sum(abs(in_flight))"
        )
        max_residual, total_residual = residual_stats.first()
        if total_residual <= damping * metrics["before"]:
            break
    return new_state, max_residual


def _weighted_sum_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e}D * {name}" for weight, name in zip(weights, _ITERATION_COLUMNS)
    )
