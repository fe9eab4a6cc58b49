"""Iterative graph algorithms: link chain resolution and connected components.

Each loop checkpoints to shared storage, so losing an executor costs at most the current iteration.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from abiloom.common.staging import run_with_metrics, save_step

_EDGE_COLUMNS = ("source", "target")
# Number of Arrow batches (10,000 edges each by default) that a task contracts at a time.
_BATCHES_PER_CHUNK = 100


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Follow ``node`` to ``target`` links, one per node, to a node with no outgoing link.

    Returns ``node``, ``end`` and ``hops``; the last two are null if the path enters a cycle.
    Pointer jumping doubles the distance per iteration, so a million-link chain takes about twenty.
    """
    paths = save_step(
        links.select("node", "target", lit(1).cast("bigint").alias("hops"))
    )
    paths = paths.withColumn("ended", lit(False))
    n_ended = 0
    while True:
        successors = paths.select(
            F.col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        extended = (
            paths.filter(~F.col("ended"))
            .join(successors, "target", "left")
            .select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (F.col("hops") + zeroifnull("onward.hops")).alias("hops"),
                coalesce("onward.ended", lit(True)).alias("ended"),
            )
        )
        updated = paths.filter("ended").unionByName(extended)
        paths, metrics = run_with_metrics(
            updated, save_step, ended=count_if("ended"), walks=F.count("*")
        )
        # A terminating path implies terminating paths of every shorter length, so if none ended in
        # this iteration, all remaining paths lead into cycles.
        if metrics["ended"] in (n_ended, metrics["walks"]):
            break
        n_ended = metrics["ended"]
    return paths.selectExpr(
        "node", "IF(ended, target, NULL) AS end", "IF(ended, hops, NULL) AS hops"
    )


def connected_components(
    edges: DataFrame, batches_per_chunk: int = _BATCHES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` with a representative node of its connected component.

    ``edges`` holds undirected ``source``-``target`` pairs. Each iteration finds local components
    within each partition, maps every node to the lowest-hash node that any task connected it to,
    and contracts the graph onto those roots. Reseeding the hash per iteration removes a constant
    fraction of the nodes regardless of topology, and a high-degree node's edges are never
    collected in a single task.
    """
    root_mappings = []
    for iteration in count():
        ranks = {
            f"{column}_rank": xxhash64(lit(iteration), column)
            for column in _EDGE_COLUMNS
        }
        local_roots = edges.withColumns(ranks).mapInArrow(
            partial(_find_local_roots, batches_per_chunk=batches_per_chunk),
            "node string, label string, rank bigint",
        )
        roots = save_step(
            local_roots.groupBy("node").agg(min_by("label", "rank").alias("label"))
        )
        root_mappings.append(roots)
        contracted = (
            edges.join(roots.toDF("source", "one"), "source")
            .join(roots.toDF("target", "other"), "target")
            .filter("one != other")
            .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        )
        edges, metrics = run_with_metrics(
            contracted.distinct(), save_step, edges=F.count("*")
        )
        if not metrics["edges"]:
            break
    labels = root_mappings.pop()
    for roots in reversed(root_mappings):
        relabelled = roots.join(labels.toDF("label", "final"), "label", "left")
        labels = relabelled.select("node", coalesce("final", "label").alias("label"))
    return save_step(labels) if root_mappings else labels


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], batches_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node it is connected to within each chunk of edges."""
    for chunk in batched(batches, batches_per_chunk):
        endpoints = pa.concat_arrays(
            [batch[col] for col in _EDGE_COLUMNS for batch in chunk]
        )
        ranks = np.concatenate(
            [batch[f"{col}_rank"] for col in _EDGE_COLUMNS for batch in chunk]
        )
        # Dictionary-encoding the sorted endpoints assigns node IDs in rank order.
        rank_order = np.argsort(ranks)
        encoded = endpoints.take(rank_order).dictionary_encode()
        nodes = encoded.dictionary
        node_ids = np.empty_like(rank_order)
        node_ids[rank_order] = encoded.indices
        node_ranks = np.empty(len(nodes), dtype=np.int64)
        node_ranks[node_ids] = ranks
        roots = find_component_roots(*np.split(node_ids, 2), len(nodes))
        local_roots = {
            "node": nodes,
            "label": nodes.take(roots),
            "rank": node_ranks[roots],
        }
        yield pa.record_batch(local_roots)


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest node ID in each node's component, using vectorized union-find."""
    roots = np.arange(n_nodes)
    while (roots[sources] != roots[targets]).any():
        edge_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
