"""Exact top-k maximum inner product search, with a ball tree per shard (Ram and Gray, 2012).

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
builds the tree for one shard and runs a branch-and-bound search for one block: it visits the child
with the higher upper bound first, and prunes nodes whose bound is below a query's current k-th
score. Shards are searched in rounds of increasing size. Each round starts from the k-th scores of
all previous rounds, so later shards prune more and return very few rows.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from abiloom.common.staging import run_with_metrics, save_step

_WAVE_GROWTH = 8
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    is_finite = forall(vector, lambda x: isnotnull(x) & (F.abs(x) < math.inf))
    return when(is_finite, transform(scaled, lambda x: floor(x)))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product, breaking ties by smaller id.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``. A query never matches its own id, and returns
    fewer than ``k`` rows, possibly none, if there are not enough candidates.

    Rows with a null id, vector or component are ignored. Duplicate ids keep their minimum vector.
    Shorter vectors are zero-padded. Scores are clamped to the int64 range.
    """
    vectors, n_shards = _partition_by_id(vectors, "shard", shard_rows)
    queries, n_blocks = _partition_by_id(queries, "block", block_rows)
    search = partial(_search_shard, k=k, leaf_rows=leaf_rows)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    top_hits, start = None, 0
    while start < n_shards:
        end = min(max(1, start * _WAVE_GROWTH), n_shards)
        shards = vectors.filter(col("shard").between(start, end - 1))
        tiles = shards.withColumn("block", _explode_range(0, n_blocks)).groupBy(
            "shard", "block"
        )
        shard_queries = _with_kth_score(queries, top_hits, k).withColumn(
            "shard", _explode_range(start, end)
        )
        hits = tiles.cogroup(shard_queries.groupBy("shard", "block")).applyInArrow(
            lambda shard, block: search(shard, block), _HITS_SCHEMA
        )
        hits = hits if top_hits is None else hits.unionByName(top_hits.drop("rank"))
        ranked = hits.withColumn("rank", row_number().over(rank_window))
        top_hits = save_step(ranked.filter(col("rank") <= k))
        start = end
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _partition_by_id(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Hash valid, deduplicated rows into partitions of about ``size`` rows.

    Returns the rows, with their partition id in column ``name``, and the number of partitions.
    """
    valid_rows = rows.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(col("vector").cast("array<long>")).alias("vector")
    )
    staged, metrics = run_with_metrics(deduplicated, save_step, rows=count("*"))
    n_partitions = max(1, math.ceil(metrics["rows"] / size))
    return (
        staged.withColumn(name, pmod(xxhash64("vec_id"), n_partitions).cast("int")),
        n_partitions,
    )


def _explode_range(start: int, end: int) -> Column:
    return explode(sequence(lit(start), lit(end - 1)))


def _with_kth_score(
    queries: DataFrame, top_hits: DataFrame | None, k: int
) -> DataFrame:
    if top_hits is None:
        return queries.withColumn("kth_score", lit(None).cast("long"))
    kth_scores = top_hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS kth_score"
    )
    return queries.join(kth_scores, "vec_id", "left")


@dataclass
class _Ball:
    """A ball tree node whose ``rows`` all lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "_Ball":
        """Build the subtree for ``rows`` by median splits on the axis between two distant points."""
        node_points = points[rows]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = ()
        if len(rows) > leaf_rows:
            pivot = node_points[distances.argmax()]
            axis = (
                node_points[np.linalg.norm(node_points - pivot, axis=1).argmax()]
                - pivot
            )
            halves = np.array_split(rows[np.argsort(node_points @ axis)], 2)
            children = tuple(cls.around(points, half, leaf_rows) for half in halves)
        # Pad the radius for floating-point error so that a bound is never below a true score.
        margin = 1e-9 * (distances.max() + np.linalg.norm(centre))
        return cls(rows, centre, distances.max() + margin, children)


class _TreeSearch:
    """Search one shard's ball tree for a block of queries, tracking each query's current top k."""

    def __init__(self, shard: pa.Table, block: pa.Table, k: int) -> None:
        matrix = _to_matrix(
            pa.concat_arrays([*shard["vector"].chunks, *block["vector"].chunks])
        )
        self.points = matrix[: len(shard)]
        self._queries = matrix[len(shard) :]
        self._ids = shard["vec_id"].to_numpy()
        self._query_ids = block["vec_id"].to_numpy()
        self._norms = np.linalg.norm(self._queries, axis=1)
        self._kth = block["kth_score"].fill_null(_LEAST).to_numpy().copy()
        self._hits = np.empty((0, 3), np.int64)
        self._k = k

    def descend(self, node: _Ball, query_indices: np.ndarray) -> None:
        """Search the subtree at ``node``, pruning queries whose k-th score exceeds its bound."""
        query_indices = query_indices[
            self._bound(node, query_indices) >= self._kth[query_indices]
        ]
        if len(query_indices) and node.children:
            left, right = node.children
            left_first = self._bound(left, query_indices) >= self._bound(
                right, query_indices
            )
            self.descend(left, query_indices[left_first])
            self.descend(right, query_indices)
            self.descend(left, query_indices[~left_first])
        elif len(query_indices):
            self._scan(node.rows, query_indices)

    def hits(self) -> pa.Table:
        query_indices, ids, scores = self._hits.T
        return pa.table(
            {"query_id": self._query_ids[query_indices], "vec_id": ids, "score": scores}
        )

    def _bound(self, node: _Ball, query_indices: np.ndarray) -> np.ndarray:
        bound = (
            self._queries[query_indices] @ node.centre
            + self._norms[query_indices] * node.radius
        )
        return np.maximum(bound, _LEAST)

    def _scan(self, rows: np.ndarray, query_indices: np.ndarray) -> None:
        scores = _inner_products(self._queries[query_indices], self.points[rows])
        # Keep the top k + 1, since the query itself may be among the rows.
        cutoff = max(len(rows) - self._k - 1, 0)
        min_scores = np.maximum(
            self._kth[query_indices], np.partition(scores, cutoff, axis=1)[:, cutoff]
        )
        is_not_self = self._query_ids[query_indices, None] != self._ids[rows]
        query_pos, row_pos = np.nonzero((scores >= min_scores[:, None]) & is_not_self)
        new_hits = np.column_stack(
            [
                query_indices[query_pos],
                self._ids[rows[row_pos]],
                scores[query_pos, row_pos],
            ]
        )
        needs_rerank = np.isin(self._hits[:, 0], new_hits[:, 0])
        hits = np.concatenate([self._hits[needs_rerank], new_hits])
        hits = hits[np.lexsort((hits[:, 1], ~hits[:, 2], hits[:, 0]))]
        ranks = np.arange(1, len(hits) + 1) - np.searchsorted(hits[:, 0], hits[:, 0])
        self._kth[hits[ranks == self._k, 0]] = hits[ranks == self._k, 2]
        self._hits = np.concatenate([self._hits[~needs_rerank], hits[ranks <= self._k]])


def _search_shard(shard: pa.Table, block: pa.Table, k: int, leaf_rows: int) -> pa.Table:
    search = _TreeSearch(shard, block, k)
    if len(shard) and len(block):
        tree = _Ball.around(
            search.points.astype(np.float64), np.arange(len(shard)), leaf_rows
        )
        search.descend(tree, np.arange(len(block)))
    return search.hits()


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, in float64 when lossless and otherwise with Python integers."""
    left = queries.astype(np.float64)
    right = points.astype(np.float64)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < 2**52:
        return (left @ right.T).astype(np.int64)
    products = queries.astype(object) @ points.astype(object).T
    return np.clip(products, _LEAST, _GREATEST).astype(np.int64)
