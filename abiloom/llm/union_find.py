"""Distributed union-find (connected components) using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from abiloom.common.staging import run_with_metrics, save_step


def union_find(edges: DataFrame, roots: DataFrame | None = None) -> DataFrame:
    """Compute the connected components of ``edges``, which has columns ``one`` and ``other``.

    Returns ``node`` and ``root`` (the smallest node in its component) for every non-root node. Pass
    a previous result as ``roots`` to add edges incrementally.

    Each iteration links every root to its smallest neighbour, compresses paths by pointer jumping
    and contracts the edges. The number of roots with edges at least halves every two iterations.
    Edges of high-degree nodes are aggregated before the shuffle, and every step is checkpointed to
    shared storage.
    """
    while True:
        cross_edges = (
            edges
            if roots is None
            else find_roots(find_roots(edges, "one", roots), "other", roots)
        )
        cross_edges = cross_edges.filter("one != other").selectExpr(
            "least(one, other) AS one", "greatest(one, other) AS other"
        )
        edges, metrics = run_with_metrics(
            cross_edges.distinct(), save_step, edges=count("*")
        )
        links = edges.groupBy(col("other").alias("node")).agg(
            F.min("one").alias("root")
        )
        if not metrics["edges"]:
            return links if roots is None else roots
        links, n_links = _compress_paths(links)
        roots = (
            links
            if roots is None
            else save_step(find_roots(roots, "root", links).unionByName(links))
        )
        if n_links == metrics["edges"]:
            return roots


def find_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    joined = df.join(
        roots.select("node", "root").toDF(column, "found_root"), column, "left"
    )
    return joined.withColumn(column, coalesce("found_root", column)).select(df.columns)


def _compress_paths(links: DataFrame) -> tuple[DataFrame, int]:
    while True:
        compressed = find_roots(links.withColumn("parent", col("root")), "root", links)
        checkpointed, metrics = run_with_metrics(
            compressed,
            save_step,
            moved=count_if(expr("root != parent")),
            hooks=count("*"),
        )
        links = checkpointed.drop("parent")
        if not metrics["moved"]:
            return links, metrics["hooks"]
