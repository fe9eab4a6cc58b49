"""Token transfer graph analytics: connected components, PageRank and fund tracing."""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, lit, struct, when

from abiloom.common.lookup import Lookup
from abiloom.common.staging import run_with_metrics, save_step
from abiloom.operators.graphs import connected_components
from abiloom.operators.ordering import position
from abiloom.operators.pagerank import pagerank
from abiloom.schema import CHAIN_ORDER, ZERO_ADDRESS

# Number of Arrow batches (10,000 transfers each by default) that a task processes at a time.
_BATCHES_PER_SWEEP = 30


def exclude_mints_and_burns(transfers: DataFrame) -> DataFrame:
    """Filter out transfers from or to the zero address."""
    return transfers.filter(
        (col("payer") != ZERO_ADDRESS) & (col("payee") != ZERO_ADDRESS)
    )


def components(transfers: DataFrame) -> DataFrame:
    """Return each account's connected ``component`` over all tokens, keyed by minimum address."""
    edges = exclude_mints_and_burns(transfers).selectExpr(
        "least(payer, payee) AS source", "greatest(payer, payee) AS target"
    )
    labels = connected_components(save_step(edges.distinct()))
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    members = Lookup(component_stats, ["label"]).join(labels)
    return members.select(col("node").alias("account"), "component", "component_size")


def account_ranks(transfers: DataFrame) -> DataFrame:
    """Compute each account's PageRank over payer-to-payee edges weighted by transfer count."""
    edges = exclude_mints_and_burns(transfers).groupBy("payer", "payee").count()
    return pagerank(edges.toDF("source", "target", "weight")).withColumnRenamed(
        "node", "account"
    )


def trace_funds(transfers: DataFrame, sources: DataFrame) -> DataFrame:
    """Find, per token, the accounts reachable from a source ``address`` and their earliest arrival.

    A path only continues through later transfers, so only the earliest arrival at an account
    matters. Each iteration propagates newly improved arrivals by one hop, until convergence.
    """
    source_payers = sources.selectExpr(
        "lower(address) AS payer", "true AS from_source"
    ).distinct()
    edges = save_step(
        exclude_mints_and_burns(transfers)
        .filter(col("amount") != "0")
        .join(source_payers.select(col("payer").alias("payee")), "payee", "anti")
        .join(source_payers, "payer", "left")
        .select("token", "payer", "payee", *CHAIN_ORDER, "from_source")
    )
    source_tokens = Lookup(
        edges.filter("from_source").select("token").distinct(), ["token"]
    )
    edges = source_tokens.join(edges, "semi")
    # Paths within a single partition are resolved locally in one pass, so the loop only has to
    # follow those that cross partitions of a large token.
    sorted_edges = edges.hint("rebalance", "token").sortWithinPartitions(
        "token", *CHAIN_ORDER
    )
    arrivals = _to_arrivals(sorted_edges.mapInArrow(_scan_first_arrivals, edges.schema))
    converged, n_active_tokens = [], None
    while True:
        earliest = (
            arrivals.groupBy("token", "account")
            .agg(F.min(struct("arrival", "improved")).alias("earliest"))
            .select("token", "account", "earliest.*")
        )
        n_improved_tokens = approx_count_distinct(when(col("improved"), col("token")))
        reached, metrics = run_with_metrics(
            earliest, save_step, tokens=n_improved_tokens
        )
        if not metrics["tokens"]:
            all_reached = reduce(DataFrame.union, converged, reached)
            return all_reached.select("token", "account", "arrival.*")
        frontier = reached.filter("improved").withColumnRenamed("account", "payer")
        n_active_tokens = n_active_tokens or metrics["tokens"]
        # Whenever half of the tokens have converged, prune them and their edges from the loop.
        if 2 * metrics["tokens"] <= n_active_tokens:
            active_tokens = Lookup(frontier.select("token").distinct(), ["token"])
            converged.append(active_tokens.join(reached, "anti"))
            reached = active_tokens.join(reached, "semi")
            n_active_tokens = metrics["tokens"]
            edges = save_step(active_tokens.join(edges, "semi"))
        next_hops = edges.join(frontier, ["token", "payer"]).filter(
            position() > col("arrival")
        )
        arrivals = reached.withColumn("improved", lit(False)).unionByName(
            _to_arrivals(next_hops)
        )


def _to_arrivals(edges: DataFrame) -> DataFrame:
    arrivals = edges.select(
        "token", col("payee").alias("account"), position().alias("arrival")
    )
    return arrivals.withColumn("improved", lit(True))


def _scan_first_arrivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the transfers that first bring traced funds to each payee.

    The input must be sorted by token and chain order.
    """
    reached_keys = pa.array([], pa.string())
    for chunk in batched(batches, _BATCHES_PER_SWEEP):
        edges = pa.concat_batches(chunk)
        payers = pc.binary_join_element_wise(edges["token"], edges["payer"], "/")
        payees = pc.binary_join_element_wise(edges["token"], edges["payee"], "/")
        account_ids = (
            pa.concat_arrays([payers, payees]).dictionary_encode().indices.to_numpy()
        )
        is_funded = pc.or_(
            edges["from_source"].fill_null(False), pc.is_in(payers, reached_keys)
        )
        row_indices = _find_first_arrivals(
            *np.split(account_ids, 2), np.flatnonzero(is_funded)
        )
        yield edges.take(row_indices)
        reached_keys = pa.concat_arrays(
            [reached_keys, payees.take(row_indices)]
        ).unique()
        reached_keys = reached_keys.filter(
            pc.starts_with(reached_keys, edges["token"][-1].as_py())
        )


def _find_first_arrivals(
    payers: np.ndarray, payees: np.ndarray, frontier: np.ndarray
) -> np.ndarray:
    """Return the index of the first row to reach each account, starting from ``frontier`` rows.

    Paths only follow later rows. Each pass visits just the rows made newly reachable by an earlier
    arrival at their payer.
    """
    n = len(payers)
    payer_keys = np.sort(payers.astype(np.int64) * (n + 1) + np.arange(n))
    arrival = np.full(2 * n, n)
    while len(frontier):
        accounts = np.unique(payees[frontier]).astype(np.int64)
        ends = np.searchsorted(
            payer_keys, accounts * (n + 1) + arrival[accounts], "right"
        )
        np.minimum.at(arrival, payees[frontier], frontier)
        sizes = ends - np.searchsorted(
            payer_keys, accounts * (n + 1) + arrival[accounts], "right"
        )
        indices = np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())
        frontier = payer_keys[indices] % (n + 1)
    return arrival[arrival < n]
