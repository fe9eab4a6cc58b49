"""Cluster senders by activity volume and breadth, from one-off users to bots."""

import json
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    inline,
    lit,
    log1p,
    lower,
    min_by,
)

from abiloom.common.staging import materialize
from abiloom.functions.times import parse_timestamp, utc_date
from abiloom.operators.logs import attach_sender
from abiloom.schema import CHAIN_ORDER

COUNT_COLUMNS = ("n_transactions", "n_days", "n_logs", "n_contracts")
_N_RESTARTS = 10
# A restart has converged when an iteration reduces its cost by less than this fraction.
_TOLERANCE = 0.005

# Maps each restart ID to its centroids.
Centroids = dict[int, list[list[float]]]


def sender_profiles(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Count transactions, active UTC days, logs and distinct emitting contracts per ``sender``."""
    transaction_counts = transactions.groupBy(col("from_address").alias("sender")).agg(
        count("*").alias("n_transactions"),
        count_distinct(utc_date(parse_timestamp("block_timestamp"))).alias("n_days"),
    )
    logs = logs.select(
        *CHAIN_ORDER, "transaction_hash", lower("address").alias("address")
    )
    log_counts = (
        attach_sender(logs.distinct(), transactions)
        .groupBy(col("msg_sender").alias("sender"))
        .agg(count("*").alias("n_logs"), count_distinct("address").alias("n_contracts"))
    )
    return transaction_counts.join(log_counts, "sender", "left").fillna(0)


def segment_senders(profiles: DataFrame, k: int = 8) -> DataFrame:
    """Add a ``segment`` column from k-means on ln(1 + count), numbered from least to most active.

    Multiple restarts are initialized with k-means++ and fitted together. Each iteration is a single
    aggregation over all points, and only the centroids are collected to the driver. Sampling is
    hash-based and sums are exact, so the result is independent of partitioning.
    """
    profiles = materialize(
        profiles.withColumn("point", array(*map(log1p, COUNT_COLUMNS)))
    )
    points = materialize(profiles.groupBy("point").agg(count("*").alias("weight")))
    restarts = _init_centroids(points, k)
    centroids = (
        sorted(_fit_best_centroids(points, restarts), key=sum) if restarts[0] else []
    )
    return _assign_segments(profiles, {0: centroids}).drop("point", "start", "distance")


def _init_centroids(points: DataFrame, k: int) -> Centroids:
    """Sample each centroid with probability proportional to weight times squared distance.

    Each point gets an exponentially distributed sampling key with that rate, and the point with
    the smallest key is selected.
    """
    restarts = {restart_id: [] for restart_id in range(_N_RESTARTS)}
    for step in range(k):
        uniform_sql = (
            f"(shiftrightunsigned(xxhash64(start, {step}, point), 12) + 0.5D) / {2**52}"
        )
        sample_key_sql = f"-ln({uniform_sql}) / (weight * coalesce(distance, 1))"
        candidates = (
            _assign_segments(points, restarts)
            .filter("NOT distance <=> 0")
            .groupBy("start")
        )
        for restart_id, point in candidates.agg(
            min_by("point", expr(sample_key_sql))
        ).collect():
            restarts[restart_id].append(point)
    return restarts


def _fit_best_centroids(points: DataFrame, restarts: Centroids) -> list[list[float]]:
    """Run Lloyd's algorithm for each restart and return the centroids with the lowest cost.

    A restart stops once it converges or would produce an empty cluster.
    """

    def weighted_sum(value: str) -> str:
        return f"double(sum(weight * CAST({value} AS decimal(16, 12))))"

    means = [
        f"{weighted_sum(f'point[{axis}]')} / sum(weight)"
        for axis in range(len(COUNT_COLUMNS))
    ]
    aggs = expr(f"array({', '.join(means)}) AS mean"), expr(
        f"{weighted_sum('distance')} AS cost"
    )
    best_fits = dict.fromkeys(restarts, (math.inf, []))
    while restarts:
        rows = sorted(
            _assign_segments(points, restarts)
            .groupBy("start", "segment")
            .agg(*aggs)
            .collect()
        )
        evaluated, restarts = restarts, {}
        for restart_id, centroids in evaluated.items():
            segments = [row for row in rows if row.start == restart_id]
            cost = sum(segment.cost for segment in segments)
            if (
                len(segments) == len(centroids)
                and cost < (1 - _TOLERANCE) * best_fits[restart_id][0]
            ):
                best_fits[restart_id], restarts[restart_id] = (cost, centroids), [
                    row.mean for row in segments
                ]
    return min(best_fits.values())[1]


def _assign_segments(points: DataFrame, restarts: Centroids) -> DataFrame:
    """Return one row per point and restart, with the nearest ``segment`` and squared ``distance``."""
    restarts_json = json.dumps(
        [
            {"start": restart_id, "centres": centroids}
            for restart_id, centroids in restarts.items()
        ]
    )
    restarts_col = from_json(
        lit(restarts_json), "array<struct<start: int, centres: array<array<double>>>>"
    )
    distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(COUNT_COLUMNS))
    )
    distances = expr(f"transform(centres, centre -> {distance_sql})")
    with_distances = points.select("*", inline(restarts_col)).withColumn(
        "distances", distances
    )
    return with_distances.selectExpr(
        *points.columns,
        "start",
        "array_min(distances) AS distance",
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )
