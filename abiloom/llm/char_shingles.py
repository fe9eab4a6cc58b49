"""MinHash LSH buckets and set differences of character shingles, using DataFrame operations.

Spark interprets higher-order functions such as ``transform`` element by element, and exploding to
one row per shingle is also expensive. Each row therefore holds a run of consecutive shingles as
separate columns, which lets Spark use code generation.
"""

import hashlib
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    col,
    concat,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from abiloom.common.tuning import settings

_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(32)]
# Every permutation reads a whole run, so signatures use shorter runs with two hashes per column.
_SIGNATURE_COLUMNS = _SHINGLE_COLUMNS[:16]
_PACKED_HASH_PAIRS = {
    high: f"shiftleft({high}, 32) | {low}"
    for high, low in batched(_SIGNATURE_COLUMNS, 2)
}
_CHAR_BYTES = 4
# Sentinel value. A collision with it is as unlikely as one between two shingle fingerprints.
_SEPARATOR = 2**63 - 1
# Bound below which ten of a line's shingle hashes are expected to fall in each permutation.
_HASH_BOUND_SQL = (
    f"coalesce(int(pow(2, 32) * (10 / (last DIV {_CHAR_BYTES} + 1) - 0.5D)), 0)"
)


def band_buckets(
    lines: DataFrame, n: int, bands: int, rows_per_band: int, quick: bool = False
) -> DataFrame:
    """Replace ``line`` with ``buckets``, one hash per band of the line's MinHash signature.

    The other columns must form a unique key. Input already partitioned by them is not shuffled.

    ``quick`` initializes each minimum to a low bound, so few comparisons update it. The buckets are
    the same, or null if any minimum is not below the bound, as happens with repetitive lines.
    """
    keys = lines.drop("line").columns
    minhash_cols = [f"least_{seed}" for seed in range(bands * rows_per_band)]
    # The permutations multiply modulo 2 ** 32, which ANSI mode would report as an overflow.
    with settings(lines.sparkSession, {"spark.sql.ansi.enabled": False}):
        runs = _hash_shingle_runs(lines, n, "crc32", _SIGNATURE_COLUMNS)
        runs = runs.withColumns(
            {name: expr(sql) for name, sql in _PACKED_HASH_PAIRS.items()}
        )
        runs = runs.withColumn(
            "bound", expr(_HASH_BOUND_SQL) if quick else lit(2**31 - 1)
        )
        minhashes = [
            _min_hash(seed).alias(name) for seed, name in enumerate(minhash_cols)
        ]
        signatures = runs.groupBy(*keys, "bound").agg(*minhashes)
    buckets = array(
        [xxhash64(lit(band), *minhash_cols[band::bands]) for band in range(bands)]
    )
    if quick:
        buckets = when(array_max(array(minhash_cols)) < col("bound"), buckets)
    return signatures.select(*keys, buckets.alias("buckets"))


def compare_shingle_sets(pairs: DataFrame, n: int) -> DataFrame:
    """Compare the shingles of ``line`` and ``pivot_line``. Other columns must form a unique key.

    Returns the distinct shingle counts, ``size`` and ``pivot_size``, and ``difference``, the
    symmetric difference of the two sets as 64-bit fingerprints.
    """
    keys = pairs.drop("line", "pivot_line").columns
    sides = posexplode(array("line", "pivot_line")).alias("side", "line")
    runs = _hash_shingle_runs(
        pairs.repartition(*keys).select(*keys, sides), n, "xxhash64", _SHINGLE_COLUMNS
    )
    runs = runs.select(*keys, "side", array(_SHINGLE_COLUMNS).alias("run"))
    shingles = runs.groupBy(keys).agg(
        expr("flatten(collect_list(IF(side = 0, run, NULL))) AS ours"),
        expr("flatten(collect_list(IF(side = 1, run, NULL))) AS theirs"),
    )
    # One array_distinct yields the line's shingles and, after the separator, the pivot-only ones.
    merged = shingles.select(
        *keys,
        expr(f"array_distinct(concat(ours, array({_SEPARATOR}L), theirs)) AS either"),
        array_except("ours", "theirs").alias("added"),
    ).withColumn("size", array_position("either", _SEPARATOR) - 1)
    pivot_only = expr("slice(either, int(size) + 2, size(either))")
    return merged.select(
        *keys,
        "size",
        expr("size(either) - 1L - size(added) AS pivot_size"),
        concat("added", pivot_only).alias("difference"),
    )


def _hash_shingle_runs(
    lines: DataFrame, n: int, hash_function: str, run_cols: list[str]
) -> DataFrame:
    """Explode each ``line`` into one row per run, hashing each shingle with ``hash_function``.

    The final shingle starts at byte ``last`` and is repeated to pad the final run. A line shorter
    than ``n`` characters is a single shingle.
    """
    keys = lines.drop("line").columns
    shingle_bytes = n * _CHAR_BYTES
    # UTF-32 is fixed-width; in UTF-8, locating each shingle would mean scanning from the start of
    # the line. A non-nullable value avoids a null check per multiplication in the generated code.
    encoded = lines.select(
        *keys, expr("coalesce(encode(line, 'UTF-32'), X'') AS chars")
    )
    bounded = encoded.withColumn(
        "last", expr(f"greatest(length(chars) - {shingle_bytes}, 0) + 1")
    )
    run_starts = expr(f"explode(sequence(1, last, {len(run_cols) * _CHAR_BYTES}))")
    hash_exprs = [
        f"{hash_function}(substring(chars, least(start + {i * _CHAR_BYTES}, last), {shingle_bytes})) {name}"
        for i, name in enumerate(run_cols)
    ]
    return bounded.withColumn("start", run_starts).select(
        *keys, "last", *map(expr, hash_exprs)
    )


def _min_hash(seed: int) -> Column:
    """Return the minimum hash over a group of runs, under the permutation derived from ``seed``."""
    multiplier = (
        int.from_bytes(hashlib.sha256(str(seed).encode()).digest()[:4]) >> 1 | 1
    )
    halves = [
        half
        for name in _PACKED_HASH_PAIRS
        for half in (name, f"shiftright({name}, 32)")
    ]
    products = ", ".join(f"int({half}) * {multiplier}" for half in halves)
    return expr(f"min(least(bound, {products}))")
