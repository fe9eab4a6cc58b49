"""Exact and near-duplicate line removal for a text corpus.

1. Compute a MinHash signature of each distinct line's character shingles, split into LSH bands.
2. Bucket the lines that match in a band, and pick each bucket's most frequent line as its pivot.
3. Compare every line exactly with its pivots, and merge the similar pairs with union-find.
4. Compare each line that is not yet in its pivot's component with the other lines in the bucket.
   Their small set differences from the pivot give their exact similarity, so no text is needed.
5. Keep only the first line, in corpus order, of each connected component.

Every step is a DataFrame operation, so the executors run no Python.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import save_step
from abiloom.common.tuning import settings
from abiloom.llm import char_shingles
from abiloom.llm.texts import text_or_empty
from abiloom.llm.union_find import find_roots, union_find

_DOCUMENT_KEY = ["doc_rank", "text_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
_WHITESPACE = " \t\r"
_LINES_PER_SLICE = 256
_TWO_LEVEL_AGG_SETTING = "spark.sql.codegen.aggregate.map.twolevel.enabled"
_STEP_SETTINGS = {
    # Every step is materialized, so its shuffle files can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # The steps hold mostly hashes, which don't benefit from Parquet dictionary encoding.
    "parquet.enable.dictionary": False,
    # Most steps are small, and each task adds a file and each executor must compile the code.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4m",
    # Use a shuffled hash join, which avoids sorting, when one side's partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Except when computing signatures, most groups have one row, so the extra hash map is overhead.
    _TWO_LEVEL_AGG_SETTING: False,
}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Two lines are duplicates if the Jaccard similarity of their sets of ``shingle_chars``-character
    shingles is at least ``threshold``. A shorter line is a single shingle, and leading and trailing
    whitespace is ignored. With the defaults, recall is about 99.8% for pairs at the threshold, and
    higher above it.
    """

    shingle_chars: int = 10
    threshold: float = 0.8
    bands: int = 12
    rows_per_band: int = 4


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Keep the first line, by ``doc_id`` and position, of each connected component of duplicates.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``
    and ``removed``, the zero-based indices of the removed lines.

    Blank lines are always kept. A null or empty text has no lines and is returned empty. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result.
    """
    with settings(docs.sparkSession, _STEP_SETTINGS):
        return _remove_lines(
            docs, _find_duplicate_lines(_explode_lines(docs), similarity)
        )


def _find_duplicate_lines(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the ``removed`` line numbers for each document that has lines to remove."""
    signatures = _compute_signatures(lines, similarity)
    candidate_pairs = _find_candidate_pairs(signatures)
    candidate_keys = (
        signatures.filter("copies > 1")
        .select("key")
        .union(candidate_pairs.select(explode(array("key", "pivot_key"))))
        .distinct()
    )
    candidates = save_step(Lookup(candidate_keys, ["key"]).join(lines, "semi"))
    # Identify lines by their text from here on, so hash collisions aren't treated as duplicates.
    nodes = candidates.groupBy("key", "line").agg(
        F.min(struct(*_LINE_POSITION_KEY)).alias("first")
    )
    nodes = save_step(nodes.withColumn("node", monotonically_increasing_id()))
    roots = _find_components(
        _compare_with_pivots(candidate_pairs, nodes, similarity), similarity.threshold
    )
    components = find_roots(nodes.select("node", "first"), "node", roots).groupBy(
        "node"
    )
    first_occurrences = components.agg(F.min("first").alias("first")).select("first.*")
    duplicates = (
        candidates.select(_LINE_POSITION_KEY)
        .join(first_occurrences, _LINE_POSITION_KEY, "anti")
        .groupBy(_DOCUMENT_KEY)
    )
    return duplicates.agg(sort_array(collect_set("line_no")).alias("removed"))


def _split(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select(
        "doc_id",
        coalesce("doc_id", lit(2**63 - 1)).alias("doc_rank"),
        xxhash64(text).alias("text_hash"),
        when(text != "", split(text, "\n")).otherwise(array()).alias("lines"),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = _split(docs).select(
        *_DOCUMENT_KEY, posexplode_outer("lines").alias("line_no", "line")
    )
    # Spark scans the whole line to trim it, so only trim the lines that need it.
    line = col("line")
    needs_trim = reduce(
        or_, [line.startswith(char) | line.endswith(char) for char in _WHITESPACE]
    )
    lines = lines.withColumn(
        "line", when(needs_trim, btrim(line, lit(_WHITESPACE))).otherwise(line)
    )
    return lines.filter(line != "").withColumn("key", xxhash64(line))


def _compute_signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's ``key``, number of ``copies`` and ``buckets`` (one per band)."""
    lsh_params = similarity.shingle_chars, similarity.bands, similarity.rows_per_band
    band_cols = [f"band_{band}" for band in range(similarity.bands)]

    def materialize_line_buckets(lines: DataFrame, quick: bool) -> DataFrame:
        copies = count("*").alias("copies")
        text = first("line").alias("line")
        distinct_lines = lines.groupBy("key").agg(copies, text)
        # Scalar columns are much faster to write and read than an array column.
        buckets = [
            get("buckets", band).alias(name) for band, name in enumerate(band_cols)
        ]
        banded = char_shingles.band_buckets(distinct_lines, *lsh_params, quick)
        with settings(lines.sparkSession, {_TWO_LEVEL_AGG_SETTING: True}):
            return save_step(banded.select("key", "copies", *buckets))

    fast_pass = materialize_line_buckets(lines, quick=True)
    missing_keys = Lookup(fast_pass.filter(isnull(band_cols[0])).select("key"), ["key"])
    fallback_pass = materialize_line_buckets(
        missing_keys.join(lines, "semi"), quick=False
    )
    signatures = fast_pass.filter(isnotnull(band_cols[0])).unionByName(fallback_pass)
    return signatures.select("key", "copies", array(band_cols).alias("buckets"))


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return (``key``, ``pivot_key``) pairs with a bitmask of the ``buckets`` they share."""
    banded = signatures.select("key", "copies", explode("buckets").alias("bucket"))
    shared_buckets = (
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = save_step(Lookup(shared_buckets, ["bucket"]).join(banded, "semi"))
    # The most frequent line is likely the original that the others were derived from.
    pivot = max_by("key", struct("copies", "key")).alias("pivot_key")
    with_pivot = members.join(members.groupBy("bucket").agg(pivot), "bucket")
    bucket_mask = expr("bit_or(shiftleft(1L, int(bucket & 63))) AS buckets")
    return save_step(
        with_pivot.filter("key != pivot_key")
        .groupBy("key", "pivot_key")
        .agg(bucket_mask)
    )


def _compare_with_pivots(
    candidate_pairs: DataFrame, nodes: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the shingle counts and symmetric difference of each ``node`` and ``pivot`` pair.

    All shingles of both lines are compared, each by its 64-bit fingerprint.
    """
    pivots = nodes.select("key", "line", "node").toDF(
        "pivot_key", "pivot_line", "pivot"
    )
    pairs = candidate_pairs.join(nodes, "key").join(pivots, "pivot_key")
    pairs = pairs.select("node", "pivot", "buckets", "line", "pivot_line")
    return save_step(
        char_shingles.compare_shingle_sets(pairs, similarity.shingle_chars)
    )


def _is_similar(total_size: Column, diff_size: Column, threshold: float) -> Column:
    """Test the Jaccard threshold, given two sets' total size and symmetric difference size."""
    max_ratio = Fraction((1 - threshold) / (1 + threshold)).limit_denominator()
    return (
        diff_size.cast("long") * max_ratio.denominator
        <= total_size.cast("long") * max_ratio.numerator
    )


def _find_components(comparisons: DataFrame, threshold: float) -> DataFrame:
    """Return the union-find roots after merging every similar pair that shares a bucket."""
    matches_pivot = _is_similar(
        col("size") + col("pivot_size"), size("difference"), threshold
    )
    roots = union_find(
        comparisons.filter(matches_pivot).selectExpr("node AS one", "pivot AS other")
    )

    pair_roots = comparisons.selectExpr(
        "node", "pivot", "node AS own", "pivot AS centre"
    )
    pair_roots = find_roots(find_roots(pair_roots, "own", roots), "centre", roots)
    pair_roots = save_step(
        pair_roots.withColumn("apart", expr("own != centre")).drop("centre")
    )
    # Skip pivots whose lines are already in one component, including pivots with a single line.
    spans_components = F.min("own") < F.max("own")
    # Salt each pivot's lines into slices, so that a skewed pivot isn't handled by a single task.
    n_slices = when(spans_components, ceil(count("*") / _LINES_PER_SLICE)).alias(
        "slices"
    )
    unresolved = pair_roots.join(
        pair_roots.groupBy("pivot").agg(n_slices).dropna(), "pivot"
    )
    members = Lookup(unresolved, ["node", "pivot"]).join(comparisons, "inner")
    left = members.filter("apart").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    right = members.withColumn("slice", pmod(xxhash64("node"), "slices"))
    pairs = left.alias("one").join(right.alias("other"), ["pivot", "slice"])

    total_size = col("one.size") + col("other.size")
    left_diff_size = size("one.difference")
    right_diff_size = size("other.difference")
    overlap_size = size(array_intersect("one.difference", "other.difference"))
    edges = pairs.filter(
        expr(
            "one.buckets & other.buckets != 0 AND (NOT other.apart OR one.own < other.own)"
        )
        & _is_similar(total_size, F.abs(left_diff_size - right_diff_size), threshold)
        & _is_similar(
            total_size, left_diff_size + right_diff_size - 2 * overlap_size, threshold
        )
    )
    return union_find(edges.selectExpr("one.own AS one", "other.own AS other"), roots)


def _remove_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Rebuild each document's text without its ``removed`` lines."""
    joined = Lookup(removed, _DOCUMENT_KEY).join(_split(docs))
    kept_lines_sql = (
        "transform(array_except(sequence(0, size(lines)), removed), n -> get(lines, n))"
    )
    return joined.withColumn("removed", coalesce("removed", array())).select(
        "doc_id",
        concat_ws("\n", expr(kept_lines_sql)).alias("text"),
        size("lines").cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        "removed",
    )
