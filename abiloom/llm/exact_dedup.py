"""Sort-based exact deduplication.

Normalised texts are range-partitioned on sampled split keys, Spark's external sort makes equal
texts adjacent, and each row is compared in full with the previous one. Equality never relies on a
hash.

A split key holds only a text's prefix and length, so the sample stays small regardless of text
size. A skewed key, with more bytes than one task should process, is salted by id into slices. The
rows kept from each slice are then deduplicated in a second, much smaller sort.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    isnotnull,
    isnull,
    lag,
    left,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    translate,
    when,
    xxhash64,
)

from abiloom.common.staging import save_step
from abiloom.llm.texts import text_or_empty

KeepPolicy = Literal["smallest", "largest"]

_KEEP_ORDERING = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_SPLIT_KEY_COLUMNS = ["lead", "length"]
_PREFIX_CHARS = 32
_ROW_BYTES = 64
_MIN_SLICE_BYTES = 64 << 10
_MAX_SLICE_BYTES = 32 << 20
# Caps the broadcast size. Any key beyond this limit holds less than 1/100,000 of the total bytes.
_MAX_SLICED_KEYS = 100_000


def normalize_text(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, lowercasing only the ASCII letters A-Z."""
    text = text_or_empty(text)
    is_ascii = length(text) == octet_length(text)
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(lowered).cast("binary")


def exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Group documents by normalised text and select one to keep from each group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. ``keep`` selects the smallest or largest id, and null ids rank last. Null and
    empty texts form one group. Repeated rows each count toward ``group_size``, but at most one is
    kept. Empty input gives empty output.
    """
    marked = _deduplicate_within_slices(docs.select("doc_id", "text"), keep)
    is_sliced = isnotnull("slice")
    marked = save_step(
        marked.select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            sha2("content", 256).alias("text_sha256"),
            "slice",
            when(is_sliced & col("kept"), col("row")).alias("row"),
        )
    )
    join_keys = ["text_sha256", "slice"]
    merged = _merge_slices(marked.filter(is_sliced & col("kept")), keep)
    sliced = (
        marked.filter(is_sliced)
        .select("doc_id", *join_keys, col("kept").alias("heads_slice"))
        .join(merged.select(*join_keys, "keep_id", "group_size", "kept"), join_keys)
        .withColumn("kept", col("kept") & col("heads_slice"))
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    return marked.filter(~is_sliced).select(columns).union(sliced.select(columns))


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their original columns."""
    deduped = save_step(
        _deduplicate_within_slices(docs, keep)
        .filter("kept")
        .select("row", "slice", "group_size")
    )
    merged = _merge_slices(deduped.filter(isnotnull("slice")), keep).filter("kept")
    return deduped.filter(isnull("slice")).select("row.*").union(merged.select("row.*"))


def _deduplicate_within_slices(docs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Mark duplicates within each slice (first sort). ``slice`` is null for unsalted keys."""
    df = _with_split_key(docs.select(struct("*").alias("row")))
    df = df.join(
        broadcast(_find_skewed_keys(df)), _SPLIT_KEY_COLUMNS, "left"
    ).withColumns(
        {
            "slice": pmod(xxhash64("row.doc_id"), "slices"),
            "group_size": lit(1).cast("long"),
        }
    )
    return _mark_duplicates(df, [*_SPLIT_KEY_COLUMNS, "slice"], keep)


def _merge_slices(df: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Mark duplicates across slices (second sort).

    A content hash spreads distinct texts with the same prefix and length across partitions.
    """
    df = _with_split_key(df).withColumn("spread", xxhash64(normalize_text("row.text")))
    return _mark_duplicates(df, [*_SPLIT_KEY_COLUMNS, "spread"], keep)


def _mark_duplicates(df: DataFrame, keys: list[str], keep: KeepPolicy) -> DataFrame:
    """Sort by ``keys`` and content, mark each group's first row as kept and sum ``group_size``."""
    keep_order = [_KEEP_ORDERING[keep]("doc_id"), "spelling"]
    prev_content = lag("content").over(
        Window.partitionBy(*keys).orderBy("content", *keep_order)
    )
    window = Window.partitionBy(*keys, "content").orderBy(*keep_order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sort_cols = {
        "doc_id": col("row.doc_id"),
        "content": normalize_text("row.text"),
        "spelling": xxhash64("row.text"),
    }
    return (
        df.repartitionByRange(*keys)
        .withColumns(sort_cols)
        .withColumn("kept", ~col("content").eqNullSafe(prev_content))
        .withColumns(
            {
                "keep_id": first("doc_id").over(window),
                "group_size": F.sum("group_size").over(window),
            }
        )
    )


def _with_split_key(df: DataFrame) -> DataFrame:
    text = text_or_empty("row.text")
    prefix = normalize_text(left(text, lit(_PREFIX_CHARS)))
    return df.withColumns({"lead": prefix, "length": octet_length(text).cast("long")})


def _find_skewed_keys(df: DataFrame) -> DataFrame:
    """Return the split keys that would overload a task, with the number of ``slices`` for each."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_bytes = F.sum(col("length") + _ROW_BYTES).alias("bytes")
    key_stats = save_step(
        df.groupBy(_SPLIT_KEY_COLUMNS).agg(key_bytes, count("*").alias("rows"))
    )
    total_bytes = key_stats.agg(F.sum("bytes")).first()[0] or 0
    slice_bytes = min(
        max(total_bytes // (4 * n_partitions), _MIN_SLICE_BYTES), _MAX_SLICE_BYTES
    )
    skewed = key_stats.filter((col("bytes") > slice_bytes) & (col("rows") > 1))
    top_skewed = skewed.orderBy(desc("bytes"), *_SPLIT_KEY_COLUMNS).limit(
        _MAX_SLICED_KEYS
    )
    return top_skewed.select(
        *_SPLIT_KEY_COLUMNS, ceil(col("bytes") / slice_bytes).alias("slices")
    )
