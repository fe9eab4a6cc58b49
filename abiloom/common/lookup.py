"""Skew-safe many-to-one joins against a lookup table of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, IntegralType, StringType, StructField

from abiloom.common.staging import materialize, run_with_metrics

BROADCAST_LIMIT_SETTING = "spark.abiloom.broadcastLimitBytes"
_DEFAULT_LIMIT = 64 << 20
_FIELD_OVERHEAD = 16
_MAX_HOT_KEYS = 100_000
# Minimum number and fraction of rows that must skip the shuffle to justify a second scan.
_MIN_SPARED_ROWS = 100_000
_MIN_SPARED_SHARE = 0.25


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a single lookup may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_LIMIT)))


class Lookup:
    """A lookup table with unique ``keys``, materialized and sized once for reuse across joins.

    Nothing larger than ``spark.abiloom.broadcastLimitBytes`` is broadcast. A join uses the first
    strategy that stays within this limit:

    1. broadcast the whole table;
    2. broadcast only the entries whose keys occur in the input;
    3. broadcast the entries for hot keys, and use a shuffle join for the rest.

    This prevents a high-volume contract's logs from being skewed into one task. When hot keys cover
    many rows, the third strategy scans the input twice and shuffles only the remaining rows, so
    the input must be deterministic. ``fits`` indicates whether the whole table is broadcast.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._limit = broadcast_limit(table.sparkSession)
        self._row_bytes = expr(
            " + ".join(_field_bytes(field) for field in table.schema)
        )
        self.table, self.fits = self._stored(table)

    def join(
        self,
        df: DataFrame,
        how: str = "left",
        tally: Callable[[], DataFrame] | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on its keys; ``how`` is left, inner, semi or anti.

        A table too large to broadcast requires row counts per key. To avoid an extra scan of
        ``df``, pass a ``tally`` callable that returns the keys with their counts in ``demand``.
        """
        if self.fits:
            return df.join(broadcast(self.table), self.keys, how)
        partial_counts = (
            tally() if tally else df.select(*self.keys, lit(1).alias("demand"))
        )
        key_counts = materialize(
            partial_counts.groupBy(self.keys).agg(F.sum("demand").alias("demand"))
        )
        entries, can_broadcast = self._stored(
            self.table.join(_disable_broadcast(key_counts), self.keys, "semi")
        )
        if can_broadcast:
            return df.join(broadcast(entries), self.keys, how)
        n_rows, hot_threshold = _get_total_and_hot_key_threshold(key_counts)
        hot_entries, n_hot_rows = self._hot_entries(
            key_counts.filter(col("demand") >= hot_threshold), entries
        )
        if n_hot_rows >= max(_MIN_SPARED_ROWS, _MIN_SPARED_SHARE * n_rows):
            joined = self._split_join(df, entries, hot_entries)
        else:
            joined = self._salted_join(df, entries, hot_entries)
        if how != "left":
            joined = joined.filter(isnull("_entry") == (how == "anti"))
        lookup_columns = (
            [] if how in ("semi", "anti") else self.table.drop(*self.keys).columns
        )
        input_columns = df.drop(*self.keys).columns
        return joined.select(
            *self.keys, *input_columns, *[f"_entry.{name}" for name in lookup_columns]
        )

    def _split_join(
        self, df: DataFrame, entries: DataFrame, hot_entries: DataFrame
    ) -> DataFrame:
        """Add ``_entry`` using a broadcast join for hot keys and a shuffle join for the rest."""
        hot_rows = df.join(broadcast(hot_entries), self._is_hot())
        hot_rows = hot_rows.drop(*hot_entries.drop("_hot_entry").columns)
        cold_rows = df.join(
            broadcast(hot_entries.drop("_hot_entry")), self._is_hot(), "anti"
        )
        cold_entries = entries.select(*self.keys, self._entry())
        cold_rows = cold_rows.join(_disable_broadcast(cold_entries), self.keys, "left")
        return cold_rows.unionByName(hot_rows.withColumnRenamed("_hot_entry", "_entry"))

    def _salted_join(
        self, df: DataFrame, entries: DataFrame, hot_entries: DataFrame
    ) -> DataFrame:
        """Add ``_entry`` in one scan, salting hot keys to spread their rows across partitions.

        Hot rows get their entry from the broadcast join; their salt never matches in the shuffle.
        """
        # Hash only integer columns: they distinguish most rows and let Spark prune wide columns.
        int_columns = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, IntegralType)
        ]
        hot_salt = shiftrightunsigned(F.hash(spark_partition_id(), *int_columns), 1)
        salt = when(col("_is_hot"), hot_salt).otherwise(-1)
        salted = df.join(broadcast(hot_entries), self._is_hot(), "left").withColumn(
            "_salt", salt
        )
        cold_entries = entries.select(
            *self.keys, explode(lit([-1])).alias("_salt"), self._entry()
        )
        joined = salted.join(
            _disable_broadcast(cold_entries), [*self.keys, "_salt"], "left"
        )
        return joined.withColumn("_entry", coalesce("_hot_entry", "_entry"))

    def _is_hot(self) -> list[Column]:
        return [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]

    def _entry(self) -> Column:
        return struct(*self.table.columns).alias("_entry")

    def _stored(self, entries: DataFrame) -> tuple[DataFrame, bool]:
        materialized, metrics = run_with_metrics(
            entries, materialize, total=F.sum(self._row_bytes)
        )
        return materialized, (metrics["total"] or 0) <= self._limit

    def _hot_entries(
        self, hot_key_counts: DataFrame, entries: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the hot keys that fit within the broadcast limit, and their total row count.

        Each key comes with its lookup entry, which is null for unmatched keys.
        """
        # The unpartitioned window is safe because there are at most _MAX_HOT_KEYS keys.
        frequency_window = Window.orderBy(desc("demand"), *self.keys)
        entries = entries.withColumn("_hot_entry", self._entry())
        hot_entries = materialize(
            hot_key_counts.join(_disable_broadcast(entries), self.keys, "left")
            .withColumn("bytes_so_far", F.sum(self._row_bytes).over(frequency_window))
            .filter(col("bytes_so_far") <= self._limit)
            .select(*self.keys, "_hot_entry", "demand")
        )
        aliased_keys = [col(key).alias(f"_hot_{key}") for key in self.keys]
        n_rows = hot_entries.agg(F.sum("demand")).first()[0] or 0
        return (
            hot_entries.select(*aliased_keys, "_hot_entry", lit(True).alias("_is_hot")),
            n_rows,
        )


def _get_total_and_hot_key_threshold(key_counts: DataFrame) -> tuple[int, int]:
    """Return the total row count and the lowest count reached by at most ``_MAX_HOT_KEYS`` keys.

    Only a histogram of the per-key counts is collected, which has fewer than sqrt(2n) buckets for
    n rows.
    """
    n_rows = n_keys = threshold = 0
    for rows_per_key, keys_in_bucket in sorted(
        key_counts.groupBy("demand").count().collect(), reverse=True
    ):
        n_rows = n_rows + rows_per_key * keys_in_bucket
        n_keys = n_keys + keys_in_bucket
        if n_keys > _MAX_HOT_KEYS:
            threshold = max(threshold, rows_per_key + 1)
    return n_rows, threshold


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark doesn't broadcast ``df`` based on a size estimate."""
    return df.hint("shuffle_merge")


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"{_FIELD_OVERHEAD}L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, AtomicType):
        return f"{_FIELD_OVERHEAD}L"
    json_sql = f"to_json(`{field.name}`, map('ignoreNullFields', 'false'))"
    return f"{_FIELD_OVERHEAD}L + coalesce(octet_length({json_sql}), 0)"
