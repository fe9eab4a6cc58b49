"""Mix sources to target weights by upsampling and downsampling their documents.

Per-source word counts determine each source's target size and sampling rate. A document is emitted
``floor(rate)`` times, plus once more if a hash of its id is below the rate's fractional part.
Documents are never shuffled by source, so a dominant source causes no partition skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from abiloom.common.lookup import Lookup
from abiloom.common.staging import run_with_metrics, save_step
from abiloom.llm.texts import null_safe_join_key, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# monotonically_increasing_id() stores the row number within a partition in its low bits.
_ROW_NUMBER_BITS = 33


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(text), lit(_WORD_PATTERN)).cast("long")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    order = asc_nulls_last("source")
    sources = (
        docs.select("source")
        .distinct()
        .repartitionByRange(order)
        .sortWithinPartitions(order)
    )
    row_index = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    sources = save_step(
        sources.withColumns({"part": spark_partition_id(), "place": row_index})
    )
    # One row per partition, so the window and the broadcast don't grow with the number of sources.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        sources.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    cycle_index = ((col("earlier") + col("place")) % len(cycle)).cast("int")
    weight = lit([float(weight) for weight in cycle])[cycle_index]
    return sources.join(broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


class SourceMix:
    """Resample ``docs`` by their ``source`` column to match ``weights`` (``source``, ``weight``).

    A budget of ``budget`` times the corpus word count is allocated to sources by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed to
    the other sources by weight.

    Extra copies are sampled independently, so a source with few documents can miss its target by a
    wide margin. Each source therefore tries ``draws`` seeds and uses the one closest to its target.
    Sampling depends only on ids and ``seed``, not on partitioning or retries.

    Null is treated as a regular source. A source with no weight or no words gets no copies, and
    duplicate weights for a source are summed. Empty or null text has size 0. Rows with duplicate or
    null ids are all counted and share the same random value. Empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
        draws: int = 16,
    ) -> None:
        self._docs, self._seed = docs, seed
        source_key = null_safe_join_key("source").alias("source_key")
        doc_sizes = docs.select(
            "doc_id", "source", source_key, word_count().alias("size")
        )
        self._sized, metrics = run_with_metrics(
            doc_sizes, save_step, words=F.sum("size")
        )
        source_sizes = self._sized.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        weights = weights.groupBy(source_key).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = save_step(
            source_sizes.join(weights.filter("weight > 0"), "source_key", "left")
        )
        target = _allocate_word_budget(
            sources, budget * (metrics["words"] or 0), max_repeats
        )
        rates = sources.withColumn("target", target).withColumn(
            "rate", zeroifnull(try_divide("target", "source_size"))
        )
        self._rates = Lookup(self._with_nearest_draw(rates, draws), ["source_key"])

    def decisions(self) -> DataFrame:
        """Return one row per document with its ``copies`` and sampled word count (``taken``)."""
        return (
            self._rates.join(self._sized)
            .withColumn("copies", self._copies("doc_id", col("draw")))
            .withColumn("taken", col("copies") * col("size"))
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "rate",
                "copies",
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus: each row of ``docs`` once per copy, with all columns."""
        rows = self._docs.select(
            struct("*").alias("row"), null_safe_join_key("source").alias("source_key")
        )
        copies = array_repeat(
            lit(0), self._copies("row.doc_id", col("draw")).cast("int")
        )
        return self._rates.join(rows).select("row", explode(copies)).select("row.*")

    def _copies(self, id_col: str, draw: Column) -> Column:
        id_hash = xxhash64(lit(self._seed), draw.cast("long"), id_col)
        has_extra_copy = (
            shiftrightunsigned(id_hash, 11) / float(1 << 53) < col("rate") % 1
        )
        return floor("rate") + has_extra_copy.cast("long")

    def _with_nearest_draw(self, rates: DataFrame, draws: int) -> DataFrame:
        word_totals = [
            F.sum(self._copies("doc_id", lit(n)) * col("size")) for n in range(draws)
        ]
        errors = array(*[F.abs(total - col("target")) for total in word_totals]).alias(
            "misses"
        )
        docs_with_rates = Lookup(rates, ["source_key"]).join(self._sized)
        return (
            docs_with_rates.groupBy("source_key", "source_size", "target", "rate")
            .agg(errors)
            .withColumn("draw", array_position("misses", array_min("misses")) - 1)
            .drop("misses")
        )


def _allocate_word_budget(
    sources: DataFrame, word_budget: float, max_repeats: int
) -> Column:
    """Allocate ``word_budget`` by weight, iteratively capping sources until none exceeds its cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    scale, prev_n_capped = 0.0, None
    while scale < math.inf:
        is_capped = cap <= weight * scale
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped:
            break
        prev_n_capped = n_capped
        scale = (
            max(scale, (word_budget - (capped_words or 0)) / uncapped_weight)
            if uncapped_weight
            else math.inf
        )
    return when(isnull(weight), 0.0).otherwise(least(cap, weight * scale))
