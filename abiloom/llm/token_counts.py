"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so changes are applied as signed deltas: an insert adds a document's counts, a
delete subtracts them, and an update does both. The cost of a batch depends only on its own size and
that of the totals; unchanged documents are never re-read or re-tokenised.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    inline_outer,
    lit,
    octet_length,
    struct,
    zeroifnull,
)

from abiloom.common.folders import list_complete_folders
from abiloom.common.writing import overwrite_writer
from abiloom.llm.bpe import BytePairCodec, token_counts
from abiloom.llm.texts import text_or_empty

DIMENSIONS = ["source", "lang", "tokenizer"]
MEASURES = ["n_docs", "n_tokens", "n_bytes"]

_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long, n_bytes long"


def count_tokens(docs: DataFrame, codecs: Sequence[BytePairCodec]) -> DataFrame:
    """Return one row per document and tokenizer, with ``doc_id``, the dimensions and the measures.

    A null or empty text counts as a document with zero tokens. Input rows are not deduplicated.
    """
    count_structs = [
        struct(lit(version).alias("tokenizer"), n_tokens.alias("n_tokens"))
        for version, n_tokens in token_counts("text", codecs).items()
    ]
    doc_counts = docs.select(
        "doc_id",
        "source",
        "lang",
        lit(1).cast("long").alias("n_docs"),
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        array(*count_structs).alias("counts"),
    )
    # Use inline_outer: with inline, Spark tokenises every text again to check for an empty array.
    return doc_counts.select("*", inline_outer("counts")).select(
        "doc_id", *DIMENSIONS, *MEASURES
    )


def insert_changes(counts: DataFrame) -> DataFrame:
    """Build positive deltas for inserted documents from their ``count_tokens`` rows."""
    return counts.select(*DIMENSIONS, *MEASURES)


def delete_changes(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from the counts they were inserted with."""
    return insert_changes(counts).withColumns({name: -col(name) for name in MEASURES})


def update_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas that replace old counts with new ones. Source and language may also change."""
    return delete_changes(before).union(insert_changes(after))


class TokenTotals:
    """Token totals persisted in ``folder``. Concurrent writers are not supported.

    Each batch writes a new snapshot to its own subfolder, which readers ignore until it is complete.
    A failed batch therefore leaves the previous snapshot current and is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def commit(self, batch_id: int, *changes: DataFrame) -> bool:
        """Apply a batch of ``changes`` idempotently. Return False if it was already committed.

        Batch ids must increase, as they do in ``foreachBatch``. A null source or language forms its
        own group. Empty batches are allowed. Groups whose totals are all zero are dropped.
        """
        committed_ids = self.batches()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(f"batch {batch_id} comes after batch {committed_ids[-1]}")
        combined = reduce(DataFrame.unionByName, changes, self.read())
        totals = combined.groupBy(DIMENSIONS).agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in MEASURES]
        )
        nonzero_totals = totals.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
        overwrite_writer(nonzero_totals).parquet(f"{self._folder}/batch={batch_id}")
        return True

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        folders = list_complete_folders(self._spark, self._folder, "batch=*")
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def read(self) -> DataFrame:
        """Read the latest committed totals, or an empty DataFrame if nothing is committed yet."""
        latest_paths = [
            f"{self._folder}/batch={batch_id}" for batch_id in self.batches()[-1:]
        ]
        return self._spark.read.schema(_SCHEMA).parquet(*latest_paths)

    def rollup(self) -> DataFrame:
        """Return the totals plus per-tokenizer subtotals over all sources, all languages and both.

        ``all_sources`` and ``all_langs`` distinguish subtotal rows from a null source or language.
        """
        grouping_sets = [["source", "lang"], ["source"], ["lang"], []]
        grouped = self.read().groupingSets(
            [[*g, "tokenizer"] for g in grouping_sets], *DIMENSIONS
        )
        return grouped.agg(
            *[F.sum(name).alias(name) for name in MEASURES],
            (grouping("source") == 1).alias("all_sources"),
            (grouping("lang") == 1).alias("all_langs"),
        )
