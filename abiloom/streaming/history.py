"""Streaming state (seen rows or aggregates) kept in a partitioned table, not the state store.

Duplicates and join matches can arrive arbitrarily late, so no watermark could expire this state. On
shared storage it costs nothing while idle, and a batch reads and writes only affected partitions.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit, max_by, struct, zeroifnull
from pyspark.sql.types import StructType

from abiloom.common.folders import glob, make_dir
from abiloom.common.writing import batch_append_writer, clustered

RANGE_BLOCKS = 100_000
# Number of folders at one level that are compacted into one folder at the next.
FAN_IN = 8

_COMMIT_LOG_DIR = "_batches"


class _HistoryFolder(NamedTuple):
    batch: int
    level: int
    path: str


class History:
    """A state table with tiered compaction, stored as ``part=P/level=L/batch=N``.

    A batch adds a level-0 folder to each partition it has rows for. When a level would reach FAN_IN
    folders, they are compacted into one at the next level, cascading as needed. Read and write
    amplification therefore grow logarithmically with the number of batches. Folders superseded by
    compaction are no longer read; their owner may delete them.

    With ``keys``, which must determine the ``part``, rows are upserted by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        part: Column,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = make_dir(spark, folder)
        self.columns = schema.names
        self.part = part.cast("long").alias("part")
        self.keys = list(keys)
        self._schema = StructType(list(schema)).add("batch", "long")

    @classmethod
    def by_block(
        cls, spark: SparkSession, folder: str, schema: StructType
    ) -> "History":
        """Create a history partitioned by ``block_number`` range."""
        return cls(spark, folder, schema, expr(f"block_number DIV {RANGE_BLOCKS}"))

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        markers = glob(self.spark, self.folder, f"{_COMMIT_LOG_DIR}/*")
        last_batch_id = max(
            (int(marker.rpartition("/")[2]) for marker in markers), default=-1
        )
        active_folders = self.current("*", before=last_batch_id + 1)
        return self.latest(self.scan(self.spark, sum(active_folders.values(), [])))

    def current(
        self, part_pattern: str, before: int
    ) -> dict[int, list[_HistoryFolder]]:
        """Return the folders active just before batch ``before``, for each matching partition."""
        all_folders = []
        active_folders = defaultdict(list)
        for path in glob(
            self.spark, self.folder, f"part={part_pattern}/level=*/batch=*"
        ):
            part, level, batch = map(int, re.findall(r"=(-?\d+)", path)[-3:])
            all_folders.append((part, _HistoryFolder(batch, level, path)))
        for part, folder in sorted(all_folders, reverse=True):
            if folder.batch < before and all(
                folder.level >= f.level for f in active_folders[part]
            ):
                active_folders[part].append(folder)
        return active_folders

    def scan(self, spark: SparkSession, folders: Sequence[_HistoryFolder]) -> DataFrame:
        """Read the rows in the given folders, with the ``batch`` that wrote them."""
        reader = spark.read.schema(self._schema).option("basePath", self.folder)
        return reader.parquet(*[folder.path for folder in folders]).select(
            self._schema.names
        )

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest scanned row for each key, or all rows if the history has no keys."""
        if not self.keys:
            return df.select(self.columns)
        latest_row = max_by(struct(*self.columns), "batch").alias("row")
        return df.groupBy(self.keys).agg(latest_row).select("row.*")


class HistoryBatch:
    """Reads and writes a history for one batch, pruned to the partitions of the rows in ``near``.

    A replayed batch doesn't see the output of its first attempt.
    """

    def __init__(self, history: History, batch: int, near: DataFrame) -> None:
        self._history = history
        self._batch = batch
        self._near = near

    @cached_property
    def _touched(self) -> list:
        """One row per affected partition, with its min and max block number if available."""
        block_number = (
            col("block_number") if "block_number" in self._near.columns else lit(None)
        )
        block_ranges = self._near.groupBy(self._history.part).agg(
            F.min(block_number), F.max(block_number)
        )
        return block_ranges.collect() if self._batch else []

    @cached_property
    def _current(self) -> dict[int, list[_HistoryFolder]]:
        part_ids = ",".join(str(part) for part, *_ in self._touched)
        return self._history.current(f"{{{part_ids}}}", self._batch) if part_ids else {}

    def earlier(self) -> DataFrame:
        """Read rows from earlier batches for this batch's keys or, without keys, its block ranges."""
        history = self._history
        stored_df = history.scan(
            self._near.sparkSession, sum(self._current.values(), [])
        )
        if history.keys:
            keys_df = self._near.select(history.keys).distinct()
            return history.latest(stored_df.join(keys_df, history.keys, "semi"))
        range_filters = [
            f"block_number BETWEEN {low} AND {high}" for _, low, high in self._touched
        ]
        return history.latest(stored_df.filter(" OR ".join(range_filters) or "false"))

    def append(self, df: DataFrame) -> None:
        """Write the batch's rows, unless an earlier attempt has already committed them."""
        history, spark = self._history, df.sparkSession
        if glob(spark, history.folder, f"{_COMMIT_LOG_DIR}/{self._batch}"):
            return
        target_levels = {
            part: _count_levels_to_compact(folders)
            for part, folders in self._current.items()
        }
        folders_to_compact = [
            f
            for part in target_levels
            for f in self._current[part]
            if f.level < target_levels[part]
        ]
        df = df.select(history.columns)
        if folders_to_compact:
            batch_df = df.withColumn("batch", lit(self._batch))
            df = history.latest(
                history.scan(spark, folders_to_compact).unionByName(batch_df)
            )
        level = from_json(lit(json.dumps(target_levels)), "map<string, int>")[
            expr("string(part)")
        ]
        partitioned_df = clustered(df.select("*", history.part), "part")
        partitioned_df = partitioned_df.withColumn("level", zeroifnull(level))
        # Sort so that ``earlier`` can skip data using Parquet min/max statistics.
        sort_columns = history.keys or ["block_number"]
        batch_append_writer(
            partitioned_df, self._batch, ["part", "level"], sort_columns
        ).parquet(history.folder)
        make_dir(spark, f"{history.folder}/{_COMMIT_LOG_DIR}/{self._batch}")


def _count_levels_to_compact(folders: list[_HistoryFolder]) -> int:
    """Count the consecutive levels, from level 0, that fill up when one more folder is added."""
    levels = [folder.level for folder in folders]
    return next(level for level in count() if levels.count(level) < FAN_IN - 1)
