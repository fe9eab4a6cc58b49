"""A versioned Parquet table with unique keys that supports upserts during concurrent reads."""

import re
from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from abiloom.common.folders import list_complete_folders, file_size
from abiloom.common.lookup import Lookup, broadcast_limit
from abiloom.common.writing import overwrite_writer, save_table

# Approximate ratio of in-memory size to Parquet size.
_SIZE_EXPANSION_FACTOR = 8


class Version(NamedTuple):
    """A committed write: either a full snapshot or a delta of changed rows.

    ``n_batches`` is the number of streaming batches applied to the table as of this version.
    """

    number: int
    is_snapshot: bool
    n_batches: int
    folder: str

    @classmethod
    def of(cls, folder: str) -> "Version":
        """Parse a version from its folder name."""
        number, kind, n_batches = re.search(
            r"(\d+)-([a-z]+)(?:-(\d+))?$", folder
        ).groups()
        return cls(int(number), kind == "snapshot", int(n_batches or 0), folder)


class KeyedTable:
    """A merge-on-read table stored as numbered Parquet folders, each a snapshot or a delta.

    A folder becomes visible once Spark has committed its write, and is immutable afterwards. An
    interrupted write therefore leaves the previous version readable, and an upsert writes only its
    own rows. After ``max_changes`` upserts, the next one compacts the table into a snapshot, which
    keeps reads simple. Only one writer at a time is supported. Folders older than the latest
    snapshot are no longer read and may be deleted by the table's owner.

    A table that was never written reads as empty if ``schema`` is given, and raises otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
        max_changes: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_changes = max_changes
        self._schema = schema

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        folders = list_complete_folders(
            self.spark, self.path, "[0-9]*-{snapshot,changes}*"
        )
        return [Version.of(folder) for folder in folders]

    def has_batch(self, batch: int) -> bool:
        """Return whether this streaming batch has already been applied to the table."""
        return any(batch < version.n_batches for version in self.versions())

    def read(self) -> DataFrame:
        """Read the current rows. The snapshot is shuffled only if very many of its rows changed."""
        active_versions = self._current()
        snapshot = self._scan(active_versions[:1])
        delta_versions = active_versions[1:]
        if not delta_versions:
            return snapshot
        latest_changes = self._latest(delta_versions)
        all_changes = self._scan(delta_versions)
        cumulative_sizes = accumulate(
            file_size(self.spark, file) for file in all_changes.inputFiles()
        )
        max_broadcast_bytes = broadcast_limit(self.spark) // _SIZE_EXPANSION_FACTOR
        if all(size <= max_broadcast_bytes for size in cumulative_sizes):
            return self._overlay(snapshot, latest_changes)
        # Inserts don't replace snapshot rows, so exclude them with a semi join on the keys alone.
        updated_keys = snapshot.select(self.keys).join(
            all_changes.select(self.keys), self.keys, "semi"
        )
        unchanged_rows = Lookup(updated_keys, self.keys).join(snapshot, "anti")
        return unchanged_rows.unionByName(latest_changes).select(snapshot.columns)

    def read_keys(self, wanted: DataFrame, bounds: Column | None = None) -> DataFrame:
        """Read the rows whose keys are in ``wanted``. For small key sets, only these are shuffled.

        ``bounds`` is a predicate that all requested keys satisfy, pushed down to skip files.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            rows = rows if bounds is None else rows.filter(bounds)
            return rows.join(wanted.select(self.keys), self.keys, "semi").select(
                rows.columns
            )

        return self._latest(self._current(), filter_by_keys)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new snapshot that replaces the table's contents, and return it."""
        self._schema = rows.schema
        return save_table(rows, self._next_folder(self._current(), "snapshot"))

    def create(self, build_initial_rows: Callable[[], DataFrame]) -> None:
        """Write version 0. If the table already exists, ``build_initial_rows`` is not called."""
        if not self.versions():
            self.replace(build_initial_rows())

    def upsert(self, rows: DataFrame, batch: int | None = None) -> None:
        """Upsert ``rows``, which must have unique keys. A streaming ``batch`` is applied once."""
        if batch is not None and self.has_batch(batch):
            return
        active_versions = self._current()
        if len(active_versions) > self.max_changes:
            # Sort by key so that ``read_keys`` can skip data using the Parquet statistics.
            rows = self._overlay(self.read(), rows).sortWithinPartitions(self.keys)
        kind = "changes" if 0 < len(active_versions) <= self.max_changes else "snapshot"
        overwrite_writer(rows).parquet(self._next_folder(active_versions, kind, batch))

    def _current(self) -> list[Version]:
        """Return the latest snapshot and the deltas written after it."""
        versions = self.versions()
        snapshot_indexes = [
            i for i, version in enumerate(versions) if version.is_snapshot
        ]
        return versions[snapshot_indexes[-1] :] if snapshot_indexes else []

    def _scan(self, versions: list[Version]) -> DataFrame:
        if self._schema is None:
            if not versions:
                raise FileNotFoundError(f"no complete table under {self.path}")
            self._schema = self.spark.read.parquet(versions[0].folder).schema
        return self.spark.read.schema(self._schema).parquet(
            *[v.folder for v in versions]
        )

    def _latest(
        self,
        versions: list[Version],
        row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Apply ``row_filter`` and return the latest row for each key across ``versions``."""
        if len(versions) <= 1:
            return row_filter(self._scan(versions))
        rows = self._scan(versions)
        rows = row_filter(
            rows.select(*self.keys, struct("*").alias("row"), "_metadata.file_path")
        )
        latest = rows.groupBy(*self.keys).agg(max_by("row", "file_path").alias("row"))
        return latest.select("row.*")

    def _overlay(self, existing_rows: DataFrame, changed_rows: DataFrame) -> DataFrame:
        unchanged_rows = existing_rows.join(
            changed_rows.select(self.keys), self.keys, "anti"
        )
        return unchanged_rows.unionByName(changed_rows).select(existing_rows.columns)

    def _next_folder(
        self, active_versions: list[Version], kind: str, batch: int | None = None
    ) -> str:
        number, n_batches = (
            (active_versions[-1].number + 1, active_versions[-1].n_batches)
            if active_versions
            else (0, 0)
        )
        if batch is not None:
            n_batches = batch + 1
        return f"{self.path}/{number:010d}-{kind}" + (
            f"-{n_batches}" if n_batches else ""
        )
