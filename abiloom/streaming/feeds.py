"""File stream sources and helpers for running a job on each micro-batch."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from abiloom.common.folders import list_complete_folders, glob, make_dir
from abiloom.common.staging import materialize
from abiloom.common.writing import overwrite_writer
from abiloom.sources import odd_files
from abiloom.sources.lines import (
    list_fallback_files,
    read_fallback_lines,
    lines_from_scan,
)

_MAX_BYTES_PER_BATCH = 256 << 30
_FEWEST_ROWS_PER_FILE = 10_000
_MOST_ROWS_PER_FILE = 1_000_000


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that ingests every new file, regardless of age, in batches of bounded size."""
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under a folder as a stream."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)
    )


def replay_as_stream(table: DataFrame, folder: str, n_batches: int = 3) -> DataFrame:
    """Replay a static table as a stream of several batches to backfill an incremental job.

    Its rows are copied unchanged to ``folder``, in enough files to keep all cores busy in a batch.
    """
    rows_per_batch = math.ceil(table.count() / n_batches)
    cores = table.sparkSession.sparkContext.defaultParallelism
    n_files = max(1, min(cores, rows_per_batch // _FEWEST_ROWS_PER_FILE))
    rows_per_file = min(math.ceil(rows_per_batch / n_files), _MOST_ROWS_PER_FILE)
    overwrite_writer(table).option("maxRecordsPerFile", rows_per_file).parquet(
        folder, compression="zstd"
    )
    files_per_batch = compute_files_per_batch(
        table.sparkSession, folder, "part-*", n_batches
    )
    return read_parquet_stream(
        table.sparkSession, folder, table.schema, files_per_batch
    )


def compute_files_per_batch(
    spark: SparkSession, folder: str, pattern: str, n_batches: int = 3
) -> int:
    """Return the batch size that splits the files matching ``pattern`` into about ``n_batches``."""
    return max(1, math.ceil(len(glob(spark, folder, pattern)) / n_batches))


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    out: str,
    every: str | None = None,
) -> None:
    """Call ``handle`` with each micro-batch and its ID, checkpointing to ``out/progress``.

    Returns once all input available at the start is processed. With a trigger interval such as
    ``every="1 minute"`` it keeps running instead. After a restart the last batch may be replayed
    with the same ID, so ``handle`` must be idempotent and overwrite the first attempt.
    """
    writer = stream.writeStream.foreachBatch(handle).option(
        "checkpointLocation", f"{out}/progress"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_line_batches(
    spark: SparkSession,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    out: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Apply ``run_batches`` to the lines of the text files arriving under a folder.

    Files that need the fallback reader are processed in separate batches, with IDs counting down
    from -1. When running on an interval, files still being copied are skipped until complete.
    """

    def process_fallback_files() -> None:
        if odd_files.has_fallback_files(spark, folder):
            files = list_fallback_files(spark, folder)
            if every:
                files = files.filter(
                    ~col("file_name").endswith(odd_files.IN_PROGRESS_SUFFIX)
                )
            _process_new_files(files, folder, handle, f"{out}/taken_files")

    def handle_with_fallback(lines: DataFrame, batch_id: int) -> None:
        handle(lines, batch_id)
        process_fallback_files()

    process_fallback_files()
    lines = lines_from_scan(
        create_file_stream_reader(spark, files_per_batch).text(folder)
    )
    run_batches(lines, handle_with_fallback if every else handle, out, every)


def _process_new_files(
    files: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Record new ``files`` in a manifest, then process it and any left unfinished by earlier runs."""
    spark = files.sparkSession
    reader = spark.read.schema("uri string")
    manifests = list_complete_folders(spark, checkpoint_dir, "*")
    new_files = materialize(
        files.select("uri").join(reader.parquet(*manifests), "uri", "anti")
    )
    if not new_files.isEmpty():
        manifests.append(f"{checkpoint_dir}/{len(manifests) + 1:010d}")
        overwrite_writer(new_files).parquet(manifests[-1])
    completed = {
        marker.removesuffix("/_done")
        for marker in glob(spark, checkpoint_dir, "*/_done")
    }
    for manifest_id, manifest in enumerate(manifests, 1):
        if manifest not in completed:
            handle(read_fallback_lines(reader.parquet(manifest), folder), -manifest_id)
            make_dir(spark, f"{manifest}/_done")
