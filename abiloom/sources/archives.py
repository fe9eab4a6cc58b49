"""Restore downloaded files from their archive tables."""

import shutil
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, concat_ws, expr, lit

from abiloom.common.folders import make_dir
from abiloom.common.staging import work_dir
from abiloom.common.task_files import new_file, resolve_filesystem, group_sorted_batches

_LINES_PER_PART = 4096


def restore_lines(
    archived_lines: DataFrame, folder: str, path_columns: Sequence[str]
) -> str:
    """Write each ``line``, ordered by ``line_no``, to the file given by its ``path_columns``.

    Null lines are skipped, so a file with only null lines is written empty. Returns the folder.
    """
    text = concat("line", lit("\n"))
    return _write_restored_files(
        archived_lines.select(concat_ws("/", *path_columns), "line_no", text), folder
    )


def restore_files(files: DataFrame, folder: str) -> str:
    """Write each ``content`` to its ``file_name``. Returns the folder."""
    return _write_restored_files(
        files.select("file_name", lit(0).cast("long"), "content"), folder
    )


def _write_restored_files(chunks: DataFrame, folder: str) -> str:
    """Sort and encode line ranges in parallel, then concatenate each file's parts in one task."""
    spark = chunks.sparkSession
    parts_uri = make_dir(spark, work_dir(spark, "parts"))
    part_id = expr(f"concat_ws('-', sha2(path, 256), place DIV {_LINES_PER_PART})")
    chunks_by_part = (
        chunks.toDF("path", "place", "text")
        .withColumn("part", part_id)
        .repartition("part")
    )
    parts = chunks_by_part.sortWithinPartitions("part", "place").mapInArrow(
        partial(_write_parts, parts_uri), "path string, place long, part string"
    )
    parts_by_path = parts.repartition(spark.sparkContext.defaultParallelism, "path")
    written_paths = parts_by_path.sortWithinPartitions("path", "place").mapInArrow(
        partial(_concat_parts, parts_uri, make_dir(spark, folder)), "path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return folder


def _write_parts(
    parts_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part_id, part_batches in group_sorted_batches(batches, "part"):
        with new_file(parts_uri, part_id) as stream:
            for batch in part_batches:
                stream.write("".join(batch["text"].drop_null().to_pylist()).encode())
        yield batch.select(["path", "place", "part"]).take([0])


def _concat_parts(
    parts_uri: str, folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, parts_folder = resolve_filesystem(parts_uri)
    for path, file_batches in group_sorted_batches(batches, "path"):
        with new_file(folder_uri, path) as stream:
            for part_id in (
                part_id
                for batch in file_batches
                for part_id in batch["part"].to_pylist()
            ):
                with filesystem.open_input_stream(
                    f"{parts_folder}/{part_id}"
                ) as part_stream:
                    shutil.copyfileobj(part_stream, stream)
        yield pa.record_batch({"path": [path]})
