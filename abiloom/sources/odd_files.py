"""Fallback reader for text files that Spark mishandles because of their extension.

Spark ignores files ending in ``._COPYING_``, such as interrupted copies, and fails on plain text
with a compression extension. These are listed and read on executors, detecting codecs by content.
"""

import io
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, lower, substring_index

from abiloom.common.folders import contains_match, qualify_path
from abiloom.common.task_files import resolve_filesystem

IN_PROGRESS_SUFFIX = "._COPYING_"

_FALLBACK_SUFFIXES = (
    IN_PROGRESS_SUFFIX.lower(),
    ".gz",
    ".gzip",
    ".bz2",
    ".zst",
    ".zstd",
    ".lz4",
)
# Leading bytes that identify each compression format.
_CODECS_BY_MAGIC_BYTES = {
    b"\x1f\x8b": "gzip",
    b"BZh": "bz2",
    b"\x28\xb5\x2f\xfd": "zstd",
    b"\x04\x22\x4d\x18": "lz4",
}
_ROWS_PER_BATCH = 1000


def needs_fallback_reader(file_name: str) -> Column:
    """Return whether a file's extension requires the fallback reader instead of Spark's."""
    return concat(lit("."), lower(substring_index(file_name, ".", -1))).isin(
        *_FALLBACK_SUFFIXES
    )


def has_fallback_files(spark: SparkSession, folder: str) -> bool:
    """Return whether any file under a folder requires the fallback reader."""
    case_insensitive_globs = [
        "".join(f"[{c}{c.upper()}]" for c in suffix[1:])
        for suffix in _FALLBACK_SUFFIXES
    ]
    pattern = f"*{{{','.join(case_insensitive_globs)}}}"
    return folder.lower().endswith(_FALLBACK_SUFFIXES) or contains_match(
        spark, folder, pattern
    )


def list_file_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` of each file under a folder, listing subfolders in parallel."""
    root = qualify_path(spark, folder)
    root_df = spark.range(1, numPartitions=1).select(lit("").alias("uri"))
    children_df = root_df.mapInArrow(
        partial(_expand_folders, root, False), "uri string"
    ).repartition("uri")
    return children_df.mapInArrow(partial(_expand_folders, root, True), "uri string")


def read_with_codec_detection(files: DataFrame, folder: str) -> DataFrame:
    """Read files listed by ``list_file_uris``, returning each ``line`` in order with its ``uri``."""
    spark = files.sparkSession
    uris_df = files.select("uri").repartition(
        spark.sparkContext.defaultParallelism, "uri"
    )
    return uris_df.mapInArrow(
        partial(_read_line_batches, qualify_path(spark, folder)),
        "uri string, line string",
    )


def _expand_folders(
    root: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder (a path ending in a slash) to its entries. An empty path means the root."""
    filesystem, root_path = resolve_filesystem(root)
    for path in (unquote(uri) for batch in batches for uri in batch["uri"].to_pylist()):
        path = path or _format_listing_path(filesystem.get_file_info(root_path))
        entries = [path]
        if path.endswith("/"):
            infos = filesystem.get_file_info(
                fs.FileSelector(path[:-1], recursive=recursive)
            )
            entries = [
                _format_listing_path(info)
                for info in infos
                if info.is_file or not recursive
            ]
            entries = [
                entry
                for entry in entries
                if not _is_hidden(entry.removeprefix(root_path))
            ]
        yield pa.record_batch({"uri": pa.array(map(quote, entries), pa.string())})


def _format_listing_path(info: fs.FileInfo) -> str:
    return info.path if info.is_file else f"{info.path}/"


def _is_hidden(path: str) -> bool:
    return "/." in path or "/_" in path


def _read_line_batches(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, _ = resolve_filesystem(root)
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        for lines in batched(
            _read_file_lines(filesystem, unquote(uri)), _ROWS_PER_BATCH
        ):
            yield pa.record_batch({"uri": [uri] * len(lines), "line": lines})


def _read_file_lines(filesystem: fs.FileSystem, path: str) -> Iterator[str]:
    """Yield lines as Spark splits them. A truncated compressed file ends with an invalid line."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        header = stream.read(4)
    codec = next(
        (
            codec
            for magic, codec in _CODECS_BY_MAGIC_BYTES.items()
            if header.startswith(magic)
        ),
        None,
    )
    with filesystem.open_input_stream(path, compression=codec) as stream:
        try:
            for line in io.TextIOWrapper(stream, "utf-8-sig", errors="replace"):
                yield line.removesuffix("\n")
        except OSError as error:
            if "Truncated compressed stream" not in str(error):
                raise
            yield f"<the {codec} stream breaks off here>"
