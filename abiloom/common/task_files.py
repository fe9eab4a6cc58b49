"""Executor-side file I/O for cases that Spark's readers and writers don't cover: explicit file
names, Parquet files with different schemas in one pass, and files that Spark skips or misreads.
"""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, ipc

# Maximum compressed bytes that a task buffers in memory before spilling to a temporary file.
_HELD_BYTES = 32 << 20


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and move it into place on success.

    Partial output never appears at the target path, and a retried task replaces the whole file.
    """
    if ".." in name.split("/"):
        raise ValueError(f"file name leaves its folder: {name!r}")
    filesystem, folder = resolve_filesystem(folder_uri)
    target_path = f"{folder}/{name}"
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.pending"
    filesystem.create_dir(posixpath.dirname(target_path))
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group batches by the sorted ``key`` column, streaming so no group has to fit in memory."""
    for value, slices in groupby(_slice_by_key(batches, key), key=itemgetter(0)):
        yield value, map(itemgetter(1), slices)


def _slice_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        encoded = pc.run_end_encode(batch[key])
        run_ends = encoded.run_ends.to_pylist()
        for value, start, end in zip(
            encoded.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield value, batch.slice(start, end - start)


def buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all batches before yielding any, so a task consumes its input before emitting output.

    A worker can deadlock if it sends a lot of output while unread input fills its socket.
    """
    if (first_batch := next(batches, None)) is None:
        return
    options = ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with SpooledTemporaryFile(_HELD_BYTES) as buffer:
        with ipc.new_stream(buffer, first_batch.schema, options=options) as writer:
            for batch in chain([first_batch], batches):
                writer.write_batch(batch)
        buffer.seek(0)
        yield from ipc.open_stream(
            buffer, options=ipc.IpcReadOptions(use_threads=False)
        )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and a path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
