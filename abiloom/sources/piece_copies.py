"""Copy event table partitions, excluding given blocks, in a single pass regardless of schema."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from abiloom.common.task_files import new_file, resolve_filesystem
from abiloom.sources.event_tables import PARQUET_OPTIONS

_COPIED_ROWS_SCHEMA = (
    "location string, address string, msg_sender string, blockNumber bigint"
)
_TASKS_PER_CORE = 2


def copy_excluding_blocks(
    partitions: DataFrame, excluded_blocks: DataFrame
) -> DataFrame:
    """Copy each partition from its ``location`` to its ``target``, omitting ``excluded_blocks``.

    ``excluded_blocks`` has one row per ``lot``, ``block_number`` and ``block_hash``. Only file names
    are shuffled, and a large partition's files are distributed across tasks. The copy is lazy: it
    runs when the result is computed. The result has the source ``location`` and some of the log
    metadata columns of each copied row.
    """
    n_tasks = _TASKS_PER_CORE * partitions.sparkSession.sparkContext.defaultParallelism
    files_df = partitions.select(
        "lot", "location", "target", explode(_list_file_names("location")).alias("name")
    )
    bucket = pmod(xxhash64("location", "name"), lit(n_tasks)).alias("share")
    buckets_df = files_df.groupBy("lot", bucket).agg(
        collect_list(struct("location", "target", "name")).alias("files")
    )
    blocks_df = excluded_blocks.groupBy("lot").agg(
        expr("collect_list(concat(block_number, '/', block_hash)) AS blocks")
    )
    assignments_df = buckets_df.join(blocks_df, "lot").repartition(
        n_tasks, "share", "lot"
    )
    return assignments_df.mapInArrow(_copy_assigned_files, _COPIED_ROWS_SCHEMA)


@arrow_udf(ArrayType(StringType()))
def _list_file_names(locations: pa.Array) -> pa.Array:
    def list_parquet_files(location: str) -> list[str]:
        filesystem, folder = resolve_filesystem(location)
        infos = filesystem.get_file_info(fs.FileSelector(folder))
        return [info.base_name for info in infos if info.extension == "parquet"]

    return pa.array(
        map(list_parquet_files, locations.to_pylist()), pa.list_(pa.string())
    )


def _copy_assigned_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for files, excluded_blocks in zip(batch["files"], batch["blocks"]):
            for file in files.as_py():
                yield from _copy_file(excluded_blocks.values, **file)


def _copy_file(
    excluded_blocks: pa.Array, location: str, target: str, name: str
) -> Iterator[pa.RecordBatch]:
    """Copy a file one row group at a time. No file is written if all rows are excluded."""
    filesystem, folder = resolve_filesystem(location)
    with parquet.ParquetFile(f"{folder}/{name}", filesystem=filesystem) as source:
        row_groups = (
            source.read_row_group(i, use_threads=False)
            for i in range(source.num_row_groups)
        )
        filtered_groups = filter(
            len, (_exclude_blocks(rows, excluded_blocks) for rows in row_groups)
        )
        if (first_group := next(filtered_groups, None)) is None:
            return
        with (
            new_file(target, name) as stream,
            parquet.ParquetWriter(
                stream, first_group.schema, **PARQUET_OPTIONS
            ) as writer,
        ):
            for rows in chain([first_group], filtered_groups):
                writer.write_table(rows)
                copied_rows = rows.select(["address", "msg_sender", "blockNumber"])
                copied_rows = copied_rows.add_column(
                    0, "location", pa.repeat(location, len(rows))
                )
                yield from copied_rows.to_batches()


def _exclude_blocks(rows: pa.Table, excluded_blocks: pa.Array) -> pa.Table:
    block_keys = pc.binary_join_element_wise(
        rows["blockNumber"].cast(pa.string()), rows["blockHash"], "/"
    )
    return rows.filter(pc.invert(pc.is_in(block_keys, excluded_blocks)))
