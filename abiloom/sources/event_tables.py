"""Write one table per event, each with its own schema, in a single pass.

A Spark write has a single schema, and one job per event would mean a hundred thousand jobs for a
whole chain. Instead, all events share one DataFrame, with their arguments as string ``cells``, and
each table's schema is applied only in the task that writes it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, concat_ws, count, desc, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StringType, StructType

from abiloom.abi.columns import types_from_json
from abiloom.common.folders import glob, make_dir
from abiloom.common.packing import pack_hex, unpack_hex
from abiloom.common.staging import run_with_metrics
from abiloom.common.task_files import buffer_batches, new_file, group_sorted_batches
from abiloom.common.tuning import with_column_evaluated_once
from abiloom.common.writing import batch_append_writer, clustered, overwrite_writer
from abiloom.functions.csv_text import join_cells
from abiloom.functions.times import format_utc
from abiloom.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from abiloom.sources.csv_logs import read_csv_as_strings

# Number of Arrow batches (10,000 rows each by default) per Parquet row group.
_BATCHES_PER_ROW_GROUP = 16
# A task with at least this many rows for an output partition writes them without a shuffle.
_MIN_ROWS_PER_OWN_FILE = 500
_HEX_COLUMNS = ("transactionHash", "address", "blockHash", "msg_sender")
# Hex-encoded hashes barely compress with Snappy, but shrink by half with Zstandard.
PARQUET_OPTIONS = {"compression": "zstd", "store_schema": False}


def write_csv_tables(
    decoded: DataFrame, folder: str, owner: Column | str, batch: int | None = None
) -> int:
    """Write decoded logs as CSV with headers, into one folder ``table={owner}_{event}`` per table.

    ``decoded`` has ``table``, ``cells`` and the envelope columns. Existing tables are overwritten
    or, given a ``batch`` ID, appended to; appends are idempotent per batch. Returns the number of
    logs written.
    """
    envelope_sql = ", ".join(f"string({name})" for name in ENVELOPE_COLUMNS)
    rows = decoded.withColumn("block_timestamp", format_utc("block_timestamp")).select(
        concat_ws("_", owner, "table.name").alias("table"),
        "table.column_names",
        expr(f"concat(cells, array({envelope_sql})) AS cells"),
    )
    records = clustered(to_csv_records(rows), "table")
    header = expr(f"concat(column_names, array{ENVELOPE_COLUMNS})")
    return write_records(records.withColumn("header", header), folder, "table", batch)


def to_csv_records(rows: DataFrame) -> DataFrame:
    """Replace each row's string ``cells`` with a single CSV ``record``."""
    evaluated = with_column_evaluated_once(rows, "cells", col("cells"))
    return evaluated.withColumn("record", expr(join_cells("cells"))).drop("cells")


def write_records(
    records: DataFrame, folder: str, partition_col: str, batch: int | None = None
) -> int:
    """Write each ``record``, partitioned by ``partition_col``, and return the record count.

    Every file starts with the column names in ``header``, which may differ between partitions.
    """
    text_expr = f"IF(opens_file, concat({join_cells('header')}, char(10), record), record) AS text"
    with_headers = records.withColumn(
        "opens_file", _is_first_in_task(partition_col)
    ).selectExpr(partition_col, "opens_file", text_expr)

    def write(rows: DataFrame) -> None:
        lines = rows.sortWithinPartitions(partition_col, desc("opens_file")).drop(
            "opens_file"
        )
        writer = (
            overwrite_writer(lines, [partition_col])
            if batch is None
            else batch_append_writer(lines, batch, [partition_col])
        )
        writer.option("maxRecordsPerFile", 0).text(folder)

    return run_with_metrics(with_headers, write, records=count("*"))[1]["records"]


def write_parquet_tables(rows: DataFrame, folder: str) -> None:
    """Write ``cells`` and the envelope columns as Parquet into ``table={table}/lot={lot}``.

    Each row carries its table's ``column_types``. A task directly writes the output partitions for
    which it has enough rows. Only the remaining rows are shuffled, so that rare events don't
    produce a small file in every task.
    """
    partition_path = expr("concat('table=', table, '/lot=', lot) AS piece")
    rows = rows.select(partition_path, "column_types", "cells", *ENVELOPE_COLUMNS)
    folder_uri = make_dir(rows.sparkSession, folder)

    def write_and_return_remaining(
        rows: DataFrame, file_prefix: str, min_rows: int
    ) -> DataFrame:
        write = partial(_write_parquet_files, folder_uri, file_prefix, min_rows)
        sorted_rows = rows.sortWithinPartitions("piece", "blockNumber", "logIndex")
        return sorted_rows.mapInArrow(
            lambda batches: buffer_batches(write(batches)), rows.schema
        )

    remaining_rows = write_and_return_remaining(rows, "part-0", _MIN_ROWS_PER_OWN_FILE)
    shuffled_rows = unpack_hex(
        clustered(pack_hex(remaining_rows, *_HEX_COLUMNS), "piece"), *_HEX_COLUMNS
    )
    write_and_return_remaining(shuffled_rows, "part-1", 1).write.format("noop").mode(
        "append"
    ).save()


def list_table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the tables in a folder."""
    return [path.rsplit("/table=", 1)[1] for path in glob(spark, folder, "table=*")]


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one ``write_csv_tables`` table, with string arguments and typed envelope columns."""
    table = read_csv_as_strings(spark, f"{folder}/table={name}").drop("batch")
    return table.withColumns(
        {f.name: col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA}
    )


def read_envelope_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Read the columns shared by all ``write_parquet_tables`` tables, plus ``table`` and ``lot``."""
    schema = (
        StructType(list(ENVELOPE_SCHEMA))
        .add("table", StringType())
        .add("lot", StringType())
    )
    return spark.read.schema(schema).parquet(folder)


def _mark_first_rows(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each table in a task. That row starts the task's file for the table."""
    seen = set()
    for batch in names:
        is_first = [False] * len(batch)
        distinct_names = batch.unique()
        for name, row_index in zip(
            distinct_names.to_pylist(), pc.index_in(distinct_names, batch).to_pylist()
        ):
            is_first[row_index] = name not in seen
            seen.add(name)
        yield pa.array(is_first, pa.bool_())


_is_first_in_task = arrow_udf(_mark_first_rows, BooleanType()).asNondeterministic()


def _write_parquet_files(
    folder_uri: str, file_prefix: str, min_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream a task's sorted rows into one file per output partition. Retries are idempotent.

    Rows of partitions with fewer than ``min_rows`` in this task are yielded instead of written.
    """
    file_name = f"{file_prefix}-{TaskContext.get().partitionId():06d}.parquet"
    for partition_path, partition_batches in group_sorted_batches(batches, "piece"):
        buffered, n_rows = [], 0
        while (
            n_rows < min_rows and (batch := next(partition_batches, None)) is not None
        ):
            buffered.append(batch)
            n_rows += len(batch)
        if n_rows < min_rows:
            yield from buffered
            continue
        argument_fields = types_from_json(buffered[0]["column_types"][0].as_py())
        schema = to_arrow_schema(StructType([*argument_fields, *ENVELOPE_SCHEMA]))
        with (
            new_file(folder_uri, f"{partition_path}/{file_name}") as stream,
            parquet.ParquetWriter(stream, schema, **PARQUET_OPTIONS) as writer,
        ):
            for row_group in batched(
                chain(buffered, partition_batches), _BATCHES_PER_ROW_GROUP
            ):
                writer.write_table(
                    pa.concat_tables(
                        _to_arrow_table(batch, schema) for batch in row_group
                    )
                )


def _to_arrow_table(rows: pa.RecordBatch, schema: pa.Schema) -> pa.Table:
    argument_columns = [
        pc.list_element(rows["cells"], i)
        for i in range(len(schema) - len(ENVELOPE_COLUMNS))
    ]
    columns = [*argument_columns, *(rows[name] for name in ENVELOPE_COLUMNS)]
    return pa.table(list(map(_cast_column, columns, schema.types)), schema=schema)


def _cast_column(
    column: pa.Array, arrow_type: pa.DataType
) -> pa.Array | pa.ChunkedArray:
    """Cast a column to ``arrow_type``. Values of array columns are parsed from JSON strings."""
    if not pa.types.is_list(arrow_type):
        return column.cast(arrow_type)
    json_lines = pc.binary_join_element_wise(
        '{"cell":', column.fill_null("null"), "}", ""
    )
    json_buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(json_lines)], json_lines), "\n"
    )[0].as_buffer()
    return arrow_json.read_json(
        pa.BufferReader(json_buffer),
        read_options=arrow_json.ReadOptions(
            use_threads=False, block_size=len(json_buffer) + 1
        ),
        parse_options=arrow_json.ParseOptions(
            explicit_schema=pa.schema({"cell": arrow_type})
        ),
    )["cell"]
