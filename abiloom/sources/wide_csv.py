"""Read and write labelled CSV in which each export has a column per extra key in its shards.

The keys aren't known in advance and differ between exports, so DataFrames hold them in a single map
column, ``extras``. String values are stored unquoted and all other values as JSON text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode_outer,
    expr,
    map_keys,
    size,
    sort_array,
)
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.folders import glob, make_dir
from abiloom.common.lookup import Lookup
from abiloom.functions.json_text import unquoted_members
from abiloom.functions.sql import let
from abiloom.schema import LOG_FIELDS
from abiloom.sources.csv_logs import read_options, serialize_topics
from abiloom.sources.event_tables import to_csv_records, write_records
from abiloom.sources.lines import FILE_ORDER_COLUMNS, origin, with_line_order

_FIXED_COLUMNS = (*LOG_FIELDS, "event")
# Directory holding a marker whose name is the column count of the widest export.
_WIDTH_MARKER = "_width"


def extra_keys(line: str) -> Column:
    """Map JSON keys other than log fields and ``event`` to values, keeping the last duplicate."""
    extra_members = f"reverse(filter({unquoted_members(line)}, member -> member.key NOT IN {_FIXED_COLUMNS}))"
    deduplicated = (
        "filter(others, (member, i) -> array_position(others.key, member.key) = i + 1)"
    )
    return expr(f"map_from_entries({let('others', extra_members, deduplicated)})")


def write_wide_csv(labelled: DataFrame, folder: str) -> None:
    """Write logs with their ``extras`` to one folder per export, overwriting previous output."""
    keys_df = labelled.select(
        "export_name", explode_outer(map_keys("extras")).alias("key")
    )
    export_keys_df = keys_df.groupBy("export_name").agg(
        sort_array(collect_set("key")).alias("keys")
    )
    keys_lookup = Lookup(export_keys_df, ["export_name"])
    fixed_cells = ", ".join(f"string({name})" for name in _FIXED_COLUMNS)
    rows_df = keys_lookup.join(serialize_topics(labelled)).selectExpr(
        "export_name",
        f"concat(array{_FIXED_COLUMNS}, keys) AS header",
        f"concat(array({fixed_cells}), transform(keys, key -> extras[key])) AS cells",
    )
    write_records(to_csv_records(rows_df), folder, "export_name")
    max_key_count = keys_lookup.table.agg(F.max(size("keys"))).first()[0] or 0
    make_dir(
        labelled.sparkSession,
        f"{folder}/{_WIDTH_MARKER}/{len(_FIXED_COLUMNS) + max_key_count}",
    )


def is_wide_csv(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder was written by ``write_wide_csv``."""
    return bool(glob(spark, folder, _WIDTH_MARKER))


def read_wide_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read all exports as strings, with ``extras`` keyed by header name and omitting nulls."""
    width = int(glob(spark, folder, f"{_WIDTH_MARKER}/*")[0].rpartition("/")[2])
    extra_columns = [f"cell{i}" for i in range(len(_FIXED_COLUMNS), width)]
    schema = StructType(
        [
            StructField(n, StringType())
            for n in (*_FIXED_COLUMNS, *extra_columns, "export_name")
        ]
    )
    options = read_options() | {"header": False, "maxColumns": width + 1}
    raw_df = spark.read.schema(schema).options(**options).csv(folder)
    rows_df = raw_df.select(
        *_FIXED_COLUMNS,
        "export_name",
        origin()[1],
        col("_metadata.file_block_start").alias("split_start"),
        array(*extra_columns).cast("array<string>").alias("cells"),
    )
    is_header = col("log_index") == "log_index"
    headers_df = (
        rows_df.filter(is_header)
        .select("export_name", col("cells").alias("keys"))
        .distinct()
    )
    extras_expr = "map_from_entries(filter(arrays_zip(keys, cells), pair -> pair.cells IS NOT NULL))"
    joined_df = Lookup(headers_df, ["export_name"]).join(
        with_line_order(rows_df.filter(~is_header))
    )
    return joined_df.select(
        *_FIXED_COLUMNS, *FILE_ORDER_COLUMNS, expr(extras_expr).alias("extras")
    )
