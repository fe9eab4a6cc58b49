"""Read and write JSON Lines shards, with one log per line and one folder per export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    isnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.tuning import with_column_evaluated_once
from abiloom.common.writing import overwrite_writer
from abiloom.functions.csv_text import parse_non_negative_long
from abiloom.functions.json_text import json_fields
from abiloom.functions.sql import let
from abiloom.schema import EXPORT_SCHEMA, INTEGER_FIELDS, LOG_FIELDS, REQUIRED_FIELDS
from abiloom.sources.lines import (
    list_files,
    read_lines,
    filter_valid_lines,
    filter_invalid_lines,
    drop_valid_line_text,
)

JSON_SUFFIX = ".json"
_HEX_FIELDS = ("transaction_hash", "address", "data", "block_hash", "msg_sender")
_LINES_PER_SHARD = 1_000_000
# The parser reads the number -0 as 0, so the sign must be detected in the raw line.
_NEGATIVE_ZERO_PATTERN = r"r'(:\s*+)-0(?![0-9])'"


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the ten log fields, with a rejection ``reason`` if it is invalid.

    The reason is 'blank', 'not_object' (not exactly one JSON object) or 'bad_field' (a field has
    the wrong type, or a required one is missing). Integers may be quoted or unquoted. Extra keys,
    malformed hex and unparseable timestamps are accepted. Null lines are dropped.
    """
    field_exprs = {name: f"object.{name}" for name in LOG_FIELDS}
    field_exprs |= {
        name: parse_non_negative_long(field_exprs[name]) for name in INTEGER_FIELDS
    }
    is_incomplete = " OR ".join(
        f"{field_exprs[name]} IS NULL" for name in REQUIRED_FIELDS
    )
    missing_reason = f"IF({is_incomplete}, 'bad_field', NULL)"
    reason = f"IF({_all_strings_expr()}, {missing_reason}, coalesce({_type_error_expr()}, {missing_reason}))"
    parse_expr = json_fields(
        "line", dict.fromkeys(LOG_FIELDS, "string") | {"topics": "array<string>"}
    )
    objects_df = with_column_evaluated_once(
        lines.filter(isnotnull("line")), "object", F.expr(parse_expr)
    )
    log_columns = [f"{expr} AS {name}" for name, expr in field_exprs.items()]
    parsed_df = with_column_evaluated_once(
        objects_df, "reason", F.expr(reason)
    ).selectExpr(*lines.columns, *log_columns, "reason")
    return drop_valid_line_text(parsed_df)


def _all_strings_expr() -> str:
    """Build the fast-path check that values are clearly JSON strings, as in nearly all lines."""
    checks = [f"startswith(object.{name}, '0x') IS NOT FALSE" for name in _HEX_FIELDS]
    checks.append("(object.block_timestamp RLIKE '^[0-9]{4}-') IS NOT FALSE")
    checks.append(f"line NOT RLIKE {_NEGATIVE_ZERO_PATTERN}")
    return " AND ".join(
        [*checks, "forall(object.topics, topic -> startswith(topic, '0x'))"]
    )


def _type_error_expr() -> str:
    """Build the rejection reason for lines off the fast path, using a slower, typed parse."""
    allowed_types = dict.fromkeys([*_HEX_FIELDS, "block_timestamp"], "'STRING', 'VOID'")
    allowed_types["topics"] = "'ARRAY<STRING>', 'ARRAY<VOID>', 'VOID'"
    violations = [
        f"schema_of_variant(typed.{name}) NOT IN ({types})"
        for name, types in allowed_types.items()
    ]
    violations += [f"startswith(typed.{name}, '-')" for name in INTEGER_FIELDS]
    reason = rf"""CASE
        WHEN typed IS NULL THEN IF(line RLIKE r'^[ \t]*\z', 'blank', 'not_object')
        WHEN {" OR ".join(violations)} THEN 'bad_field' END"""
    field_types = dict.fromkeys(allowed_types, "variant") | dict.fromkeys(
        INTEGER_FIELDS, "string"
    )
    signed_line = f"regexp_replace(line, {_NEGATIVE_ZERO_PATTERN}, '$1-1')"
    return let(
        "typed", let("signed", signed_line, json_fields("signed", field_types)), reason
    )


def read_logs_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read logs from all files under a folder, regardless of suffix, skipping invalid lines."""
    return filter_valid_lines(parse_json_lines(read_lines(spark, folder)))


def read_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lines that ``read_logs_json`` skips, with their file and rejection reason."""
    return filter_invalid_lines(parse_json_lines(read_lines(spark, folder)))


def read_logs_strict(
    spark: SparkSession, folder: str, suffix: str = JSON_SUFFIX
) -> DataFrame:
    """Read logs from files with the given suffix, failing the job on the first invalid line."""
    parsed_df = parse_json_lines(read_lines(spark, folder, suffix))
    message = format_string(
        "unsound line in %s/%s: %s", "export_name", "file_name", "reason"
    )
    return parsed_df.filter(isnull(assert_true(isnull("reason"), message))).drop(
        "line", "reason"
    )


def count_lines_per_file(
    spark: SparkSession, folder: str, parsed_df: DataFrame | None = None
) -> DataFrame:
    """Count the total, valid and rejected lines of each file, including empty files.

    Pass ``parsed_df`` to reuse already parsed lines; files with no rows in it count as empty.
    """
    parsed_df = (
        parse_json_lines(read_lines(spark, folder)) if parsed_df is None else parsed_df
    )
    lines_df = parsed_df.select(
        "export_name", "file_name", isnull("reason").alias("sound")
    )
    files_df = lines_df.unionByName(list_files(spark, folder), allowMissingColumns=True)
    return files_df.groupBy("export_name", "file_name").agg(
        col("file_name").endswith(JSON_SUFFIX).alias("has_json_suffix"),
        count("sound").alias("n_lines"),
        count_if("sound").alias("n_sound"),
        count_if(~col("sound")).alias("n_rejected"),
    )


def export_logs_json(
    logs: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    lines_per_shard: int = _LINES_PER_SHARD,
) -> None:
    """Write logs as JSON Lines shards, overwriting any previous export."""
    overwrite_writer(logs, partition_by).option(
        "maxRecordsPerFile", lines_per_shard
    ).json(folder)


def read_exported_logs(
    spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read ``export_logs_json`` output with Spark's JSON reader, since it needs no validation."""
    partition_fields = [StructField(name, StringType()) for name in partition_by]
    schema = StructType([*partition_fields, *EXPORT_SCHEMA])
    return spark.read.schema(schema).json(folder, mode="FAILFAST").select(schema.names)
