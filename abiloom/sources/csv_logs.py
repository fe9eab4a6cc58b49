"""Parse third-party CSV logs line by line, and read and write this library's own CSV output."""

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    from_json,
    isnotnull,
    min_by,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from abiloom.common.lookup import Lookup
from abiloom.common.tuning import with_column_evaluated_once
from abiloom.functions.csv_text import (
    split_cells,
    parse_string_list,
    parse_non_negative_long,
)
from abiloom.functions.sql import named_struct
from abiloom.schema import INTEGER_FIELDS, LOG_FIELDS, REQUIRED_FIELDS
from abiloom.sources.lines import (
    normalize_archived_lines,
    read_lines,
    filter_valid_lines,
    filter_invalid_lines,
    drop_valid_line_text,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Spark reads a quoted empty cell as null unless nullValue is overridden. With a sentinel that never
# occurs in the data, an unquoted empty cell is still null and a quoted one stays an empty string.
_READ_OPTIONS = {"enforceSchema": False, "nullValue": uuid.uuid4().hex}


def parse_csv_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each ``line`` into the ten log fields, with a ``reason`` if it is not a valid log.

    ``headers`` has each file's header as ``line``; its other columns identify the file. Columns are
    resolved by name, so their order may differ between files. The reason is 'blank', 'header',
    'cell_count' or 'bad_field'.
    """
    join_keys = headers.drop("line").columns
    field_indexes = named_struct(
        {f: f"int(array_position(names, '{f}')) - 1" for f in LOG_FIELDS}
    )
    parsed_headers = with_column_evaluated_once(
        headers, "names", expr(split_cells("line"))
    ).selectExpr(
        *join_keys,
        "line AS header",
        "size(names) AS n_cells",
        f"{field_indexes} AS places",
    )
    cell_exprs = {name: f"get(cells, places.{name})" for name in LOG_FIELDS}
    integer_exprs = {
        name: parse_non_negative_long(cell_exprs[name]) for name in INTEGER_FIELDS
    }
    log_struct = named_struct(
        {
            **cell_exprs,
            **integer_exprs,
            "topics": parse_string_list(cell_exprs["topics"]),
        }
    )
    missing_required = " OR ".join(f"log.{name} IS NULL" for name in REQUIRED_FIELDS)
    reason = f"""CASE
        WHEN trim(line) = '' THEN 'blank'
        WHEN line = header THEN 'header'
        WHEN NOT array_size(cells) <=> n_cells THEN 'cell_count'
        WHEN {missing_required} OR {cell_exprs["topics"]} IS NOT NULL AND log.topics IS NULL THEN 'bad_field'
        END AS reason"""
    split_lines = with_column_evaluated_once(
        Lookup(parsed_headers, join_keys).join(lines),
        "cells",
        expr(split_cells("line")),
    )
    parsed = with_column_evaluated_once(
        split_lines, "log", expr(log_struct)
    ).selectExpr(*lines.columns, "log.*", reason)
    return drop_valid_line_text(parsed)


def parse_csv_files(lines: DataFrame) -> DataFrame:
    """Apply ``parse_csv_lines`` to lines read from files. Large files remain splittable."""
    headers = (
        lines.filter("split_start = 0 AND contains(line, 'log_index')")
        .groupBy("export_name", "file_name")
        .agg(min_by("line", "line_order").alias("line"))
    )
    return parse_csv_lines(lines, headers)


def parse_csv_archive(archived_lines: DataFrame) -> DataFrame:
    """Apply ``parse_csv_lines`` to the data rows in a table of file_name, line_no and line."""
    headers = normalize_archived_lines(archived_lines.filter("line_no = 1")).select(
        "file_name", "line"
    )
    return parse_csv_lines(archived_lines.filter("line_no != 1"), headers)


def skipped_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_csv_files``. Headers count only when repeated."""
    invalid_lines = filter_invalid_lines(parsed)
    is_header = col("reason") == "header"
    duplicate_headers = invalid_lines.filter(is_header).exceptAll(
        invalid_lines.filter(is_header).distinct()
    )
    return invalid_lines.filter(~is_header).unionByName(duplicate_headers)


def read_logs_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed logs from all CSV files under a folder, skipping malformed lines."""
    return filter_valid_lines(parse_csv_files(read_lines(spark, folder)))


def compute_row_counts(archived_lines: DataFrame, **rows_per_chunk: int) -> DataFrame:
    """Count data rows, invalid rows and chunks of each given size, per file and in total."""
    rows = parse_csv_archive(archived_lines).select(
        "file_name", isnotnull("reason").alias("unsound")
    )
    files = archived_lines.filter("line_no = 1").select("file_name")
    file_counts = (
        rows.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(count("unsound").alias("n_rows"), count_if("unsound").alias("n_unsound"))
    )
    total_counts = file_counts.agg(
        *[zeroifnull(F.sum(c)).alias(c) for c in ("n_rows", "n_unsound")]
    )
    chunk_counts = {
        name: ceil(col("n_rows") / size) for name, size in rows_per_chunk.items()
    }
    return file_counts.unionByName(total_counts, allowMissingColumns=True).withColumns(
        chunk_counts
    )


def write_csv(writer: DataFrameWriter, folder: str) -> None:
    """Write CSV with a header, preserving whitespace, quotes, line breaks and empty strings."""
    writer.options(**_CSV_OPTIONS, lineSep="\n").csv(folder)


def read_options(line_breaks: bool = True) -> dict[str, object]:
    """Return CSV reader options. Files are splittable only if cells contain no ``line_breaks``."""
    return (
        _CSV_OPTIONS
        | _READ_OPTIONS
        | ({"multiLine": True, "lineSep": "\n"} if line_breaks else {})
    )


def read_csv(
    spark: SparkSession, folder: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``. The job fails if a header doesn't match the schema."""
    return spark.read.schema(schema).options(**read_options(line_breaks)).csv(folder)


def string_schema_from_header(
    spark: SparkSession, folder: str, if_empty: Sequence[str] = ()
) -> StructType:
    """Build an all-string schema from the header of a folder's files, without type inference."""
    try:
        column_names = (
            spark.read.options(**read_options(), recursiveFileLookup=True)
            .csv(folder)
            .columns
        )
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        column_names = ()
    return StructType(
        [
            StructField(name.rstrip("\r"), StringType())
            for name in column_names or if_empty
        ]
    )


def read_csv_as_strings(
    spark: SparkSession, folder: str, if_empty: Sequence[str] = ()
) -> DataFrame:
    """Read CSV as string columns named by the header, or by ``if_empty`` if there are no rows."""
    return read_csv(spark, folder, string_schema_from_header(spark, folder, if_empty))


def serialize_topics(logs: DataFrame) -> DataFrame:
    """Serialize the ``topics`` array to a JSON string, since CSV doesn't support arrays."""
    return logs.withColumn("topics", to_json("topics"))


def parse_topics(logs: DataFrame) -> DataFrame:
    """Parse the ``topics`` string back into an array, accepting single or double quotes."""
    return logs.withColumn("topics", from_json("topics", "array<string>"))


def cast_logs(raw_logs: DataFrame, lenient: bool = False) -> DataFrame:
    """Cast log columns read as strings. An invalid integer raises, or is null if ``lenient``."""
    integer_exprs = {name: parse_non_negative_long(name) for name in INTEGER_FIELDS}
    if not lenient:
        for name, integer_expr in integer_exprs.items():
            error_expr = f"raise_error(concat_ws(' ', '{name} is no integer:', {name}))"
            integer_exprs[name] = f"coalesce({integer_expr}, {error_expr})"
    return parse_topics(
        raw_logs.withColumns({name: expr(sql) for name, sql in integer_exprs.items()})
    )
