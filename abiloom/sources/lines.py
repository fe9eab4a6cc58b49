"""Line-based text file reading, and helpers shared by the JSON and CSV readers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from abiloom.schema import LOG_FIELDS
from abiloom.sources import odd_files

# Sort key for lines within a file: the byte offset of the input split, and an ID that increases
# monotonically within that split. The order is the same regardless of how the file was split.
LINE_ORDER_COLUMNS = ("split_start", "line_order")
FILE_ORDER_COLUMNS = ("export_name", "file_name", *LINE_ORDER_COLUMNS)


def read_lines(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read each ``line`` of the files under a folder whose names end in ``suffix``.

    Rows include ``FILE_ORDER_COLUMNS``. Compression is detected from a file's content, regardless
    of its name. As usual in Spark, files whose names start with a dot or an underscore are skipped.
    """
    scan = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    lines = lines_from_scan(scan)
    if odd_files.has_fallback_files(spark, folder):
        fallback_files = list_fallback_files(spark, folder).filter(
            col("file_name").endswith(suffix)
        )
        lines = lines.unionByName(read_fallback_lines(fallback_files, folder))
    return with_line_order(lines)


def lines_from_scan(scan: DataFrame) -> DataFrame:
    """Convert a batch or streaming text scan to ``line`` rows with source file and ``split_start``.

    Files returned by ``list_fallback_files`` are pruned and never opened.
    """
    native_scan = scan.filter(~odd_files.needs_fallback_reader("_metadata.file_name"))
    return with_source_file(native_scan).withColumnRenamed("value", "line")


def list_fallback_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files under a folder that need content-based codec detection, with their ``uri``."""
    files = odd_files.list_file_uris(spark, folder).select("uri", *origin("uri"))
    return files.filter(odd_files.needs_fallback_reader("file_name"))


def read_fallback_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read files from ``list_fallback_files`` into the same schema as ``lines_from_scan``."""
    lines = odd_files.read_with_codec_detection(files, folder)
    return lines.select(
        *origin("uri"), lit(0).cast("long").alias("split_start"), "line"
    )


def normalize_archived_lines(archived_lines: DataFrame) -> DataFrame:
    """Strip the byte-order mark from line 1, so archived lines match lines read from files."""
    has_bom = (col("line_no") == 1) & col("line").startswith("\ufeff")
    without_bom = when(has_bom, expr("substr(line, 2)"))
    return archived_lines.withColumn("line", coalesce(without_bom, "line"))


def with_source_file(scan: DataFrame) -> DataFrame:
    """Prepend ``export_name``, ``file_name`` and ``split_start`` to a file scan's columns."""
    return scan.select(
        *origin(), col("_metadata.file_block_start").alias("split_start"), "*"
    )


def with_line_order(scan: DataFrame) -> DataFrame:
    """Add ``line_order`` to rows that come directly from a file scan."""
    return scan.withColumn("line_order", monotonically_increasing_id())


def origin(uri: str = "_metadata.file_path") -> list[Column]:
    """Extract ``export_name`` (the parent folder) and ``file_name`` from a file's URI.

    Folders exported by this library are named ``contract_name={export_name}``; the prefix is
    stripped.
    """

    def url_decode(name: str) -> str:
        return f"IF(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"

    parent_folder = url_decode(
        f"substring_index(substring_index({uri}, '/', -2), '/', 1)"
    )
    return [
        expr(f"substring_index({parent_folder}, 'contract_name=', -1)").alias(
            "export_name"
        ),
        expr(url_decode(f"substring_index({uri}, '/', -1)")).alias("file_name"),
    ]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List ``export_name`` and ``file_name`` for all files, including empty ones that scans skip."""
    return odd_files.list_file_uris(spark, folder).select(*origin("uri"))


def drop_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null for rows without a ``reason``, which halves the data a job caches."""
    return parsed.withColumn("line", expr("IF(reason IS NULL, NULL, line)"))


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid logs."""
    return parsed.filter(isnull("reason")).drop("line", "reason")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are not valid logs, with their ``reason``."""
    return parsed.filter(isnotnull("reason")).drop(*LOG_FIELDS, *LINE_ORDER_COLUMNS)
