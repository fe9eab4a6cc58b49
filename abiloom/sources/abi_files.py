"""Read and write ABI cache files (JSON objects mapping keys to ABIs) and the registry table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    xxhash64,
)

from abiloom.common.staging import run_with_metrics, save_step
from abiloom.common.tuning import with_column_evaluated_once
from abiloom.common.writing import overwrite_writer
from abiloom.functions.json_text import json_members
from abiloom.operators.registry import canonical_key, is_usable, resolve_spellings
from abiloom.sources.keyed_table import KeyedTable
from abiloom.sources.lines import list_files, origin

_NON_EMPTY_ARRAY = r"^\[\s*+[^\]]"
# Keep cache files small: both Spark tasks and text editors load them in full.
_BYTES_PER_FILE = 2 << 20


def read_cache_files(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-empty file into ``members``, null if it is malformed or not a JSON object."""
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    parsed = with_column_evaluated_once(
        files.select(*origin(), "value"), "members", json_members("value")
    )
    return parsed.select("file_name", "members")


def merge_cache_files(files: DataFrame) -> DataFrame:
    """Merge cache files into one usable ABI per canonical key.

    The last file by name takes precedence and, within it, the key variant that sorts first. If a
    file contains the exact same key twice, the last occurrence is used.
    """
    abis_per_file = (
        files.select("file_name", posexplode("members").alias("place", "member"))
        .groupBy("file_name", col("member.key").alias("spelling"))
        .agg(max_by("member.value", "place").alias("abi_json"))
        .filter(col("abi_json").rlike(_NON_EMPTY_ARRAY))
        .groupBy(canonical_key("spelling").alias("abi_key"), "file_name")
        .agg(min_by("abi_json", "spelling").alias("abi_json"))
    )
    return abis_per_file.groupBy("abi_key").agg(
        F.max("file_name").alias("file_name"),
        max_by("abi_json", "file_name").alias("abi_json"),
        count("*").alias("n_files"),
    )


def find_broken_cache_files(
    spark: SparkSession, path: str, files: DataFrame
) -> DataFrame:
    """Return the names of the files that are empty, truncated or not a JSON object."""
    all_files = list_files(spark, path).select("file_name")
    return all_files.join(files.filter(isnotnull("members")), "file_name", "anti")


def write_cache_files(
    registry: DataFrame, folder: str, bytes_per_file: int = _BYTES_PER_FILE
) -> None:
    """Write the usable ABIs as cache files of about ``bytes_per_file``, overwriting old files."""
    usable_abis, metrics = run_with_metrics(
        resolve_spellings(registry).filter(is_usable()),
        save_step,
        total=F.sum(octet_length("abi_json")),
    )
    n_files = 1 + (metrics["total"] or 0) // bytes_per_file
    member = expr("concat(btrim(to_json(array(abi_key)), '[]'), ': ', abi_json)")
    members = array_join(sort_array(collect_list(member)), ",\n")
    files = usable_abis.groupBy(pmod(xxhash64("abi_key"), lit(n_files))).agg(
        concat(lit("{\n"), members, lit("\n}")).alias("content")
    )
    overwrite_writer(files.select("content")).option("maxRecordsPerFile", 1).text(
        folder
    )


def read_abi_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read the registry from a ``.json`` cache file, a ``write_abi_registry`` table or Parquet.

    Raises on a malformed or empty cache file, so that a job doesn't overwrite valid output with
    logs labelled as unknown.
    """
    table = KeyedTable(spark, path, ["abi_key"])
    if path.endswith(".json"):
        files = read_cache_files(spark, path)
        if not files.agg(bool_and(isnotnull("members"))).first()[0]:
            raise ValueError(f"{path} doesn't hold exactly one JSON object")
        registry = merge_cache_files(files)
    else:
        registry = table.read() if table.versions() else spark.read.parquet(path)
    return registry.select("abi_key", "abi_json")


def write_abi_registry(registry: DataFrame, path: str) -> DataFrame:
    """Write and return a new registry version, which may be derived from the current one."""
    return KeyedTable(registry.sparkSession, path, ["abi_key"]).replace(registry)
