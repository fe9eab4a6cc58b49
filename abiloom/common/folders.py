"""List and create directories on any Hadoop-compatible file system."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession

_SUCCESS = "_SUCCESS"


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match ``pattern``.

    Glob characters in ``folder`` itself are treated literally.
    """
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        _glob_status(spark, folder, pattern)
    )
    if not paths:
        return []
    # Concatenate the paths in the JVM, since a Py4J call per path costs more than listing the file.
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
    )


def contains_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any file or directory under ``folder``, at any depth, matches ``pattern``."""
    depth_prefix = ""
    while _glob_status(spark, folder, f"{depth_prefix}*"):
        if _glob_status(spark, folder, depth_prefix + pattern):
            return True
        depth_prefix += "*/"
    return False


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return bool(glob(spark, folder, _SUCCESS))


def list_complete_folders(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the subdirectories that match ``pattern`` and have a ``_SUCCESS`` marker."""
    markers = glob(spark, folder, f"{pattern}/{_SUCCESS}")
    return [marker.removesuffix(f"/{_SUCCESS}") for marker in markers]


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    filesystem, path = _resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(path).getLen()


def make_dir(spark: SparkSession, folder: str) -> str:
    """Create a directory if it doesn't exist and return its fully qualified path."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return filesystem.makeQualified(path).toString()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of a file or directory, including scheme and authority."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def claim_folder(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an ownership ``marker`` in ``folder``. Raise if it is non-empty and has no marker."""
    if not glob(spark, folder, marker) and glob(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} holds files that no job wrote; choose a new folder"
        )
    make_dir(spark, f"{folder}/{marker}")


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)
    filesystem, path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return filesystem.globStatus(path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
