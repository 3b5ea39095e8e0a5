"""Folder utilities and safe, versioned overwrites for any file system that Spark can write to.

An output is replaced by publishing a new version alongside the old one::

    folder/v000000001/_PUBLISHED
    folder/v000000002/_PUBLISHED    the current version
    folder/v000000003/              left by an interrupted run; never read

As a result, an interrupted job leaves the previous output usable, a job can read the data it replaces,
and caller-supplied paths are never deleted. A folder supports one writer at a time, except through
``write_once`` or ``publish_next_version``, which let only one concurrent writer succeed.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_PUBLISHED"
_VERSION_DIGITS = 9
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob pattern, in descending order."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in reversed(file_system.globStatus(hadoop_path) or [])
    )


def current_version(
    spark: SparkSession, folder: str, known: str | None = None
) -> str | None:
    """Return a folder's latest published version, or None. Pass a ``known`` version to skip listing older ones."""
    return next(
        (
            version
            for version in _list_versions(spark, folder, known)
            if exists(spark, f"{version}/{_MARKER}")
        ),
        None,
    )


@contextmanager
def new_version(
    spark: SparkSession, folder: str, known: str | None = None
) -> Iterator[str]:
    """Yield the path of a new, empty version of the folder, and publish it if the block exits without an error."""
    version = _next_version_path(
        folder, next(_list_versions(spark, folder, known), "0")
    )
    file_system, hadoop_path = _get_filesystem_and_path(spark, version)
    file_system.mkdirs(hadoop_path)
    yield version
    write_text(spark, f"{version}/{_MARKER}", "")


def write_once(spark: SparkSession, path: str, write: Callable[[str], object]) -> bool:
    """Atomically create a folder using ``write``. Return False if the path exists or another writer creates it first.

    Data is written to a hidden staging folder and then renamed, which requires atomic renames. If the path is
    created concurrently, the rename either fails or moves the staging folder inside it, where readers ignore it.
    """
    if exists(spark, path):
        return False
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_path = f"{posixpath.dirname(path)}/{staging_name}"
    write(staging_path)
    write_text(spark, f"{staging_path}/{staging_name}.own", "")
    file_system, hadoop_path = _get_filesystem_and_path(spark, staging_path)
    file_system.rename(hadoop_path, _get_filesystem_and_path(spark, path)[1])
    if not exists(spark, path):
        raise OSError(f"{staging_path} could not be renamed to {path}")
    return exists(spark, f"{path}/{staging_name}.own")


def publish_next_version(
    spark: SparkSession, folder: str, known: str | None, marker: str
) -> bool:
    """Publish the version after ``known`` with the given marker text. Return False if another job published it first."""
    version = _next_version_path(folder, known or "0")
    return write_once(
        spark,
        version,
        lambda staging_path: write_text(spark, f"{staging_path}/{_MARKER}", marker),
    )


def read_marker(spark: SparkSession, version: str) -> str:
    return read_text(spark, f"{version}/{_MARKER}")


def publish_parquet(rows: DataFrame, folder: str) -> DataFrame:
    """Publish the rows as a new Parquet version of the folder and return a DataFrame that reads from it."""
    with new_version(rows.sparkSession, folder) as version:
        rows.write.mode("append").parquet(version)
    return rows.sparkSession.read.schema(rows.schema).parquet(version)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, which must not exist yet."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_temp_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder that is deleted when the application exits. The folder must not exist yet."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def _list_versions(
    spark: SparkSession, folder: str, known: str | None
) -> Iterator[str]:
    """List a folder's versions, published or not, newest first, stopping at ``known`` if it exists."""
    if known is None or not exists(spark, known):
        return glob_paths(spark, f"{folder}/{_VERSION_PATTERN}")
    versions = [known]
    while exists(spark, next_version := _next_version_path(folder, versions[-1])):
        versions.append(next_version)
    return reversed(versions)


def _next_version_path(folder: str, version: str) -> str:
    return f"{folder}/v{int(version[-_VERSION_DIGITS:]) + 1:0{_VERSION_DIGITS}d}"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
