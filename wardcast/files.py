"""File utilities built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join(location: str, *names: str) -> str:
    return "/".join((str(location).rstrip("/"), *names))


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_same_location(spark: SparkSession, location: str, other: str) -> bool:
    """Return whether two locations resolve to the same path, with or without a scheme or trailing slash."""
    (fs, path), (other_fs, other_path) = _get_filesystem_and_path(
        spark, location
    ), _get_filesystem_and_path(spark, other)
    return fs.makeQualified(path) == other_fs.makeQualified(other_path)


def children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a glob pattern."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def version(spark: SparkSession, location: str) -> str:
    """Hash the path, size and modification time of all files at or under a location, without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return str(
        files_df.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]
    )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file; it must not exist yet."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def remove_temp_dir(spark: SparkSession, location: str) -> None:
    """Delete a directory from :func:`create_temp_dir` before exit. Raise ``ValueError`` for any other directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.cancelDeleteOnExit(path):
        raise ValueError(f"{location} is no temporary folder of this application")
    fs.delete(path, True)


def create_temp_dir(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, path = _get_filesystem_and_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
