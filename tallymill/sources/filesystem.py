"""File system utilities built on the Hadoop API, so they work on every file system Spark can read."""

import uuid
from fnmatch import fnmatchcase

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def make_folder(spark: SparkSession, location: str) -> str:
    """Create a folder if it does not exist and return its path."""
    filesystem, path = hadoop_path(spark, location)
    filesystem.mkdirs(path)
    return location


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each path that matches a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for status in filesystem.globStatus(path) or []
    }


def find_files(spark: SparkSession, location: str, name_pattern: str) -> list[str]:
    """Recursively find the paths at or below `location` whose names match `name_pattern`."""
    matches = [
        path
        for path in glob(spark, location)
        if fnmatchcase(path.rpartition("/")[2], name_pattern)
    ]
    while count_files(spark, join_path(location, "*")):
        matches += glob(spark, join_path(location, name_pattern))
        location = join_path(location, "*")
    return matches


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file unless the target exists. Writes to a temporary file first, so a partial copy is never visible."""
    (source_fs, source_path), (target_fs, target_path) = hadoop_path(
        spark, source
    ), hadoop_path(spark, target)
    if not target_fs.exists(target_path):
        _, temp_path = hadoop_path(
            spark, join_path(target.rpartition("/")[0], f".{uuid.uuid4().hex}")
        )
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            source_fs, source_path, target_fs, temp_path, False, source_fs.getConf()
        )
        if not target_fs.rename(temp_path, target_path):
            raise OSError(f"Could not create {target}.")


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    filesystem, path = hadoop_path(spark, pattern)
    return len(filesystem.globStatus(path) or [])


def contains_path(spark: SparkSession, parent: str, child: str) -> bool:
    """Return whether `child` is equal to or nested under `parent`."""

    def qualify_path(location: str) -> str:
        filesystem, path = hadoop_path(spark, location)
        return join_path(filesystem.makeQualified(path).toString(), "")

    return qualify_path(child).startswith(qualify_path(parent))
