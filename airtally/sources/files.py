"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Fully qualified paths of the directories this process has created and not yet deleted.
_made_in_this_run: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def get_data_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each file at or below the matching paths, skipping hidden paths as Spark does."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    sizes = {}
    pending = list(file_system.globStatus(hadoop_path) or ())
    while pending:
        status = pending.pop()
        path = status.getPath()
        if (path_str := path.toString()).rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isFile():
            sizes[path_str] = status.getLen()
        else:
            pending += file_system.listStatus(path)
    return sizes


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def get_modification_time(spark: SparkSession, path: str) -> float:
    """Return the modification time of a file or directory, in seconds since the epoch."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime() / 1000


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a file written by ``write_text_file``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def register_owned_directory(spark: SparkSession, path: str) -> None:
    """Register a directory as owned by this run before creating it. The path must not exist yet."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _made_in_this_run.add(file_system.makeQualified(hadoop_path).toString())


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a directory if this run owns it or its immediate parent. The library deletes nothing else."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    qualified_path = file_system.makeQualified(hadoop_path).toString()
    if not {qualified_path, qualified_path.rpartition("/")[0]} & _made_in_this_run:
        return False
    file_system.delete(hadoop_path, True)
    _made_in_this_run.discard(qualified_path)
    return True
