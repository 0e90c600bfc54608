"""Path checks and clean-up through Spark's own file-system API, so any store Spark reads works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists at ``path``."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` holds at least one data file, at any depth.

    Hidden and marker files (``_SUCCESS``, ``.crc``) do not count, and neither
    do unfinished writes under ``_temporary``.
    """
    files, target = _file_system(spark, folder)
    if not files.exists(target):
        return False
    pending = [target]
    while pending:
        for status in files.listStatus(pending.pop()):
            if status.getPath().getName().startswith(("_", ".")):
                continue
            if status.isFile():
                return True
            pending.append(status.getPath())
    return False


def make_run_folder(spark: SparkSession, path: str) -> None:
    """Create a folder of this run and have it deleted when the application ends."""
    files, target = _file_system(spark, path)
    files.mkdirs(target)
    files.deleteOnExit(target)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run created itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)
