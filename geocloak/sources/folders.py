"""Write-once folders on any Hadoop-compatible file system.

Stored and published data is never overwritten or deleted. A folder is complete only once Spark has written
its `_SUCCESS` marker, so an interrupted write is ignored and the previous state remains readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted folders that match a glob pattern and contain a `_SUCCESS` marker."""
    return [
        path.removesuffix("/_SUCCESS")
        for path in list_paths(spark, f"{pattern}/_SUCCESS")
    ]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def create_write_once_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the folder exists and writes a `_SUCCESS` marker on completion."""
    success_marker_key = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return df.write.mode("errorifexists").option(success_marker_key, "true")


def create_marker(spark: SparkSession, marker_path: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.createNewFile(path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, which must not already exist."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(spark: SparkSession, path_str: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
