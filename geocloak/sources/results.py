"""Publish and read result tables.

A table's folder contains only the latest result, so any reader can load it directly. Each run stages its
output under `<path>.history`, then uses two renames to archive the previous result there and swap in the new one.
A failed run therefore preserves the previous result, and nothing is ever deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from geocloak.sources.folders import (
    create_marker,
    list_paths,
    move_folder,
    create_write_once_writer,
)
from geocloak.sources.nodes_csv import READ_OPTIONS, WRITE_OPTIONS

_MARKER = "_PUBLISHED"

_log = logging.getLogger(__name__)


def write_results(df: DataFrame, path: str, format: str = "parquet") -> DataFrame:
    """Publish `df` to `path` and return it read back from storage. Sort order is preserved across files.

    CSV does not support nested types, so array, map and struct columns are serialized as JSON in that format.
    """
    encoded = df.withColumns(
        {name: F.to_json(name) for name in _get_json_encoded_columns(df.schema, format)}
    )
    writer = (
        create_write_once_writer(encoded)
        .format(format)
        .options(**(WRITE_OPTIONS if format == "csv" else {}))
    )
    publish(df.sparkSession, path, writer.save)
    return _read(df.sparkSession, path, format, df.schema)


def read_results(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the latest table published at `path`. Text formats need `schema` to restore column types."""
    # If a run was interrupted between the two renames, fall back to the latest archived result.
    markers = list_paths(spark, f"{path}/{_MARKER}") or list_paths(
        spark, f"{_get_history_path(path)}/replaced-*/{_MARKER}"
    )
    if not markers:
        raise FileNotFoundError(f"no complete result has been published at {path}")
    return _read(spark, markers[-1].removesuffix(_MARKER), format, schema)


def publish(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call `write` on a staging folder, then move it to `path`. Fail if `path` contains unpublished files."""
    if list_paths(spark, f"{path}/*") and not list_paths(spark, f"{path}/{_MARKER}"):
        raise ValueError(f"{path} holds files that are not a published result")
    staging_path = f"{_get_history_path(path)}/staged-{uuid.uuid4().hex}"
    write(staging_path)
    create_marker(spark, f"{staging_path}/{_MARKER}")
    if list_paths(spark, path):
        versions = [
            int(folder[-6:])
            for folder in list_paths(spark, f"{_get_history_path(path)}/replaced-*")
        ]
        move_folder(
            spark,
            path,
            f"{_get_history_path(path)}/replaced-{max(versions, default=0) + 1:06d}",
        )
    move_folder(spark, staging_path, path)
    _log.info("published %s", path)


def _get_history_path(path: str) -> str:
    return f"{path.rstrip('/')}.history"


def _read(
    spark: SparkSession, folder: str, format: str, schema: StructType | None
) -> DataFrame:
    options = READ_OPTIONS if format == "csv" else {}
    if schema is None:
        return spark.read.load(folder, format, **options)
    json_cols = _get_json_encoded_columns(schema, format)
    stored_fields = [
        StructField(f.name, StringType() if f.name in json_cols else f.dataType)
        for f in schema
    ]
    encoded = spark.read.load(folder, format, StructType(stored_fields), **options)
    return encoded.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in json_cols}
    )


def _get_json_encoded_columns(schema: StructType, format: str) -> list[str]:
    nested_types = (ArrayType, MapType, StructType)
    return [
        f.name
        for f in schema
        if format == "csv" and isinstance(f.dataType, nested_types)
    ]
