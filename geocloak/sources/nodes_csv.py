"""Reader and writer for map node exports: gzipped, comma-delimited CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geocloak.sources.folders import create_write_once_writer
from geocloak.sources.tables import SCHEMAS

# Standard CSV: quotes are escaped by doubling, and quoted values may span lines. Backslashes are
# literal characters, and leading and trailing whitespace is preserved.
_DIALECT = {
    "header": "true",
    "sep": ",",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {**_DIALECT, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

READ_OPTIONS = {
    **_DIALECT,
    # Fail if the header does not match the declared schema, rather than silently misaligning columns.
    "enforceSchema": "false",
    # Preserve quoted empty strings, which are read as null by default. Missing values are still null.
    "nullValue": "\0",
}


def read_nodes_csv(
    spark: SparkSession, path: str, schema: str | None = SCHEMAS["nodes"]
) -> DataFrame:
    """Read nodes from a CSV file or a folder of CSV files.

    For an export with different columns, pass its `schema` or None. With None, column names come from
    the header, `id` is cast to bigint and all other columns are strings. Gzip is not splittable, so each
    file is read by a single task; export large maps as multiple files.
    """
    nodes = spark.read.load(path, "csv", schema, **READ_OPTIONS)
    return nodes if schema else nodes.withColumn("id", nodes["id"].cast("bigint"))


def write_nodes_csv(nodes: DataFrame, path: str) -> None:
    """Write nodes to a new folder as evenly sized files that can be read in parallel.

    All values round-trip, except that Spark's CSV writer drops NUL characters.
    """
    create_write_once_writer(nodes.hint("rebalance")).save(
        path, "csv", compression="gzip", **WRITE_OPTIONS
    )
