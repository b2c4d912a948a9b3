"""Reading archive tables from a folder of Parquet files with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rasterlake import schema


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def arriving_table(root: str, name: str) -> str:
    """Pattern under which a stream finds the files of table ``name``, be it one file or a folder of files.

    A stream takes a plain path for a folder, and a pattern for either.
    """
    return os.path.join(root, f"{{{name}}}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one archive table; known tables use their declared schema."""
    reader = spark.read
    declared = schema.TABLES.get(name)
    if declared is not None:
        reader = reader.schema(declared)
    return reader.parquet(table_path(root, name))
