"""Readers for the library's input tables, each stored as ``<folder>/<name>.parquet``.

Only the columns a job selects reach the Parquet scan; Catalyst prunes the rest, so reading
``image_files`` for a path listing never touches the ``content`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IMAGE_FILES = "image_files"
FILE_EVENTS = "file_events"
IMAGE_MANIFEST = "image_manifest"
IMAGE_SPECS = "image_specs"
RASTERS = "rasters"
IMAGE_LABELS = "image_labels"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
