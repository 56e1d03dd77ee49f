"""Parquet scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Read every file of ``path`` whose name matches ``glob`` as one table.

    Files that do not match (markers, notes, stray exports) are skipped, so
    a processed folder can hold other files next to its data.
    """
    return spark.read.option("pathGlobFilter", glob).parquet(path)
