"""Listings of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_files(spark: SparkSession, folder: str, glob: str = "*", n: int = 1) -> DataFrame:
    """The ``n`` newest files of ``folder`` matching ``glob``: greatest
    modification time first, ties to the greater path. Lists file metadata
    only (the binary-file source without its content column). Evaluating
    the result fails when no file matches."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
               .select("path", "modificationTime", "length"))
    top = listing.orderBy(F.col("modificationTime").desc(), F.col("path").desc()).limit(n)
    guard = top.select(F.count("*").alias("k")).select(
        F.when(F.col("k") == 0, F.raise_error(F.lit(f"no file matches {glob}"))).cast("string").alias("path"),
        F.lit(None).cast("timestamp").alias("modificationTime"), F.lit(None).cast("bigint").alias("length"))
    return top.unionByName(guard.where(F.col("path").isNotNull()))
