"""Row counts of the refresh stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_counts(raw: DataFrame, clean: DataFrame, deduped: DataFrame) -> DataFrame:
    """One row: rows read, rows after cleaning, rows after deduplication and
    duplicates removed (clean minus deduplicated), counted in one job."""
    tagged = (raw.select(F.lit(0).alias("stage")).unionByName(clean.select(F.lit(1).alias("stage")))
              .unionByName(deduped.select(F.lit(2).alias("stage"))))
    out = tagged.agg(*[F.count_if(F.col("stage") == i).alias(n)
                       for i, n in enumerate(["rows_read", "rows_clean", "rows_deduped"])])
    return out.withColumn("duplicates_removed", F.col("rows_clean") - F.col("rows_deduped"))
