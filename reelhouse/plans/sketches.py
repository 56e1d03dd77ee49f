"""Summary reports: approximate distinct counts and quantiles from bounded
summaries instead of exact sorts, and the most frequent directors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import split_list
from reelhouse.plans.catalogue import current_catalogue
from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table


def approx_distinct_people_by_country(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per country: exact credit rows and the estimated number of distinct
    people (HyperLogLog++, relative standard deviation ``rsd``)."""
    cat = current_catalogue(spark, folder)
    per = cat.select(F.explode(F.array_distinct(split_list("country"))).alias("country"),
                     split_list("cast").alias("people"))
    per = per.select("country", F.explode("people").alias("person"))
    return per.groupBy("country").agg(F.count("*").alias("credits"),
                                      F.approx_count_distinct("person", rsd).alias("people"))


def approx_year_quantiles_by_genre(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per genre: titles with a year, and approximate median and 90th
    percentile release year (rank error about 1/accuracy of the group)."""
    cat = current_catalogue(spark, folder)
    per = cat.where(F.col("release_year").isNotNull()).select(
        F.explode(F.array_distinct(split_list("listed_in"))).alias("genre"), "release_year")
    out = per.groupBy("genre").agg(F.count("*").alias("titles"),
                                   F.percentile_approx("release_year", [0.5, 0.9], accuracy).alias("q"))
    return out.select("genre", "titles", F.col("q")[0].cast("int").alias("median_year"),
                      F.col("q")[1].cast("int").alias("p90_year"))


def director_credits(rows: DataFrame) -> DataFrame:
    """One row per (record, director): the comma-separated director list
    split and trimmed, empty parts and the text 'NULL' dropped, each
    director once per record."""
    return rows.where(F.col("director").isNotNull()).select(
        F.explode(F.array_distinct(split_list("director", drop=("NULL",)))).alias("director"))


def top_directors_sketch(spark: SparkSession, folder: str, n: int = 50, share: float = 0.01) -> DataFrame:
    """The ``n`` directors with the most delivered records, and every other
    one with at least ``share`` of all (record, director) pairs. The counts are
    exact: counting combines before the shuffle, so a summary saves nothing."""
    counts = director_credits(read_table(spark, folder, "title_rows")).groupBy("director").agg(
        F.count("*").alias("est_records"))
    workspace(spark)
    counts = counts.checkpoint()
    total = counts.agg(F.coalesce(F.sum("est_records"), F.lit(0))).first()[0]
    most = counts.orderBy(F.desc("est_records"), "director").limit(n)
    return most.union(counts.where(F.col("est_records") >= share * total)).distinct()
