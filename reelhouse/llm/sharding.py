"""Stable assignment of records to shards by weighted rendezvous hashing.

For every record each shard draws a score from a hash of the record's key and
the shard's number, scaled by the shard's weight; the record goes to the
highest score. Shards do not influence each other's scores, so a new shard
only takes records over, and no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table

SHARDS = 24
#: Rows that are numbered together; shards are numbered in parts of this size.
ROWS_PER_PART = 100_000


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to. A shard's share of the keys
    is its weight's share of all weights; weights of 0 take none."""
    def score(shard: int, weight: float) -> Column:
        # The top 53 bits as a number in (0, 1); -weight / log of it is highest
        # for each shard with a chance in proportion to its weight.
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((-weight / F.log(draw)).alias("score"), F.lit(-shard).alias("shard"))

    drawn = [score(i, w) for i, w in enumerate(weights) if w > 0]
    if not drawn:
        raise ValueError("at least one shard needs a weight above 0")
    return -(F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def number_rows(df: DataFrame, group: str, order: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Add ``slot``, numbering the rows of each ``group`` from 0 without gaps.
    Groups are numbered in parts, chosen by a hash of ``order``, whose offsets
    come from their row counts, so a group of any size is spread over tasks."""
    workspace(df.sparkSession)
    parts = max(1, df.count() // rows_per_part)
    df = df.withColumn("part", F.pmod(F.xxhash64(order, F.lit("part")), F.lit(parts)))
    counts = df.groupBy(group, "part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy(group).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(group, "part", before.alias("start"))
    own = F.row_number().over(Window.partitionBy(group, "part").orderBy(order))
    return df.withColumn("own", own).join(starts, [group, "part"]).withColumn(
        "slot", F.col("start") + F.col("own") - 1).drop("part", "own", "start")


def assign_shards(documents: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS) -> DataFrame:
    """Place ``documents`` (doc_id, text) on shards by ``doc_id``: one row each
    with its stored ``size`` (UTF-8 bytes of the text and 8 for the id), the
    text's CRC-32, its ``shard``, its ``slot`` there (from 0, without gaps) and
    ``grown_shard``, its shard if one of average weight were added.

    A null text has the size 8 and the checksum of an empty one. Copies of a
    text are placed each by its own id.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    key = F.col("doc_id").cast("long")
    average = sum(weights) / max(1, sum(w > 0 for w in weights))
    placed = documents.select(
        key.alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous(key, weights).alias("shard"),
        rendezvous(key, [*weights, average]).alias("grown_shard"))
    return number_rows(placed, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return assign_shards(read_table(spark, folder, "documents"))
