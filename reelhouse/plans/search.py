"""Free-text search over the descriptions of the current catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import words
from reelhouse.plans import analytics
from reelhouse.plans.catalogue import current_catalogue
from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table


#: Matches in a block of titles, at most about this many on average.
BLOCK_MATCHES = 1_000_000
#: Words of searches are sent to every executor up to this many.
BROADCAST_WORDS = 2_000_000


def rank_matches(scored: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add ``rank`` to (search_id, show_id, score): 1, 2, 3 and so on within a
    search by descending score, ties by show_id.

    A search may match most of the catalogue. Its matches are therefore
    numbered in groups of equal score and equal block of show_ids, and the
    counts of the groups before give each group's offset. A block is the start
    of the show_id, or the column ``block``, which must follow the order of
    show_id. If ``scored`` is partitioned by it into ``blocks`` partitions, the
    offsets are sent to the matches, which stay where they are.
    """
    if blocks is None:
        scored = scored.withColumn("block", F.substring("show_id", 1, 4))
    group = ["block", "search_id", "score"]
    earlier = Window.partitionBy("search_id").orderBy(F.desc("score"), "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scored.groupBy(*group).agg(F.count("*").alias("n")).select(
        *group, F.lit(None).cast("string").alias("show_id"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    if blocks is not None:
        offsets = offsets.repartition(blocks, "block")
    # The offset comes first in its group and is passed on to the matches after it.
    placed = Window.partitionBy(*group).orderBy(F.col("show_id").asc_nulls_first())
    rows = scored.select(*group, "show_id", F.lit(None).cast("long").alias("offset")).unionByName(offsets)
    return rows.select("search_id", "show_id", "score", (
        F.first("offset").over(placed.rowsBetween(Window.unboundedPreceding, 0)) + F.row_number().over(placed) - 1).cast("int").alias(
        "rank")).where("show_id IS NOT NULL")


def search_titles(searches: DataFrame, index: DataFrame, titles: int) -> DataFrame:
    """All matches of ``searches`` (search_id, query_text) in ``index`` (word,
    show_id, occurrences) over ``titles`` titles, scored and ranked. A word
    counts its occurrences times ln(titles / titles with it).

    There may be far more matches than searches and titles. Titles are dealt
    into blocks by show_id with the words searched for, and matches are made,
    scored and numbered inside their block, so none is shuffled."""
    workspace(searches.sparkSession)
    wanted = searches.select("search_id", F.explode(F.array_distinct(words("query_text"))).alias("word")).checkpoint()
    # Only the words searched for leave the index.
    found = index.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("show_id").agg(
        F.sort_array(F.collect_list(F.struct("word", "occurrences"))).alias("found")).checkpoint()
    holders = found.select(F.explode("found.word").alias("word")).groupBy("word").agg(F.count("*").alias("holders"))
    wanted = wanted.join(holders, "word").select(
        "search_id", "word", "holders", F.log(F.lit(float(titles)) / F.col("holders")).alias("rarity")).checkpoint()
    asked, matches = wanted.agg(F.count("*"), F.sum("holders")).first()
    blocks = max(searches.sparkSession.sparkContext.defaultParallelism, (matches or 0) // BLOCK_MATCHES)
    wanted = wanted.drop("holders")
    dealt = found.repartitionByRange(blocks, "show_id").withColumn("block", F.spark_partition_id()).checkpoint()
    scored = dealt.repartition(blocks, "block").select("block", "show_id", F.explode("found").alias("f")).select(
        "block", "show_id", "f.*").join(F.broadcast(wanted) if asked <= BROADCAST_WORDS else wanted, "word").groupBy(
        "block", "search_id", "show_id").agg(F.round(F.sum(F.col("occurrences") * F.col("rarity")), 6).alias("score"))
    return rank_matches(scored, blocks)


def catalogue_search(spark: SparkSession, folder: str) -> DataFrame:
    """Current titles whose descriptions match each free-text search."""
    return search_titles(read_table(spark, folder, "title_searches"), analytics.description_word_index(spark, folder),
                         current_catalogue(spark, folder).count())


CATALOGUE_SEARCH_SQL = f"""WITH i AS ({analytics.DESCRIPTION_WORD_INDEX_SQL}),
t AS (WITH {analytics.CAT} SELECT count(*) AS titles FROM cat),
r AS (SELECT word, ln((SELECT titles FROM t) / count(*)) AS rarity FROM i GROUP BY word),
q AS (SELECT DISTINCT search_id, lower(unnest(regexp_extract_all(query_text, '[\\p{{L}}\\p{{N}}]+'))) AS word FROM title_searches),
s AS (SELECT search_id, show_id, round(sum(occurrences * rarity), 6) AS score
  FROM q JOIN r USING (word) JOIN i USING (word) GROUP BY ALL)
SELECT search_id, show_id, score, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, show_id) AS INTEGER) AS rank
FROM s"""
