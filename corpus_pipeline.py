"""From raw documents to training sequences.

Each stage takes (spark, docs, folder), where ``docs`` is what the stage
before it kept and ``folder`` holds the other tables, and returns a DataFrame.
All but the last return the columns of ``docs``; the last returns packed
sequences. Stages are written as Parquet in between, so a lost executor never
costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontaminate, jaccard, line_dedup, packing, quality
from reelhouse.session import run_folder
from reelhouse.sources.parquet import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, folder, "labels")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove blocks of lines that other documents hold too; all rows stay,
    and ``n_chars`` follows the text."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group: texts
    that share 80% of their shingles of five words. Documents without an id
    stay."""
    return jaccard.drop_similar(docs, words=5, percent=80)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return decontaminate.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs, target = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
