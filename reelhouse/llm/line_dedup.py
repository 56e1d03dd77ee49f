"""Removal of blocks of lines that repeat across a corpus.

Texts are cut into chunks of lines by their content alone. Every two
neighbouring lines have a rolling hash, which is counted over the corpus. A
chunk is a run of lines whose pairs all occur equally often, so it begins and
ends where a repeated block does, in every text alike; long runs are also cut
where the hash meets a condition, so that texts which share only a part of one
still share chunks. Chunks never overlap.

A chunk that occurs more than once is kept at its first place (least document
id, then position) and removed elsewhere, after its bytes were compared with
the kept ones. What is kept is never removed in turn, so no line is lost. Texts
are read and written by Spark functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small, fresh_name
from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table

#: Inside a run, one pair of lines in so many is a place to cut.
CUT_ONE_IN = 16
#: Lines with text that a chunk needs to be removed.
LEAST_LINES = 2
#: Hashes of repeated pairs, or the places to cut, are sent to every executor
#: up to this many; beyond it they are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def line_pairs(documents: DataFrame) -> DataFrame:
    """(doc_id, at, digest) of every two neighbouring lines, where ``at`` is
    the 0-based number of the first."""
    def pairs(lines: Column) -> Column:
        return F.transform(F.slice(lines, 1, F.size(lines) - 1), lambda line, i: F.struct(
            i.alias("at"), F.xxhash64(line, F.get(lines, i + 1)).alias("digest")))

    return documents.select("doc_id", F.inline(_let(F.split("text", "\n", -1), pairs)))


def line_chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, chunks) of every document with lines that may repeat; a chunk
    has its first line ``start`` and the line after its last, ``end``."""
    counts = line_pairs(documents).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    pairs = line_pairs(documents).join(broadcast_if_small(counts, BROADCAST_PAIRS), "digest").groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("at", "n", (F.pmod("digest", F.lit(CUT_ONE_IN)) == 0).alias("cut")))).alias("pairs"))

    def beside(pairs: Column, x: Column, k: Column, step: int) -> Column:
        """The pair before or after x, if it shares a line with x."""
        other = F.get(pairs, k + step)
        return F.when(other["at"] == x["at"] + step, other)

    def uncut(pairs: Column) -> Column:
        # A cut leaves two lines or more on either side.
        return F.filter(pairs, lambda x, k: ~(x["cut"] & F.coalesce(
            ~beside(pairs, x, k, -1)["cut"] & ~beside(pairs, x, k, 1)["cut"], F.lit(False))))

    def chunks(pairs: Column) -> Column:
        def bounds(x: Column, k: Column) -> Column:
            before, after = (F.coalesce(beside(pairs, x, k, step)["n"], F.lit(0)) for step in (-1, 1))
            # A line between two runs goes to the one that occurs more often.
            return F.struct(F.when(before != x["n"], x["at"] + (before > x["n"]).cast("int")).alias("start"),
                            F.when(after != x["n"], x["at"] + 2 - (after > x["n"]).cast("int")).alias("end"))

        return _let(F.transform(pairs, bounds), lambda b: F.arrays_zip(
            F.filter(b["start"], lambda x: x.isNotNull()).alias("start"), F.filter(b["end"], lambda x: x.isNotNull()).alias("end")))

    # Two pairs at one place: different texts share this id, so none is cut.
    unique = F.size("pairs") == F.size(F.array_distinct(F.col("pairs")["at"]))
    return pairs.where(unique).select("doc_id", F.filter(_let(_let(F.col("pairs"), uncut), chunks),
                                                         lambda c: c["end"] - c["start"] >= LEAST_LINES).alias("chunks"))


def repeated_chunks(documents: DataFrame) -> DataFrame:
    """Every chunk of lines to remove from ``documents`` (doc_id, text), as
    (doc_id, start, end, kept_doc_id). Null texts have no lines."""
    found = line_chunks(documents).where(F.size("chunks") > 0).checkpoint()
    found = documents.select("doc_id", "text").join(broadcast_if_small(found, BROADCAST_PAIRS, F.size("chunks")), "doc_id")
    found = found.select("doc_id", F.inline(_let(F.split("text", "\n", -1), lambda lines: F.transform(
        "chunks", lambda c: F.struct(c["start"].alias("start"), c["end"].alias("end"), F.slice(
            lines, c["start"] + 1, c["end"] - c["start"]).alias("lines"))))))
    # Equal lines in a row are cut into twos, or they would repeat only as a whole.
    size, even = F.size("lines"), F.size(F.array_distinct("lines")) == 1
    pieces = F.when(even & (size >= 4), F.transform(F.sequence(F.lit(0), size - size % 2 - 2, F.lit(2)), lambda i: F.struct(
        (F.col("start") + i).alias("start"), F.when(i + 3 >= size, F.col("end")).otherwise(F.col("start") + i + 2).alias("end"),
        F.slice("lines", i + 1, F.when(i + 3 >= size, size - i).otherwise(2)).alias("lines")))).otherwise(
        F.array(F.struct("start", "end", "lines")))
    found = found.select("doc_id", F.inline(pieces)).where(F.size(F.filter("lines", lambda x: F.trim(x) != "")) >= LEAST_LINES).select(
        "doc_id", "start", "end", F.array_join("lines", "\n").alias("chunk")).withColumn("digest", F.xxhash64("chunk")).checkpoint()
    place = F.struct("doc_id", "start")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = found.join(broadcast_if_small(first.checkpoint(), BROADCAST_PAIRS), "digest")
    kept = again.where(place == F.col("first")).select("digest", F.col("chunk").alias("kept"))
    return again.where(place != F.col("first")).join(kept, "digest").where("chunk = kept").select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("kept_doc_id"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the repeated blocks, with
    ``lines_removed`` added (a column of that name is replaced). Every row and
    every other column stays; a text all of whose lines repeat becomes empty,
    a null text stays null. Ids are expected to be unique: rows that share an
    id but not the text, and rows without an id, stay as they are."""
    workspace(documents.sparkSession)
    cuts = fresh_name(documents, "cuts")
    removed = repeated_chunks(documents).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias(cuts)).checkpoint()
    removed = broadcast_if_small(removed, BROADCAST_PAIRS, F.size(cuts))
    names = [c for c in documents.columns if c.lower() != "lines_removed"]
    cuts_ = F.col(cuts)

    def rest(lines: Column) -> Column:
        def between(k: Column) -> Column:
            """The lines after cut k - 1 and before cut k."""
            start = F.coalesce(F.get(cuts_, k - 1)["end"], F.lit(0))
            return F.slice(lines, start + 1, F.coalesce(F.get(cuts_, k)["start"], F.size(lines)) - start)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(cuts_)), between)), "\n")

    text = F.when(cuts_.isNull(), F.col("text")).otherwise(_let(F.split("text", "\n", -1), rest))
    return documents.join(removed, "doc_id", "left").select(
        *[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in names],
        F.coalesce(F.aggregate(cuts_, F.lit(0), lambda n, c: n + c["end"] - c["start"]), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with repeated blocks of lines removed."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))
