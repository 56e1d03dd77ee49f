"""Drawing the documents that look most like a target collection.

Words (and runs of words) of all texts are hashed into a fixed number of
buckets. The share of each bucket in the target texts over its share in the
corpus gives the bucket a gain, and a document's weight is the mean gain of
its features. Adding Gumbel noise to the weights and taking the highest scores
draws without replacement in proportion to the exponential of the weights.

The highest scores are found by a distributed quickselect. Random rows serve
as pivots; exact counts of the rows before, on and after each pivot narrow the
range that holds the last row to draw, until a pivot is that row. Only the rows
drawn are then sorted and ranked.
"""

from __future__ import annotations

import math
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.words import Words, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

BUCKETS = 10_000
#: Features are runs of up to so many words.
LONGEST = 1
#: Share of the documents to draw, and the words that make one eligible.
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
#: Pivots of one round of the quickselect.
PIVOTS = 32

#: Words are runs of ASCII letters and digits and of characters beyond ASCII.
_SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Checksums of words up to this length are computed for all words at once.
_SHORT = 64


@lru_cache(maxsize=1)
def _crc_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ (steps & np.uint32(1)) * np.uint32(0xEDB88320)
    return steps


def extend_crc32(crc: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 values continued with the bytes starts[i]:ends[i] of ``raw``."""
    steps, size = _crc_steps(), ends - starts
    out = ~crc
    left = np.flatnonzero((size > 0) & (size <= _SHORT))
    state, at, size_left = out[left], starts[left], size[left]
    for done in range(1, _SHORT + 1):
        if not len(left):
            break
        state = steps[(state ^ raw[at]) & np.uint32(255)] ^ (state >> np.uint32(8))
        ended = size_left == done
        out[left[ended]] = state[ended]
        left, state, at, size_left = left[~ended], state[~ended], at[~ended] + 1, size_left[~ended]
    out = ~out
    for i in np.flatnonzero(size > _SHORT).tolist():
        out[i] = zlib.crc32(raw[starts[i]:ends[i]], int(crc[i]))
    return out


def feature_buckets(words: Words, longest: int, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each run length, the buckets of all runs and the bounds of each
    text's share of them."""
    out = []
    crc = np.zeros(len(words.starts), np.uint32)
    space = np.array([0x20], np.uint8)
    for length in range(1, longest + 1):
        n = max(0, len(words.starts) - length + 1)
        crc = crc[:n]
        if length > 1:
            crc = extend_crc32(crc, space, np.zeros(n, np.int64), np.ones(n, np.int64))
        crc = extend_crc32(crc, words.raw, words.starts[length - 1:], words.ends[length - 1:])
        # A run that starts among a text's last words would leave the text.
        inside = np.searchsorted(words.first, np.arange(n), "right") == np.searchsorted(
            words.first, np.arange(length - 1, n + length - 1), "right")
        before = np.concatenate(([0], np.cumsum(inside)))
        out.append((crc[inside] % np.uint32(buckets), before[np.minimum(words.first, n)]))
    return out


def bucket_counts(texts: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, raw, offsets in text_slices(batch["text"]):
                for found, _ in feature_buckets(Words(raw, offsets, separators=_SEPARATORS), longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its
    share in the corpus, one feature added to every bucket, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document; the weight is
    the mean gain rounded down, 0 for a text without words."""
    ship_package(documents.sparkSession)

    def weigh(batches):
        for batch in batches:
            columns = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            n_words, n_features, total = columns
            for row, raw, offsets in text_slices(batch["text"]):
                words, rows = Words(raw, offsets, separators=_SEPARATORS), slice(row, row + len(offsets) - 1)
                n_words[rows] = np.diff(words.first)
                for found, first in feature_buckets(words, longest, len(gains)):
                    sums = np.concatenate(([0], np.cumsum(gains[found])))
                    n_features[rows] += np.diff(first)
                    total[rows] += np.diff(sums[first])
            yield pa.record_batch([batch["doc_id"], *map(pa.array, (n_words, n_features, total // np.maximum(n_features, 1)))],
                                  ["doc_id", "n_words", "n_features", "weight"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        weigh, "doc_id long, n_words long, n_features long, weight long")


def kth_key(keys: DataFrame, k: int) -> tuple[int, int]:
    """The k-th of all ``keys`` (a, b), both long and not null, in ascending
    order; k counts from 1. Pass a checkpointed table: every round reads it."""
    key, rest, before, turn = F.struct("a", "b"), keys, 0, 0

    def literal(pivot):
        return F.struct(*[F.lit(x).cast("long").alias(name) for x, name in zip(pivot, "ab", strict=True)])

    while True:
        turn += 1
        pivots = sorted({tuple(r) for r in rest.orderBy(F.xxhash64("a", "b", F.lit(turn))).limit(PIVOTS).collect()})
        known = F.array(*map(literal, pivots))
        counts = {(passed, on): n for passed, on, n in rest.groupBy(
            F.size(F.filter(known, lambda p: p < key)), F.array_contains(known, key)).count().collect()}
        for i in range(len(pivots) + 1):
            between = counts.get((i, False), 0)
            if before + between >= k:
                rest = keys.where(F.lit(True) if i == 0 else key > literal(pivots[i - 1])).where(
                    F.lit(True) if i == len(pivots) else key < literal(pivots[i]))
                break
            before += between + counts.get((i, True), 0)
            if before >= k:
                return pivots[i]


def draw(scored: DataFrame, k: int) -> DataFrame:
    """``scored`` (doc_id, n_features, weight, score, eligible) with ``rank``:
    1 to k for the k highest scores of eligible rows, the smaller doc_id first
    among equals, null for all others. Pass a checkpointed table."""
    unranked = F.lit(None).cast("long").alias("rank")
    if k < 1:
        return scored.select("*", unranked)
    last = kth_key(scored.where("eligible").select((-F.col("score")).alias("a"), F.col("doc_id").alias("b")), k)
    ahead = F.col("eligible") & (F.struct((-F.col("score")).alias("a"), F.col("doc_id").alias("b"))
                                 <= F.struct(F.lit(last[0]).cast("long").alias("a"), F.lit(last[1]).cast("long").alias("b")))
    drawn = scored.where(ahead)
    # Scores are whole numbers within some ten thousands, so this table is
    # small however many rows are drawn, and no score holds a large share.
    offsets = drawn.groupBy("score").count().select("score", (F.sum("count").over(
        Window.orderBy(F.desc("score"))) - F.col("count")).alias("better"))
    rank = F.col("better") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    ranked = drawn.join(F.broadcast(offsets), "score").withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= k, F.col("rank"))).select(*scored.columns, "rank")
    return ranked.unionByName(scored.where(~ahead).select("*", unranked))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
             longest: int = LONGEST, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """One row (doc_id, n_features, weight, score, rank) for each document
    (doc_id, text). ``rank`` numbers the documents drawn, ``percent`` of those
    with at least ``least_words`` words, from the best score on; it is null for
    the others. ``target`` (text) holds the texts to resemble.

    A null text has no words, and its weight is 0. Documents without an id get
    no score and are not drawn. Rows that share an id each count."""
    workspace(documents.sparkSession)
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    drawn_hash = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_hash.cast("double") + 0.5) / 4294967296.0)))
    scored = document_weights(documents, gains, longest).withColumn("score", (F.col("weight") + noise).cast("long")).select(
        "doc_id", "n_features", "weight", "score",
        (F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)).alias("eligible")).checkpoint()
    return draw(scored, percent * scored.where("eligible").count() // 100).drop("eligible")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by likeness to the benchmark's texts, and the
    ranks of those drawn."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
