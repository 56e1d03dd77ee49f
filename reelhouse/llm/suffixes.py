"""Removal of byte strings of a given length that occur in earlier documents.

**Segments.** Every window of ``length`` bytes is filed under an anchor, the
least hash among the short strings inside it. Equal windows have equal anchors,
so only anchors that several documents hold can repeat anything; the other
text is not looked at again. Neighbouring windows with one anchor make a
segment, and equal segments count once, with the least document that has them.

**Merged transforms.** The segments of an anchor are gathered. Shards of them
are sorted into Burrows-Wheeler transforms, and the transforms are merged by
refining their interleave: it starts as one shard after the other and is sorted
again and again, stably, by the two bytes before each suffix, which orders it by
two more bytes each time. No suffix is compared. Neighbours that were ever told
apart have a shorter common prefix; the others form the intervals of windows
that repeat, and each interval gets its least document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small, hash_bitmap, in_bitmap
from reelhouse.llm.words import SpanHash, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

LENGTH = 50
#: Bytes of an anchor, and the most windows of a segment.
ANCHOR = 24
SEGMENT_WINDOWS = 32
ANCHOR_BITS = 16
#: Segments of one shard, of one merge on average, and of one anchor at most;
#: the windows of anchors with more are compared by their hashes.
SHARD_SEGMENTS = 2_000
MERGE_SEGMENTS = 8_000
ANCHOR_SEGMENTS = 200_000
#: Removed spans are sent to every executor up to this many.
BROADCAST_SPANS = 2_000_000


class Segments:
    """The segments of a slice of texts: their ``anchors``, their first byte
    ``starts``, the end of their last window ``ends``, and the text's row."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, length: int):
        self.spans, anchor = SpanHash(raw), min(ANCHOR, length)
        least = self.spans.windows(anchor)
        wanted, width = length - anchor + 1, 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        # Runs of windows with one anchor. The last places of a text, where no
        # whole window starts, make runs of their own, which are dropped.
        new = np.ones(len(least) + 1, bool)
        new[1:-1] = least[1:] != least[:-1]
        stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        new[np.minimum(np.concatenate((offsets, stops)), len(least))] = True
        begins = np.flatnonzero(new)
        size, begins = np.diff(begins), begins[:-1]
        parts = -(-size // SEGMENT_WINDOWS)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        begins, last = np.repeat(begins, parts) + part * SEGMENT_WINDOWS, np.repeat(begins + size - 1, parts)
        rows = np.searchsorted(offsets, begins, "right") - 1
        self.anchors, self.rows = least[begins], rows
        self.starts, self.ends = begins, np.minimum(last, begins + SEGMENT_WINDOWS - 1) + length
        self.keep(begins + length <= offsets[rows + 1])

    def keep(self, chosen: np.ndarray) -> None:
        self.anchors, self.rows = self.anchors[chosen], self.rows[chosen]
        self.starts, self.ends = self.starts[chosen], self.ends[chosen]

    @property
    def keys(self) -> np.ndarray:
        return self.spans(self.starts, self.ends).view(np.int64)


def shared_anchors(documents: DataFrame, length: int) -> DataFrame:
    """(hash) of every anchor that several rows of ``documents`` hold; of a
    hash only the lowest bits are given, 38 or more. Tasks send the anchors in
    sorted blocks of four bytes each."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 << max(6, (size >> 28).bit_length())

    def anchors(batches):
        for batch in batches:
            found, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for row, raw, offsets in text_slices(batch["text"]):
                here = Segments(raw, offsets, length)
                found.append(here.anchors & np.uint64((blocks << 32) - 1))
                rows.append(row + here.rows)
            hashes, rows = np.concatenate(found), np.concatenate(rows)
            order = np.argsort(hashes, kind="stable")
            hashes, rows = hashes[order], rows[order]
            first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]) != 0)
            last = np.append(first[1:], len(rows)) - 1
            # Twice if several texts of this batch have the anchor.
            hashes = np.repeat(hashes[first], 1 + (rows[first] != rows[last]) if len(first) else first)
            ends = np.searchsorted(hashes, np.arange(blocks + 1, dtype=np.uint64) << np.uint64(32))
            yield pa.record_batch([pa.array(np.arange(blocks)), pa.Array.from_buffers(
                pa.large_binary(), blocks, [None, pa.py_buffer(4 * ends), pa.py_buffer(hashes.astype(np.uint32))]).cast(pa.binary())],
                ["block", "hashes"])

    def shared(table: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(table["hashes"].to_pylist()), np.uint32))
        again = np.unique(hashes[1:][hashes[1:] == hashes[:-1]]).astype(np.int64)
        return pa.table([again + (table["block"][0].as_py() << 32)], ["hash"])

    return documents.select("text").mapInArrow(anchors, "block long, hashes binary").groupBy("block").applyInArrow(shared, "hash long")


def sorted_transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes of ``texts`` in order, and their transform:
    the two bytes before each. Each text is closed by an end mark and read as a
    circle. Ranks by the first 8 bytes are doubled in length until they cover
    the longest text."""
    size = np.array([len(t) + 1 for t in texts])
    ends = np.repeat(np.cumsum(size), size)
    raw = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    after = np.arange(1, len(raw) + 1, dtype=np.int32)
    after[after == ends] -= size
    before = np.empty_like(after)
    before[after] = np.arange(len(raw), dtype=np.int32)
    pairs = raw[before[before]].astype(np.uint16) << np.uint16(8) | raw[before]
    rank, covered = raw.astype(np.uint64), 1
    while True:
        rank = rank << np.uint64(8 * covered if covered < 8 else 32) | rank[after]
        after, covered = after[after], 2 * covered
        if covered >= 8:
            order = np.argsort(rank)
            ordered = rank[order]
            rank[order] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1]))).astype(np.uint64)
            if covered >= size.max():
                return order, pairs[order]


def merge_transforms(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The interleave of sorted ``transforms`` by the first ``length`` bytes
    (an even number) of their suffixes: where the suffixes of all shards, one
    shard after the other, go; and the interval of each place of the merged
    order, numbered from 0, in which these bytes are equal."""
    pairs = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms), dtype=np.uint8 if len(transforms) < 256 else np.uint16),
                      [len(t) for t in transforms])
    interval = np.zeros(len(pairs), np.int32)
    merged = np.empty_like(pairs)
    for _ in range(length // 2):
        merged[np.argsort(shard, kind="stable")] = pairs
        order = np.argsort(merged, kind="stable")
        shard, interval, ordered = shard[order], interval[order], merged[order]
        differs = (ordered[1:] != ordered[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(differs, out=interval[1:])
    return np.argsort(shard, kind="stable"), interval


def least_documents(segments: list[bytes], documents: np.ndarray, length: int) -> list[np.ndarray]:
    """For each window of each segment, the least of ``documents`` whose
    segment has the same window somewhere."""
    shards = [segments[i:i + SHARD_SEGMENTS] for i in range(0, len(segments), SHARD_SEGMENTS)]
    built, base, orders = [], 0, []
    for shard in shards:
        order, transform = sorted_transform(shard)
        orders.append(order + base)
        built.append(transform)
        base += len(order)
    even = length - length % 2
    place, interval = merge_transforms(built, even)
    size = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(size)
    windows = np.arange(base) + length < np.repeat(ends, size)
    held = np.where(windows, np.repeat(documents, size), np.iinfo(np.int64).max)
    at = np.empty(base, np.int64)
    at[place] = np.concatenate(orders)
    group = np.empty(base, np.int64)
    group[at] = interval
    if length % 2:  # the last byte of windows of odd length
        raw = np.frombuffer(b"\xff".join(segments) + b"\xff", np.uint8)
        last = raw[np.minimum(np.arange(base) + length - 1, base - 1)]
        group = np.unique(group * 256 + last, return_inverse=True)[1]
    least = np.full(int(group.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, held)
    return [least[group[end - n:end - length]] for end, n in zip(ends.tolist(), size.tolist(), strict=True)]


RUNS = "anchor long, key long, first int, last int, least long"


def merged_windows(segments: DataFrame, length: int) -> DataFrame:
    """(anchor, key, first, last, least) of ``segments`` (merge, anchor, key,
    segment, least, most): runs of windows of a segment, by number, with the
    least document that has them, if it comes before the last document that has
    the segment. Segments of one ``merge`` are compared."""
    def merge(table: pa.Table) -> pa.Table:
        found = least_documents(table["segment"].to_pylist(), table["least"].to_numpy(), length)
        row = np.repeat(np.arange(len(found)), [len(f) for f in found])
        number = np.concatenate([np.arange(len(f)) for f in found])
        least = np.concatenate(found)
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (least[1:] != least[:-1])
        begins = np.flatnonzero(new)
        last = np.append(begins[1:], len(row)) - 1
        early = least[begins] < table["most"].to_numpy()[row[begins]]
        begins, last = begins[early], last[early]
        rows = pa.array(row[begins])
        return pa.table([table["anchor"].take(rows), table["key"].take(rows), pa.array(number[begins].astype(np.int32)),
                         pa.array(number[last].astype(np.int32)), pa.array(least[begins])], ["anchor", "key", "first", "last", "least"])

    return segments.groupBy("merge").applyInArrow(merge, RUNS)


def hashed_windows(segments: DataFrame, length: int) -> DataFrame:
    """The same as ``merged_windows`` for anchors with very many segments,
    whose windows meet by hash, combined before the shuffle."""
    windows = segments.select("anchor", "key", "least", "most", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.length("segment") - length + 1),
        lambda i: F.sha2(F.substring(F.col("segment"), i, F.lit(length)), 256))).alias("number", "window")).withColumn(
        "number", F.col("number").cast("int"))
    least = windows.groupBy("window").agg(F.min("least").alias("least"))
    return windows.drop("least").join(least, "window").where("least < most").select("anchor", "key", F.col("number").alias("first"),
                                                              F.col("number").alias("last"), "least")


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, spans) of each of ``documents`` (doc_id, text) that has bytes
    covered by a string of ``length`` bytes that also starts in a document with
    a smaller id; ``spans`` are the (start, end) of these bytes in order."""
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    shared = spark.sparkContext.broadcast(hash_bitmap(shared_anchors(documents, length).checkpoint(), ANCHOR_BITS))

    def candidates(batch, bitmap):
        ids = batch["doc_id"].to_numpy()
        for row, raw, offsets in text_slices(batch["text"]):
            here = Segments(raw, offsets, length)
            here.keep(in_bitmap(bitmap, here.anchors))
            yield ids[row + here.rows], raw, offsets, here

    def by_key(ids, keys):
        """For each key a place, and the least and the greatest id."""
        order = np.lexsort((ids, keys))
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = keys[order][1:] != keys[order][:-1]
        bounds = np.flatnonzero(new)
        first, last = order[bounds[:-1]], order[bounds[1:] - 1]
        return first, ids[first], ids[last]

    def keys(batches):
        for batch in batches:
            found = [(here.anchors, here.keys, ids) for ids, _, _, here in candidates(batch, shared.value)]
            if found:
                anchors, keys, ids = map(np.concatenate, zip(*found, strict=True))
                chosen, least, most = by_key(ids, keys)
                yield pa.record_batch([anchors[chosen].view(np.int64), keys[chosen], least, most], ["anchor", "key", "least", "most"])

    # Equal segments of a batch are one row, so few rows share an anchor even
    # if most documents hold it.
    ends = F.min("least").alias("least"), F.max("most").alias("most")
    found = documents.mapInArrow(keys, "anchor long, key long, least long, most long").repartition("anchor").groupBy(
        "anchor", "key").agg(*ends).withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).checkpoint()
    several = found.where("n > 1")
    merges = max(1, several.count() // MERGE_SEGMENTS)
    compared = spark.sparkContext.broadcast(hash_bitmap(several.select(F.col("anchor").alias("hash")).distinct(), ANCHOR_BITS))

    def segments(batches):
        for batch in batches:
            found = []
            for ids, raw, _, here in candidates(batch, compared.value):
                size = here.ends - here.starts
                ends = np.concatenate(([0], np.cumsum(size)))
                text = raw[np.arange(ends[-1]) + np.repeat(here.starts - ends[:-1], size)]
                found.append((here.anchors, here.keys, ids, pa.Array.from_buffers(
                    pa.large_binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(text)])))
            if found:
                *numbers, texts = zip(*found, strict=True)
                anchors, keys, ids = map(np.concatenate, numbers)
                chosen, least, most = by_key(ids, keys)
                yield pa.record_batch([
                    pa.array(anchors[chosen].view(np.int64)), pa.array(keys[chosen]), pa.concat_arrays(texts).take(
                        pa.array(chosen)).cast(pa.binary()), pa.array(least), pa.array(most)], ["anchor", "key", "segment", "least", "most"])

    crowded = F.broadcast(several.where(F.col("n") > ANCHOR_SEGMENTS).select("anchor").distinct())  # few: each has many segments
    rows = documents.mapInArrow(segments, "anchor long, key long, segment binary, least long, most long")
    merge = F.pmod(F.xxhash64("anchor"), F.lit(merges)).alias("merge")
    ordinary = rows.join(crowded, "anchor", "left_anti").select(merge, "*").repartition("merge").groupBy(
        "merge", "anchor", "key", "segment").agg(*ends)
    # The only segment of an anchor repeats as a whole or not at all.
    runs = found.where("n = 1 AND least < most").select(
        "anchor", "key", F.lit(0).alias("first"), F.lit(None).cast("int").alias("last"), "least")
    runs = runs.unionByName(merged_windows(ordinary, length)).unionByName(
        hashed_windows(rows.join(crowded, "anchor", "left_semi"), length)).checkpoint()
    repeated = spark.sparkContext.broadcast(hash_bitmap(runs.select(F.col("key").alias("hash")), ANCHOR_BITS))

    def places(batches):
        for batch in batches:
            for ids, _, offsets, here in candidates(batch, shared.value):
                chosen = in_bitmap(repeated.value, here.keys.view(np.uint64))
                here.keep(chosen)
                yield pa.record_batch([ids[chosen], here.starts - offsets[here.rows], (here.ends - here.starts - length).astype(
                    np.int32), here.anchors.view(np.int64), here.keys], ["doc_id", "start", "whole", "anchor", "key"])

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def joined(spans: pa.Array) -> pa.Array:
        out = []
        for row in spans.to_pylist():
            runs = []
            for span in row:
                if runs and span["start"] <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], span["end"])
                else:
                    runs.append(span)
            out.append(runs)
        return pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return documents.mapInArrow(places, "doc_id long, start long, whole int, anchor long, key long").join(
        runs, ["anchor", "key"]).where("least < doc_id").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct(
            (F.col("start") + F.col("first")).alias("start"),
            (F.col("start") + F.coalesce("last", "whole") + length).alias("end")))).alias("spans")).select(
        "doc_id", joined("spans").alias("spans"))


def drop_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row for each document (doc_id, text): ``n_bytes`` of its UTF-8 text,
    ``kept``, the bytes that no string of ``length`` bytes covers that also
    starts in a document with a smaller id, ``n_removed`` and ``n_spans``, the
    number of bytes and of runs removed. Strings are judged on the input, so
    what is removed elsewhere still counts. ``kept`` is binary, as a run may
    end within a character.

    A null text is empty. Documents without an id lose nothing and take
    nothing from others, and rows that share an id lose what any of them
    repeats at the same place."""
    workspace(documents.sparkSession)
    found = broadcast_if_small(repeated_spans(documents, length).checkpoint(), BROADCAST_SPANS, F.size("spans"))

    @F.arrow_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
            parts, at = [], 0
            for span in gone or ():
                parts.append(text[at:span["start"]])
                at = span["end"]
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(len(text) - len(kept[-1]))
            runs.append(len(parts))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text")).join(found, "doc_id", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        "doc_id", "n_bytes", "cut.n_removed", "cut.n_spans", "cut.kept")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated byte strings take from each document, and a digest of what
    is left."""
    return drop_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
