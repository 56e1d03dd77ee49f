"""Removal of passages that repeat in a corpus, wherever they start.

Texts are cut where a gear rolling hash of the last 16 bytes meets a
condition. The cuts depend on nearby content alone, so a passage is cut the
same way in every document, also after insertions before it. Chunks whose
digest occurs more than once are repeats; adjoining repeats form a passage,
and passages of some length are removed from all places but the first, in the
document with the least id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small
from reelhouse.llm.words import SpanHash, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

#: One place in so many (a power of two) is a cut; cuts keep this distance.
CUT_ONE_IN = 32
LEAST_CHUNK = 16
#: Bytes of adjoining repeated chunks that make a passage. The parts of a
#: passage before its first cut and after its last are not counted.
LEAST_PASSAGE = 160
#: Documents with passages are sent to every executor up to this many.
BROADCAST_IDS = 1_000_000

_GEAR = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
PASSAGES = "doc_id long, passages array<struct<start:long,size:long,first_doc_id:long,kept:boolean>>"


def chunk_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the chunks of a slice of texts begin; a text's start always
    begins one, and no character is split."""
    rolling = _GEAR[raw]
    for width in (1, 2, 4, 8):
        rolling[width:] = rolling[width:] + (rolling[:-width] << np.uint64(width))
    cut = (rolling >> np.uint64(10)) % np.uint64(CUT_ONE_IN) == 0
    places = np.flatnonzero(cut[:-1]) + 1
    places = places[raw[places] & 0xC0 != 0x80]
    first = offsets[np.searchsorted(offsets, places, "right") - 1]
    # The hash of a text's first bytes still holds the text before it.
    places = places[places - first >= LEAST_CHUNK]
    if len(places):
        places = places[np.diff(places, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    return np.union1d(places, offsets[:-1][np.diff(offsets) > 0])


def text_chunks(documents: DataFrame) -> DataFrame:
    """(doc_id, start, size, a, b) of every chunk; start and size in bytes, a
    and b its 128-bit digest."""
    ship_package(documents.sparkSession)

    def cut(batches):
        for batch in batches:
            for row, raw, offsets in text_slices(batch["text"]):
                starts = chunk_starts(raw, offsets)
                if not len(starts):
                    continue
                ends = np.append(starts[1:], len(raw))
                rows = np.searchsorted(offsets, starts, "right") - 1
                digests = [SpanHash(x)(starts, ends).view(np.int64) for x in (raw, _GEAR[raw])]
                yield pa.record_batch([batch["doc_id"].take(pa.array(row + rows)), pa.array(starts - offsets[rows]),
                                       pa.array(ends - starts), *map(pa.array, digests)], ["doc_id", "start", "size", "a", "b"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, size long, a long, b long")


def repeated_passages(documents: DataFrame, least: int = LEAST_PASSAGE) -> DataFrame:
    """(doc_id, passages) of every document that holds a passage of at least
    ``least`` bytes whose chunks occur elsewhere too, in other documents or in
    the same. A passage has its start and size in bytes, the least id of a
    document that holds its first chunk, and whether it is ``kept`` because
    this is its first place."""
    chunks = text_chunks(documents)
    shared = chunks.groupBy("a", "b").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where(
        "n > 1").select("a", "b", "least")
    runs = chunks.join(shared, ["a", "b"]).groupBy("doc_id").agg(F.array_sort(F.collect_list(
        F.struct("start", "size", F.col("least").alias("first_doc_id"), "a", "b"))).alias("chunks"))

    def join_runs(batches):
        for batch in batches:
            ids, found = [], []
            for doc, parts in zip(batch["doc_id"].to_pylist(), batch["chunks"].to_pylist(), strict=True):
                runs: list[list[dict]] = []
                seen = set()
                for part in parts:
                    digest = part.pop("a"), part.pop("b")
                    part["kept"] = part["first_doc_id"] == doc and digest not in seen
                    seen.add(digest)
                    if runs and runs[-1][-1]["start"] + runs[-1][-1]["size"] == part["start"]:
                        # What this document keeps stays apart from what goes.
                        if runs[-1][-1]["kept"] == part["kept"]:
                            runs[-1][-1]["size"] += part["size"]
                        else:
                            runs[-1].append(part)
                    else:
                        runs.append([part])
                runs = [part for run in runs if sum(p["size"] for p in run) >= least for part in run]
                if runs:
                    ids.append(doc)
                    found.append(runs)
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.list_(pa.struct(
                [*((n, pa.int64()) for n in ("start", "size", "first_doc_id")), ("kept", pa.bool_())])))], ["doc_id", "passages"])

    return runs.mapInArrow(join_runs, PASSAGES)


def drop_repeated_passages(documents: DataFrame, least: int = LEAST_PASSAGE) -> DataFrame:
    """All documents (doc_id, text): doc_id, the repeated ``passages`` (null if
    there are none), and ``text`` without those that are kept elsewhere. Null
    and empty texts hold no passages; documents without an id stay as they
    are. Ids are expected to be unique."""
    workspace(documents.sparkSession)
    found = repeated_passages(documents, least).checkpoint()

    @F.arrow_udf("string")
    def rest(texts: pa.Array, passages: pa.Array) -> pa.Array:
        out = []
        for text, cuts in zip(texts.to_pylist(), passages.to_pylist(), strict=True):
            if text is None or cuts is None:
                out.append(None)
                continue
            raw, kept, at = text.encode(), [], 0
            for cut in cuts:
                if not cut["kept"]:
                    kept.append(raw[at:cut["start"]])
                    at = cut["start"] + cut["size"]
            out.append(b"".join([*kept, raw[at:]]).decode())
        return pa.array(out, pa.string())

    return documents.select(F.col("doc_id").cast("long"), "text").join(
        broadcast_if_small(found, BROADCAST_IDS, F.size("passages")), "doc_id", "left").select(
        "doc_id", "passages", F.coalesce(rest(F.when(F.col("passages").isNotNull(), F.col("text")), "passages"), "text").alias("text"))


def documents_with_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated passages removed."""
    return drop_repeated_passages(read_table(spark, folder, "documents"))
