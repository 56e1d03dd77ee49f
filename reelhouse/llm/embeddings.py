"""Near-duplicate vectors by locality-sensitive spherical-cap filters.

Filter directions form a random product code: each is put together from one
codeword for each half of the (randomly rotated) space, so a few codewords
give many directions, and those whose cap holds a vector are listed without
scoring all of them. Vectors meet where they fall into the same cap, and each
meeting pair is checked by its cosine in double precision.

Equal vectors count as one, with a weight. A pair that shares several caps is
counted in the first. Crowded caps are cut into blocks that are compared two
by two in separate tasks; only link counts and a spanning forest leave them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

LEAST_COSINE = 0.98
#: Codewords for each half of the space; their square is the number of caps.
CODEWORDS = 64
#: Caps that hold a vector on average, and the least number it is given.
CAPS_PER_VECTOR = 16
LEAST_CAPS = 4
#: Vectors in a block of a crowded cap.
BLOCK_ROWS = 1000
SEED = 11


class Caps:
    """The filter directions for vectors of ``dims`` components."""

    def __init__(self, dims: int, codewords: int = CODEWORDS):
        rng = np.random.default_rng(SEED + dims)
        self.rotation = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
        halves = [rng.normal(size=(codewords, n)) for n in (dims - dims // 2, dims // 2)]
        self.halves = [h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves]
        sample = rng.normal(size=(2000, dims))
        scores = self._scores(sample / np.linalg.norm(sample, axis=1, keepdims=True))
        full = (scores[0][:200, :, None] + scores[1][:200, None, :]).ravel()
        self.least = float(np.quantile(full, 1 - min(0.5, CAPS_PER_VECTOR / codewords ** 2)))

    def _scores(self, vectors: np.ndarray) -> list[np.ndarray]:
        turned, cut = vectors @ self.rotation, self.halves[0].shape[1]
        return [turned[:, :cut] @ self.halves[0].T, turned[:, cut:] @ self.halves[1].T]

    def of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """For each unit vector the sorted numbers of the caps that hold it."""
        first, second = self._scores(vectors)
        n = second.shape[1]
        out = []
        for a, b in zip(first, second, strict=True):
            near = np.flatnonzero(a + b.max() >= self.least)  # the others reach no cap
            i, j = np.nonzero(a[near, None] + b >= self.least)
            found = near[i] * n + j
            if len(found) < LEAST_CAPS:
                found = np.argsort(-(a[:, None] + b).ravel(), kind="stable")[:LEAST_CAPS]
            out.append(np.sort(found))
        return out


def _unit(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _link_block(block: pa.Table, least: float) -> pa.Table:
    """Links within a block, or between the two parts it holds: for each
    vector the copies it links with here, and a vector of its group."""
    ids, copies = (block[c].to_numpy() for c in ("id", "copies"))
    part, caps, vectors = block["part"].to_numpy(), block["caps"].to_pylist(), _unit(block["embedding"])
    cap, one, other = (block[c][0].as_py() for c in ("cap", "one", "other"))
    links, group = np.zeros(len(ids), np.int64), list(range(len(ids)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    left, right = np.flatnonzero(part == one), np.flatnonzero(part == other)
    cosines = vectors[left] @ vectors[right].T
    for a, b in zip(*np.nonzero(cosines >= least), strict=True):
        i, j = left[a], right[b]
        if (one != other or i < j) and min(set(caps[i]).intersection(caps[j])) == cap:
            links[i] += copies[j]
            links[j] += copies[i]
            group[root(int(i))] = root(int(j))
    some = np.flatnonzero(links)
    return pa.table({"id": ids[some], "links": links[some], "with": ids[[root(int(i)) for i in some]].astype(np.int64)})


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row for each of ``vectors`` (vec_id, embedding, label): ``n_links``,
    how many others of the same label were found with a cosine of at least
    ``least``; ``component_id``, the least vec_id that links connect it with,
    itself included; and ``kept``, whether that is itself.

    Vectors link with nothing if they or their label are null, if they are
    zero, or if they hold null or non-finite components. Vectors of different
    length do not link.
    """
    spark = vectors.sparkSession
    workspace(spark)
    ship_package(spark)
    usable = (F.col("label").isNotNull() & (F.size("embedding") > 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    keyed = rows.withColumn("content", F.when(usable, F.struct(
        F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "embedding", "label").alias("b"))))
    groups = keyed.where("content IS NOT NULL").groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint()
    distinct = rows.join(groups, F.col("vec_id") == F.col("id")).select(
        "id", "copies", "label", F.size("embedding").alias("dims"), "embedding")

    def place(batches):
        known: dict[int, Caps] = {}
        for batch in batches:
            for dims in set(batch["dims"].to_pylist()):
                own = batch.filter(pa.array(batch["dims"].to_numpy() == dims))
                caps = known.setdefault(dims, None) or Caps(dims)
                known[dims] = caps
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(caps.of(_unit(own["embedding"])), pa.list_(pa.int64()))], [*own.schema.names, "caps"])

    placed = distinct.mapInArrow(place, f"{distinct._jdf.schema().toDDL()}, caps array<long>").checkpoint()
    meeting = placed.withColumn("cap", F.explode("caps"))
    crowd = meeting.groupBy("label", "dims", "cap").agg(F.count("*").alias("n")).where("n > 1").select(
        "label", "dims", "cap", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("parts"))
    blocks = (meeting.join(crowd, ["label", "dims", "cap"])
              .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
              .withColumn("beside", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"one": F.least("part", "beside"), "other": F.greatest("part", "beside")}))
    found = blocks.groupBy("label", "dims", "cap", "one", "other").applyInArrow(
        lambda block: _link_block(block, least), "id long, links long, with long").checkpoint()

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    linked = connected_components(found.where("id != with").select(F.col("id").alias("src"), F.col("with").alias("dst")))
    groups = groups.join(links, "id", "left").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "content").join(groups, "content", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
