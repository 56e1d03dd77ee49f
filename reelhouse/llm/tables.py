"""Small helpers that several corpus operators share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most bits of a bitmap of hashes; it is sent to every executor.
BITMAP_BITS = 1 << 27


def broadcast_if_small(df: DataFrame, max_cells: int, cells: Column | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_cells`` rows, or
    values where ``cells`` counts those of a row; otherwise unchanged, so that
    Spark joins it by a shuffle. ``df`` is counted first: pass a written or
    checkpointed table."""
    total = df.agg(F.count("*") if cells is None else F.sum(cells)).first()[0] or 0
    return F.broadcast(df) if total <= max_cells else df


def without_ids(documents: DataFrame, found: DataFrame, max_ids: int = 2_000_000) -> DataFrame:
    """``documents`` without those whose doc_id ``found`` holds; rows without
    an id stay. Up to ``max_ids`` ids are sent to every executor, so that the
    texts need no shuffle."""
    return documents.join(broadcast_if_small(found.select("doc_id").distinct().checkpoint(), max_ids), "doc_id", "left_anti").select(
        documents.columns)


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def hash_bitmap(hashes: DataFrame, bits_each: int) -> np.ndarray:
    """A bitmap that holds all ``hashes`` (hash long), with ``bits_each`` bits
    or more for each as far as ``BITMAP_BITS`` allow. Other hashes may seem to
    be in it. Pass a checkpointed table."""
    bits = min(BITMAP_BITS, 1 << (64 + bits_each * hashes.count()).bit_length())
    rows = hashes.groupBy(F.shiftright(F.col("hash").bitwiseAND(F.lit(bits - 1)), 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(hash & 63 AS INT)))").alias("bits")).toArrow()
    bitmap = np.zeros(bits // 64, np.uint64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` (unsigned) the bitmap holds."""
    place = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
