"""Joins of rows with a lookup that has one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import workspace

#: A key with more rows than this is hot.
MANY_ROWS = 1_000_000


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, many: int = MANY_ROWS) -> DataFrame:
    """Join ``rows`` with the one row that ``lookup`` has for their ``key``.

    The rows of a hot key would meet in one task. There is at most one such key
    for every ``many`` rows, so their lookup rows are broadcast, and only the
    rows of other keys are shuffled. ``rows`` is read several times: pass a
    written or checkpointed table.
    """
    workspace(rows.sparkSession)
    hot_keys = rows.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > many).select(key)
    hot = lookup.join(hot_keys, key, "left_semi").checkpoint()
    if hot.isEmpty():
        return rows.join(lookup, key)
    others = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(lookup, key)
    return rows.join(F.broadcast(hot), key).unionByName(others)
