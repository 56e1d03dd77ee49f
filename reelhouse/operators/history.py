"""Version history of keyed records (slowly changing dimension, type 2).

Records of a key arrive in a total order. A new version starts wherever a
record's content differs from the record before it. The naive plan is one
window over each key, which sends a key holding a large share of the rows
to a single task. Here rows are cut into segments (key, file, block of
record positions): boundaries, counts and successors are computed inside
each bounded segment and then stitched across the small per-segment
summaries, so no task holds more than one segment of any key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENT_ROWS = 1 << 16


def version_history(rows: DataFrame, key: str, content: list[str], file_cols: list[str],
                    position: str, valid_from: str, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per version: ``key``, ``version`` (1-based), ``valid_from``,
    ``valid_to`` (start of the next version, NULL for the last), the file
    columns and position of its first record, and the ``content`` columns.

    ``rows`` are ordered within a key by ``file_cols`` (the first being the
    time of the file, which becomes valid_from), then by ``position``.
    ``valid_from`` names the file time column.
    """
    seg_cols = [key, *file_cols, "_block"]
    r = rows.select(key, *file_cols, position, *content,
                    F.struct(*[F.col(c) for c in content]).alias("_c"),
                    F.floor(F.col(position) / segment_rows).alias("_block"))
    in_seg = Window.partitionBy(*seg_cols).orderBy(position)
    r = r.withColumn("_prev", F.lag("_c").over(in_seg))

    seg = r.groupBy(*seg_cols).agg(F.min_by("_c", position).alias("_first"), F.max_by("_c", position).alias("_last"))
    seg_order = Window.partitionBy(key).orderBy(*file_cols, "_block")
    seg = seg.withColumn("_seg_starts", F.coalesce(F.lag("_last").over(seg_order) != F.col("_first"), F.lit(True)))
    r = r.join(seg.select(*seg_cols, "_seg_starts"), seg_cols)
    starts = r.where(F.when(F.col("_prev").isNull(), F.col("_seg_starts")).otherwise(F.col("_prev") != F.col("_c")))

    per_seg = starts.groupBy(*seg_cols).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy(*file_cols, "_block").rowsBetween(Window.unboundedPreceding, -1)
    nxt = Window.partitionBy(key).orderBy(*file_cols, "_block")
    per_seg = per_seg.select(*seg_cols, "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"),
                             F.lead(valid_from).over(nxt).alias("_next_from"))
    starts = starts.join(per_seg, seg_cols).withColumn("_rn", F.row_number().over(in_seg))
    valid_to = F.when(F.col("_rn") < F.col("_n"), F.col(valid_from)).otherwise(F.col("_next_from"))
    return starts.select(key, (F.col("_offset") + F.col("_rn")).cast("int").alias("version"),
                         F.col(valid_from).alias("valid_from"), valid_to.alias("valid_to"),
                         *file_cols, position, *content)


def append_versions(history: DataFrame, rows: DataFrame, key: str, content: list[str], file_cols: list[str],
                    position: str, valid_from: str) -> DataFrame:
    """Extend a history built by :func:`version_history` with rows of newer
    files: new versions are appended and each title's open version is
    closed where a newer one starts.

    The open version of a key stands for the last record delivered before,
    since a version's content is that of every record up to the next
    change. It is put in front of the key's new rows (ordered before them,
    keeping its own start), the segment is versioned, and numbers continue
    from the old open version. Rows must come from files newer than every
    file in ``history``; a late file needs a rebuild.
    """
    open_versions = history.where(F.col("valid_to").isNull())
    touched = rows.select(key).distinct()
    head = open_versions.join(touched, key).select(
        key, *[F.col("valid_from").alias(file_cols[0])],
        *[F.lit("").alias(c) if dict(rows.dtypes)[c] == "string" else F.col(c) for c in file_cols[1:]],
        position, *content, F.col("version").alias("_base"))
    fresh = rows.select(key, *file_cols, position, *content, F.lit(None).cast("int").alias("_base"))
    redone = version_history(head.unionByName(fresh), key, content, file_cols, position, valid_from)
    base = head.select(key, "_base")
    renumbered = redone.join(base, key, "left").select(
        key, (F.coalesce(F.col("_base") - 1, F.lit(0)) + F.col("version")).cast("int").alias("version"),
        *[c for c in redone.columns if c not in (key, "version")])
    replaced = open_versions.join(touched, key).select(key, F.col("version").alias("_v"))
    kept = history.join(replaced, key, "left").where(
        F.col("_v").isNull() | (F.col("version") != F.col("_v"))).drop("_v")
    return kept.unionByName(renumbered.select(*history.columns))
