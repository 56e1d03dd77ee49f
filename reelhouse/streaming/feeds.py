"""Streaming jobs over landed files.

Sources are Parquet folders read with the file stream source, which keeps
the set of processed files in its checkpoint: each file is read once, and
a restarted query resumes after the last committed micro-batch. Sinks are
``foreachBatch`` merges into :class:`VersionedState`; every merge is an
idempotent "newest wins" fold, so replays and late files cannot move the
table backwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import strip_ws
from reelhouse.operators import changes as ch
from reelhouse.operators.dedup import keep_first
from reelhouse.plans.catalogue import fold_exports
from reelhouse.schema import CATALOGUE_COLUMNS
from reelhouse.streaming.state import VersionedState


def file_stream(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files of ``source`` matching ``glob`` as a stream,
    with each row's file and position so file order is known in a batch."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select(
        "*", F.col("_metadata.file_modification_time").alias("_file_time"),
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


# -- change feed -> catalogue ---------------------------------------------------

def apply_change_stream(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                        state_root: str, checkpoint: str, files_per_trigger: int | None = None,
                        once: bool = True):
    """Fold every micro-batch of the change feed into the title state.
    With ``once`` all available files are processed and the call returns;
    otherwise the running query is returned."""
    state = VersionedState(spark, state_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = batch.drop("_file_time", "_file", "_row")
        previous = state.current(before=batch_id)
        merged = ch.winning_changes(events) if previous is None else ch.merge_changes(previous, events)
        state.commit(batch_id, merged)

    return _run(file_stream(spark, source, glob, schema, files_per_trigger), handle, checkpoint, once)


def catalogue_from_change_state(spark: SparkSession, state_root: str) -> DataFrame:
    current = VersionedState(spark, state_root).current()
    if current is None:
        raise ValueError("no micro-batch has been committed yet")
    return ch.live_titles(current)


# -- landed exports -> catalogue ------------------------------------------------

def ingest_export_stream(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                         export_files: Callable[[], DataFrame], state_root: str, checkpoint: str,
                         files_per_trigger: int | None = None, once: bool = True):
    """Fold landed export records into the current catalogue as files
    arrive. Files whose header lacks show_id are ignored; per show_id the
    version from the newest file (then first record) wins, so a file that
    lands late never replaces a newer version.

    ``export_files`` reads the list of landed files anew for every batch.
    Records whose file is not listed yet wait until it is."""
    state, waiting = VersionedState(spark, f"{state_root}/catalogue"), VersionedState(spark, f"{state_root}/waiting")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows, earlier = batch.drop("_file_time", "_file", "_row"), waiting.current(before=batch_id)
        rows = rows if earlier is None else rows.unionByName(earlier)
        listed = export_files()
        # Waiting records first: if the batch is replayed with a longer list,
        # a record may be in both tables, which is harmless, but never in none.
        waiting.commit(batch_id, rows.join(listed.select("file_id"), "file_id", "left_anti"))
        state.commit(batch_id, fold_exports(state.current(before=batch_id), rows, listed))

    return _run(file_stream(spark, source, glob, schema, files_per_trigger), handle, checkpoint, once)


def catalogue_from_export_state(spark: SparkSession, state_root: str, export_files: DataFrame) -> DataFrame:
    """The catalogue after the last batch, with the waiting records of files
    that ``export_files`` lists by now."""
    current = VersionedState(spark, f"{state_root}/catalogue").current()
    if current is None:
        raise ValueError("no micro-batch has been committed yet")
    waiting = VersionedState(spark, f"{state_root}/waiting").current()
    return fold_exports(current, waiting, export_files).select(*CATALOGUE_COLUMNS, "file_id")


# -- hourly change counts with a lateness limit -------------------------------------

_HOUR_US = 3_600_000_000
_SEGMENT_ROWS = 1 << 16


def _prefix_max_before(rows: DataFrame, value: str) -> DataFrame:
    """Add ``seen_before``: the max of ``value`` over all rows earlier in
    (file rank, row) order. Rows are cut into segments of consecutive
    positions; a running max inside each bounded segment is combined with a
    running max over the small per-segment maxima, so no single task ever
    holds the whole batch."""
    rows = rows.withColumn("_seg", F.floor(F.col("_row") / _SEGMENT_ROWS))
    per_seg = rows.groupBy("_rank", "_seg").agg(F.max(value).alias("_seg_max"))
    earlier = Window.orderBy("_rank", "_seg").rowsBetween(Window.unboundedPreceding, -1)
    per_seg = per_seg.select("_rank", "_seg", F.max("_seg_max").over(earlier).alias("_before_seg"))
    inside = Window.partitionBy("_rank", "_seg").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_inside", F.max(value).over(inside))
    return rows.join(per_seg, ["_rank", "_seg"]).withColumn(
        "seen_before", F.greatest("_before_seg", "_inside")).drop("_seg", "_before_seg", "_inside")


def count_changes_by_hour(spark: SparkSession, source: str, glob: str, schema: T.StructType,
                          root: str, checkpoint: str, lateness_hours: int = 2,
                          files_per_trigger: int | None = None, once: bool = True):
    """Count change events per UTC hour of changed_at, reading the feed as a
    stream. The watermark is the greatest received_at read so far minus
    ``lateness_hours``; an event whose hour window ended before the
    watermark current when it is read is dropped as too late. Replays of a
    change_id count once. The decision is made per event in file order, so
    the result does not depend on how the stream is cut into micro-batches.

    State per batch: the greatest received_at so far and the change_ids
    whose window can still accept events (older ones can only be late, so
    they are forgotten). Per-batch counts are written as deltas keyed by
    batch id, which makes a replayed batch a no-op.
    """
    marks = VersionedState(spark, f"{root}/marks")
    seen = VersionedState(spark, f"{root}/seen")
    deltas = VersionedState(spark, f"{root}/counts")
    lateness_us = lateness_hours * _HOUR_US

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous_mark = marks.current(before=batch_id)
        prev_max = previous_mark.first()["max_received_us"] if previous_mark is not None else None
        previous_seen = seen.current(before=batch_id)
        order = batch.select("_file_time", "_file").distinct().orderBy("_file_time", "_file").collect()
        ranks = spark.createDataFrame([(r["_file"], i) for i, r in enumerate(order)], "_file string, _rank int")
        rows = batch.join(F.broadcast(ranks), "_file").withColumn("_rus", F.unix_micros("received_at"))
        rows = _prefix_max_before(rows, "_rus")
        floor_mark = F.lit(prev_max).cast("bigint") if prev_max is not None else F.lit(None).cast("bigint")
        mark = F.greatest(floor_mark, F.col("seen_before")) - F.lit(lateness_us)
        window_start = F.floor(F.unix_micros("changed_at") / F.lit(_HOUR_US)) * F.lit(_HOUR_US)
        rows = rows.withColumn("_wstart", window_start).withColumn(
            "_late", F.coalesce((F.col("_wstart") + _HOUR_US) < mark, F.lit(False)))
        first = keep_first(rows, ["change_id"], [F.col("_rank").asc(), F.col("_row").asc()])
        if previous_seen is not None:
            first = first.join(previous_seen, "change_id", "left_anti")
        counted = first.where(~F.col("_late"))
        op = F.lower(strip_ws("op"))
        delta = counted.groupBy("_wstart").agg(
            F.count("*").alias("events"), F.count_if(op == "insert").alias("inserts"),
            F.count_if(op == "update").alias("updates"), F.count_if(op == "delete").alias("deletes"))
        deltas.commit(batch_id, delta)
        batch_max = rows.agg(F.max("_rus").alias("m")).first()["m"]
        new_max = max(v for v in (prev_max, batch_max) if v is not None) if (prev_max or batch_max) else None
        marks.commit(batch_id, spark.createDataFrame([(new_max,)], "max_received_us bigint"))
        still_open = first.select("change_id", "_wstart")
        if previous_seen is not None:
            still_open = still_open.unionByName(previous_seen)
        if new_max is not None:
            still_open = still_open.where(F.col("_wstart") + _HOUR_US >= F.lit(new_max - lateness_us))
        seen.commit(batch_id, still_open)

    return _run(file_stream(spark, source, glob, schema, files_per_trigger), handle, checkpoint, once)


def hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """The per-hour counts accumulated by :func:`count_changes_by_hour`."""
    all_deltas = VersionedState(spark, f"{root}/counts").all_versions()
    if all_deltas is None:
        raise ValueError("no micro-batch has been committed yet")
    out = all_deltas.groupBy("_wstart").agg(*[F.sum(c).alias(c) for c in ("events", "inserts", "updates", "deletes")])
    return out.select(F.timestamp_micros(F.col("_wstart").cast("bigint")).alias("window_start"),
                      *[F.col(c).cast("bigint").alias(c) for c in ("events", "inserts", "updates", "deletes")])
