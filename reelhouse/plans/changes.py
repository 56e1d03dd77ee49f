"""Reports and merges over the incremental change feed (title_changes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import utc_date
from reelhouse.operators import changes as ch
from reelhouse.operators.clean import normalize
from reelhouse.plans import sql
from reelhouse.plans.catalogue import current_catalogue
from reelhouse.schema import CATALOGUE_COLUMNS, CHANGE_PAYLOAD_COLUMNS
from reelhouse.session import run_folder
from reelhouse.sinks.snapshot import read_snapshot, write_parquet
from reelhouse.sources.parquet import read_table

_FEED_COLUMNS = ["change_id", "show_id", "op", "changed_at", "received_at", *CHANGE_PAYLOAD_COLUMNS]


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_changes")


def change_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with each change once."""
    return ch.distinct_changes(_feed(spark, folder)).select(*_FEED_COLUMNS)


CHANGE_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM title_changes"


def change_feed_upsert(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the whole feed into the catalogue table at ``table_root`` (a new,
    empty one by default) by show_id: inserts and updates upsert, deletes
    remove, replays and late arrivals cannot move a title backwards. The
    table keeps deleted titles as tombstones; the live rows are returned."""
    from reelhouse.streaming.state import VersionedState

    table = VersionedState(spark, table_root or f"{run_folder(spark, 'change-upsert')}/catalogue")
    current = table.current()
    events = _feed(spark, folder)
    merged = ch.winning_changes(events) if current is None else ch.merge_changes(current, events)
    table.append(merged)
    return ch.live_titles(table.current())


_PAYLOAD = ", ".join(sql.q(c) for c in CHANGE_PAYLOAD_COLUMNS)
_WINNERS = f"""SELECT show_id, {_PAYLOAD}, changed_at, change_id, lower({sql.strip('op')}) AS o FROM title_changes
  WHERE lower({sql.strip('op')}) IN ('insert', 'update', 'delete') AND show_id IS NOT NULL {{where}}
  QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY changed_at DESC, change_id DESC) = 1"""
CHANGE_FEED_UPSERT_SQL = (f"SELECT show_id, {_PAYLOAD}, changed_at, change_id FROM ({_WINNERS.format(where='')}) "
                          "WHERE o <> 'delete'")

AS_OF_MOMENT = dt.datetime(2026, 2, 15, tzinfo=dt.timezone.utc)


def catalogue_as_of(spark: SparkSession, folder: str, moment: dt.datetime = AS_OF_MOMENT) -> DataFrame:
    """The catalogue as the feed described it at ``moment``."""
    seconds = int(moment.timestamp())
    events = ch.as_of(_feed(spark, folder), F.timestamp_seconds(F.lit(seconds)))
    return ch.live_titles(ch.winning_changes(events)).select(
        "show_id", "title", "release_year", "changed_at", "change_id")


CATALOGUE_AS_OF_SQL = (
    "SELECT show_id, title, release_year, changed_at, change_id FROM ("
    + _WINNERS.format(where="AND changed_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00' "
                            "AND received_at <= TIMESTAMPTZ '2026-02-15 00:00:00+00'")
    + ") WHERE o <> 'delete'")


def _micros(c: str):
    return F.unix_micros(F.col(c))


def late_change_report(spark: SparkSession, folder: str, late_seconds: int = 3600) -> DataFrame:
    """Changes received more than ``late_seconds`` after they happened, and
    whether a newer change of the same title had already arrived.

    "Overtaken" needs, per event, the earliest arrival among the title's
    later changes. That is computed in hour buckets of changed_at: an exact
    suffix minimum inside the event's own bucket, plus a suffix minimum over
    the per-bucket minima of later buckets. A title with a large share of the
    feed is thus spread over many small groups instead of one.
    """
    events = ch.distinct_changes(_feed(spark, folder)).select("change_id", "show_id", "changed_at", "received_at")
    hour = F.floor(_micros("changed_at") / F.lit(3_600_000_000)).alias("hour")
    keyed = events.where(F.col("show_id").isNotNull()).select("*", hour, _micros("changed_at").alias("c_us"))
    in_bucket = Window.partitionBy("show_id", "hour").orderBy("c_us").rangeBetween(1, Window.unboundedFollowing)
    keyed = keyed.withColumn("later_here", F.min("received_at").over(in_bucket))
    per_bucket = keyed.groupBy("show_id", "hour").agg(F.min("received_at").alias("bucket_min"))
    after = Window.partitionBy("show_id").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    per_bucket = per_bucket.select("show_id", "hour", F.min("bucket_min").over(after).alias("later_buckets"))
    delay_us = _micros("received_at") - _micros("changed_at")
    late = keyed.where(delay_us > late_seconds * 1_000_000).join(per_bucket, ["show_id", "hour"], "left")
    earliest_later = F.least("later_here", "later_buckets")
    overtaken = F.coalesce(earliest_later < F.col("received_at"), F.lit(False))
    flagged = late.select("change_id", "show_id", "changed_at", "received_at",
                          F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"),
                          overtaken.alias("overtaken"))
    unkeyed = events.where(F.col("show_id").isNull()).where(delay_us > late_seconds * 1_000_000).select(
        "change_id", "show_id", "changed_at", "received_at",
        F.floor(delay_us / 1_000_000).cast("bigint").alias("delay_seconds"), F.lit(False).alias("overtaken"))
    return flagged.unionByName(unkeyed)


LATE_CHANGE_REPORT_SQL = """WITH e AS (SELECT DISTINCT change_id, show_id, changed_at, received_at FROM title_changes)
SELECT change_id, show_id, changed_at, received_at,
  CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds,
  EXISTS (SELECT 1 FROM e g WHERE g.show_id = e.show_id AND g.changed_at > e.changed_at
          AND g.received_at < e.received_at) AS overtaken
FROM e WHERE epoch_us(received_at) - epoch_us(changed_at) > 3600000000"""


def change_latency_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of change: events and approximate p50, p95 and p99 of
    the feed delay in seconds. percentile_approx keeps a bounded summary per
    group (rank error about 1/accuracy), so no day is ever sorted whole."""
    events = ch.distinct_changes(_feed(spark, folder))
    delay = ((_micros("received_at") - _micros("changed_at")) / F.lit(1_000_000.0)).alias("delay")
    per = events.select(utc_date("changed_at").alias("day"), delay)
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    out = per.groupBy("day").agg(F.count("*").alias("events"), q.alias("q"))
    return out.select("day", "events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))


def catch_up(base: DataFrame, events: DataFrame) -> DataFrame:
    """Bring ``base`` (catalogue columns and as_of) up to date with a change
    feed. Per title the newest change applies if it happened after ``as_of``
    or the title is new: a delete removes it, any other change replaces its
    columns. The feed has no cast, so a known title keeps its own."""
    fed = [c for c in CATALOGUE_COLUMNS if c in CHANGE_PAYLOAD_COLUMNS]
    newest = normalize(ch.winning_changes(events)).select("show_id", F.struct("op", "changed_at", *fed).alias("change"))
    both = base.join(newest, "show_id", "full_outer")
    applies = F.col("change").isNotNull() & (F.col("as_of").isNull() | (F.col("change.changed_at") > F.col("as_of")))
    columns = [F.when(applies, F.col(f"change.{c}")).otherwise(F.col(f"`{c}`")).alias(c) if c in fed else F.col(f"`{c}`")
               for c in CATALOGUE_COLUMNS]
    return both.where(~(applies & (F.col("change.op") == "delete"))).select(
        *columns, F.when(applies, "feed").otherwise("export").alias("source"),
        F.when(applies, F.col("change.changed_at")).otherwise(F.col("as_of")).alias("as_of"))


def catalogue_catch_up(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write one current catalogue from the landed exports and the change
    feed as the snapshot at ``output`` (a new one by default)."""
    exported = read_table(spark, folder, "export_files").select("file_id", F.col("exported_at").alias("as_of"))
    base = current_catalogue(spark, folder).join(exported, "file_id").drop("file_id")
    target = output or f"{run_folder(spark, 'catalogue-catch-up')}/catalogue"
    write_parquet(catch_up(base, _feed(spark, folder)), target)
    return read_snapshot(spark, target)


_FED = [c for c in CATALOGUE_COLUMNS if c not in ("show_id", "cast")]
_FED_VALUES = {"title": "trim(c.title, ' ')", "release_year": sql.lenient("c.release_year")}
_CAUGHT_UP = ", ".join(
    f"CASE WHEN applies THEN new_{c} ELSE {c} END AS {c}" if c in _FED else sql.q(c) for c in CATALOGUE_COLUMNS)
CATALOGUE_CATCH_UP_SQL = f"""WITH {sql.current_catalogue_cte()}, c AS ({_WINNERS.format(where='')}),
j AS (SELECT coalesce(b.show_id, c.show_id) AS show_id, b.* EXCLUDE (show_id), c.o, c.changed_at,
        {", ".join(f"{_FED_VALUES.get(x, 'c.' + x)} AS new_{x}" for x in _FED)},
        c.show_id IS NOT NULL AND (b.show_id IS NULL OR c.changed_at > b.exported_at) AS applies
  FROM (SELECT cat.*, f.exported_at FROM cat JOIN export_files f USING (file_id)) b FULL JOIN c ON b.show_id = c.show_id)
SELECT {_CAUGHT_UP}, CASE WHEN applies THEN 'feed' ELSE 'export' END AS source,
  CASE WHEN applies THEN changed_at ELSE exported_at END AS as_of
FROM j WHERE NOT (applies AND o = 'delete')"""
