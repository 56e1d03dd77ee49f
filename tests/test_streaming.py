"""Streaming jobs: the final state equals the batch result however the
input is cut into files and micro-batches, and across a restart."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from reelhouse.plans import catalogue, changes, streams
from reelhouse.streaming import feeds
from tests.conftest import assert_same, duck, spark_rows


def _split_into_files(df, folder, name, parts):
    """Write ``df`` in order as ``parts`` files with increasing mtimes."""
    os.makedirs(folder, exist_ok=True)
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    n = df.count()
    bounds = [n * k // parts for k in range(parts + 1)]
    ordered = indexed.withColumn("_k", F.row_number().over(Window.orderBy("_i")) - 1)
    for k in range(parts):
        chunk = ordered.where((F.col("_k") >= bounds[k]) & (F.col("_k") < bounds[k + 1])).drop("_i", "_k")
        tmp = tempfile.mkdtemp(dir=folder, prefix=".w")
        chunk.coalesce(1).write.mode("overwrite").parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        target = os.path.join(folder, f"{name}-{k:03d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        stamp = 1_700_000_000 + k * 60
        os.utime(target, (stamp, stamp))


def test_change_stream_equals_batch_upsert(spark, sf01):
    assert spark_rows(streams.change_feed_stream_apply(spark, sf01)) == spark_rows(
        changes.change_feed_upsert(spark, sf01))


def test_change_stream_survives_restart_over_many_files(spark, odd):
    base = tempfile.mkdtemp(prefix="stream-")
    feed = spark.read.parquet(f"{odd}/title_changes.parquet")
    src = f"{base}/src"
    _split_into_files(feed, src, "changes", 6)
    hidden = sorted(os.listdir(src))[3:]
    os.makedirs(f"{base}/later")
    for name in hidden:
        os.rename(f"{src}/{name}", f"{base}/later/{name}")
    feeds.apply_change_stream(spark, src, "changes-*.parquet", feed.schema, f"{base}/state", f"{base}/ck",
                              files_per_trigger=1)
    for name in hidden:
        os.rename(f"{base}/later/{name}", f"{src}/{name}")
        t = os.stat(f"{src}/{name}").st_mtime
        os.utime(f"{src}/{name}", (t, t))
    time.sleep(0.1)
    feeds.apply_change_stream(spark, src, "changes-*.parquet", feed.schema, f"{base}/state", f"{base}/ck",
                              files_per_trigger=2)
    got = feeds.catalogue_from_change_state(spark, f"{base}/state")
    assert spark_rows(got) == spark_rows(changes.change_feed_upsert(spark, odd))


def test_export_stream_equals_raw_zone_curate(spark, odd):
    base = tempfile.mkdtemp(prefix="exports-")
    rows = spark.read.parquet(f"{odd}/title_rows.parquet")
    files = spark.read.parquet(f"{odd}/export_files.parquet")
    _split_into_files(rows, f"{base}/src", "rows", 4)
    feeds.ingest_export_stream(spark, f"{base}/src", "rows-*.parquet", rows.schema,
                               lambda: files, f"{base}/state", f"{base}/ck", files_per_trigger=1)
    got = feeds.catalogue_from_export_state(spark, f"{base}/state", files)
    assert_same(got, duck(odd), catalogue.RAW_ZONE_CURATE_SQL)


def test_records_wait_for_their_file_to_be_listed(spark, odd):
    base = tempfile.mkdtemp(prefix="exports-")
    rows, files = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("title_rows", "export_files"))
    _split_into_files(rows, f"{base}/src", "rows", 2)
    os.makedirs(f"{base}/later")
    os.rename(f"{base}/src/rows-001.parquet", f"{base}/later/rows-001.parquet")

    def run(listed):
        feeds.ingest_export_stream(spark, f"{base}/src", "rows-*.parquet", rows.schema, lambda: listed,
                                   f"{base}/state", f"{base}/ck")

    run(files.limit(0))
    assert feeds.catalogue_from_export_state(spark, f"{base}/state", files.limit(0)).isEmpty()
    early = feeds.catalogue_from_export_state(spark, f"{base}/state", files)
    assert spark_rows(early) == spark_rows(catalogue.current_catalogue_from(
        spark.read.parquet(f"{base}/src/rows-000.parquet"), files))
    os.rename(f"{base}/later/rows-001.parquet", f"{base}/src/rows-001.parquet")
    run(files)
    assert_same(feeds.catalogue_from_export_state(spark, f"{base}/state", files), duck(odd), catalogue.RAW_ZONE_CURATE_SQL)


def _hourly_oracle(folder):
    con = duck(folder)
    con.execute(f"CREATE VIEW title_changes_rows AS SELECT * FROM read_parquet('{folder}/title_changes.parquet', "
                "file_row_number = true)")
    return con


def test_hourly_counts_match_per_event_rule(spark, sf01):
    assert_same(streams.hourly_change_counts_stream(spark, sf01), _hourly_oracle(sf01),
                streams.HOURLY_CHANGE_COUNTS_STREAM_SQL)


def test_hourly_counts_do_not_depend_on_batching(spark, odd):
    base = tempfile.mkdtemp(prefix="hourly-")
    feed = spark.read.parquet(f"{odd}/title_changes.parquet")
    _split_into_files(feed, f"{base}/src", "changes", 5)
    feeds.count_changes_by_hour(spark, f"{base}/src", "changes-*.parquet", feed.schema, f"{base}/state",
                                f"{base}/ck", files_per_trigger=2)
    assert_same(feeds.hourly_counts(spark, f"{base}/state"), _hourly_oracle(odd),
                streams.HOURLY_CHANGE_COUNTS_STREAM_SQL)


CHANGES = ("change_id long, show_id string, op string, changed_at timestamp, received_at timestamp, title string, type string, "
           "director string, country string, date_added string, release_year string, rating string, duration string, "
           "listed_in string, description string")


def _folder_of_changes(spark):
    """A made-up feed whose table is a folder of several files: two titles are
    inserted, both are updated an hour later, and one is then deleted."""
    base, start = tempfile.mkdtemp(prefix="folder-"), dt.datetime(2026, 1, 2, 10, 5, tzinfo=dt.timezone.utc)
    steps = [("a", "insert", 0), ("b", "insert", 1), ("a", "update", 60), ("b", "update", 61), ("b", "delete", 62)]
    rows = [(i, show, op, start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m), f"{show}{i}", *["x"] * 9)
            for i, (show, op, m) in enumerate(steps)]
    spark.createDataFrame(rows, CHANGES).repartition(3, "change_id").write.parquet(f"{base}/title_changes.parquet")
    return base


def test_change_stream_reads_a_table_of_several_files(spark):
    got = streams.change_feed_stream_apply(spark, _folder_of_changes(spark)).collect()
    assert [(r["show_id"], r["title"], r["change_id"]) for r in got] == [("a", "a2", 2)]


def test_export_stream_reads_a_table_of_several_files(spark):
    """Made-up records of two exports; the later one has a newer title."""
    base, day = tempfile.mkdtemp(prefix="folder-"), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    columns = ["show_id", "type", "title", "director", "cast", "country", "date_added", "release_year", "rating", "duration",
               "listed_in", "description"]
    rows = [(file, n, f"s{n}", "Movie", f"title {file}", *["x"] * 4, "2020", *["x"] * 4) for file in (1, 2) for n in range(1, 4)]
    spark.createDataFrame(rows, "file_id long, record_no long, " + ", ".join(f"{c} string" for c in columns)).repartition(
        3, "record_no").write.parquet(f"{base}/title_rows.parquet")
    spark.createDataFrame([(i, f"/raw/{i}.csv", day, day + dt.timedelta(days=i), ",".join(columns)) for i in (1, 2)],
                          "file_id long, path string, exported_at timestamp, modified_at timestamp, header string").write.parquet(
        f"{base}/export_files.parquet")
    got = streams.export_stream_ingest(spark, base).collect()
    assert sorted((r["show_id"], r["title"], r["file_id"]) for r in got) == [(f"s{n}", "title 2", 2) for n in range(1, 4)]


def test_hourly_counts_read_a_table_of_several_files(spark):
    got = streams.hourly_change_counts_stream(spark, _folder_of_changes(spark)).orderBy("window_start").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 2, 0, 0), (3, 0, 2, 1)]
