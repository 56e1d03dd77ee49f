"""The streaming jobs run to completion over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.session import run_folder
from reelhouse.sinks import files
from reelhouse.sources.parquet import read_table
from reelhouse.streaming import feeds


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """The folder that a stream over the table ``name`` reads, and the names of
    its files there. A table is either one file or a folder of files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    return (path, "*") if files.is_folder(spark, path) else (folder, f"{name}.parquet")


def change_feed_stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply title_changes read as a stream to the catalogue state."""
    base = run_folder(spark, "change-feed-stream")
    schema = read_table(spark, folder, "title_changes").schema
    feeds.apply_change_stream(spark, *table_files(spark, folder, "title_changes"), schema, f"{base}/state", f"{base}/checkpoint")
    return feeds.catalogue_from_change_state(spark, f"{base}/state")


def export_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Fold landed export records, read as a stream, into the catalogue."""
    base = run_folder(spark, "export-stream")
    schema = read_table(spark, folder, "title_rows").schema
    feeds.ingest_export_stream(spark, *table_files(spark, folder, "title_rows"), schema,
                               lambda: read_table(spark, folder, "export_files"), f"{base}/state", f"{base}/checkpoint")
    return feeds.catalogue_from_export_state(spark, f"{base}/state", read_table(spark, folder, "export_files"))


def hourly_change_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly change counts from the feed read as a stream, late events
    beyond two hours dropped."""
    base = run_folder(spark, "hourly-change-counts")
    schema = read_table(spark, folder, "title_changes").schema
    feeds.count_changes_by_hour(spark, *table_files(spark, folder, "title_changes"), schema, f"{base}/state",
                                f"{base}/checkpoint")
    return feeds.hourly_counts(spark, f"{base}/state")


HOURLY_CHANGE_COUNTS_STREAM_SQL = """WITH t AS (SELECT *, file_row_number AS rn FROM title_changes_rows),
w AS (SELECT *, max(epoch_us(received_at)) OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - 7200000000 AS wm,
             (epoch_us(changed_at) // 3600000000) * 3600000000 AS ws FROM t),
f AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY rn) = 1)
SELECT make_timestamp(ws) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE lower(trim(op)) = 'insert') AS inserts,
       count(*) FILTER (WHERE lower(trim(op)) = 'update') AS updates,
       count(*) FILTER (WHERE lower(trim(op)) = 'delete') AS deletes
FROM f WHERE wm IS NULL OR ws + 3600000000 >= wm GROUP BY ws"""
