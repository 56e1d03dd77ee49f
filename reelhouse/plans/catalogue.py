"""The curated catalogue: complete, normalised records, one per title.

``current_catalogue`` merges every landed export: per ``show_id`` the version
from the newest file wins (greatest ``modified_at``, then greatest path),
and within that file the first record. Files whose header lacks the exact
``show_id`` column carry no identifier and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.clean import is_complete, normalize
from reelhouse.operators.dedup import dedup_by_id
from reelhouse.schema import CATALOGUE_COLUMNS, RAW_COLUMNS
from reelhouse.sources.parquet import read_table


def header_names(header: Column | str = "header") -> Column:
    """The column names of a CSV header line, split on commas as written."""
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",")


def has_show_id(header: Column | str = "header") -> Column:
    """True when the header names the exact, case-sensitive column show_id."""
    return F.array_contains(header_names(header), "show_id")


def newest_first() -> list[Column]:
    """Order of landed files from newest: modified_at, then path, descending."""
    return [F.col("modified_at").desc(), F.col("path").desc()]


def latest_file(export_files: DataFrame, only_with_id: bool = False) -> DataFrame:
    """The one newest landed export as a single row of export_files.

    A global max over (modified_at, path) is a partial aggregation, so it
    never gathers the file list in one place.
    """
    files = export_files.where(has_show_id()) if only_with_id else export_files
    best = files.select(F.max(F.struct("modified_at", "path", "file_id", "exported_at", "header")).alias("f"))
    return best.where(F.col("f").isNotNull()).select("f.file_id", "f.path", "f.modified_at", "f.exported_at", "f.header")


def earliest_file(export_files: DataFrame) -> DataFrame:
    """The one oldest landed export (least modified_at, then least path)."""
    best = export_files.select(F.min(F.struct("modified_at", "path", "file_id", "exported_at", "header")).alias("f"))
    return best.where(F.col("f").isNotNull()).select("f.file_id", "f.path", "f.modified_at", "f.exported_at", "f.header")


def rows_of_file(title_rows: DataFrame, one_file: DataFrame) -> DataFrame:
    """Records of a single chosen file, with its header. The file is looked up
    first, so that its literal id reaches the scan; no file gives no rows."""
    chosen = one_file.select("file_id", "header").first() or (None, None)
    return title_rows.where(F.col("file_id") == F.lit(chosen[0])).withColumn("header", F.lit(chosen[1]).cast("string"))


def with_files(title_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Attach each record's file attributes. export_files has one row per
    landed file; adaptive execution broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join beyond."""
    files = export_files.select("file_id", "path", "modified_at", "exported_at", "header")
    return title_rows.join(files, "file_id")


def curate_records(rows: DataFrame, required=RAW_COLUMNS) -> DataFrame:
    """Complete rows (no NULL in ``required``) with the lenient INT year and
    the trimmed title."""
    return normalize(rows.where(is_complete(rows, required)))


def current_catalogue_from(title_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """One row per show_id from every export whose header has show_id."""
    return fold_exports(None, title_rows, export_files).select(*CATALOGUE_COLUMNS, "file_id")


def current_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue over every landed export of ``folder``."""
    return current_catalogue_from(read_table(spark, folder, "title_rows"), read_table(spark, folder, "export_files"))


def fold_exports(catalogue: DataFrame | None, title_rows: DataFrame, export_files: DataFrame) -> DataFrame:
    """Merge records into ``catalogue``, an earlier result of this function,
    by show_id: the newest file wins, then the first record. Files whose header
    lacks show_id, and records of files not listed, are ignored. The result
    does not depend on the order of merges, and repeating one changes nothing."""
    curated = curate_records(with_files(title_rows, export_files).where(has_show_id())).select(
        *CATALOGUE_COLUMNS, "file_id", "record_no", "path", "modified_at")
    combined = curated if catalogue is None else catalogue.unionByName(curated)
    return dedup_by_id(combined, "show_id", newest_first() + [F.col("record_no").asc()])


def curate_snapshot(rows: DataFrame, header_has_id: bool, required=RAW_COLUMNS) -> DataFrame:
    """Curate one export the way the daily job does: complete rows (no NULL
    in ``required``), lenient year, trimmed title, rating removed, then one
    row per show_id when the header has it, else per title key; the first
    record survives."""
    from reelhouse.operators.dedup import dedup_by_title_key

    curated = curate_records(rows, required)
    order = [F.col("record_no").asc()]
    if header_has_id:
        best = dedup_by_id(curated, "show_id", order)
    else:
        best = dedup_by_title_key(curated, order, year_is_int=True)
    return best.select(*CATALOGUE_COLUMNS)


def raw_zone_curate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Curate every landed export into one current catalogue and write it as
    the processed Parquet snapshot at ``output`` (a new run folder by
    default). Returns the written catalogue."""
    from reelhouse.session import run_folder
    from reelhouse.sinks.snapshot import read_snapshot, write_parquet

    target = output or f"{run_folder(spark, 'raw-zone-curate')}/catalogue"
    write_parquet(current_catalogue(spark, folder), target)
    return read_snapshot(spark, target)


def _sql_cat() -> str:
    from reelhouse.plans import sql

    return f"WITH {sql.current_catalogue_cte()} SELECT * FROM cat"


RAW_ZONE_CURATE_SQL = _sql_cat()
