"""Folding exports over time: the version history of every title, the
incremental merge of exports into the catalogue, and exports that landed out
of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.history import append_versions, version_history
from reelhouse.plans import sql
from reelhouse.plans.catalogue import curate_records, fold_exports, has_show_id, latest_file, with_files
from reelhouse.schema import CATALOGUE_COLUMNS
from reelhouse.session import run_folder
from reelhouse.sources.parquet import read_table
from reelhouse.streaming.state import VersionedState

_CONTENT = [c for c in CATALOGUE_COLUMNS if c != "show_id"]


def _all_but_newest(export_files: DataFrame) -> DataFrame:
    newest = latest_file(export_files, only_with_id=True).select("file_id")
    return export_files.join(newest, "file_id", "left_anti")


def _unmerged(export_files: DataFrame, merged: DataFrame | None) -> DataFrame:
    """The exports with a show_id column that are not among ``merged``."""
    files = export_files.where(has_show_id()).select("file_id", "path", "modified_at", "header", "exported_at")
    return files if merged is None else files.join(merged.select("file_id"), "file_id", "left_anti")


def extend_history(title_rows: DataFrame, export_files: DataFrame, root: str) -> DataFrame:
    """Add the exports that the version history under ``root`` lacks and return
    it. New versions are appended and the open ones before them closed. If an
    export is older than one added before, the history is built anew. The
    history and the list of its exports are one version, so a stop at any point
    leaves both or neither."""
    table = VersionedState(title_rows.sparkSession, root)
    known = table.current(part="files")
    new = _unmerged(export_files, known)
    landed = F.struct("modified_at", "path")
    first_new = new.agg(F.min(landed)).first()[0]
    last_known = None if known is None else known.agg(F.max(landed)).first()[0]
    if first_new is None and table.versions():
        return table.current(part="history")
    append = last_known is not None and tuple(first_new) > tuple(last_known)
    chosen = new if append else _unmerged(export_files, None)
    rows = curate_records(with_files(title_rows, chosen)).dropDuplicates(["file_id", "record_no"])
    order = ("show_id", _CONTENT, ["modified_at", "path", "file_id"], "record_no", "modified_at")
    files = chosen.select("file_id", "path", "modified_at")
    table.append({
        "history": append_versions(table.current(part="history"), rows, *order) if append else version_history(rows, *order),
        "files": files.unionByName(known) if append else files})
    return table.current(part="history")


def title_version_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Every distinct consecutive version of each title across the exports
    that carry show_id, with the period it was current. The history under
    ``root`` is extended; a new one is built from all exports but the newest,
    which is then appended as a refresh does."""
    rows, files = read_table(spark, folder, "title_rows"), read_table(spark, folder, "export_files")
    if root is None:
        root = run_folder(spark, "title-history")
        extend_history(rows, _all_but_newest(files), root)
    return extend_history(rows, files, root).select(
        "show_id", "version", "valid_from", "valid_to", "file_id", "record_no", *_CONTENT)


_C = ", ".join(sql.q(c) for c in ["type", "title", "director", "cast", "country", "date_added", "release_year",
                                     "duration", "listed_in", "description"])
TITLE_VERSION_HISTORY_SQL = f"""WITH r AS (
  SELECT DISTINCT r.file_id, r.record_no, r.show_id, r.type, trim(r.title, ' ') AS title, r.director, r."cast",
         r.country, r.date_added, {sql.lenient('r.release_year')} AS release_year, r.duration, r.listed_in,
         r.description, f.modified_at, f.path
  FROM title_rows r JOIN export_files f USING (file_id) WHERE {sql.has_id('f.header')} AND {sql.complete('r.')}),
s AS (SELECT *, lag(({_C})) OVER (PARTITION BY show_id ORDER BY modified_at, path, record_no) AS prev FROM r),
v AS (SELECT * FROM s WHERE prev IS NULL OR prev IS DISTINCT FROM ({_C}))
SELECT show_id, CAST(row_number() OVER w AS INTEGER) AS version, modified_at AS valid_from,
       lead(modified_at) OVER w AS valid_to, file_id, record_no, {_C}
FROM v WINDOW w AS (PARTITION BY show_id ORDER BY modified_at, path, record_no)"""


def merge_exports(title_rows: DataFrame, export_files: DataFrame, root: str) -> DataFrame:
    """Merge the exports that the catalogue table under ``root`` lacks into it
    by show_id, and return it: their titles replace their rows, others stay.
    Exports merged before are not read again."""
    table = VersionedState(title_rows.sparkSession, root)
    known = table.current(part="files")
    new = _unmerged(export_files, known)
    if not table.versions() or not new.isEmpty():
        files = new.select("file_id")
        table.append({"catalogue": fold_exports(table.current(part="catalogue"), title_rows, new),
                      "files": files if known is None else files.unionByName(known)})
    return table.current(part="catalogue").select(*CATALOGUE_COLUMNS, "file_id")


def export_incremental_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge new exports into the catalogue table under ``root``. Without one,
    a table of all exports but the newest is built first."""
    rows, files = read_table(spark, folder, "title_rows"), read_table(spark, folder, "export_files")
    if root is None:
        root = run_folder(spark, "export-merge")
        merge_exports(rows, _all_but_newest(files), root)
    return merge_exports(rows, files, root)


def late_export_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exports that landed after an export produced later had already landed.

    File g overtakes f when g was exported after f but landed before it.
    Then the spans [min(exported, landed), max(exported, landed)] of f and g
    overlap, whatever the order of each file's own two stamps. So each file
    is spread over the day buckets of its span, candidates meet by an
    equi-join on the day, and the exact condition is checked on the pair,
    counted once at the first day the two spans share. The expansion is one
    row per day of a file's landing delay; no pair of files is formed
    unless their spans meet.
    """
    files = read_table(spark, folder, "export_files").select("file_id", "exported_at", "modified_at")

    def day(c):
        return F.floor(F.unix_micros(c) / F.lit(86_400_000_000))

    def spread(prefix):
        lo = F.least("exported_at", "modified_at")
        hi = F.greatest("exported_at", "modified_at")
        return files.select(F.col("file_id").alias(f"{prefix}_id"), F.col("exported_at").alias(f"{prefix}_e"),
                            F.col("modified_at").alias(f"{prefix}_m"), day(lo).alias(f"{prefix}_lo"),
                            F.explode(F.sequence(day(lo), day(hi))).alias("d"))

    f, g = spread("f"), spread("g")
    overtakes = (F.col("g_e") > F.col("f_e")) & (F.col("g_m") < F.col("f_m")) & (F.col("g_id") != F.col("f_id"))
    first_shared_day = F.col("d") == F.greatest("f_lo", "g_lo")
    pairs = f.join(g, "d").where(overtakes & first_shared_day)
    counts = pairs.groupBy("f_id").agg(F.count("*").alias("overtaken_by"))
    delay = F.floor((F.unix_micros("modified_at") - F.unix_micros("exported_at")) / F.lit(1_000_000)).cast("bigint")
    return files.join(counts, files.file_id == counts.f_id).select(
        "file_id", "exported_at", "modified_at", delay.alias("landing_delay_seconds"), "overtaken_by")


LATE_EXPORT_REPORT_SQL = """SELECT f.file_id, f.exported_at, f.modified_at,
  CAST(floor((epoch_us(f.modified_at) - epoch_us(f.exported_at)) / 1000000) AS BIGINT) AS landing_delay_seconds,
  count(*) AS overtaken_by
FROM export_files f JOIN export_files g ON g.exported_at > f.exported_at AND g.modified_at < f.modified_at
GROUP BY ALL"""

