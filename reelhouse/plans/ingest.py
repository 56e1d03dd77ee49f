"""Ingest, curate and publish: the daily refresh of the catalogue, stage by
stage, and the reports over the delivered archives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.audit import stage_counts
from reelhouse.operators.clean import declared_schema, is_complete, normalize
from reelhouse.operators.dedup import keep_first
from reelhouse.plans.catalogue import (
    current_catalogue,
    curate_snapshot,
    earliest_file,
    latest_file,
    rows_of_file,
)
from reelhouse.schema import CATALOGUE_COLUMNS, RAW_COLUMNS
from reelhouse.session import run_folder
from reelhouse.sinks import files
from reelhouse.sinks.snapshot import compact, has_snapshot, load_table, newest_version, read_snapshot, write_parquet
from reelhouse.sources import archives as arc
from reelhouse.sources.csv import read_csv
from reelhouse.sources.parquet import read_parquet, read_table


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_archives")


# -- archives ----------------------------------------------------------------

def latest_archive_select(spark: SparkSession, folder: str) -> DataFrame:
    """The newest delivered .zip archive; fails when there is none."""
    return arc.newest_archive(_archives(spark, folder))


def archive_member_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Members of every archive with size and flags; a status row for an
    archive that cannot be read."""
    return arc.list_members(_archives(spark, folder))


def raw_landing_manifest(spark: SparkSession, folder: str, raw_root: str | None = None) -> DataFrame:
    """Land the top-level CSV members of every safe, readable archive and
    list what landed. The landing runs once, on the executors; the returned
    manifest is read back from the raw zone."""
    root = raw_root or f"{run_folder(spark, 'raw-landing')}/raw"
    manifest = arc.land_csv_members(_archives(spark, folder), root)
    manifests = f"{root.rstrip('/')}-manifest"
    write_parquet(manifest, manifests)
    return read_snapshot(spark, manifests).select("archive_id", "member", "size", "sha256")


def _choose_newest(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The newest archive row with its content. Its id is looked up first
    from metadata, so the content of other archives is never read."""
    chosen = arc.newest_archive(archives).select("archive_id").first()
    return archives.where(F.col("archive_id") == chosen["archive_id"])


def ingest(spark: SparkSession, archives: DataFrame, raw_root: str) -> DataFrame:
    """Stage 1: land the newest archive's top-level CSV members in the raw
    zone. Fails, landing nothing, if the archive is unreadable, unsafe or has
    no top-level CSV. Reruns write the same files. Returns the manifest, which
    is kept beside the raw zone."""
    chosen = _choose_newest(spark, archives)
    chosen_id = chosen.select("archive_id").first()["archive_id"]
    done = f"{raw_root.rstrip('/')}-manifest/{chosen_id}"
    if not has_snapshot(spark, done):
        write_parquet(arc.land_csv_members(chosen, raw_root, strict=True), done)
    return read_snapshot(spark, done)


def archive_ingest(spark: SparkSession, folder: str, raw_root: str | None = None) -> DataFrame:
    """Land the newest archive's top-level CSV in the raw zone."""
    root = raw_root or f"{run_folder(spark, 'archive-ingest')}/raw"
    return ingest(spark, _archives(spark, folder), root).select("archive_path", "member", "size", "sha256")


# -- CSV members ---------------------------------------------------------------

def _catalogue_fields(records: DataFrame, *more: str) -> DataFrame:
    cols = []
    for c in RAW_COLUMNS:
        pos = F.array_position(F.col("header"), c)
        cols.append(F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).alias(c))
    return records.where(F.col("line_no") > 1).select("archive_id", "member", "line_no", *more, *cols)


def csv_scan_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of every readable archive's top-level CSV, one per line."""
    return _catalogue_fields(arc.csv_member_records(_archives(spark, folder), multiline=False))


def csv_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """As csv_scan_line_records, but quoted line breaks stay in their field."""
    return _catalogue_fields(arc.csv_member_records(_archives(spark, folder), multiline=True))


def infer_column_types(records: DataFrame) -> DataFrame:
    """One type per header column of each member: the first of INT, BIGINT,
    DOUBLE, DATE, TIMESTAMP and BOOLEAN that fits all its values, else STRING.
    A column without values is STRING."""
    cells = records.select(
        "archive_id", "member", F.posexplode("header").alias("i", "column_name"),
        F.when(F.col("line_no") > 1, F.col("fields")).alias("fields"))
    v = F.col("v")
    cells = cells.select("archive_id", "member", "i", "column_name",
                         F.try_element_at(F.col("fields"), (F.col("i") + 1).cast("int")).alias("v"))
    integer = v.rlike(r"^[+-]?\d+$")
    fits = {
        "INT": integer & v.try_cast("int").isNotNull(),
        "BIGINT": integer & v.try_cast("bigint").isNotNull(),
        "DOUBLE": v.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$") | v.isin("NaN", "Infinity", "-Infinity"),
        "DATE": v.rlike(r"^\d{4}-\d\d-\d\d$") & v.try_cast("date").isNotNull(),
        "TIMESTAMP": v.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$") & v.try_cast("timestamp_ntz").isNotNull(),
        "BOOLEAN": F.lower(v).isin("true", "false"),
    }
    types = cells.groupBy("archive_id", "member", "i", "column_name").agg(
        *[F.min(F.when(v.isNotNull(), fit)).alias(name) for name, fit in fits.items()])
    kind = F.coalesce(*[F.when(F.col(name), F.lit(name)) for name in fits], F.lit("STRING"))
    return types.select("archive_id", "member", (F.col("i") + 1).cast("int").alias("position"), "column_name",
                        kind.alias("inferred_type"))


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every header column of each CSV member."""
    return infer_column_types(arc.csv_member_records(_archives(spark, folder), multiline=False))


def csv_malformed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Line records whose field count differs from their header's."""
    recs = arc.csv_member_records(_archives(spark, folder), multiline=False)
    out = recs.where(F.col("line_no") > 1).select(
        "archive_id", "member", "line_no", F.col("n_fields").alias("fields"),
        F.size("header").cast("int").alias("expected"))
    return out.where(F.col("fields") != F.col("expected"))


def _named_complete():
    """Whether a record has a value in every catalogue column of its header."""
    return reduce(lambda a, b: a & b, [
        F.col(c).isNotNull() | ~F.array_contains("header", c) for c in RAW_COLUMNS])


def backfill(archives: DataFrame, raw_root: str, quarantine: str, output: str) -> None:
    """Rebuild the catalogue from all ``archives``. The top-level CSVs of good
    ones land in ``raw_root``; bad ones are listed with their problem in the
    snapshot ``quarantine`` and give no records. Per show_id the record of
    the newest archive, then of the first member and line, goes to the snapshot
    ``output``. Members whose header lacks show_id are left out."""
    spark = archives.sparkSession
    landed = f"{raw_root.rstrip('/')}-manifest"
    write_parquet(arc.land_archives(archives, raw_root), landed)
    landed = read_snapshot(spark, landed)
    write_parquet(landed.where("problem IS NOT NULL").select("archive_id", "archive_path", "problem"), quarantine)
    good = landed.where("problem IS NULL").select("archive_id").distinct()
    records = arc.csv_member_records(archives.join(good, "archive_id", "left_semi"))
    named = _catalogue_fields(records.where(F.array_contains("header", "show_id")), "header").where(_named_complete())
    dated = normalize(named).join(archives.select("archive_id", "path", "modified_at"), "archive_id")
    newest = [F.desc("modified_at"), F.desc("path"), F.desc("archive_id"), F.asc("member"), F.asc("line_no")]
    write_parquet(keep_first(dated, ["show_id"], newest).select(*CATALOGUE_COLUMNS, "archive_id"), output)


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalogue rebuilt from every delivered archive."""
    base = run_folder(spark, "archive-backfill")
    backfill(_archives(spark, folder), f"{base}/raw", f"{base}/quarantine", f"{base}/processed")
    return read_snapshot(spark, f"{base}/processed")


# -- processed snapshots -----------------------------------------------------------

def parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files of a processed folder as one table."""
    return read_parquet(spark, path, "*.parquet")


def snapshot_overwrite(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the earliest export's rows, then replace them with the latest
    export's rows in the same folder; only the second snapshot remains."""
    rows = read_table(spark, folder, "title_rows")
    export_files = read_table(spark, folder, "export_files")
    cols = ["file_id", "record_no", "show_id", "title", "release_year", "description"]
    path = target or f"{run_folder(spark, 'snapshot-overwrite')}/processed"
    write_parquet(rows_of_file(rows, earliest_file(export_files)).select(*cols), path)
    write_parquet(rows_of_file(rows, latest_file(export_files)).select(*cols), path)
    return read_snapshot(spark, path)


def output_compaction(spark: SparkSession, folder: str, num_files: int = 1) -> DataFrame:
    """Write the current catalogue as ``num_files`` data files and report
    the rows read back and the data files in the folder."""
    path = f"{run_folder(spark, 'output-compaction')}/catalogue"
    compact(current_catalogue(spark, folder), num_files).write.parquet(path)
    data_files = sum(1 for name in files.list_files(spark, path) if name.endswith(".parquet"))
    return parquet_folder(spark, path).agg(F.count("*").alias("rows_written")).select(
        "rows_written", F.lit(data_files).cast("int").alias("data_files"))


def curate_latest_export(spark: SparkSession, folder: str, output: str) -> None:
    """Stage 2 over landed records: curate the latest export into the
    processed snapshot at ``output``, and its stage row counts into the
    snapshot ``<output>-counts``."""
    newest = latest_file(read_table(spark, folder, "export_files"))
    header = newest.select("header").first()
    if header is None:
        raise ValueError("no landed export to curate")
    rows = rows_of_file(read_table(spark, folder, "title_rows"), newest)
    write_parquet(curate_snapshot(rows, "show_id" in header["header"].split(",")), output)
    write_parquet(stage_counts(rows, rows.where(is_complete(rows, RAW_COLUMNS)), read_snapshot(spark, output)), f"{output}-counts")


def snapshot_curate(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean and deduplicate the latest landed export into the processed
    Parquet snapshot; returns the snapshot as written. The rows read, clean
    and kept are in the snapshot ``<output>-counts`` beside it."""
    path = output or f"{run_folder(spark, 'snapshot-curate')}/processed"
    curate_latest_export(spark, folder, path)
    return read_snapshot(spark, path)


def publish(spark: SparkSession, processed: str, table: str, schema, table_root: str) -> DataFrame:
    """Stage 3: load the processed snapshot folder into ``table``, replacing
    its rows; a missing declared column is NULL."""
    load_table(read_snapshot(spark, processed), table, schema, table_root)
    return spark.table(table).select(*schema.names)


def _table_name(prefix: str) -> str:
    import uuid

    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def snapshot_publish(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Curate the latest export and publish it as the catalogue table."""
    base = run_folder(spark, "snapshot-publish")
    processed = f"{base}/processed"
    curate_latest_export(spark, folder, processed)
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    return publish(spark, processed, table or _table_name("catalogue"), schema, f"{base}/table")


def catalogue_table_replace(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Load the earliest export's curated rows, then the latest's, into one
    table; only the last load remains, and repeating it changes nothing."""
    base = run_folder(spark, "catalogue-table-replace")
    rows = read_table(spark, folder, "title_rows")
    export_files = read_table(spark, folder, "export_files")
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    name = table or _table_name("catalogue")
    for i, chosen in enumerate([earliest_file(export_files), latest_file(export_files)]):
        header = chosen.select("header").first()["header"]
        snapshot = curate_snapshot(rows_of_file(rows, chosen), "show_id" in header.split(","))
        load_table(snapshot, name, schema, f"{base}/table")
    return spark.table(name)


# -- the end-to-end refresh -------------------------------------------------------

def read_landed_csv(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The landed CSV as the daily job reads it: header row, comma, double
    quotes doubled inside, one record per line, every field as text."""
    return read_csv(spark, paths)


def refresh(spark: SparkSession, archives: DataFrame, schema, zones: str, table: str) -> DataFrame:
    """Ingest, curate and publish the newest archive; returns one row of stage
    counts. A finished stage leaves its output (and, for curation, its
    counts) behind, so a rerun after a failure resumes at the failed stage.
    Each landed file's own header decides its columns: a row is complete
    when every column the header names has a value, and a declared column
    the file lacks is published as NULL. If the archive curated last was
    withdrawn, the one before it is curated again. Each stage writes a complete output before the next starts and
    reruns are idempotent, so a restart resumes without duplicating rows and
    readers keep the previous snapshot until the new one is complete."""
    import json

    manifest = ingest(spark, archives, f"{zones}/raw").collect()
    archive_id, processed = manifest[0]["archive_id"], f"{zones}/processed"
    curated_marker = f"{zones}/_stages/curated-{archive_id}.json"
    done = json.loads(files.read_text(spark, curated_marker)) if files.exists(spark, curated_marker) else {}
    # After another archive was curated, the snapshot is no longer this one's.
    if not done or done["snapshot"] != newest_version(spark, processed):
        parts = [read_landed_csv(spark, [r["landed_path"]]) for r in manifest]
        # Only the exact name selects the identifier as key; names spelled in
        # another case still fill their column.
        header_has_id = all("show_id" in part.columns for part in parts)
        rows = reduce(lambda a, b: a.unionByName(b), map(_under_own_header, parts)).withColumn(
            "record_no", F.monotonically_increasing_id())
        clean = rows.where("complete")
        version = write_parquet(curate_snapshot(clean, header_has_id, required=()), processed)
        done = {"snapshot": version, "counts": stage_counts(rows, clean, read_parquet(spark, version)).first().asDict()}
        files.write_bytes(spark, curated_marker, json.dumps(done).encode())
    publish(spark, processed, table, schema, f"{zones}/table")
    return spark.createDataFrame([done["counts"]], "rows_read bigint, rows_clean bigint, rows_deduped bigint, duplicates_removed bigint")


def _under_own_header(part: DataFrame) -> DataFrame:
    """The catalogue columns of one landed file, NULL where its header lacks
    them, and whether a record is ``complete``: has a value in every catalogue
    column that this header names."""
    part = part.toDF(*[c.lower() if c.lower() in RAW_COLUMNS else c for c in part.columns])
    named = [c for c in RAW_COLUMNS if c in part.columns]
    return part.select(*[F.col(c) if c in named else F.lit(None).cast("string").alias(c) for c in RAW_COLUMNS],
                       is_complete(part, named).alias("complete"))


def daily_refresh(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Run ingest, curate and publish on the newest archive; report counts."""
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    return refresh(spark, _archives(spark, folder), schema, run_folder(spark, "daily-refresh"),
                   table or _table_name("catalogue"))


def audit_load(snapshot: DataFrame, table: DataFrame) -> DataFrame:
    """Compare a published table with the snapshot it was loaded from, one
    row per table column: whether the snapshot has the column, rows and
    NULLs on each side, and whether the two sides hold the same multiset of
    rows (an order-free sum of row hashes, so one pass per side and no
    shuffle of the rows themselves)."""
    conformed = snapshot.select(*[F.col(f"`{c}`") if c in snapshot.columns else F.lit(None).alias(c)
                                  for c in table.columns])
    conformed = conformed.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in table.dtypes])

    def profile(df: DataFrame):
        aggs = [F.count("*").alias("rows"),
                F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("digest")]
        aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
        return df.agg(*aggs).first()

    snap, tab = profile(conformed), profile(table)
    same_rows = snap["rows"] == tab["rows"] and snap["digest"] == tab["digest"]
    out = [(c, c in snapshot.columns, snap["rows"], tab["rows"], snap[f"n{i}"], tab[f"n{i}"],
            bool(same_rows and snap[f"n{i}"] == tab[f"n{i}"]))
           for i, c in enumerate(table.columns)]
    spark = table.sparkSession
    return spark.createDataFrame(out, "column_name string, in_snapshot boolean, snapshot_rows bigint, "
                                      "table_rows bigint, snapshot_nulls bigint, table_nulls bigint, consistent boolean")


def publish_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Curate and publish the latest export, then audit the table against
    the processed snapshot it came from."""
    base = run_folder(spark, "publish-audit")
    processed = f"{base}/processed"
    curate_latest_export(spark, folder, processed)
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    table = publish(spark, processed, _table_name("catalogue"), schema, f"{base}/table")
    return audit_load(read_snapshot(spark, processed), table)


def _latest_export_sql(year: str) -> str:
    from reelhouse.plans import sql

    key = sql.has_id("header")
    return f"""WITH f AS (SELECT file_id, header FROM export_files ORDER BY modified_at DESC, path DESC LIMIT 1),
r AS (SELECT t.*, f.header FROM title_rows t JOIN f USING (file_id) WHERE {sql.complete('t.')})
SELECT show_id, type, trim(title, ' ') AS title, director, "cast", country, date_added,
       {year.format(sql.lenient('release_year'))} AS release_year, duration, listed_in, description
FROM r QUALIFY row_number() OVER (PARTITION BY CASE WHEN {key} THEN show_id END,
    CASE WHEN NOT {key} THEN lower(trim(title, ' ')) END,
    CASE WHEN NOT {key} THEN {sql.lenient('release_year')} END, CASE WHEN NOT {key} THEN type END
  ORDER BY record_no) = 1"""


LATEST_ARCHIVE_SELECT_SQL = """SELECT archive_id, path, modified_at FROM export_archives
WHERE lower(path) LIKE '%.zip' ORDER BY modified_at DESC, path DESC LIMIT 1"""
SNAPSHOT_OVERWRITE_SQL = """SELECT file_id, record_no, show_id, title, release_year, description FROM title_rows
WHERE file_id = (SELECT file_id FROM export_files ORDER BY modified_at DESC, path DESC LIMIT 1)"""
SNAPSHOT_CURATE_SQL = _latest_export_sql("{}")
SNAPSHOT_PUBLISH_SQL = _latest_export_sql("CAST({} AS BIGINT)")
