"""Data-quality reports over the landed records (title_rows, export_files,
title_changes): what the cleaning filter drops, how each export deviates,
and where the deduplication rules make choices."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import blank, lenient_int, match_key, strip_ws, trim_spaces
from reelhouse.operators.clean import conform, declared_schema, incomplete_columns, is_complete
from reelhouse.operators import dedup as dd
from reelhouse.operators.dedup import dedup_by_id, keep_first, per_file_dedup_keys
from reelhouse.plans import sql
from reelhouse.plans.catalogue import has_show_id, header_names
from reelhouse.schema import RAW_COLUMNS
from reelhouse.sources.parquet import read_table

RECORD_COLUMNS = ["file_id", "record_no", *RAW_COLUMNS]


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "title_rows")


# -- the cleaning filter ---------------------------------------------------

def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Records with a value in all twelve text columns, unchanged."""
    rows = _rows(spark, folder)
    return rows.where(is_complete(rows, RAW_COLUMNS)).select(*RECORD_COLUMNS)


DROP_INCOMPLETE_ROWS_SQL = f"SELECT file_id, record_no, {sql.RAW_LIST} FROM title_rows WHERE {sql.complete()}"


def split_complete(rows: DataFrame, columns=RAW_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(complete rows, quarantined rows with their NULL column names)."""
    complete = is_complete(rows, columns)
    quarantined = rows.where(~complete).withColumn("null_columns", incomplete_columns(columns))
    return rows.where(complete), quarantined


def incomplete_row_quarantine(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Set aside the records the cleaning filter drops, with the names of
    their NULL columns: written to a quarantine folder apart from the clean
    rows (under ``output``, a new run folder by default) and read back."""
    from reelhouse.session import run_folder
    from reelhouse.sinks.snapshot import read_snapshot, write_parquet

    base = output or run_folder(spark, "quarantine")
    clean, quarantined = split_complete(_rows(spark, folder))
    write_parquet(clean, f"{base}/clean")
    write_parquet(quarantined, f"{base}/quarantine")
    return read_snapshot(spark, f"{base}/quarantine").select("file_id", "record_no", "show_id", "null_columns")


INCOMPLETE_ROW_QUARANTINE_SQL = (
    "SELECT file_id, record_no, show_id, list_filter(["
    + ", ".join(f"CASE WHEN {sql.q(c)} IS NULL THEN '{c}' END" for c in sql.RAW_NAMES)
    + f"], lambda x: x IS NOT NULL) AS null_columns FROM title_rows WHERE NOT ({sql.complete()})"
)


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its trimmed title, matching key and lenient year."""
    rows = _rows(spark, folder)
    title = trim_spaces("title")
    return rows.select("file_id", "record_no", title.alias("title"), F.lower(title).alias("title_lower"),
                       lenient_int("release_year").alias("release_year"))


NORMALIZE_COLUMNS_SQL = (
    "SELECT file_id, record_no, trim(title, ' ') AS title, lower(trim(title, ' ')) AS title_lower, "
    f"{sql.lenient('release_year')} AS release_year FROM title_rows"
)


def conform_to_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every record shaped to the declared catalogue schema."""
    schema = declared_schema(read_table(spark, folder, "target_columns"))
    return conform(_rows(spark, folder), schema)


CONFORM_TO_DECLARED_SCHEMA_SQL = (
    "SELECT show_id, type, title, director, \"cast\", country, date_added, "
    f"{sql.lenient('release_year', 'BIGINT')} AS release_year, duration, listed_in, description FROM title_rows"
)


def show_id_lookup(spark: SparkSession, folder: str, show_id: str = "s1") -> DataFrame:
    """Every record of one exact identifier."""
    rows = _rows(spark, folder)
    return rows.where(F.col("show_id") == show_id).select(
        "file_id", "record_no", "show_id", "type", "title", "description")


SHOW_ID_LOOKUP_SQL = "SELECT file_id, record_no, show_id, type, title, description FROM title_rows WHERE show_id = 's1'"


# -- years and keys --------------------------------------------------------

def lenient_year_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw year text, the integer it casts to, and its uses."""
    years = _rows(spark, folder).select("release_year").unionByName(
        read_table(spark, folder, "title_changes").select("release_year"))
    counted = years.where(F.col("release_year").isNotNull()).groupBy(F.col("release_year").alias("raw_year")).count()
    return counted.select("raw_year", lenient_int("raw_year").alias("year_int"), F.col("count").alias("uses"))


LENIENT_YEAR_VALUES_SQL = f"""
SELECT release_year AS raw_year, {sql.lenient('release_year')} AS year_int, count(*) AS uses
FROM (SELECT release_year FROM title_rows UNION ALL SELECT release_year FROM title_changes)
WHERE release_year IS NOT NULL GROUP BY release_year"""


def unparseable_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records whose year text the lenient cast loses or changes."""
    rows = _rows(spark, folder)
    year = lenient_int("release_year")
    out = rows.where(is_complete(rows, RAW_COLUMNS)).select(
        "file_id", "record_no", "show_id", F.col("release_year").alias("raw_year"), year.alias("year_int"))
    return out.where(F.col("year_int").isNull() | (F.col("year_int").cast("string") != F.col("raw_year")))


UNPARSEABLE_YEAR_REPORT_SQL = f"""
SELECT * FROM (SELECT file_id, record_no, show_id, release_year AS raw_year, {sql.lenient('release_year')} AS year_int
FROM title_rows WHERE {sql.complete()}) WHERE year_int IS NULL OR CAST(year_int AS VARCHAR) <> raw_year"""


def title_match_key(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered titles grouped by their matching key."""
    rows = _rows(spark, folder).where(F.col("title").isNotNull())
    per_title = rows.groupBy(match_key("title").alias("match_key"), "title").count()
    return per_title.groupBy("match_key").agg(F.count("*").alias("variants"), F.sum("count").alias("records"))


TITLE_MATCH_KEY_SQL = """
SELECT lower(trim(title, ' ')) AS match_key, count(DISTINCT title) AS variants, count(*) AS records
FROM title_rows WHERE title IS NOT NULL GROUP BY 1"""


def title_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback title keys shared by different identifiers."""
    rows = _rows(spark, folder)
    rows = rows.where(is_complete(rows, RAW_COLUMNS))
    keys = [match_key("title").alias("title_key"), lenient_int("release_year").alias("release_year"), F.col("type")]
    per_id = rows.groupBy(*keys, "show_id").count()
    out = per_id.groupBy("title_key", "release_year", "type").agg(
        F.count("show_id").alias("ids"), F.sum("count").alias("records"))
    return out.where(F.col("ids") >= 2)


TITLE_KEY_COLLISIONS_SQL = f"""
SELECT lower(trim(title, ' ')) AS title_key, {sql.lenient('release_year')} AS release_year, type,
       count(DISTINCT show_id) AS ids, count(*) AS records
FROM title_rows WHERE {sql.complete()} GROUP BY 1, 2, 3 HAVING count(DISTINCT show_id) >= 2"""


def id_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers that differ only in case or surrounding white space."""
    ids = _rows(spark, folder).select("show_id").unionByName(
        read_table(spark, folder, "title_changes").select("show_id")).where(F.col("show_id").isNotNull())
    per_raw = ids.groupBy(F.lower(strip_ws("show_id")).alias("folded_id"), "show_id").count()
    out = per_raw.groupBy("folded_id").agg(
        F.sort_array(F.collect_list("show_id")).alias("raw_ids"), F.sum("count").alias("records"))
    return out.where(F.size("raw_ids") >= 2)


ID_CASE_COLLISIONS_SQL = f"""
SELECT lower({sql.strip('show_id')}) AS folded_id, list_sort(list(DISTINCT show_id)) AS raw_ids, count(*) AS records
FROM (SELECT show_id FROM title_rows UNION ALL SELECT show_id FROM title_changes) WHERE show_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT show_id) >= 2"""


# -- deduplication ---------------------------------------------------------

def dedup_by_show_id(spark: SparkSession, folder: str) -> DataFrame:
    """One complete record per exact show_id; the earliest (file_id, record_no) wins."""
    rows = _rows(spark, folder)
    complete = rows.where(is_complete(rows, RAW_COLUMNS))
    best = dedup_by_id(complete, "show_id", [F.col("file_id").asc(), F.col("record_no").asc()])
    return best.select("show_id", "file_id", "record_no", *[c for c in RAW_COLUMNS if c != "show_id"])


DEDUP_BY_SHOW_ID_SQL = f"""
SELECT show_id, file_id, record_no, type, title, director, "cast", country, date_added, release_year, rating,
       duration, listed_in, description
FROM title_rows WHERE {sql.complete()}
QUALIFY row_number() OVER (PARTITION BY show_id ORDER BY file_id, record_no) = 1"""


def dedup_by_title_key(spark: SparkSession, folder: str) -> DataFrame:
    """One complete record per (trimmed lower title, lenient year, type)."""
    rows = _rows(spark, folder)
    complete = rows.where(is_complete(rows, RAW_COLUMNS))
    best = dd.dedup_by_title_key(complete, [F.col("file_id").asc(), F.col("record_no").asc()])
    return best.select("file_id", "record_no", "show_id", "type", trim_spaces("title").alias("title"),
                       lenient_int("release_year").alias("release_year"))


DEDUP_BY_TITLE_KEY_SQL = f"""
SELECT file_id, record_no, show_id, type, trim(title, ' ') AS title, {sql.lenient('release_year')} AS release_year
FROM title_rows WHERE {sql.complete()}
QUALIFY row_number() OVER (PARTITION BY lower(trim(title, ' ')), {sql.lenient('release_year')}, type
                           ORDER BY file_id, record_no) = 1"""


def _with_header(spark: SparkSession, folder: str) -> DataFrame:
    files = read_table(spark, folder, "export_files").select("file_id", "header")
    return _rows(spark, folder).join(files, "file_id")


def dedup_key_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: one record per show_id if its header has that column,
    else per title key; the first record survives. Records lacking a value in
    a column that their header names, in any case, are left out."""
    rows = _with_header(spark, folder)
    named = F.split(F.lower("header"), ",")
    complete = [F.col(c).isNotNull() | ~F.array_contains(named, c) for c in RAW_COLUMNS]
    rows = rows.where(reduce(and_, complete)).withColumn("__has_id", has_show_id())
    keys = [F.col("file_id")] + per_file_dedup_keys(F.col("__has_id"))
    best = keep_first(rows, keys, [F.col("record_no").asc()])
    return best.select(
        "file_id",
        F.when(F.col("__has_id"), F.lit("show_id")).otherwise(F.lit("title_key")).alias("key_used"),
        "record_no", "show_id", "type", trim_spaces("title").alias("title"),
        lenient_int("release_year").alias("release_year"))


_NAMED_COMPLETE = " AND ".join(
    f"({sql.q(c)} IS NOT NULL OR NOT list_contains(string_split(lower(header), ','), '{c}'))" for c in RAW_COLUMNS)
DEDUP_KEY_FALLBACK_SQL = f"""
SELECT file_id, CASE WHEN {sql.has_id('header')} THEN 'show_id' ELSE 'title_key' END AS key_used, record_no,
       show_id, type, trim(title, ' ') AS title, {sql.lenient('release_year')} AS release_year
FROM title_rows JOIN export_files USING (file_id) WHERE {_NAMED_COMPLETE}
QUALIFY row_number() OVER (PARTITION BY file_id,
    CASE WHEN {sql.has_id('header')} THEN show_id END,
    CASE WHEN NOT {sql.has_id('header')} THEN lower(trim(title, ' ')) END,
    CASE WHEN NOT {sql.has_id('header')} THEN {sql.lenient('release_year')} END,
    CASE WHEN NOT {sql.has_id('header')} THEN type END
  ORDER BY record_no) = 1"""


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: rows read, complete, left after its dedup rule, and removed.

    One pass: rows are first counted per (file, dedup key), with incomplete
    rows under a NULL key, then the small per-key counts are summed per file.
    """
    rows = _with_header(spark, folder).withColumn("__has_id", has_show_id())
    clean = is_complete(rows, RAW_COLUMNS)
    key = F.when(clean, F.struct(*per_file_dedup_keys(F.col("__has_id"))))
    per_key = rows.groupBy("file_id", key.alias("k")).count()
    out = per_key.groupBy("file_id").agg(
        F.sum("count").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("count"))), F.lit(0)).alias("rows_clean"),
        F.count("k").alias("rows_deduped"))
    return out.select("file_id", "rows_read", "rows_clean", "rows_deduped",
                      (F.col("rows_clean") - F.col("rows_deduped")).alias("duplicates_removed"))


STAGE_ROW_COUNTS_SQL = f"""
WITH r AS (
  SELECT file_id, {sql.complete()} AS clean,
         CASE WHEN {sql.has_id('header')} THEN show_id END AS a,
         CASE WHEN NOT {sql.has_id('header')} THEN lower(trim(title, ' ')) END AS b,
         CASE WHEN NOT {sql.has_id('header')} THEN {sql.lenient('release_year')} END AS c,
         CASE WHEN NOT {sql.has_id('header')} THEN type END AS d
  FROM title_rows JOIN export_files USING (file_id)
), k AS (SELECT file_id, clean, a, b, c, d, count(*) AS n FROM r GROUP BY ALL)
SELECT file_id, sum(n)::BIGINT AS rows_read, coalesce(sum(CASE WHEN clean THEN n END), 0)::BIGINT AS rows_clean,
       count(*) FILTER (WHERE clean) AS rows_deduped,
       (coalesce(sum(CASE WHEN clean THEN n END), 0) - count(*) FILTER (WHERE clean))::BIGINT AS duplicates_removed
FROM k GROUP BY file_id"""


# -- per-file and per-identifier profiles ----------------------------------

def null_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and text column: rows, NULLs and blank values, in one pass."""
    rows = _rows(spark, folder)
    aggs = [F.count("*").alias("rows")]
    for i, c in enumerate(RAW_COLUMNS):
        aggs.append(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(blank(f"`{c}`")).alias(f"b{i}"))
    per_file = rows.groupBy("file_id").agg(*aggs)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"b{i}").alias("blanks"))
        for i, c in enumerate(RAW_COLUMNS)]))
    return per_file.select("file_id", "rows", cells.alias("c")).select(
        "file_id", "c.column_name", "rows", "c.nulls", "c.blanks")


NULL_PROFILE_BY_FILE_SQL = " UNION ALL ".join(
    f"SELECT file_id, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {sql.q(c)} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {sql.q(c)} IS NOT NULL AND regexp_matches({sql.q(c)}, '^ *$')) AS blanks "
    f"FROM title_rows GROUP BY file_id" for c in sql.RAW_NAMES)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: expected columns it lacks, names it adds, names that
    differ only in case, and the dedup key its header selects."""
    files = read_table(spark, folder, "export_files").select("file_id", "header", header_names().alias("names"))
    expected = F.array(*[F.lit(c) for c in RAW_COLUMNS])
    names = F.col("names")
    return files.select(
        "file_id",
        F.filter(expected, lambda e: ~F.array_contains(names, e)).alias("missing"),
        F.filter(names, lambda n: ~F.array_contains(expected, n)).alias("unexpected"),
        F.filter(names, lambda n: ~F.array_contains(expected, n)
                 & F.exists(expected, lambda e: F.lower(e) == F.lower(n))).alias("case_only"),
        F.when(has_show_id(), F.lit("show_id")).otherwise(F.lit("title_key")).alias("key_used"),
    )


_EXPECTED_LIST = "[" + ", ".join(f"'{c}'" for c in sql.RAW_NAMES) + "]"
HEADER_DRIFT_REPORT_SQL = f"""
SELECT file_id,
  list_filter({_EXPECTED_LIST}, lambda e: NOT list_contains(string_split(header, ','), e)) AS missing,
  list_filter(string_split(header, ','), lambda n: NOT list_contains({_EXPECTED_LIST}, n)) AS unexpected,
  list_filter(string_split(header, ','), lambda n: NOT list_contains({_EXPECTED_LIST}, n)
      AND list_contains(list_transform({_EXPECTED_LIST}, lambda e: lower(e)), lower(n))) AS case_only,
  CASE WHEN {sql.has_id('header')} THEN 'show_id' ELSE 'title_key' END AS key_used
FROM export_files"""


def relanded_records(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, record_no) positions landed more than once."""
    out = _rows(spark, folder).groupBy("file_id", "record_no").agg(F.count("*").alias("copies"))
    return out.where(F.col("copies") > 1)


RELANDED_RECORDS_SQL = "SELECT file_id, record_no, count(*) AS copies FROM title_rows GROUP BY 1, 2 HAVING count(*) > 1"


def conflicting_versions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers delivered with more than one content, and which columns vary.

    Rows are first collapsed to distinct (show_id, file, content) with a
    count, which pre-aggregates a heavily repeated identifier map-side. A
    column varies within an id when its min and max differ or it is NULL in
    some rows only; that needs no per-column distinct count.
    """
    others = [c for c in RAW_COLUMNS if c != "show_id"]
    rows = _rows(spark, folder).where(F.col("show_id").isNotNull())
    content = F.struct(*[F.col(f"`{c}`") for c in others]).alias("v")
    per_version = rows.groupBy("show_id", "file_id", content).count()
    aggs = [F.count_distinct("v").alias("versions"), F.sum("count").alias("records"),
            F.count_distinct("file_id").alias("files")]
    for i, c in enumerate(others):
        v = F.col(f"v.`{c}`")
        aggs.append(((F.min(v) != F.max(v)) | ((F.count(v) > 0) & (F.count(v) < F.count("*")))).alias(f"d{i}"))
    out = per_version.groupBy("show_id").agg(*aggs).where(F.col("versions") >= 2)
    differing = F.array_compact(F.array(*[F.when(F.col(f"d{i}"), F.lit(c)) for i, c in enumerate(others)]))
    return out.select("show_id", "versions", "records", "files", differing.alias("differing_columns"))


_OTHERS = [c for c in sql.RAW_NAMES if c != "show_id"]
CONFLICTING_VERSIONS_REPORT_SQL = (
    "SELECT show_id, count(DISTINCT (" + ", ".join(sql.q(c) for c in _OTHERS) + ")) AS versions, "
    "count(*) AS records, count(DISTINCT file_id) AS files, list_filter(["
    + ", ".join(f"CASE WHEN count(DISTINCT coalesce({sql.q(c)}, chr(0) || 'null')) > 1 THEN '{c}' END" for c in _OTHERS)
    + "], lambda x: x IS NOT NULL) AS differing_columns FROM title_rows WHERE show_id IS NOT NULL GROUP BY show_id "
    "HAVING count(DISTINCT (" + ", ".join(sql.q(c) for c in _OTHERS) + ")) >= 2"
)
