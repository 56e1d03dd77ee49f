"""Archives, CSV text, snapshot and table writes, and plan shape."""

import datetime as dt
import hashlib
import io
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.plans import ingest
from reelhouse.sinks.snapshot import load_table, read_snapshot, write_parquet

# Made-up export text for the tests.
CSV = (b'show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description\n'
       b's1,Movie,"x, y",D,C,K,"March 5, 2021",2021,PG,90 min,Dramas,"say ""hi"""\n'
       b's2,Movie,T,D,C,K,"May 1, 2020",2020,PG,90 min,Dramas,"two\nlines"\n')


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def _archives(spark, rows):
    schema = "archive_id bigint, path string, modified_at timestamp, content binary"
    return spark.createDataFrame([(i, p, t, bytearray(c)) for i, p, t, c in rows], schema)


T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("content", [b"corrupt", _zip({"sub/titles.csv": CSV}), _zip({"titles.csv": CSV, "../x.csv": b"x"})])
def test_ingest_fails_and_lands_nothing(spark, content):
    raw = tempfile.mkdtemp(prefix="raw-")
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"titles.csv": CSV})), (2, "/l/b.zip", T0 + dt.timedelta(1), content)])
    with pytest.raises(Exception):
        ingest.ingest(spark, a, raw)
    assert os.listdir(raw) == []


def test_ingest_twice_gives_the_same_files(spark):
    raw = tempfile.mkdtemp(prefix="raw-")
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"titles.csv": CSV, "b.csv": b"h\n1\n"}))])
    first = sorted(map(tuple, ingest.ingest(spark, a, raw).collect()))
    second = sorted(map(tuple, ingest.ingest(spark, a, raw).collect()))
    assert first == second and len(first) == 2


def test_records_with_missing_or_extra_fields(spark, tmp_path):
    # Made-up lines: a short, a full, a long and a blank record.
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"t.csv": b'a,b\n1\n1,"2,3"\n1,2,3\n\n'}))])
    a.write.parquet(str(tmp_path / "export_archives.parquet"))
    got = [tuple(r) for r in ingest.csv_malformed_records(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == [(1, "t.csv", 2, 1, 2), (1, "t.csv", 4, 3, 2), (1, "t.csv", 5, 1, 2)]


def test_landed_csv_reads_quotes_like_the_daily_job(spark, tmp_path):
    path = tmp_path / "titles.csv"
    path.write_bytes(CSV)
    rows = ingest.read_landed_csv(spark, [str(path)]).collect()
    assert rows[0]["title"] == "x, y" and rows[0]["description"] == 'say "hi"'
    assert len(rows) == 3


def test_failed_snapshot_write_keeps_the_previous_one(spark, tmp_path):
    target = str(tmp_path / "snap")
    write_parquet(spark.range(5), target)
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        write_parquet(bad, target)
    assert sorted(r.id for r in read_snapshot(spark, target).collect()) == [0, 1, 2, 3, 4]
    write_parquet(spark.range(2), target)
    assert read_snapshot(spark, target).count() == 2


def test_table_load_replaces_and_failed_load_keeps_rows(spark, tmp_path):
    schema = T.StructType([T.StructField("a", T.LongType())])
    root = str(tmp_path / "table")
    load_table(spark.range(3).withColumnRenamed("id", "a"), "rh_test_table", schema, root)
    load_table(spark.range(2).withColumnRenamed("id", "a"), "rh_test_table", schema, root)
    load_table(spark.range(2).withColumnRenamed("id", "a"), "rh_test_table", schema, root)
    assert spark.table("rh_test_table").count() == 2
    bad = spark.range(4).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("a"))
    with pytest.raises(Exception):
        load_table(bad, "rh_test_table", schema, root)
    assert spark.table("rh_test_table").count() == 2


def test_table_load_follows_the_declaration(spark, tmp_path):
    one, root = T.StructType([T.StructField("a", T.LongType())]), str(tmp_path / "table")
    load_table(spark.range(3).withColumnRenamed("id", "a"), "rh_declared_table", one, root)
    two = one.add("b", T.StringType())
    load_table(spark.createDataFrame([(7, "x")], "a bigint, b string"), "rh_declared_table", two, root)
    assert [tuple(r) for r in spark.table("rh_declared_table").collect()] == [(7, "x")]
    with pytest.raises(ValueError, match="drops or retypes b"):
        load_table(spark.range(1), "rh_declared_table", T.StructType([T.StructField("a", T.LongType())]), root)


def test_choosing_one_export_reaches_the_scan(spark, sf01):
    from reelhouse.plans.catalogue import latest_file, rows_of_file

    files, rows = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("export_files", "title_rows"))
    plan = rows_of_file(rows, latest_file(files))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(file_id," in plan


def test_backfill_sets_bad_archives_aside(spark, tmp_path):
    # Made-up archives: a newer one replaces s1, one is damaged, one unsafe, one without a CSV.
    names = "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description\n"
    old = (names + "s1,Movie, Old ,d,c,x,a,2001,PG,1 min,g,t\ns2,Movie,Two,d,c,x,a,n/a,PG,1 min,g,t\ns3,Movie,,d,c,x,a,2001,PG,1 min,g,t\n").encode()
    new = b"title,show_id\nNew,s1\nAgain,s1\n"
    day = dt.timedelta(1)
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"titles.csv": old})), (2, "/l/b.zip", T0 + day, _zip({"t.CSV": new, "u.csv": b"Show_ID\ns9\n"})),
                          (3, "/l/c.zip", T0 + day, b"junk"), (4, "/l/d.zip", T0 + day, _zip({"t.csv": new, "../t.csv": new})),
                          (5, "/l/e.zip", T0 + day, _zip({"sub/t.csv": new}))])
    raw, bad, out = (str(tmp_path / n) for n in ("raw", "bad", "out"))
    ingest.backfill(a, raw, bad, out)
    got = {r.show_id: (r.title, r.release_year, r.archive_id) for r in read_snapshot(spark, out).collect()}
    assert got == {"s1": ("New", None, 2), "s2": ("Two", None, 1)}
    assert sorted(r.archive_id for r in read_snapshot(spark, bad).collect()) == [3, 4, 5]
    assert sorted(os.listdir(raw)) == ["archive_id=1", "archive_id=2"]


def test_curate_plan_has_one_shuffle_and_no_python(spark, sf01):
    from reelhouse.plans.catalogue import current_catalogue

    plan = current_catalogue(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(show_id)" in plan


def test_publish_audit_is_consistent(spark, sf01):
    rows = ingest.publish_audit(spark, sf01).collect()
    assert len(rows) == 11 and all(r.consistent for r in rows)


def test_audit_detects_a_changed_row(spark):
    snap = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    table = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v bigint")
    assert not any(r.consistent for r in ingest.audit_load(snap, table).collect())


def test_refresh_rerun_resumes_without_duplicating(spark, sf01, tmp_path):
    from reelhouse.operators.clean import declared_schema

    archives = spark.read.parquet(f"{sf01}/export_archives.parquet")
    schema = declared_schema(spark.read.parquet(f"{sf01}/target_columns.parquet"))
    zones = str(tmp_path / "zones")
    first = ingest.refresh(spark, archives, schema, zones, "rh_refresh_table").first()
    snapshot_files = sorted(os.listdir(f"{zones}/processed"))
    second = ingest.refresh(spark, archives, schema, zones, "rh_refresh_table").first()
    assert first == second
    assert sorted(os.listdir(f"{zones}/processed")) == snapshot_files
    assert spark.table("rh_refresh_table").count() == first.rows_deduped
    assert first.rows_read >= first.rows_clean >= first.rows_deduped


def test_latest_files(spark, tmp_path):
    from reelhouse.sources.files import latest_files

    for name, stamp in (("a.zip", 100), ("b.zip", 300), ("c.zip", 300), ("d.csv", 900)):
        (tmp_path / name).write_bytes(b"x")
        os.utime(tmp_path / name, (stamp, stamp))
    got = [r.path.rsplit("/", 1)[1] for r in latest_files(spark, str(tmp_path), "*.zip", 2).collect()]
    assert got == ["c.zip", "b.zip"]
    with pytest.raises(Exception):
        latest_files(spark, str(tmp_path), "*.tar").collect()


def test_stage_counts_in_one_job(spark):
    from reelhouse.operators.audit import stage_counts

    raw = spark.range(10)
    clean = raw.where("id < 7")
    deduped = clean.select((F.col("id") % 3).alias("id")).distinct()
    r = stage_counts(raw, clean, deduped).first()
    assert (r.rows_read, r.rows_clean, r.rows_deduped, r.duplicates_removed) == (10, 7, 3, 4)


def test_refresh_of_an_export_without_identifier(spark, sf01, tmp_path):
    from reelhouse.operators.clean import declared_schema

    # Made-up export whose header has no show_id column.
    header = b"type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description\n"
    body = (b'Movie,Same,D,C,K,"May 1, 2020",2020,PG,90 min,Dramas,x\n'
            b'Movie, same ,D,C,K,"May 1, 2020",2020,PG,90 min,Dramas,y\n'
            b'Movie,Other,D,C,K,"May 1, 2020",unknown,,90 min,Dramas,z\n')
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"titles.csv": header + body}))])
    schema = declared_schema(spark.read.parquet(f"{sf01}/target_columns.parquet"))
    counts = ingest.refresh(spark, a, schema, str(tmp_path / "zones"), "rh_fallback_table").first()
    assert (counts.rows_read, counts.rows_clean, counts.rows_deduped) == (3, 2, 1)
    table = spark.table("rh_fallback_table").collect()
    assert len(table) == 1 and table[0].show_id is None and table[0].title == "Same"


@pytest.mark.parametrize("plan,query", [
    (ingest.latest_archive_select, ingest.LATEST_ARCHIVE_SELECT_SQL),
    (ingest.snapshot_overwrite, ingest.SNAPSHOT_OVERWRITE_SQL),
    (ingest.snapshot_curate, ingest.SNAPSHOT_CURATE_SQL),
    (ingest.snapshot_publish, ingest.SNAPSHOT_PUBLISH_SQL),
    (ingest.catalogue_table_replace, ingest.SNAPSHOT_PUBLISH_SQL),
], ids=["latest_archive_select", "snapshot_overwrite", "snapshot_curate", "snapshot_publish", "table_replace"])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_snapshot_jobs_match_sql(spark, request, which, plan, query):
    from tests.conftest import assert_same, duck

    folder = request.getfixturevalue(which)
    assert_same(plan(spark, folder), duck(folder), query)


HEADER = "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description"


def _refresh(spark, archives, tmp_path, table):
    from reelhouse.schema import CATALOGUE_COLUMNS

    schema = T.StructType([T.StructField(c, T.LongType() if c == "release_year" else T.StringType()) for c in CATALOGUE_COLUMNS])
    counts = tuple(ingest.refresh(spark, archives, schema, str(tmp_path / "zones"), table).first())
    return counts, sorted(r.title for r in spark.table(table).collect())


def test_refresh_reads_each_member_under_its_own_header(spark, tmp_path):
    # Made-up members; the second has no rating column, and a row without a type.
    one = f"{HEADER}\ns1,Movie,One,d,c,x,a,2001,PG,1 min,g,t\ns2,Movie,Two,d,c,x,a,2001,,1 min,g,t\n \n".encode()
    two = (HEADER.replace("rating,", "") + "\ns3,Movie,Three,d,c,x,a,2001,1 min,g,t\ns4,,Four,d,c,x,a,2001,1 min,g,t\n").encode()
    a = _archives(spark, [(1, "/l/a.zip", T0, _zip({"one.csv": one, "two.csv": two}))])
    assert _refresh(spark, a, tmp_path, "rh_two_headers") == ((4, 2, 2, 0), ["One", "Three"])


def test_refresh_after_an_archive_was_withdrawn(spark, tmp_path):
    def archive(i, *titles):
        rows = "".join(f"s{k},Movie,{t},d,c,x,a,2001,PG,1 min,g,t\n" for k, t in enumerate(titles))
        return i, f"/l/{i}.zip", T0 + dt.timedelta(i), _zip({"titles.csv": f"{HEADER}\n{rows}".encode()})

    first, second = archive(1, "One"), archive(2, "Two", "Three")
    for archives, want in (([first], ["One"]), ([first, second], ["Three", "Two"]), ([first], ["One"]), ([first], ["One"])):
        counts, titles = _refresh(spark, _archives(spark, archives), tmp_path, "rh_withdrawn")
        assert titles == want and counts == (len(want), len(want), len(want), 0)


def test_curation_writes_its_counts(spark, sf01, tmp_path):
    kept = ingest.snapshot_curate(spark, sf01, str(tmp_path / "processed")).count()
    (counts,) = read_snapshot(spark, str(tmp_path / "processed-counts")).collect()
    assert counts.rows_read > counts.rows_clean >= counts.rows_deduped == kept
    assert counts.duplicates_removed == counts.rows_clean - kept


@pytest.mark.parametrize("files", [1, 3])
def test_compaction_writes_the_files_asked_for(spark, sf01, files):
    from reelhouse.plans.catalogue import current_catalogue

    row = ingest.output_compaction(spark, sf01, files).first()
    assert (row.rows_written, row.data_files) == (current_catalogue(spark, sf01).count(), files)
