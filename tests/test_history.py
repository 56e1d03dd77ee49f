"""Export comparisons and histories agree with their SQL statements; the
version history does not depend on segment size."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.history import version_history
from reelhouse.plans import catalogue, history
from tests.conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_version_history_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(history.title_version_history(spark, folder), duck(folder), history.TITLE_VERSION_HISTORY_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_late_exports_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(history.late_export_report(spark, folder), duck(folder), history.LATE_EXPORT_REPORT_SQL)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_incremental_merge_equals_full_curate(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(history.export_incremental_merge(spark, folder), duck(folder), catalogue.RAW_ZONE_CURATE_SQL)


def test_history_segments_are_invisible(spark):
    rows = spark.createDataFrame(
        [("a", 1, i, "x" if i < 5 or i > 9 else "y") for i in range(15)]
        + [("a", 2, i, "y") for i in range(3)] + [("b", 1, 0, None), ("b", 1, 1, None), ("b", 2, 0, "z")],
        "k string, t int, pos int, v string")
    small = version_history(rows, "k", ["v"], ["t"], "pos", "t", segment_rows=2)
    large = version_history(rows, "k", ["v"], ["t"], "pos", "t")
    assert spark_rows(small) == spark_rows(large)
    got = sorted((r.k, r.version, r.valid_from, r.valid_to, r.pos, r.v) for r in large.collect())
    assert got == [("a", 1, 1, 1, 0, "x"), ("a", 2, 1, 1, 5, "y"), ("a", 3, 1, 2, 10, "x"), ("a", 4, 2, None, 0, "y"),
                   ("b", 1, 1, 2, 0, None), ("b", 2, 2, None, 0, "z")]


def test_late_exports_with_odd_stamps(spark, tmp_path):
    import datetime as dt

    def t(d, h=0):
        return dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)

    # Made-up file stamps: normal, long-delayed, and one stamped as landing before export.
    rows = [(1, t(1), t(9)), (2, t(3), t(4)), (3, t(5), t(2)), (4, t(6), t(6, 5)), (5, t(2), t(2, 1))]
    spark.createDataFrame(rows, "file_id bigint, exported_at timestamp, modified_at timestamp").write.parquet(
        str(tmp_path / "export_files.parquet"))
    got = {r.file_id: r.overtaken_by for r in history.late_export_report(spark, str(tmp_path)).collect()}
    want = {}
    for fid, fe, fm in rows:
        n = sum(1 for gid, ge, gm in rows if gid != fid and ge > fe and gm < fm)
        if n:
            want[fid] = n
    assert got == want


def _two_exports(spark, folder):
    import datetime as dt

    from reelhouse.schema import RAW_COLUMNS

    header = ",".join(RAW_COLUMNS)
    files = [(1, "/raw/a.csv", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), header),
             (2, "/raw/b.csv", dt.datetime(2026, 2, 1), dt.datetime(2026, 2, 2), header),
             (3, "/raw/c.csv", dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), header.replace("show_id", "Show_ID"))]
    spark.createDataFrame(files, "file_id bigint, path string, exported_at timestamp, modified_at timestamp, "
                                 "header string").write.parquet(f"{folder}/export_files.parquet")

    def rec(file_id, no, sid, **over):
        base = {c: f"{c}-{sid}" for c in RAW_COLUMNS}
        base.update(show_id=sid, release_year="2020")
        base.update(over)
        return (file_id, no, *[base[c] for c in RAW_COLUMNS])

    # Made-up records: s1 unchanged, s2 changed, s3 removed, s4 added, s5 changed then only in a fallback export.
    rows = [rec(1, 1, "s1"), rec(1, 2, "s2"), rec(1, 3, "s3"), rec(1, 4, "s5"),
            rec(2, 1, "s1"), rec(2, 2, "s2", title=" New ", release_year="2021"), rec(2, 3, "s4"),
            rec(2, 4, "s2", title="later copy"), rec(2, 5, "s5", director=None),
            rec(3, 1, "s1", title="ignored")]
    schema = "file_id bigint, record_no bigint, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/title_rows.parquet")


def test_incremental_merge_of_two_exports(spark, tmp_path):
    _two_exports(spark, str(tmp_path))
    got = {r.show_id: (r.file_id, r.title) for r in history.export_incremental_merge(spark, str(tmp_path)).collect()}
    assert got == {"s1": (2, "title-s1"), "s2": (2, "New"), "s3": (1, "title-s3"), "s4": (2, "title-s4"),
                   "s5": (1, "title-s5")}
    assert_same(history.export_incremental_merge(spark, str(tmp_path)), duck(str(tmp_path)),
                catalogue.RAW_ZONE_CURATE_SQL)


@pytest.mark.parametrize("extend", [history.merge_exports, history.extend_history])
def test_exports_join_existing_tables_in_any_order(spark, tmp_path, extend):
    _two_exports(spark, str(tmp_path))
    rows, files = (spark.read.parquet(str(tmp_path / f"{t}.parquet")) for t in ("title_rows", "export_files"))
    whole = spark_rows(extend(rows, files, str(tmp_path / "whole")).drop("path"))
    for order in ([1, 2], [2, 1]):
        root = str(tmp_path / f"from-{order[0]}")
        extend(rows, files.where(F.col("file_id") == order[0]), root)
        assert spark_rows(extend(rows, files, root).drop("path")) == whole
        written = sorted(p.name for p in (tmp_path / f"from-{order[0]}").glob("*/*"))
        assert spark_rows(extend(rows, files, root).drop("path")) == whole
        assert sorted(p.name for p in (tmp_path / f"from-{order[0]}").glob("*/*")) == written


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_appending_exports_one_by_one_equals_the_full_history(spark, request, which):
    from reelhouse.operators.history import append_versions
    from reelhouse.plans.catalogue import curate_records, has_show_id, with_files

    folder = request.getfixturevalue(which)
    files = spark.read.parquet(f"{folder}/export_files.parquet")
    rows = with_files(spark.read.parquet(f"{folder}/title_rows.parquet"), files).where(has_show_id())
    curated = curate_records(rows).dropDuplicates(["file_id", "record_no"])
    content = [c for c in history.CATALOGUE_COLUMNS if c != "show_id"]
    cols = ["modified_at", "path", "file_id"]
    # Split the exports into two arrivals at the median landing time.
    times = sorted(r.modified_at for r in curated.select("modified_at").distinct().collect())
    cut = times[len(times) // 2] if len(times) > 1 else times[0]
    first = curated.where(F.col("modified_at") < cut)
    later = curated.where(F.col("modified_at") >= cut)
    built = version_history(first, "show_id", content, cols, "record_no", "modified_at")
    if first.limit(1).count() == 0:
        built = version_history(later, "show_id", content, cols, "record_no", "modified_at")
    else:
        built = append_versions(built, later, "show_id", content, cols, "record_no", "modified_at")
    full = version_history(curated, "show_id", content, cols, "record_no", "modified_at")
    pick = ["show_id", "version", "valid_from", "valid_to", "file_id", "record_no", *content]
    assert spark_rows(built.select(*pick)) == spark_rows(full.select(*pick))


def test_append_closes_the_open_version(spark):
    from reelhouse.operators.history import append_versions

    old = spark.createDataFrame([("a", 1, 0, "x"), ("a", 1, 1, "y"), ("b", 1, 0, "z")],
                                "k string, t int, pos int, v string")
    new = spark.createDataFrame([("a", 2, 0, "y"), ("a", 2, 1, "w"), ("b", 2, 0, "z"), ("c", 2, 0, "q")],
                                "k string, t int, pos int, v string")
    h = append_versions(version_history(old, "k", ["v"], ["t"], "pos", "t"), new, "k", ["v"], ["t"], "pos", "t")
    got = sorted((r.k, r.version, r.valid_from, r.valid_to, r.v) for r in h.collect())
    assert got == [("a", 1, 1, 1, "x"), ("a", 2, 1, 2, "y"), ("a", 3, 2, None, "w"), ("b", 1, 1, None, "z"),
                   ("c", 1, 2, None, "q")]


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4])
def test_history_survives_a_stop_after_any_write(spark, sf001, tmp_path, monkeypatch, stop_at):
    from reelhouse.sinks import files
    from reelhouse.sources.parquet import read_table

    rows, exports = read_table(spark, sf001, "title_rows"), read_table(spark, sf001, "export_files")
    want = spark_rows(history.title_version_history(spark, sf001))
    done, rename = [], files.rename

    def stopping(*args):
        # The stop comes before or after the move that publishes a version.
        done.append(1)
        if len(done) * 2 - 1 == stop_at:
            raise RuntimeError("stopped")
        rename(*args)
        if len(done) * 2 == stop_at:
            raise RuntimeError("stopped")

    monkeypatch.setattr(files, "rename", stopping)
    for attempt in range(2):
        try:
            history.extend_history(rows, history._all_but_newest(exports), str(tmp_path))
            history.extend_history(rows, exports, str(tmp_path))
        except RuntimeError:
            assert attempt == 0
    assert spark_rows(history.title_version_history(spark, sf001, str(tmp_path))) == want
