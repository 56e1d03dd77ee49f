"""The cleaning and deduplication rules on small hand-built inputs."""

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.clean import conform, declared_schema, drop_incomplete, normalize
from reelhouse.operators.dedup import dedup_by_available_key
from reelhouse.plans.catalogue import curate_snapshot
from reelhouse.schema import CATALOGUE_COLUMNS, RAW_COLUMNS

def test_clean_then_dedup_small_case(spark):
    rows = [
        ("a7", "  The Long Ferry ", "1987.0", "PG"),
        ("a7", "Ferry, Long", "1988", "PG"),
        ("a8", "Harbour Lights", "n/a", "TV-14"),
        ("a9", "No Rating", "2001", None),
        ("A7", "the long ferry", "1987", "R"),
    ]
    df = spark.createDataFrame(rows, "show_id string, title string, release_year string, rating string")
    clean = normalize(drop_incomplete(df))
    assert {(r["show_id"], r["title"], r["release_year"]) for r in clean.collect()} == {
        ("a7", "The Long Ferry", 1987), ("a7", "Ferry, Long", 1988), ("a8", "Harbour Lights", None),
        ("A7", "the long ferry", 1987)}
    kept = dedup_by_available_key(clean, [F.col("release_year")], year_is_int=True)
    assert {(r["show_id"], r["title"]) for r in kept.collect()} == {
        ("a7", "The Long Ferry"), ("a8", "Harbour Lights"), ("A7", "the long ferry")}


def test_bigint_year_is_kept(spark):
    wide = declared_schema(spark.createDataFrame([(1, "release_year", "INTEGER", True)],
                                                 "position int, column_name string, declared_type string, nullable boolean"))
    df = spark.createDataFrame([("20100000000",), ("2010.7",), ("x",)], "release_year string")
    assert [r[0] for r in conform(df, wide).collect()] == [20100000000, 2010, None]


def _raw(spark, rows, drop=()):
    cols = [c for c in RAW_COLUMNS if c not in drop]
    full = []
    for i, r in enumerate(rows):
        base = {c: f"{c}-{i}" for c in cols}
        base.update(r)
        full.append(tuple([i + 1] + [base.get(c) for c in cols]))
    schema = "record_no bigint, " + ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame(full, schema)


def _curate(spark, rows, has_id=True, drop=()):
    df = _raw(spark, rows, drop)
    if drop:
        for c in drop:
            df = df.withColumn(c, F.lit(None).cast("string"))
        df = df.select("record_no", *RAW_COLUMNS)
    return {tuple(r) for r in curate_snapshot(df, has_id).collect()}, curate_snapshot(df, has_id)


def test_null_rating_alone_drops_the_row(spark):
    out, _ = _curate(spark, [{"rating": None}, {"show_id": "s2"}])
    assert len(out) == 1


def test_bad_year_passes_the_filter_and_becomes_null(spark):
    _, df = _curate(spark, [{"release_year": "unknown"}, {"release_year": "2010.7", "show_id": "b"}])
    years = {r.show_id: r.release_year for r in df.collect()}
    assert years == {"show_id-0": None, "b": 2010}


def test_blank_title_is_kept_as_empty(spark):
    _, df = _curate(spark, [{"title": "   "}])
    assert df.first()["title"] == ""


def test_incomplete_copy_never_displaces_a_complete_one(spark):
    _, df = _curate(spark, [{"show_id": "x", "director": None}, {"show_id": "x", "director": "D"}])
    assert [r.director for r in df.collect()] == ["D"]


def test_identifiers_decide_alone_and_are_case_sensitive(spark):
    _, df = _curate(spark, [{"show_id": "a", "title": "T", "release_year": "2000", "type": "Movie"},
                            {"show_id": "b", "title": "T", "release_year": "2000", "type": "Movie"},
                            {"show_id": "S1"}, {"show_id": "s1"}])
    assert df.count() == 4


def test_only_title_is_trimmed_and_case_kept(spark):
    _, df = _curate(spark, [{"title": "  Mixed Case ", "date_added": " January 1, 2020"}])
    r = df.first()
    assert r.title == "Mixed Case" and r.date_added == " January 1, 2020"


def test_trim_keeps_tabs_and_no_break_spaces(spark):
    _, df = _curate(spark, [{"title": "\tTab", "show_id": "a"}, {"title": " Nbsp ", "show_id": "b"}])
    assert {r.title for r in df.collect()} == {"\tTab", " Nbsp"}


def test_survivor_is_the_first_record_under_any_partitioning(spark):
    rows = [{"show_id": "x", "description": f"v{i}"} for i in range(20)]
    df = _raw(spark, rows)
    picks = {curate_snapshot(df.repartition(n), True).first()["description"] for n in (1, 3, 7)}
    assert picks == {"v0"}


def test_fallback_key_merges_case_and_padding_and_null_years(spark):
    rows = [{"title": "Same", "type": "Movie", "release_year": "unknown", "show_id": "a"},
            {"title": " same ", "type": "Movie", "release_year": "N/A", "show_id": "b"},
            {"title": "SAME", "type": "Movie", "release_year": "bad", "show_id": "c"},
            {"title": "Same", "type": "TV Show", "release_year": "bad", "show_id": "d"}]
    _, df = _curate(spark, rows, has_id=False)
    assert sorted(r.show_id for r in df.collect()) == ["a", "d"]


def test_records_without_identifier_are_incomplete(spark):
    _, df = _curate(spark, [{"title": "T"}], has_id=False, drop=("show_id",))
    assert df.count() == 0


def test_header_case_variant_selects_the_fallback_key(spark):
    df = spark.createDataFrame([("a", "T", "Movie", "2000"), ("b", "T", "Movie", "2000")],
                               "Show_ID string, title string, type string, release_year string")
    out = dedup_by_available_key(df, [F.col("Show_ID")])
    assert out.count() == 1


def test_conform_fills_missing_identifier_with_null(spark):
    decl = spark.createDataFrame(
        [(i + 1, c, "INTEGER" if c == "release_year" else "STRING", True) for i, c in enumerate(CATALOGUE_COLUMNS)],
        "position int, column_name string, declared_type string, nullable boolean")
    schema = declared_schema(decl)
    df = spark.createDataFrame([("T", " 2010 ")], "title string, release_year string")
    out = conform(df, schema)
    assert out.columns == CATALOGUE_COLUMNS
    r = out.first()
    assert r.show_id is None and r.release_year == 2010 and dict(out.dtypes)["release_year"] == "bigint"


@pytest.mark.parametrize("text,want", [
    ("2010", 2010), (" 2010 ", 2010), ("2010.7", 2010), ("2010.", 2010), (".5", 0), ("-3.9", -3), ("+7", 7),
    ("1e3", None), ("1_000", None), ("abc", None), ("", None), ("2147483647", 2147483647), ("2147483648", None),
    ("-2147483648", -2147483648), ("\t2010\n", 2010), ("N/A", None), ("2010-01-01", None), (None, None),
])
def test_lenient_year(spark, text, want):
    from reelhouse.functions import lenient_int

    got = spark.createDataFrame([(text,)], "v string").select(lenient_int("v").alias("y")).first()["y"]
    assert got == want
