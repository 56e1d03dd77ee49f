"""Nightly exports, catch-up and search agree with their SQL statements."""

import datetime as dt

import pytest

from reelhouse.plans import search
from reelhouse.schema import RAW_COLUMNS


def _exports(spark, nights):
    """Made-up exports: per night a dict of show_id to title, all else equal."""
    rows = [(i, n, dt.date(2026, 1, day), *[{"show_id": s, "title": t}.get(c, "1") for c in RAW_COLUMNS])
            for i, (day, titles) in enumerate(nights.items()) for n, (s, t) in enumerate(titles.items())]
    return spark.createDataFrame(rows, "file_id bigint, record_no bigint, exported_on date, "
                                 + ", ".join(f"`{c}` string" for c in RAW_COLUMNS))


def test_ranks_are_gapless_over_ties(spark):
    rows = [(1, f"s{i}", float(i % 3)) for i in range(3000)]
    got = {r.show_id: r.rank for r in search.rank_matches(
        spark.createDataFrame(rows, "search_id bigint, show_id string, score double")).collect()}
    want = [s for _, s, _ in sorted(rows, key=lambda r: (-r[2], r[1]))]
    assert got == {s: i + 1 for i, s in enumerate(want)}


def test_matches_of_searches_are_not_shuffled(spark):
    # Made-up index: every title has both words, so every search matches every title.
    index = spark.range(200).selectExpr("concat('s', id) AS show_id", "explode(array('a', 'b')) AS word", "cast(id % 3 + 1 AS int) AS occurrences")
    found = search.search_titles(spark.range(50).selectExpr("id AS search_id", "'b, a' AS query_text"), index, 400)
    rows = found.collect()
    for s in (0, 49):
        ranked = sorted((r.rank, -r.score, r.show_id) for r in rows if r.search_id == s)
        assert [r[0] for r in ranked] == list(range(1, 201)) and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)
    assert len(rows) == 10_000
    # Shuffled are the titles' words, and the number of matches with each score.
    plan = found._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    shuffled, todo = [], [plan]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            shuffled.append(node.metrics().apply("shuffleRecordsWritten").value())
        todo += [node.children().apply(i) for i in range(node.children().size())]
        if node.getClass().getSimpleName() == "ShuffleQueryStageExec":
            todo.append(node.plan())
    assert shuffled and max(shuffled) < 5_000
