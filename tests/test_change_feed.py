"""Change-feed reports agree with their SQL statements; the merge is
order-free and idempotent."""

import pytest

from reelhouse.operators import changes as ch
from reelhouse.plans import changes
from tests.conftest import assert_same, duck, spark_rows

CASES = [
    (changes.change_feed_dedup, changes.CHANGE_FEED_DEDUP_SQL),
    (changes.change_feed_upsert, changes.CHANGE_FEED_UPSERT_SQL),
    (changes.catalogue_as_of, changes.CATALOGUE_AS_OF_SQL),
    (changes.late_change_report, changes.LATE_CHANGE_REPORT_SQL),
]


@pytest.mark.parametrize("plan,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, which, plan, query):
    folder = request.getfixturevalue(which)
    assert_same(plan(spark, folder), duck(folder), query)


def test_merge_in_slices_equals_whole_feed(spark, odd):
    feed = spark.read.parquet(f"{odd}/title_changes.parquet")
    whole = ch.winning_changes(feed)
    parts = feed.randomSplit([0.3, 0.3, 0.4], seed=7)
    state = ch.winning_changes(parts[2])
    for part in (parts[1], parts[0], parts[1]):
        state = ch.merge_changes(state, part)
    assert spark_rows(ch.live_titles(state)) == spark_rows(ch.live_titles(whole))


def test_latency_quantiles_within_rank_tolerance(spark, sf01):
    got = {r["day"]: r for r in changes.change_latency_quantiles(spark, sf01).collect()}
    con = duck(sf01)
    rows = con.execute("""SELECT CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
        (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS d FROM (SELECT DISTINCT * FROM title_changes)""").fetchall()
    per_day = {}
    for day, d in rows:
        per_day.setdefault(day, []).append(d)
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        assert got[day]["events"] == n
        for p, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = max(1, -(-int(p * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[day][name]) < 1e-6]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_upsert_into_an_existing_table_is_idempotent(spark, odd, tmp_path):
    root = str(tmp_path / "catalogue")
    first = spark_rows(changes.change_feed_upsert(spark, odd, root))
    again = spark_rows(changes.change_feed_upsert(spark, odd, root))
    assert first == again
