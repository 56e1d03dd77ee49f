"""Networks, sketches and near-duplicates checked against brute force on
small inputs."""

import itertools
import re
from collections import Counter, defaultdict, deque

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import split_list, word_ngrams, words
from reelhouse.operators.graph import connected_components, pagerank
from reelhouse.operators.joins import join_lookup
from reelhouse.plans import graphs, sketches
from reelhouse.plans.analytics import credits
from reelhouse.plans.catalogue import current_catalogue
from tests.conftest import spark_rows


def _credits(spark, folder):
    return [(r.show_id, r.person) for r in credits(current_catalogue(spark, folder)).collect()]


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collaboration_components(spark, request, which):
    folder = request.getfixturevalue(which)
    cr = _credits(spark, folder)
    by_title = defaultdict(list)
    for s, p in cr:
        by_title[s].append(p)
    pairs = [(p, p) for _, p in cr] + [(ps[0], q) for ps in by_title.values() for q in ps]
    roots = _union_find(pairs)
    members = defaultdict(set)
    for p, r in roots.items():
        members[r].add(p)
    want = {p: (min(members[r]), len(members[r])) for p, r in roots.items()}
    got = {r.person: (r.component, r.component_size)
           for r in graphs.cast_collaboration_components(spark, folder).collect()}
    assert got == want


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got["n060"] == "n000" and got["y"] == "x" and len(set(got.values())) == 2


def test_title_entity_clusters(spark, odd):
    from tests.conftest import duck

    con = duck(odd)
    from reelhouse.plans import sql

    recs = con.execute(f"""SELECT DISTINCT file_id, record_no, show_id, lower(trim(title, ' ')),
        {sql.lenient('release_year')}, type FROM title_rows WHERE {sql.complete()}""").fetchall()
    pairs = [(("a", r[2]), ("b", r[3], r[4], r[5])) for r in recs]
    roots = _union_find(pairs)
    ids = defaultdict(set)
    size = Counter()
    for r in recs:
        ids[roots[("a", r[2])]].add(r[2])
        size[roots[("a", r[2])]] += 1
    want = {(r[0], r[1]): (min(ids[roots[("a", r[2])]]), size[roots[("a", r[2])]]) for r in recs}
    got = {(r.file_id, r.record_no): (r.entity, r.entity_records)
           for r in graphs.title_entity_clusters(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_collaboration_distance(spark, request, which):
    folder = request.getfixturevalue(which)
    cr = _credits(spark, folder)
    titles_of, people_of = defaultdict(set), defaultdict(set)
    for s, p in cr:
        titles_of[p].add(s)
        people_of[s].add(p)
    counts = Counter({p: len(t) for p, t in titles_of.items()})
    source = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0][0]
    hops, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for s in titles_of[p]:
            for q in people_of[s]:
                if q not in hops:
                    hops[q] = hops[p] + 1
                    queue.append(q)
    got = {r.person: r.hops for r in graphs.collaboration_distance(spark, folder).collect()}
    assert got == hops


def test_collaboration_rank(spark, sf001):
    import numpy as np

    cat = current_catalogue(spark, sf001)
    lists = [sorted(set(r.people)) for r in cat.select(split_list("cast").alias("people")).collect()]
    nbrs = defaultdict(set)
    for ps in lists:
        for a, b in itertools.combinations(ps, 2):
            nbrs[a].add(b)
            nbrs[b].add(a)
    nodes = sorted(nbrs)
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for p, qs in nbrs.items():
        for q in qs:
            m[index[q], index[p]] = 1.0 / len(qs)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = (1 - 0.85) / n + 0.85 * m @ r
    got = {row.person: row.score for row in graphs.collaboration_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert abs(got[p] - r[index[p]]) <= 1e-3 * r[index[p]]


def test_pagerank_sums_to_one_on_a_star(spark):
    edges = spark.createDataFrame([("c", x) for x in "abde"] + [(x, "c") for x in "abde"], "src string, dst string")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9 and got["c"] > got["a"]


def test_pagerank_ranks_the_nodes_with_out_edges(spark):
    # c has no edge out, a none in: as many nodes are pointed at as point at others.
    edges = spark.createDataFrame([("a", "b"), ("b", "c")], "src string, dst string")
    got = {r.node: r.rank for r in pagerank(edges).collect()}
    assert set(got) == {"a", "b"} and abs(got["b"] / got["a"] - 1.85) < 1e-3


def test_distinct_people_within_tolerance(spark, sf01):
    cat = current_catalogue(spark, sf01)
    rows = cat.select(F.array_distinct(split_list("country")).alias("c"), split_list("cast").alias("p")).collect()
    credits_n, people = Counter(), defaultdict(set)
    for r in rows:
        for c in r.c:
            credits_n[c] += len(r.p)
            people[c].update(r.p)
    got = {r.country: r for r in sketches.approx_distinct_people_by_country(spark, sf01).collect()}
    assert set(got) == set(credits_n)
    off = [abs(got[c].people - len(people[c])) / len(people[c]) for c in people if people[c]]
    assert all(got[c].credits == credits_n[c] for c in credits_n)
    assert max(off) <= 0.10 and sum(e <= 0.05 for e in off) >= 0.95 * len(off)


def test_year_quantiles_within_rank_tolerance(spark, sf01):
    cat = current_catalogue(spark, sf01).where(F.col("release_year").isNotNull())
    years = defaultdict(list)
    for r in cat.select(F.array_distinct(split_list("listed_in")).alias("g"), "release_year").collect():
        for g in r.g:
            years[g].append(r.release_year)
    got = {r.genre: r for r in sketches.approx_year_quantiles_by_genre(spark, sf01).collect()}
    assert set(got) == set(years)
    for g, ys in years.items():
        ys.sort()
        n = len(ys)
        assert got[g].titles == n
        for p, v in ((0.5, got[g].median_year), (0.9, got[g].p90_year)):
            exact = max(1, -(-int(round(p * n * 1000)) // 1000))
            ranks = [i + 1 for i, y in enumerate(ys) if y == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_hot_keys_join_like_others(spark):
    # Made-up keys: one holds most rows, one has no lookup row.
    rows = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), ("b", 2), ("lost", 3)], "k string, v int")
    lookup = spark.createDataFrame([("hot", "x"), ("a", "y"), ("b", "z"), ("unused", "w")], "k string, w string")
    assert spark_rows(join_lookup(rows, lookup, "k", many=10).select("k", "v", "w")) == spark_rows(
        rows.join(lookup, "k").select("k", "v", "w"))


def test_top_directors_are_exact_and_complete(spark, sf01, tmp_path):
    rows = spark.read.parquet(f"{sf01}/title_rows.parquet")
    exact = Counter(r.director for r in sketches.director_credits(rows).collect())
    got = {r.director: r.est_records for r in sketches.top_directors_sketch(spark, sf01).collect()}
    assert len(got) >= 50 and all(exact[d] == n for d, n in got.items())
    assert sorted(got.values(), reverse=True)[:50] == sorted(exact.values(), reverse=True)[:50]
    # Made-up directors: all 60 hold more than a hundredth of the records.
    spark.createDataFrame([(f"d{i}, NULL",) for i in range(60)], "director string").write.parquet(
        str(tmp_path / "title_rows.parquet"))
    assert sketches.top_directors_sketch(spark, str(tmp_path)).count() == 60


def test_ngrams_split_a_text_once_not_per_word(spark):
    df = spark.createDataFrame([("A b, c d! a b c",), ("a b",), (None,)], "text string").select(words("text").alias("w")).select(
        word_ngrams("w", 3).alias("grams")).where(F.size("grams") >= 0)
    assert [r.grams for r in df.collect()] == [["a b c", "b c d", "c d a", "d a b"], [], []]
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract_all" in plan
    for found in re.finditer(r"lambdafunction\(", plan):
        depth = itertools.accumulate((c == "(") - (c == ")") for c in plan[found.end():])
        end = next(i for i, d in enumerate(depth) if d < 0)
        assert "regexp_extract_all" not in plan[found.end():found.end() + end]


def test_similar_pairs_with_many_identical_sets(spark):
    from reelhouse.operators.similarity import similar_pairs

    # Made-up shingle sets: six items share one set, two are near copies, one is unrelated.
    same = ["a b c", "b c d", "c d e", "d e f"]
    rows = [(f"i{k}", same) for k in range(6)] + [("n1", same + ["x y z"]), ("n2", same + ["q r s"]),
                                                 ("u", ["m n o", "n o p"])]
    got = {(r.id_a, r.id_b): r.similarity for r in similar_pairs(
        spark.createDataFrame(rows, "id string, s array<string>"), "id", "s", 0.5).collect()}
    sets = dict(rows)
    want = {}
    for x, y in itertools.combinations(sorted(sets), 2):
        j = len(set(sets[x]) & set(sets[y])) / len(set(sets[x]) | set(sets[y]))
        if j >= 0.5:
            want[(x, y)] = j
    assert set(got) <= set(want) and all(abs(got[k] - want[k]) < 1e-9 for k in got)
    assert {k for k, v in want.items() if v >= 0.8} <= set(got)
