"""Drawing documents that resemble a target, against a plain computation. All
texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from reelhouse.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000
                   for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(documents, target, longest, percent=10, least_words=20):
    s, t = (Counter(b for text in texts for b in features(text, longest)[1])
            for texts in ([x for _, x in documents], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    out, able = [], []
    for doc, text in documents:
        words, found = features(text, longest)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        out.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
        if len(words) >= least_words:
            able.append(out[-1])
    drawn = sorted(able, key=lambda r: (-r[3], r[0]))[:percent * len(able) // 100]
    ranks = {r[0]: i for i, r in enumerate(drawn, 1)}
    return {(*r, ranks.get(r[0])) for r in out}


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_plain_computation(spark, longest):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "x1", "été", "ÀB", "日本語", "z" * 70, "don't", "a-b", "C3PO", *(f"w{i}" for i in range(60))]
    documents = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 19, 20, 40, 90])))) for i in range(700)]
    documents += [(700, None), (701, ""), (702, " .,- \n"), (703, "long " * 30000), (704, "q" * 100_000)]
    target = [" ".join(rng.choices(vocabulary[:15], k=30)) for _ in range(40)] + [None, ""]
    got = resampling.resample(spark.createDataFrame(documents, "doc_id long, text string"),
                              spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()
    assert {tuple(r) for r in got} == plain(documents, target, longest) and len(got) == len(documents)


def test_quickselect_finds_every_place_among_ties(spark):
    rng = random.Random(4)
    keys = [(rng.randrange(4), rng.randrange(30)) for _ in range(300)]
    table = spark.createDataFrame(keys, "a long, b long").checkpoint()
    for k in (1, 2, 77, 299, 300):
        assert resampling.kth_key(table, k) == sorted(keys)[k - 1]


def test_odd_rows(spark):
    """Empty tables, missing ids, ids that repeat, and clashing columns."""
    target = spark.createDataFrame([("a b",)], "text string")
    schema = "doc_id long, text string, weight string, eligible string, rank string"
    assert resampling.resample(spark.createDataFrame([], schema), target.limit(0)).collect() == []
    rows = [(7, "a b c " * 9, "x", None, None)] * 25 + [(None, "a b c " * 9, None, "y", "z")]
    got = resampling.resample(spark.createDataFrame(rows, schema), target).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2] and len(got) == 26
    assert [r["score"] for r in got if r["doc_id"] is None] == [None]
