"""Removal of repeated byte strings against a plain search. All texts are made
up for the tests."""

import random

import numpy as np
import pytest

from reelhouse.llm import suffixes


def plain(documents, length):
    first = {}
    for doc, text in documents:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            first[raw[i:i + length]] = min(first.get(raw[i:i + length], doc), doc)
    out = {}
    for doc, text in documents:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < doc:
                gone[i:i + length] = True
        out[doc] = (len(raw), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()),
                    bytes(b for b, g in zip(raw, gone, strict=False) if not g))
    return out


def made_up(n, seed=1):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=rng.randint(40, 160))) for _ in range(12)]
    out = []
    for i in range(n):
        parts = [rng.choice(passages)[rng.randint(0, 20):] if rng.random() < 0.5 else "".join(rng.choices("abcdefgh日 ", k=30))
                 for _ in range(rng.randint(0, 8))]
        out.append((i * 3 + 5, "".join(parts)))
    rng.shuffle(out)
    return out


@pytest.mark.parametrize(("length", "most"), [(50, None), (50, 3), (31, None)])
def test_matches_plain_search(spark, monkeypatch, length, most):
    if most:  # anchors with more segments than this are compared by hash
        monkeypatch.setattr(suffixes, "ANCHOR_SEGMENTS", most)
    monkeypatch.setattr(suffixes, "SHARD_SEGMENTS", 70)
    documents = [*made_up(150), (1, None), (2, ""), (3, "x" * 49), (4, "x" * 50), (6, "x" * 3000), (7, "ab" * 700), (9, "ab" * 30), (10, "\x00" * 80), (12, "\x00" * 80)]
    got = suffixes.drop_repeated_strings(spark.createDataFrame(documents, "doc_id long, text string"), length).collect()
    want = plain(documents, length)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want
    assert len(got) == len(want)


def test_merged_transforms_are_sorted():
    rng = random.Random(2)
    texts = sorted({bytes(rng.choices(b"ab", k=rng.randint(4, 12))) for _ in range(200)})
    shards = [texts[::3], texts[1::3], texts[2::3]]
    built = [suffixes.sorted_transform(s) for s in shards]
    place, interval = suffixes.merge_transforms([b for _, b in built], 4)
    heads = []
    for shard, (order, _) in zip(shards, built, strict=True):
        circles = [(t + b"\xff")[i:] + (t + b"\xff")[:i] for t in shard for i in range(len(t) + 1)]
        heads += [circles[i][:4] for i in order]
    merged = [None] * len(place)
    for where, head in zip(place.tolist(), heads, strict=True):
        merged[where] = head
    assert merged == sorted(heads)
    assert [a != b for a, b in zip(merged, merged[1:], strict=False)] == (np.diff(interval) == 1).tolist()


def test_odd_rows(spark):
    """Empty tables, missing and repeated ids, clashing columns."""
    schema = "doc_id long, text string, spans string, anchor string"
    assert suffixes.drop_repeated_strings(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "y" * 60, "s", None), (5, "y" * 60, None, "a"), (5, "y" * 60, None, None), (8, "y" * 60, None, None)]
    got = suffixes.drop_repeated_strings(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in got) == [(0, 0), (5, 0), (5, 0), (8, 60)]
