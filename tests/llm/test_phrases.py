"""Phrases against a plain count. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from reelhouse.llm import phrases

SCHEMA = "lang string, text string"


def plain(documents, longest=5, least=100, top=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in documents:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= counts[q := p[i:i + size]]}
        rows = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


def made_up(n, seed=5):
    rng = random.Random(seed)
    fixed = ["New York City", "ad hoc", "über alles GUT", "日本 語", "a a a", "one two three four five six"]
    out = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else f"w{rng.randrange(12)}" for _ in range(rng.randint(0, 30))]
        out.append((rng.choice(["en", "de", None, ""]), "".join(p + rng.choice([" ", " ", "\t", "  ", ", ", "\n"]) for p in parts)))
    return out


def test_collocations_match_plain_count(spark, monkeypatch):
    documents = [*made_up(800), ("en", None), ("en", ""), ("xx", " .. "), ("en", "New York " * 20000), ("de", "q" * 50_000)]
    table = spark.createDataFrame(documents, SCHEMA)
    want = {r[:2]: r for r in plain(documents, least=12, top=50)}
    got = {(r["lang"], r["rank"]): tuple(r) for r in phrases.collocations(table, least=12, top=50).collect()}
    assert got == want and len(want) > 100
    # More phrases than one trie takes are counted with several.
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 100)
    assert {(r["lang"], r["rank"]): tuple(r) for r in phrases.collocations(table, least=12, top=50).collect()} == want


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_001
    rows = [("en", "a", big + 7, 10 * big), ("en", "b", big + 3, 10 * big), ("en", "a b", big, 10 * big)]
    (row,) = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, n long")).collect()
    assert row["score"] == 1000 * big * 10 * big // ((big + 7) * (big + 3))


def test_trie_finds_every_phrase():
    rng = random.Random(6)
    held = sorted({" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 4))) for _ in range(5000)})
    trie = phrases.PhraseTrie(pa.array(held))
    text = " ".join(held).encode()
    pieces = phrases.Pieces(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    words, found = text.decode().split(), Counter()
    for _, index in trie.find(pieces):
        found.update(index.tolist())
    want = Counter(" ".join(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    assert {held[i]: n for i, n in found.items()} == {p: want[p] for p in held}


def test_no_documents(spark):
    table = spark.createDataFrame([], "lang string, text string, phrase long, id string")
    assert phrases.collocations(table).collect() == []
