"""Phrases whose words occur together far more often than by chance.

**Candidates.** A phrase can only be frequent if the phrases without its first
and without its last word are. So phrases are sieved length by length over all
languages together: tasks add up hashes of those runs of words whose two
shorter runs passed before, and the runs that reach the least count pass into
a bitmap of bounded size. Bitmaps and hashes can only let too much through.

**Counts.** The phrases that passed are put into double-array tries of bounded
size, each sent to all executors. There every position of a text holds one
state of the trie; all states of a slice advance together, digit by digit and
word by word, and the states that complete a phrase are counted by language.

**Scores.** A phrase is scored against the parts it can be cut into, in exact
decimals, and left out if a longer one accounts for all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import hash_bitmap, in_bitmap
from reelhouse.llm.words import Words, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

LONGEST = 5
LEAST_COUNT = 100
TOP = 2000
#: Bits for each phrase in the bitmap that tells which of one length passed.
PHRASE_BITS = 32
#: Phrases of one trie; more are counted with several tries, one after another.
TRIE_PHRASES = 2_000_000

_PIECE_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SEPARATORS = _PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])
#: Words are numbered, and the numbers are read as this many digits of 8 bits.
_DIGITS = 3


class Pieces(Words):
    """Words of a slice of texts, and how many words follow each in its
    piece, the part of a text between two marks of punctuation."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        super().__init__(raw, offsets, separators=_SEPARATORS)
        ends = np.cumsum(_PIECE_ENDS[raw])[self.starts] if len(self.starts) else self.starts
        begins = np.ones(len(ends) + 1, bool)
        begins[1:-1] = ends[1:] != ends[:-1]
        begins[self.first] = True
        places = np.flatnonzero(begins)
        self.left = np.repeat(places[1:], np.diff(places)) - np.arange(len(ends))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words start, and their hashes."""
        at = np.flatnonzero(self.left >= length)
        return at, (self.hashes if length == 1 else self.windows(length))[at]

    def spell(self, at: np.ndarray, length: int) -> pa.Array:
        """The ``length`` words from each of the words ``at`` on, joined by
        one space."""
        words = (at[:, None] + np.arange(length)).ravel()
        size = self.ends[words] - self.starts[words] + 1
        size[length - 1::length] -= 1
        offsets = np.concatenate(([0], np.cumsum(size)))
        places = np.arange(offsets[-1]) + np.repeat(self.starts[words] - offsets[:-1], size)
        text = self.raw[np.minimum(places, len(self.raw) - 1)] if len(places) else self.raw[:0]
        text[np.delete(offsets[1:], np.s_[length - 1::length]) - 1] = 0x20
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets[::length].copy()), pa.py_buffer(text)).cast(pa.string())


def _passing(pieces: Pieces, length: int, bitmaps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``length`` words both of whose shorter runs passed."""
    at, hashes = pieces.runs(length)
    if length > 1:
        shorter = np.zeros(len(pieces.starts) + 1, bool)
        starts, found = pieces.runs(length - 1)
        shorter[starts] = in_bitmap(bitmaps[length - 2], found)
        keep = shorter[at] & shorter[at + 1]
        at, hashes = at[keep], hashes[keep]
    return at, hashes


def frequent_bitmaps(texts: DataFrame, longest: int, least: int) -> list[np.ndarray]:
    """For each length a bitmap with the hashes of all runs of words that
    occur at least ``least`` times in ``texts`` (text)."""
    spark, bitmaps = texts.sparkSession, []
    for length in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(bitmaps[-1:])

        def count(batches, length=length, shared=shared):
            known = [None] * (length - 2) + shared.value
            for batch in batches:
                found = [_passing(Pieces(raw, offsets), length, known)[1] for _, raw, offsets in text_slices(batch["text"])]
                hashes, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
                yield pa.record_batch([hashes.view(np.int64), n], ["hash", "n"])

        passed = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(
            F.col("n") >= least).select("hash").checkpoint()
        shared.destroy()
        bitmaps.append(hash_bitmap(passed, PHRASE_BITS))
    return bitmaps


def candidate_phrases(texts: DataFrame, longest: int, least: int) -> DataFrame:
    """(phrase) of every run of up to ``longest`` words that may occur
    ``least`` times; none that does is missing."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent_bitmaps(texts, longest, least))

    def spell(batches):
        for batch in batches:
            seen = np.zeros(0, np.uint64)
            for _, raw, offsets in text_slices(batch["text"]):
                pieces = Pieces(raw, offsets)
                for length in range(1, longest + 1):
                    at, hashes = _passing(pieces, length, shared.value)
                    passed = in_bitmap(shared.value[length - 1], hashes)
                    hashes, first = np.unique(hashes[passed], return_index=True)
                    new = ~np.isin(hashes, seen, assume_unique=True)
                    seen = np.concatenate((seen, hashes[new]))
                    yield pa.record_batch([pieces.spell(at[passed][first[new]], length)], ["phrase"])

    return texts.mapInArrow(spell, "phrase string").distinct()


def _bases(first: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """A place for each group of labels, first[i]:first[i + 1], such that no
    two labels share a slot; slot 0 stays free. Large groups come first, and
    random places are tried for all groups of similar size at once."""
    rng, size = np.random.default_rng(1), np.diff(first)
    bases, taken = np.zeros(len(size), np.int64), np.ones(1, bool)
    for least in (256, 128, 64, 32, 16, 8, 4, 2, 1):
        waiting = np.flatnonzero((size >= least) & (size < 2 * least))
        step, won = (256 if least >= 16 else 1), 0
        while len(waiting):
            if won <= len(waiting) // 2:
                taken = np.concatenate((taken, np.zeros(256 + min(256, least * least) * len(waiting), bool)))
            tried = rng.integers(0, (len(taken) - 255) // step, len(waiting)) * step
            ends = np.cumsum(size[waiting])
            begins = ends - size[waiting]
            inside = np.arange(ends[-1]) + np.repeat(first[waiting] - begins, size[waiting])
            group = np.repeat(np.arange(len(waiting)), size[waiting])
            slots = tried[group] + labels[inside]
            owner = np.zeros(len(taken), np.int32)
            owner[slots] = group
            fits = np.logical_and.reduceat(~taken[slots] & (owner[slots] == group), begins)
            taken[slots[fits[group]]] = True
            bases[waiting[fits]] = tried[fits]
            waiting, won = waiting[~fits], int(fits.sum())
    return bases


class PhraseTrie:
    """A double-array trie of ``phrases``, whose words are joined by a space.

    Words are numbered, those of most phrases first, and a word is a step of
    three digits. The child of state s by digit d is the slot base[s] + d, if
    check holds s there; ``phrase`` has the index of the phrase that a state
    completes, or -1."""

    def __init__(self, phrases: pa.Array):
        parts = [Words(raw, offsets, fold=False, separators=_SEPARATORS) for _, raw, offsets in text_slices(phrases)]
        lengths = np.concatenate([np.diff(w.first) for w in parts])
        self.words, number, uses = np.unique(np.concatenate([w.hashes for w in parts]), return_inverse=True, return_counts=True)
        self.numbers = np.empty(len(uses), np.int32)
        self.numbers[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
        self.longest = int(lengths.max())
        rows = np.full((len(lengths), self.longest), -1, np.int32)
        rows[np.arange(self.longest) < lengths[:, None]] = self.numbers[number]
        order = np.lexsort(rows.T[::-1])
        rows = rows[order]

        # Nodes in order of depth; those of one parent are neighbours.
        node, differs, parents, labels, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), bool), [], [], 1
        differs[0] = True
        complete = np.empty(len(rows), np.int64)
        for k in range(self.longest):
            within = rows[:, k] >= 0
            for shift in (16, 8, 0):
                digit = np.where(within, rows[:, k] >> shift & 255, -1)
                differs[1:] |= digit[1:] != digit[:-1]
                new = within & differs
                parents.append(node[new])
                labels.append(digit[new])
                node = np.where(within, total - 1 + np.cumsum(new), 0)
                total += int(new.sum())
            ends = lengths[order] == k + 1
            complete[ends] = node[ends]
        parent, label = np.concatenate(parents), np.concatenate(labels)
        first = np.concatenate((np.flatnonzero(np.diff(parent, prepend=-1)), [len(parent)]))
        inner = parent[first[:-1]]
        node_base = np.zeros(total, np.int64)
        node_base[inner] = _bases(first, label)
        slot = np.concatenate(([0], node_base[parent] + label))
        self.check = np.full(int(slot.max()) + 257, -1, np.int32)
        self.base, self.phrase = np.zeros(len(self.check), np.int32), np.full(len(self.check), -1, np.int32)
        self.check[slot[1:]] = slot[parent]
        self.base[slot] = node_base
        self.phrase[slot[complete]] = order

    def find(self, pieces: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length, the words at which a phrase of the trie starts,
        and its index."""
        place = np.minimum(np.searchsorted(self.words, pieces.hashes), len(self.words) - 1)
        word = np.where(self.words[place] == pieces.hashes, self.numbers[place], -1)
        at = np.flatnonzero(word >= 0)
        state = np.zeros(len(at), np.int32)
        for length in range(1, self.longest + 1):
            for shift in (16, 8, 0):
                after = self.base[state] + (word[at + length - 1] >> shift & 255)
                there = self.check[after] == state
                at, state = at[there], after[there]
            phrase = self.phrase[state]
            yield at[phrase >= 0], phrase[phrase >= 0]
            more = pieces.left[at] > length
            at, state = at[more], state[more]
            known = word[at + length] >= 0
            at, state = at[known], state[known]


def count_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """(lang, id, n): how often each of ``phrases`` (id, phrase) occurs in the
    ``documents`` (lang, text) of each language. Id -1 counts all words."""
    spark = documents.sparkSession
    parts = -(-phrases.count() // TRIE_PHRASES)
    counted = []
    for part in range(max(1, parts)):
        table = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(max(1, parts))) == part).toArrow()
        ids = table["id"].to_numpy()
        shared = spark.sparkContext.broadcast((PhraseTrie(table["phrase"].combine_chunks()) if len(ids) else None, ids))

        def count(batches, part=part, shared=shared):
            trie, ids = shared.value
            totals: dict[str, np.ndarray] = {}
            words: dict[str, int] = {}

            def rows():
                for lang, total in totals.items():
                    held = np.flatnonzero(total)
                    yield pa.record_batch([pa.array([lang] * len(held), pa.string()), ids[held], total[held]], ["lang", "id", "n"])
                if part == 0:
                    yield pa.record_batch([pa.array(list(words), pa.string()), pa.array([-1] * len(words), pa.int64()),
                                           pa.array(list(words.values()), pa.int64())], ["lang", "id", "n"])
                totals.clear()
                words.clear()

            for batch in batches:
                code = batch["lang"].dictionary_encode()
                langs, code = code.dictionary.to_pylist(), code.indices.to_numpy()
                for row, raw, offsets in text_slices(batch["text"]):
                    pieces = Pieces(raw, offsets)
                    lang = np.repeat(code[row:row + len(offsets) - 1], np.diff(pieces.first))
                    for k, n in enumerate(np.bincount(lang, minlength=len(langs)).tolist()):
                        words[langs[k]] = words.get(langs[k], 0) + n
                    for at, phrase in trie.find(pieces) if trie else ():
                        for k in np.unique(lang[at]).tolist():
                            found = np.bincount(phrase[lang[at] == k], minlength=len(ids))
                            totals[langs[k]] = totals.get(langs[k], 0) + found
                            if len(totals) > 16:  # many languages: bound the memory
                                yield from rows()
            yield from rows()

        counted.append(documents.mapInArrow(count, "lang string, id long, n long").groupBy("lang", "id").agg(
            F.sum("n").alias("n")).checkpoint())
        shared.destroy()
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out


def score_phrases(counts: DataFrame, least: int = LEAST_COUNT, covered_percent: int = 100) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of several words that
    occur ``a`` >= ``least`` times, from ``counts`` (lang, phrase, a, n), which
    has all their parts. ``l`` and ``r`` count the parts of the lowest-scoring
    cut. Phrases inside a longer one that has ``covered_percent`` of their
    occurrences are left out."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    known = counts.where(F.col("a") >= least)
    several = known.where(size > 1)

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")

    k = F.col("k")
    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).withColumns(
        {"left": part(F.lit(1), k), "right": part(k + 1, size - k)})
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    score = F.expr("(1000 * CAST(a AS DECIMAL(18, 0)) * CAST(n AS DECIMAL(15, 0))) DIV (CAST(l AS DECIMAL(18, 0)) * CAST(r AS DECIMAL(18, 0)))")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = several.where(size > 2).select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias(
        "phrase"), F.col("a").alias("within")).groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    return best.join(longer, ["lang", "phrase"], "left").where(
        F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a"))).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language of
    ``documents`` (lang, text), by score: lang, rank (from 1), phrase, a, l, r,
    n, score. Phrases do not cross punctuation or line ends. A null language
    counts as ``und``; null and empty texts have no words."""
    spark = documents.sparkSession
    ship_package(spark)
    workspace(spark)
    documents = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    phrases = candidate_phrases(documents.select("text"), longest, least).withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    counts = count_phrases(documents, phrases)
    words = counts.where("id = -1").select("lang", F.col("n"))
    counts = counts.where(F.col("n") >= least).withColumnRenamed("n", "a").join(phrases, "id").join(words, "lang").select(
        "lang", "phrase", "a", "n").checkpoint()
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return score_phrases(counts, least).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
