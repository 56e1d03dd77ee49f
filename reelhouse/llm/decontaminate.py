"""Finding benchmark questions in a corpus, also with other names, numbers
or units, or with a few words edited.

Words are put into a canonical form: numbers and amounts, names and units of
measure become typed placeholders, a name of several words a single one; all
others lose their case and outer punctuation. Documents are searched for
windows of canonical words of the benchmark. Where one is found, the item is
aligned with the words around it. Stock phrases alone do not make a leak: a
document holds an item if enough of the item's words are found in order, and
each slot value of the item always stands for the same value in the document.

Items too short, or with too few literal words, for such a window are found
word for word, with their own names and numbers.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import without_ids
from reelhouse.llm.words import SMALL_SLICE_BYTES, SpanHash, Words, mix, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

#: Most canonical words in a window. Shorter items have shorter windows, so
#: that one edited word leaves a window whole in items of nine words or more.
WINDOW = 8
#: A window needs this many words that are no placeholders.
LEAST_LITERAL = 4
#: Share of an item's words that a document must hold.
LEAST_COVER = 0.8
#: Benchmark windows sent to executors at once; more take further passes.
BROADCAST_WINDOWS = 5_000_000

#: Units of measure and currency, without case or punctuation.
UNITS = ("mm cm m km in inch inches ft feet foot yd yards mi mile miles mg g kg gram grams lb lbs oz ounces pounds "
         "ml l liter liters litre litres s sec second seconds min minute minutes h hr hour hours day days week weeks "
         "month months year years meter meters metre metres kilometers kilometres dollar dollars cent cents euro "
         "euros percent degrees kmh mph").split()

_OUTER = np.zeros(256, bool)
_OUTER[[ord(c) for c in "!\"#'()*,-./:;<>?[]_`{|}~"]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?:"]] = True
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _word_hashes(values: list[str]) -> np.ndarray:
    return np.concatenate([Words(raw, offsets).hashes for _, raw, offsets in text_slices(pa.array(values, pa.string()))])


class Template:
    """Canonical words of one slice of texts: ``form`` holds a word's hash or
    its placeholder, ``slot`` the hash of what was replaced and 0 elsewhere,
    ``parts`` the number of words in it; row i has words first[i]:first[i+1].
    A capitalised word that begins a sentence is a name unless it is one of
    the sorted hashes ``plain``."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, units: np.ndarray, plain: np.ndarray):
        words = Words(raw, offsets)
        starts, ends = words.starts.copy(), words.ends.copy()
        for _ in range(3):  # outer punctuation, up to three characters a side
            starts += (ends - starts > 1) & _OUTER[raw[starts]]
            ends -= (ends - starts > 1) & _OUTER[raw[ends - 1]]
        values = words.spans(starts, ends)
        lead, second, third = (raw[np.minimum(starts + k, ends - 1)] for k in range(3))
        begins = np.zeros(len(starts), bool)
        begins[words.first[:-1][words.first[:-1] < len(starts)]] = True
        row_begins = begins.copy()
        begins[1:] |= _STOPS[raw[words.ends[:-1] - 1]]
        upper = (lead >= ord("A")) & (lead <= ord("Z"))
        name = upper & (ends - starts > 1) & ~((second >= ord("A")) & (second <= ord("Z")))
        self.lower = values[~upper]
        name &= ~begins | ~np.isin(values, plain)
        # Currency signs in UTF-8: $, then pound and yen, then euro and others.
        sign = np.select([lead == ord("$"), (lead == 0xC2) & np.isin(second, (0xA3, 0xA5)),
                          (lead == 0xE2) & (second == 0x82) & (third >= 0xA0)], [1, 2, 3], 0)
        digit = raw[np.minimum(starts + sign, ends - 1)]
        kinds = [(digit >= ord("0")) & (digit <= ord("9")), name, np.isin(values, units)]
        form = np.select(kinds, [_NUMBER, _NAME, _UNIT], values)
        # Names with nothing but space between them are one.
        joined = np.zeros(len(starts), bool)
        joined[1:] = name[1:] & name[:-1] & ~row_begins[1:] & (ends[:-1] == words.ends[:-1]) & (starts[1:] == words.starts[1:])
        heads = np.flatnonzero(~joined)
        self.parts = np.diff(np.append(heads, len(starts)))
        place = np.arange(len(starts)) - np.repeat(heads, self.parts)
        slot = np.where(kinds[0] | kinds[1] | kinds[2], mix(values + place.astype(np.uint64)), np.uint64(0))
        self.form = form[heads]
        self.slot = np.add.reduceat(slot, heads) if len(heads) else slot
        self.first = np.searchsorted(heads, words.first)
        self.n_words = np.diff(words.first)
        self.literal = np.concatenate(([0], np.cumsum(self.slot == 0)))
        self._words, self._exact = words, SpanHash(values)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the window from each word on, and whether it lies within
        its text and has enough literal words."""
        at = np.arange(len(self.form))
        ends = np.repeat(self.first[1:], np.diff(self.first))
        inside = at + length <= ends
        stop = np.minimum(at + length, len(self.form))
        inside &= self.literal[stop] - self.literal[at] >= LEAST_LITERAL
        return mix(self._words.windows(length, self.form) + np.uint64(length)), inside

    def exact_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of every run of ``length`` words as they are, without
        case or outer punctuation, that lies within its text."""
        first = self._words.first
        hashes = self._exact.windows(length)
        rows = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(hashes)]
        inside = np.arange(len(hashes)) + length <= first[1:][rows]
        return rows[inside], hashes[inside]


class Items:
    """Benchmark items to search for: their canonical words, and their windows
    by length as (sorted hashes, item of each, place in the item of each).
    ``whole`` holds the items without windows, by their number of words, as
    (sorted hashes of all their words, item of each)."""

    def __init__(self, ids: list[int], texts: pa.Array, units: np.ndarray, plain: np.ndarray):
        self.ids, self.units, self.plain = ids, units, plain
        self.words: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        whole: dict[int, list[tuple[np.ndarray, ...]]] = {}
        for row, raw, offsets in text_slices(texts):
            template = Template(raw, offsets, units, plain)
            sizes = np.diff(template.first)
            self.words += [(template.form[a:b], template.slot[a:b], template.parts[a:b])
                           for a, b in zip(template.first[:-1], template.first[1:], strict=True)]
            lengths = np.repeat(np.clip((sizes - 1) // 2, LEAST_LITERAL, WINDOW), sizes)
            rows = np.repeat(np.arange(len(sizes)), sizes)
            without = template.n_words > 0
            for length in np.unique(lengths).tolist():
                hashes, inside = template.windows(length)
                hit = np.flatnonzero(inside & (lengths == length))
                without[rows[hit]] = False
                found.setdefault(length, []).append((hashes[hit], row + rows[hit], hit - template.first[rows[hit]]))
            for length in np.unique(template.n_words[without]).tolist():
                at, hashes = template.exact_windows(length)
                hit = without[at] & (template.n_words[at] == length)
                whole.setdefault(length, []).append((hashes[hit], row + at[hit]))
        self.windows, self.whole = ({length: self._by_hash(parts) for length, parts in x.items()} for x in (found, whole))

    @staticmethod
    def _by_hash(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        columns = [np.concatenate(x) for x in zip(*parts, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(x[order] for x in columns)

    @staticmethod
    def _meet(known: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of places in ``hashes`` and in the sorted ``known`` that
        hold the same hash."""
        low = np.searchsorted(known, hashes)
        count = np.searchsorted(known, hashes, "right") - low
        return (np.repeat(np.arange(len(hashes)), count),
                np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))

    def verbatim(self, template: Template) -> np.ndarray:
        """Sorted distinct (text, item) rows of the items in ``whole``."""
        out = [np.zeros((0, 2), np.int64)]
        for length, (known, items) in self.whole.items():
            rows, hashes = template.exact_windows(length)
            at, which = self._meet(known, hashes)
            out.append(np.stack([rows[at], items[which]], 1))
        return np.unique(np.concatenate(out), axis=0)

    def candidates(self, template: Template) -> np.ndarray:
        """Sorted distinct (text, item, begin) rows: where in the slice the
        item would begin for one of its windows to be where it was found."""
        rows = np.repeat(np.arange(len(template.first) - 1), np.diff(template.first))
        out = [np.zeros((0, 3), np.int64)]
        for length, (known, items, places) in self.windows.items():
            hashes, inside = template.windows(length)
            at = np.flatnonzero(inside)
            hit, which = self._meet(known, hashes[at])
            at = at[hit]
            out.append(np.stack([rows[at], items[which], at - places[which]], 1))
        return np.unique(np.concatenate(out), axis=0)

    def align(self, item: int, form: np.ndarray, slot: np.ndarray, parts: np.ndarray, cover: float) -> tuple[float, bool] | None:
        """Share of the item's words that these words hold in order, and
        whether all slot values are the same; None if it holds too few or a
        value of the item stands for several."""
        asked, values, sizes = self.words[item]
        if np.isin(asked, form).mean() < cover:
            return None
        held, exact, stands = 0, True, {}
        for a, b, n in SequenceMatcher(None, asked.tolist(), form.tolist(), autojunk=False).get_matching_blocks():
            if not n or values[a:a + n].all():  # placeholders alone say nothing
                continue
            held += n
            for i in np.flatnonzero(values[a:a + n]).tolist():
                if a + i in (0, len(asked) - 1) and parts[b + i] > sizes[a + i]:
                    continue  # a name that runs on into the text around the item
                here = int(slot[b + i])
                exact &= here == int(values[a + i])
                if stands.setdefault(int(values[a + i]), here) != here:
                    return None
        return (held / len(asked), exact) if held >= cover * len(asked) else None

    def leaks(self, texts: pa.Array, cover: float):
        """(row, item id, cover, exact) of every item that a text holds."""
        for row, raw, offsets in text_slices(texts, SMALL_SLICE_BYTES):
            template = Template(raw, offsets, self.units, self.plain)
            best: dict[tuple[int, int], tuple[float, bool]] = {}
            seen: dict[tuple[int, bytes, bytes], tuple[float, bool] | None] = {}
            group = None
            for text, item, begin in self.candidates(template).tolist():
                size = len(self.words[item][0])
                spare = max(2, size // 4)  # for words put in or left out
                if group == (text, item) and begin <= covered:
                    continue
                group, covered = (text, item), begin + spare
                span = slice(max(begin - spare, template.first[text]), min(begin + size + 2 * spare, template.first[text + 1]))
                form, slot, parts = template.form[span], template.slot[span], template.parts[span]
                key = item, form.tobytes(), slot.tobytes()
                if key not in seen:
                    seen[key] = self.align(item, form, slot, parts, cover)
                if seen[key]:
                    best[group] = max(best.get(group, (0.0, False)), seen[key])
            best |= {(text, item): (1.0, True) for text, item in self.verbatim(template).tolist()}
            for (text, item), (share, exact) in best.items():
                yield row + text, self.ids[item], share, exact


def find_leaks(documents: DataFrame, benchmark: DataFrame, cover: float = LEAST_COVER) -> DataFrame:
    """Which documents (doc_id, text) hold which benchmark items (item_id,
    text): (doc_id, item_id, cover, exact), one row for each pair. ``cover`` is
    the share of the item's canonical words found in order, ``exact`` whether
    all slot values found are those of the item.

    Null and blank texts hold nothing. Items without a window of enough
    literal words are found word for word only, wherever their words stand.
    Items without a letter or digit are never found. Equal items are all
    reported.
    """
    spark = documents.sparkSession
    workspace(spark)
    ship_package(spark)
    units, none = _word_hashes(UNITS), np.zeros(0, np.uint64)
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").where(
        "id IS NOT NULL").where(F.col("text").rlike(r"[\p{L}\p{N}]")).distinct().orderBy("id").toArrow()
    texts = items["text"].cast(pa.large_string()).combine_chunks()
    slices = [Template(raw, offsets, units, none) for _, raw, offsets in text_slices(texts)]
    plain = np.unique(np.concatenate([none, *(t.lower for t in slices)]))
    # Whole items go into one pass; the last word of each tells the pass.
    ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *(np.diff(t.first) for t in slices)]))
    passes = np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // BROADCAST_WINDOWS)) + 1)
    schema = "doc_id long, item_id long, cover double, exact boolean"

    def search(sent):
        def find(batches):
            for batch in batches:
                found = list(sent.value.leaks(batch["text"], cover))
                rows, ids, shares, exact = zip(*found, strict=True) if found else ((), (), (), ())
                yield pa.record_batch([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()),
                                       pa.array(shares, pa.float64()), pa.array(exact, pa.bool_())],
                                      ["doc_id", "item_id", "cover", "exact"])

        return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)

    out = None
    for rows in passes:
        part = Items(items["id"].take(pa.array(rows)).to_pylist(), texts.take(pa.array(rows)), units, plain)
        found = search(spark.sparkContext.broadcast(part))
        out = found if out is None else out.unionByName(found)
    return out.groupBy("doc_id", "item_id").agg(F.max("cover").alias("cover"), F.max("exact").alias("exact"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    return without_ids(documents, find_leaks(documents, benchmark))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, exactly or re-parameterised."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
