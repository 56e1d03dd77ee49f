"""Personal data in texts: written forms by rule, others by a sequence model.

E-mail addresses, IP addresses, card and phone numbers in their usual form
are found by rules. A semi-Markov conditional random field then looks at the
words around digits and at-signs for forms the rules miss, such as a phone
number without its country code. It scores whole candidate spans of up to
``LONGEST`` words, and dynamic programming picks the best set of spans and
their types together. It is trained on spans the rules find in a bounded
sample, some of them rewritten in looser forms.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import ship_package
from reelhouse.sources.parquet import read_table

KINDS = ("email", "ip", "card", "phone")
#: Most documents the model is trained on.
TRAINING_ROWS = 400
#: About the most words in a training example, which bounds its memory.
TRAINING_WORDS = 40
#: Most words in a span, and words of context on either side of a trigger.
LONGEST = 5
CONTEXT = 3

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[^0-9]")
_TRIGGER = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, 0, free
        else:
            free = max(free, at + 1)
        at = text.find("@", free)


def rule_spans(text: str) -> list[Span]:
    """The leftmost non-overlapping spans of each kind, by start and kind."""
    found = list(_emails(text)) if "@" in text else []
    if _TRIGGER.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(
            len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, _CARD, 14, 19), (3, _PHONE, 10, 15)):
            for m in pattern.finditer(text):
                digits = _DIGITS.sub("", m[0])
                if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                    found.append((m.start(), kind, m.end()))
    return sorted(found)


def _features(words: list[str]) -> list[str]:
    """What describes a candidate span as a whole."""
    text = " ".join(words).strip(".,;:!?\"'")
    digits = _DIGITS.sub("", text)
    shape = re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", text)))
    letters = sum(c.isalpha() for c in text)
    return [f"shape {shape[:24]}", f"digits {len(digits)} letters {letters > 0}", f"words {len(words)}",
            f"at {'@' in text} dots {min(text.count('.'), 4)}", f"luhn {len(digits) > 12 and luhn(digits)}",
            f"edges {text[:1].isdigit()} {text[:1] == '+'} {text[-1:].isdigit()}"]


class SpanModel:
    """Weights of span features for each kind, and of plain words (kind -1)."""

    def __init__(self):
        self.weights: dict[tuple[int, str], float] = {}

    def _scores(self, words: list[str], i: int) -> Iterator[tuple[tuple[int, int, int], float, list[tuple[int, str]]]]:
        """Every (begin, end, kind) that begins at word ``i``, with its score
        and features; a plain word is a span of its own."""
        for j in range(i + 1, min(i + LONGEST, len(words)) + 1):
            if j > i + 1 and not (_TRIGGER.search(words[i]) and _TRIGGER.search(words[j - 1])):
                continue
            names = _features(words[i:j])
            for kind in (-1, 0, 1, 2, 3) if j == i + 1 else (0, 1, 2, 3):
                keys = [(kind, n) for n in names]
                yield (i, j, kind), sum(self.weights.get(k, 0.0) for k in keys), keys

    def learn(self, words: list[str], gold: set[tuple[int, int, int]], rate: float) -> None:
        """One step along the gradient of the likelihood of ``gold``."""
        n = len(words)
        spans = {span: (score, keys) for i in range(n) for span, score, keys in self._scores(words, i)}
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0.0
        order = sorted(spans)
        for i, j, kind in sorted(order, key=lambda s: s[1]):
            forward[j] = np.logaddexp(forward[j], forward[i] + spans[i, j, kind][0])
        for i, j, kind in reversed(order):
            backward[i] = np.logaddexp(backward[i], backward[j] + spans[i, j, kind][0])
        for (i, j, kind), (score, keys) in spans.items():
            step = rate * (((i, j, kind) in gold) - float(np.exp(forward[i] + score + backward[j] - forward[n])))
            if abs(step) > 1e-6:
                for key in keys:
                    self.weights[key] = self.weights.get(key, 0.0) + step

    def best(self, words: list[str]) -> list[tuple[int, int, int]]:
        """The most probable spans (begin, end, kind), plain words left out."""
        best: list[tuple[float, tuple[int, int, int] | None]] = [(0.0, None)] + [(-np.inf, None)] * len(words)
        for at in range(len(words)):
            for span, score, _ in self._scores(words, at):
                if best[at][0] + score > best[span[1]][0]:
                    best[span[1]] = best[at][0] + score, span
        out, at = [], len(words)
        while at:
            span = best[at][1]
            if span[2] >= 0:
                out.append(span)
            at = span[0]
        return out[::-1]


def _windows(text: str, most: float = float("inf")) -> Iterator[list[re.Match]]:
    """The words around each trigger; windows that would touch are one, cut
    only after ``most`` words if given."""
    window: list[re.Match] = []
    quiet = CONTEXT
    before: list[re.Match] = []
    for word in _WORD.finditer(text):
        if _TRIGGER.search(word[0]) and len(word[0]) <= 80:
            window += [*before, word]
            before, quiet = [], 0
        elif window and quiet < CONTEXT:
            window.append(word)
            quiet += 1
        else:
            before = [*before[-CONTEXT + 1:], word]
        if window and (quiet == CONTEXT or len(window) >= most):
            yield window
            window, quiet = [], CONTEXT
    if window:
        yield window


def _looser(kind: int, text: str, rng: random.Random) -> str:
    """The same data as people also write it."""
    if kind == 3:
        return rng.choice([text, re.sub(r"^\+[0-9]+[ -]?(?=.{9})", "", text)])
    if kind == 2:
        digits = _DIGITS.sub("", text)
        return rng.choice([text, ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))])
    return text


def train(texts: list[str], rounds: int = 4) -> SpanModel:
    """Train on the windows of ``texts`` that hold triggers."""
    rng, model, examples = random.Random(7), SpanModel(), []
    for text in texts:
        spans = rule_spans(text)
        for window in _windows(text, TRAINING_WORDS):
            words, gold, at = [], set(), 0
            while at < len(window):
                here = next(((s, k, e) for s, k, e in spans if window[at].start() <= s < window[at].end()), None)
                if here:
                    stop = at
                    while stop < len(window) and window[stop].start() < here[2]:
                        stop += 1
                    new = _looser(here[1], text[here[0]:here[2]], rng).split()
                    if len(new) <= LONGEST:
                        gold.add((len(words), len(words) + len(new), here[1]))
                        words += new
                    at = stop
                else:
                    gold.add((len(words), len(words) + 1, -1))
                    words.append(window[at][0])
                    at += 1
            if words:
                examples.append((words, gold))
    for k in range(rounds):
        rng.shuffle(examples)
        for words, gold in examples:
            model.learn(words, gold, 0.3 / (k + 1))
    return model


def model_spans(text: str, model: SpanModel, known: list[Span]) -> list[Span]:
    """Spans the model finds that do not overlap those already ``known``."""
    found, starts, ends = [], [], []
    for start, _, end in sorted(known):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def taken(start: int, end: int) -> bool:
        last = bisect_left(starts, end) - 1
        return last >= 0 and start < ends[last]

    for window in _windows(text):
        if all(taken(w.start(), w.end()) for w in window if _TRIGGER.search(w[0])):
            continue
        for i, j, kind in model.best([w[0] for w in window]):
            raw = text[window[i].start():window[j - 1].end()]
            start = window[i].start() + len(raw) - len(raw.lstrip(".,;:!?\"'"))
            end = start + len(raw.strip(".,;:!?\"'"))
            if end > start and not taken(start, end):
                found.append((start, kind, end))
    return found


def find_personal_data(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """One row for each document (doc_id, text): how many spans of each kind
    the rules find, the SHA-256 of their list, and ``spans``, the list with
    those of the model added. A list names each span as kind:start:end in code
    points, by start and then by kind. A null text has no spans. The model is
    trained on up to ``training_rows`` documents with digits or at-signs,
    chosen by a hash of their id."""
    ship_package(documents.sparkSession)
    sample = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") < 100_000)).select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    # Ids are chosen first, so that only the chosen texts reach the driver.
    sample = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id")
    model = documents.sparkSession.sparkContext.broadcast(train([r["text"] for r in sample.collect()]))

    def listed(spans: list[Span]) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))

    def scan(batches):
        for batch in batches:
            counts, base, every = [], [], []
            for item in batch["text"]:
                text = item.as_py() or ""
                known = rule_spans(text)
                counts.append([sum(s[1] == k for s in known) for k in range(len(KINDS))])
                base.append(listed(known))
                every.append(listed(known + model_spans(text, model.value, known)) if _TRIGGER.search(text) else "")
            columns = np.array(counts, np.int64).reshape(-1, len(KINDS)).T
            yield pa.record_batch([batch["doc_id"], *map(pa.array, columns), pa.array(base, pa.string()),
                                   pa.array(every, pa.string())], ["doc_id", *[f"n_{k}" for k in KINDS], "base", "spans"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base string, spans string")
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))
