"""Document quality: a text classifier whose evidence is combined with what
is known about the site a document comes from.

A logistic regression over hashed words and style features is fitted on a
bounded sample of labelled documents. Its scores over *all* documents then
give every host, and every path within a host, a posterior rate of good
documents (hierarchical empirical Bayes): a site with few documents is shrunk
towards its parent, a path towards its host and a host towards the whole
corpus, by strengths estimated from the spread between sites. A document's
final score is its text score moved by the log-odds of its path.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small, fresh_name
from reelhouse.llm.words import SMALL_SLICE_BYTES, Words, mix, text_slices
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

#: Most labelled documents the classifier is fitted on.
TRAINING_ROWS = 15_000
#: Words and word stems are hashed into this many features; style features
#: follow them. A stem is a word's first STEM_BYTES bytes.
WORD_FEATURES = 1 << 18
STEM_BYTES = 4
STYLE_BINS = 16
STYLES = 6
#: A feature must occur in this many training documents to get a weight.
LEAST_DOCUMENTS = 10
#: ... and its share of good documents must differ from the sample's by this
#: many standard errors; the many features that tell nothing would add noise.
LEAST_Z = 5.0
#: Documents that score below this are rejected.
KEEP_FROM = 0.5
#: Path rates are sent to every executor up to this many paths.
BROADCAST_PATHS = 1_000_000

_LETTER, _UPPER, _SYMBOL, _DIGIT = (np.zeros(256, bool) for _ in range(4))
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER |= _UPPER
_LETTER[128:] = True
_DIGIT[ord("0"):ord("9") + 1] = True
_SYMBOL[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = True


def text_features(column: pa.Array):
    """For each text the distinct ids of its features: hashed words and stems
    without regard to case, and one bin for each style measure (shares of
    upper-case letters, symbols and digits, words in upper case, distinct
    words, length). A text without words has no features."""
    for _, raw, offsets in text_slices(column, SMALL_SLICE_BYTES):
        words = Words(raw, offsets)
        stems = mix(words.spans(words.starts, np.minimum(words.starts + STEM_BYTES, words.ends)))
        ids, stem_ids = ((h % np.uint64(WORD_FEATURES)).astype(np.int64) for h in (words.hashes, stems))
        sums = [np.concatenate(([0], np.cumsum(kind[raw]))) for kind in (_LETTER, _UPPER, _SYMBOL, _DIGIT)]
        upper_words = np.concatenate(([0], np.cumsum(
            sums[1][words.ends] - sums[1][words.starts] > 0.6 * (words.ends - words.starts))))
        for i in range(len(offsets) - 1):
            a, b = words.first[i], words.first[i + 1]
            if a == b:
                yield np.zeros(0, np.int64)
                continue
            found = np.unique(ids[a:b])
            distinct = len(found) / (b - a)
            found = np.union1d(found, stem_ids[a:b])
            size = offsets[i + 1] - offsets[i]
            letters, upper, symbols, digits = (s[offsets[i + 1]] - s[offsets[i]] for s in sums)
            shares = np.array([upper / max(letters, 1), 4 * symbols / size, 4 * digits / size,
                               (upper_words[b] - upper_words[a]) / (b - a), distinct,
                               np.log2(b - a + 1) / 20])
            bins = np.minimum(np.ceil(np.clip(shares, 0, 1) * (STYLE_BINS - 1)), STYLE_BINS - 1).astype(np.int64)
            yield np.concatenate((found, WORD_FEATURES + np.arange(STYLES) * STYLE_BINS + bins))


def fit_weights(features: list[np.ndarray], good: np.ndarray, penalty: float = 0.1,
                tolerance: float = 1e-4) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression on binary features, trained by
    limited-memory quasi-Newton steps until no part of the gradient exceeds
    ``tolerance`` times the number of documents. Returns weights, intercept."""
    n, n_features = len(good), WORD_FEATURES + STYLES * STYLE_BINS
    rows, ids = np.repeat(np.arange(n, dtype=np.int32), [len(f) for f in features]), np.concatenate(features)
    seen, rate = np.bincount(ids, minlength=n_features), good.mean()
    excess = np.bincount(ids, good[rows], n_features) - rate * seen
    used = np.flatnonzero((seen >= LEAST_DOCUMENTS) & (excess ** 2 > LEAST_Z ** 2 * rate * (1 - rate) * seen))
    place = np.full(n_features, -1, np.int32)
    place[used] = np.arange(len(used))
    ids = place[ids]
    rows, ids = rows[ids >= 0], ids[ids >= 0]

    def loss(w):
        z = np.bincount(rows, w[ids], n) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -500, 500))) - good
        slope = np.append(np.bincount(ids, error[rows], len(used)) + penalty * w[:-1], error.sum())
        return (np.logaddexp(0, z) - good * z).sum() + penalty / 2 * (w[:-1] ** 2).sum(), slope

    w = np.zeros(len(used) + 1)
    value, slope = loss(w)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    while np.abs(slope).max() > tolerance * n:
        way, parts = -slope, []
        for moved, turned in reversed(past):
            parts.append((moved @ way) / (moved @ turned))
            way = way - parts[-1] * turned
        way = way * ((past[-1][0] @ past[-1][1]) / (past[-1][1] @ past[-1][1]) if past else 1 / np.abs(slope).max())
        for moved, turned in past:
            way = way + moved * (parts.pop() - (turned @ way) / (moved @ turned))
        size, gain = 1.0, slope @ way
        while (following := loss(w + size * way))[0] > value + 1e-4 * size * gain and size > 1e-10:
            size /= 2
        if size <= 1e-10:
            break  # no step lowers the loss any more: rounding is reached
        if size * way @ (following[1] - slope) > 0:
            past = [*past[-9:], (size * way, following[1] - slope)]
        w, (value, slope) = w + size * way, following
    weights = np.zeros(n_features)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def fit_text_classifier(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Column:
    """Fit on up to ``training_rows`` labelled documents, chosen by a hash of
    their id, and return the log-odds of being good as a column over ``text``.
    A document is good when ``quality`` is 1 and ``toxic`` is not. Labels with
    a null quality are left out; without any labels every text scores 0."""
    spark = documents.sparkSession
    ship_package(spark)
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
              .select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))

    @F.arrow_udf("array<int>")
    def features(text: pa.Array) -> pa.Array:
        found = [f.astype(np.int32) for f in text_features(text)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("good", features("text").alias("ids")).toArrow())
    ids = rows["ids"].combine_chunks()
    if len(rows):
        split = np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:-1])
        weights, bias = fit_weights(split, rows["good"].to_numpy().astype(float))
    else:
        weights, bias = np.zeros(WORD_FEATURES + STYLES * STYLE_BINS), 0.0
    sent = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def log_odds(text: pa.Array) -> pa.Array:
        return pa.array([bias + float(sent.value[f].sum()) for f in text_features(text)], pa.float64())

    return log_odds("text")


def _strength(rates: DataFrame, parent: str) -> float:
    """How many documents a parent's rate is worth against a child's own:
    the beta-binomial moment estimate from the spread of (n, good) rows
    around ``parent``, between 1 and a million."""
    own = F.col("good") / F.col("n")
    noise = F.col(parent) * (1 - F.col(parent))
    row = rates.agg(F.sum(F.col("n") * (own - F.col(parent)) ** 2).alias("spread"),
                    F.sum(noise).alias("by_chance"), F.sum(F.col("n") * noise).alias("all")).first()
    between = (row["spread"] or 0) - (row["by_chance"] or 0)
    return float(np.clip((row["all"] or 0) / between - 1, 1, 1e6)) if between > 0 else 1e6


def site_counts(scored: DataFrame) -> tuple[DataFrame, float, float, float]:
    """For every (host, path) of ``scored`` (host, path, chance) its number of
    documents ``n`` and their expected good ones ``good``, the same of its
    host (``host_n``, ``host_good``); then the rate over all documents, and how
    many documents that is worth to a host and a host's rate to a path."""
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chance").alias("good")).checkpoint()
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    total = 0.5 if total is None else min(max(total, 1e-6), 1 - 1e-6)
    at_host = _strength(hosts.withColumn("corpus", F.lit(total)), "corpus")
    paths = paths.join(hosts.toDF("host", "host_n", "host_good"), "host").checkpoint()
    rate = (F.col("host_good") + at_host * total) / (F.col("host_n") + at_host)
    return paths, total, at_host, _strength(paths.withColumn("host_rate", rate), "host_rate")


def rate_of_others(site: Column, chance: Column, total: float, at_host: float, at_path: float) -> Column:
    """Posterior rate of good documents at a site (a row of ``site_counts``)
    without the one document that has this ``chance`` of being good."""
    host = (site["host_good"] - chance + at_host * total) / (site["host_n"] - 1 + at_host)
    rate = (site["good"] - chance + at_path * host) / (site["n"] - 1 + at_path)
    return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), rate))


def score_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column,
                  training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``quality_score``, the probability that a document is good, to
    ``documents`` (doc_id, text, ...). Texts that are null or hold no words
    score 0. Null hosts and paths count as one site of their own. What a site
    adds to a document's score comes from its other documents. A column
    named ``quality_score`` is replaced; all others are kept."""
    workspace(documents.sparkSession)
    names = [c for c in documents.columns if c.lower() != "quality_score"]
    log_odds = fit_text_classifier(documents, labels, training_rows)
    host, path = F.coalesce(host.cast("string"), F.lit("")), F.coalesce(path.cast("string"), F.lit(""))
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    chance = 1 / (1 + F.exp(-F.col("log_odds")))
    sites, *priors = site_counts(documents.where(has_words).select(
        host.alias("host"), path.alias("path"), log_odds.alias("log_odds")).select("host", "path", chance.alias("chance")))
    at_host, at_path, site, odds = (fresh_name(documents, c) for c in ("site_host", "site_path", "site_counts", "log_odds"))
    sites = broadcast_if_small(sites.select(F.col("host").alias(at_host), F.col("path").alias(at_path), F.struct(
        "n", "good", "host_n", "host_good").alias(site)), BROADCAST_PATHS)
    rate = rate_of_others(F.col(site), 1 / (1 + F.exp(-F.col(odds))), *priors)
    moved = F.log(rate / (1 - rate)) - float(np.log(priors[0] / (1 - priors[0])))
    return (documents.withColumns({at_host: host, at_path: path}).join(sites, [at_host, at_path], "left").withColumn(odds, log_odds)
            .select(*[F.col(f"`{c}`") for c in names], F.when(
                has_words, 1 / (1 + F.exp(-F.col(odds) - moved))).otherwise(0.0).alias("quality_score")))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents (doc_id, text, lang, source) that score at least
    ``KEEP_FROM``, with ``quality_score``. The source is the host, and the
    language sections of a source are its paths."""
    return score_quality(documents, labels, F.col("source"), F.col("lang")).where(F.col("quality_score") >= KEEP_FROM)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the classifier keeps: doc_id, source, lang and score."""
    return keep_good(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).select(
        "doc_id", "source", "lang", "quality_score")
