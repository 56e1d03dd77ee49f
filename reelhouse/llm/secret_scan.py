"""Scanning every historical version of files for secrets, each content once.

Versions are addressed by the SHA-256 of their text. A ledger holds the pairs
of content and rule version that were scanned before; a run scans only pairs
the ledger lacks, however many paths and commits hold the same content, and
joins the findings back to all of them. Spark functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small, fresh_name
from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table

#: Raise with every change of RULES, so that old contents are scanned again.
RULES_VERSION = 1
#: Kind, pattern, the group whose length counts, and its least length.
RULES = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
KINDS = [kind for kind, *_ in RULES]
#: Versions to read again are sent to every executor up to this many.
BROADCAST_ROWS = 2_000_000
SPANS = "array<struct<start:int,rank:int,end:int>>"
#: Matches whose places are worked out together. Adding to an array copies it,
#: so short arrays keep the time for a text in proportion to its matches.
BLOCK = 128


def matches(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` whose ``group`` has
    at least ``least`` characters, as (start, rank, end) in code points. Starts
    follow from the lengths of the matches and of the text between them."""
    rule = F.lit(pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda s: F.length(s)).alias("gap"),
        F.transform(F.regexp_extract_all(text, rule, F.lit(0)), lambda s: F.length(s)).alias("size"),
        F.transform(F.regexp_extract_all(text, rule, F.lit(group)), lambda s: F.length(s)).alias("counted"))
    none = F.array().cast(SPANS)

    def after(at: Column) -> Column:
        return F.struct(at.alias("at"), none.alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), (begin + part["size"]).alias("end"))
        return F.struct(
            (begin + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(part["counted"] >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def blocks(parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK))
        return F.aggregate(firsts, F.array(after(F.lit(0))), lambda done, first: F.concat(done, F.array(
            F.aggregate(F.slice(parts, first, F.lit(BLOCK)), after(F.element_at(done, -1)["at"]), step))))

    # As the variable of a lambda, the parts are computed once for all blocks.
    found = F.flatten(F.flatten(F.transform(F.array(parts), lambda p: F.transform(blocks(p), lambda b: b["found"]))))
    return F.when(text.rlike(pattern), found).otherwise(none)


def scan_text(text: Column) -> Column:
    """All findings in ``text``, by start and then in the order of RULES."""
    return F.array_sort(F.concat(*[matches(text, i, *rule[1:]) for i, rule in enumerate(RULES)]))


def scan_history(versions: DataFrame, ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan ``versions`` (text and any columns that name a version).

    Returns ``versions`` without the text and with ``blob`` (the SHA-256 of
    the text) and ``findings``; and the new entries for the ledger (blob,
    rules_version, findings), to be appended to the ``ledger`` given next
    time. A null text counts as empty. Columns of ``versions`` named blob or
    findings are replaced.
    """
    workspace(versions.sparkSession)
    names = [c for c in versions.columns if c.lower() not in ("text", "blob", "findings")]
    row = fresh_name(versions, "version_row")
    content = F.coalesce("text", F.lit(""))
    named = versions.withColumn(row, F.xxhash64(*[F.col(f"`{c}`").cast("string") for c in names]))
    blobs = named.select(*names, row, F.unhex(F.sha2(content, 256)).alias("blob")).checkpoint()
    # One version stands for each content; its text is read again by its row.
    unseen = blobs.groupBy("blob").agg(F.min(row).alias(row))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rules_version") == RULES_VERSION), "blob", "left_anti")
    texts = named.select(row, content.alias("content")).join(
        broadcast_if_small(unseen.select(row).distinct().checkpoint(), BROADCAST_ROWS), row)
    new = texts.select(F.unhex(F.sha2("content", 256)).alias("blob"), F.lit(RULES_VERSION).alias("rules_version"),
                       scan_text(F.col("content")).alias("findings")).dropDuplicates(["blob"]).checkpoint()
    known = new if ledger is None else new.unionByName(ledger.where(F.col("rules_version") == RULES_VERSION))
    some = known.where(F.size("findings") > 0).select("blob", "findings")
    return blobs.drop(row).join(some, "blob", "left").select(
        *[F.col(f"`{c}`") for c in names], "blob", F.coalesce("findings", F.array().cast(SPANS)).alias("findings")), new


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: the number of each kind, all spans as
    kind:start:end in code points, and the SHA-256 of that list."""
    found, _ = scan_history(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.array(*[F.lit(k) for k in KINDS])
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    ranks = F.transform("findings", lambda s: s["rank"])
    counts = [(F.size("findings") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
