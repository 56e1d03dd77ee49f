"""Similarity join of documents on their sets of word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold; every such pair is found, however the sets are spread.

**Candidates.** Documents with too many shingles that no other text holds
cannot link and are left out first (see ``may_link``).

**Signatures (PartEnum).** Sets are put into bands of similar size. Linked
sets of one band, or of neighbouring bands, differ in at most ``k`` elements.
The domain of shingle hashes is cut into ranges, and those into parts; for
every range, all subsets of its parts that leave out a few give one signature
each: a hash of the set's elements in them. However ``k`` differences fall,
one such subset is untouched, so linked sets share a signature.

**Hubs.** Sets that share a signature are not compared pair by pair, which
would grow with the square of a group of near copies. Each is compared with
one hub, the member that shares most signatures with others: the least edited
of a group of near copies, which most of them link with. If x does not link with hub
h, a member y can only link with x if both differ from h in enough of the same
shingles (see ``_remaining_pairs``); only such pairs are compared as well, and
they meet by the rarest of those shingles. Equal sets count as one throughout.

**Sketches.** Whole sets are sent only for pairs that need them. A sketch of
``SKETCH_BITS`` bits holds, for each bit, whether an odd number of elements
falls on it. Two sketches differ in at most as many bits as their sets differ
in elements, so pairs whose sketches differ too much cannot link.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import broadcast_if_small, without_ids
from reelhouse.llm.words import SMALL_SLICE_BYTES, Words, mix, text_slices
from reelhouse.operators.graph import connected_components
from reelhouse.session import ship_package, workspace
from reelhouse.sources.parquet import read_table

SHINGLE_WORDS = 4
#: Least similarity in percent.
LEAST_PERCENT = 85
#: Ids of documents to compare are sent to every executor up to this many.
BROADCAST_IDS = 2_000_000
#: Bits of a set's sketch, a multiple of 64.
SKETCH_BITS = 2048


def bands_of(size: int, percent: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """The two bands, as (number, largest size), for which a set of ``size``
    elements gives signatures: its own and the next one."""
    number, top = 0, 100 // percent
    while size > top:
        number, top = number + 1, (top + 1) * 100 // percent
    return (number, top), (number + 1, (top + 1) * 100 // percent)


@lru_cache(maxsize=4096)
def enumeration(top: int, percent: int) -> tuple[np.ndarray, np.ndarray, int]:
    """How sets of up to ``top`` elements are cut: the bounds of all parts in
    the hash domain, one row of 0 and 1 for each subset of a range's parts,
    and the number of ranges."""
    k = 2 * top * (100 - percent) // (100 + percent)
    if k <= 3:  # one range: every choice of k parts is left out once
        spare, parts = k, k + 3 if k else 1
    elif k <= 15:
        spare, parts = 3, 6
    else:
        spare, parts = 1, 2
    ranges = -(-(k + 1) // (spare + 1))
    subsets = np.zeros((len(list(combinations(range(parts), parts - spare))), parts), np.uint64)
    for row, chosen in zip(subsets, combinations(range(parts), parts - spare), strict=True):
        row[list(chosen)] = 1
    n = ranges * parts
    bounds = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return bounds, subsets, ranges


def signatures(elements: np.ndarray, percent: int = LEAST_PERCENT) -> np.ndarray:
    """The signatures of a set given as sorted distinct 64-bit hashes. For
    large sets, subsets of parts without any element are left out: that all
    untouched subsets of a linked pair are empty has a chance below 1e-7."""
    out = []
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(elements))))
    for number, top in bands_of(len(elements), percent):
        bounds, subsets, ranges = enumeration(top, percent)
        ends = np.append(np.searchsorted(elements, bounds), len(elements))
        held = np.diff(sums[ends]).reshape(ranges, -1)
        found = held @ subsets.T
        label = np.arange(found.size, dtype=np.uint64).reshape(found.shape) + np.uint64(number << 32)
        found = mix(found + mix(label + np.uint64(1)))
        if ranges > 8:
            found = found[np.diff(ends).reshape(ranges, -1) @ subsets.T.astype(np.int64) > 0]
        out.append(found.ravel())
    return np.concatenate(out)


def set_key(elements: np.ndarray) -> int:
    """A 64-bit key of a set's content and size."""
    return int(mix(np.array([np.bitwise_xor.reduce(mix(elements + np.uint64(7))) + np.uint64(len(elements))],
                            np.uint64)).view(np.int64)[0])


def _shingle_sets(column: pa.Array, words: int):
    for row, raw, offsets in text_slices(column, SMALL_SLICE_BYTES):
        for i, elements in enumerate(Words(raw, offsets).shingles(words)):
            yield row + i, elements


def shingle_keys(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every document; the key of a document
    without words is null."""
    ship_package(documents.sparkSession)

    def keys(batches):
        for batch in batches:
            sizes, found = [], []
            for _, elements in _shingle_sets(batch["text"], words):
                sizes.append(len(elements))
                found.append(set_key(elements) if len(elements) else None)
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.int64())],
                                  ["doc_id", "n_shingles", "set_key"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, n_shingles long, set_key long")


def sketch(elements: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` bits, whether an odd number of ``elements``
    falls on it, as 64-bit values."""
    counts = np.bincount((elements % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts.astype(np.uint8) & 1).view(np.int64)


def shared_signatures(rows: DataFrame) -> DataFrame:
    """(who, holders, doc_id, signatures) for the signatures of ``rows``
    (signature, doc_id) that several documents hold. Near copies share many
    signatures, mostly with the same holders; ``who`` is a hash of these, and
    signatures with the same holders are counted instead of kept."""
    same = Window.partitionBy("signature")
    return rows.withColumn("holders", F.count("*").over(same)).withColumn("who", F.bit_xor(F.xxhash64("doc_id")).over(same)).where(
        "holders > 1").groupBy("who", "holders", "doc_id").agg(F.count("*").alias("signatures"))


def may_link(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """The doc_id of every document that may link with another text.

    A link leaves at most a share of a set's elements to that set alone. So
    documents that have more elements of their own are left out, which are
    most texts that share no more than a header or a passage. A part of the
    hash domain, half as large again as that share, is enough to tell. Equal sets
    of one batch are told by one document."""
    lacking = 100 - percent
    part = np.uint64(min((1 << 64) - 1, (3 * lacking << 64) // 200))

    def elements_of(batches):
        for batch in batches:
            seen, owners, needed, found = set(), [], [], [np.zeros(0, np.uint64)]
            ids = batch["doc_id"].to_pylist()
            for row, elements in _shingle_sets(batch["text"], words):
                if len(elements) and ids[row] is not None and (key := set_key(elements)) not in seen:
                    seen.add(key)
                    held = int(np.searchsorted(elements, part))
                    owners.append(ids[row])
                    needed.append(max(0, held - len(elements) * lacking // 100))
                    found.append(elements[:max(1, held)])
            sizes = [len(f) for f in found[1:]]
            # 40 bits tell elements apart well enough: a chance meeting only keeps a document.
            yield pa.record_batch([(np.concatenate(found) >> np.uint64(24)).view(np.int64), np.repeat(np.array(owners, np.int64), sizes),
                                   np.repeat(np.array(needed, np.int32), sizes)], ["element", "doc_id", "needed"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(elements_of, "element long, doc_id long, needed int")
    return rows.withColumn("shared", F.count("*").over(Window.partitionBy("element")) > 1).where("shared OR needed = 0").groupBy(
        "doc_id", "needed").agg(F.count_if("shared").alias("shared")).where("shared >= needed").select("doc_id").distinct()


def hub_pairs(documents: DataFrame, keys: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b, crowded) for every set b of ``documents`` that shares a signature
    with others, where a is their hub: of the sets with one signature, the one
    that meets most others over all its signatures. This order is the same
    everywhere, so the many signatures of a group of near copies name few hubs.
    ``crowded`` says whether any signature of a and b may have further sets.

    All signatures are shuffled once, with ids rather than the keys of sets,
    which do not compress. Equal sets of one batch are sent once, so large
    groups of copies shrink before the shuffle."""
    def sign(batches):
        for batch in batches:
            latest = {}
            ids = batch["doc_id"].to_pylist()
            for row, elements in _shingle_sets(batch["text"], words):
                if len(elements) and ids[row] is not None:
                    key = set_key(elements)
                    if key not in latest:
                        latest[key] = ids[row], signatures(elements, percent)
                    elif ids[row] > latest[key][0]:
                        latest[key] = ids[row], latest[key][1]
            found = [np.zeros(0, np.uint64), *(f for _, f in latest.values())]
            owners = np.repeat(np.array([i for i, _ in latest.values()], np.int64), [len(f) for f in found[1:]])
            # 48 bits tell signatures apart well enough: a chance meeting only adds a pair to compare.
            yield pa.record_batch([(np.concatenate(found) >> np.uint64(16)).view(np.int64), owners], ["signature", "doc_id"])

    rows = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "signature long, doc_id long")
    shared = shared_signatures(rows).checkpoint()
    meets = shared.groupBy("doc_id").agg(F.sum(F.col("holders") * F.col("signatures")).alias("meets"))
    pairs = shared.join(meets, "doc_id").select(
        F.max(F.struct("meets", "doc_id")).over(Window.partitionBy("who", "holders"))["doc_id"].alias("hub"), "doc_id",
        (F.col("holders") > 2).alias("crowded")).where("hub != doc_id").groupBy("hub", "doc_id").agg(F.max("crowded").alias("crowded"))
    a, b = (keys.where("set_key IS NOT NULL").select(F.col("doc_id").alias(i), F.col("set_key").alias(x))
            for i, x in (("hub", "a"), ("doc_id", "b")))
    return pairs.join(b, "doc_id").join(a, "hub").where("a != b").groupBy("a", "b").agg(F.max("crowded").alias("crowded"))


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``near``: false if their sketches rule out a link."""
    a, b = (sets.select(F.col("set_key").alias(x), F.size("elements").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}"))
            for x in "ab")
    differ = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)
    return pairs.join(b, "b").join(a, "a").select(
        *pairs.columns, ((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).alias("near"))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with ``shared``, their common elements, the sizes
    ``n_a`` and ``n_b``, whether they are ``linked``, and the elements that
    only one of them has. Pass checkpointed pairs."""
    used = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().checkpoint()
    sets = sets.join(broadcast_if_small(used, BROADCAST_IDS), "set_key", "left_semi")
    a, b = (sets.select(F.col("set_key").alias(x), F.col("elements").alias(f"in_{x}")) for x in "ab")
    return (pairs.join(b, "b").join(a, "a").select(
        *pairs.columns, F.size("in_a").alias("n_a"), F.size("in_b").alias("n_b"),
        F.array_except("in_a", "in_b").alias("only_a"), F.array_except("in_b", "in_a").alias("only_b"))
        .withColumn("shared", F.col("n_b") - F.size("only_b"))
        .withColumn("linked", 100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))))


def _held(members: DataFrame, column: str) -> DataFrame:
    """``members`` (hub, x) with ``held``: the elements in their array
    ``column`` that other members of the hub have there too, each with its
    number of holders, rarest first."""
    elements = members.select("hub", "x", F.explode(column).alias("element"))
    held = elements.withColumn("holders", F.count("*").over(Window.partitionBy("hub", "element"))).where("holders > 1").groupBy("hub", "x").agg(
        F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("held"))
    return members.join(held, ["hub", "x"], "left").withColumn(
        "held", F.coalesce("held", F.array().cast(held.schema["held"].dataType)))


def _hub_members(compared: DataFrame, percent: int) -> DataFrame:
    """Members x of every hub that may link with another member, with the
    elements ``held`` that only one of x and the hub has and that are so for
    other members too, and their ``excess``: how far x is from the hub, less
    what its own size allows a link. The least of a hub's is its member
    ``central``, mostly the least edited one."""
    members = compared.select(F.col("a").alias("hub"), F.col("b").alias("x"), "linked", "shared", "n_a", "n_b", "only_a", "only_b")
    # Without a second member, or one that is not linked, a hub has no such pair.
    open_hubs = members.groupBy("hub").agg(F.count("*").alias("n"), F.bool_and("linked").alias("all")).where("n > 1 AND NOT all")
    members = members.join(broadcast_if_small(open_hubs.select("hub").checkpoint(), BROADCAST_IDS), "hub", "left_semi")
    # A member with too many elements that neither the hub nor another member has links with none of them.
    members = _held(members, "only_b").where(100 * (F.col("shared") + F.size("held")) >= percent * F.col("n_b")).withColumnRenamed(
        "held", "outside").drop("only_b").checkpoint()
    differ = F.col("n_a") + F.col("n_b") - 2 * F.col("shared")
    members = _held(members, "only_a").select(
        "hub", "x", "linked", F.array_sort(F.concat("outside", "held")).alias("held"),
        ((100 + percent) * differ - (100 - percent) * F.col("n_b")).alias("excess")).checkpoint()
    central = members.groupBy("hub").agg(F.min(F.struct("excess", "x")).alias("least"))
    return members.join(central, "hub").select(*members.columns, F.col("least.x").alias("central"), F.col("least.excess").alias("least")).checkpoint()


def _offered(least: str, percent: int) -> Column:
    """How many of its ``held`` elements, rarest first, a member must offer to
    meet every member that it may link with and whose excess is ``least`` or more."""
    needed = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col(least)) / (2 * (100 + percent))))
    return F.greatest(F.lit(0), F.size("held") - needed + 1).cast("int")


def _central_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of a hub's central member and those that do not link with
    the hub but may link with another member."""
    return members.where("NOT linked AND x != central").where(_offered("least", percent) > 0).select(
        F.least("x", "central").alias("a"), F.greatest("x", "central").alias("b")).distinct()


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one hub's members that may link although at least one
    of them, x, links neither with the hub h nor with its central member.

    Let D(x) be the elements that only one of x and h has. Those that only one
    of x and y has are the ones in just one of D(x) and D(y), so

        2 |D(x) & D(y)| = |D(x)| + |D(y)| - |x ^ y|,

    and a link allows |x ^ y| at most a share of both sizes. With x too far
    from h to link, y must then have about half of D(y) in common with x.
    Near copies differ from their hub mostly in edits of their own, so only
    those that are edited less than the hub can have that much. Each member
    offers so many elements of D, rarest first, that a link always holds a
    common one, and pairs meet by them.
    """
    least = members.where("NOT linked").groupBy("hub").agg(F.min("excess").alias("least_open"))
    members = members.join(least, "hub")

    def offers(members: DataFrame, name: str, least: str) -> DataFrame:
        members = members.withColumn("offered", _offered(least, percent)).where("offered > 0")
        return members.select(
            "hub", F.col("x").alias(name), F.col("linked").alias(f"{name}_linked"), F.col("excess").alias(f"excess_{name}"),
            F.size("held").alias(f"held_{name}"), (F.size("held") - F.col("offered")).alias(f"left_{name}"),
            F.element_at("held", F.col("offered")).alias(f"last_{name}"),
            F.explode(F.slice("held", F.lit(1), F.col("offered"))["element"]).alias("element"))

    pairs = offers(members.where("NOT linked"), "x", "least").join(offers(members, "y", "least_open"), ["hub", "element"]).where(
        (F.col("y_linked") | (F.col("x") < F.col("y")))
        & (2 * (100 + percent) * F.least("held_x", "held_y") >= F.col("excess_x") + F.col("excess_y")))
    # Other common elements come after the offers of the member whose offers end first.
    left = F.when(F.col("last_x") <= F.col("last_y"), F.col("left_x")).otherwise(F.col("left_y"))
    pairs = pairs.groupBy("hub", "x", "y").agg(F.count("*").alias("common"), F.first(left).alias("left"), F.first(
        F.col("excess_x") + F.col("excess_y")).alias("excess")).where(2 * (100 + percent) * (F.col("common") + F.col("left")) >= F.col("excess"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def linked_sets(documents: DataFrame, keys: DataFrame, words: int = SHINGLE_WORDS,
                percent: int = LEAST_PERCENT) -> DataFrame:
    """Links (a, b) between different shingle sets of ``documents``, enough of
    them to connect all sets that any links connect. ``keys`` is the
    checkpointed result of ``shingle_keys``."""
    candidates = documents.join(broadcast_if_small(may_link(documents, words, percent).checkpoint(), BROADCAST_IDS), "doc_id", "left_semi")
    stars = hub_pairs(candidates, keys, words, percent).checkpoint()

    wanted = stars.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    chosen = keys.join(wanted, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id")).checkpoint()

    def elements(batches):
        for batch in batches:
            found = [s for _, s in _shingle_sets(batch["text"], words)]
            lists = [pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)]).astype(np.int32), np.concatenate(
                [np.zeros(0, np.int64), *rows])) for rows in ([s.view(np.int64) for s in found], [sketch(s) for s in found])]
            yield pa.record_batch([batch["set_key"], *lists], ["set_key", "elements", "sketch"])

    sets = documents.select("doc_id", "text").join(broadcast_if_small(chosen, BROADCAST_IDS), "doc_id").select(
        "set_key", "text").mapInArrow(elements, "set_key long, elements array<long>, sketch array<long>").checkpoint()
    # Only sets that share a signature with several others can have links that their hub does not show.
    compared = _compare(_near(stars, sets, percent).where("near OR crowded").checkpoint(), sets, percent)
    # Half of a hash is enough for members of one hub to meet by: a chance meeting only adds a pair to compare.
    compared = compared.withColumns({only: F.when(F.col("crowded"), F.transform(
        only, lambda e: F.shiftright(e, 32).cast("int"))) for only in ("only_a", "only_b")}).checkpoint()

    def links(pairs: DataFrame) -> DataFrame:
        near = _near(pairs, sets, percent).where("near").checkpoint()
        return _compare(near, sets, percent).where("linked").select("a", "b").checkpoint()

    # What links with the central member is connected with all that links with the hub: the central one is linked if any is.
    members = _hub_members(compared.where("crowded"), percent)
    central = links(_central_pairs(members, percent))
    members = members.withColumns({"a": F.least("x", "central"), "b": F.greatest("x", "central")}).join(
        central.withColumn("found", F.lit(True)), ["a", "b"], "left").withColumn(
        "linked", F.col("linked") | F.coalesce("found", F.lit(False)) | (F.col("x") == F.col("central"))).checkpoint()
    more = links(_remaining_pairs(members, percent))
    return compared.where("linked").select("a", "b").unionByName(central).unionByName(more)


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """One row for each document (doc_id, text): ``n_shingles``, the size of
    its set of shingles of ``words`` words, and ``component_id``, the least
    doc_id among the documents that links of at least ``percent`` similarity
    connect it with, itself included.

    A text with fewer words is one shingle. Documents without text or words
    link with nothing; documents with equal sets link. Ids are expected to be
    unique and not null.
    """
    workspace(documents.sparkSession)
    keys = shingle_keys(documents, words).checkpoint()
    groups = connected_components(linked_sets(documents, keys, words, percent).toDF("src", "dst"))
    classes = keys.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    classes = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = classes.join(least, "component").select("set_key", "component_id")
    return keys.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``documents`` with only the least doc_id of each group of similar
    ones. Documents without an id stay."""
    return without_ids(documents, similar_documents(documents, words, percent).where("doc_id != component_id"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(read_table(spark, folder, "documents"))
