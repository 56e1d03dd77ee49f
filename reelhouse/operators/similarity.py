"""Near-duplicate detection with MinHash and banded locality-sensitive
hashing, all in Spark SQL expressions.

Each text becomes a set of word shingles. Its signature holds, for every
hash function, the least hash over the set; two sets agree on one entry
with probability equal to their Jaccard similarity. Signatures are cut into
``bands`` of ``rows`` entries; sets sharing a whole band become candidate
pairs (probability 1 - (1 - J^rows)^bands), and every candidate's exact
Jaccard similarity is then computed from the shingle sets. Only items that
share a band ever meet, so the work follows the number of similar pairs
rather than the square of the number of items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signature(shingles, num_hashes: int):
    """Array of ``num_hashes`` minimum hashes of a string array."""
    return F.transform(F.sequence(F.lit(0), F.lit(num_hashes - 1)),
                       lambda h: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, h))))


def similar_pairs(items: DataFrame, id_col: str, set_col: str, threshold: float,
                  bands: int = 10, rows: int = 5) -> DataFrame:
    """Pairs (a, b) with a < b whose sets have exact Jaccard similarity at
    least ``threshold``, found through banded MinHash. Returns
    (<id>_a, <id>_b, similarity).

    Items with identical sets are first collapsed to one representative
    (the least id), so a set shared by many items is hashed and banded once
    and its members are paired once, not once per band.
    """
    sets = items.where(F.size(set_col) > 0).select(
        id_col, F.array_sort(F.array_distinct(set_col)).alias("_set")).checkpoint()
    reps = sets.groupBy("_set").agg(F.min(id_col).alias("_rep"))
    members = sets.join(reps, "_set").select(F.col(id_col).alias("_id"), "_rep").checkpoint()
    sig = reps.select("_rep", "_set", minhash_signature(F.col("_set"), bands * rows).alias("sig")).checkpoint()
    banded = sig.select("_rep", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
    ).alias("band", "bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    candidates = a.join(b, ["band", "bucket"]).where(F.col("a._rep") < F.col("b._rep")).select(
        F.col("a._rep").alias("x"), F.col("b._rep").alias("y")).distinct()
    joined = (candidates.join(sig.select(F.col("_rep").alias("x"), F.col("_set").alias("sx")), "x")
              .join(sig.select(F.col("_rep").alias("y"), F.col("_set").alias("sy")), "y"))
    similarity = F.size(F.array_intersect("sx", "sy")) / F.size(F.array_union("sx", "sy"))
    rep_pairs = joined.select("x", "y", similarity.cast("double").alias("similarity")).where(
        F.col("similarity") >= threshold)
    ma, mb = members.alias("ma"), members.alias("mb")
    across = (rep_pairs.join(ma, F.col("x") == F.col("ma._rep")).join(mb, F.col("y") == F.col("mb._rep"))
              .select(F.least("ma._id", "mb._id").alias("a"), F.greatest("ma._id", "mb._id").alias("b"), "similarity"))
    within = ma.join(mb, F.col("ma._rep") == F.col("mb._rep")).where(F.col("ma._id") < F.col("mb._id")).select(
        F.col("ma._id").alias("a"), F.col("mb._id").alias("b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within).select(
        F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"), "similarity")
