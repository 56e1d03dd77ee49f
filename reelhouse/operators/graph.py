"""Graph algorithms on edge-list DataFrames, iterated on the driver with
one distributed round per step (the usual Pregel-style loop).

Lineage is cut with reliable ``checkpoint()`` every round, so long
iterations neither grow their plans nor depend on lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The most edges of a node that PageRank keeps in one list, on average.
LIST_EDGES = 100_000


def _cut(df: DataFrame, round_no: int, every: int) -> DataFrame:
    return df.checkpoint() if round_no % every == 0 else df


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge (src, dst), without duplicates."""
    return edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
                                                   ).distinct()


def connected_components(edges: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """Label every node of an undirected graph with the least node id of
    its component. Returns (node, component).

    Each round takes the least label among a node's neighbours (an
    aggregation, so a hub is reduced map-side) and then jumps every label
    to its own label's label, which roughly halves the remaining distance.
    Rounds stop when no label changes.
    """
    both = undirected(edges).checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")).checkpoint()
    for round_no in count(1):
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("label").alias("offer"))
        step = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"))
        parent = step.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parent, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label"))
        jumped = _cut(jumped, round_no, checkpoint_every)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def bipartite_distances(links: DataFrame, source_value, checkpoint_every: int = 2) -> DataFrame:
    """Breadth-first hop counts from ``source_value`` in the graph where two
    ``member`` values are linked when they share a ``group`` value; links
    are given as (group, member) rows. Returns (member, hops) for every
    reachable member; hops counts member-to-member links. Each round is two
    joins of the frontier, never the pairs of a group."""
    links = links.select("group", "member").distinct().checkpoint()
    visited = links.where(F.col("member") == F.lit(source_value)).select("member").distinct().select(
        "member", F.lit(0).alias("hops")).checkpoint()
    frontier = visited
    used_groups = links.limit(0).select("group")
    for hop in count(1):
        groups = links.join(frontier.select("member"), "member").select("group").distinct().join(
            used_groups, "group", "left_anti")
        reached = links.join(groups, "group").select("member").distinct().join(visited, "member", "left_anti")
        frontier = _cut(reached.select("member", F.lit(hop).alias("hops")), 0, 1)
        if frontier.limit(1).count() == 0:
            return visited
        used_groups = _cut(used_groups.unionByName(groups), hop, checkpoint_every)
        visited = _cut(visited.unionByName(frontier), hop, checkpoint_every)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-4,
             check_every: int = 3, components: DataFrame | None = None) -> DataFrame:
    """PageRank of every node with an out-edge, over directed (src, dst)
    edges; a node's score is split equally over its out-edges and scores
    sum to 1.

    Iteration starts from scores proportional to out-degree, the exact
    answer without damping on a graph whose edges go both ways. With
    ``components`` (node, component) each component starts with its exact
    final share, its node count over N, which otherwise converges only at
    the damping rate. Iteration stops
    once no score moves by more than ``tol`` of its value in a round; the
    distance to the fixed point is then at most damping / (1 - damping)
    times that move, inside 1e-3 relative for the default.
    """
    edges = edges.select("src", "dst").distinct().checkpoint()
    # Every round shuffles the edges: numbers for names and one list for many edges keep them small.
    nodes = edges.groupBy(F.col("src").alias("name")).agg(F.count("*").alias("deg")).withColumn(
        "node", F.monotonically_increasing_id()).checkpoint()
    n, total_edges = nodes.agg(F.count("*"), F.sum("deg")).first()
    if n == 0:
        return nodes.select(F.col("name").alias("node"), F.lit(0.0).alias("rank"))
    sources = nodes.select(F.col("name").alias("src"), "node", "deg")
    targets = nodes.select(F.col("name").alias("dst"), F.col("node").alias("target"))
    lists = edges.join(sources, "src").join(targets, "dst").groupBy(
        "node", "deg", F.pmod("target", F.ceil(F.col("deg") / LIST_EDGES)).alias("part")).agg(
        F.sort_array(F.collect_list("target")).alias("targets")).drop("part").checkpoint()
    into_all = lists.select(F.explode("targets")).distinct().count() == n
    if components is None:
        ranks = nodes.select("node", (F.col("deg") / F.lit(float(total_edges))).alias("rank"))
    else:
        placed = nodes.join(components.withColumnRenamed("node", "name"), "name")
        shares = placed.groupBy("component").agg(F.count("*").alias("n_c"), F.sum("deg").alias("e_c"))
        ranks = placed.join(shares, "component").select(
            "node", (F.col("n_c") / F.lit(float(n)) * F.col("deg") / F.col("e_c")).alias("rank")).checkpoint()
    for round_no in count(1):
        contrib = lists.join(ranks, "node").select(
            F.explode("targets").alias("node"), (F.col("rank") / F.col("deg")).alias("c")).groupBy("node").agg(F.sum("c").alias("c"))
        if not into_all:
            contrib = nodes.select("node").join(contrib, "node", "left")
        new = contrib.select(
            "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
        new = new.checkpoint()
        if round_no % check_every == 0:
            moved = new.join(ranks.withColumnRenamed("rank", "old"), "node").agg(
                F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
            if moved is not None and moved < tol:
                ranks = new
                break
        ranks = new
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.join(nodes, "node").select(F.col("name").alias("node"), (F.col("rank") / F.lit(total)).alias("rank"))
