"""Networks in the catalogue: people linked by shared titles, and delivered
records linked into title entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import lenient_int, match_key, split_list
from reelhouse.operators.clean import is_complete
from reelhouse.operators.graph import bipartite_distances, connected_components, pagerank
from reelhouse.operators.joins import join_lookup
from reelhouse.plans.analytics import credits, top_cast
from reelhouse.plans.catalogue import current_catalogue
from reelhouse.schema import RAW_COLUMNS
from reelhouse.session import workspace
from reelhouse.sources.parquet import read_table

# Node ids of a two-kind graph: a one-letter kind, a colon, the value. The
# person kind sorts first, so a component's least id names a person.
_PERSON, _TITLE = "p:", "t:"


def _credit_edges(credit_rows: DataFrame) -> DataFrame:
    return credit_rows.select(F.concat(F.lit(_PERSON), "person").alias("src"),
                              F.concat(F.lit(_TITLE), "show_id").alias("dst")).distinct()


def collaboration_components(credit_rows: DataFrame) -> DataFrame:
    """(person, component, component_size): components of the graph linking
    people credited on the same title. Computed on the person-title graph,
    which has the same components, so no pairs of cast members are formed."""
    labels = connected_components(_credit_edges(credit_rows))
    people = labels.where(F.col("node").startswith(_PERSON)).select(
        F.expr("substring(node, 3)").alias("person"), F.expr("substring(component, 3)").alias("component")).checkpoint()
    sizes = people.groupBy("component").agg(F.count("*").alias("component_size"))
    return join_lookup(people, sizes, "component").select("person", "component", "component_size")


def cast_collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Collaboration networks of the current catalogue's cast."""
    workspace(spark)
    return collaboration_components(credits(current_catalogue(spark, folder)))


def title_entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records linked by identifier or fallback title key, resolved
    into entities named by their least show_id. The graph joins identifier
    nodes to key nodes, one edge per distinct (id, key) pair; records then
    take their identifier's component."""
    workspace(spark)
    rows = read_table(spark, folder, "title_rows")
    rows = rows.where(is_complete(rows, RAW_COLUMNS)).select(
        "file_id", "record_no", "show_id",
        F.to_json(F.struct(match_key("title").alias("t"), lenient_int("release_year").alias("y"),
                           F.col("type").alias("k"))).alias("key")).dropDuplicates(["file_id", "record_no"]).checkpoint()
    edges = rows.select(F.concat(F.lit("a:"), "show_id").alias("src"),
                        F.concat(F.lit("b:"), "key").alias("dst")).distinct()
    labels = connected_components(edges).where(F.col("node").startswith("a:")).select(
        F.expr("substring(node, 3)").alias("show_id"), F.expr("substring(component, 3)").alias("entity"))
    records = join_lookup(rows.drop("key"), labels, "show_id").checkpoint()
    sizes = records.groupBy("entity").agg(F.count("*").alias("entity_records"))
    return join_lookup(records, sizes, "entity").select("file_id", "record_no", "entity", "entity_records")


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Co-credit hops from the most credited person to everyone reachable."""
    workspace(spark)
    credit_rows = credits(current_catalogue(spark, folder)).checkpoint()
    top = top_cast(credit_rows, 1).first()
    if top is None:
        return spark.createDataFrame([], "person string, hops int")
    links = credit_rows.select(F.col("show_id").alias("group"), F.col("person").alias("member"))
    return bipartite_distances(links, top["person"]).select(
        F.col("member").alias("person"), F.col("hops").cast("int").alias("hops"))


def co_credit_links(cat: DataFrame) -> DataFrame:
    """Directed links (src, dst) between every two distinct people on the
    same title, both ways. The pairs come from each title's own cast list,
    one catalogue row, so the expansion per row is bounded by that list."""
    lists = cat.select(F.array_distinct(split_list("cast")).alias("people"))
    firsts = lists.select("people", F.posexplode("people").alias("i", "src"))
    pairs = firsts.select("src", F.explode(F.slice("people", F.col("i") + 2, F.size("people"))).alias("dst"))
    ordered = pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    one_way = ordered.distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def collaboration_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank (damping 0.85) of people over the co-credit links. The
    collaboration components, found cheaply on the person-title graph, give
    each network its exact share of the score up front."""
    workspace(spark)
    cat = current_catalogue(spark, folder).checkpoint()
    people = collaboration_components(credits(cat)).select(F.col("person").alias("node"), "component")
    ranks = pagerank(co_credit_links(cat), components=people)
    return ranks.select(F.col("node").alias("person"), F.col("rank").alias("score"))
