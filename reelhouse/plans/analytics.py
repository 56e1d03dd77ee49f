"""Reports over the current catalogue: counts by type, year, country, genre
and month, credits, filmographies, a rollup, and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions import month_added, parse_minutes, parse_seasons, split_list, words
from reelhouse.plans import sql
from reelhouse.plans.catalogue import current_catalogue

CAT = sql.current_catalogue_cte()


def titles_by_type_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Current titles per (type as delivered, lenient year)."""
    return current_catalogue(spark, folder).groupBy("type", "release_year").agg(F.count("*").alias("titles"))


TITLES_BY_TYPE_AND_YEAR_SQL = f"WITH {CAT} SELECT type, release_year, count(*) AS titles FROM cat GROUP BY 1, 2"


def _parts(column: str, drop: tuple[str, ...] = ()):
    return F.array_distinct(split_list(column, drop))


def titles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Current titles per production country; multi-country entries split."""
    cat = current_catalogue(spark, folder)
    per = cat.select("show_id", "type", F.explode(_parts("country")).alias("country"))
    return per.groupBy("country").agg(
        F.count("*").alias("titles"),
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("shows"))


def _split_sql(column: str, drop: str = "") -> str:
    cond = "p <> ''" + (f" AND p <> '{drop}'" if drop else "")
    return (f"list_distinct(list_filter(list_transform(string_split({column}, ','), "
            f"lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda p: {cond}))")


TITLES_BY_COUNTRY_SQL = f"""WITH {CAT}, p AS (SELECT show_id, type, unnest({_split_sql('country')}) AS country FROM cat)
SELECT country, count(DISTINCT show_id) AS titles, count(DISTINCT show_id) FILTER (WHERE type = 'Movie') AS movies,
       count(DISTINCT show_id) FILTER (WHERE type = 'TV Show') AS shows FROM p GROUP BY 1"""


def titles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Current titles per genre, with the range of their release years."""
    cat = current_catalogue(spark, folder)
    per = cat.select("show_id", "release_year", F.explode(_parts("listed_in")).alias("genre"))
    return per.groupBy("genre").agg(
        F.count("*").alias("titles"), F.min("release_year").alias("min_year"), F.max("release_year").alias("max_year"))


TITLES_BY_GENRE_SQL = f"""WITH {CAT}, p AS (SELECT show_id, release_year, unnest({_split_sql('listed_in')}) AS genre FROM cat)
SELECT genre, count(DISTINCT show_id) AS titles, min(release_year) AS min_year, max(release_year) AS max_year
FROM p GROUP BY 1"""


def genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """How many current titles list each unordered pair of genres together.

    Pairs come from each title's own short genre list, so the expansion is
    bounded by the list length of that one row.
    """
    cat = current_catalogue(spark, folder)
    lists = cat.select("show_id", F.array_sort(_parts("listed_in")).alias("g"))
    g = F.col("g")
    pairs = F.flatten(F.transform(g, lambda a, i: F.transform(
        F.slice(g, i + 2, F.greatest(F.size(g) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    per = lists.select("show_id", F.explode(pairs).alias("p"))
    return per.groupBy("p.genre_a", "p.genre_b").agg(F.count("*").alias("titles"))


GENRE_PAIRS_SQL = f"""WITH {CAT}, p AS (SELECT show_id, unnest({_split_sql('listed_in')}) AS g FROM cat)
SELECT a.g AS genre_a, b.g AS genre_b, count(DISTINCT a.show_id) AS titles
FROM p a JOIN p b ON a.show_id = b.show_id AND a.g < b.g GROUP BY 1, 2"""


def credits(cat: DataFrame) -> DataFrame:
    """One row per (show_id, position, person) of each title's cast list."""
    return cat.select("show_id", F.posexplode(split_list("cast")).alias("pos", "person")).select(
        "show_id", (F.col("pos") + 1).cast("int").alias("position"), "person")


def cast_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Credit rows of the current catalogue's cast lists."""
    return credits(current_catalogue(spark, folder))


CAST_CREDITS_SQL = f"""WITH {CAT}, p AS (
  SELECT show_id, list_filter(list_transform(string_split("cast", ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                              lambda p: p <> '') AS l FROM cat)
SELECT show_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS person FROM p"""


def director_filmography(spark: SparkSession, folder: str) -> DataFrame:
    """Per director: titles, first and last year, and distinct countries."""
    cat = current_catalogue(spark, folder)
    per = cat.select("show_id", "release_year", "country",
                     F.explode(_parts("director", drop=("NULL",))).alias("director"))
    base = per.groupBy("director").agg(
        F.count("*").alias("titles"), F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"))
    countries = (per.select("director", F.explode(_parts("country")).alias("c"))
                 .groupBy("director", "c").count().groupBy("director").agg(F.count("*").alias("countries")))
    return base.join(countries, "director", "left").select(
        "director", "titles", "first_year", "last_year", F.coalesce("countries", F.lit(0)).alias("countries"))


DIRECTOR_FILMOGRAPHY_SQL = f"""WITH {CAT}, d AS (
  SELECT show_id, release_year, country, unnest({_split_sql('director', 'NULL')}) AS director FROM cat),
c AS (SELECT director, unnest({_split_sql('country')}) AS c FROM d)
SELECT director, count(DISTINCT show_id) AS titles, min(release_year) AS first_year, max(release_year) AS last_year,
       coalesce((SELECT count(DISTINCT c) FROM c WHERE c.director = d.director), 0) AS countries
FROM d GROUP BY director"""


def top_cast(credit_rows: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` people credited on the most titles; ties by name."""
    per = credit_rows.groupBy("person", "show_id").count().groupBy("person").agg(F.count("*").alias("titles"))
    top = per.orderBy(F.col("titles").desc(), F.col("person").asc()).limit(n)
    w = Window.orderBy(F.col("titles").desc(), F.col("person").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "person", "titles")


def top_cast_members(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 people credited on the most current titles."""
    return top_cast(credits(current_catalogue(spark, folder)))


TOP_CAST_MEMBERS_SQL = f"""WITH {CAT}, p AS (
  SELECT show_id, list_filter(list_transform(string_split("cast", ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                              lambda p: p <> '') AS l FROM cat),
cr AS (SELECT show_id, unnest(l) AS person FROM p)
SELECT CAST(row_number() OVER (ORDER BY titles DESC, person) AS INTEGER) AS rank, person, titles FROM (
  SELECT person, count(DISTINCT show_id) AS titles FROM cr GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 100)"""


def duration_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes of films and seasons of shows, from the duration text."""
    cat = current_catalogue(spark, folder)
    return cat.select("show_id", "type", parse_minutes("duration").alias("minutes"),
                      parse_seasons("duration").alias("seasons"))


DURATION_PARSED_SQL = f"""WITH {CAT}, d AS (SELECT show_id, type, lower({sql.strip('duration')}) AS t FROM cat)
SELECT show_id, type,
  CASE WHEN regexp_matches(t, '^\\d+ min$') THEN TRY_CAST(regexp_extract(t, '^(\\d+)', 1) AS INTEGER) END AS minutes,
  CASE WHEN regexp_matches(t, '^\\d+ seasons?$') THEN TRY_CAST(regexp_extract(t, '^(\\d+)', 1) AS INTEGER) END AS seasons
FROM d"""


def additions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Current titles per month added to the service and type."""
    cat = current_catalogue(spark, folder)
    return cat.groupBy(month_added("date_added").alias("month_added"), "type").agg(F.count("*").alias("titles"))


ADDITIONS_BY_MONTH_SQL = f"""WITH {CAT}, d AS (SELECT type, lower({sql.strip('date_added')}) AS t FROM cat)
SELECT date_trunc('month', TRY_CAST(regexp_extract(t, '(\\d{{4}})$', 1) || '-' ||
    list_position(['january','february','march','april','may','june','july','august','september','october',
                   'november','december'], regexp_extract(t, '^([a-z]+)', 1)) || '-' ||
    regexp_extract(t, '^[a-z]+ (\\d{{1,2}}),', 1) AS DATE))::DATE AS month_added, type, count(*) AS titles
FROM (SELECT type, CASE WHEN regexp_matches(t, '^[a-z]+ \\d{{1,2}}, \\d{{4}}$') THEN t END AS t FROM d) GROUP BY 1, 2"""


def catalogue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Titles by country, type and decade with subtotals at every level."""
    cat = current_catalogue(spark, folder)
    per = cat.select("show_id", "type", F.explode_outer(_parts("country")).alias("country"),
                     (F.floor(F.col("release_year") / 10) * 10).cast("int").alias("decade"))
    out = per.rollup("country", "type", "decade").agg(
        F.count_distinct("show_id").alias("titles"), F.grouping_id().alias("g"))
    level = (F.lit(3) - F.bit_count(F.col("g"))).cast("int")
    return out.select(level.alias("level"), "country", "type", "decade", "titles")


CATALOGUE_ROLLUP_SQL = f"""WITH {CAT}, p AS (
  SELECT show_id, type, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade,
         unnest(CASE WHEN len({_split_sql('country')}) = 0 THEN [NULL] ELSE {_split_sql('country')} END) AS country
  FROM cat)
SELECT CAST(3 - (grouping(country) + grouping(type) + grouping(decade)) AS INTEGER) AS level, country, type, decade,
       count(DISTINCT show_id) AS titles
FROM p GROUP BY ROLLUP (country, type, decade)"""


def description_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Inverted index: (word, show_id, occurrences) over descriptions.

    The catalogue arrives hash-partitioned by show_id, which already
    satisfies grouping by (word, show_id), so the count adds no shuffle.
    """
    cat = current_catalogue(spark, folder)
    per = cat.select("show_id", F.explode(words("description")).alias("word"))
    return per.groupBy("word", "show_id").agg(F.count("*").cast("int").alias("occurrences"))


DESCRIPTION_WORD_INDEX_SQL = f"""WITH {CAT}, w AS (
  SELECT show_id, lower(unnest(regexp_extract_all(description, '[\\p{{L}}\\p{{N}}]+'))) AS word FROM cat)
SELECT word, show_id, CAST(count(*) AS INTEGER) AS occurrences FROM w GROUP BY 1, 2"""


def episode_feed_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose id repeats within one export: files, records, distinct
    descriptions and the greatest season count."""
    from reelhouse.sources.parquet import read_table

    rows = read_table(spark, folder, "title_rows").where(
        (F.col("type") == "TV Show") & F.col("show_id").isNotNull())
    per_file = rows.groupBy("show_id", "file_id").agg(
        F.count("*").alias("n"), F.max(parse_seasons("duration")).alias("s"))
    per_show = per_file.groupBy("show_id").agg(
        F.count_if(F.col("n") > 1).alias("files"), F.sum("n").alias("records"), F.max("s").alias("max_seasons"))
    descriptions = (rows.where(F.col("description").isNotNull()).groupBy("show_id", "description").count()
                    .groupBy("show_id").agg(F.count("*").alias("distinct_descriptions")))
    out = per_show.where(F.col("files") > 0).join(descriptions, "show_id", "left")
    return out.select("show_id", "files", "records",
                      F.coalesce("distinct_descriptions", F.lit(0)).alias("distinct_descriptions"),
                      F.col("max_seasons").cast("int").alias("max_seasons"))


EPISODE_FEED_SUMMARY_SQL = """WITH r AS (SELECT * FROM title_rows WHERE type = 'TV Show' AND show_id IS NOT NULL),
f AS (SELECT show_id, file_id, count(*) AS n FROM r GROUP BY 1, 2)
SELECT show_id, count(*) FILTER (WHERE n > 1) AS files, sum(n)::BIGINT AS records,
  (SELECT count(DISTINCT description) FROM r WHERE r.show_id = f.show_id) AS distinct_descriptions,
  (SELECT max(TRY_CAST(regexp_extract(lower(regexp_replace(duration, '^\\s+|\\s+$', '', 'g')), '^(\\d+) seasons?$', 1) AS INTEGER))
   FROM r WHERE r.show_id = f.show_id) AS max_seasons
FROM f GROUP BY show_id HAVING count(*) FILTER (WHERE n > 1) > 0"""
