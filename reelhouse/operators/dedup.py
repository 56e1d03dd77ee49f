"""Deduplication with a repeatable survivor.

Every variant keeps the first row of each key group under an explicit
order, via ``row_number() = 1``. Spark plans that as a partial group limit
before the shuffle, so a key holding a large share of the rows is reduced
to one row per map task before it moves: hot keys cost no more shuffle than
cold ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import lenient_int, match_key

_RN = "__rn"


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys`` (NULLs equal): the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def title_key_columns(title="title", year="release_year", kind="type") -> list[Column]:
    """The fallback identity of a title: (trimmed lower-cased title, lenient
    integer year, type as delivered)."""
    t = F.col(title) if isinstance(title, str) else title
    y = F.col(year) if isinstance(year, str) else year
    k = F.col(kind) if isinstance(kind, str) else kind
    year_int = lenient_int(y) if isinstance(year, str) else y
    return [match_key(t).alias("title_key"), year_int.alias("year_key"), k.alias("type_key")]


def dedup_by_id(df: DataFrame, id_column: str, order: Sequence[Column]) -> DataFrame:
    """One row per exact identifier value (case and white space matter)."""
    return keep_first(df, [id_column], order)


def dedup_by_title_key(df: DataFrame, order: Sequence[Column], year_is_int: bool = False) -> DataFrame:
    """One row per (lower-cased trimmed title, year, type), NULL years equal."""
    year = F.col("release_year") if year_is_int else lenient_int("release_year")
    keys = [match_key("title"), year, F.col("type")]
    return keep_first(df, keys, order)


def dedup_by_available_key(
    df: DataFrame,
    order: Sequence[Column],
    id_column: str = "show_id",
    year_is_int: bool = False,
) -> DataFrame:
    """Deduplicate by ``id_column`` when the table has that exact column,
    otherwise by the title key. The choice is per table, never per row; the
    name check is case-sensitive, so a 'Show_ID' column selects the title key."""
    if id_column in df.columns:
        return dedup_by_id(df, id_column, order)
    return dedup_by_title_key(df, order, year_is_int=year_is_int)


def per_file_dedup_keys(has_id: Column, year_is_int: bool = False) -> list[Column]:
    """Group keys for a table mixing files with and without an identifier
    column: the identifier where the file's header has it, else the title
    key. Unused parts are NULL, so the two kinds never meet."""
    year = F.col("release_year") if year_is_int else lenient_int("release_year")
    return [
        F.when(has_id, F.col("show_id")).alias("k_id"),
        F.when(~has_id, match_key("title")).alias("k_title"),
        F.when(~has_id, year).alias("k_year"),
        F.when(~has_id, F.col("type")).alias("k_type"),
    ]
