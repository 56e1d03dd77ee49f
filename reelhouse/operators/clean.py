"""Cleaning: the complete-row filter, column normalisation, removal and
conformance to a declared table schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import lenient_int, match_key, trim_spaces


def is_complete(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True when none of ``columns`` (all by default) is NULL, or NaN for a
    floating column. Written as ``IS NOT NULL`` conjunctions so that Parquet
    scans get the filter pushed down."""
    names = list(columns) if columns is not None else df.columns
    types = dict(df.dtypes)
    checks = []
    for name in names:
        c = F.col(f"`{name}`")
        check = c.isNotNull()
        if types.get(name) in ("double", "float"):
            check = check & ~F.isnan(c)
        checks.append(check)
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Keep rows with a value in every column of ``subset``. Empty and blank
    strings, and the text 'NULL', are values."""
    return df.where(is_complete(df, subset))


def incomplete_columns(columns: Iterable[str]) -> Column:
    """Names of the NULL columns of a row, in the given order."""
    return F.array_compact(F.array(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in columns]))


def normalize(
    df: DataFrame,
    int_columns: Iterable[str] = ("release_year",),
    trim_columns: Iterable[str] = ("title",),
    key_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Cast ``int_columns`` with the lenient integer rule, trim U+0020 from
    ``trim_columns`` (case kept) and add lower-cased matching keys, given as
    ``{new column: source column}``; all in one projection."""
    exprs: dict[str, Column] = {}
    present = set(df.columns)
    for c in int_columns:
        if c in present:
            exprs[c] = lenient_int(c) if dict(df.dtypes)[c] == "string" else F.col(c).try_cast("int")
    for c in trim_columns:
        if c in present:
            exprs[c] = trim_spaces(c)
    for new, source in (key_columns or {}).items():
        if source in present:
            exprs[new] = match_key(source)
    return df.withColumns(exprs) if exprs else df


_DECLARED_TYPES = {
    "STRING": T.StringType(),
    "INTEGER": T.LongType(),
    "INT64": T.LongType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "BOOL": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
}


def declared_schema(target_columns: DataFrame) -> T.StructType:
    """Build the table schema from a declaration of (position, column_name,
    declared_type, nullable) rows. The declaration has one row per column,
    so it is read on the driver; INTEGER maps to BIGINT."""
    rows = target_columns.select("position", "column_name", "declared_type", "nullable").collect()
    fields = []
    for r in sorted(rows, key=lambda r: r["position"]):
        dtype = _DECLARED_TYPES.get(str(r["declared_type"]).strip().upper())
        if dtype is None:
            raise ValueError(f"unsupported declared type {r['declared_type']!r} for {r['column_name']}")
        fields.append(T.StructField(r["column_name"], dtype, bool(r["nullable"]) if r["nullable"] is not None else True))
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape ``df`` to ``schema``: exact names, declared order and types.

    Extra columns are dropped, missing ones become NULL. Text going to an
    integer type uses the lenient integer rule; other changes use try_cast,
    so a bad value becomes NULL instead of failing the load.
    """
    types = dict(df.dtypes)
    exprs = []
    for field in schema.fields:
        name = field.name
        if name not in types:
            exprs.append(F.lit(None).cast(field.dataType).alias(name))
            continue
        c = F.col(f"`{name}`")
        if types[name] == "string" and isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            c = lenient_int(c, field.dataType.simpleString())
        elif types[name] != field.dataType.simpleString():
            c = c.try_cast(field.dataType)
        exprs.append(c.alias(name))
    return df.select(*exprs)
