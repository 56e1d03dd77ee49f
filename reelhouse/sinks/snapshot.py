"""Processed snapshots and the published catalogue table.

A snapshot is replaced as a unit: each write adds a version folder, and
readers take the newest complete one. A failed write leaves the previous
snapshot in place and readable; nothing is renamed or removed.

The catalogue table is an external Parquet table whose location moves to a
new version folder on every load. Creating it when absent and repointing it
otherwise makes a load replace all rows at once; a failed load never
touches the current version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelhouse.operators.clean import conform
from reelhouse.sinks import files
from reelhouse.sources.parquet import read_parquet


def compact(df: DataFrame, num_files: int | None = 1) -> DataFrame:
    """Lay out ``df`` as ``num_files`` output files (None keeps the plan's own
    parallelism). A shuffle, not a coalesce, so upstream work keeps its
    parallelism and only the final write narrows."""
    return df if num_files is None else df.repartition(num_files)


def _versions(spark: SparkSession, path: str) -> list[str]:
    """The complete versions under ``path``, oldest first."""
    names = files.list_folders(spark, path) if files.exists(spark, path) else []
    return sorted(n for n in names if n.startswith("version-") and files.exists(spark, f"{path}/{n}/_SUCCESS"))


def write_parquet(df: DataFrame, path: str, num_files: int | None = None) -> str:
    """Replace the snapshot at ``path`` with ``df``, written as a new version
    folder there. It counts from the moment it is marked complete, so
    readers see the old rows or the new ones, never none or both. Returns the
    version folder; earlier ones are left for the caller's retention policy."""
    path = path.rstrip("/")
    before = _versions(df.sparkSession, path)
    number = int(before[-1].split("-")[1]) + 1 if before else 1
    version = f"{path}/version-{number:09d}-{uuid.uuid4().hex[:12]}"
    compact(df, num_files).write.parquet(version)
    files.write_bytes(df.sparkSession, f"{version}/_SUCCESS", b"")
    return version


def has_snapshot(spark: SparkSession, path: str) -> bool:
    """Whether a complete snapshot was written to ``path``."""
    return bool(_versions(spark, path.rstrip("/")))


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete snapshot at ``path``, if any."""
    versions = _versions(spark, path.rstrip("/"))
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete snapshot at ``path``. Files in it that
    are not Parquet are skipped."""
    path = path.rstrip("/")
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete snapshot at {path}")
    return read_parquet(spark, f"{path}/{versions[-1]}")


def _adopt_declaration(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Add the columns that ``table`` lacks. Spark can neither drop nor retype
    the columns of a Parquet table, so such declarations are refused."""
    present, declared = dict(spark.table(table).dtypes), {f.name: f.dataType.simpleString() for f in schema.fields}
    changed = sorted(c for c, kind in present.items() if declared.get(c) != kind)
    if changed:
        raise ValueError(f"the declaration drops or retypes {', '.join(changed)} of {table}; load it under a new name")
    added = ", ".join(f"`{c}` {kind}" for c, kind in declared.items() if c not in present)
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({added})")


def load_table(df: DataFrame, table: str, schema: T.StructType, root: str) -> str:
    """Replace all rows of catalogue table ``table`` with ``df`` conformed to
    ``schema``. Each load writes a new version folder under ``root`` and
    then creates the table there or moves its location, so readers see
    either the old rows or the new ones. Columns new in ``schema`` are added to
    an existing table, after its own. Returns the version folder."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists:
        _adopt_declaration(spark, table, schema)
    version = f"{root.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    conform(df, schema).write.mode("errorifexists").parquet(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=version, source="parquet", schema=schema)
    return version
