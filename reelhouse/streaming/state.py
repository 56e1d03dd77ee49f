"""Durable per-batch state for ``foreachBatch`` sinks.

Each micro-batch writes its result as a new version folder ``v-<batch id>``
under a root. The folder is written under a staging name and renamed into
place, so a version either exists complete or not at all. Spark replays
only the last uncommitted batch, with the same input, so a replayed batch
finds its version already complete and skips the write: exactly-once
results without a transactional table format.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sinks import files

_VERSION = re.compile(r"^v-(\d{12})$")


class VersionedState:
    """A table whose versions are written once per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, batch_id: int, part: str = "") -> str:
        return f"{self.root}/v-{batch_id:012d}/{part}".rstrip("/")

    def versions(self) -> list[int]:
        names = files.list_folders(self.spark, self.root) if files.exists(self.spark, self.root) else []
        found = (_VERSION.match(n) for n in names)
        return sorted(int(m.group(1)) for m in found if m)

    def current(self, before: int | None = None, part: str = "") -> DataFrame | None:
        """The newest complete version (older than batch ``before`` if given),
        or one ``part`` of it."""
        ids = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(self._path(ids[-1], part)) if ids else None

    def commit(self, batch_id: int, df: DataFrame | dict[str, DataFrame]) -> None:
        """Write a version; of several tables given by name, each is a part."""
        target = self._path(batch_id)
        if files.exists(self.spark, target):
            return
        staging = f"{self.root}/.staging-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        for part, table in (df if isinstance(df, dict) else {"": df}).items():
            table.write.parquet(f"{staging}/{part}".rstrip("/"))
        files.rename(self.spark, staging, target)

    def append(self, df: DataFrame | dict[str, DataFrame]) -> None:
        """Commit ``df`` as the version after the newest one."""
        self.commit(max(self.versions(), default=-1) + 1, df)

    def all_versions(self) -> DataFrame | None:
        """Every committed version read as one table (for per-batch deltas)."""
        ids = self.versions()
        if not ids:
            return None
        return self.spark.read.parquet(*[self._path(i) for i in ids])
