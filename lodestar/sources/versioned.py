"""Folders of versioned parquet tables for jobs that merge batches into stored state.

Version ``v`` of a store lives in ``<root>/v=<v>/<table>``; it counts only once
``<root>/v=<v>/_COMMITTED`` exists, and that marker is written after every
table of the version.  A stop mid-merge leaves an uncommitted folder, which the
next run overwrites, so readers always see the last complete version and a
retried merge writes exactly the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import fs

MARKER = "_COMMITTED"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._latest: int | None = None

    def _folder(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def versions(self) -> list[int]:
        found = []
        for name in fs.list_names(self.spark, self.root):
            if name.startswith("v=") and fs.exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                found.append(int(name[2:]))
        return sorted(found)

    def latest(self) -> int | None:
        """Newest committed version (looked up once, then tracked by ``commit``)."""
        if self._latest is None:
            names = sorted((n for n in fs.list_names(self.spark, self.root) if n.startswith("v=")), reverse=True)
            for name in names:
                if fs.exists(self.spark, f"{self.root}/{name}/{MARKER}"):
                    self._latest = int(name[2:])
                    break
        return self._latest

    def read(self, table: str, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self._folder(version)}/{table}")

    def read_all(self, table: str) -> DataFrame | None:
        """``table`` of every committed version in one scan, for tables whose versions hold only what they add."""
        folders = [f"{self._folder(v)}/{table}" for v in self.versions()]
        return self.spark.read.parquet(*folders) if folders else None

    def has(self, table: str, version: int) -> bool:
        """Whether committed ``version`` holds ``table``."""
        return fs.exists(self.spark, f"{self._folder(version)}/{table}")

    def note(self, version: int) -> str | None:
        """The text stored with a committed version (for example the last batch applied)."""
        return fs.read_text(self.spark, f"{self._folder(version)}/{MARKER}")

    def commit(self, version: int, tables: dict[str, DataFrame], note: str = "") -> None:
        """Write every table of ``version`` (overwriting leftovers of a stopped run), then the marker."""
        folder = self._folder(version)
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
        fs.write_text(self.spark, f"{folder}/{MARKER}", note)
        self._latest = version if self._latest is None else max(self._latest, version)
