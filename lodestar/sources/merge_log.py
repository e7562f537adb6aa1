"""Merged tables whose merges cost the batch, not the table.

A table is kept as a few parts, each the merge of some batches in a row.  A new batch makes a
part of its own and takes in the parts before it that have at most twice the rows it holds so
far.  So a small batch leaves large parts alone, part sizes at least double from the newest to
the oldest, and both the parts a reader combines and the times a row is rewritten stay few.  The list of parts is committed
with the version that makes the newest one, so a stopped merge leaves the table as it was.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ..session import materialise
from . import fs
from .versioned import VersionedStore

Merge = Callable[[DataFrame], DataFrame]


class MergeLog(VersionedStore):
    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._made: set[int] = set()

    def parts(self) -> list[tuple[int, int]]:
        """(version, rows that went into it) of every part, oldest first."""
        last = self.latest()
        return [] if last is None else [tuple(p) for p in json.loads(self.note(last))["parts"]]

    def remark(self) -> str:
        """The text given with the latest merge."""
        last = self.latest()
        return "" if last is None else json.loads(self.note(last))["remark"]

    def _union(self, table: str, parts: list[tuple[int, int]]) -> DataFrame | None:
        tables = [self.read(table, version) for version, _ in parts]
        return reduce(DataFrame.unionByName, tables) if tables else None

    def stored(self, table: str) -> DataFrame | None:
        """The rows of all parts of ``table``, to be merged by the reader."""
        return self._union(table, self.parts())

    def append(self, version: int, added: dict[str, tuple[DataFrame, Merge]], others: dict[str, DataFrame] | None = None,
               remark: str = "") -> None:
        """Commit one batch as ``version``: for each table its rows and how rows of several batches merge.

        ``others`` are small tables that belong to this version alone.  Parts that this object wrote and that the new
        part takes in are removed.
        """
        ready = {name: (materialise(rows), merge) for name, (rows, merge) in added.items()}
        kept, size = self.parts(), sum(rows.count() for rows, _ in ready.values())
        taken: list[tuple[int, int]] = []
        while kept and kept[-1][1] <= 2 * size:
            taken.append(kept.pop())
            size += taken[-1][1]
        tables = dict(others or {})
        for name, (rows, merge) in ready.items():
            tables[name] = merge(rows.unionByName(self._union(name, taken))) if taken else rows
        self.commit(version, tables, json.dumps({"parts": [*kept, (version, size)], "remark": remark}))
        for old, _ in taken:
            if old in self._made:
                fs.remove_folder(self.spark, self._folder(old))
        self._made.add(version)
