"""Deduplication and latest-version selection.

``latest_per_key`` keeps one row per key, the one with the greatest version
column, using a max-of-struct aggregate: partial aggregation collapses versions
map-side, so a key with many versions never gathers all of them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the largest ``version_cols`` (then largest other columns)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c not in version_cols]
    # Versions first so that max() orders by them; the remaining columns only break exact ties.
    packed = F.struct(*[F.col(c) for c in version_cols], *[F.col(c) for c in rest])
    latest = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in list(version_cols) + rest]).select(*df.columns)
