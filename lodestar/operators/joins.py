"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dictionary-style tables (roles, lexicon, stock list, books) are broadcast only
# while they stay under this many rows; above it the join falls back to a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000
ROWS_PER_TASK = 2_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal the ``rows`` rows of ``df`` by ``keys`` to as many tasks as keep each near ``ROWS_PER_TASK`` rows.

    A following aggregation by ``keys`` needs no other shuffle, and its memory does not grow with the table.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-rows // ROWS_PER_TASK)), *keys)


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``limit`` rows, else ``df`` unchanged."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def join_counted_keys(rows: DataFrame, keys: DataFrame, on: list[str], count: str = "n") -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row for each key and in ``count`` how many ``rows`` share it.

    Keys that hold more than a quarter of an average partition are broadcast, so no task gets all rows of a common one.
    There are at most four such keys for each shuffle partition, whatever the data.  Both tables are read twice.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (keys.agg(F.sum(count)).first()[0] or 0) / (4 * parts)
    common = F.broadcast(keys.filter(F.col(count) > share))
    rest = rows.join(common.select(*on), on, "left_anti").join(keys.filter(F.col(count) <= share), on)
    return rows.join(common, on).unionByName(rest)
