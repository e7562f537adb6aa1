"""Ranking operators that stay distributed.

* ``top_k_per_group`` keeps the first k rows of every group without sending a hot
  group to one task: rows are first ranked inside (group, salt) buckets, and only
  the ``salts * k`` survivors of each group meet in the final window.
* ``global_row_number`` numbers all rows under a total order.  A window without
  ``partitionBy`` would pull every row into one task; instead the rows are range
  partitioned and sorted, each partition counts its rows, and a running sum over
  the (few) partition counts gives every partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise

DEFAULT_SALTS = 16


def _cols(items: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                    k: int, rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    salts: int = DEFAULT_SALTS) -> DataFrame:
    """First ``k`` rows of each group under ``order_cols`` (which must be a total order).

    ``salt_cols`` identify a row inside its group (defaults to every non-group column);
    they spread one group over ``salts`` buckets for the first ranking pass.
    """
    group = list(group_cols)
    order = _cols(order_cols)
    salt_source = list(salt_cols) if salt_cols else [c for c in df.columns if c not in group]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_source), F.lit(salts)))
    local = (salted
             .withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
             .filter(F.col("_local") <= k)
             .drop("_local", "_salt"))
    ranked = local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)


def global_row_number(df: DataFrame, order_cols: Sequence[str | Column], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row under ``order_cols`` (a total order)."""
    spark = df.sparkSession
    order = _cols(order_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: the sizes and the numbered rows must come from one and the same cut.
    tagged = materialise(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id())
                         .withColumn("_mid", F.monotonically_increasing_id()))
    # One row per partition: its size and first id.  The number of partitions bounds it.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_base", F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", "_first", F.coalesce("_base", F.lit(0)).alias("_base"))
    numbered = (tagged.join(F.broadcast(offsets), "_pid")
                .withColumn(name, F.col("_base") + F.col("_mid") - F.col("_first") + F.lit(1))
                .drop("_pid", "_mid", "_first", "_base"))
    return numbered


def group_row_number(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                     name: str = "rank") -> DataFrame:
    """Add ``name`` = 1-based position of each row within its group under ``order_cols`` (a total order there).

    All rows are numbered together, group after group, and every group subtracts its first number, so one large
    group is sorted by many tasks.
    """
    numbered = materialise(global_row_number(df, [*group_cols, *order_cols], "_row"))
    first = numbered.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group_cols]).agg(F.min("_row").alias("_first"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group_cols]
    return numbered.join(first, same).select(*df.columns, (F.col("_row") - F.col("_first") + 1).alias(name))
