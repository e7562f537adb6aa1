"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text.  The borders between shards are found by
counting exact bytes below probes and refining the probes around each border, so nothing
is sorted or sampled; then every document is dealt out once.  Equal texts share a hash
and therefore a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise
from .cuts import find_cuts, position

SHARDS = 16
# A border may be off by this part of a shard; a longer run of equal texts is never split.
TOLERANCE = 0.0005


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def _size() -> Column:
    return (F.octet_length(_text()) + 1).cast("long")


def shard_borders(rows: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE) -> list[int]:
    """First position of every shard but the first.  ``rows``: (group, position, weight) with a null group."""
    total = rows.agg(F.sum("weight")).first()[0] or 0
    cuts = find_cuts(rows, [(None, total * i / shards) for i in range(1, shards)], tolerance * total / shards)
    return sorted(c.low if c.wanted - c.below <= c.below + c.weight - c.wanted else c.high for c in cuts)


def _shard(place: str, borders: list[int]) -> Column:
    if not borders:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in borders]), lambda b: b <= F.col(place)))


def shard_slots(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Return (doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one; ``slot`` numbers the rows of a shard from 0 without gaps.  The
    law is ``bytes``: shards differ in size by little more than a document or a group of equal texts.
    ``grown_shard`` is null under this law.  Null texts count as empty; repeated rows get slots of their own.
    """
    rows = materialise(docs.select("doc_id", _size().alias("weight"), F.crc32(_text()).alias("text_crc32"),
                                   position(_text()).alias("position"), F.lit(None).cast("string").alias("group")))
    lots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (rows.withColumn("shard", _shard("position", shard_borders(rows, shards)))
              .withColumn("_lot", F.pmod(F.xxhash64("doc_id", "position"), F.lit(lots)).cast("int")))
    # One row for each shard and lot: where its slots begin.
    begins = (placed.groupBy("shard", "_lot").agg(F.count(F.lit(1)).alias("_n"))
              .select(F.col("shard").alias("_s"), F.col("_lot").alias("_l"), F.coalesce(F.sum("_n").over(
                  Window.partitionBy("shard").orderBy("_lot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_begin")))
    within = Window.partitionBy("shard", "_lot").orderBy("position", "doc_id")
    return (placed.withColumn("_at", F.row_number().over(within))
            .join(F.broadcast(begins), (F.col("shard") == F.col("_s")) & (F.col("_lot") == F.col("_l")))
            .select("doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("_begin") + F.col("_at") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with a column ``shard``, dealt out so that each task holds rows of few shards.

    A column of that name is replaced.  A large shard is spread over several tasks.
    """
    rows = materialise(docs.select(_size().alias("weight"), position(_text()).alias("position"),
                                   F.lit(None).cast("string").alias("group")))
    borders = shard_borders(rows, shards)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (docs.withColumn("_place", position(_text())).withColumn("shard", _shard("_place", borders))
            .repartition(tasks, "shard", F.pmod(F.xxhash64("doc_id"), F.lit(max(1, tasks // shards)))).drop("_place"))
