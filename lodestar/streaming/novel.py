"""Streaming running totals of role mentions as novel lines are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.roles import line_mentions
from ..sources.versioned import VersionedStore
from .sinks import run_until_done, versioned_batch_writer


def _totals_merge(roles: DataFrame):
    def merge(batch: DataFrame, previous, batch_id: int) -> dict[str, DataFrame]:
        hits = line_mentions(batch, roles)
        added = hits.groupBy("role_id", "book_id").agg(
            F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("lines"), F.max("loaded_at").alias("last_seen"))
        if previous is None:
            return {"totals": added}
        both = previous["totals"].unionByName(added)
        return {"totals": both.groupBy("role_id", "book_id").agg(
            F.sum("mentions").alias("mentions"), F.sum("lines").alias("lines"),
            F.max("last_seen").alias("last_seen"))}
    return merge


def role_mentions_stream(spark: SparkSession, stream: DataFrame, roles: DataFrame, out_dir: str) -> DataFrame:
    """Drain a stream of novel lines, updating per-role mention totals after every micro-batch.

    A line_id counts once, at its first arrival: Spark's streaming deduplication
    keeps the ids seen so far in checkpointed state, so a reloaded line is
    dropped even when it arrives much later.  Each micro-batch adds its mentions
    to the versioned totals table exactly once.
    """
    first = stream.dropDuplicates(["line_id"])
    totals = VersionedStore(spark, f"{out_dir}/totals")
    run_until_done(first.writeStream.outputMode("append")
                   .foreachBatch(versioned_batch_writer(totals, _totals_merge(roles), ["totals"]))
                   .option("checkpointLocation", f"{out_dir}/checkpoint"))
    table = totals.read("totals")
    if table is None:
        return spark.createDataFrame([], "role_id INT, book_id INT, mentions BIGINT, lines BIGINT, "
                                         "last_seen TIMESTAMP_NTZ")
    return table.select(F.col("role_id").cast("int"), F.col("book_id").cast("int"), "mentions", "lines",
                        "last_seen")
