"""User sessions over an event stream that may arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros
from ..sources.merge_log import MergeLog
from .sinks import run_until_done

GAP_MINUTES = 30
SCHEMA = "user_id BIGINT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, events BIGINT"


def merge_sessions(sessions: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Join sessions of a user that overlap or lie at most ``gap_minutes`` apart.

    ``sessions``: (user_id, session_start, session_end, events).  Merging merged sessions again changes nothing, and the
    order does not matter, so batches can be merged in any grouping.
    """
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    before = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") > before + F.make_dt_interval(mins=F.lit(gap_minutes)), F.lit(True))
    return (sessions.withColumn("_new", apart.cast("int"))
            .withColumn("_session", F.sum("_new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "_session")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("events").alias("events"))
            .drop("_session"))


def sessions_of(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of the given events alone; events without user or time are ignored.

    Events of a user within one stretch of ``gap_minutes`` always share a session, so they are counted together before
    anything is sorted.  A very active user then has at most one row for each such stretch.
    """
    stretch = F.floor(epoch_micros(F.col("ts")) / (gap_minutes * 60_000_000))
    counted = (events.filter("user_id IS NOT NULL AND ts IS NOT NULL").groupBy("user_id", stretch.alias("_stretch"))
               .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")))
    return merge_sessions(counted.drop("_stretch"), gap_minutes)


def session_stream(spark: SparkSession, stream: DataFrame, out_dir: str, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Drain ``stream`` (user_id, ts) into stored sessions and return (user_id, session_start, session_end, events).

    An event belongs to the session of the user's event before it if it comes at most ``gap_minutes`` later.  Every
    micro-batch adds its own sessions, and those that a late event brings together are joined when parts merge or are
    read.  Nothing is too late.  A micro-batch is committed under its number, so after a stop it counts exactly once.
    """
    log = MergeLog(spark, f"{out_dir}/sessions")

    def write(batch: DataFrame, batch_id: int) -> None:
        if (log.latest() or 0) <= batch_id:
            log.append(batch_id + 1, {"sessions": (sessions_of(batch, gap_minutes), lambda s: merge_sessions(s, gap_minutes))})

    run_until_done(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"))
    stored = log.stored("sessions")
    return spark.createDataFrame([], SCHEMA) if stored is None else merge_sessions(stored, gap_minutes)


# Reference SQL (DuckDB) for the final sessions.
USER_SESSIONS_SQL = r"""
WITH marked AS (
  SELECT user_id, ts, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE
                           THEN 0 ELSE 1 END AS fresh
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT user_id, ts, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
FROM numbered GROUP BY user_id, session
"""
