"""Alerts for stocks that suddenly get far more articles than usual."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros
from ..sources.versioned import VersionedStore
from .news import _with_valid_code
from .sinks import run_until_done, versioned_batch_writer

DAY = 86_400_000_000  # microseconds
WEEK_END = 8 * DAY
FEWEST = 5
ALERT = "stock_code string, at long, recent long, week long"


def article_counts(crawls: DataFrame) -> DataFrame:
    """(stock_code, at, recent, week) for every time ``at`` at which an article of the stock was crawled.

    ``crawls``: distinct (stock_code, news_id, at) with times in microseconds.  ``recent`` counts the articles crawled
    in the 24 hours up to ``at``, ``week`` those of the seven days before.  A crawl counts from one moment to another,
    or until the same article's next crawl takes over, so the counts are running totals of these changes.  Totals are
    taken by day first: no task orders all crawls of a busy stock.
    """
    following = F.lead("at").over(Window.partitionBy("stock_code", "news_id").orderBy("at"))
    rows = crawls.withColumn("_next", following)
    zero, one = F.lit(0), F.lit(1)

    def change(at, recent, week, crawled):
        return F.struct(at.alias("at"), recent.alias("recent"), week.alias("week"), crawled.alias("crawled"))

    at = F.col("at")
    changes = rows.select("stock_code", F.inline(F.array(
        change(at, one, zero, one), change(F.least(at + DAY, F.col("_next")), -one, zero, zero),
        change(at + DAY, zero, one, zero), change(F.least(at + WEEK_END, F.col("_next") + DAY), zero, -one, zero))))
    summed = (changes.groupBy("stock_code", "at").agg(F.sum("recent").alias("recent"), F.sum("week").alias("week"), F.max("crawled").alias("crawled"))
              .withColumn("_day", F.floor(at / DAY)))
    earlier = Window.partitionBy("stock_code").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (summed.groupBy("stock_code", "_day").agg(F.sum("recent").alias("_r"), F.sum("week").alias("_w"))
            .select("stock_code", "_day", *[F.coalesce(F.sum(c).over(earlier), zero).alias(c) for c in ("_r", "_w")]))
    within = Window.partitionBy("stock_code", "_day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (summed.withColumn("recent", F.sum("recent").over(within)).withColumn("week", F.sum("week").over(within))
            .filter("crawled = 1").join(days, ["stock_code", "_day"])
            .select("stock_code", "at", (F.col("recent") + F.col("_r")).alias("recent"), (F.col("week") + F.col("_w")).alias("week")))


def spaced_alerts(bursts: DataFrame, last: DataFrame) -> DataFrame:
    """The first of ``bursts`` of each stock and then each next one at least a day after the alert before.

    ``last``: (stock_code, at) of earlier alerts.  Rows stream through in order; only the last alert is remembered.
    """

    def run(batches) -> Iterator[pa.RecordBatch]:
        stock, previous = None, 0
        for batch in batches:
            chosen = []
            for i, (code, at, old) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("stock_code", "at", "old")))):
                if code != stock or old or at >= previous + DAY:
                    stock, previous = code, at
                    if not old:
                        chosen.append(i)
            yield batch.take(pa.array(chosen, pa.int64())).select(["stock_code", "at", "recent", "week"])

    earlier = last.select("stock_code", "at", F.lit(0).cast("long").alias("recent"), F.lit(0).cast("long").alias("week"), F.lit(True).alias("old"))
    return (earlier.unionByName(bursts.withColumn("old", F.lit(False))).repartition("stock_code")
            .sortWithinPartitions("stock_code", "at").mapInArrow(run, ALERT))


def new_alerts(crawls: DataFrame, last: DataFrame, since: int, until: int | None) -> DataFrame:
    """Alerts at crawl times from ``since`` up to ``until`` (no end if None)."""
    counts = article_counts(crawls).filter((F.col("at") >= since) & ((F.col("at") < until) if until is not None else F.lit(True)))
    return spaced_alerts(counts.filter((F.col("recent") >= FEWEST) & (7 * F.col("recent") >= 3 * F.col("week"))), last)


def _merge(batch: DataFrame, previous: dict[str, DataFrame] | None, batch_id: int) -> dict[str, DataFrame]:
    spark = batch.sparkSession
    crawls = batch.select("stock_code", "news_id", epoch_micros(F.col("crawled_at")).alias("at"))
    settled, last = 0, spark.createDataFrame([], "stock_code string, at long")
    if previous is not None:
        crawls, last = crawls.unionByName(previous["crawls"]), previous["last"]
        settled = previous["settled"].first()["at"]
    crawls = crawls.distinct().persist()
    # Rows of the newest moment may still arrive, so that moment is judged with the next batch.
    newest = crawls.agg(F.max("at")).first()[0] or settled
    alerts = new_alerts(crawls, last, settled, newest).persist()
    latest = last.unionByName(alerts.select("stock_code", "at")).groupBy("stock_code").agg(F.max("at").alias("at"))
    return {"crawls": crawls.filter(F.col("at") > newest - WEEK_END), "alerts": alerts,
            "last": latest.filter(F.col("at") > newest - DAY), "settled": spark.createDataFrame([(newest,)], "at long")}


def burst_alert_stream(spark: SparkSession, stream: DataFrame, stocks: DataFrame, out_dir: str) -> DataFrame:
    """Drain a crawl-ordered news stream and return all alerts so far: (stock_code, alerted_at, recent, week).

    At every time one of its articles is crawled, a stock raises an alert if at least ``FEWEST`` articles came within
    24 hours and that is at least three times the daily mean of the seven days before.  Then it stays quiet for a day.
    Only rows with a listed code count.  The state holds the crawls of the last eight days and the alerts of the last
    day, whatever the length of the stream.  It is committed with the alerts of each micro-batch, so a restart neither
    loses nor repeats one.
    """
    valid = _with_valid_code(stream, stocks).filter("_valid").select(F.col("_code").alias("stock_code"), "news_id", "crawled_at")
    store = VersionedStore(spark, f"{out_dir}/alerts")
    run_until_done(valid.writeStream.foreachBatch(versioned_batch_writer(store, _merge, ["crawls", "last", "settled"]))
                   .option("checkpointLocation", f"{out_dir}/checkpoint"))
    if store.latest() is None:
        return spark.createDataFrame([], "stock_code STRING, alerted_at TIMESTAMP_NTZ, recent BIGINT, week BIGINT")
    # What the newest moment gives so far; it is judged again if the stream goes on.
    open_alerts = new_alerts(store.read("crawls"), store.read("last"), store.read("settled").first()["at"], None)
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = start + F.make_dt_interval(days=F.floor(F.col("at") / DAY).cast("int"), secs=(F.col("at") % DAY / F.lit(1_000_000).cast("decimal(8,0)")).cast("decimal(18,6)"))
    return store.read_all("alerts").unionByName(open_alerts).select("stock_code", at.alias("alerted_at"), "recent", "week")
