"""Streaming jobs over crawled news read as a stream in crawl order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros, hour_start
from ..functions.codes import clean_code, is_six_digits
from ..functions.text import trim_ws
from ..operators.dedupe import latest_per_key
from ..operators.joins import bounded_broadcast
from ..session import materialise
from ..sources.merge_log import MergeLog
from ..sources.versioned import VersionedStore
from .sinks import run_until_done, versioned_batch_writer

NEWS_COLUMNS = ["news_id", "stock_code", "headline", "source", "url", "published_at", "crawled_at"]


def _with_valid_code(rows: DataFrame, stocks: DataFrame) -> DataFrame:
    codes = stocks.select(F.col("stock_code").alias("_code"), F.lit(True).alias("_listed"))
    cleaned = rows.withColumn("_code", clean_code(F.col("stock_code")))
    return (cleaned.join(bounded_broadcast(codes), "_code", "left")
            .withColumn("_valid", F.coalesce(F.col("_listed"), F.lit(False)) & is_six_digits(F.col("_code")))
            .drop("_listed"))


# ---------------------------------------------------------------- ingest

def _latest_crawls(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*NEWS_COLUMNS), ["news_id"], ["crawled_at"])


def _quarantine_writer(stocks: DataFrame, path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = _with_valid_code(batch, stocks)
        headline = trim_ws(F.col("headline"))
        reason = (F.when(F.col("stock_code").isNull(), "null_code").when(~F.col("_valid"), "invalid_code")
                  .when(F.col("headline").isNull() | (headline == ""), "empty_headline"))
        bad = tagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*NEWS_COLUMNS, "reason")
        bad.write.mode("overwrite").parquet(f"{path}/batch={batch_id:08d}")
    return write


def clean_news_table(latest: DataFrame, stocks: DataFrame) -> DataFrame:
    """Articles whose latest crawl has a valid listed code and a non-empty headline, cleaned."""
    tagged = _with_valid_code(latest, stocks)
    headline = trim_ws(F.col("headline"))
    return (tagged.filter(F.col("_valid") & F.col("headline").isNotNull() & (headline != ""))
            .select("news_id", F.col("_code").alias("stock_code"), headline.alias("headline"), "source", "url",
                    "published_at", "crawled_at"))


def ingest_news_stream(spark: SparkSession, stream: DataFrame, stocks: DataFrame, out_dir: str) -> DataFrame:
    """Drain ``stream`` into the news store, then return the clean table.

    Every micro-batch adds its latest crawl of each article to the store, where a
    later crawl replaces an earlier one as parts merge, and writes its invalid rows
    with a reason to the quarantine.  Progress lives in the checkpoint folders, so the
    job can be stopped and started again any number of times: it resumes after
    the last committed micro-batch and applies each exactly once.
    """
    log = MergeLog(spark, f"{out_dir}/store")
    quarantine = _quarantine_writer(stocks, f"{out_dir}/quarantine")

    def both(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine(batch, batch_id)
        if (log.latest() or 0) <= batch_id:
            log.append(batch_id + 1, {"latest": (_latest_crawls(batch), _latest_crawls)})
        batch.unpersist()

    run_until_done(stream.writeStream.foreachBatch(both).option("checkpointLocation", f"{out_dir}/checkpoint"))
    latest = log.stored("latest")
    if latest is None:
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
            ("news_id", "BIGINT"), ("stock_code", "STRING"), ("headline", "STRING"), ("source", "STRING"),
            ("url", "STRING"), ("published_at", "TIMESTAMP_NTZ"), ("crawled_at", "TIMESTAMP_NTZ")]))
    return clean_news_table(_latest_crawls(latest), stocks)


# ---------------------------------------------------------------- hourly counts


def flag_late(batch: DataFrame, prior_max, lateness_s: int) -> DataFrame:
    """Add ``late``: published more than ``lateness_s`` before the largest publication time
    among rows crawled earlier (earlier micro-batches give ``prior_max``).

    Inside the micro-batch the running maximum is assembled from a prefix maximum
    over crawl hours and a windowed maximum within each hour, so no step orders the
    whole micro-batch in one task.
    """
    rows = (batch.withColumn("_hour", hour_start(F.col("crawled_at")))
            .withColumn("_crawl", epoch_micros(F.col("crawled_at"))))
    hours = rows.groupBy("_hour").agg(F.max("published_at").alias("_hmax"))
    hours = hours.withColumn("_before_hour", F.max("_hmax").over(
        Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))).drop("_hmax")
    within = F.max("published_at").over(Window.partitionBy("_hour").orderBy("_crawl")
                                        .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.join(F.broadcast(hours), "_hour").withColumn("_within", within)
    prior = F.lit(prior_max).cast("timestamp_ntz") if prior_max is not None else F.lit(None).cast("timestamp_ntz")
    before = F.greatest(prior, F.col("_before_hour"), F.col("_within"))
    late = F.coalesce(F.col("published_at") < before - F.expr(f"INTERVAL {lateness_s} SECONDS"), F.lit(False))
    return rows.withColumn("late", late).drop("_hour", "_crawl", "_before_hour", "_within")


def first_arrivals(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The earliest crawl of every article of ``batch`` whose id is not in ``seen`` (news_id)."""
    earliest = batch.groupBy("news_id").agg(F.min(F.struct("crawled_at", *[c for c in NEWS_COLUMNS if c != "crawled_at"]))
                                            .alias("_first")).select("_first.*").select(*NEWS_COLUMNS)
    return earliest if seen is None else earliest.join(seen, "news_id", "left_anti")


def _hourly_merge(store: VersionedStore, lateness_s: int):
    def merge(batch: DataFrame, previous, batch_id: int) -> dict[str, DataFrame]:
        spark = batch.sparkSession
        prior = previous["high_water"].first()["max_published"] if previous is not None else None
        seen = store.read_all("seen")
        flagged = materialise(flag_late(first_arrivals(batch, seen), prior, lateness_s))
        on_time = flagged.filter(~F.col("late"))
        added = on_time.groupBy("stock_code", hour_start(F.col("published_at")).alias("hour")).agg(F.count(F.lit(1)).alias("articles"))
        counts = added if previous is None else previous["counts"].unionByName(added) \
            .groupBy("stock_code", "hour").agg(F.sum("articles").alias("articles"))
        top = flagged.agg(F.max("published_at").alias("m")).first()["m"]
        high = max([v for v in (prior, top) if v is not None], default=None)
        water = spark.createDataFrame([(high,)], "max_published TIMESTAMP_NTZ")
        late = flagged.filter(F.col("late")).select(*NEWS_COLUMNS)
        return {"counts": counts, "high_water": water, "late": late, "seen": flagged.select("news_id")}
    return merge


def hourly_counts_stream(spark: SparkSession, stream: DataFrame, stocks: DataFrame, out_dir: str,
                         lateness_s: int = 6 * 3600) -> DataFrame:
    """Articles per stock and publication hour over a crawl-ordered stream; returns the count table.

    Rows without a publication time or a listed code are ignored.  A news_id
    counts once, at its first arrival: the earliest crawl of the first
    micro-batch that holds it.  A row is late, and goes to the side table instead of the
    counts, when it was published more than ``lateness_s`` before the largest
    publication time among rows crawled before it; the rule is evaluated exactly,
    so the result does not depend on how the stream is cut into micro-batches.
    Counts, the high-water mark and the late rows are committed together as
    the version of the micro-batch, so a restart neither loses nor double counts.
    """
    valid = _with_valid_code(stream, stocks).filter(F.col("_valid") & F.col("published_at").isNotNull()) \
        .withColumn("stock_code", F.col("_code")).select(*NEWS_COLUMNS)
    store = VersionedStore(spark, f"{out_dir}/counts")
    run_until_done(valid.writeStream.outputMode("append")
                   .foreachBatch(versioned_batch_writer(store, _hourly_merge(store, lateness_s), ["counts", "high_water"]))
                   .option("checkpointLocation", f"{out_dir}/checkpoint"))
    table = store.read("counts")
    if table is None:
        return spark.createDataFrame([], "stock_code STRING, hour TIMESTAMP_NTZ, articles BIGINT")
    return table.select("stock_code", "hour", "articles")


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """All rows the hourly count stream set aside as late."""
    return spark.read.parquet(f"{out_dir}/counts/v=*/late")
