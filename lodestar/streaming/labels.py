"""Match hand labels to the headlines their annotators saw, while both are still arriving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.merge_log import MergeLog
from .sinks import run_until_done

DAYS = 365
CRAWL = ["news_id", "crawled_at", "headline"]
LABEL = ["news_id", "labeled_at", "annotator", "label"]


def match_labels(labels: DataFrame, crawls: DataFrame) -> DataFrame:
    """``labels`` with crawled_at and headline of the article's latest crawl up to labeled_at; null without one.

    A crawl more than ``DAYS`` days before the label does not count.  Every label row gives one row.
    """
    seen = F.col("crawled_at").between(F.col("labeled_at") - F.make_dt_interval(days=F.lit(DAYS)), F.col("labeled_at"))
    best = (labels.select("news_id", "labeled_at").distinct().join(crawls.select(*CRAWL), "news_id").filter(seen)
            .groupBy("news_id", "labeled_at").agg(F.max(F.struct("crawled_at", "headline")).alias("crawl")))
    return (labels.join(best, ["news_id", "labeled_at"], "left")
            .select(*LABEL, "crawl.crawled_at", "crawl.headline"))


def useful_crawls(crawls: DataFrame, horizon) -> DataFrame:
    """The crawls that a label from ``horizon`` on can match: later ones, and each article's latest up to then."""
    crawls = crawls.dropDuplicates(["news_id", "crawled_at"])
    if horizon is None:
        return crawls
    moment = F.lit(horizon).cast("timestamp_ntz")
    following = F.lead("crawled_at").over(Window.partitionBy("news_id").orderBy("crawled_at"))
    return (crawls.withColumn("_next", following)
            .filter((F.col("crawled_at") >= moment - F.make_dt_interval(days=F.lit(DAYS))) & (F.col("_next").isNull() | (F.col("_next") > moment)))
            .drop("_next"))


def _latest(values: list):
    return max((v for v in values if v is not None), default=None)


def label_match_stream(spark: SparkSession, labels: DataFrame, crawls: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Drain both streams and return (labels with the headline they match, labels without a match).

    Labels come in labeled_at order and crawls in crawled_at order; either stream may run ahead.  A label waits until a
    later crawl shows that no crawl before it is missing.  Its match, or its place in the side table of labels without
    one, is then committed with the state of the micro-batch, so a restart neither loses nor repeats it.  Crawls that no
    later label can match are dropped when stored parts merge.  Labels still waiting at the end are matched for the
    result only.
    """
    log = MergeLog(spark, f"{out_dir}/matches")
    # One stream of both kinds of rows, so that one checkpoint covers them.
    both = (labels.withColumn("label", F.col("label").cast("int")).select(*LABEL, F.lit(None).cast("timestamp_ntz").alias("crawled_at"), F.lit(None).cast("string").alias("headline"))
            .unionByName(crawls.filter("crawled_at IS NOT NULL").select(*CRAWL), allowMissingColumns=True))

    def write(batch: DataFrame, batch_id: int) -> None:
        if (log.latest() or 0) > batch_id:
            return
        batch = batch.persist()
        fresh = batch.filter("crawled_at IS NOT NULL").select(*CRAWL)
        waiting = batch.filter("crawled_at IS NULL").select(*LABEL)
        top = batch.agg(F.max("labeled_at").alias("labels"), F.max("crawled_at").alias("crawls")).first()
        marks = [top["labels"], top["crawls"]]
        stored = log.stored("crawls")
        if log.latest() is not None:
            waiting = waiting.unionByName(log.read("waiting"))
            before = log.read("marks").first()
            marks = [_latest([marks[0], before["labels"]]), _latest([marks[1], before["crawls"]])]
        ready = F.coalesce(F.col("labeled_at") < F.lit(marks[1]).cast("timestamp_ntz"), F.lit(False))
        matched = match_labels(waiting.filter(ready), fresh if stored is None else stored.unionByName(fresh)).persist()
        waiting = waiting.filter(~ready).persist()
        oldest = waiting.agg(F.min("labeled_at")).first()[0]
        horizon = min((m for m in (oldest, marks[0]) if m is not None), default=None)
        log.append(batch_id + 1, {"crawls": (fresh, lambda c: useful_crawls(c, horizon)),
                                  "matched": (matched.filter("crawled_at IS NOT NULL"), lambda m: m),
                                  "unmatched": (matched.filter("crawled_at IS NULL").select(*LABEL), lambda m: m)},
                   {"waiting": waiting, "marks": spark.createDataFrame([tuple(marks)], "labels timestamp_ntz, crawls timestamp_ntz")})
        for frame in (batch, matched, waiting):
            frame.unpersist()

    run_until_done(both.writeStream.foreachBatch(write).option("checkpointLocation", f"{out_dir}/checkpoint"))
    if log.latest() is None:
        empty = spark.createDataFrame([], "news_id BIGINT, labeled_at TIMESTAMP_NTZ, annotator STRING, label INT, "
                                          "crawled_at TIMESTAMP_NTZ, headline STRING")
        return empty, empty.select(*LABEL)
    last = match_labels(log.read("waiting"), log.stored("crawls"))
    return (log.stored("matched").unionByName(last.filter("crawled_at IS NOT NULL")),
            log.stored("unmatched").unionByName(last.filter("crawled_at IS NULL").select(*LABEL)))


# Reference SQL (DuckDB) for the matched labels.
LABEL_MATCH_SQL = r"""
SELECT l.news_id, l.labeled_at, l.annotator, CAST(l.label AS INTEGER) AS label, max(n.crawled_at) AS crawled_at,
       arg_max(struct_pack(h := n.headline), n.crawled_at).h AS headline
FROM headline_labels l JOIN stock_news n ON n.news_id = l.news_id AND n.crawled_at <= l.labeled_at
     AND n.crawled_at >= l.labeled_at - INTERVAL 365 DAY
GROUP BY ALL
"""
