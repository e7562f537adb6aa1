import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from lodestar.plans.news import news_ingest
from lodestar.plans.roles import line_mentions
from lodestar.sources.tables import SCHEMAS, read_table, stream_table
from lodestar.streaming.news import hourly_counts_stream, ingest_news_stream, late_rows
from lodestar.streaming.novel import role_mentions_stream


def _same(a, b):
    cols = sorted(a.columns)
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def _land(df, folder, parts):
    """Write ``parts`` (lists of rows) as files whose modification times follow their order.

    Parts already landed by an earlier call are left as they are.
    """
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        final = os.path.join(folder, f"part-{i:04d}.parquet")
        if os.path.exists(final):
            continue
        staging = folder.rstrip("/") + f"-staging-{i:04d}"
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(staging)
        name = next(n for n in os.listdir(staging) if n.endswith(".parquet"))
        os.replace(os.path.join(staging, name), final)
        os.utime(final, (1_700_000_000 + i, 1_700_000_000 + i))


def _news(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["stock_news"])


def _stocks(spark):
    return spark.createDataFrame([("600000", "甲", "SH", None, dt.date(2000, 1, 1)),
                                  ("000001", "乙", "SZ", None, dt.date(2000, 1, 1))], SCHEMAS["listed_stocks"])


def _t(day, hour):
    return dt.datetime(2026, 1, day, hour, 0, 0)


def test_hourly_counts_follow_exact_lateness(spark, scratch):
    # Made-up crawl: rows 4 and 6 are published long before rows crawled earlier.
    rows = [(1, "600000", "h", "s", "u", _t(1, 1), _t(1, 1)), (2, "SH600000", "h", "s", "u", _t(1, 9), _t(1, 9)),
            (3, "000001", "h", "s", "u", _t(1, 10), _t(1, 10)), (4, "000001", "h", "s", "u", _t(1, 2), _t(1, 11)),
            (5, "000001", "h", "s", "u", _t(1, 5), _t(1, 12)), (6, "600000", "h", "s", "u", _t(1, 1), _t(2, 9)),
            (2, "600000", "h2", "s", "u", _t(1, 9), _t(2, 10)), (7, "999999", "h", "s", "u", _t(1, 9), _t(2, 11)),
            (8, "600000", "h", "s", "u", None, _t(2, 12))]
    template = _news(spark, rows)
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _land(template, landing, [rows[:3]])
    hourly_counts_stream(spark, stream_table(spark, landing, "stock_news"), _stocks(spark), out)
    _land(template, landing, [rows[:3], rows[3:6], rows[6:]])
    got = hourly_counts_stream(spark, stream_table(spark, landing, "stock_news"), _stocks(spark), out)
    counts = {(r["stock_code"], r["hour"].hour, r["articles"]) for r in got.collect()}
    # Row 4 is 8h behind row 3 (late); row 5 is 5h behind (kept); row 6 is a day behind (late).
    assert counts == {("600000", 1, 1), ("600000", 9, 1), ("000001", 10, 1), ("000001", 5, 1)}
    assert sorted(r["news_id"] for r in late_rows(spark, out).collect()) == [4, 6]


def test_ingest_stream_equals_batch_ingest(spark, data_dir, scratch):
    news = read_table(spark, os.path.join(data_dir, "odd"), "stock_news")
    stocks = read_table(spark, os.path.join(data_dir, "odd"), "listed_stocks")
    rows = news.orderBy("crawled_at").collect()
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    cut = len(rows) // 3
    _land(news, landing, [rows[:cut]])
    ingest_news_stream(spark, stream_table(spark, landing, "stock_news"), stocks, out)
    _land(news, landing, [rows[:cut], rows[cut:2 * cut], rows[2 * cut:]])
    got = ingest_news_stream(spark, stream_table(spark, landing, "stock_news"), stocks, out)
    want = news_ingest(news, stocks)[0].drop("crawls")
    assert _same(got, want)


def test_role_mention_stream_equals_batch_totals(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    lines = read_table(spark, base, "novel_lines")
    roles = read_table(spark, base, "role_names")
    rows = lines.orderBy("loaded_at").collect()
    landing = os.path.join(scratch, "landing")
    half = len(rows) // 2
    # Replay the first half again at the end: reloaded lines must not count twice.
    _land(lines, landing, [rows[:half], rows[half:], rows[:100]])
    got = role_mentions_stream(spark, stream_table(spark, landing, "novel_lines"), roles, os.path.join(scratch, "o"))
    m = line_mentions(lines, roles)
    want = m.groupBy("role_id", "book_id").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("lines"),
                                               F.max("loaded_at").alias("last_seen"))
    assert _same(got, want)


def test_first_arrival_is_the_earliest_crawl(spark):
    from datetime import datetime

    from lodestar.sources.tables import SCHEMAS
    from lodestar.streaming.news import first_arrivals

    # Made-up articles: 1 is crawled twice in one micro-batch, 2 was seen before.
    rows = [(i, "600000", "h", "s", "u", datetime(2026, 1, 1, 0), datetime(2026, 1, 1, hour)) for i, hour in ((1, 9), (1, 5), (2, 6))]
    batch = spark.createDataFrame(rows, SCHEMAS["stock_news"])
    seen = spark.createDataFrame([(2,)], "news_id long")
    assert [(r.news_id, r.crawled_at.hour) for r in first_arrivals(batch, seen).collect()] == [(1, 5)]
