"""Streaming jobs with state: any order, any micro-batches and a restart give the same rows.  All rows are made up."""

import datetime as dt
import random
from collections import Counter

import duckdb

from lodestar.sources.merge_log import MergeLog
from lodestar.sources.tables import SCHEMAS, stream_table
from lodestar.sources.versioned import VersionedStore
from lodestar.streaming.bursts import burst_alert_stream
from lodestar.streaming.labels import LABEL_MATCH_SQL, label_match_stream
from lodestar.streaming.sessions import USER_SESSIONS_SQL, session_stream

START = dt.datetime(2026, 1, 1)


def _land(spark, name, rows, folder):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)
    return stream_table(spark, folder, name)


def _rows(frame):
    return Counter(tuple(r) for r in frame.collect())


def _reference(sql, spark, **tables):
    base = duckdb.connect()
    for name, rows in tables.items():
        base.register(name, spark.createDataFrame(rows, SCHEMAS[name]).toArrow())
    return Counter(base.execute(sql).fetchall())


def test_merge_log_keeps_few_parts_and_removes_what_it_merged(spark, scratch):
    def total(df):
        return df.groupBy("k").sum("n").withColumnRenamed("sum(n)", "n")

    def batch(first, last):
        return {"t": (spark.range(first, last).selectExpr("CAST(id % 500 AS INT) AS k", "id AS n"), total)}

    log = MergeLog(spark, scratch)
    log.append(1, batch(0, 1000), remark="first")
    for version in range(2, 12):
        log.append(version, batch(1000 + 10 * version, 1010 + 10 * version), remark=str(version))
        assert log.parts()[0] == (1, 1000) and len(log.parts()) <= 5
    assert log.remark() == "11" and log.versions() == [v for v, _ in log.parts()]
    want = Counter()
    for n in [*range(1000), *range(1020, 1120)]:
        want[n % 500] += n
    assert _rows(total(MergeLog(spark, scratch).stored("t"))) == Counter(want.items())
    log.append(12, batch(5000, 6000))
    assert log.parts() == [(12, 2100)]


def test_sessions_merge_whatever_the_order(spark, scratch):
    random.seed(1)
    rows = [(i, START + dt.timedelta(minutes=random.choice([30 * random.randint(0, 60), random.randint(0, 2000)])),
             random.choice([1, 1, 1, 2, 3, None]), "click", 1.0, None) for i in range(120)]
    rows += [(200, None, 1, "click", 1.0, None), *rows[:5]]
    random.shuffle(rows)
    for i in range(0, len(rows), 40):
        stream = _land(spark, "events", rows[i:i + 40], f"{scratch}/in")
        got = session_stream(spark, stream, f"{scratch}/out")
    assert _rows(got) == _reference(USER_SESSIONS_SQL, spark, events=rows)
    assert _rows(session_stream(spark, stream, f"{scratch}/out")) == _rows(got)


def _alerts(rows, codes):
    """All alerts by going through every crawl time of every stock."""
    found = []
    for code in codes:
        own = {(r[0], r[6]) for r in rows if r[1] and r[1].strip().upper().removeprefix("SH") == code}
        previous = None
        for t in sorted({t for _, t in own}):
            day, week = t - dt.timedelta(hours=24), t - dt.timedelta(days=8)
            recent, usual = len({i for i, c in own if day < c <= t}), len({i for i, c in own if week < c <= day})
            if recent >= 5 and 7 * recent >= 3 * usual and (previous is None or t - previous >= dt.timedelta(hours=24)):
                found.append((code, t, recent, usual))
                previous = t
    return Counter(found)


def test_burst_alerts_equal_a_look_at_every_moment(spark, scratch):
    random.seed(2)
    stocks = spark.createDataFrame([(c, "n", "SH", None, dt.date(2000, 1, 1)) for c in ("600000", "600001")], SCHEMAS["listed_stocks"])
    rows = []
    for i in range(300):
        day = random.choice([*range(25), 9, 9, 9, 16, 16, 17])
        crawled = START + dt.timedelta(days=day, hours=random.randint(0, 23), microseconds=random.choice([0, 0, 1]))
        rows.append((random.randint(0, 150), random.choice(["600000", " sh600000", "600001", "999999", None]), "h", "s", "u", None, crawled))
    rows.sort(key=lambda r: r[6])
    for a, b in ((0, 120), (120, 121), (121, 300)):
        stream = _land(spark, "stock_news", rows[a:b], f"{scratch}/in")
        got = burst_alert_stream(spark, stream, stocks, f"{scratch}/out")
    want = _alerts(rows, ["600000", "600001"])
    assert _rows(got) == want and len(want) > 4
    kept = VersionedStore(spark, f"{scratch}/out/alerts").read("crawls")
    assert kept.count() < 150


def test_labels_match_whichever_stream_runs_ahead(spark, scratch):
    random.seed(3)

    def day(most):
        return START + dt.timedelta(days=random.randint(0, most), hours=random.randint(0, 3))

    crawls = {(random.randint(0, 25), day(500)) for _ in range(120)}
    crawls = sorted(((i, "c", random.choice([None, f"h{n}"]), "s", "u", None, at) for n, (i, at) in enumerate(crawls)), key=lambda r: r[6])
    labels = sorted(((random.randint(0, 30), random.choice([-1, 0, 1]), f"a{n}", day(900)) for n in range(100)), key=lambda r: r[3])
    for name, steps in (("labels-first", [(60, 10), (100, 60), (100, 120)]), ("crawls-first", [(5, 80), (50, 120), (100, 120)])):
        done = (0, 0)
        for step in steps:
            given = _land(spark, "headline_labels", labels[done[0]:step[0]], f"{scratch}/{name}/labels")
            seen = _land(spark, "stock_news", crawls[done[1]:step[1]], f"{scratch}/{name}/crawls")
            matched, unmatched = label_match_stream(spark, given, seen, f"{scratch}/{name}/out")
            done = step
        want = _reference(LABEL_MATCH_SQL, spark, headline_labels=labels, stock_news=crawls)
        assert _rows(matched) == want
        assert unmatched.count() == len(labels) - sum(want.values())
        stored = MergeLog(spark, f"{scratch}/{name}/out/matches").stored("crawls").count()
        assert stored < len(crawls) or name == "labels-first"
