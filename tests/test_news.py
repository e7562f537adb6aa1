import itertools
import random
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from lodestar.plans import news as N
from lodestar.session import checkpoint_dir
from lodestar.sources.tables import SCHEMAS


def _lexicon(spark):
    rows = [("利好", 1, False, "sentiment"), ("大涨", 1, False, "sentiment"), ("亏损 ", -1, False, "sentiment"),
            ("的", None, True, "stop"), ("公司", None, False, "general"), ("公司公告", None, False, "general")]
    return spark.createDataFrame(rows, SCHEMAS["lexicon"])


def test_segmentation_law_and_sentiment(spark):
    # Made-up headlines.
    heads = ["【公司公告】利好，ABC大涨5.2%", "公司的 亏损 亏损", "   ", "Ｘ公司"]
    df = spark.createDataFrame([(i, h) for i, h in enumerate(heads)], "news_id long, headline string")
    rows = N.with_words(df, _lexicon(spark)).orderBy("news_id").collect()
    assert rows[0]["tokens"] == ["公司公告", "利好", "abc", "大涨", "5", "2"]
    assert (rows[0]["positive"], rows[0]["negative"], rows[0]["score"], rows[0]["label"]) == (2, 0, 2, 1)
    assert rows[1]["tokens"] == ["公司", "的", "亏损", "亏损"] and rows[1]["label"] == -1
    assert rows[2]["tokens"] == []
    assert rows[3]["tokens"] == ["Ｘ", "公司"]
    assert rows[1]["words"] == ["公司", "亏损", "亏损"]


def _jaccard(a, b):
    sa = {a[i:i + 3] for i in range(len(a) - 2)}
    sb = {b[i:i + 3] for i in range(len(b) - 2)}
    return len(sa & sb) / len(sa | sb)


def test_near_duplicate_texts_are_exact_and_complete(spark):
    # Made-up headline texts: families of small edits plus unrelated ones.
    base = ["甲公司发布年度业绩预告净利润大幅增长", "乙集团签订重大合同金额超过十亿元人民币", "丙科技股东减持计划实施完毕公告"]
    texts = set()
    for b in base:
        texts.add(b)
        texts.add(b + "了")
        texts.add(b[:-1])
        texts.add("新" + b)
        texts.add(b.replace("公", "母"))
    texts |= {"完全不同的一条新闻标题内容", "短"}
    df = spark.createDataFrame([(t,) for t in texts], "headline string")
    got = {(r["text_a"], r["text_b"]): r["similarity"]
           for r in N.near_duplicate_texts(N.trigram_sets(df)).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(t for t in texts if len(t) >= 3), 2):
        s = _jaccard(a, b)
        if s >= 0.8:
            want[(a, b)] = s
    assert set(got) <= set(want)
    assert len(got) >= 0.9 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_latest_crawl_and_ingest_quarantine(spark):
    stocks = spark.createDataFrame([("600000", "甲", "SH", None, None), ("000001", "乙", "SZ", "银行", None)],
                                   SCHEMAS["listed_stocks"])
    t = "2026-01-01 0{}:00:00"
    rows = [(1, "SH600000", " 旧标题 ", "s", "u", t.format(1), t.format(2)),
            (1, "sh600000", " 新标题 ", "s", "u", t.format(1), t.format(3)),
            (1, "sh600000", " 新标题 ", "s", "u", t.format(1), t.format(3)),
            (2, "999999", "标题", "s", "u", None, t.format(2)),
            (3, " 000001", "  ", "s", "u", None, t.format(2)),
            (4, None, "x", "s", "u", None, t.format(2))]
    df = spark.createDataFrame(rows, "news_id long, stock_code string, headline string, source string, url string, "
                                     "published_at string, crawled_at string")
    df = df.withColumn("published_at", F.col("published_at").cast("timestamp_ntz")) \
        .withColumn("crawled_at", F.col("crawled_at").cast("timestamp_ntz"))
    good, bad = N.news_ingest(df, stocks)
    g = good.collect()
    assert [(r["news_id"], r["stock_code"], r["headline"], r["crawls"]) for r in g] == [(1, "600000", "新标题", 2)]
    assert {(r["news_id"], r["reason"]) for r in bad.collect()} == {
        (2, "invalid_code"), (3, "empty_headline"), (4, "null_code")}


def test_weekly_momentum_matches_day_by_day_sums(spark):
    import datetime as dt

    from lodestar.plans.news import weekly_momentum

    day = dt.date(2026, 1, 1)
    # (stock, day offset, articles, score sum): gaps, a lone day and a stock with one row.
    rows = [("600000", 0, 2, 3), ("600000", 1, 1, -1), ("600000", 6, 3, 0), ("600000", 7, 1, 4),
            ("600000", 13, 2, -2), ("600000", 30, 1, 1), ("000001", 3, 4, -4)]
    daily = spark.createDataFrame([(s, day + dt.timedelta(days=o), a, t) for s, o, a, t in rows],
                                  "stock_code string, day date, articles long, score_sum long")
    got = {(r["stock_code"], r["day"]): (r["mean_7d"], r["prev_mean_7d"], r["change"])
           for r in weekly_momentum(daily).collect()}

    def mean(stock, lo, hi):
        picked = [(a, t) for s, o, a, t in rows if s == stock and lo <= o <= hi]
        n = sum(a for a, _ in picked)
        return sum(t for _, t in picked) / n if n else None

    assert len(got) == len(rows)
    for s, o, _, _ in rows:
        cur, prev = mean(s, o - 6, o), mean(s, o - 13, o - 7)
        want = (cur, prev, None if prev is None else cur - prev)
        for g, w in zip(got[(s, day + dt.timedelta(days=o))], want):
            assert g == w if w is None else g == pytest.approx(w)


def test_duplicate_clusters_match_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (5, 20), (20, 7), (3, 1)]
    df = spark.createDataFrame([(a, b, 0.9) for a, b in pairs], "news_a long, news_b long, similarity double")
    got = {r["news_id"]: (r["cluster"], r["size"]) for r in N.duplicate_clusters(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in parent:
        members.setdefault(find(v), []).append(v)
    want = {v: (root, len(vs)) for root, vs in members.items() for v in vs}
    assert got == want


def test_duplicate_groups_equal_the_groups_of_all_pairs(spark, data_dir, scratch):
    news = spark.read.parquet(f"{data_dir}/odd/stock_news.parquet")
    # Made-up copies: the same headline under new ids, and headlines with one more character.
    same = news.filter("news_id % 3 = 0").withColumn("news_id", F.expr("news_id + 10000000"))
    near = (news.filter("news_id % 3 < 2").withColumn("news_id", F.expr("news_id + 20000000"))
            .withColumn("headline", F.concat("headline", F.lit("!"))))
    news.unionByName(same).unionByName(near).write.parquet(f"{scratch}/stock_news.parquet")
    want = {tuple(r) for r in N.duplicate_clusters(N.headline_near_duplicates(spark, scratch)).collect()}
    got = N.headline_duplicate_clusters(spark, scratch).collect()
    assert len(got) == len(want) > 50 and {tuple(r) for r in got} == want


def test_times_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from lodestar.plans import news

    base = f"{data_dir}/sf0.001"
    found = []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([sorted(map(str, job(spark, base).collect())) for job in (news.publication_delay_stats, news.news_trending_stocks)])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1]


def test_polar_words_match_the_contingency_table(spark):
    # Made-up examples.
    examples = [(1, ["涨", "涨", "股"]), (1, ["涨"]), (-1, ["跌", "股"]), (0, ["股"]), (0, []), (-1, ["跌", "涨"])]
    got = {(r["word"], r["label"]): r for r in
           N.polar_words(spark.createDataFrame(examples, "label int, words array<string>")).collect()}
    assert len(got) == 9
    for (word, label), row in got.items():
        a = sum(word in w for c, w in examples if c == label)
        b = sum(word in w for c, w in examples if c != label)
        c = sum(word not in w for k, w in examples if k == label)
        d = len(examples) - a - b - c
        want = len(examples) * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d))
        assert (row["with_label"], row["articles"]) == (a, a + b)
        assert row["chi2"] == pytest.approx(want)
    empty = spark.createDataFrame([], "label int, words array<string>")
    assert N.polar_words(empty).collect() == []


def test_near_duplicate_search_writes_little_for_a_text(spark):
    random.seed(3)
    # Made-up headlines without meaning.
    heads = ["".join(chr(0x4E00 + random.randrange(5000)) for _ in range(30)) for _ in range(2000)]
    articles = spark.createDataFrame(list(enumerate(heads + [heads[0] + "X"])), "news_id long, headline string")
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    written = lambda: sum(f.stat().st_size for f in folder.rglob("part-*"))
    before = written()
    assert N.near_duplicate_texts(N.trigram_sets(articles)).count() == 1
    assert 0 < written() - before < 400 * len(heads)
