"""Crawled stock news: cleaning, segmentation, sentiment and coverage reports.

An article is a ``news_id``; the crawler may fetch it several times, and the row
with the latest ``crawled_at`` is the article.  Stock codes are cleaned (trim,
drop one leading SH/SZ/BJ in any case) and valid only as a listed six-digit code.
Headlines are segmented by forward maximum matching against the lexicon (see
``operators.segmentation``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import epoch_micros, hour_start
from ..functions.codes import clean_code, is_six_digits
from ..functions.text import trim_ws, WS_RUN
from ..operators import graph
from ..operators import naive_bayes as nb
from ..operators.dedupe import latest_per_key
from ..operators.joins import bounded_broadcast
from ..operators.ranking import global_row_number, top_k_per_group
from ..operators.segmentation import segment
from ..operators.text_stats import tfidf
from ..session import materialise, work_dir
from ..sources.tables import read_table

NEWS_COLUMNS = ["news_id", "stock_code", "headline", "source", "url", "published_at", "crawled_at"]


# ---------------------------------------------------------------- articles

def raw_news(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_news")


def latest_crawl(news: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per news_id: its latest crawl (copies of a crawl are identical).

    ``columns`` names the columns a job needs besides news_id and crawled_at.  The
    latest row is picked by one aggregate over a struct of the carried columns, which
    the optimizer cannot prune afterwards, so naming them keeps unused columns (the
    long urls, say) out of the scan and the shuffle.
    """
    if columns is not None:
        news = news.select("news_id", "crawled_at", *[c for c in columns if c not in ("news_id", "crawled_at")])
    return latest_per_key(news, ["news_id"], ["crawled_at"])


def listed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listed_stocks")


def with_listed_code(articles: DataFrame, stocks: DataFrame, how: str = "inner") -> DataFrame:
    """Replace stock_code by its cleaned form and attach the stock-list columns.

    ``how="inner"`` keeps only articles with a valid listed code; ``"left"`` keeps
    all and leaves the stock columns null for invalid codes.
    """
    stock_cols = stocks.select(F.col("stock_code").alias("_code"), "short_name", "exchange", "industry")
    cleaned = articles.withColumn("_code", clean_code(F.col("stock_code")))
    cleaned = cleaned.withColumn("_code", F.when(is_six_digits(F.col("_code")), F.col("_code")))
    joined = cleaned.join(bounded_broadcast(stock_cols), "_code", how)
    valid = F.col("short_name").isNotNull() if how != "inner" else F.lit(True)
    return joined.withColumn("stock_code", F.when(valid, F.col("_code"))).drop("_code")


def clean_articles(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Latest crawl of each article whose cleaned code is a listed stock.

    ``columns``: the news columns the job needs (stock_code is always kept).
    """
    wanted = None if columns is None else ["stock_code", *[c for c in columns if c != "stock_code"]]
    return with_listed_code(latest_crawl(raw_news(spark, base_dir), wanted), listed(spark, base_dir))


# ---------------------------------------------------------------- lexicon

def lexicon_words(lexicon: DataFrame) -> DataFrame:
    """(word, is_stop, is_positive, is_negative): every trimmed, non-empty word once."""
    return (lexicon.select(trim_ws(F.col("word")).alias("word"), "polarity", "is_stop").filter(F.col("word") != "")
            .groupBy("word").agg(*[F.coalesce(F.bool_or(flag), F.lit(False)).alias(name) for name, flag in [
                ("is_stop", F.col("is_stop")), ("is_positive", F.col("polarity") == 1),
                ("is_negative", F.col("polarity") == -1)]]))


def with_words(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment headlines and score them by the lexicon.

    Adds ``tokens``, ``words`` (tokens without stop words), the counts ``positive`` and ``negative``, their
    difference ``score`` and its sign ``label``.  A null headline has no tokens and scores 0.
    """
    found = segment(articles, "news_id", "headline", lexicon_words(lexicon), ["is_stop", "is_positive", "is_negative"])

    def count(name: str) -> Column:
        return F.size(F.filter("tokens", lambda t: F.array_contains(name, t))).alias(name[3:])

    return (found.select(*articles.columns, "tokens", count("is_positive"), count("is_negative"),
                         F.filter("tokens", lambda t: ~F.array_contains("is_stop", t)).alias("words"))
            .withColumn("score", F.col("positive") - F.col("negative"))
            .withColumn("label", F.signum("score").cast("int")))


def segmented(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest crawl of every article with a non-null headline, with its words and lexicon score."""
    articles = latest_crawl(raw_news(spark, base_dir), ["headline"]).filter(F.col("headline").isNotNull())
    return with_words(articles, read_table(spark, base_dir, "lexicon"))


# ---------------------------------------------------------------- segmentation jobs

def headline_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every article's headline as forward-maximum-matching tokens."""
    seg = segmented(spark, base_dir)
    return seg.filter(F.size("tokens") > 0).select("news_id", "tokens")


def headline_lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of positive and negative lexicon words per headline, their difference and its sign."""
    return segmented(spark, base_dir).select("news_id", "positive", "negative", "score", "label")


def headline_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every non-stop word in every headline, articles being the documents."""
    # Segmenting is the costly step and the tokens are read three times (article count,
    # document frequencies, postings): write them once.
    seg = materialise(segmented(spark, base_dir).select("news_id", F.col("words").alias("tokens")))
    n_articles = seg.count()
    postings = (seg.select("news_id", F.explode("tokens").alias("word"))
                .groupBy("news_id", "word").agg(F.count(F.lit(1)).alias("tf")))
    scored = tfidf(postings, n_articles, term="word")
    return scored.select("news_id", "word", F.col("tf").cast("int"), F.col("score").alias("weight"))


def headline_top_words(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent headline words, excluding stop words, numbers and single characters."""
    occ = segmented(spark, base_dir).select("news_id", F.explode("words").alias("word"))
    occ = occ.filter((F.length("word") > 1) & ~F.col("word").rlike("^[0-9]+$"))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("news_id").alias("articles"))
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int"))


def training_labels(labels: DataFrame, articles: DataFrame) -> DataFrame:
    """(news_id, label, agreement) per labelled existing article: latest label, unanimity flag."""
    known = articles.select("news_id").distinct()
    per_article = labels.groupBy("news_id").agg(
        F.max(F.struct("labeled_at", "label")).alias("_last"),
        F.countDistinct("label").alias("_values"))
    return (per_article.join(known, "news_id")
            .select("news_id", F.col("_last.label").cast("int").alias("label"),
                    (F.col("_values") == 1).alias("agreement")))


def headline_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled examples: consolidated label, unanimity flag and non-stop tokens per article."""
    articles = latest_crawl(raw_news(spark, base_dir), ["headline"])
    labels = training_labels(read_table(spark, base_dir, "headline_labels"), articles)
    examples = labels.join(articles.select("news_id", "headline"), "news_id")
    return (with_words(examples.withColumnRenamed("label", "given"), read_table(spark, base_dir, "lexicon"))
            .select("news_id", F.col("given").alias("label"), "agreement", F.col("words").alias("tokens")))


def polar_words(examples: DataFrame) -> DataFrame:
    """(word, label, with_label, articles, chi2): how strongly each word signals each label, by chi-square.

    ``examples``: (label, words).  A word counts once for each example; labels it never occurs with are listed too.
    """
    # One row for each label.
    sizes = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    counts = (examples.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
              .agg(F.count(F.lit(1)).alias("articles"),
                   *[F.count_if(F.col("label") == c).alias(f"_{i}") for i, c in enumerate(sizes)]))
    each = F.array(*[F.struct(F.lit(c).cast("int").alias("label"), F.lit(n).cast("double").alias("size"), F.col(f"_{i}").alias("with_label"))
                     for i, (c, n) in enumerate(sizes.items())]) if sizes else \
        F.array().cast("array<struct<label:int,size:double,with_label:bigint>>")
    a, found, size = F.col("with_label"), F.col("articles"), F.col("size")
    # a*d - b*c, written with the margins.
    difference = a * float(total) - found * size
    divisor = found * (total - found) * size * (total - size)
    return (counts.select("word", "articles", F.explode(each).alias("_e")).select("word", "articles", "_e.*")
            .select("word", "label", "with_label", "articles",
                    F.when(divisor == 0, 0.0).otherwise(total * difference * difference / F.nullif(divisor, F.lit(0.0))).alias("chi2")))


def headline_polar_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square of every headline word for every hand label, to pick features and extend the polarity lexicon."""
    labels = (read_table(spark, base_dir, "headline_labels").filter(F.col("label").isNotNull())
              .groupBy("news_id").agg(F.max(F.struct("labeled_at", "label"))["label"].cast("int").alias("given")))
    examples = segmented(spark, base_dir).join(labels, "news_id").select(F.col("given").alias("label"), "words")
    return polar_words(materialise(examples))


def headline_sentiment_bayes(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             holdout_mod: int = 5) -> DataFrame:
    """Naive Bayes sentiment for every unlabelled article.

    Labelled articles with news_id % holdout_mod == 0 are held out; the held-out
    accuracy and per-class counts are written as a report and the model is saved
    under ``out_dir`` for scoring later batches.
    """
    target = out_dir or work_dir(spark, "headline_sentiment_bayes")
    # Tokens feed training, the held-out check and scoring: segment once.
    seg = materialise(segmented(spark, base_dir).select("news_id", F.col("words").alias("tokens")))
    labels_raw = read_table(spark, base_dir, "headline_labels")
    labels = labels_raw.groupBy("news_id").agg(F.max(F.struct("labeled_at", "label")).alias("_l")) \
        .select("news_id", F.col("_l.label").cast("int").alias("label"))
    labelled = seg.join(labels, "news_id")
    postings = (seg.select(F.col("news_id").alias("doc_id"), F.explode("tokens").alias("term"))
                .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    train_docs = labelled.filter(F.col("news_id") % holdout_mod != 0).select(F.col("news_id").alias("doc_id"), "label")
    held = labelled.filter(F.col("news_id") % holdout_mod == 0).select(F.col("news_id").alias("doc_id"), "label")
    model = nb.train(train_docs, postings.join(train_docs.select("doc_id"), "doc_id"))
    model.save(f"{target}/model")
    checked = nb.predict(model, held, postings).join(held, "doc_id")
    report = checked.agg(F.count(F.lit(1)).alias("held_out"),
                         F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"))
    report = report.withColumn("accuracy", F.col("correct") / F.col("held_out"))
    report.coalesce(1).write.mode("overwrite").json(f"{target}/holdout_report")
    unlabelled = seg.join(labels_raw.select("news_id").distinct(), "news_id", "left_anti") \
        .select(F.col("news_id").alias("doc_id"))
    predicted = nb.predict(model, unlabelled, postings)
    predicted.groupBy("prediction").count().coalesce(1).write.mode("overwrite").json(f"{target}/class_counts")
    return predicted.select(F.col("doc_id").alias("news_id"), F.col("prediction").alias("label"))


# ---------------------------------------------------------------- coverage and sentiment reports

def _scored_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    articles = clean_articles(spark, base_dir, ["headline", "published_at"])
    return with_words(articles, read_table(spark, base_dir, "lexicon"))


def daily_stock_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles, mean lexicon score and share of positive articles per stock and day."""
    scored = _scored_clean(spark, base_dir).filter(F.col("headline").isNotNull() & F.col("published_at").isNotNull())
    daily = scored.groupBy("stock_code", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") > 0).cast("double")).alias("positive_share"))
    return daily


def weekly_momentum(daily: DataFrame, days: int = 7) -> DataFrame:
    """Rolling ``days``-day mean score per stock and its change against the ``days`` before.

    ``daily``: (stock_code, day, articles, score_sum).  Means are per article over
    the calendar days [day - days + 1, day] and [day - 2 * days + 1, day - days];
    a window without articles has a null mean.  After the daily aggregation a
    stock has at most one row per calendar day, so its window partition is
    bounded by the calendar, however many articles the stock has.
    """
    t = F.datediff("day", F.lit("1970-01-01").cast("date"))
    cur = Window.partitionBy("stock_code").orderBy(t).rangeBetween(-(days - 1), 0)
    prev = Window.partitionBy("stock_code").orderBy(t).rangeBetween(-(2 * days - 1), -days)
    rolled = daily.select(
        "stock_code", "day", "articles",
        (F.sum("score_sum").over(cur) / F.sum("articles").over(cur)).alias("mean_7d"),
        (F.sum("score_sum").over(prev) / F.sum("articles").over(prev)).alias("prev_mean_7d"))
    return rolled.withColumn("change", F.col("mean_7d") - F.col("prev_mean_7d"))


def stock_sentiment_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day rolling mean of lexicon sentiment per stock, with the change against the week before.

    Articles as in the daily sentiment report (latest crawl, listed code, headline
    and publication time present); days are calendar dates of publication.
    """
    scored = _scored_clean(spark, base_dir).filter(F.col("headline").isNotNull() & F.col("published_at").isNotNull())
    daily = scored.groupBy("stock_code", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.sum("score").cast("long").alias("score_sum"))
    return weekly_momentum(daily)


def industry_news_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stocks covered, articles and mean score per industry and month."""
    scored = _scored_clean(spark, base_dir).filter(F.col("published_at").isNotNull())
    month = F.trunc(F.to_date("published_at"), "month")
    return scored.groupBy("industry", month.alias("month")).agg(
        F.countDistinct("stock_code").alias("stocks"), F.count(F.lit(1)).alias("articles"),
        F.avg("score").alias("mean_score"))


def negative_news_alerts(spark: SparkSession, base_dir: str, threshold: int = -2, min_articles: int = 3) -> DataFrame:
    """Stock-days with at least ``min_articles`` strongly negative (score <= threshold) headlines."""
    scored = _scored_clean(spark, base_dir).filter(F.col("published_at").isNotNull())
    daily = scored.groupBy("stock_code", "short_name", F.to_date("published_at").alias("day")).agg(
        F.sum((F.col("score") <= threshold).cast("long")).alias("negative_articles"),
        F.count(F.lit(1)).alias("articles"), F.min("score").cast("int").alias("worst_score"))
    return daily.filter(F.col("negative_articles") >= min_articles) \
        .select("stock_code", "short_name", "day", "negative_articles", "articles", "worst_score")


def exchange_daily_news(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles and distinct stocks per exchange (from the stock list) and day."""
    articles = clean_articles(spark, base_dir, ["published_at"]).filter(F.col("published_at").isNotNull())
    return articles.groupBy("exchange", F.to_date("published_at").alias("day")).agg(
        F.count(F.lit(1)).alias("articles"), F.countDistinct("stock_code").alias("stocks"))


def stock_mention_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct articles per listed stock, ranked by coverage (ties by code)."""
    articles = clean_articles(spark, base_dir, [])
    counts = articles.groupBy("stock_code", "short_name").agg(F.count(F.lit(1)).alias("articles"))
    ranked = global_row_number(counts, [F.desc("articles"), F.asc("stock_code")], "rank")
    return ranked.select("stock_code", "short_name", "articles", F.col("rank").cast("int"))


def news_trending_stocks(spark: SparkSession, base_dir: str, hours: int = 6, k: int = 10) -> DataFrame:
    """Top k stocks by articles in every ``hours``-long window starting on a whole hour."""
    articles = clean_articles(spark, base_dir, ["published_at"]).filter(F.col("published_at").isNotNull())
    hour = hour_start(F.col("published_at"))
    shifted = articles.select("stock_code", hour.alias("_hour"),
                              F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_back"))
    windows = shifted.select("stock_code", (F.col("_hour") - F.make_dt_interval(F.lit(0), F.col("_back"))).alias("window_start"))
    counts = windows.groupBy("window_start", "stock_code").agg(F.count(F.lit(1)).alias("articles"))
    top = top_k_per_group(counts, ["window_start"], [F.desc("articles"), F.asc("stock_code")], k,
                          salt_cols=["stock_code"])
    return top.select(F.col("window_start").cast("timestamp_ntz"), "stock_code", "articles",
                      F.col("rank").cast("int"))


def news_stratified_sample(spark: SparkSession, base_dir: str, per_stock: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``per_stock`` articles per stock, uniformly at random and repeatable by ``seed``.

    Each article gets a pseudo-random priority from a seeded hash of its id; the
    smallest priorities of each stock form a uniform sample without replacement,
    independent of partitioning, so reruns pick the same rows.
    """
    articles = clean_articles(spark, base_dir, ["headline"])
    keyed = articles.select("stock_code", "news_id", "headline",
                            F.xxhash64(F.lit(seed), F.col("news_id")).alias("_priority"))
    picked = top_k_per_group(keyed, ["stock_code"], [F.asc("_priority"), F.asc("news_id")], per_stock,
                             salt_cols=["news_id"])
    return picked.select("stock_code", "news_id", "headline")


def stock_comention_pairs(spark: SparkSession, base_dir: str, min_articles: int = 2) -> DataFrame:
    """Pairs of listed companies whose short names both occur in one headline.

    Every substring of a headline whose length equals some short-name length is
    looked up in the (broadcast, bounded) name table, which finds overlapping and
    nested names exactly and keeps the work linear in headline length.
    """
    stocks = listed(spark, base_dir).select("stock_code", trim_ws(F.col("short_name")).alias("name")) \
        .filter(F.col("name") != "")
    lengths = sorted(r["l"] for r in stocks.select(F.length("name").alias("l")).distinct().collect())
    articles = latest_crawl(raw_news(spark, base_dir), ["headline"]).filter(F.col("headline").isNotNull()) \
        .select("news_id", "headline")
    pieces = [F.expr(f"CASE WHEN length(headline) >= {size} THEN transform(sequence(1, length(headline) - {size} + 1),"
                     f" i -> substring(headline, i, {size})) ELSE array() END") for size in lengths]
    if not pieces:
        return spark.createDataFrame([], "code_a STRING, code_b STRING, articles BIGINT")
    subs = articles.select("news_id", F.explode(F.array_distinct(F.flatten(F.array(*pieces)))).alias("name"))
    named = subs.join(bounded_broadcast(stocks), "name").select("news_id", "stock_code").distinct()
    a, b = named.alias("a"), named.alias("b")
    pairs = (a.join(b, (F.col("a.news_id") == F.col("b.news_id")) & (F.col("a.stock_code") < F.col("b.stock_code")))
             .select(F.col("a.stock_code").alias("code_a"), F.col("b.stock_code").alias("code_b")))
    counts = pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("articles"))
    return counts.filter(F.col("articles") >= min_articles)


def news_global_sort(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """All dated articles numbered by (published_at, news_id), written as range-ordered files."""
    target = out_dir or work_dir(spark, "news_global_sort")
    articles = latest_crawl(raw_news(spark, base_dir), ["published_at", "stock_code"]) \
        .filter(F.col("published_at").isNotNull()).select("news_id", "published_at", "stock_code")
    numbered = global_row_number(articles, [F.asc("published_at"), F.asc("news_id")], "seq")
    numbered.select("seq", "news_id", "published_at", "stock_code").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("seq", "news_id", "published_at", "stock_code")


# ---------------------------------------------------------------- data quality and history

def _valid_code_flag(news: DataFrame, stocks: DataFrame) -> DataFrame:
    codes = stocks.select(F.col("stock_code").alias("_code"), F.lit(True).alias("_listed"))
    cleaned = news.withColumn("_code", clean_code(F.col("stock_code")))
    return (cleaned.join(bounded_broadcast(codes), "_code", "left")
            .withColumn("valid_code", F.coalesce(F.col("_listed"), F.lit(False)) & is_six_digits(F.col("_code")))
            .drop("_listed"))


def news_source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source: rows, articles, repeats, updated articles, missing fields, bad codes, late crawls."""
    news = _valid_code_flag(raw_news(spark, base_dir), listed(spark, base_dir))
    blank_headline = F.col("headline").isNull() | (trim_ws(F.col("headline")) == "")
    late = F.col("crawled_at") > F.col("published_at") + F.expr("INTERVAL 24 HOURS")
    per_row = news.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("news_id").alias("articles"),
        F.sum(blank_headline.cast("long")).alias("null_headline"),
        F.sum((~F.col("valid_code")).cast("long")).alias("bad_code"),
        F.sum(F.col("published_at").isNull().cast("long")).alias("no_time"),
        F.sum(F.coalesce(late, F.lit(False)).cast("long")).alias("late"))
    crawls = news.select("source", "news_id", "crawled_at").distinct()
    per_article = crawls.groupBy("source", "news_id").agg(F.count(F.lit(1)).alias("_crawls"))
    history = per_article.groupBy("source").agg(
        F.sum("_crawls").alias("_distinct_crawls"), F.sum((F.col("_crawls") >= 2).cast("long")).alias("updated"))
    out = per_row.join(history, "source")
    return out.select("source", "rows", "articles", (F.col("rows") - F.col("_distinct_crawls")).alias("repeats"),
                      "updated", "null_headline", "bad_code", "no_time", "late")


def publication_delay_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after publication articles are first crawled, per source and month."""
    news = raw_news(spark, base_dir)
    per_article = news.groupBy("news_id").agg(
        F.min(F.struct("crawled_at", "source", "published_at")).alias("_first"),
        F.min(F.when(F.col("published_at").isNotNull(), F.struct("crawled_at", "published_at"))).alias("_dated"))
    art = per_article.select(
        "news_id", F.col("_first.crawled_at").alias("first_crawl"), F.col("_first.source").alias("source"),
        F.coalesce(F.col("_first.published_at"), F.col("_dated.published_at")).alias("published_at"))
    art = art.filter(F.col("published_at").isNotNull())
    delay = (epoch_micros(F.col("first_crawl")) - epoch_micros(F.col("published_at"))) / F.lit(1_000_000)
    art = art.withColumn("delay", delay)
    return art.groupBy("source", F.trunc(F.to_date("published_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("articles"), F.avg("delay").alias("mean_delay_s"),
        F.max("delay").cast("long").alias("max_delay_s"),
        F.avg((F.col("delay") > 86400).cast("double")).alias("late_share"))


def label_agreement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotator: labels given, orphans, contested labels and the label mix."""
    labels = read_table(spark, base_dir, "headline_labels")
    known = raw_news(spark, base_dir).select("news_id").distinct().withColumn("_known", F.lit(True))
    contested = (labels.groupBy("news_id").agg(F.countDistinct("label").alias("_v"))
                 .filter(F.col("_v") >= 2).select("news_id", F.lit(True).alias("_contested")))
    tagged = labels.join(known, "news_id", "left").join(contested, "news_id", "left")
    return tagged.groupBy("annotator").agg(
        F.count(F.lit(1)).alias("labels"),
        F.sum(F.col("_known").isNull().cast("long")).alias("orphan"),
        F.sum(F.col("_contested").isNotNull().cast("long")).alias("contested"),
        F.sum((F.col("label") == 1).cast("long")).alias("positive"),
        F.sum((F.col("label") == 0).cast("long")).alias("neutral"),
        F.sum((F.col("label") == -1).cast("long")).alias("negative"),
        F.sum((~F.col("label").isin(1, 0, -1)).cast("long")).alias("other"))


def snapshot_as_of(news: DataFrame, as_of: str) -> DataFrame:
    """The news table as it stood at ``as_of``: latest crawl per article among earlier crawls."""
    return latest_crawl(news.filter(F.col("crawled_at") <= F.lit(as_of).cast("timestamp_ntz")))


def news_snapshot_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-04-01 00:00:00") -> DataFrame:
    """Reconstruct the news table at a past moment."""
    return snapshot_as_of(raw_news(spark, base_dir), as_of).select(*NEWS_COLUMNS)


def news_ingest(news: DataFrame, stocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw crawls into (clean articles, quarantined articles with a reason)."""
    crawls = news.select("news_id", "crawled_at").distinct().groupBy("news_id").agg(
        F.count(F.lit(1)).cast("int").alias("crawls"))
    latest = latest_crawl(news).join(crawls, "news_id")
    flagged = _valid_code_flag(latest, stocks)
    headline = trim_ws(F.col("headline"))
    flagged = flagged.withColumn("headline_clean", F.when(headline != "", headline))
    flagged = flagged.withColumn("reason", F.when(F.col("stock_code").isNull(), "null_code")
                                 .when(~F.col("valid_code"), "invalid_code")
                                 .when(F.col("headline_clean").isNull(), "empty_headline"))
    good = flagged.filter(F.col("reason").isNull()).select(
        "news_id", F.col("_code").alias("stock_code"), F.col("headline_clean").alias("headline"), "source", "url",
        "published_at", "crawled_at", "crawls")
    bad = flagged.filter(F.col("reason").isNotNull()).select(*NEWS_COLUMNS, "crawls", "reason")
    return good, bad


def write_news_ingest(spark: SparkSession, news: DataFrame, stocks: DataFrame, out_dir: str) -> DataFrame:
    """Write clean articles partitioned by publication month plus the quarantine; reruns overwrite."""
    good, bad = news_ingest(news, stocks)
    month = F.date_format(F.col("published_at"), "yyyy-MM")
    (good.withColumn("pub_month", F.coalesce(month, F.lit("unknown")))
     .write.mode("overwrite").partitionBy("pub_month").parquet(f"{out_dir}/news"))
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/news")
    return written.select("news_id", "stock_code", "headline", "source", "url", "published_at", "crawled_at",
                          "crawls")


def stock_news_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load crawls, clean codes and headlines, keep each article's latest crawl, quarantine the rest."""
    target = out_dir or work_dir(spark, "stock_news_ingest")
    return write_news_ingest(spark, raw_news(spark, base_dir), listed(spark, base_dir), target)


def topic_clusters(words: DataFrame, k: int = 12, seed: int = 11, top_words: int = 5) -> DataFrame:
    """Group articles (news_id, words) into ``k`` topics; returns (news_id, topic, topic_words).

    Every word gets a vector from the words it stands beside (Word2Vec), an article the mean of its words' vectors, and
    k-means groups the articles by direction.  Single characters and numbers say nothing about a topic and are left out,
    as are articles without other words.  ``topic_words`` are those most typical of the topic: frequent there, and more
    so than elsewhere.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Normalizer, Word2Vec

    telling = F.filter("words", lambda w: (F.length(w) > 1) & ~w.rlike(r"^[0-9.%]+$"))
    # Training reads the words many times.
    told = materialise(words.select("news_id", telling.alias("words")).filter(F.size("words") > 0))
    if told.isEmpty():
        return told.sparkSession.createDataFrame([], "news_id BIGINT, topic INT, topic_words ARRAY<STRING>")
    vectors = Pipeline(stages=[
        Word2Vec(inputCol="words", outputCol="mean", vectorSize=32, minCount=1, maxIter=3, numPartitions=8, seed=seed),
        Normalizer(inputCol="mean", outputCol="features")]).fit(told).transform(told).select("news_id", "words", "features")
    vectors = materialise(vectors)
    assigned = materialise(KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed).fit(vectors).transform(vectors)
                           .select("news_id", "words", F.col("topic").cast("int")))
    counts = assigned.select("topic", F.explode("words").alias("word")).groupBy("topic", "word").agg(F.count(F.lit(1)).alias("n"))
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("_all"))
    sizes = F.broadcast(counts.groupBy("topic").agg(F.sum("n").alias("_size")))  # one row for each topic
    typical = F.round(F.col("n") * F.log(F.col("n") / F.col("_all") / F.col("_size")) + F.col("n") * F.log(F.lit(float(told.count()))), 6)
    scored = counts.join(everywhere, "word").join(sizes, "topic").select("topic", "word", typical.alias("weight"))
    top = top_k_per_group(scored, ["topic"], [F.desc("weight"), F.asc("word")], top_words, salt_cols=["word"])
    summary = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("_w")) \
        .select("topic", F.transform("_w", lambda x: x["word"]).alias("topic_words"))
    return assigned.join(F.broadcast(summary), "topic").select("news_id", "topic", "topic_words")


def headline_topic_clusters(spark: SparkSession, base_dir: str, k: int = 12) -> DataFrame:
    """The topic of every article, by the words of its headline."""
    return topic_clusters(segmented(spark, base_dir).select("news_id", "words"), k)


def trigram_sets(articles: DataFrame) -> DataFrame:
    """(text, shingles): each distinct white-space-free headline with its set of 3-character substrings."""
    text = F.regexp_replace(F.col("headline"), WS_RUN, "")
    texts = articles.select(text.alias("text")).filter(F.length("text") >= 3).distinct()
    grams = F.expr("array_distinct(transform(sequence(1, length(text) - 2), i -> substring(text, i, 3)))")
    return texts.select("text", grams.alias("shingles"))


def near_duplicate_texts(sets: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 6) -> DataFrame:
    """(text_a, text_b, similarity): distinct texts with exact Jaccard >= threshold, text_a < text_b.

    MinHash signatures (``bands * rows`` seeded hashes, minimum over the shingles)
    are cut into bands; texts sharing a band are candidates, found by an equi-join
    on the band's hash, and every candidate is verified exactly.  A pair with
    similarity s is missed with probability (1 - s**rows)**bands, about 0.2% at 0.8.
    Texts travel as 64-bit hashes; only those of candidate pairs are looked up again.
    """
    sets = sets.withColumn("id", F.xxhash64("text"))
    # Exploded from an array of one, the shingles are built once for a text and not once for every hash.
    built = sets.select("id", F.explode(F.array("shingles")).alias("shingles"))
    keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(b, F.transform(
        F.sequence(b * rows, b * rows + (rows - 1)),
        lambda i: F.array_min(F.transform("shingles", lambda g: F.xxhash64(i, g))))))
    # Both sides of the band join read the keys: 160 bytes a text, written once.
    keyed = materialise(built.select("id", keys.alias("keys"))).select("id", F.explode("keys").alias("key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    candidates = materialise(a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")))
                             .select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct())
    paired = candidates.select(F.explode(F.array("id_a", "id_b")).alias("id")).distinct()
    texts = materialise(sets.join(paired, "id", "left_semi"))
    sa = texts.select(F.col("id").alias("id_a"), F.col("text").alias("a"), F.col("shingles").alias("sa"))
    sb = texts.select(F.col("id").alias("id_b"), F.col("text").alias("b"), F.col("shingles").alias("sb"))
    verified = candidates.join(sa, "id_a").join(sb, "id_b").select(
        F.least("a", "b").alias("text_a"), F.greatest("a", "b").alias("text_b"),
        (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
    return verified.filter(F.col("similarity") >= threshold)


def headline_owners(articles: DataFrame) -> DataFrame:
    """(news_id, text): headlines without white space that are long enough to compare."""
    return articles.select("news_id", F.regexp_replace(F.col("headline"), WS_RUN, "").alias("text")) \
        .filter(F.length("text") >= 3)


def headline_near_duplicates(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of different articles whose headlines have trigram Jaccard similarity >= threshold.

    Articles with the same white-space-free headline pair with similarity 1;
    pairs of different texts come from ``near_duplicate_texts`` and expand to
    every pair of their articles.
    """
    articles = materialise(latest_crawl(raw_news(spark, base_dir), ["headline"]).filter(F.col("headline").isNotNull()))
    owners = headline_owners(articles)
    a, b = owners.alias("a"), owners.alias("b")
    same = (a.join(b, (F.col("a.text") == F.col("b.text")) & (F.col("a.news_id") < F.col("b.news_id")))
            .select(F.col("a.news_id").alias("news_a"), F.col("b.news_id").alias("news_b"),
                    F.lit(1.0).alias("similarity")))
    close = near_duplicate_texts(trigram_sets(articles), threshold)
    ia = owners.select(F.col("text").alias("text_a"), F.col("news_id").alias("id_a"))
    ib = owners.select(F.col("text").alias("text_b"), F.col("news_id").alias("id_b"))
    expanded = close.join(ia, "text_a").join(ib, "text_b").select(
        F.least("id_a", "id_b").alias("news_a"), F.greatest("id_a", "id_b").alias("news_b"), "similarity")
    return same.unionByName(expanded)


def duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """(news_id, cluster, size): connected groups of near-duplicate pairs (news_a, news_b).

    The cluster is labelled by its smallest news_id, which is the group's
    representative.  Components are found by distributed label propagation with
    pointer jumping, so a large group never gathers in one task.
    """
    labels = graph.connected_components(pairs.select(F.col("news_a").alias("src"), F.col("news_b").alias("dst")))
    sized = labels.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("label")))
    return sized.select(F.col("id").alias("news_id"), F.col("label").alias("cluster"), "size")


def headline_duplicate_clusters(spark: SparkSession, base_dir: str, threshold: float = 0.8) -> DataFrame:
    """Groups of articles linked by near-duplicate headlines, each with its representative.

    Articles are linked as in ``headline_near_duplicates``; every article with at least
    one near duplicate gets one row.  Keeping only rows with news_id = cluster gives
    one article per group for a de-duplicated labelling queue.  Articles with the same
    headline are linked to the first of them, not to each other.
    """
    articles = materialise(latest_crawl(raw_news(spark, base_dir), ["headline"]).filter(F.col("headline").isNotNull()))
    owners = headline_owners(articles)
    first = materialise(owners.groupBy("text").agg(F.min("news_id").alias("first")))
    same = owners.join(first, "text").filter("news_id <> first").select(F.col("first").alias("news_a"),
                                                                        F.col("news_id").alias("news_b"))
    close = (near_duplicate_texts(trigram_sets(articles), threshold)
             .join(first.select(F.col("text").alias("text_a"), F.col("first").alias("news_a")), "text_a")
             .join(first.select(F.col("text").alias("text_b"), F.col("first").alias("news_b")), "text_b"))
    return duplicate_clusters(same.unionByName(close.select("news_a", "news_b")))


# Reference SQL (DuckDB) for the news table as of 2026-04-01.
SNAPSHOT_SQL = r"""
SELECT news_id, arg_max(stock_code, crawled_at) AS stock_code, arg_max(headline, crawled_at) AS headline,
       arg_max(source, crawled_at) AS source, arg_max(url, crawled_at) AS url,
       arg_max(published_at, crawled_at) AS published_at, max(crawled_at) AS crawled_at
FROM stock_news WHERE crawled_at <= TIMESTAMP '2026-04-01 00:00:00' GROUP BY news_id
"""

# Reference SQL for the per-annotator label report.
LABEL_REPORT_SQL = r"""
WITH contested AS (SELECT news_id FROM headline_labels GROUP BY news_id HAVING count(DISTINCT label) >= 2),
known AS (SELECT DISTINCT news_id FROM stock_news)
SELECT annotator, count(*) AS labels,
       count(*) FILTER (l.news_id NOT IN (SELECT news_id FROM known)) AS orphan,
       count(*) FILTER (l.news_id IN (SELECT news_id FROM contested)) AS contested,
       count(*) FILTER (label = 1) AS positive, count(*) FILTER (label = 0) AS neutral,
       count(*) FILTER (label = -1) AS negative, count(*) FILTER (label NOT IN (1, 0, -1)) AS other
FROM headline_labels l GROUP BY annotator
"""

# Reference SQL for articles per listed stock, ranked by coverage.
STOCK_COVERAGE_SQL = r"""
WITH latest AS (SELECT news_id, arg_max(stock_code, crawled_at) AS code FROM stock_news GROUP BY news_id),
clean AS (SELECT news_id, regexp_replace(regexp_replace(code, '^\s+|\s+$', '', 'g'), '^(?i:SH|SZ|BJ)', '') AS code
          FROM latest)
SELECT stock_code, short_name, count(*) AS articles,
       CAST(row_number() OVER (ORDER BY count(*) DESC, stock_code) AS INT) AS rank
FROM clean JOIN listed_stocks ON clean.code = listed_stocks.stock_code
WHERE regexp_full_match(clean.code, '[0-9]{6}') GROUP BY stock_code, short_name
"""

# Shared pieces of the reference SQL below: the latest crawl of every article and
# the cleaned code (white space trimmed, one leading SH, SZ or BJ dropped, any case).
_WS = r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_LATEST_CTE = """latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY news_id ORDER BY crawled_at DESC) AS rn
                             FROM stock_news) WHERE rn = 1)"""


def _trim_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^{_WS}+', ''), '{_WS}+$', '')"


def _clean_code_sql(expr: str) -> str:
    return f"regexp_replace({_trim_sql(expr)}, '^(?i)(sh|sz|bj)', '')"


# Reference SQL for the clean news table of the ingest job.
NEWS_INGEST_SQL = f"""
WITH {_LATEST_CTE},
crawls AS (SELECT news_id, count(DISTINCT crawled_at) AS crawls FROM stock_news GROUP BY news_id),
clean AS (SELECT news_id, {_clean_code_sql('stock_code')} AS code, nullif({_trim_sql('headline')}, '') AS h,
                 source, url, published_at, crawled_at FROM latest)
SELECT news_id, code AS stock_code, h AS headline, source, url, published_at, crawled_at, CAST(crawls AS INT) AS crawls
FROM clean JOIN crawls USING (news_id)
WHERE regexp_full_match(code, '[0-9]{{6}}') AND code IN (SELECT stock_code FROM listed_stocks) AND h IS NOT NULL
"""

# Reference SQL for articles per exchange and day.
EXCHANGE_DAILY_SQL = f"""
WITH {_LATEST_CTE}
SELECT s.exchange, CAST(l.published_at AS DATE) AS day, count(*) AS articles, count(DISTINCT s.stock_code) AS stocks
FROM latest l JOIN listed_stocks s ON {_clean_code_sql('l.stock_code')} = s.stock_code
WHERE l.published_at IS NOT NULL GROUP BY ALL
"""

# Reference SQL for the per-source data-quality report.
SOURCE_QUALITY_SQL = f"""
WITH r AS (SELECT *, {_clean_code_sql('stock_code')} AS code FROM stock_news),
upd AS (SELECT source, count(*) FILTER (WHERE k >= 2) AS updated
        FROM (SELECT source, news_id, count(DISTINCT crawled_at) AS k FROM stock_news GROUP BY ALL) GROUP BY source)
SELECT source, count(*) AS rows, count(DISTINCT news_id) AS articles,
       count(*) - count(DISTINCT (news_id, crawled_at)) AS repeats, any_value(upd.updated) AS updated,
       count(*) FILTER (WHERE headline IS NULL OR {_trim_sql('headline')} = '') AS null_headline,
       count(*) FILTER (WHERE stock_code IS NULL OR NOT regexp_full_match(coalesce(code, ''), '[0-9]{{6}}')
                        OR code NOT IN (SELECT stock_code FROM listed_stocks)) AS bad_code,
       count(*) FILTER (WHERE published_at IS NULL) AS no_time,
       count(*) FILTER (WHERE crawled_at > published_at + INTERVAL 24 HOUR) AS late
FROM r JOIN upd USING (source) GROUP BY source
"""

# Reference SQL for publication-to-first-crawl delays per source and month.
PUBLICATION_DELAY_SQL = """
WITH first AS (SELECT news_id, min(crawled_at) AS fc, arg_min(source, crawled_at) AS src,
                      arg_min(published_at, crawled_at) AS p0 FROM stock_news GROUP BY news_id),
dated AS (SELECT news_id, arg_min(published_at, crawled_at) AS p1 FROM stock_news
          WHERE published_at IS NOT NULL GROUP BY news_id),
d AS (SELECT src, CAST(date_trunc('month', coalesce(p0, p1)) AS DATE) AS month,
             epoch(fc) - epoch(coalesce(p0, p1)) AS delay
      FROM first LEFT JOIN dated USING (news_id) WHERE coalesce(p0, p1) IS NOT NULL)
SELECT src AS source, month, count(*) AS articles, avg(delay) AS mean_delay_s, CAST(max(delay) AS BIGINT) AS max_delay_s,
       avg(CASE WHEN delay > 86400 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY ALL
"""

# Reference SQL for the top ten stocks of every six-hour window starting on a whole hour.
TRENDING_STOCKS_SQL = f"""
WITH {_LATEST_CTE},
v AS (SELECT {_clean_code_sql('l.stock_code')} AS code, published_at FROM latest l
      WHERE published_at IS NOT NULL AND {_clean_code_sql('l.stock_code')} IN (SELECT stock_code FROM listed_stocks)),
w AS (SELECT date_trunc('hour', published_at) - to_hours(k) AS window_start, code FROM v, range(6) r(k)),
c AS (SELECT window_start, code, count(*) AS articles FROM w GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY articles DESC, code) AS rk FROM c)
SELECT window_start, code AS stock_code, articles, CAST(rk AS INT) AS rank FROM r WHERE rk <= 10
"""

# Reference SQL for the total order of dated articles.
GLOBAL_SORT_SQL = f"""
WITH {_LATEST_CTE}
SELECT row_number() OVER (ORDER BY published_at, news_id) AS seq, news_id, published_at, stock_code
FROM latest WHERE published_at IS NOT NULL
"""
