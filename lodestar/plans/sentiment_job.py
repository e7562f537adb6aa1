"""End-to-end news sentiment: raw crawls and hand labels to a report for each stock.

Every stage writes a folder of its own: clean news and quarantine, segmented headlines, the model with its held-out
accuracy, and one sentiment for each article.  A stopped job resumes after the last completed stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import naive_bayes as nb
from ..operators.joins import bounded_broadcast
from ..session import work_dir
from ..sources import fs
from ..sources.tables import read_table
from .headline_learning import LABELS
from .network_job import stage
from .news import latest_crawl, news_ingest, with_words


def run_news_sentiment(spark: SparkSession, news: DataFrame, stocks: DataFrame, labels: DataFrame, lexicon: DataFrame,
                       out_dir: str) -> DataFrame:
    """Run (or resume) every stage and return the report: one row for each listed stock with a clean article.

    An article's sentiment is its latest hand label; without one, naive Bayes predicts it (0 if there is nothing to
    learn from).  Labelled articles whose id is a multiple of five measure the model and do not train it.
    """
    good, bad = news_ingest(news, stocks)
    stage(spark, f"{out_dir}/quarantine", lambda: bad)
    clean = stage(spark, f"{out_dir}/news", lambda: good)
    texts = latest_crawl(news, ["headline"]).filter(F.col("headline").isNotNull())
    headlines = stage(spark, f"{out_dir}/headlines", lambda: with_words(texts, lexicon).select(F.col("news_id").alias("doc_id"), "words"))
    given = (labels.filter(F.col("label").isin(*LABELS)).groupBy(F.col("news_id").alias("doc_id"))
             .agg(F.max(F.struct("labeled_at", "label"))["label"].cast("int").alias("label")))
    postings = headlines.select("doc_id", F.explode("words").alias("term")).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    labelled = headlines.select("doc_id").join(given, "doc_id")
    held = F.col("doc_id") % 5 == 0

    # The priors are the last part of a model to be written.
    if not fs.exists(spark, f"{out_dir}/model/priors/_SUCCESS"):
        training = labelled.filter(~held)
        nb.train(training, postings.join(training.select("doc_id"), "doc_id")).save(f"{out_dir}/model")
    model = nb.NaiveBayesModel.load(spark, f"{out_dir}/model")

    def predict(docs: DataFrame) -> DataFrame:
        return nb.predict(model, docs, postings) if model.classes else docs.select("doc_id", F.lit(0).alias("prediction"))

    stage(spark, f"{out_dir}/accuracy", lambda: predict(labelled.filter(held)).join(labelled, "doc_id").agg(
        F.count(F.lit(1)).alias("held_out"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")))

    def sentiments() -> DataFrame:
        articles = clean.select(F.col("news_id").alias("doc_id"), "stock_code").join(given, "doc_id", "left")
        predicted = predict(articles.filter(F.col("label").isNull()))
        return articles.join(predicted, "doc_id", "left").select(
            F.col("doc_id").alias("news_id"), "stock_code", F.coalesce("label", "prediction").alias("sentiment"),
            F.col("label").isNotNull().alias("by_hand"))

    scored = stage(spark, f"{out_dir}/sentiments", sentiments)
    report = scored.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("articles"), F.count_if("by_hand").alias("hand_labelled"),
        *[F.count_if(F.col("sentiment") == value).alias(name) for name, value in [("positive", 1), ("neutral", 0), ("negative", -1)]])
    return (report.join(bounded_broadcast(stocks.select("stock_code", "short_name", "industry")), "stock_code")
            .select("stock_code", "short_name", "industry", "articles", "hand_labelled", "positive", "neutral", "negative"))


def news_sentiment_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw crawled news and hand labels to a sentiment report per stock, every stage written."""
    tables = (read_table(spark, base_dir, name) for name in ("stock_news", "listed_stocks", "headline_labels", "lexicon"))
    return run_news_sentiment(spark, *tables, out_dir or work_dir(spark, "news_sentiment_job"))
