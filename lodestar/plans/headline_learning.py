"""Improve headline sentiment: find words that the lexicon lacks, and compare scoring methods on hand labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..operators import naive_bayes as nb
from ..operators.joins import bounded_broadcast
from ..session import materialise
from ..sources.tables import read_table
from .news import latest_crawl, raw_news, segmented

LABELS = (-1, 0, 1)


def _entropy(n: Column) -> Column:
    """Entropy (natural logarithm) of the shares that the counts ``n`` of a group have."""
    return F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)


def new_words(texts: DataFrame, lexicon: DataFrame, longest: int = 4, min_count: int = 5, min_cohesion: float = 1.0,
              min_entropy: float = 1.0) -> DataFrame:
    """(word, n, cohesion, left_entropy, right_entropy): strings of Han characters in ``text`` that behave like words.

    Cohesion is the smallest logarithm, over all ways to split the string in two, of how much more often the parts
    meet than by chance.  The entropies measure how freely the characters before and after vary; the border of a run
    of Han characters counts as one more character.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"\p{IsHan}+"), 0)).alias("run"))
    starts = runs.select("run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("at"))
    sized = starts.select("run", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("at") + 1))).alias("size"))
    # Strings are counted with their neighbours before anything else, so frequent ones cost no more than rare ones.
    strings = materialise(sized.select(
        F.substring("run", F.col("at"), F.col("size")).alias("word"), "size",
        F.when(F.col("at") > 1, F.substring("run", F.col("at") - 1, F.lit(1))).otherwise("").alias("before"),
        F.substring("run", F.col("at") + F.col("size"), F.lit(1)).alias("after"))
        .groupBy("word", "size", "before", "after").agg(F.count(F.lit(1)).alias("n")))
    # One total for each length.
    totals = strings.groupBy("size").agg(F.sum("n").alias("total"))
    shares = materialise(strings.groupBy("word", "size").agg(F.sum("n").alias("n")).join(F.broadcast(totals), "size")
                         .select("word", "size", "n", F.log(F.col("n") / F.col("total")).alias("p")))
    split = (shares.filter((F.col("size") > 1) & (F.col("n") >= min_count))
             .select("word", "n", "p", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
             .select("word", "n", "p", F.substring("word", F.lit(1), F.col("cut")).alias("head"),
                     F.substring("word", F.col("cut") + 1, F.col("size")).alias("tail")))
    parts = (split.join(shares.select(F.col("word").alias("head"), F.col("p").alias("p_head")), "head")
             .join(shares.select(F.col("word").alias("tail"), F.col("p").alias("p_tail")), "tail"))
    firm = (parts.groupBy("word", "n").agg(F.min(F.col("p") - F.col("p_head") - F.col("p_tail")).alias("cohesion"))
            .filter(F.col("cohesion") >= min_cohesion)
            .join(bounded_broadcast(lexicon.select(trim_ws(F.col("word")).alias("word")).distinct()), "word", "left_anti"))

    def freedom(side: str) -> DataFrame:
        return (strings.filter("size > 1").groupBy("word", side).agg(F.sum("n").alias("n"))
                .groupBy("word").agg(_entropy(F.col("n")).alias(side)).filter(F.col(side) >= min_entropy))

    return (firm.join(freedom("before"), "word").join(freedom("after"), "word")
            .select("word", "n", "cohesion", F.col("before").alias("left_entropy"), F.col("after").alias("right_entropy")))


def lexicon_new_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that headlines use and the lexicon lacks."""
    texts = latest_crawl(raw_news(spark, base_dir), ["headline"]).select(F.col("headline").alias("text"))
    return new_words(texts, read_table(spark, base_dir, "lexicon"))


def cross_validate(examples: DataFrame, folds: int = 5) -> DataFrame:
    """(actual, predicted) of every example (news_id, words, actual), by naive Bayes trained on the other folds."""
    docs = examples.select(F.col("news_id").alias("doc_id"), F.col("actual").alias("label"))
    postings = (examples.select(F.col("news_id").alias("doc_id"), F.explode("words").alias("term"))
                .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf")))
    result = None
    for fold in range(folds):
        held = F.pmod("doc_id", F.lit(folds)) == fold
        tested = docs.filter(held)
        model = nb.train(docs.filter(~held), postings.filter(~held))
        predicted = (nb.predict(model, tested, postings.filter(held)) if model.classes
                     else tested.select("doc_id", F.lit(0).alias("prediction")))
        part = tested.join(predicted, "doc_id").select(F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
        result = part if result is None else result.unionByName(part)
    return result


def sentiment_cross_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion matrices of lexicon scoring and of naive Bayes on hand-labelled headlines, by five-fold cross-validation."""
    labels = (read_table(spark, base_dir, "headline_labels").filter(F.col("label").isin(*LABELS))
              .groupBy("news_id").agg(F.max(F.struct("labeled_at", "label"))["label"].cast("int").alias("actual")))
    examples = materialise(segmented(spark, base_dir).join(labels, "news_id").select("news_id", "words", "label", "actual"))
    found = (examples.select(F.lit("lexicon").alias("method"), "actual", F.col("label").alias("predicted"))
             .unionByName(cross_validate(examples).withColumn("method", F.lit("bayes"))))
    each = F.array(*map(F.lit, LABELS))
    cells = (spark.range(1).select(F.explode(F.array(F.lit("lexicon"), F.lit("bayes"))).alias("method"))
             .withColumn("actual", F.explode(each)).withColumn("predicted", F.explode(each)))
    counts = found.groupBy("method", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return (cells.join(counts, ["method", "actual", "predicted"], "left")
            .select("method", "actual", "predicted", F.coalesce("n", F.lit(0)).alias("articles")))
