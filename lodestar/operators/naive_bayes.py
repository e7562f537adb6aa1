"""Multinomial naive Bayes as joins and aggregations.

Training counts term occurrences per class; a model row per term carries its
log-likelihood under every class (add-one smoothing over the training
vocabulary).  Scoring joins document terms to the model, sums tf * log p per
class, adds the class log-prior and takes the best class, ties to the smallest
label.  Terms outside the training vocabulary are ignored.  Classes are few, so
they become columns; documents and vocabulary stay distributed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class NaiveBayesModel:
    classes: list[int]
    log_prior: dict[int, float]
    terms: DataFrame  # (term, lp_<i> for each class index i)

    def save(self, path: str) -> None:
        self.terms.write.mode("overwrite").parquet(f"{path}/terms")
        spark = self.terms.sparkSession
        spark.createDataFrame([(c, self.log_prior[c]) for c in self.classes], "label INT, log_prior DOUBLE") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/priors")

    @classmethod
    def load(cls, spark, path: str) -> "NaiveBayesModel":
        priors = spark.read.parquet(f"{path}/priors").orderBy("label").collect()
        classes = [r["label"] for r in priors]
        return cls(classes, {r["label"]: r["log_prior"] for r in priors}, spark.read.parquet(f"{path}/terms"))


def train(docs: DataFrame, postings: DataFrame) -> NaiveBayesModel:
    """``docs``: (doc_id, label) training documents; ``postings``: (doc_id, term, tf) of them."""
    class_docs = {r["label"]: r["n"] for r in docs.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted(class_docs)
    total_docs = sum(class_docs.values())
    log_prior = {c: math.log(class_docs[c] / total_docs) for c in classes}
    labelled = postings.join(docs.select("doc_id", "label"), "doc_id")
    per_class = labelled.groupBy("term").pivot("label", classes).agg(F.sum("tf"))
    per_class = per_class.fillna(0, subset=[str(c) for c in classes])
    totals = labelled.groupBy("label").agg(F.sum("tf").alias("n")).collect()
    class_terms = {r["label"]: r["n"] for r in totals}
    vocab = per_class.count()
    terms = per_class.select("term", *[
        F.log((F.col(str(c)) + F.lit(1.0)) / F.lit(float(class_terms.get(c, 0) + vocab))).alias(f"lp_{i}")
        for i, c in enumerate(classes)])
    return NaiveBayesModel(classes, log_prior, terms)


def predict(model: NaiveBayesModel, docs: DataFrame, postings: DataFrame, digits: int = 9) -> DataFrame:
    """(doc_id, prediction) for every row of ``docs`` (doc_id)."""
    k = len(model.classes)
    scored = (postings.join(model.terms, "term")
              .groupBy("doc_id").agg(*[F.sum(F.col("tf") * F.col(f"lp_{i}")).alias(f"s_{i}") for i in range(k)]))
    full = docs.select("doc_id").join(scored, "doc_id", "left")
    options = [F.struct(F.round(F.lit(model.log_prior[c]) + F.coalesce(F.col(f"s_{i}"), F.lit(0.0)), digits)
                        .alias("score"), F.lit(-c).alias("neg"))
               for i, c in enumerate(model.classes)]
    best = F.greatest(*options) if k > 1 else options[0]
    return full.select("doc_id", (-best["neg"]).cast("int").alias("prediction"))
