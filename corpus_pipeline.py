"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard a documents table.

Each stage takes (spark, docs, base_dir) and returns what it keeps, with the columns of
``docs``.  The last one adds the shard.  ``base_dir`` holds the tables ``labels`` and
``benchmark``.  Every stage's result is written before the next one starts, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.llm.decontamination import drop_contaminated
from lodestar.llm.mixing import mixed_documents
from lodestar.llm.quality import keep_good
from lodestar.llm.sharding import sharded_documents
from lodestar.llm.simhash_dedup import drop_near_duplicates
from lodestar.session import work_dir
from lodestar.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the line field finds good."""
    return keep_good(docs, read_table(spark, base_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def weighted_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target weights."""
    return mixed_documents(docs)


def document_shards(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the shard each belongs to."""
    return sharded_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("mixing sources to target weights", weighted_documents),
    ("sharding", document_shards),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir`` and return the sharded corpus."""
    docs = read_table(spark, base_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
