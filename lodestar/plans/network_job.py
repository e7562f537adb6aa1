"""End-to-end role network job: raw lines to a ranked, clustered role report.

Stages, each written to its own folder under the job's output folder:
clean lines and quarantine, mentions, relation edges, PageRank scores and
community labels.  A stage whose folder already holds Spark's ``_SUCCESS``
marker is read back instead of recomputed, so a stopped job resumes from the
last completed stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..operators import graph
from ..operators.ranking import global_row_number
from ..session import work_dir
from ..sources import fs
from ..sources.tables import read_table
from .corpus import raw_lines
from .novel import line_ingest
from .roles import cooccurrence, line_mentions, relation_graph, rank_score


def stage(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    if not fs.exists(spark, f"{path}/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_role_network(spark: SparkSession, lines: DataFrame, roles: DataFrame, books: DataFrame, out_dir: str,
                     rounds: int = 20, damping: float = 0.85, max_lp_rounds: int = 30) -> DataFrame:
    """Run (or resume) every stage and return the report."""
    good, bad = line_ingest(lines, books)
    if not fs.exists(spark, f"{out_dir}/quarantine/_SUCCESS"):
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = stage(spark, f"{out_dir}/lines", lambda: good)
    staged = clean.select("line_id", "book_id", "file_name", "line_no",
                          F.lit(None).cast("timestamp_ntz").alias("loaded_at"), "text")
    mentions = stage(spark, f"{out_dir}/mentions",
                      lambda: line_mentions(staged, roles).select("line_id", "book_id", "role_id", "n"))
    edges = stage(spark, f"{out_dir}/edges", lambda: relation_graph(cooccurrence(mentions)))
    nodes = (edges.select(F.col("src").alias("id")).distinct())

    def scores() -> DataFrame:
        ranked = graph.pagerank(edges, nodes.withColumn("group", F.lit(0)), rounds, damping)
        return ranked.select(F.col("id").alias("role_id"), "score")

    pagerank = stage(spark, f"{out_dir}/pagerank", scores)

    def communities() -> DataFrame:
        labels = graph.label_propagation(edges, nodes, max_lp_rounds)
        return labels.select(F.col("id").alias("role_id"), F.col("label").alias("community"))

    community = stage(spark, f"{out_dir}/communities", communities)
    totals = mentions.groupBy("role_id").agg(F.sum("n").alias("mentions"))
    names = roles.select("role_id", "book_id", trim_ws(F.col("name")).alias("name"))
    report = (pagerank.join(community, "role_id").join(totals, "role_id").join(names, "role_id")
              .join(books.select("book_id", "title"), "book_id", "left"))
    report = global_row_number(report, [F.desc(rank_score()), F.asc("role_id")], "rank")
    return report.select(F.col("role_id").cast("int"), F.col("book_id").cast("int"), "title", "name", "mentions",
                         "score", F.col("rank").cast("int"), F.col("community").cast("int"))


def role_network_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw novel lines to the ranked, clustered role network report, every stage written."""
    target = out_dir or work_dir(spark, "role_network_job")
    return run_role_network(spark, raw_lines(spark, base_dir), read_table(spark, base_dir, "role_names"),
                            read_table(spark, base_dir, "books"), target)
