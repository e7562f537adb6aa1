"""Shared steps over the segmented novel corpus (``novel_lines``).

Rows that share a ``line_id`` are copies from a repeated load, so every job
counts a line once.  Where a job only needs a little per line (dictionary hits),
the little is computed in the scan and only that is deduplicated; jobs that need
the words deduplicate the line text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws, words
from ..operators.joins import bounded_broadcast
from ..sources.tables import read_table

# A line holds some hundred words, and a task that counts them remembers each different one.
LINES_PER_TASK = 50_000


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "novel_lines")


def distinct_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """One row per line_id with the requested columns (copies are identical).

    A large corpus is dealt to more tasks than usual, so that each holds at most about ``LINES_PER_TASK`` lines and
    the memory of what follows in the same task does not grow with the corpus.
    """
    asked = lines.select("line_id", *[c for c in cols if c != "line_id"])
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        asked = asked.repartition(tasks, "line_id")
    return asked.dropDuplicates(["line_id"])


def line_words(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per word occurrence of the deduplicated lines: (*keep, word)."""
    clean = distinct_lines(lines, "text", *keep)
    return clean.select(*keep, F.explode(words(F.col("text"))).alias("word"))


def counted_words(lines: DataFrame, *keep: str) -> DataFrame:
    """(*keep, word, n): how often each word occurs in the deduplicated lines with the same ``keep``.

    In a large corpus each task first counts the words of its own lines.  These counts are then dealt to as many tasks
    as the lines were, so that the memory of adding them up does not grow with the corpus either.
    """
    tasks = -(-lines.count() // LINES_PER_TASK)
    if tasks <= int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return line_words(lines, *keep).groupBy(*keep, "word").agg(F.count(F.lit(1)).alias("n"))
    task = F.pmod(F.xxhash64("line_id"), F.lit(tasks)).cast("int")
    clean = (lines.select("line_id", "text", *keep, task.alias("_task")).repartitionById(tasks, F.col("_task"))
             .dropDuplicates(["_task", "line_id"]))
    own = (clean.select("_task", *keep, F.explode(words(F.col("text"))).alias("word"))
           .groupBy("_task", *keep, "word").agg(F.count(F.lit(1)).alias("n")))
    return own.repartition(tasks, *keep, "word").groupBy(*keep, "word").agg(F.sum("n").alias("n"))


def stop_words(lexicon: DataFrame) -> DataFrame:
    """Trimmed words flagged as stop words (a bounded dictionary)."""
    return (lexicon.filter(F.col("is_stop")).select(trim_ws(F.col("word")).alias("word"))
            .filter(F.col("word") != "").distinct())


def without_stop_words(df: DataFrame, lexicon: DataFrame, col: str = "word") -> DataFrame:
    stops = stop_words(lexicon).withColumnRenamed("word", col)
    return df.join(bounded_broadcast(stops), col, "left_anti")
