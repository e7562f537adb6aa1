"""What the text around mentions tells about roles: their typical words, and whom a shared title means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import words, ws_tokens
from ..operators.joins import bounded_broadcast
from ..operators.ranking import top_k_per_group
from ..sources.tables import read_table
from .corpus import distinct_lines, raw_lines, without_stop_words
from .roles import line_mentions, role_forms


def typical_words(lines: DataFrame, roles: DataFrame, lexicon: DataFrame, k: int = 10) -> DataFrame:
    """(role_id, rank, word, lines, score): the ``k`` words most typical of the lines that mention each role.

    The score is the number of the role's lines with the word, times the logarithm of how much more frequent the word
    is there than in the whole book.  Stop words, role names and words in only one of the role's lines are left out.
    """
    clean = distinct_lines(lines, "book_id", "text")
    names = role_forms(roles).select("book_id", F.col("form").alias("word")).distinct()
    found = clean.select("line_id", "book_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    found = without_stop_words(found, lexicon).join(bounded_broadcast(names), ["book_id", "word"], "left_anti")
    mentions = line_mentions(lines, roles).select("line_id", "role_id")
    with_word = found.join(mentions, "line_id").groupBy("role_id", "book_id", "word").agg(F.count(F.lit(1)).alias("lines"))
    in_book = found.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("_d"))
    role_lines = mentions.groupBy("role_id").agg(F.count(F.lit(1)).alias("_l"))
    book_lines = clean.groupBy("book_id").agg(F.count(F.lit(1)).alias("_b"))
    scored = (with_word.filter("lines >= 2").join(in_book, ["book_id", "word"]).join(role_lines, "role_id").join(book_lines, "book_id")
              .select("role_id", "word", "lines", (F.col("lines") * F.log(
                  F.col("lines").cast("double") * F.col("_b") / (F.col("_l").cast("double") * F.col("_d")))).alias("score")))
    top = top_k_per_group(scored, ["role_id"], [F.desc(F.round("score", 9)), F.asc("word")], k, salt_cols=["word"])
    return top.select("role_id", F.col("rank").cast("int"), "word", "lines", "score")


def resolve_titles(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """(line_id, position, book_id, form, candidates, role_id) for every token that names several roles of its book.

    ``role_id`` is the candidate whose last unambiguous mention earlier in the same file is the latest, null if none
    was mentioned.  Earlier mentions are looked up for each file and role, so no task needs a whole file's tokens.
    """
    owners = role_forms(roles).groupBy("book_id", "form").agg(F.array_sort(F.collect_set("role_id")).alias("candidates"))
    tokens = (distinct_lines(lines, "book_id", "file_name", "line_no", "text")
              .select("line_id", "book_id", "file_name", "line_no", F.posexplode(ws_tokens(F.col("text"))).alias("position", "form")))
    hits = (tokens.join(bounded_broadcast(owners), ["book_id", "form"]).withColumn("position", F.col("position") + 1)
            .withColumn("place", F.struct("line_no", "line_id", "position")))
    plain = F.size("candidates") == 1
    before = Window.partitionBy("file_name", "role_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    each = (hits.select("*", F.explode("candidates").alias("role_id"))
            .withColumn("last", F.max(F.when(plain, F.col("place"))).over(before)).filter(~plain))
    return (each.groupBy("line_id", "position", "book_id", "form", "candidates")
            .agg(F.max(F.when(F.col("last").isNotNull(), F.struct("last", "role_id")))["role_id"].alias("role_id")))


def role_typical_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten words most typical of the lines that mention each role, to characterise it."""
    return typical_words(raw_lines(spark, base_dir), read_table(spark, base_dir, "role_names"), read_table(spark, base_dir, "lexicon"))


def role_title_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles shared by several roles, resolved to the one mentioned last, to recover mentions that exact matching drops."""
    return resolve_titles(raw_lines(spark, base_dir), read_table(spark, base_dir, "role_names"))
