"""Dictionary-driven jobs on unspaced text: segmentation and discovery of unlisted role names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import WS_RUN, trim_ws, words, ws_tokens
from ..operators.joins import bounded_broadcast
from ..operators.ranking import group_row_number
from ..operators.segmentation import segment
from ..sources.tables import read_table
from .corpus import distinct_lines, raw_lines
from .roles import role_forms


def segmentation_dictionary(lexicon: DataFrame, roles: DataFrame) -> DataFrame:
    """Lexicon words plus every role name and alias (the user lexicon), trimmed and distinct."""
    words = lexicon.select(trim_ws(F.col("word")).alias("word")).unionByName(
        role_forms(roles).select(F.col("form").alias("word")))
    # Single characters are tokens in any case.
    return words.filter(F.length("word") > 1).distinct()


def segment_prose(lines: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(line_id, book_id, given, prose, tokens): the line's own words, its text without white space, and that segmented."""
    clean = distinct_lines(lines, "book_id", "text").filter(F.col("text").isNotNull())
    prose = clean.select("line_id", "book_id", ws_tokens(F.col("text")).alias("given"),
                         F.regexp_replace("text", WS_RUN, "").alias("prose"))
    return segment(prose, "line_id", "prose", dictionary)


def novel_word_segmentation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-segment each line's unspaced prose with the lexicon and the role dictionary.

    Besides the tokens, each row carries how many of them coincide with a word of
    the line's original spacing (``agreeing``), a per-line quality measure.
    """
    lines = raw_lines(spark, base_dir)
    dictionary = segmentation_dictionary(read_table(spark, base_dir, "lexicon"),
                                         read_table(spark, base_dir, "role_names"))
    seg = segment_prose(lines, dictionary)
    return seg.select("line_id", "book_id", "tokens", F.size("tokens").alias("n_tokens"),
                         F.size(F.filter("tokens", lambda t: F.array_contains("given", t))).alias("agreeing"))


def role_name_discovery(spark: SparkSession, base_dir: str, min_count: int = 3, min_lines: int = 2) -> DataFrame:
    """Rank words that look like role names but are missing from the dictionary.

    Name patterns are learned from the dictionary itself: how often each first
    character (family name) starts a known name, and how name lengths are
    distributed.  A candidate is a corpus word of a known name length that is not
    a role form or lexicon word of its book; its score is
    P(first character) * P(length) * log(1 + occurrences), and candidates are
    ranked per book.  Words seen fewer than ``min_count`` times or on fewer than
    ``min_lines`` lines are ignored.
    """
    lines = raw_lines(spark, base_dir)
    roles = read_table(spark, base_dir, "role_names")
    lexicon = read_table(spark, base_dir, "lexicon")
    names = roles.select(trim_ws(F.col("name")).alias("name")).filter(F.col("name") != "")
    total = names.count()
    if total == 0:
        return spark.createDataFrame([], "book_id INT, candidate STRING, occurrences BIGINT, lines BIGINT, "
                                         "score DOUBLE, rank INT")
    first = names.groupBy(F.substring("name", 1, 1).alias("head")).agg(
        (F.count(F.lit(1)) / F.lit(float(total))).alias("p_head"))
    size = names.groupBy(F.length("name").alias("len")).agg(
        (F.count(F.lit(1)) / F.lit(float(total))).alias("p_len"))
    # Sorted, the first of a line's equal words is known on sight, so counting lines needs no memory of them.
    ordered = distinct_lines(lines, "book_id", "text").select("book_id", F.array_sort(words(F.col("text"))).alias("_words"))
    marked = F.transform("_words", lambda word, i: F.struct(
        word.alias("word"), ((i == 0) | (F.get("_words", i - 1) != word)).cast("long").alias("first")))
    counts = ordered.select("book_id", F.inline(marked)).groupBy("book_id", "word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.sum("first").alias("lines"))
    counts = counts.filter((F.col("occurrences") >= min_count) & (F.col("lines") >= min_lines))
    known = role_forms(roles).select("book_id", F.col("form").alias("word")).distinct()
    common = lexicon.select(trim_ws(F.col("word")).alias("word")).distinct()
    fresh = (counts.join(bounded_broadcast(known), ["book_id", "word"], "left_anti")
             .join(bounded_broadcast(common), "word", "left_anti"))
    scored = (fresh.join(bounded_broadcast(first), F.substring("word", 1, 1) == F.col("head"))
              .join(bounded_broadcast(size), F.length("word") == F.col("len"))
              .withColumn("score", F.col("p_head") * F.col("p_len") * F.log1p("occurrences")))
    ranked = group_row_number(scored, ["book_id"], [F.desc("score"), F.asc("word")])
    return ranked.select("book_id", F.col("word").alias("candidate"), "occurrences", "lines", "score",
                         F.col("rank").cast("int"))


