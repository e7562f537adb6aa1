"""Text statistics over the segmented novel corpus.

Lines are counted once per ``line_id``; tokens are white-space separated pieces
(any Unicode white space, U+3000 included) and a word is a token holding a letter
or digit, compared exactly.  All counting is a distributed aggregation with
map-side partial aggregation; rankings over the whole vocabulary use the range
partitioned ``global_row_number`` so no single task sorts everything.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_blank, is_word, normalise_ws, words, ws_tokens
from ..operators.joins import bounded_broadcast
from ..operators.ranking import global_row_number, top_k_per_group
from ..session import materialise
from ..sources.tables import read_table
from .corpus import counted_words, distinct_lines, line_words, raw_lines, without_stop_words

def _zero():
    return F.lit(0).cast("long")


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, n) over the deduplicated corpus."""
    return line_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def novel_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word, ranked from most to least frequent (ties by word)."""
    counts = word_counts(raw_lines(spark, base_dir))
    return global_row_number(counts, [F.desc("n"), F.asc("word")], "rank").select("word", "n", "rank")


def word_bigram_count(spark: SparkSession, base_dir: str, min_count: int = 5) -> DataFrame:
    """Adjacent word pairs inside one line; a punctuation token breaks adjacency."""
    clean = distinct_lines(raw_lines(spark, base_dir), "text")
    toks = clean.select(ws_tokens(F.col("text")).alias("t"))
    pairs = toks.select(F.explode(F.filter(
        F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("first"),
                     F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0))).alias("second")),
        lambda p: is_word(p["first"]) & is_word(p["second"]))).alias("p"))
    counts = pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= min_count)


def _bucket(n: F.Column) -> F.Column:
    return (F.when(n == 0, 0).when(n >= 1000, 1000).when(n < 10, 1)
            .otherwise((F.floor(n / 10) * 10).cast("int")))


def word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per book per words-per-line bucket (0, 1-9, 10-19, ..., 1000+)."""
    clean = distinct_lines(raw_lines(spark, base_dir), "book_id", "text")
    sized = clean.select("book_id", _bucket(F.size(words(F.col("text")))).cast("int").alias("bucket"))
    return sized.groupBy("book_id", "bucket").agg(F.count(F.lit(1)).alias("lines"))


def book_corpus_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files, lines, blank lines, tokens, words and vocabulary of every book."""
    lines = raw_lines(spark, base_dir)
    books = read_table(spark, base_dir, "books").select("book_id", "title")
    clean = distinct_lines(lines, "book_id", "file_name", "text")
    per_line = clean.select("book_id", "file_name", is_blank(F.col("text")).alias("blank"),
                            F.size(ws_tokens(F.col("text"))).alias("tokens"),
                            F.size(words(F.col("text"))).alias("words"))
    sizes = per_line.groupBy("book_id").agg(
        F.countDistinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("blank").cast("long")).alias("blank_lines"),
        F.sum("tokens").alias("tokens"), F.sum("words").alias("words"))
    vocab = (clean.select("book_id", F.explode(words(F.col("text"))).alias("word")).distinct()
             .groupBy("book_id").agg(F.count(F.lit(1)).alias("vocabulary")))
    out = books.join(sizes, "book_id", "left").join(vocab, "book_id", "left")
    return out.select("book_id", "title", *[F.coalesce(c, _zero()).cast("long").alias(c) for c in
                                            ["files", "lines", "blank_lines", "tokens", "words", "vocabulary"]])


def book_top_words(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-stop words of each book (ties by word)."""
    lexicon = read_table(spark, base_dir, "lexicon")
    occ = without_stop_words(line_words(raw_lines(spark, base_dir), "book_id"), lexicon)
    counts = occ.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["book_id"], [F.desc("n"), F.asc("word")], k, salt_cols=["word"])
    return top.select("book_id", "word", "n", F.col("rank").cast("int"))


def book_word_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every non-stop word of every book, books being the documents."""
    lexicon = read_table(spark, base_dir, "lexicon")
    occ = without_stop_words(line_words(raw_lines(spark, base_dir), "book_id"), lexicon)
    tf = occ.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    books = tf.select("book_id").distinct().count()
    scored = tf.withColumn("df", F.count(F.lit(1)).over(Window.partitionBy("word")))
    return scored.select("book_id", "word", "tf", "df",
                         (F.col("tf") * F.log(F.lit(float(books)) / F.col("df"))).alias("score"))


def book_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of the books' non-stop word-count vectors, for every pair a < b.

    The dot products are accumulated per word (each word pairs the few books that
    use it), so no book vector is ever gathered in one place.
    """
    lexicon = read_table(spark, base_dir, "lexicon")
    occ = without_stop_words(line_words(raw_lines(spark, base_dir), "book_id"), lexicon)
    tf = occ.groupBy("book_id", "word").agg(F.count(F.lit(1)).alias("tf"))
    norms = tf.groupBy("book_id").agg(F.sqrt(F.sum(F.col("tf").cast("double") ** 2)).alias("norm"))
    a, b = tf.alias("a"), tf.alias("b")
    dots = (a.join(b, (F.col("a.word") == F.col("b.word")) & (F.col("a.book_id") < F.col("b.book_id")))
            .groupBy(F.col("a.book_id").alias("book_a"), F.col("b.book_id").alias("book_b"))
            .agg(F.sum(F.col("a.tf").cast("double") * F.col("b.tf")).alias("dot")))
    pairs = (norms.alias("x").join(norms.alias("y"), F.col("x.book_id") < F.col("y.book_id"))
             .select(F.col("x.book_id").alias("book_a"), F.col("y.book_id").alias("book_b"),
                     (F.col("x.norm") * F.col("y.norm")).alias("den")))
    return (pairs.join(dots, ["book_a", "book_b"], "left")
            .select("book_a", "book_b", (F.coalesce("dot", F.lit(0.0)) / F.col("den")).alias("cosine")))


def _file_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return counted_words(raw_lines(spark, base_dir), "file_name").select("word", "file_name", "n")


def postings_summary(postings: DataFrame) -> DataFrame:
    """(word, files, avg_per_file) from (word, file_name, n) postings."""
    return postings.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("_total")) \
        .select("word", "files", (F.col("_total") / F.col("files")).alias("avg_per_file"))


def inverted_index_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inverted index of the novel files with each word's average occurrences per file."""
    postings = _file_postings(spark, base_dir)
    grouped = postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("_total"),
        F.array_sort(F.collect_list(F.struct("file_name", "n"))).alias("postings"))
    return grouped.select("word", "files", (F.col("_total") / F.col("files")).alias("avg_per_file"), "postings")


def inverted_index_by_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words ordered by average occurrences per containing file, then files, then word."""
    summary = postings_summary(_file_postings(spark, base_dir))
    ranked = global_row_number(summary, [F.desc("avg_per_file"), F.desc("files"), F.asc("word")], "rank")
    return ranked.select("word", "avg_per_file", "files", "rank")


def chapter_reassembly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each novel file rebuilt from its lines in (line_no, line_id) order, joined by newlines."""
    clean = distinct_lines(raw_lines(spark, base_dir), "file_name", "book_id", "chapter_no", "line_no", "text")
    grouped = clean.groupBy("file_name").agg(
        F.first("book_id").alias("book_id"), F.first("chapter_no").alias("chapter_no"),
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", F.coalesce("text", F.lit("")).alias("t"))))
        .alias("_rows"))
    return grouped.select("file_name", "book_id", "chapter_no", "lines",
                          F.array_join(F.transform("_rows", lambda r: r["t"]), "\n").alias("body"))


def repeated_passages(spark: SparkSession, base_dir: str, min_tokens: int = 10) -> DataFrame:
    """Normalised passages of >= min_tokens tokens found on two or more distinct lines."""
    clean = distinct_lines(raw_lines(spark, base_dir), "book_id", "text")
    norm = clean.select("line_id", "book_id", normalise_ws(F.col("text")).alias("passage"))
    long_enough = norm.filter(F.size(ws_tokens(F.col("passage"))) >= min_tokens)
    grouped = long_enough.groupBy("passage").agg(
        F.count(F.lit(1)).alias("lines"), F.array_sort(F.collect_set("book_id")).alias("books"),
        F.min("line_id").alias("first_line"))
    return grouped.filter(F.col("lines") >= 2)


def most_frequent_word_of_length(lines: DataFrame, length: int = 2) -> str | None:
    """The most frequent word with ``length`` characters (ties by word), a single value."""
    counts = word_counts(lines).filter(F.length("word") == length)
    row = counts.orderBy(F.desc("n"), F.asc("word")).select("word").first()
    return row["word"] if row else None


def grep_word(lines: DataFrame, word: str) -> DataFrame:
    """Lines with ``word`` as a whole token: (line_id, file_name, line_no, hits)."""
    clean = distinct_lines(lines, "file_name", "line_no", "text")
    # Cheap substring pre-filter in the scan, exact token test afterwards.
    hits = (clean.filter(F.col("text").contains(word))
            .select("line_id", "file_name", "line_no",
                    F.size(F.filter(ws_tokens(F.col("text")), lambda t: t == F.lit(word))).alias("hits")))
    return hits.filter(F.col("hits") > 0).select("line_id", "file_name", "line_no", F.col("hits").cast("int"))


def novel_grep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines holding the corpus's most frequent two-character word as a whole token."""
    lines = raw_lines(spark, base_dir)
    word = most_frequent_word_of_length(lines, 2)
    if word is None:
        return grep_word(lines, "").limit(0)
    return grep_word(lines, word)


def file_search(counts: DataFrame, query: DataFrame, k: int = 20) -> DataFrame:
    """(rank, file_name, matched, score): the ``k`` files most relevant to the query words by BM25 (k1 1.2, b 0.75).

    ``counts``: (file_name, word, tf); ``query``: (word), each once.
    """
    named = counts.filter(F.col("file_name").isNotNull())
    lengths = named.groupBy("file_name").agg(F.sum("tf").alias("len"))
    corpus = lengths.agg(F.count(F.lit(1)).alias("files"), F.avg("len").alias("mean")).first()
    hits = materialise(named.join(F.broadcast(query), "word"))
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (corpus["files"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    norm = 1.2 * (0.25 + 0.75 * F.col("len") / F.lit(corpus["mean"]))
    scored = (hits.join(F.broadcast(spread), "word").join(lengths, "file_name")
              .groupBy("file_name").agg(F.count(F.lit(1)).cast("int").alias("matched"),
                                        F.sum(idf * F.col("tf") * 2.2 / (F.col("tf") + norm)).alias("score")))
    order = [F.desc(F.round("score", 9)), F.asc("file_name")]
    return (scored.orderBy(*order).limit(k)
            .select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "file_name", "matched", "score"))


def novel_file_search(spark: SparkSession, base_dir: str, ranks: tuple[int, ...] = (100, 200, 300)) -> DataFrame:
    """The twenty novel files most relevant to a query of the corpus words at the given frequency ranks."""
    counts = materialise(counted_words(raw_lines(spark, base_dir), "file_name").withColumnRenamed("n", "tf"))
    ranked = global_row_number(counts.groupBy("word").agg(F.sum("tf").alias("n")), [F.desc("n"), F.asc("word")])
    return file_search(counts, ranked.filter(F.col("rank").isin(*ranks)).select("word"))


def book_distinct_words_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each book's distinct words (relative s.d. ``rsd``)."""
    occ = line_words(raw_lines(spark, base_dir), "book_id")
    return occ.groupBy("book_id").agg(F.approx_count_distinct("word", rsd).alias("distinct_words"))


def line_length_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50/90/99th percentiles of words per line for each book (rank error 1/accuracy)."""
    clean = distinct_lines(raw_lines(spark, base_dir), "book_id", "text")
    sized = clean.select("book_id", F.size(words(F.col("text"))).alias("w"))
    agg = sized.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("w", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("book_id", "lines", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def heavy_hitter_words_approx(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts.

    Counting is an aggregation whose per-task memory is bounded by spilling, and
    the top k are taken with a bounded heap per partition (TakeOrderedAndProject),
    so the exact answer costs the same as a sketch would here.
    """
    counts = word_counts(raw_lines(spark, base_dir))
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k).select("word", F.col("n").alias("n_est"))


def line_ingest(lines: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (clean, quarantine).

    Clean: one row per line_id of a known book with visible text, the text trimmed
    and its inner white space collapsed to single spaces.  Quarantine: the other
    distinct lines with a ``reason`` (null_text, blank_text, unknown_book).
    """
    clean = distinct_lines(lines, "book_id", "file_name", "chapter_no", "line_no", "text", "loaded_at")
    known = books.select("book_id").distinct().withColumn("_known", F.lit(True))
    tagged = clean.join(bounded_broadcast(known), "book_id", "left").withColumn(
        "reason", F.when(F.col("text").isNull(), "null_text")
        .when(is_blank(F.col("text")), "blank_text")
        .when(F.col("_known").isNull(), "unknown_book"))
    text = normalise_ws(F.col("text"))
    good = tagged.filter(F.col("reason").isNull()).select(
        "line_id", "book_id", "file_name", "chapter_no", "line_no", text.alias("text"),
        F.size(F.split(text, " ")).cast("int").alias("n_tokens"))
    bad = tagged.filter(F.col("reason").isNotNull()).select(
        "line_id", "book_id", "file_name", "chapter_no", "line_no", "text", "loaded_at", "reason")
    return good, bad


def write_line_ingest(spark: SparkSession, lines: DataFrame, books: DataFrame, out_dir: str) -> DataFrame:
    """Write clean lines partitioned by book_id and the quarantine; rerunning overwrites both."""
    good, bad = line_ingest(lines, books)
    good.write.mode("overwrite").partitionBy("book_id").parquet(f"{out_dir}/lines")
    bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/lines")
    return written.select("line_id", F.col("book_id").cast("int"), "file_name", "chapter_no", "line_no", "text",
                          "n_tokens")


def novel_line_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load raw lines, drop repeated loads, quarantine unusable lines, write the clean table."""
    from ..session import work_dir
    target = out_dir or work_dir(spark, "novel_line_ingest")
    return write_line_ingest(spark, raw_lines(spark, base_dir), read_table(spark, base_dir, "books"), target)




# Reference SQL (DuckDB, tables as views) for the word ranking: words of deduplicated lines
# split on Unicode white space, ranked by count then code-point order.
WORD_RANKING_SQL = r"""
WITH lines AS (SELECT line_id, any_value(text) AS text FROM novel_lines GROUP BY line_id),
toks AS (SELECT unnest(regexp_split_to_array(text, '[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS word FROM lines WHERE text IS NOT NULL)
SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM toks WHERE regexp_matches(word, '[\p{L}\p{N}]') GROUP BY word
"""

# Reference SQL for the words-per-line histogram per book.
LINE_LENGTH_HISTOGRAM_SQL = r"""
WITH lines AS (SELECT line_id, any_value(book_id) AS book_id, any_value(text) AS text FROM novel_lines GROUP BY line_id),
sized AS (SELECT book_id, len(list_filter(regexp_split_to_array(coalesce(text, ''), '[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'),
                                          lambda x: regexp_matches(x, '[\p{L}\p{N}]'))) AS w FROM lines)
SELECT book_id, CAST(CASE WHEN w = 0 THEN 0 WHEN w >= 1000 THEN 1000 WHEN w < 10 THEN 1 ELSE w // 10 * 10 END AS INT)
       AS bucket, count(*) AS lines
FROM sized GROUP BY ALL
"""

# Shared pieces of the reference SQL below.  WS is the Unicode white-space class
# (U+3000 and tab included) in DuckDB's regex syntax; TRIM_WS strips it at both ends.
_WS = r"[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim_ws_sql(expr: str) -> str:
    return f"regexp_replace(regexp_replace({expr}, '^{_WS}+', ''), '{_WS}+$', '')"


# Deduplicated lines and their white-space tokens with 1-based positions.
_LINES_TOKENS_CTES = f"""
lines AS (SELECT line_id, any_value(book_id) AS book_id, any_value(file_name) AS file_name,
                 any_value(chapter_no) AS chapter_no, any_value(line_no) AS line_no, any_value(text) AS text
          FROM novel_lines GROUP BY line_id),
toks AS (SELECT line_id, book_id, file_name, t.tok, t.pos
         FROM (SELECT line_id, book_id, file_name, regexp_split_to_array(text, '{_WS}+') AS a
               FROM lines WHERE text IS NOT NULL) x,
              LATERAL (SELECT unnest(a) AS tok, generate_subscripts(a, 1) AS pos) t
         WHERE t.tok <> ''),
words AS (SELECT * FROM toks WHERE regexp_matches(tok, '[\\p{{L}}\\p{{N}}]')),
stop AS (SELECT DISTINCT {_trim_ws_sql('word')} AS w FROM lexicon WHERE is_stop)
"""

# Reference SQL for per-book corpus statistics.
BOOK_CORPUS_STATS_SQL = f"""
WITH {_LINES_TOKENS_CTES},
l AS (SELECT book_id, count(DISTINCT file_name) AS files, count(*) AS lines,
             count(*) FILTER (WHERE text IS NULL OR {_trim_ws_sql('text')} = '') AS blank_lines
      FROM lines GROUP BY book_id),
t AS (SELECT book_id, count(*) AS tokens FROM toks GROUP BY book_id),
w AS (SELECT book_id, count(*) AS words, count(DISTINCT tok) AS vocabulary FROM words GROUP BY book_id)
SELECT b.book_id, b.title, coalesce(files, 0) AS files, coalesce(lines, 0) AS lines,
       coalesce(blank_lines, 0) AS blank_lines, coalesce(tokens, 0) AS tokens, coalesce(words, 0) AS words,
       coalesce(vocabulary, 0) AS vocabulary
FROM books b LEFT JOIN l USING (book_id) LEFT JOIN t USING (book_id) LEFT JOIN w USING (book_id)
"""

# Reference SQL for adjacent word pairs seen at least five times.
WORD_BIGRAM_SQL = f"""
WITH {_LINES_TOKENS_CTES}
SELECT a.tok AS first, b.tok AS second, count(*) AS n
FROM words a JOIN words b ON a.line_id = b.line_id AND b.pos = a.pos + 1
GROUP BY ALL HAVING count(*) >= 5
"""

# Reference SQL for the twenty most frequent non-stop words of each book.
BOOK_TOP_WORDS_SQL = f"""
WITH {_LINES_TOKENS_CTES},
c AS (SELECT book_id, tok AS word, count(*) AS n FROM words WHERE tok NOT IN (SELECT w FROM stop) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY n DESC, word) AS rk FROM c)
SELECT book_id, word, n, CAST(rk AS INT) AS rank FROM r WHERE rk <= 20
"""

# Reference SQL for files reassembled in line order.
CHAPTER_REASSEMBLY_SQL = f"""
WITH {_LINES_TOKENS_CTES}
SELECT file_name, any_value(book_id) AS book_id, any_value(chapter_no) AS chapter_no, count(*) AS lines,
       string_agg(coalesce(text, ''), chr(10) ORDER BY line_no, line_id) AS body
FROM lines GROUP BY file_name
"""

# Reference SQL for lines holding the most frequent two-character word as a token.
NOVEL_GREP_SQL = f"""
WITH {_LINES_TOKENS_CTES},
target AS (SELECT tok FROM words WHERE length(tok) = 2 GROUP BY tok ORDER BY count(*) DESC, tok LIMIT 1)
SELECT t.line_id, any_value(t.file_name) AS file_name, any_value(l.line_no) AS line_no, CAST(count(*) AS INT) AS hits
FROM toks t JOIN lines l USING (line_id) WHERE t.tok = (SELECT tok FROM target) GROUP BY t.line_id
"""

# Reference SQL for book-level TF-IDF of non-stop words.
BOOK_WORD_TFIDF_SQL = f"""
WITH {_LINES_TOKENS_CTES},
c AS (SELECT book_id, tok AS word, count(*) AS tf FROM words WHERE tok NOT IN (SELECT w FROM stop) GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM c GROUP BY word),
nb AS (SELECT count(DISTINCT book_id) AS b FROM c)
SELECT book_id, word, tf, df, tf * ln((SELECT b FROM nb) / df) AS score FROM c JOIN d USING (word)
"""

# Reference SQL for cosine similarity of book word-count vectors.
BOOK_SIMILARITY_SQL = f"""
WITH {_LINES_TOKENS_CTES},
c AS (SELECT book_id, tok AS word, count(*) AS tf FROM words WHERE tok NOT IN (SELECT w FROM stop) GROUP BY ALL),
norms AS (SELECT book_id, sqrt(sum(tf * tf)) AS nr FROM c GROUP BY book_id),
dots AS (SELECT a.book_id AS book_a, b.book_id AS book_b, sum(a.tf * b.tf) AS d
         FROM c a JOIN c b ON a.word = b.word AND a.book_id < b.book_id GROUP BY ALL),
pairs AS (SELECT a.book_id AS book_a, b.book_id AS book_b, a.nr * b.nr AS nn FROM norms a JOIN norms b ON a.book_id < b.book_id)
SELECT book_a, book_b, coalesce(d, 0) / nn AS cosine FROM pairs LEFT JOIN dots USING (book_a, book_b)
"""

# Reference SQL for the file-level postings of every word.
FILE_POSTINGS_SQL = f"""
WITH {_LINES_TOKENS_CTES}
SELECT tok AS word, file_name, count(*) AS n FROM words GROUP BY ALL
"""

# Reference SQL for the inverted index with average occurrences per containing file.
INVERTED_INDEX_SQL = f"""
WITH {_LINES_TOKENS_CTES},
c AS (SELECT tok AS word, file_name, count(*) AS n FROM words GROUP BY ALL)
SELECT word, count(*) AS files, sum(n) / count(*) AS avg_per_file,
       list(struct_pack(file_name := file_name, n := n) ORDER BY file_name) AS postings
FROM c GROUP BY word
"""

# Reference SQL for words ranked by average occurrences per containing file.
INVERTED_INDEX_RANKING_SQL = f"""
WITH {_LINES_TOKENS_CTES},
c AS (SELECT tok AS word, file_name, count(*) AS n FROM words GROUP BY ALL),
g AS (SELECT word, sum(n) / count(*) AS avg_per_file, count(*) AS files FROM c GROUP BY word)
SELECT word, avg_per_file, files, row_number() OVER (ORDER BY avg_per_file DESC, files DESC, word) AS rank FROM g
"""

# Reference SQL for the clean line table of the ingest job.
LINE_INGEST_SQL = f"""
WITH {_LINES_TOKENS_CTES},
clean AS (SELECT l.*, regexp_replace({_trim_ws_sql('text')}, '{_WS}+', ' ', 'g') AS t
          FROM lines l WHERE text IS NOT NULL AND {_trim_ws_sql('text')} <> '')
SELECT line_id, c.book_id, file_name, chapter_no, line_no, t AS text, CAST(len(string_split(t, ' ')) AS INT) AS n_tokens
FROM clean c JOIN books b ON c.book_id = b.book_id
"""

# Reference SQL for the file search by the words at frequency ranks 100, 200 and 300.
FILE_SEARCH_SQL = f"""
WITH {_LINES_TOKENS_CTES},
ranking AS ({WORD_RANKING_SQL}),
query AS (SELECT word FROM ranking WHERE rank IN (100, 200, 300)),
tf AS (SELECT file_name, tok AS word, count(*) AS tf FROM words WHERE file_name IS NOT NULL GROUP BY ALL),
sizes AS (SELECT file_name, sum(tf) AS len FROM tf GROUP BY ALL),
hits AS (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM tf WHERE word IN (SELECT word FROM query)),
scored AS (SELECT file_name, CAST(count(*) AS INT) AS matched,
                  sum(ln(1 + ((SELECT count(*) FROM sizes) - df + 0.5) / (df + 0.5)) * tf * 2.2
                      / (tf + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM sizes)))) AS score
           FROM hits JOIN sizes USING (file_name) GROUP BY file_name)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, file_name) AS INT) AS rank, file_name, matched, score
FROM scored ORDER BY rank LIMIT 20
"""
