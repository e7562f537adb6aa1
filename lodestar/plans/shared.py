"""Jobs over the shared retail, event, document and embedding tables.

Document tokens are maximal runs of Unicode letters in lower-cased text.  The
part co-purchase graph links two parts that appear in a common order; it feeds
the triangle, PageRank and component jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import letter_runs
from ..operators import graph, kmeans, neighbours
from ..operators import naive_bayes as nb
from ..operators.joins import bounded_broadcast, spread
from ..operators.ranking import top_k_per_group
from ..operators.text_stats import tfidf
from ..session import materialise
from ..sources.tables import read_table


# ---------------------------------------------------------------- documents

def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def document_terms(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence: (*keep, term)."""
    return docs.select(*keep, F.explode(letter_runs(F.col("text"))).alias("term"))


def document_postings(docs: DataFrame) -> DataFrame:
    """(term, doc_id, tf)."""
    return document_terms(docs, "doc_id").groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def documents_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased letter run over all documents."""
    return document_terms(_documents(spark, base_dir)).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def grep_lines(docs: DataFrame, pattern: str) -> DataFrame:
    """(doc_id, line_no, line) for lines (split at newlines, numbered from 1) matching ``pattern``."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("pos", "line"))
    return lines.filter(F.col("line").rlike(pattern)).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def documents_grep(spark: SparkSession, base_dir: str, pattern: str = "[0-9]{4}") -> DataFrame:
    """Lines of the documents containing four consecutive ASCII digits."""
    return grep_lines(_documents(spark, base_dir), pattern)


def documents_inverted_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings: each term with each document containing it and its count there."""
    return document_postings(_documents(spark, base_dir)).select("term", "doc_id", "tf")


def documents_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """tf * ln(N / df) of each term in each document; N counts every documents row."""
    docs = _documents(spark, base_dir)
    total = docs.count()
    return tfidf(document_postings(docs), total).select("doc_id", "term", "score")


def documents_source_top_terms(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent terms of each document source (null source is a group)."""
    counts = document_terms(_documents(spark, base_dir), "source").groupBy("source", "term") \
        .agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["source"], [F.desc("n"), F.asc("term")], k, salt_cols=["term"])
    return top.select("source", "term", "n", F.col("rank").cast("int"))


def documents_naive_bayes(spark: SparkSession, base_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Quality predicted by multinomial naive Bayes for held-out documents (doc_id % holdout_mod == 0)."""
    docs = _documents(spark, base_dir).filter(F.col("text").isNotNull())
    labels = read_table(spark, base_dir, "labels").filter(F.col("quality").isNotNull())
    labelled = docs.join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    postings = document_postings(labelled.select("doc_id", "text"))
    train_docs = labelled.filter(F.col("doc_id") % holdout_mod != 0).select("doc_id", "label")
    test_docs = labelled.filter(F.col("doc_id") % holdout_mod == 0).select("doc_id")
    model = nb.train(train_docs, postings.join(train_docs.select("doc_id"), "doc_id"))
    return nb.predict(model, test_docs, postings)


# ---------------------------------------------------------------- orders and events

def orders_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most expensive orders (ties by order key, nulls last) with their rank."""
    orders = read_table(spark, base_dir, "orders")
    order = [F.desc_nulls_last("o_totalprice"), F.asc_nulls_last("o_orderkey")]
    top = orders.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def orders_nation_summary(spark: SparkSession, base_dir: str, year: int = 1997) -> DataFrame:
    """Orders and revenue of one calendar year per customer nation."""
    orders = read_table(spark, base_dir, "orders").filter(
        (F.col("o_orderdate") >= F.lit(f"{year}-01-01").cast("timestamp_ntz"))
        & (F.col("o_orderdate") < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz")))
    customer = read_table(spark, base_dir, "customer").select("c_custkey", "c_nationkey")
    nation = read_table(spark, base_dir, "nation").select("n_nationkey", "n_name")
    joined = (orders.join(customer, orders["o_custkey"] == customer["c_custkey"])
              .join(bounded_broadcast(nation), F.col("c_nationkey") == F.col("n_nationkey")))
    return joined.groupBy("n_nationkey", "n_name").agg(F.count(F.lit(1)).alias("orders"),
                                                       F.sum("o_totalprice").alias("total"))


def events_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and total value per day and event type."""
    events = read_table(spark, base_dir, "events").filter(F.col("ts").isNotNull())
    return events.groupBy(F.to_date("ts").alias("day"), "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))


# ---------------------------------------------------------------- co-purchase graph

def copurchase(lineitem: DataFrame) -> DataFrame:
    """(src, dst, weight): parts src < dst sharing ``weight`` distinct orders.

    The lines are dealt by order to as many tasks as their number asks for, and
    there lose their copies and meet each other, so no task grows with the table.
    The pairs outnumber the lines several times, so they are counted first and
    dealt to tasks by their own number.
    """
    lines = lineitem.filter(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()) \
        .select(F.col("l_orderkey").alias("o"), F.col("l_partkey").alias("p"))
    baskets = spread(lines, lines.count(), "o").distinct()
    a, b = baskets.alias("a"), baskets.alias("b")
    pairs = a.join(b, (F.col("a.o") == F.col("b.o")) & (F.col("a.p") < F.col("b.p"))) \
        .select(F.col("a.p").alias("src"), F.col("b.p").alias("dst"))
    sizes = baskets.groupBy("o").agg(F.count(F.lit(1)).alias("n"))
    number = sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    return spread(pairs, number, "src", "dst").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return copurchase(read_table(spark, base_dir, "lineitem"))


def copurchase_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part co-purchase graph."""
    return _edges(spark, base_dir)


def copurchase_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of triangles in the undirected co-purchase graph."""
    return graph.triangle_count(_edges(spark, base_dir).select("src", "dst"))


def copurchase_pagerank(spark: SparkSession, base_dir: str, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of parts over both directions of the co-purchase edges."""
    # The edges feed the links, the vertices and the rounds.
    edges = materialise(_edges(spark, base_dir))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    links = graph.normalise_out_weights(both.withColumn("weight", F.col("weight").cast("double")))
    vertices = both.select(F.col("src").alias("id")).distinct().withColumn("group", F.lit(0))
    scores = graph.pagerank(links, vertices, rounds, damping)
    return scores.select(F.col("id").alias("part"), "score")


def copurchase_components(spark: SparkSession, base_dir: str, min_weight: int = 2) -> DataFrame:
    """Components of the co-purchase graph restricted to edges of weight >= min_weight."""
    strong = _edges(spark, base_dir).filter(F.col("weight") >= min_weight)
    labels = graph.connected_components(strong.select("src", "dst"))
    return labels.select(F.col("id").alias("part"), F.col("label").alias("component"))


def copurchase_core_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep each part sits in the dense core of the co-purchase graph."""
    cores = graph.core_numbers(_edges(spark, base_dir).select("src", "dst"))
    return cores.select(F.col("id").alias("part"), F.col("core").cast("int"))


# ---------------------------------------------------------------- embeddings

def valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """(id, vec) for rows whose vector is complete and as long as that of the smallest such vec_id."""
    complete = embeddings.filter(F.col("embedding").isNotNull()
                                 & F.forall("embedding", lambda v: v.isNotNull()))
    first = complete.orderBy("vec_id").select(F.size("embedding").alias("d")).first()
    if first is None:
        return complete.select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vec"))
    return complete.filter(F.size("embedding") == first["d"]).select(
        F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("vec"))


def similar_vectors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most similar vectors of every embedding by cosine; rows that are not finite or all zero are left out."""
    finite = F.forall("embedding", lambda v: ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    vectors = valid_embeddings(read_table(spark, base_dir, "embeddings").filter(finite)).dropDuplicates(["id"])
    return neighbours.similar_vectors(vectors, k).select(
        F.col("id").alias("vec_id"), "rank", F.col("neighbour").alias("neighbour_id"), "similarity")


def embeddings_kmeans(spark: SparkSession, base_dir: str, k: int = 10, rounds: int = 5) -> DataFrame:
    """Lloyd k-means over the embeddings, seeded with the k smallest vec_id vectors."""
    vectors = valid_embeddings(read_table(spark, base_dir, "embeddings"))
    seeds = [r["vec"] for r in vectors.orderBy("id").limit(k).collect()]
    result = kmeans.lloyd(vectors, seeds, rounds)
    return result.assignments.select(F.col("id").alias("vec_id"), F.col("cluster").cast("int"))


# Reference SQL (DuckDB) for document word counts: lower-cased Unicode letter runs.
DOCUMENT_WORD_COUNT_SQL = r"""
SELECT term, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
GROUP BY term
"""

# Reference SQL for document lines holding four ASCII digits, numbered from 1.
DOCUMENT_GREP_SQL = r"""
SELECT doc_id, CAST(i AS INT) AS line_no, line
FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS i
      FROM documents WHERE text IS NOT NULL)
WHERE regexp_matches(line, '[0-9]{4}')
"""

# Reference SQL for document postings.
DOCUMENT_POSTINGS_SQL = r"""
SELECT term, doc_id, count(*) AS tf
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
GROUP BY term, doc_id
"""

# Reference SQL for document TF-IDF, N counting every documents row.
DOCUMENT_TFIDF_SQL = r"""
WITH p AS (SELECT doc_id, term, count(*) AS tf
           FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents)
           GROUP BY doc_id, term),
d AS (SELECT term, count(*) AS df FROM p GROUP BY term)
SELECT doc_id, term, tf * ln((SELECT count(*) FROM documents) / df) AS score FROM p JOIN d USING (term)
"""

# Reference SQL for the daily event summary.
EVENT_DAILY_SUMMARY_SQL = r"""
SELECT CAST(ts AS DATE) AS day, event_type, count(*) AS n, sum(value) AS total
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

# Reference SQL for the hundred most expensive orders.
ORDER_TOP_K_SQL = r"""
SELECT *, CAST(row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS INT) AS rank
FROM orders QUALIFY rank <= 100
"""

# Reference SQL for 1997 orders and revenue per customer nation.
NATION_REVENUE_SQL = r"""
SELECT n_nationkey, n_name, count(*) AS orders, sum(o_totalprice) AS total
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
WHERE o_orderdate >= TIMESTAMP '1997-01-01' AND o_orderdate < TIMESTAMP '1998-01-01'
GROUP BY ALL
"""

# Reference SQL for the part co-purchase edges.
COPURCHASE_EDGES_SQL = r"""
WITH b AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
SELECT x.p AS src, y.p AS dst, count(*) AS weight FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL
"""

# Reference SQL for the ten most frequent terms of each document source.
SOURCE_TOP_TERMS_SQL = r"""
WITH t AS (SELECT source, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS term FROM documents WHERE text IS NOT NULL),
c AS (SELECT source, term, count(*) AS n FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, term) AS rk FROM c)
SELECT source, term, n, CAST(rk AS INT) AS rank FROM r WHERE rk <= 10
"""
