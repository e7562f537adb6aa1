"""Role (character) network of the novels.

A role is mentioned by a white-space token equal to its trimmed name or one of
its trimmed aliases, only in lines of the role's own book; a token that names
several roles of that book (a shared title) mentions none.  From the mentions
come co-occurrence counts (distinct lines naming both roles), the directed
relation graph with per-source normalised weights, and the graph jobs on it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import trim_ws, ws_tokens
from ..operators import graph
from ..operators.joins import bounded_broadcast
from ..operators.ranking import global_row_number, top_k_per_group
from ..session import materialise
from ..sources.tables import read_table
from .corpus import distinct_lines, raw_lines


# ---------------------------------------------------------------- dictionary

def role_forms(roles: DataFrame) -> DataFrame:
    """(book_id, role_id, form, untrimmed): the name and every alias of each role."""
    named = roles.select("book_id", "role_id", F.col("name").alias("raw"))
    aliased = roles.select("book_id", "role_id", F.explode("aliases").alias("raw"))
    forms = named.unionByName(aliased).filter(F.col("raw").isNotNull())
    forms = forms.select("book_id", "role_id", trim_ws(F.col("raw")).alias("form"),
                         (trim_ws(F.col("raw")) != F.col("raw")).alias("untrimmed"))
    return forms.filter(F.col("form") != "")


def unique_forms(roles: DataFrame) -> DataFrame:
    """(book_id, form, role_id) for forms that name exactly one role of their book."""
    forms = role_forms(roles).select("book_id", "form", "role_id").distinct()
    owners = forms.groupBy("book_id", "form").agg(F.count(F.lit(1)).alias("_roles"), F.min("role_id").alias("role_id"))
    return owners.filter(F.col("_roles") == 1).select("book_id", "form", "role_id")


# ---------------------------------------------------------------- mentions

def line_mentions(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """(line_id, book_id, file_name, line_no, loaded_at, role_id, n) for every mentioned role of a line.

    Tokens of every raw row are looked up in the broadcast form table (a hash
    join inside the scan stage).  Copies of a line are removed on the hits, not
    on the text: hits are first counted per physical row, then the copies of a
    line (which carry identical counts) collapse by taking the max.  Only hits
    are shuffled, so the cost of deduplication follows the number of mentions
    rather than the size of the corpus.
    """
    forms = bounded_broadcast(unique_forms(roles))
    rows = lines.select("line_id", "book_id", "file_name", "line_no", "loaded_at", "text",
                        F.monotonically_increasing_id().alias("_row"))
    tokens = rows.select("line_id", "book_id", "file_name", "line_no", "loaded_at", "_row",
                         F.explode(ws_tokens(F.col("text"))).alias("form"))
    hits = tokens.join(forms, ["book_id", "form"])
    keys = ["line_id", "book_id", "file_name", "line_no", "loaded_at", "role_id"]
    per_row = hits.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(*keys).agg(F.max("n").alias("n"))


def line_mentions_deduplicated_text(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """Same result as ``line_mentions``, deduplicating the line text first (a reference plan)."""
    clean = distinct_lines(lines, "book_id", "file_name", "loaded_at", "text")
    tokens = clean.select("line_id", "book_id", "file_name", "loaded_at",
                          F.explode(ws_tokens(F.col("text"))).alias("form"))
    matched = tokens.join(unique_forms(roles), ["book_id", "form"])
    return (matched.groupBy("line_id", "book_id", "file_name", "loaded_at", "role_id")
            .agg(F.count(F.lit(1)).alias("n")))


def cooccurrence(mentions: DataFrame) -> DataFrame:
    """(role_a, role_b, book_id, lines): distinct lines mentioning both roles, role_a < role_b."""
    m = mentions.select("line_id", "book_id", "role_id")
    pairs = (m.alias("a").join(m.alias("b"), (F.col("a.line_id") == F.col("b.line_id"))
                               & (F.col("a.role_id") < F.col("b.role_id")))
             .select(F.col("a.role_id").alias("role_a"), F.col("b.role_id").alias("role_b"),
                     F.col("a.book_id").alias("book_id")))
    return pairs.groupBy("role_a", "role_b", "book_id").agg(F.count(F.lit(1)).alias("lines"))


def relation_graph(pairs: DataFrame) -> DataFrame:
    """(src, dst, lines, weight): both directions of every pair, weights summing to one per src."""
    both = (pairs.select(F.col("role_a").alias("src"), F.col("role_b").alias("dst"), "lines")
            .unionByName(pairs.select(F.col("role_b").alias("src"), F.col("role_a").alias("dst"), "lines")))
    total = F.sum("lines").over(Window.partitionBy("src"))
    return both.withColumn("weight", F.col("lines") / total)


def _inputs(spark: SparkSession, base_dir: str):
    return raw_lines(spark, base_dir), read_table(spark, base_dir, "role_names")


def _mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    lines, roles = _inputs(spark, base_dir)
    return line_mentions(lines, roles)


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cooccurrence(_mentions(spark, base_dir))


def _graph_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role pairs written once for the graph jobs, which read them for both edges and nodes.

    The pair table is bounded by the dictionary (pairs of roles of one book), not by
    the corpus, so the write is small while the scan it saves is the whole corpus.
    """
    return materialise(_pairs(spark, base_dir))


# ---------------------------------------------------------------- jobs

def role_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (line, role) mention with the number of mentioning tokens."""
    return _mentions(spark, base_dir).select("line_id", "book_id", "role_id", "n")


def role_mention_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Roles of each book ranked by mentioning tokens (ties by smaller role_id)."""
    lines, roles = _inputs(spark, base_dir)
    m = line_mentions(lines, roles)
    totals = m.groupBy("book_id", "role_id").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("lines"))
    names = roles.select("role_id", trim_ws(F.col("name")).alias("name"))
    # One row per mentioned role: a book's window is bounded by its dictionary entries.
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.partitionBy("book_id").orderBy(F.desc("mentions"), F.asc("role_id"))))
    return (ranked.join(bounded_broadcast(names), "role_id")
            .select("book_id", "role_id", "name", "mentions", "lines", F.col("rank").cast("int")))


def role_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines in which two roles are both mentioned."""
    return _pairs(spark, base_dir).select("role_a", "role_b", "book_id", "lines")


def role_cooccurrence_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role pair co-occurrence per novel file."""
    m = _mentions(spark, base_dir).select("line_id", "file_name", "role_id")
    pairs = (m.alias("a").join(m.alias("b"), (F.col("a.line_id") == F.col("b.line_id"))
                               & (F.col("a.role_id") < F.col("b.role_id")))
             .select(F.col("a.file_name").alias("file_name"), F.col("a.role_id").alias("role_a"),
                     F.col("b.role_id").alias("role_b")))
    return pairs.groupBy("file_name", "role_a", "role_b").agg(F.count(F.lit(1)).alias("lines"))


def role_relation_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed relation graph with each role's outgoing weights summing to one."""
    return relation_graph(_pairs(spark, base_dir)).select("src", "dst", "lines", "weight")


def _node_books(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.col("role_a").alias("id"), "book_id")
            .unionByName(pairs.select(F.col("role_b").alias("id"), "book_id")).distinct())


def rank_score():
    """PageRank score as used for ranking: rounded to 12 places.

    Roles in symmetric positions have mathematically equal scores, but sums taken in
    a different order differ in the last bits; rounding makes them true ties, which
    then go to the smaller role id.
    """
    return F.round("score", 12)


def role_pagerank(spark: SparkSession, base_dir: str, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank over the whole normalised relation graph, ranked overall."""
    pairs = _graph_pairs(spark, base_dir)
    nodes = _node_books(pairs)
    scores = graph.pagerank(relation_graph(pairs), nodes.select("id", F.lit(0).alias("group")), rounds, damping)
    scored = scores.join(nodes, "id").select(F.col("id").alias("role_id"), "book_id", "score")
    ranked = global_row_number(scored, [F.desc(rank_score()), F.asc("role_id")], "rank")
    return ranked.select("role_id", "book_id", "score", F.col("rank").cast("int"))


def role_pagerank_per_book(spark: SparkSession, base_dir: str, rounds: int = 20,
                           damping: float = 0.85) -> DataFrame:
    """PageRank computed separately inside each book's relation graph."""
    pairs = _graph_pairs(spark, base_dir)
    nodes = _node_books(pairs)
    scores = graph.pagerank(relation_graph(pairs), nodes.select("id", F.col("book_id").alias("group")),
                            rounds, damping)
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("group").orderBy(F.desc(rank_score()), F.asc("id"))))
    return ranked.select(F.col("group").alias("book_id"), F.col("id").alias("role_id"), "score",
                         F.col("rank").cast("int"))


def role_label_propagation(spark: SparkSession, base_dir: str, max_rounds: int = 30) -> DataFrame:
    """Communities by weighted label propagation on the relation graph."""
    pairs = _graph_pairs(spark, base_dir)
    nodes = _node_books(pairs)
    labels = graph.label_propagation(relation_graph(pairs), nodes.select("id"), max_rounds)
    sized = labels.withColumn("community_size", F.count(F.lit(1)).over(Window.partitionBy("label")))
    return (sized.join(nodes, "id")
            .select(F.col("id").alias("role_id"), "book_id", F.col("label").cast("int").alias("community"),
                    "community_size"))


def role_pair_first_meeting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each co-occurring role pair first appears together, in reading order.

    Reading order is file name, then line number, then line id.  The first line is
    a min-of-struct aggregate, combined map-side, so a pair met on a third of all
    lines still sends one partial row per task, not its lines, to the reducer.
    """
    m = _mentions(spark, base_dir).select("line_id", "book_id", "file_name", "line_no", "role_id")
    pairs = (m.alias("a").join(m.alias("b"), (F.col("a.line_id") == F.col("b.line_id"))
                               & (F.col("a.role_id") < F.col("b.role_id")))
             .select(F.col("a.role_id").alias("role_a"), F.col("b.role_id").alias("role_b"),
                     F.col("a.book_id").alias("book_id"),
                     F.struct(F.col("a.file_name").alias("file_name"), F.col("a.line_no").alias("line_no"),
                              F.col("a.line_id").alias("line_id")).alias("at")))
    first = pairs.groupBy("role_a", "role_b", "book_id").agg(F.min("at").alias("first"),
                                                             F.count(F.lit(1)).alias("lines"))
    return first.select("role_a", "role_b", "book_id", F.col("first.file_name").alias("file_name"),
                        F.col("first.line_no").alias("line_no"), F.col("first.line_id").alias("line_id"), "lines")


def role_mention_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions of each role file by file in reading order, with a running total.

    Files of a book are read in file-name order (volume, then chapter).  The
    running total is a window over one role's files, which the number of files of
    its book bounds, so a much-mentioned role does not make a large window.
    """
    m = _mentions(spark, base_dir)
    per_file = m.groupBy("book_id", "role_id", "file_name").agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("lines"))
    reading = Window.partitionBy("role_id").orderBy("file_name").rowsBetween(Window.unboundedPreceding, 0)
    return per_file.select("book_id", "role_id", "file_name", "mentions", "lines",
                           F.sum("mentions").over(reading).alias("cumulative_mentions"))


def role_graph_components(spark: SparkSession, base_dir: str, min_lines: int = 2) -> DataFrame:
    """Connected components of the co-occurrence graph restricted to pairs with >= min_lines lines."""
    pairs = _pairs(spark, base_dir).filter(F.col("lines") >= min_lines)
    labels = graph.connected_components(pairs.select(F.col("role_a").alias("src"), F.col("role_b").alias("dst")))
    sized = labels.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("label")))
    return sized.select(F.col("id").cast("int").alias("role_id"), F.col("label").cast("int").alias("component"),
                        "size")


def role_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many roles of each book have each number of distinct partners (0 included)."""
    lines, roles = _inputs(spark, base_dir)
    pairs = cooccurrence(line_mentions(lines, roles))
    ends = (pairs.select(F.col("role_a").alias("role_id"))
            .unionByName(pairs.select(F.col("role_b").alias("role_id"))))
    degree = ends.groupBy("role_id").agg(F.count(F.lit(1)).alias("degree"))
    every = roles.select("role_id", "book_id").distinct()
    full = every.join(degree, "role_id", "left").select("book_id", F.coalesce("degree", F.lit(0)).alias("degree"))
    return (full.groupBy("book_id", "degree").agg(F.count(F.lit(1)).alias("roles"))
            .select("book_id", F.col("degree").cast("int"), "roles"))


def role_top_partners(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Each role's k strongest partners by shared lines (ties by smaller partner id)."""
    rel = relation_graph(_pairs(spark, base_dir))
    shares = rel.select(F.col("src").alias("role_id"), F.col("dst").alias("partner"), "lines",
                        F.col("weight").alias("share"))
    top = top_k_per_group(shares, ["role_id"], [F.desc("lines"), F.asc("partner")], k, salt_cols=["partner"])
    return top.select("role_id", "partner", "lines", "share", F.col("rank").cast("int"))


def role_graph_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hops from each book's most mentioned role over the undirected co-occurrence graph."""
    lines, roles = _inputs(spark, base_dir)
    # Mentions feed the lead roles, the pairs and the final join: write them once.
    m = materialise(line_mentions(lines, roles).select("line_id", "book_id", "role_id", "n"))
    totals = m.groupBy("book_id", "role_id").agg(F.sum("n").alias("mentions"))
    lead = (totals.groupBy("book_id")
            .agg(F.max(F.struct(F.col("mentions"), (-F.col("role_id")).alias("neg"))).alias("_b"))
            .select("book_id", (-F.col("_b.neg")).alias("id")))
    pairs = cooccurrence(m)
    hops = graph.bfs_hops(pairs.select(F.col("role_a").alias("src"), F.col("role_b").alias("dst")),
                          lead.select("id"))
    return (hops.join(lead.select("book_id", F.col("id").alias("source")), "source")
            .select("book_id", F.col("id").cast("int").alias("role_id"), F.col("hops").cast("int")))


def file_lead_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most mentioned role of every novel file, with the number of roles in the file."""
    m = _mentions(spark, base_dir)
    per_role = m.groupBy("file_name", "book_id", "role_id").agg(F.sum("n").alias("mentions"))
    lead = per_role.groupBy("file_name", "book_id").agg(
        F.max(F.struct(F.col("mentions"), (-F.col("role_id")).alias("neg"))).alias("_b"),
        F.count(F.lit(1)).alias("roles"))
    return lead.select("file_name", "book_id", (-F.col("_b.neg")).cast("int").alias("role_id"),
                       F.col("_b.mentions").alias("mentions"), "roles")


def book_role_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each book's lines naming a role, roles seen and roles listed."""
    lines, roles = _inputs(spark, base_dir)
    books = read_table(spark, base_dir, "books").select("book_id", "title")
    per_book = (lines.select("book_id", "line_id").distinct()
                .groupBy("book_id").agg(F.count(F.lit(1)).alias("lines")))
    m = line_mentions(lines, roles)
    seen = m.groupBy("book_id").agg(F.countDistinct("line_id").alias("lines_with_role"),
                                    F.countDistinct("role_id").alias("roles_seen"))
    listed = roles.groupBy("book_id").agg(F.countDistinct("role_id").alias("roles_listed"))
    out = (books.join(per_book, "book_id", "left").join(seen, "book_id", "left").join(listed, "book_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "book_id", "title", F.coalesce("lines", zero).alias("lines"),
        F.coalesce("lines_with_role", zero).alias("lines_with_role"),
        F.when(F.coalesce("lines", zero) > 0, F.coalesce("lines_with_role", zero) / F.col("lines")).alias("coverage"),
        F.coalesce("roles_seen", zero).alias("roles_seen"), F.coalesce("roles_listed", zero).alias("roles_listed"))


def unmentioned_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary roles never mentioned in their book, flagged when a form is shared."""
    lines, roles = _inputs(spark, base_dir)
    mentioned = line_mentions(lines, roles).select("role_id").distinct()
    forms = role_forms(roles).select("book_id", "form", "role_id").distinct()
    shared = (forms.groupBy("book_id", "form").agg(F.countDistinct("role_id").alias("_n"))
              .filter(F.col("_n") > 1).select("book_id", "form"))
    ambiguous = forms.join(shared, ["book_id", "form"]).select("role_id").distinct().withColumn("ambiguous", F.lit(True))
    never = roles.select("role_id", "book_id", trim_ws(F.col("name")).alias("name")).join(mentioned, "role_id", "left_anti")
    return (never.join(ambiguous, "role_id", "left")
            .select("role_id", "book_id", "name", F.coalesce("ambiguous", F.lit(False)).alias("ambiguous")))


def role_alias_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names and aliases shared by several roles of a book, or stored with stray white space."""
    forms = role_forms(read_table(spark, base_dir, "role_names"))
    grouped = forms.groupBy("book_id", "form").agg(
        F.array_sort(F.collect_set("role_id")).alias("roles"), F.max(F.col("untrimmed").cast("int")).alias("_u"))
    return (grouped.filter((F.size("roles") >= 2) | (F.col("_u") == 1))
            .select("book_id", "form", "roles", (F.col("_u") == 1).alias("untrimmed")))


def role_book_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each role with its book title and author pen name (inner join on book_id)."""
    roles = read_table(spark, base_dir, "role_names")
    books = read_table(spark, base_dir, "books").select("book_id", "title", "pen_name")
    alias_count = F.size(F.array_distinct(F.filter(
        F.transform(F.coalesce(F.col("aliases"), F.array().cast("array<string>")), lambda a: trim_ws(a)),
        lambda a: a.isNotNull() & (a != F.lit(""))))).cast("int")
    return (roles.join(bounded_broadcast(books), "book_id")
            .select("role_id", "book_id", trim_ws(F.col("name")).alias("name"), "title", "pen_name", "faction",
                    alias_count.alias("alias_count")))


def shared_role_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed role names used by roles of two or more books."""
    roles = read_table(spark, base_dir, "role_names").select(trim_ws(F.col("name")).alias("name"), "book_id", "role_id")
    grouped = roles.groupBy("name").agg(F.array_sort(F.collect_set("book_id")).alias("books"),
                                        F.array_sort(F.collect_set("role_id")).alias("roles"))
    return grouped.filter(F.size("books") >= 2)


# ---------------------------------------------------------------- itemsets

def _transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """(line_id, role_id), written once: every itemset level reads them."""
    return materialise(_mentions(spark, base_dir).select("line_id", "role_id").distinct())


def frequent_role_sets(tx: DataFrame, min_share: float = 0.001, max_size: int = 3):
    """Apriori over (line_id, role_id) transactions: frequent itemsets of size 1..max_size.

    Returns (itemsets DataFrame[items, size, support_count], T).  Each level joins
    the transactions with the frequent sets of the level below, so only candidates
    whose every subset is frequent are counted.
    """
    total = tx.select("line_id").distinct().count()
    min_count = max(2, math.ceil(min_share * total))
    singles = tx.groupBy("role_id").agg(F.count(F.lit(1)).alias("support_count")).filter(
        F.col("support_count") >= min_count)
    levels = [singles.select(F.array("role_id").alias("items"), "support_count")]
    frequent_items = tx.join(singles.select("role_id"), "role_id")
    current = frequent_items.select("line_id", F.array("role_id").alias("items"))
    for size in range(2, max_size + 1):
        grown = (current.join(frequent_items, "line_id")
                 .filter(F.col("role_id") > F.element_at("items", -1))
                 .select("line_id", F.concat("items", F.array("role_id")).alias("items")))
        counts = grown.groupBy("items").agg(F.count(F.lit(1)).alias("support_count")).filter(
            F.col("support_count") >= min_count)
        if size > 2:
            # Every (size-1)-subset must itself be frequent.
            prev = levels[-1].select(F.col("items").alias("sub"))
            subsets = counts.select("items", F.explode(F.transform(
                F.sequence(F.lit(1), F.lit(size)),
                lambda i: F.filter(F.col("items"), lambda x, j: j != i - 1))).alias("sub"))
            ok = (subsets.join(prev, "sub").groupBy("items").agg(F.count(F.lit(1)).alias("_k"))
                  .filter(F.col("_k") == size).select("items"))
            counts = counts.join(ok, "items")
        levels.append(counts)
        current = grown.join(counts.select("items"), "items")
    result = levels[0]
    for lvl in levels[1:]:
        result = result.unionByName(lvl)
    return result.withColumn("size", F.size("items")), total


def role_frequent_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sets of 1 to 3 roles mentioned together in at least max(2, ceil(0.1% of T)) lines."""
    sets, total = frequent_role_sets(_transactions(spark, base_dir))
    return sets.select(F.col("items").cast("array<int>"), F.col("size").cast("int"), "support_count",
                       (F.col("support_count") / F.lit(float(total))).alias("support"))


def role_association_rules(spark: SparkSession, base_dir: str, min_confidence: float = 0.3) -> DataFrame:
    """Rules (S - c) => c from frequent role sets, with confidence and lift."""
    sets, total = frequent_role_sets(_transactions(spark, base_dir))
    sets = sets.select("items", "support_count", "size")
    big = sets.filter(F.col("size") >= 2)
    rules = big.select("items", "support_count",
                       F.explode(F.col("items")).alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    ante = sets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("_ante"))
    single = sets.filter(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                    F.col("support_count").alias("_cons"))
    joined = rules.join(ante, "antecedent").join(single, "consequent")
    conf = F.col("support_count") / F.col("_ante")
    out = joined.select(F.col("antecedent").cast("array<int>"), F.col("consequent").cast("int"), "support_count",
                        conf.alias("confidence"),
                        (conf / (F.col("_cons") / F.lit(float(total)))).alias("lift"))
    return out.filter(F.col("confidence") >= min_confidence)


# Reference SQL (DuckDB) for role mentions: white-space tokens of deduplicated lines equal to a
# trimmed name or alias naming exactly one role of the line's book.
_MENTION_CTES = r"""
WITH forms AS (
  SELECT DISTINCT book_id, role_id, regexp_replace(f, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS form
  FROM (SELECT book_id, role_id, name AS f FROM role_names
        UNION ALL SELECT book_id, role_id, unnest(aliases) AS f FROM role_names)
  WHERE f IS NOT NULL),
uniq AS (SELECT book_id, form, min(role_id) AS role_id FROM forms WHERE form <> ''
         GROUP BY book_id, form HAVING count(DISTINCT role_id) = 1),
lines AS (SELECT line_id, any_value(book_id) AS book_id, any_value(file_name) AS file_name,
                 any_value(line_no) AS line_no, any_value(text) AS text
          FROM novel_lines GROUP BY line_id),
toks AS (SELECT line_id, book_id, file_name, line_no, unnest(regexp_split_to_array(text, '[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS form
         FROM lines WHERE text IS NOT NULL),
mentions AS (SELECT line_id, toks.book_id AS book_id, file_name, line_no, role_id, count(*) AS n
             FROM toks JOIN uniq ON toks.book_id = uniq.book_id AND toks.form = uniq.form GROUP BY ALL)
"""

ROLE_MENTIONS_SQL = _MENTION_CTES + "SELECT line_id, book_id, role_id, n FROM mentions"

# Reference SQL for role co-occurrence: distinct lines naming both roles.
ROLE_PAIRS_SQL = _MENTION_CTES + r"""
SELECT a.role_id AS role_a, b.role_id AS role_b, a.book_id AS book_id, count(*) AS lines
FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.role_id < b.role_id GROUP BY ALL
"""

# The trim expression of the dictionary forms above, for names in the statements below.
_TRIM_NAME = r"""regexp_replace(r.name, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')"""

_PAIR_CTES = _MENTION_CTES + r""",
pairs AS (SELECT a.role_id AS role_a, b.role_id AS role_b, a.book_id AS book_id, count(*) AS lines
          FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.role_id < b.role_id GROUP BY ALL),
rel AS (SELECT role_a AS src, role_b AS dst, lines FROM pairs UNION ALL SELECT role_b, role_a, lines FROM pairs)
"""

# Reference SQL for roles ranked by mentioning tokens within their book.
ROLE_MENTION_RANKING_SQL = _MENTION_CTES + r""",
t AS (SELECT book_id, role_id, CAST(sum(n) AS BIGINT) AS mentions, count(*) AS lines FROM mentions GROUP BY ALL)
SELECT t.book_id, t.role_id, """ + _TRIM_NAME + r""" AS name, mentions, lines,
       CAST(row_number() OVER (PARTITION BY t.book_id ORDER BY mentions DESC, t.role_id) AS INT) AS rank
FROM t JOIN role_names r USING (role_id)
"""

# Reference SQL for role pairs per file.
ROLE_PAIRS_BY_FILE_SQL = _MENTION_CTES + r"""
SELECT a.file_name, a.role_id AS role_a, b.role_id AS role_b, count(*) AS lines
FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.role_id < b.role_id GROUP BY ALL
"""

# Reference SQL for the directed, per-source normalised relation graph.
RELATION_GRAPH_SQL = _PAIR_CTES + r"""
SELECT src, dst, lines, lines / sum(lines) OVER (PARTITION BY src) AS weight FROM rel
"""

# Reference SQL for each role's three strongest partners.
TOP_PARTNERS_SQL = _PAIR_CTES + r""",
r AS (SELECT src, dst, lines, lines / sum(lines) OVER (PARTITION BY src) AS share,
             row_number() OVER (PARTITION BY src ORDER BY lines DESC, dst) AS rk FROM rel)
SELECT src AS role_id, dst AS partner, lines, share, CAST(rk AS INT) AS rank FROM r WHERE rk <= 3
"""

# Reference SQL for the degree distribution per book, roles without partners included.
DEGREE_DISTRIBUTION_SQL = _PAIR_CTES + r""",
deg AS (SELECT src AS role_id, count(DISTINCT dst) AS d FROM rel GROUP BY src),
every AS (SELECT DISTINCT role_id, book_id FROM role_names)
SELECT book_id, CAST(coalesce(d, 0) AS INT) AS degree, count(*) AS roles FROM every LEFT JOIN deg USING (role_id) GROUP BY ALL
"""

# Reference SQL for the lead role of each file.
FILE_LEAD_ROLE_SQL = _MENTION_CTES + r""",
per_role AS (SELECT file_name, any_value(book_id) AS book_id, role_id, CAST(sum(n) AS BIGINT) AS mentions
             FROM mentions GROUP BY file_name, role_id),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY mentions DESC, role_id) AS rk,
             count(*) OVER (PARTITION BY file_name) AS roles FROM per_role)
SELECT file_name, book_id, role_id, mentions, roles FROM r WHERE rk = 1
"""

# Reference SQL for the share of each book's lines naming a role.
BOOK_ROLE_COVERAGE_SQL = _MENTION_CTES + r""",
l AS (SELECT book_id, count(*) AS lines FROM lines GROUP BY book_id),
m AS (SELECT book_id, count(DISTINCT line_id) AS lwr, count(DISTINCT role_id) AS seen FROM mentions GROUP BY book_id),
listed AS (SELECT book_id, count(DISTINCT role_id) AS n FROM role_names GROUP BY book_id)
SELECT b.book_id, b.title, coalesce(l.lines, 0) AS lines, coalesce(lwr, 0) AS lines_with_role,
       CASE WHEN coalesce(l.lines, 0) > 0 THEN coalesce(lwr, 0) / l.lines END AS coverage,
       coalesce(seen, 0) AS roles_seen, coalesce(listed.n, 0) AS roles_listed
FROM books b LEFT JOIN l USING (book_id) LEFT JOIN m USING (book_id) LEFT JOIN listed USING (book_id)
"""

# Reference SQL for dictionary roles never mentioned in their book.
UNMENTIONED_ROLES_SQL = _MENTION_CTES + r""",
shared AS (SELECT DISTINCT f.role_id FROM forms f JOIN forms g
           ON f.book_id = g.book_id AND f.form = g.form AND f.role_id <> g.role_id WHERE f.form <> '')
SELECT r.role_id, r.book_id, """ + _TRIM_NAME + r""" AS name, r.role_id IN (SELECT role_id FROM shared) AS ambiguous
FROM role_names r WHERE r.role_id NOT IN (SELECT role_id FROM mentions)
"""

# Reference SQL for ambiguous or badly trimmed dictionary forms.
ALIAS_CONFLICTS_SQL = r"""
WITH raw AS (SELECT book_id, role_id, name AS f FROM role_names
             UNION ALL SELECT book_id, role_id, unnest(aliases) AS f FROM role_names),
f AS (SELECT book_id, role_id, t AS form, t <> f AS untrimmed
      FROM (SELECT *, regexp_replace(f, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
            FROM raw WHERE f IS NOT NULL))
SELECT book_id, form, list(DISTINCT role_id ORDER BY role_id) AS roles, bool_or(untrimmed) AS untrimmed
FROM f WHERE form <> '' GROUP BY ALL HAVING count(DISTINCT role_id) >= 2 OR bool_or(untrimmed)
"""

# Reference SQL for each role with its book (inner join) and distinct trimmed aliases.
ROLE_BOOK_JOIN_SQL = r"""
SELECT r.role_id, r.book_id, """ + _TRIM_NAME + r""" AS name, b.title, b.pen_name, r.faction,
       CAST((SELECT count(DISTINCT regexp_replace(a, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'))
             FROM unnest(coalesce(r.aliases, [])) u(a)
             WHERE regexp_replace(a, '^[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '') AS INT) AS alias_count
FROM role_names r JOIN books b USING (book_id)
"""

# Reference SQL for each role's mentions per file in reading order.
MENTION_TIMELINE_SQL = _MENTION_CTES + r""",
per_file AS (SELECT book_id, role_id, file_name, CAST(sum(n) AS BIGINT) AS mentions, count(*) AS lines
             FROM mentions GROUP BY ALL)
SELECT book_id, role_id, file_name, mentions, lines,
       CAST(sum(mentions) OVER (PARTITION BY role_id ORDER BY file_name
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_mentions
FROM per_file
"""

# Reference SQL for the first shared line of every role pair in reading order.
PAIR_FIRST_MEETING_SQL = _MENTION_CTES + r"""
SELECT a.role_id AS role_a, b.role_id AS role_b, a.book_id AS book_id,
       arg_min(a.file_name, (a.file_name, a.line_no, a.line_id)) AS file_name,
       arg_min(a.line_no, (a.file_name, a.line_no, a.line_id)) AS line_no,
       arg_min(a.line_id, (a.file_name, a.line_no, a.line_id)) AS line_id, count(*) AS lines
FROM mentions a JOIN mentions b ON a.line_id = b.line_id AND a.role_id < b.role_id GROUP BY ALL
"""
