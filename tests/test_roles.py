import os
from collections import Counter

from pyspark.sql import functions as F

from lodestar.plans import roles as R
from lodestar.sources.tables import SCHEMAS, read_table

ROLE_SCHEMA = SCHEMAS["role_names"]
LINE_SCHEMA = SCHEMAS["novel_lines"]


def _same(a, b):
    cols = sorted(a.columns)
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def _roles(spark):
    # Made-up dictionary: two roles of book 1 share the title "掌门"; role 3 belongs to book 2.
    rows = [(1, 1, " 张三", ["掌门", "三哥"], None, "M"), (2, 1, "李四　", ["掌门", ""], None, "F"),
            (3, 2, "张三", None, None, "U"), (4, 1, "王五", [], None, None)]
    return spark.createDataFrame(rows, ROLE_SCHEMA)


def _lines(spark):
    rows = [(10, 1, "f1", 1, 1, "张三 见 李四　掌门 张三", None), (10, 1, "f1", 1, 1, "张三 见 李四　掌门 张三", None),
            (11, 1, "f1", 1, 2, "三哥\t王五 张三丰", None), (12, 2, "f2", 1, 1, "张三 李四", None),
            (13, 1, "f1", 1, 3, None, None), (14, 1, "f1", 1, 4, "", None)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_mentions_follow_book_whole_tokens_and_ambiguity(spark):
    got = {(r["line_id"], r["role_id"], r["n"]) for r in R.line_mentions(_lines(spark), _roles(spark)).collect()}
    assert got == {(10, 1, 2), (10, 2, 1), (11, 1, 1), (11, 4, 1), (12, 3, 1)}


def test_mentions_join_plan_equals_text_dedup_plan(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    lines, roles = read_table(spark, base, "novel_lines"), read_table(spark, base, "role_names")
    a = R.line_mentions(lines, roles).select("line_id", "role_id", "n")
    b = R.line_mentions_deduplicated_text(lines, roles).select("line_id", "role_id", "n")
    assert _same(a, b)


def test_cooccurrence_counts_distinct_lines(spark):
    pairs = R.cooccurrence(R.line_mentions(_lines(spark), _roles(spark)))
    got = {(r["role_a"], r["role_b"], r["book_id"], r["lines"]) for r in pairs.collect()}
    assert got == {(1, 2, 1, 1), (1, 4, 1, 1)}
    rel = R.relation_graph(pairs)
    sums = {r["src"]: r["s"] for r in rel.groupBy("src").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())


def test_frequent_itemsets_apriori(spark):
    tx = [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (3, 2), (4, 1), (4, 4), (5, 4)]
    df = spark.createDataFrame(tx, "line_id long, role_id int")
    sets, total = R.frequent_role_sets(df, min_share=0.001)
    got = {tuple(r["items"]): r["support_count"] for r in sets.collect()}
    assert total == 5
    assert got == {(1,): 4, (2,): 3, (3,): 2, (4,): 2, (1, 2): 3, (1, 3): 2, (2, 3): 2, (1, 2, 3): 2}


def test_network_job_ranks_like_pagerank(spark, data_dir, scratch):
    from lodestar.plans import network_job, roles

    base = f"{data_dir}/sf0.001"
    report = network_job.role_network_job(spark, base, scratch)
    want = {(r.role_id, r.rank) for r in roles.role_pagerank(spark, base).collect()}
    assert {(r.role_id, r["rank"]) for r in report.collect()} == want
    again = network_job.role_network_job(spark, base, scratch)  # reads the finished stages
    assert {(r.role_id, r["rank"]) for r in again.collect()} == want
