import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lodestar.operators.dedupe import latest_per_key
from lodestar.operators.ranking import global_row_number, group_row_number, top_k_per_group


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    return [(i, rnd.choice(["a", "b", "c", None]), rnd.randint(0, 20)) for i in range(n)]


def test_global_row_number_matches_single_window(spark):
    df = spark.createDataFrame(_rows(), "id long, g string, v int")
    order = [F.desc("v"), F.asc("id")]
    got = {r["id"]: r["rank"] for r in global_row_number(df, order, "rank", partitions=7).collect()}
    want = {r["id"]: r["r"] for r in df.withColumn("r", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(want) + 1))


def test_global_row_number_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, v int")
    assert global_row_number(df, ["v", "id"]).count() == 0


def test_top_k_per_group_matches_window(spark):
    df = spark.createDataFrame(_rows(800, 5), "id long, g string, v int")
    order = [F.desc("v"), F.asc("id")]
    got = {(r["g"], r["rank"], r["id"]) for r in top_k_per_group(df, ["g"], order, 5, salts=4).collect()}
    ranked = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    want = {(r["g"], r["r"], r["id"]) for r in ranked.filter("r <= 5").collect()}
    assert got == want


def test_latest_per_key_keeps_newest_version(spark):
    rows = [(1, 10, "old"), (1, 20, "new"), (1, 20, "new"), (2, 5, "only"), (3, None, "null version"), (3, 1, "x")]
    df = spark.createDataFrame(rows, "k long, ver int, payload string")
    got = {r["k"]: (r["ver"], r["payload"]) for r in latest_per_key(df, ["k"], ["ver"]).collect()}
    assert got == {1: (20, "new"), 2: (5, "only"), 3: (1, "x")}


def test_group_row_number_matches_a_window(spark):
    rows = [(None if i % 7 == 0 else i % 3, (i * 37) % 101, i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    want = {}
    for g in {r[0] for r in rows}:
        for n, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2])), 1):
            want[r[2]] = n
    got = {r["id"]: r["rank"] for r in group_row_number(df, ["g"], [F.desc("v"), "id"]).collect()}
    assert got == want
