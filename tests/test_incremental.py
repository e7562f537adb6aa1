import os
from collections import Counter

from pyspark.sql import functions as F

from lodestar.plans import incremental as I
from lodestar.plans.roles import cooccurrence, line_mentions
from lodestar.sources.merge_log import MergeLog
from lodestar.sources.tables import read_table
from lodestar.sources.versioned import VersionedStore


def _same(a, b):
    cols = sorted(a.columns)
    return Counter(tuple(r) for r in a.select(*cols).collect()) == Counter(tuple(r) for r in b.select(*cols).collect())


def test_incremental_index_equals_full_build_and_is_idempotent(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    lines = read_table(spark, base, "novel_lines")
    store = MergeLog(spark, f"{scratch}/index")
    cut = F.lit(I.CUTOFF).cast("timestamp_ntz")
    I.merge_postings(store, lines.filter(F.col("loaded_at") < cut))
    batch = lines.filter(F.col("loaded_at") >= cut)
    I.merge_postings(store, batch)
    assert _same(I.stored_postings(store), I.postings_of(lines))
    I.merge_postings(store, batch)
    assert _same(I.stored_postings(store), I.postings_of(lines))
    # A batch without new lines writes no rows.
    assert store.read("postings", store.latest()).count() == 0


def test_incremental_edges_equal_full_recount(spark, data_dir, scratch):
    base = os.path.join(data_dir, "odd")
    lines = read_table(spark, base, "novel_lines")
    roles = read_table(spark, base, "role_names")
    store = MergeLog(spark, f"{scratch}/edges")
    cut = F.lit(I.CUTOFF).cast("timestamp_ntz")
    I.merge_pairs(store, lines.filter(F.col("loaded_at") < cut), roles)
    I.merge_pairs(store, lines.filter(F.col("loaded_at") >= cut), roles)
    I.merge_pairs(store, lines, roles)
    assert _same(I.stored_pairs(store), cooccurrence(line_mentions(lines, roles)))


def test_store_ignores_uncommitted_versions(spark, scratch):
    store = VersionedStore(spark, f"{scratch}/store")
    one = spark.createDataFrame([(1,)], "x int")
    store.commit(1, {"t": one}, "first")
    # A stopped merge leaves version 2 written without its marker.
    spark.createDataFrame([(2,)], "x int").write.parquet(f"{scratch}/store/v=00000002/t")
    fresh = VersionedStore(spark, f"{scratch}/store")
    assert fresh.latest() == 1 and fresh.note(1) == "first"
    assert [r["x"] for r in fresh.read("t").collect()] == [1]


def test_upsert_is_order_independent(spark, scratch):
    cols = "news_id long, stock_code string, headline string, source string, url string, " \
           "published_at timestamp_ntz, crawled_at timestamp_ntz"

    def rows(items):
        df = spark.createDataFrame([(i, "600000", h, "s", "u", None, None) for i, h, _ in items], cols)
        stamps = spark.createDataFrame([(i, h, c) for i, h, c in items], "news_id long, headline string, c string")
        return df.drop("crawled_at").join(stamps.drop("headline"), "news_id").withColumn(
            "crawled_at", F.col("c").cast("timestamp_ntz")).drop("c").dropDuplicates(["news_id", "crawled_at"])

    a = [(1, "a1", "2026-01-01 01:00:00"), (2, "b1", "2026-01-01 02:00:00")]
    b = [(1, "a2", "2026-01-02 01:00:00"), (3, "c1", "2026-01-02 02:00:00")]
    forward, backward = VersionedStore(spark, f"{scratch}/f"), VersionedStore(spark, f"{scratch}/b")
    for batch in (a, b, b):
        I.upsert_latest(forward, rows(batch), "")
    for batch in (b, a):
        I.upsert_latest(backward, rows(batch), "")
    got = {r["news_id"]: r["headline"] for r in I.stored_news(forward).collect()}
    assert got == {1: "a2", 2: "b1", 3: "c1"}
    assert _same(I.stored_news(forward), I.stored_news(backward))


def test_upsert_compacts_without_changing_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(I, "COMPACT_EVERY", 2)
    cols = "news_id long, stock_code string, headline string, source string, url string, " \
           "published_at timestamp_ntz, crawled_at timestamp_ntz"
    store = VersionedStore(spark, f"{scratch}/c")
    for day, (nid, head) in enumerate([(1, "x"), (2, "y"), (1, "z"), (3, "w"), (2, "v")], start=1):
        batch = spark.createDataFrame([(nid, "600000", head, "s", "u", None, None)], cols).withColumn(
            "crawled_at", F.lit(f"2026-01-{day:02d} 00:00:00").cast("timestamp_ntz"))
        I.upsert_latest(store, batch, str(day))
    assert store.has("news", 2) and store.has("news", 4) and not store.has("news", 5)
    got = {r["news_id"]: r["headline"] for r in I.stored_news(store).collect()}
    assert got == {1: "z", 2: "v", 3: "w"}
