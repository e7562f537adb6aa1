from collections import Counter

from lodestar.plans import corpus, novel


def _lines(spark):
    rows = [
        (1, 1, "a 甲"), (1, 1, "a 甲"),          # loaded twice
        (2, 1, None), (2, 1, None),              # null text, loaded twice
        (3, 2, "　乙 b"),                        # single copy
        (4, 2, ""), (5, 2, "c"), (5, 2, "c"), (5, 2, "c"),
    ]
    return spark.createDataFrame(rows, "line_id long, book_id int, text string")


def _rows(df):
    return Counter(tuple(r) for r in df.select("line_id", "book_id", "text").collect())


def test_distinct_lines_keeps_one_copy_per_line(spark):
    got = _rows(corpus.distinct_lines(_lines(spark), "book_id", "text"))
    assert got == Counter({(1, 1, "a 甲"): 1, (2, 1, None): 1, (3, 2, "　乙 b"): 1, (4, 2, ""): 1, (5, 2, "c"): 1})


def test_distinct_lines_without_repeats(spark):
    lines = spark.createDataFrame([(1, 1, "x"), (2, 1, "y")], "line_id long, book_id int, text string")
    assert _rows(corpus.distinct_lines(lines, "book_id", "text")) == Counter({(1, 1, "x"): 1, (2, 1, "y"): 1})


def test_large_corpus_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("id % 900 AS line_id", "1 AS book_id", "concat('word ', id % 900) AS text")
    got = corpus.distinct_lines(lines, "book_id", "text")
    assert got.rdd.getNumPartitions() == 20
    assert {r["text"] for r in got.collect()} == {f"word {i}" for i in range(900)} and got.count() == 900


def test_word_counts_of_a_large_corpus_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 50)
    lines = spark.range(1000).selectExpr("id % 900 AS line_id", "concat('f', id % 3) AS file_name", "concat('word word ', id % 9, ' ,') AS text")
    got = corpus.counted_words(lines, "file_name")
    assert got.rdd.getNumPartitions() == 20
    want = Counter()
    for i in range(900):
        want.update((f"f{i % 3}", word) for word in ("word", "word", str(i % 9)))
    assert {(r["file_name"], r["word"]): r["n"] for r in got.collect()} == want


def test_file_search_does_not_depend_on_how_words_are_dealt(spark, monkeypatch, scratch):
    lines = spark.range(600).selectExpr(
        "id % 500 AS line_id", "1 AS book_id", "concat('f', id % 500 % 7) AS file_name", "1 AS chapter_no", "1 AS line_no",
        "concat('w', id % 500 % 150, ' w', id % 500 % 130, ' w', id % 500 % 400) AS text", "timestamp_ntz'2020-01-01' AS loaded_at")
    lines.selectExpr("line_id", "book_id", "file_name", "chapter_no", "line_no", "text", "loaded_at").write.parquet(f"{scratch}/novel_lines.parquet")
    few = [tuple(r) for r in novel.novel_file_search(spark, scratch).collect()]
    dealt = []
    written = novel.materialise
    monkeypatch.setattr(corpus, "LINES_PER_TASK", 50)
    monkeypatch.setattr(novel, "materialise", lambda df: dealt.append(df.rdd.getNumPartitions()) or written(df))
    many = [tuple(r) for r in novel.novel_file_search(spark, scratch).collect()]
    assert dealt[0] == 12  # 600 rows
    assert few and [r[:3] for r in few] == [r[:3] for r in many]
    assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(few, many))
