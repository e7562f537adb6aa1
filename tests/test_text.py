from pyspark.sql import functions as F

from lodestar.functions.codes import clean_code, is_six_digits
from lodestar.functions.text import is_blank, letter_runs, normalise_ws, trim_ws, words, ws_tokens


def test_white_space_tokens_cover_unicode_spaces(spark):
    rows = [("　　甲 乙\t丙　丁  ，  戊\x1c己 ",), (None,), ("",), ("　 \t",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(ws_tokens(F.col("t")).alias("tok"), words(F.col("t")).alias("w"),
                    is_blank(F.col("t")).alias("blank"), normalise_ws(F.col("t")).alias("norm")).collect()
    assert out[0]["tok"] == ["甲", "乙", "丙", "丁", "，", "戊", "己"]
    assert out[0]["w"] == ["甲", "乙", "丙", "丁", "戊", "己"]
    assert out[0]["norm"] == "甲 乙 丙 丁 ， 戊 己"
    assert [r["tok"] for r in out[1:]] == [[], [], []]
    assert [r["blank"] for r in out] == [False, True, True, True]


def test_trim_and_letter_runs(spark):
    df = spark.createDataFrame([(" 名字　", "Héllo, WÖRLD 42 naïve"), (None, None)], "a string, b string")
    out = df.select(trim_ws(F.col("a")).alias("a"), letter_runs(F.col("b")).alias("b")).collect()
    assert out[0]["a"] == "名字"
    assert out[0]["b"] == ["héllo", "wörld", "naïve"]
    assert out[1]["b"] is None


def test_clean_code(spark):
    codes = [" 600000 ", "SH600001", "sz000002", "Bj830003", "SHSH600004", "60000", "999999", None, "SH 600005"]
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    out = df.select(clean_code(F.col("c")).alias("x"), is_six_digits(clean_code(F.col("c"))).alias("ok")).collect()
    assert [r["x"] for r in out] == ["600000", "600001", "000002", "830003", "SH600004", "60000", "999999", None,
                                     " 600005"]
    assert [r["ok"] for r in out] == [True, True, True, True, False, False, True, False, False]
