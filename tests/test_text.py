"""Post text cleaning, numbering removal, line splitting and time formats."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelens.functions import text as tx

CLEANING = [
    ("Up 5% TODAY! https://example.com/x", ["up", "today"]),
    ("It's a long-term buy", ["its", "a", "longterm", "buy"]),
    ("股价上涨，很好 📈 ok", ["股价上涨很好", "ok"]),
    ("café élan", ["caf", "lan"]),
    ("awww so good", ["a", "good"]),
    ("  a\t\nb  ", ["a", "b"]),
    ("123 !!!", [""]),
    ("Visit WWW.Example.com now", ["visit", "now"]),
    ("x\x0by", ["x", "y"]),
    ("a b", ["ab"]),
    (None, None),
]


@pytest.mark.parametrize("text,tokens", CLEANING)
def test_cleaning(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.cleaned_tokens("t").alias("x")).first().x == tokens
    full = tx.clean_text(df, F.col("t")).first()
    assert full.cleaned_data == tokens


NUMBERING = [
    ("2. Shares rose. Nice", "Shares rose. Nice"),
    ("Shares rose. Nice", "Nice"),
    ("Up 1.5 points", "Up 1.5 points"),
]


@pytest.mark.parametrize("line,out", NUMBERING)
def test_strip_numbering(spark, line, out):
    df = spark.createDataFrame([(line,)], "l string")
    assert df.select(tx.strip_numbering("l").alias("x")).first().x == out


def test_anchored_numbering(spark):
    df = spark.createDataFrame([("12. Shares rose. Nice",), ("Shares rose. Nice",)], "l string")
    got = [r.x for r in df.select(tx.strip_numbering("l", anchored=True).alias("x")).collect()]
    assert got == ["Shares rose. Nice", "Shares rose. Nice"]


def test_kept_lines_match_python_strip(spark):
    # Made-up generated text block with CRLF ends, NBSP, tabs and blank lines.
    body = "Here are posts:\r\n1. First one. Great\r\n\r\n  \t\n2) second　\n   \n3. third "
    want = [s.strip() for s in body.split("\n") if s.strip()]
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(tx.kept_lines("b").alias("x")).first().x == want


def test_iso_utc_round_trip(spark):
    ts = dt.datetime(2025, 3, 3, 1, 2, 3, 4567)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    s = df.select(tx.iso_utc("ts").alias("s")).first().s
    assert s == "2025-03-03T01:02:03.004567Z"
    back = spark.createDataFrame([(s,)], "s string").select(tx.parse_iso_utc("s").alias("t")).first().t
    assert back == ts


@pytest.mark.parametrize("s,ok", [
    ("2025-03-03T01:02:03Z", True), ("2025-03-03T01:02:03.1Z", True), ("2025-03-03T01:02:03.123456Z", True),
    ("2025-03-03T01:02:03.1234567Z", False), ("2025/03/03 01:02", False), ("2025-02-30T01:02:03Z", False),
    ("2025-03-03T01:02:03Z\n", False), ("2025-03-03T01:02:03", False),
])
def test_strict_iso(spark, s, ok):
    df = spark.createDataFrame([(s,)], "s string")
    assert (df.select(tx.parse_iso_utc("s", strict=True).alias("t")).first().t is not None) == ok


def test_trimmed_tags(spark):
    rows = [([("1", " Ruilan Bank "), ("2", ""), ("3", "Ruilan Bank"), ("4", None), ("5", "\t")],)]
    df = spark.createDataFrame(rows, "r array<struct<id:string,tag:string>>")
    assert df.select(tx.trimmed_tags("r").alias("t")).first().t == ["Ruilan Bank"]
