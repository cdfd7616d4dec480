"""Tick and post payload decoding and encoding."""

import json
import math

from pyspark.sql import functions as F

from quotelens.functions import codec
from quotelens.operators import messages as ms
from quotelens.schemas import TICK_COLUMNS

BASE = {"_id": "67c51ecc7e0000000000015c", "time": 1740964524000, "lastPrice": 14.8, "volume": 100,
        "askVol": [1, 2], "askPrice": [14.83, 14.84], "stock_code": "302563.SZ"}


def _decode(spark, payloads):
    df = spark.createDataFrame([(i, None if p is None else bytearray(p)) for i, p in enumerate(payloads)],
                               "offset long, value binary").withColumn("partition", F.lit(0))
    return {r.offset: r for r in ms.decode_tick_messages(df).collect()}


def test_tick_decode_dirt(spark):
    # Made-up broker payloads: well-formed, wrong key case, float size, quoted price, bare NaN,
    # truncated, plain text, empty, NULL, array, unknown keys, invalid UTF-8.
    good = json.dumps(BASE).encode()
    rows = _decode(spark, [
        good,
        json.dumps({**BASE, "LastPrice": 1.0}).replace('"lastPrice": 14.8, ', "").encode(),
        json.dumps({**BASE, "askVol": [1, 3.0]}).encode(),
        json.dumps({**BASE, "lastPrice": "14.8"}).encode(),
        good.replace(b"14.8,", b"NaN,", 1),
        good[:60],
        b"ping 67c5552a7e00000000000223",
        b"",
        None,
        b"[1, 2]",
        json.dumps({**BASE, "source": "x", "extra": {"a": [1]}}).encode(),
        b'{"_id": "a", "time": 1, "stock_code": "6\xc3\xa9\xff"}',
        json.dumps({**BASE, "volume": 99999999999999999999}).encode(),
        good + b" trailing",
        good + b" \r\n",
    ])
    assert rows[0].is_object and rows[0].lastPrice == 14.8 and rows[0].askVol == [1, 2]
    assert rows[1].is_object and rows[1].lastPrice is None
    assert rows[2].askVol is None and rows[2].volume == 100
    assert rows[3].lastPrice is None and rows[3].time == BASE["time"]
    assert rows[4].is_object and math.isnan(rows[4].lastPrice)
    for k in (5, 6, 7, 8, 9):
        assert rows[k].is_object is False
        assert all(rows[k][c] is None for c in TICK_COLUMNS)
    assert rows[10].is_object and rows[10].stock_code == BASE["stock_code"]
    assert rows[11].is_object and rows[11].stock_code == "6\u00e9\ufffd"
    assert rows[12].is_object and rows[12].volume is None
    assert rows[13].is_object is False and rows[13].time is None
    assert rows[14].is_object and rows[14].time == BASE["time"]


def test_only_one_complete_object_of_fitting_types_is_decoded(spark):
    # Made-up payloads: glued objects, surplus brackets, single quotes; then values of another JSON type.
    good = json.dumps(BASE).encode()
    bad = [good + good, good + b"}", good + b"," + good, good + b"] " + good, good.replace(b'"', b"'"), good[:-1]]
    rows = _decode(spark, [*bad, json.dumps({**BASE, "_id": 123, "lastPrice": "NaN", "stock_code": "NaN"}).encode(),
                           json.dumps({**BASE, "_id": {"a": 1}, "askPrice": [1.5, "NaN"], "high": -math.inf}).encode()])
    for k in range(len(bad)):
        assert rows[k].is_object is False and all(rows[k][c] is None for c in TICK_COLUMNS), k
    assert rows[6].is_object and rows[6]._id is None and rows[6].lastPrice is None and rows[6].stock_code == "NaN"
    assert rows[7]._id is None and rows[7].askPrice is None and rows[7].high == -math.inf and rows[7].time == BASE["time"]
    posts = [b'{"message": "a"}{"message": "b"}', b'{"message": "a"}}', b"{'message': 'a'}", b'{"message": 5}',
             b'{"message": {"a":1}}', b'{"message": true}', b'{"message": "5"}']
    df = spark.createDataFrame([(bytearray(p),) for p in posts], "value binary")
    assert [r.t for r in df.select(codec.message_text("value").alias("t")).collect()] == [None] * 6 + ["5"]


def test_nan_is_written_as_a_bare_token(spark):
    df = spark.createDataFrame([("NaN", math.nan, [1.0, math.nan, math.nan], None)],
                               "_id string, lastPrice double, askPrice array<double>, open double")
    payload = df.select(codec.encode_tick(df.columns).alias("p")).first().p
    assert payload == '{"_id":"NaN","lastPrice":NaN,"askPrice":[1.0,NaN,NaN],"open":null}'


def test_tick_encode_round_trip(spark, sf0001):
    ticks = spark.read.parquet(f"{sf0001}/quote_ticks.parquet")
    enc = ticks.select("_id", codec.encode_tick().alias("payload"))
    back = enc.select(F.from_json("payload", ticks.schema).alias("t")).select("t.*")
    assert back.exceptAll(ticks).count() == 0 and ticks.exceptAll(back).count() == 0


def test_message_decode(spark):
    # Made-up post payloads covering the dirty forms.
    payloads = [b'{"message": "caf\\u00e9 ok"}', b'{"message": null}', b'{"text": "x"}', b'{"m',
                None, b'{"message": "a", "x": 1}', '{"message": "股价"}'.encode(), b'{"message": "a\xffb"}',
                b'{"message": "a"} trailing', b'{"message": "a"}\n']
    df = spark.createDataFrame([(bytearray(p) if p is not None else None,) for p in payloads], "value binary")
    got = [r.t for r in df.select(codec.message_text("value").alias("t")).collect()]
    assert got == ["café ok", None, None, None, None, "a", "股价", "a\ufffdb", None, "a"]


def test_message_encode_round_trip(spark):
    texts = ["plain", "no,commas,here", "股价，上涨 📈", 'quote " and \\ slash', "", "  "]
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    enc = df.select("m", codec.encode_message("m").alias("v"))
    for r in enc.collect():
        raw = bytes(r.v).decode("utf-8")
        assert json.loads(raw) == {"message": r.m}
        assert "\\u" not in raw
