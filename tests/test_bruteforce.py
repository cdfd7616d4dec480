"""Queries without reference SQL, checked against plain-Python statements of their results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from quotelens.plans import message_queries as mq
from quotelens.plans import sentiment_queries as sq
from quotelens.plans import tick_queries as tq

BASES = ["sf001", "odd"]


def _nan_safe(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("which", BASES)
def test_tick_payload_decode(spark, request, which):
    base = request.getfixturevalue(which)
    got = {(r.partition, r.offset): r for r in mq.tick_payload_decode(spark, base).collect()}
    raw = bf.rows(base, "tick_messages")
    assert len(got) == len(raw)
    for m in raw:
        ok, want = bf.decode_tick(m["value"])
        row = got[(m["partition"], m["offset"])]
        assert row.is_object == ok, m["value"]
        for k, v in want.items():
            assert _nan_safe(row[k]) == _nan_safe(v), (k, m["value"])


@pytest.mark.parametrize("which", BASES)
def test_late_tick_report(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.partition: (r.n_messages, r.n_late, r.max_lateness_ms) for r in mq.late_tick_report(spark, base).collect()}
    assert got == bf.late_report(base)


def test_late_tick_report_small_blocks(spark, sf001):
    from quotelens.operators.messages import late_tick_report
    msgs = spark.read.parquet(f"{sf001}/tick_messages.parquet")
    got = {r.partition: (r.n_messages, r.n_late, r.max_lateness_ms) for r in late_tick_report(msgs, block=7).collect()}
    assert got == bf.late_report(sf001)


@pytest.mark.parametrize("which", BASES)
def test_training_tokens_and_buckets(spark, request, which):
    base = request.getfixturevalue(which)
    train = sq.training_rows_load(spark, base).collect()
    got = Counter((r.id, tuple(r.words)) for r in sq.training_tokens(spark, base).collect())
    assert got == Counter((r.id, tuple(bf.java_tokenize(r.message))) for r in train)
    buckets = {(r.id, r.message, r.bucket): r.tf for r in sq.training_term_buckets(spark, base).collect()}
    want = {}
    for r in {(r.id, r.message) for r in train}:
        for w in bf.java_tokenize(r[1]):
            key = (r[0], r[1], bf.bucket(w))
            want[key] = want.get(key, 0.0) + 1.0
    assert buckets == want


def test_replay_export_positions_and_payloads(spark, sf001):
    out = tq.tick_replay_export(spark, sf001)
    ticks = bf.rows(sf001, "quote_ticks")
    order = {}
    for code in {t["stock_code"] for t in ticks}:
        mine = sorted((t for t in ticks if t["stock_code"] == code), key=lambda t: (t["time"], t["_id"]))
        for i, t in enumerate(mine):
            order[t["_id"]] = i + 1
    got = {r._id: r.seq for r in out.select("_id", "seq").collect()}
    assert got == order
    schema = spark.read.parquet(f"{sf001}/quote_ticks.parquet").schema
    back = out.select(F.from_json("payload", schema).alias("t")).select("t.*")
    stored = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    assert back.exceptAll(stored).count() == 0 and stored.exceptAll(back).count() == 0
    assert out.where(F.decode("key_bytes", "UTF-8") != F.col("stock_code")).count() == 0


def test_replay_numbering_small_buckets(spark, sf001):
    from quotelens.operators.numbering import sequence_within
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    fine = sequence_within(ticks, "stock_code", F.floor(F.col("time") / 1000), [F.col("time"), F.col("_id")])
    coarse = sequence_within(ticks, "stock_code", F.lit(0), [F.col("time"), F.col("_id")])
    assert fine.select("_id", "seq").exceptAll(coarse.select("_id", "seq")).count() == 0


def test_quarantine_folder_holds_non_objects(spark, odd, tmp_path):
    out = str(tmp_path / "decoded")
    mq.tick_payload_decode(spark, odd, out_path=out)
    bad = spark.read.parquet(f"{out}/is_object=false")
    raw = bf.rows(odd, "tick_messages")
    want = sorted((m["partition"], m["offset"], None if m["value"] is None else bytes(m["value"]))
                  for m in raw if not bf.decode_tick(m["value"])[0])
    got = sorted((r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in bad.collect())
    assert got == want


def _py_factors(t):
    def total(v):
        if v is None or any(x is None for x in v):
            return None
        return sum(v)
    a, b = total(t["askVol"]), total(t["bidVol"])
    obi = None if a is None or b is None or a + b == 0 else (a - b) / (a + b)
    first = [None if not t[k] else t[k][0] for k in ("askPrice", "bidPrice", "askVol", "bidVol")]
    if any(x is None for x in first) or first[2] + first[3] == 0:
        mp = None
    else:
        mp = (first[0] * first[3] + first[1] * first[2]) / (first[2] + first[3])
    return obi, mp


def test_latest_factor_per_symbol_stream(spark, sf001):
    from quotelens.plans import stream_queries
    best = {}
    for m in bf.rows(sf001, "tick_messages"):
        ok, t = bf.decode_tick(m["value"])
        p = t["lastPrice"]
        if not ok or p is None or math.isnan(p) or p <= 0 or t["time"] is None or t["stock_code"] is None:
            continue
        rank = (t["time"], (t["_id"] is not None, t["_id"] or ""), m["timestamp"], m["partition"], m["offset"])
        if t["stock_code"] not in best or rank > best[t["stock_code"]][0]:
            best[t["stock_code"]] = (rank, t)
    got = {r.stock_code: r for r in stream_queries.latest_factor_per_symbol_stream(spark, sf001).collect()}
    assert set(got) == set(best)
    for code, (_, t) in best.items():
        obi, mp = _py_factors(t)
        r = got[code]
        assert (r.time, r._id, r.lastPrice) == (t["time"], t["_id"], t["lastPrice"])
        assert (r.OBI is None and obi is None) or math.isclose(r.OBI, obi, rel_tol=1e-12)
        assert (r.MicroPrice is None and mp is None) or math.isclose(r.MicroPrice, mp, rel_tol=1e-12)
