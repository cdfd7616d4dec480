"""Approximate tick statistics within their error bounds, and the history query's options."""

import pytest
from pyspark.sql import functions as F

from quotelens.functions import factors as fx
from quotelens.operators import history as hi
from quotelens.plans import tick_queries as tq


def test_obi_quantile_ranks(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    obi = (ticks.where(fx.valid_price()).select("stock_code", fx.obi_of_ladders().alias("o"))
           .where(F.col("o").isNotNull()))
    values = {}
    for r in obi.collect():
        values.setdefault(r.stock_code, []).append(r.o)
    for r in tq.approx_obi_quantiles(spark, sf001).collect():
        v = sorted(values[r.stock_code])
        n = len(v)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_active_symbols_within_bounds(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet").where(fx.valid_price())
    exact = {r.m: (r.n, r.k) for r in ticks.groupBy(F.timestamp_millis(F.col("time") - F.pmod("time", F.lit(60000))).alias("m"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("stock_code").alias("k")).collect()}
    got = {r.minute_start: (r.n_ticks, r.approx_symbols) for r in tq.approx_active_symbols_per_minute(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(got[m][0] == exact[m][0] for m in exact)
    close = sum(abs(got[m][1] - exact[m][1]) <= 0.05 * exact[m][1] for m in exact)
    assert close >= 0.95 * len(exact)


def test_history_ticks_range_and_count(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    actions = spark.read.parquet(f"{sf001}/corporate_actions.parquet")
    out = hi.history_query(ticks, actions, fields=["lastPrice"], symbols=["607100.SH"], start="20250310",
                           end="20250311", period="tick", count=5)
    want = (ticks.where((F.col("stock_code") == "607100.SH")
                        & F.date_from_unix_date(F.floor((F.col("time") + 28800000) / 86400000).cast("int"))
                        .between("2025-03-10", "2025-03-11"))
            .orderBy(F.col("time").desc(), F.col("_id").desc()).limit(5).select("stock_code", "time", "lastPrice"))
    assert sorted(out.collect()) == sorted(want.collect())


def test_history_adjustment_matches_adjusted_ticks(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    actions = spark.read.parquet(f"{sf001}/corporate_actions.parquet")
    back = hi.history_query(ticks, actions, fields=["_id", "lastPrice"], dividend_type="back")
    adj = tq.price_adjusted_ticks(spark, sf001).select("_id", F.col("lastPrice_back").alias("lastPrice"))
    joined = back.join(adj, "_id").where(~back["lastPrice"].eqNullSafe(adj["lastPrice"]))
    assert joined.count() == 0


def test_history_bars_with_gap_fill(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    actions = spark.read.parquet(f"{sf001}/corporate_actions.parquet")
    filled = hi.history_query(ticks, actions, period="1m", fill_data=True)
    bars = tq.gap_filled_bars(spark, sf001)
    assert filled.count() == bars.count()
    day = hi.history_query(ticks, actions, period="1d", fields=["open", "close"])
    assert day.count() == tq.daily_symbol_summary(spark, sf001).where("n_valid > 0").count()
    with pytest.raises(ValueError):
        hi.history_query(ticks, actions, period="7m", dividend_type="sideways")


def test_registered_history_query_covers_sector(spark, sf001):
    out = tq.tick_history_query(spark, sf001)
    members = spark.read.parquet(f"{sf001}/sector_members.parquet").where(F.col("sector") == "沪深A股")
    assert out.join(members, "stock_code", "left_anti").count() == 0
    assert out.select("stock_code").distinct().count() == members.select("stock_code").distinct().count()
    assert out.groupBy("stock_code").count().where("count > 1000").count() == 0


def test_history_forward_adjustment_and_five_minute_bars(spark, sf001):
    ticks = spark.read.parquet(f"{sf001}/quote_ticks.parquet")
    actions = spark.read.parquet(f"{sf001}/corporate_actions.parquet")
    fwd = hi.history_query(ticks, actions, fields=["_id", "lastPrice"], dividend_type="front")
    adj = tq.price_adjusted_ticks(spark, sf001).select("_id", F.col("lastPrice_fwd").alias("lastPrice"))
    assert fwd.join(adj, "_id").where(~fwd["lastPrice"].eqNullSafe(adj["lastPrice"])).count() == 0
    five = hi.history_query(ticks, actions, period="5m", fields=["open", "close", "ticks"])
    assert five.where(F.pmod("time", F.lit(300000)) != 0).count() == 0
    valid = ticks.where(fx.valid_price())
    assert five.agg(F.sum("ticks")).first()[0] == valid.count()
