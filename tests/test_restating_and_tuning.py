"""Restated stock days, thresholds chosen from the past and the sector index, on small rows made up for the tests."""

from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.operators import backtest, benchmark
from quotelens.operators import store as st
from quotelens.schemas import LANDING_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from quotelens.sources.tables import read_table

OPENING = 1_741_138_200_000  # 2025-03-05 09:30 on the exchange clock


def ticks_of(spark, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in TICK_SCHEMA) for row in rows], TICK_SCHEMA)


def no_actions(spark):
    return spark.createDataFrame([], "stock_code string, ex_time long, ratio double")


def test_download_replaces_stock_days(spark, tmp_path):
    nan = float("nan")
    stored = ticks_of(spark, {"_id": "b", "stock_code": "x", "time": OPENING, "lastPrice": nan}, {"_id": "a", "stock_code": "x", "time": OPENING, "lastPrice": nan},
                      {"_id": "c", "stock_code": "x", "time": OPENING + 1, "lastPrice": 2.0}, {"_id": "d", "stock_code": "x", "time": OPENING + cal.DAY_MS},
                      {"_id": "e", "stock_code": "y", "time": OPENING}, {"_id": "f", "stock_code": "y", "time": OPENING})
    corrected = {"stock_code": "x", "time": OPENING + 1, "lastPrice": 2.5}
    landing = ticks_of(spark, {"stock_code": "x", "time": OPENING, "lastPrice": nan}, corrected, corrected, {"stock_code": "z", "time": OPENING}).drop("_id")
    report = {r.stock_code: tuple(r)[2:] for r in st.restate_days(stored, landing, f"{tmp_path}/1", f"{tmp_path}/old").collect()}
    assert report == {"x": (3, 2, 1, 1, 1), "z": (0, 1, 0, 1, 0)}
    restated = spark.read.parquet(f"{tmp_path}/1")
    ids = {r._id for r in restated.collect()}
    assert restated.count() == len(ids) == 6 and ids > {"a", "d", "e", "f"}
    assert {(r._id, r.kept_id) for r in spark.read.parquet(f"{tmp_path}/old").collect()} == {("b", "a"), ("c", None)}

    again = st.restate_days(restated, landing, f"{tmp_path}/2", f"{tmp_path}/none").collect()
    assert all(r.n_added == r.n_dropped == 0 and r.n_before == r.n_after for r in again)
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
    assert spark.read.parquet(f"{tmp_path}/2").select(*TICK_COLUMNS).exceptAll(restated.select(*TICK_COLUMNS)).count() == 0


def test_restating_loses_no_tick(spark, odd, tmp_path):
    stored, landing = (read_table(spark, odd, t) for t in ("quote_ticks", "tick_landing"))
    st.restate_days(stored, landing, f"{tmp_path}/store", f"{tmp_path}/archive")
    store, archive = spark.read.parquet(f"{tmp_path}/store"), spark.read.parquet(f"{tmp_path}/archive")
    assert stored.select(*TICK_COLUMNS).exceptAll(store.select(*TICK_COLUMNS).unionByName(archive.select(*TICK_COLUMNS))).count() == 0
    assert landing.select(*LANDING_COLUMNS).distinct().exceptAll(store.select(*LANDING_COLUMNS)).count() == 0
    empty = st.restate_days(stored, landing.limit(0), f"{tmp_path}/same", f"{tmp_path}/nothing")
    assert empty.count() == 0 and spark.read.parquet(f"{tmp_path}/same").count() == stored.count()


def test_later_ticks_never_change_chosen_thresholds(spark, sf0001):
    ticks, actions = (read_table(spark, sf0001, t) for t in ("quote_ticks", "corporate_actions"))
    candidates = ([-0.4, -0.2], [0.2, 0.4])
    chosen = [c for c in ("trade_date", "buy_below", "sell_above", "n_past", "past_ret")]
    whole = {r.trade_date: r for r in backtest.walk_forward_thresholds(ticks, actions, *candidates).select(*chosen).collect()}
    cut = sorted(whole)[len(whole) // 2]
    part = backtest.walk_forward_thresholds(ticks.where(cal.trade_date("time") <= F.lit(cut)), actions, *candidates).select(*chosen).collect()
    assert len(part) == len(whole) // 2 + 1 and any(r.buy_below is not None for r in part)
    assert all(r[:4] == whole[r.trade_date][:4] and abs((r.past_ret or 0) - (whole[r.trade_date].past_ret or 0)) < 1e-12 for r in part)


def test_many_pairs_give_the_positions_of_each(spark, sf0001):
    ticks, actions = (read_table(spark, sf0001, t) for t in ("quote_ticks", "corporate_actions"))
    together = backtest.positions_by_thresholds(ticks, actions, [(-0.3, 0.3), (-0.1, 0.5)]).drop("buy_price", "sell_price", "ret")
    for pair in ((-0.3, 0.3), (-0.1, 0.5)):
        alone = backtest.signal_positions(ticks, actions, *pair).drop("buy_price", "sell_price", "ret")
        found = together.where((F.col("buy_below") == pair[0]) & (F.col("sell_above") == pair[1])).drop("buy_below", "sell_above")
        assert alone.count() == found.count() > 0 and alone.exceptAll(found).count() == 0


def test_rows_repeated_for_pairs_are_not_sorted(spark, sf0001):
    ticks, actions = (read_table(spark, sf0001, t) for t in ("quote_ticks", "corporate_actions"))
    plan = backtest.positions_by_thresholds(ticks, actions, [(-0.3, 0.3), (-0.1, 0.5)])._jdf.queryExecution().executedPlan().toString()
    after_repeating = plan.split("Generate ")[0]
    assert "Generate " in plan and "Sort" not in after_repeating and "Exchange" not in after_repeating


def test_first_price_never_moves_the_index(spark):
    def tick(i, code, minute, price):
        return {"_id": str(i), "stock_code": code, "time": OPENING + minute * cal.MINUTE_MS + i, "lastPrice": price}

    ticks = ticks_of(spark, tick(1, "x", 0, 5.0), tick(2, "x", 0, 10.0), tick(3, "y", 1, 700.0), tick(4, "x", 2, 12.0), tick(5, "y", 5, 350.0),
                     tick(6, "x", 5, float("inf")), tick(7, "z", 3, 1.0))
    members = spark.createDataFrame([("s", "x"), ("s", "y"), ("s", "y"), ("t", "y")], "sector string, stock_code string")
    found = benchmark.sector_price_index(ticks, members, no_actions(spark)).orderBy("sector", "minute_start").collect()
    assert [(r.sector, round(r.index_level, 6), r.n_priced, r.n_traded) for r in found] == [
        ("s", 1000.0, 1, 1), ("s", 1000.0, 2, 1), ("s", 1100.0, 2, 1), ("s", 825.0, 2, 1), ("t", 1000.0, 1, 1), ("t", 500.0, 1, 1)]
