"""Tick store: plain append keeps copies; incremental ingest never duplicates; layout prunes."""

import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from compare import norm
from quotelens.operators import store as st
from quotelens.plans import store_queries as sq
from quotelens.schemas import LANDING_COLUMNS, TICK_SCHEMA


def _content(df):
    return sorted((tuple(norm(r[c]) for c in LANDING_COLUMNS) for r in df.select(*LANDING_COLUMNS).collect()), key=repr)


@pytest.fixture
def written_plans(monkeypatch):
    """The plan of each Parquet write, by the last part of its path."""
    plans, write = {}, DataFrameWriter.parquet

    def noted(writer, path, *args, **kwargs):
        plans[os.path.basename(path)] = writer._df._jdf.queryExecution().executedPlan().toString()
        return write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return plans


def test_append_keeps_every_row_and_copies(spark, sf0001, tmp_path):
    landing = os.path.join(sf0001, "tick_landing.parquet")
    store = str(tmp_path / "store")
    a = st.append_ticks(spark, landing, store)
    b = st.append_ticks(spark, landing, store)
    stored = spark.read.parquet(store)
    n = spark.read.parquet(landing).count()
    assert a.count() == n and stored.count() == 2 * n
    assert stored.select("_id").distinct().count() == 2 * n
    assert stored.where(F.col("_id").isNull()).count() == 0
    assert _content(a) == _content(spark.read.parquet(landing))
    assert a.select("_id").exceptAll(b.select("_id")).count() == n
    bad_dates = stored.where(F.col("trade_date") != F.date_from_unix_date(
        F.floor((F.col("time") + 8 * 3600 * 1000) / 86400000).cast("int")))
    assert bad_dates.count() == 0


def test_incremental_ingest_is_idempotent(spark, sf001, tmp_path):
    landing = spark.read.parquet(os.path.join(sf001, "tick_landing.parquet"))
    store_file = os.path.join(sf001, "quote_ticks.parquet")
    target = str(tmp_path / "store")
    added = st.ingest_new_ticks(spark, landing, [store_file, target], target)
    n = added.count()
    assert n > 0
    assert added.select("_id").distinct().count() == n
    again = st.ingest_new_ticks(spark, landing, [store_file, target], target)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == n
    # Every landing row is now held by the old store or the new rows.
    held = spark.read.parquet(store_file).select(*LANDING_COLUMNS).unionByName(
        spark.read.parquet(target).select(*LANDING_COLUMNS))
    assert st.new_ticks(landing, [held]).count() == 0


def test_incremental_ingest_matches_definition(spark, sf001):
    got = sq.tick_incremental_ingest(spark, sf001)
    landing = spark.read.parquet(os.path.join(sf001, "tick_landing.parquet")).select(*LANDING_COLUMNS)
    stored = spark.read.parquet(os.path.join(sf001, "quote_ticks.parquet")).select(*LANDING_COLUMNS)
    want = landing.distinct().exceptAll(stored.distinct())
    assert _content(got) == _content(want)


def test_restart_after_partial_run_adds_each_row_once(spark, sf001, tmp_path):
    landing = spark.read.parquet(os.path.join(sf001, "tick_landing.parquet"))
    store_file = os.path.join(sf001, "quote_ticks.parquet")
    target = str(tmp_path / "store")
    # A first run that stopped after writing only the first trade dates.
    partial = st.new_ticks(landing, [spark.read.parquet(store_file)])
    first_dates = partial.where(F.col("trade_date") < F.lit("2025-03-26"))
    st.write_store(first_dates, target)
    st.ingest_new_ticks(spark, landing, [store_file, target], target)
    final = spark.read.parquet(target)
    assert final.count() == final.select("_id").distinct().count() == partial.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sector_ingest_matches_definition(spark, request, which):
    base = request.getfixturevalue(which)
    got = sq.sector_incremental_ingest(spark, base)
    members = spark.read.parquet(os.path.join(base, "sector_members.parquet")) \
        .where(F.col("sector") == "沪深A股").select("stock_code")
    assert got.join(members, "stock_code", "left_anti").count() == 0
    landing = spark.read.parquet(os.path.join(base, "tick_landing.parquet")).join(members, "stock_code", "left_semi")
    stored = spark.read.parquet(os.path.join(base, "quote_ticks.parquet")).select(*LANDING_COLUMNS)
    want = landing.select(*LANDING_COLUMNS).distinct().exceptAll(stored.distinct())
    assert got.count() > 0 and _content(got) == _content(want)
    assert got.select("_id").distinct().count() == got.count()


def test_time_range_reads_prune(spark, tmp_path, sf0001):
    store = str(tmp_path / "store")
    st.append_ticks(spark, os.path.join(sf0001, "tick_landing.parquet"), store)
    from quotelens.operators.ticks import date_range_filter
    df = date_range_filter(spark.read.parquet(store), "20250324", "20250324", date_col="trade_date")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert df.select("trade_date").distinct().count() == 1


def test_union_and_multi_file_symbol_scan(spark, sf0001, tmp_path):
    ticks = spark.read.parquet(os.path.join(sf0001, "quote_ticks.parquet"))
    codes = [r[0] for r in ticks.select("stock_code").distinct().limit(3).collect()]
    frames = {c: ticks.where(F.col("stock_code") == c).drop("stock_code", "openInt") for c in codes}
    frames["000000.SZ"] = ticks.limit(0).drop("stock_code")
    out = st.union_symbols(frames)
    assert out.count() == ticks.where(F.col("stock_code").isin(codes)).count()
    assert out.where(F.col("openInt").isNotNull()).count() == 0
    paths = []
    for c in codes:
        p = str(tmp_path / f"{c}.parquet")
        ticks.where(F.col("stock_code") == c).drop("stock_code").write.parquet(p)
        paths.append(p)
    scanned = st.read_symbol_files(spark, paths)
    back = scanned.select(*ticks.columns)
    assert back.exceptAll(ticks.where(F.col("stock_code").isin(codes))).count() == 0
    assert back.count() == ticks.where(F.col("stock_code").isin(codes)).count()


def test_range_select_prunes_partitioned_store(spark, sf0001, tmp_path):
    from quotelens.operators.ticks import range_select
    store = str(tmp_path / "store")
    st.append_ticks(spark, os.path.join(sf0001, "tick_landing.parquet"), store)
    df = range_select(spark.read.parquet(store), None, "20250324", "20250325", ["lastPrice"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    flat = range_select(spark.read.parquet(os.path.join(sf0001, "tick_landing.parquet")), None,
                        "20250324", "20250325", ["lastPrice"])
    assert df.exceptAll(flat).count() == 0 and flat.exceptAll(df).count() == 0


def test_repair_shuffles_ticks_once_for_each_table(spark, sf0001, tmp_path, written_plans):
    ticks = spark.read.parquet(os.path.join(sf0001, "quote_ticks.parquet"))
    st.repair_store(ticks, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert {name: (plan.count("Exchange "), plan.count("Sort ")) for name, plan in written_plans.items()} == {"store": (1, 1), "quarantine": (1, 1)}


def test_repair_of_odd_rows(spark, tmp_path):
    # Made-up ticks: missing values, NaN, both zeros, a time off the calendar and an _id that two ticks share.
    rows = [{"_id": "b", "time": 5, "stock_code": "x", "lastPrice": float("nan"), "askVol": [1, None]}, {"_id": "a", "time": 5, "stock_code": "x", "lastPrice": float("nan"), "askVol": [1, None]},
            {"_id": "c", "time": 5, "stock_code": "x"}, {"_id": "d", "time": 5}, {"_id": "e", "time": 5}, {"_id": "f", "stock_code": "x"}, {"_id": "g", "stock_code": "x"},
            {"_id": "h", "time": 10**18}, {"_id": "i", "time": 10**18}, {"_id": "j", "time": 6}, {"_id": "j", "time": 6}, {"_id": "k", "time": 6}, {"_id": "l", "time": 7, "open": 0.0}, {"_id": "m", "time": 7, "open": -0.0}]
    ticks = spark.createDataFrame([tuple(row.get(f.name) for f in TICK_SCHEMA) for row in rows], TICK_SCHEMA)
    kept = st.repair_store(ticks, f"{tmp_path}/store", f"{tmp_path}/quarantine")
    assert sorted(r._id for r in kept.collect()) == ["a", "c", "d", "f", "h", "j", "j", "l"]
    assert {(r._id, r.kept_id) for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()} == {("b", "a"), ("e", "d"), ("g", "f"), ("i", "h"), ("k", "j"), ("m", "l")}
    assert st.repair_store(ticks.limit(0), f"{tmp_path}/none", f"{tmp_path}/nothing").count() == 0


@pytest.fixture
def broadcast_up_to(spark):
    """Sets the size up to which the planner broadcasts a table, for one test."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    yield lambda size: spark.conf.set(setting, size)
    spark.conf.set(setting, before)


def test_restating_shuffles_no_stored_tick_to_find_its_day(spark, sf0001, tmp_path, written_plans, broadcast_up_to):
    ticks, landing = (spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")) for name in ("quote_ticks", "tick_landing"))
    reports = []
    for size, join in (("4k", "BroadcastHashJoin"), ("-1", "SortMergeJoin")):
        # The download is larger than the first size, its list of stock days is smaller; under the second, no table is broadcast.
        broadcast_up_to(size)
        reports.append(st.restate_days(ticks, landing, f"{tmp_path}/{join}/store", f"{tmp_path}/{join}/archive"))
        assert set(re.findall(r"\w+Join\b", written_plans["store"])) == {join}
    stores = [spark.read.parquet(f"{tmp_path}/{join}/store") for join in ("BroadcastHashJoin", "SortMergeJoin")]
    assert reports[0].count() > 0 and reports[0].exceptAll(reports[1]).count() == reports[1].exceptAll(reports[0]).count() == 0
    assert stores[0].exceptAll(stores[1]).count() == stores[1].exceptAll(stores[0]).count() == 0


def test_restating_with_odd_rows(spark, tmp_path):
    # Made-up ticks: without a stock, without a time or with one off the calendar, and an _id that two ticks share.
    def ticks_of(*rows):
        return spark.createDataFrame([tuple(row.get(f.name) for f in TICK_SCHEMA) for row in rows], TICK_SCHEMA)

    stored = ticks_of({"_id": "a", "time": 5}, {"_id": "b", "time": 5, "open": 1.0}, {"_id": "c", "stock_code": "x"}, {"_id": "d", "stock_code": "x", "time": 10**18},
                      {"_id": "e", "stock_code": "y", "time": 5}, {"_id": "e", "stock_code": "y", "time": 5}, {"_id": "f", "stock_code": "z", "time": 5}, {"_id": "f", "stock_code": "z", "time": 5})
    landing = ticks_of({"time": 5}, {"time": 5}, {"stock_code": "x"}, {"stock_code": "y", "time": 5}).drop("_id")
    report = st.restate_days(stored, landing, f"{tmp_path}/store", f"{tmp_path}/archive")
    assert {(r.stock_code, str(r.trade_date), *tuple(r)[2:]) for r in report.collect()} == {
        (None, "1970-01-01", 2, 1, 1, 0, 1), ("x", "None", 2, 1, 1, 0, 1), ("y", "1970-01-01", 2, 1, 1, 0, 0)}
    assert sorted(r._id for r in spark.read.parquet(f"{tmp_path}/store").collect()) == ["a", "c", "e", "f", "f"]
    assert {(r._id, r.kept_id) for r in spark.read.parquet(f"{tmp_path}/archive").collect()} == {("b", None), ("d", None), ("e", "e")}
