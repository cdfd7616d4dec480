"""Physical-plan properties: no Python evaluation, filters reach the scan, stores prune by date."""

import inspect

import pytest
from pyspark.sql import functions as F

from quotelens.plans import  tick_queries
from quotelens.sources.tables import collection_scan, collection_sink


def _is_query(module, name, fn) -> bool:
    params = list(inspect.signature(fn).parameters)[:2]
    return (fn.__module__ == module.__name__ and not name.startswith("_") and name != "fitted_model_path"
            and params == ["spark", "base"])


def test_price_filter_reaches_scan(spark, sf0001):
    plan = tick_queries.valid_price_ticks(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lastPrice), GreaterThan(lastPrice,0.0)]" in plan


def test_projection_prunes_columns(spark, sf0001):
    plan = tick_queries.depth_totals(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<_id:string,askVol:array<bigint>,bidVol:array<bigint>>" in plan


def test_collection_scan_and_sink_round_trip(spark, sf0001, tmp_path):
    path = str(tmp_path / "coll")
    ticks = spark.read.parquet(f"{sf0001}/quote_ticks.parquet")
    collection_sink(ticks, path, partition_by=["stock_code"])
    code = ticks.select("stock_code").first()[0]
    got = collection_scan(spark, path, {"stock_code": code})
    want = ticks.where(F.col("stock_code") == code)
    assert got.select(*ticks.columns).exceptAll(want).count() == 0 and want.count() == got.count()
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stock_code" in plan
    by_col = collection_scan(spark, path, F.col("stockStatus") == 3)
    assert by_col.count() == ticks.where("stockStatus = 3").count()
    none = collection_scan(spark, path, {"stock_code": code, "stockStatus": None})
    assert none.count() == 0


def test_payloads_are_parsed_once(spark, sf0001):
    from quotelens.operators import posts as ps
    from quotelens.streaming import jobs
    ticks = spark.read.parquet(f"{sf0001}/tick_messages.parquet")
    posts = spark.read.parquet(f"{sf0001}/post_messages.parquet")
    frames = [jobs.tick_factor_frame(ticks), jobs.signal_frame(ticks), jobs.clean_post_frame(posts),
              jobs.post_text_frame(posts),
              ps.decode_post_messages(posts).where("text IS NOT NULL")]
    for frame in frames:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, plan
