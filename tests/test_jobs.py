"""Post publishing, tick store repair, lead-lag correlation, and the live table of both topics."""

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from quotelens.cli import run
from quotelens.operators import history as hi
from quotelens.operators import posts as ps
from quotelens.operators.replay import publish_replay
from quotelens.operators.ticks import latest_per_symbol
from quotelens.plans import sentiment_queries as sq
from quotelens.plans import store_queries as stq
from quotelens.plans import stream_queries as strq
from quotelens.plans import tick_queries as tq
from quotelens.plans.sentiment_queries import lead_lag


def test_repair_keeps_every_content_and_sets_the_rest_aside(spark, sf001, tmp_path):
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    ticks = tq.read_table(spark, sf001, "quote_ticks")
    run(spark, ["repair", "--store", f"{sf001}/quote_ticks.parquet", "--out", store, "--quarantine", quarantine])
    kept, removed = spark.read.parquet(store), spark.read.parquet(quarantine)
    assert removed.count() > 0 and kept.count() + removed.count() == ticks.count()
    assert kept.select("_id").union(removed.select("_id")).distinct().count() == ticks.count()
    assert removed.join(kept, removed["kept_id"] == kept["_id"], "left_anti").count() == 0
    again = stq.st.repair_store(kept.drop("trade_date"), store + "2", quarantine + "2")
    assert again.exceptAll(kept.select(*again.columns)).count() == 0 and again.count() == kept.count()


def _returns(spark, rows):
    return spark.createDataFrame(rows, "stock_code string, trade_date date, daily_return double")


def test_lead_lag_takes_the_next_trading_day(spark):
    friday, saturday, monday = dt.date(2025, 3, 7), dt.date(2025, 3, 8), dt.date(2025, 3, 10)
    sentiment = spark.createDataFrame([("a", friday, 0.0), ("a", saturday, 1.0), ("b", friday, 0.5), ("b", monday, 0.9), ("c", friday, 0.1)],
                                      "stock_code string, day date, positive_share double")
    returns = _returns(spark, [("a", friday, 9.0), ("a", monday, 0.1), ("b", monday, 0.3), ("c", monday, None)])
    row = lead_lag(sentiment, returns).first()
    # Pairs (0, 0.1), (1, 0.1), (0.5, 0.3): symmetric, hence uncorrelated.
    assert (row.n_pairs, row.n_stocks) == (3, 2) and abs(row.correlation) < 1e-12
    constant = lead_lag(sentiment.where("stock_code = 'a'"), returns).first()
    assert (constant.n_pairs, constant.correlation) == (2, None)
    assert tuple(lead_lag(sentiment, returns.limit(0)).first()) == (0, 0, None)


def test_lead_lag_over_the_tables(spark, sf001):
    row = sq.sentiment_lead_lag(spark, sf001).collect()
    assert len(row) == 1 and row[0].n_pairs > row[0].n_stocks > 1 and -1 <= row[0].correlation <= 1


def test_live_table_of_both_topics(spark, sf001):
    got = {(r.stock_code, r.window_start): r for r in strq.factor_sentiment_stream(spark, sf001).collect()}
    hours = (strq.factor_minute_stream(spark, sf001).groupBy("stock_code", F.window("window_start", "1 hour")["start"].alias("h"))
             .agg(F.sum("n_ticks").alias("n")).collect())
    assert {k: r.n_ticks for k, r in got.items() if r.n_ticks} == {(r.stock_code, r.h): r.n for r in hours}

    def words(text):
        return " " + " ".join(re.findall("[A-Za-z0-9]+", text)).lower() + " "

    aliases = {(a["stock_code"], words(a["alias"])) for a in bf.rows(sf001, "stock_aliases")}
    times = spark.read.parquet(f"{sf001}/post_messages.parquet").select("partition", "offset", "timestamp")
    want = defaultdict(lambda: [0, 0])
    for r in sq.post_sentiment_batch(spark, sf001).join(times, ["partition", "offset"]).collect():
        for stock in {s for s, a in aliases if a.strip() and a in words(r.text)}:
            counts = want[stock, r.timestamp.replace(minute=0, second=0, microsecond=0)]
            counts[0] += 1
            counts[1] += r.prediction == 1.0
    assert want and {k: [r.n_posts, r.n_positive] for k, r in got.items() if r.n_posts} == want


def test_merge_after_one_that_broke_off(spark, sf0001, tmp_path):
    envelopes, root = spark.read.parquet(f"{sf0001}/post_envelopes.parquet"), str(tmp_path / "posts")
    first = ps.merge_into_post_table(spark, envelopes.limit(50), root).count()
    ps.post_versions(envelopes).write.parquet(f"{root}/merges/merge_id=m-broken-off")
    assert ps.post_table_view(ps.stored_versions(spark, root)).count() == first
    merged = ps.merge_into_post_table(spark, envelopes, root)
    assert merged.count() == ps.current_posts(envelopes).count()
    ps.fold_post_table(spark, root, root + "-folded")
    folded = ps.post_table_view(ps.stored_versions(spark, root + "-folded"))
    assert folded.exceptAll(merged).count() == 0 and folded.count() == merged.count()


def test_validated_envelopes_are_written_to_two_tables(spark, odd, tmp_path):
    envelopes = spark.read.parquet(f"{odd}/post_envelopes.parquet")
    ps.route_envelopes(ps.validate_envelopes(envelopes), str(tmp_path / "posts"), str(tmp_path / "quarantine"))
    good, bad = spark.read.parquet(str(tmp_path / "posts")), spark.read.parquet(str(tmp_path / "quarantine"))
    both = good.unionByName(bad.drop("reason"))
    assert both.exceptAll(envelopes).count() == 0 and both.count() == envelopes.count()
    assert bad.where("reason IS NULL").count() == 0


def test_replay_is_published_by_day_in_order(spark, sf0001, tmp_path):
    out = str(tmp_path / "topic")
    publish_replay(tq.read_table(spark, sf0001, "quote_ticks"), "stock", fmt="parquet", path=out)
    got, want = spark.read.parquet(out), tq.tick_replay_export(spark, sf0001)
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()
    per_file = got.withColumn("file", F.input_file_name()).groupBy("stock_code", "file").agg(F.min("seq").alias("a"), F.max("seq").alias("b"), F.count("*").alias("n"))
    assert per_file.where("b - a + 1 != n").count() == 0


@pytest.mark.parametrize("period", ["1h", "6h", "1d"])
def test_history_bars_have_one_row_per_symbol_and_time(spark, sf001, period):
    ticks, actions = (tq.read_table(spark, sf001, t) for t in ("quote_ticks", "corporate_actions"))
    bars = hi.history_query(ticks, actions, period=period)
    assert bars.groupBy("stock_code", "time").count().where("count > 1").count() == 0
    assert bars.where((F.col("time") + 8 * 3_600_000) % hi.period_ms(period) != 0).count() == 0
    with pytest.raises(ValueError):
        hi.history_query(ticks, actions, period="2d")


def test_latest_ticks_without_an_early_limit(spark, sf0001):
    ticks = tq.read_table(spark, sf0001, "quote_ticks")
    few, many, everything = (latest_per_symbol(ticks, n) for n in (7, 1500, -1))
    assert everything.count() == ticks.count()
    for other in (many, everything):
        assert few.select("_id", "rank").exceptAll(other.select("_id", "rank")).count() == 0
