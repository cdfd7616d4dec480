"""Word discovery, bursts, store layout, sketches, silence alerts and model selection on small made-up rows and on the tables."""

import datetime as dt
import itertools
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from quotelens.operators import layout, sentiment
from quotelens.operators.bursts import burst_periods
from quotelens.operators.comovement import async_correlation
from quotelens.operators.vocabulary import discover_words
from quotelens.plans import sentiment_queries, store_queries
from quotelens.schemas import BROKER_SCHEMA
from quotelens.sources.tables import read_table
from quotelens.streaming import silences
from quotelens.streaming.topics import topic_source

MORNING = 1_741_138_200_000  # 2025-03-05 09:30 on the exchange clock
MINUTE = 60_000


def test_words_of_one_more_character_decide_freedom(spark):
    # Made-up text: the two characters of the word always stand together, between changing neighbours.
    texts = [f"{a}银行{b}" for a, b in zip("天地人你我他山水", "上下左右前后里外", strict=True)] + ["好好好好好好", None, "abc 银"]
    found = discover_words(spark.createDataFrame([(t,) for t in texts], "text string"), least_cohesion=1.0).collect()
    assert [(r.word, r.n, round(r.freedom, 9)) for r in found] == [("银行", 8, 3.0)]
    assert discover_words(spark.createDataFrame([], "text string")).count() == 0


def best_bursts(posts, expected):
    """Every choice of burst days, compared by gain, then by the number of days."""
    n, best = len(posts), (0.0, 0, ())
    for chosen in itertools.product((0, 1), repeat=n):
        spans = [(k, list(g)) for k, g in itertools.groupby(range(n), key=lambda i: chosen[i])]
        spans = [(g[0], g[-1]) for k, g in spans if k]
        gain = sum(sum(posts[i] * math.log(2) - expected[i] for i in range(a, b + 1)) - math.log(n) for a, b in spans)
        if gain > best[0] + 1e-9 or (abs(gain - best[0]) <= 1e-9 and -sum(chosen) > best[1]):
            best = (gain, -sum(chosen), tuple(spans))
    return best[2]


def test_bursts_are_the_best_choice_of_periods(spark):
    draw, first = random.Random(3), dt.date(2025, 3, 3)
    counts = {(tag, d): draw.choice([0, 1, 2, 3, 20 if draw.random() < 0.3 else 4]) for tag in "abcdefgh" for d in range(9)}
    rows = [(tag, first + dt.timedelta(days=2 * d), n) for (tag, d), n in counts.items() if n]
    total = sum(counts.values())
    want = set()
    for tag in "abcdefgh":
        posts = [counts[tag, d] for d in range(9)]
        expected = [sum(posts) * sum(counts[t, d] for t in "abcdefgh") / total for d in range(9)]
        want |= {(tag, first + dt.timedelta(days=2 * a), first + dt.timedelta(days=2 * b), sum(posts[a:b + 1])) for a, b in best_bursts(posts, expected)}
    found = burst_periods(spark.createDataFrame(rows, "tag string, day date, n_posts long")).collect()
    assert {tuple(r)[:4] for r in found} == want and len(want) > 3 and all(r.gain > 0 for r in found)
    assert burst_periods(spark.createDataFrame([], "tag string, day date, n_posts long")).count() == 0


def test_unmoving_prices_have_no_correlation(spark):
    rows = [("a", MORNING, "1", 5.0), ("a", MORNING + 9 * MINUTE, "2", 5.0), ("b", MORNING + 1, "3", 1.0), ("b", MORNING + 2, "4", 2.0), ("b", MORNING + 20 * MINUTE, "5", 1.0), ("c", 10**18, "6", 1.0)]
    found = async_correlation(spark.createDataFrame(rows, "stock_code string, time long, _id string, lastPrice double")).collect()
    assert [tuple(r) for r in found] == [("a", "b", 2, None)]


def test_returns_are_shuffled_once_per_stock_and_day(spark, sf0001):
    found = async_correlation(read_table(spark, sf0001, "quote_ticks"))
    assert found.collect()
    ran = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    exchanges = [line for line in ran.splitlines() if "Exchange hashpartitioning(stock_code#" in line and ", _w" in line]
    assert sum("ReusedExchange" not in line for line in exchanges) == 1 < len(exchanges)


def test_returns_of_odd_ticks(spark):
    # Made-up ticks: without a stock, an _id or a usable price, and two that share time and _id.
    rows = [("a", MORNING, "1", 1.0), ("a", MORNING + 5, "2", 2.0), ("a", MORNING + 5, "3", 4.0), ("a", MORNING + 5, None, 8.0), ("a", MORNING + 9, "4", 2.0), ("a", MORNING + 9, "4", 2.0),
            ("b", MORNING + 1, "5", 1.0), ("b", MORNING + 3, "6", float("nan")), ("b", MORNING + 4, "7", None), ("b", MORNING + 7, "8", 4.0), ("b", None, "9", 5.0),
            (None, MORNING, "10", 1.0), (None, MORNING + 9, "11", 3.0)]
    ticks = spark.createDataFrame(rows, "stock_code string, time long, _id string, lastPrice double")
    ((a, b, n, correlation),) = async_correlation(ticks).collect()
    two = math.log(2)
    assert (a, b, n) == ("a", "b", 2) and math.isclose(correlation, (2 * two - two) * 2 * two / (math.sqrt(5 * two**2) * 2 * two))
    assert async_correlation(ticks.limit(0)).count() == 0


def rows_read(df):
    """Rows that the scan of a plan without a shuffle handed on."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


def test_clustered_store_answers_lookups_from_few_files(spark, sf001, tmp_path):
    ticks = read_table(spark, sf001, "quote_ticks")
    store = layout.cluster_store(ticks, str(tmp_path / "store"))
    total = ticks.count()
    assert store.drop("trade_date").exceptAll(ticks).count() == 0 and store.count() == total
    code = ticks.groupBy("stock_code").count().orderBy(F.desc("count"), "stock_code").collect()[3][0]
    day = store.where("trade_date = DATE '2025-03-12'").agg(F.min("time"), F.max("time")).first()
    some_id = ticks.agg(F.max("_id")).first()[0]
    for condition in (F.col("stock_code") == code, F.col("time").between(*day), F.col("_id") == some_id):
        wanted = store.where(condition)
        assert 0 < wanted.count() <= rows_read(wanted) < 0.4 * total
    assert rows_read(layout.ticks_by_id(store, [some_id])) < 0.1 * total
    again = layout.cluster_store(store, str(tmp_path / "again"), files=5)
    assert again.exceptAll(store).count() == 0 and again.count() == total
    assert layout.cluster_store(ticks.limit(0), str(tmp_path / "empty")).count() == 0


def test_lookup_by_id(spark, sf0001):
    ids = [r[0] for r in read_table(spark, sf0001, "quote_ticks").select("_id").limit(3).collect()]
    assert sorted(r._id for r in store_queries.tick_lookup_by_id(spark, sf0001, ids).collect()) == sorted(ids)


def test_distinct_counts_of_weeks_without_a_rescan(spark, sf001):
    ticks = read_table(spark, sf001, "quote_ticks").withColumn("day", F.to_date(F.timestamp_millis(F.col("time") + 8 * 3_600_000)))
    exact = {r[0]: tuple(r)[1:] for r in ticks.groupBy(F.date_trunc("week", "day").cast("date")).agg(F.count("*"), F.count_distinct("time"), F.count_distinct("stock_code")).collect()}
    found = {r.first_date: (r.n_ticks, r.approx_times, r.approx_symbols) for r in store_queries.factor_sketch_store(spark, sf001).collect()}
    assert found.keys() == exact.keys()
    for week, (n, times, symbols) in exact.items():
        assert found[week][0] == n and abs(found[week][1] - times) <= 0.03 * times and found[week][2] == symbols


def tick(stock, minutes, price=5.0):
    return json.dumps({"_id": f"{stock}{minutes}", "stock_code": stock, "time": MORNING + minutes * MINUTE, "lastPrice": price}).encode()


def test_silence_alerts_follow_the_stream(spark, tmp_path):
    """Made-up ticks arrive in three runs of one job; each run goes on from the checkpoint of the one before."""
    def arrive(number, *payloads):
        rows = [(None, bytearray(p), "stock", 0, 100 * number + i, dt.datetime(2025, 3, 5), 0) for i, p in enumerate(payloads)]
        spark.createDataFrame(rows, BROKER_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))
        query = silences.start_stale_symbol_alerts(topic_source(spark, "stock", "parquet", str(tmp_path / "topic")), *(str(tmp_path / p) for p in ("summary", "alerts", "checkpoint")), available_now=True)
        query.awaitTermination()
        return {(r.stock_code, (r.silent_since - MORNING) / MINUTE, r.resumed_at and (r.resumed_at - MORNING) / MINUTE) for r in silences.current_alerts(spark, str(tmp_path / "alerts")).collect()}

    # b is silent from minute 1 on, while a trades; the silence shows before b comes back.
    assert arrive(0, tick("a", 0), tick("b", 1), tick("a", 29), tick("a", 31)) == {("b", 1, None)}
    # A late tick of b shows that it never was; b's next silence ends. An invalid price is no sign of life.
    assert arrive(1, tick("b", 20), tick("b", 55), tick("a", 40), tick("a", 40), tick("a", 50, -1.0)) == {("b", 20, 55)}
    # Ticks in the lunch break move the clock only: a was silent from 40, b from 55 to the end of the morning.
    assert arrive(2, tick("c", 130)) == {("a", 40, None), ("b", 20, 55), ("b", 55, None)}


def test_folds_keep_equal_texts_together(spark):
    """Every made-up text comes often, always with the same label, and has no word in common with others: only a leak could predict it."""
    rows = [(f"word{i} {'Again' if k % 2 else 'again'}{i}", i % 2) for i in range(40) for k in range(6)]
    tried = sentiment.compare_regularisation(spark.createDataFrame(rows, "message string, label int"), [0.001, 0.1], folds=3)
    assert [t[1] for t in tried] == [240, 240] and all(t[2] < 0.75 * 240 for t in tried)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_model_selection(spark, request, tmp_path, which):
    base, path = request.getfixturevalue(which), str(tmp_path / "model")
    rows = sentiment_queries.sentiment_model_selection(spark, base, (0.01, 0.1), path).collect()
    train = sentiment_queries.training_rows_load(spark, base)
    counts = [r["count"] for r in train.groupBy("label").count().collect()]
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 2 and len(chosen) == 1 and {r.n_heldout for r in rows} == {sum(counts)}
    assert chosen[0].accuracy == max(r.accuracy for r in rows) > max(counts) / sum(counts)
    assert sentiment.load_model(path).stages[-1].getRegParam() == chosen[0].reg_param
