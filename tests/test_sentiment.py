"""Sentiment model: held-out accuracy, save and reload, overwrite only when asked."""

import pytest
from pyspark.sql import functions as F

from quotelens.operators import sentiment as se
from quotelens.plans import sentiment_queries as sq


def test_held_out_accuracy_beats_majority(spark, sf001, tmp_path):
    preds = sq.sentiment_model_training(spark, sf001, model_path=str(tmp_path / "m")).collect()
    n = len(preds)
    correct = sum(1 for r in preds if r.prediction == float(r.label))
    majority = max(sum(1 for r in preds if r.label == 1), sum(1 for r in preds if r.label == 0))
    assert n > 0
    assert correct / n >= 0.75
    assert correct / n > majority / n


def test_reload_gives_identical_predictions_and_overwrite_is_opt_in(spark, sf001, tmp_path):
    train = sq.training_rows_load(spark, sf001)
    model = se.fit_sentiment(train.where(F.col("id") % 5 != 0))
    path = str(tmp_path / "model")
    se.save_model(model, path)
    with pytest.raises(Exception):
        se.save_model(model, path)
    se.save_model(model, path, overwrite=True)
    reloaded = se.load_model(path)
    held = train.where(F.col("id") % 5 == 0)
    a = se.score(model, held).select("id", "message", "prediction")
    b = se.score(reloaded, held).select("id", "message", "prediction")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    stages = [type(s).__name__ for s in reloaded.stages]
    assert stages == ["Tokenizer", "HashingTF", "LogisticRegressionModel"]


def test_equal_texts_get_equal_predictions(spark, sf001):
    preds = sq.post_sentiment_batch(spark, sf001)
    assert preds.groupBy("text").agg(F.count_distinct("prediction").alias("k")).where("k > 1").count() == 0


def test_training_csv_with_byte_order_mark(spark, tmp_path):
    from quotelens.sources.tables import read_training_csv
    path = tmp_path / "train.csv"
    # Made-up labelled rows; the file starts with a UTF-8 byte-order mark.
    path.write_bytes("\ufeffid,message,label\n1,\"good, very good\",1\n2,bad,0\n3,meh,positive\n".encode("utf-8"))
    rows = se.training_rows(read_training_csv(spark, str(path))).collect()
    assert [(r.id, r.message, r.label) for r in rows] == [(1, "good, very good", 1), (2, "bad", 0)]


def _predictions(spark, base, texts):
    model = se.load_model(sq.fitted_model_path(spark, base))
    df = spark.createDataFrame([(t,) for t in texts], "message string")
    return {r.message: r.prediction for r in se.score(model, df).collect()}


def test_tag_sentiment_and_returns_agree_with_scores(spark, sf001):
    import datetime as dt
    import bruteforce as bf
    from test_posts import parse_iso
    env = [e for e in bf.rows(sf001, "post_envelopes") if e["data"] and e["data"]["text"] is not None]
    pred = _predictions(spark, sf001, sorted({e["data"]["text"] for e in env}))
    want = {}
    for e in env:
        ts = parse_iso(e["data"]["created_at"])
        if ts is None:
            continue
        day = (ts + dt.timedelta(hours=8)).date()
        for tag in {(r["tag"] or "").strip() for r in (e["matching_rules"] or []) if r and r["tag"]} - {""}:
            n, k = want.get((tag, day), (0, 0))
            want[(tag, day)] = (n + 1, k + (pred[e["data"]["text"]] == 1.0))
    got = {(r.tag, r.day): (r.n_posts, r.n_positive) for r in sq.tag_sentiment_daily(spark, sf001).collect()}
    assert got == want
    names = {r["stock_name"]: r["stock_code"] for r in bf.rows(sf001, "sector_members")}
    joined = sq.sentiment_vs_returns(spark, sf001).collect()
    assert joined
    for r in joined:
        tags = [t for t, c in names.items() if c == r.stock_code]
        n = sum(want.get((t, r.trade_date), (0, 0))[0] for t in tags)
        assert r.n_posts == n


def test_sentiment_window_stream_matches_scores(spark, sf001):
    from quotelens.plans import stream_queries
    got = {r.window_start: (r.n, r.n_positive) for r in stream_queries.sentiment_window_stream(spark, sf001).collect()}
    scored = sq.post_sentiment_batch(spark, sf001).select("partition", "offset", "prediction")
    msgs = spark.read.parquet(f"{sf001}/post_messages.parquet").select("partition", "offset", "timestamp")
    want = (scored.join(msgs, ["partition", "offset"])
            .groupBy(F.window("timestamp", "10 minutes").start.alias("w"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1.0).alias("k")))
    assert got == {r.w: (r.n, r.k) for r in want.collect()}


def test_daily_return_of_latest_valid_tick(spark, sf001):
    import datetime as dt
    import math
    import bruteforce as bf
    latest = {}
    for t in bf.rows(sf001, "quote_ticks"):
        p = t["lastPrice"]
        if p is None or math.isnan(p) or p <= 0:
            continue
        day = (t["time"] + 8 * 3600 * 1000) // 86_400_000
        key = (t["stock_code"], day)
        if key not in latest or (t["time"], t["_id"]) > (latest[key]["time"], latest[key]["_id"]):
            latest[key] = t
    for r in sq.sentiment_vs_returns(spark, sf001).collect():
        t = latest[(r.stock_code, (r.trade_date - dt.date(1970, 1, 1)).days)]
        want = None if not t["lastClose"] else t["lastPrice"] / t["lastClose"] - 1
        assert (r.daily_return is None and want is None) or math.isclose(r.daily_return, want, rel_tol=1e-12)


def test_changed_training_rows_give_a_new_model_and_the_same_rows_reuse_it(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/sentiment_training.parquet")
    rows.write.parquet(str(tmp_path / "a" / "sentiment_training.parquet"))
    rows.filter("id % 7 <> 3").write.parquet(str(tmp_path / "b" / "sentiment_training.parquet"))
    first, again, other = (sq.fitted_model_path(spark, str(tmp_path / d)) for d in "aab")
    assert first == again != other


def test_training_refuses_an_existing_path(spark, sf001, tmp_path):
    path = str(tmp_path / "kept")
    sq.sentiment_model_training(spark, sf001, model_path=path)
    with pytest.raises(Exception, match="already exists"):
        sq.sentiment_model_training(spark, sf001, model_path=path)
