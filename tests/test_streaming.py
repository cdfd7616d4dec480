"""Streaming jobs equal their batch counterparts and restart from checkpoints without repeats."""

import datetime
import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import norm
from quotelens.functions import codec
from quotelens.operators import store as st
from quotelens.plans import sentiment_queries as sq
from quotelens.schemas import FACTOR_COLUMNS, TICK_COLUMNS
from quotelens.streaming import jobs
from quotelens.streaming.topics import topic_source


def _split_topic(base, table, folder, parts):
    """Write a recorded topic as several files so a file stream sees several micro-batches."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return t


def _source(spark, folder, **opts):
    return topic_source(spark, "t", fmt="parquet", path=folder, options={"maxFilesPerTrigger": "1", **opts})


def _rows(df):
    return sorted((tuple(norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


def test_tick_factor_stream_restarts_without_repeats(spark, sf001, tmp_path):
    src, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    t = pq.read_table(os.path.join(sf001, "tick_messages.parquet"))
    os.makedirs(src)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half // 2), os.path.join(src, "a.parquet"))
    pq.write_table(t.slice(half // 2, half - half // 2), os.path.join(src, "b.parquet"))
    jobs.start_tick_factor_stream(_source(spark, src), out, ck, available_now=True).awaitTermination()
    first = spark.read.parquet(out).count()
    pq.write_table(t.slice(half), os.path.join(src, "c.parquet"))
    jobs.start_tick_factor_stream(_source(spark, src), out, ck, available_now=True).awaitTermination()
    jobs.start_tick_factor_stream(_source(spark, src), out, ck, available_now=True).awaitTermination()
    streamed = spark.read.parquet(out)
    batch = jobs.tick_factor_frame(spark.read.parquet(os.path.join(sf001, "tick_messages.parquet")))
    assert 0 < first < streamed.count()
    assert _rows(streamed.select(*TICK_COLUMNS, *FACTOR_COLUMNS)) == _rows(batch)


def test_tick_factor_stream_has_no_shuffle(spark, sf001, tmp_path):
    src = topic_source(spark, "t", fmt="parquet", path=os.path.join(sf001, "tick_messages.parquet"))
    q = jobs.start_tick_factor_stream(src, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True)
    q.awaitTermination()
    plan = q._jsq.explainInternal(True)
    assert "Exchange" not in plan and "Python" not in plan and "BatchEval" not in plan


def test_post_clean_and_signal_streams_equal_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "posts")
    _split_topic(sf001, "post_messages", src, 3)
    out, ck = str(tmp_path / "clean"), str(tmp_path / "ck1")
    jobs.start_post_clean_stream(_source(spark, src), out, ck, available_now=True).awaitTermination()
    jobs.start_post_clean_stream(_source(spark, src), out, ck, available_now=True).awaitTermination()
    batch = jobs.clean_post_frame(spark.read.parquet(os.path.join(sf001, "post_messages.parquet")))
    assert _rows(spark.read.parquet(out).select(*batch.columns)) == _rows(batch)

    tsrc = str(tmp_path / "ticks")
    _split_topic(sf001, "tick_messages", tsrc, 3)
    out2, ck2 = str(tmp_path / "sig"), str(tmp_path / "ck2")
    for _ in range(2):
        jobs.start_signal_stream(_source(spark, tsrc), out2, ck2, available_now=True).awaitTermination()
    batch2 = jobs.signal_frame(spark.read.parquet(os.path.join(sf001, "tick_messages.parquet")))
    assert _rows(spark.read.parquet(out2).select(*batch2.columns)) == _rows(batch2)
    with pytest.raises(ValueError):
        jobs.signal_frame(spark.read.parquet(os.path.join(sf001, "tick_messages.parquet")), 0.3, -0.3)


def _run_in_two(spark, base, table, tmp_path, start):
    """Stream a recorded topic one broker partition after another, in two runs with new input between them."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    src = str(tmp_path / f"{table}-by-partition")
    os.makedirs(src)
    partitions = sorted(set(t["partition"].to_pylist()), reverse=True)
    assert len(partitions) > 1
    for n, p in enumerate(partitions):
        if n == len(partitions) // 2:
            start(_source(spark, src)).awaitTermination()
        pq.write_table(t.filter(pc.equal(t["partition"], p)), os.path.join(src, f"part-{n:03d}.parquet"))
    start(_source(spark, src)).awaitTermination()
    return spark.read.parquet(os.path.join(base, f"{table}.parquet"))


@pytest.mark.parametrize("name", ["factor_minutes", "latest_factors", "post_rates", "sentiment_windows"])
def test_running_tables_count_late_messages_once(spark, sf001, tmp_path, name):
    from quotelens.operators import sentiment as se
    args = [se.load_model(sq.fitted_model_path(spark, sf001))] if name == "sentiment_windows" else []
    table = getattr(jobs, name)(*args)
    topic = "tick_messages" if "factor" in name else "post_messages"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    msgs = _run_in_two(spark, sf001, topic, tmp_path,
                       lambda m: jobs.start_running_table(m, table, out, ck, available_now=True))
    want = _rows(table.of(msgs))
    assert want and _rows(table.read(spark, out)) == want
    # Folded batches and the newest one give the same table.
    folded = str(tmp_path / "folded")
    table.fold(spark, out, folded)
    assert _rows(table.read(spark, out, folded)) == want


def test_running_table_replayed_batch_counts_once(spark, sf0001, tmp_path):
    msgs = spark.read.parquet(os.path.join(sf0001, "post_messages.parquet"))
    table, out = jobs.post_rates(), str(tmp_path / "out")
    for _ in range(2):
        table.writer(out)(msgs, 0)
    assert _rows(table.read(spark, out)) == _rows(table.of(msgs))


def _tick_message(offset, **fields):
    # Made-up tick payloads.
    tick = {"_id": "a", "time": 1740964524000, "lastPrice": 1.0, "stock_code": "600036.SH", "askVol": [1],
            "bidVol": [3], "askPrice": [2.0], "bidPrice": [1.0], **fields}
    return (bytearray(json.dumps(tick).encode()), 0, offset, datetime.datetime(2025, 3, 3, 1, 0, offset))


MESSAGE_COLUMNS = "value binary, partition int, offset long, timestamp timestamp"


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_ingest_keeps_the_first_arrival_of_an_id(spark, tmp_path, order):
    next_day = 1740964524000 + 86_400_000
    batches = [
        [_tick_message(1, _id="a", stock_code=None), _tick_message(2, _id="b"), _tick_message(3, _id="c")],
        [_tick_message(4, _id="a", stock_code=None), _tick_message(5, _id="b", stock_code="000001.SZ"),
         _tick_message(6, _id="c", time=next_day), _tick_message(7, _id="d", time=1740964524000 * 10**6)]]
    store = str(tmp_path / "store")
    write = jobs.ingest_batch_writer(store, str(tmp_path / "q"))
    for n, k in enumerate(order):
        for _ in range(2):  # the second time as a replay
            write(spark.createDataFrame(batches[k], MESSAGE_COLUMNS), n)
    got = {r._id: (r.stock_code, r.time, str(r.trade_date)) for r in st.landed_ticks(spark, store).collect()}
    first = (1740964524000, "2025-03-03")
    assert st.landed_ticks(spark, store).count() == 4
    assert got == {"a": (None, *first), "b": ("600036.SH", *first), "c": ("600036.SH", *first),
                   "d": ("600036.SH", 1740964524000 * 10**6, "None")}


def test_unusable_values_do_not_stop_tick_streams(spark):
    msgs = spark.createDataFrame([
        _tick_message(1), _tick_message(2, _id="nanoseconds", time=1740964524000 * 10**6),
        _tick_message(3, _id="last", time=2**63 - 1), _tick_message(4, _id="sizes", askVol=[2**63 - 1, 5])], MESSAGE_COLUMNS)
    assert [r.n_ticks for r in jobs.factor_minutes().of(msgs).collect()] == [2]
    assert jobs.latest_factors().of(msgs).first()._id == "last"
    assert len(jobs.tick_factor_frame(msgs).collect()) == 4
    assert {r._id: r.signal for r in jobs.signal_frame(msgs).collect()}["a"] == "BUY"


def test_tick_stream_ingest_once_per_id(spark, sf001, tmp_path):
    src = str(tmp_path / "ticks")
    _split_topic(sf001, "tick_messages", src, 3)
    store, quarantine, ck = str(tmp_path / "store"), str(tmp_path / "q"), str(tmp_path / "ck")
    for _ in range(2):
        jobs.start_tick_stream_ingest(_source(spark, src), store, quarantine, ck, available_now=True).awaitTermination()
    landed = st.landed_ticks(spark, store)
    assert landed.count() == landed.select("_id").distinct().count()
    msgs = spark.read.parquet(os.path.join(sf001, "tick_messages.parquet"))
    decoded = codec.decode_ticks(msgs, keep=["timestamp", "partition", "offset"])
    ids = decoded.where(F.col("_id").isNotNull() & F.col("time").isNotNull()).select("_id").distinct()
    assert landed.count() == ids.count()
    first = (decoded.where(F.col("_id").isNotNull() & F.col("time").isNotNull())
             .groupBy("_id").agg(F.min_by(F.struct(*TICK_COLUMNS), F.struct("timestamp", "partition", "offset")).alias("t"))
             .select("t.*"))
    assert _rows(landed.select(*TICK_COLUMNS)) == _rows(first)
    bad = spark.read.parquet(quarantine)
    assert bad.count() == msgs.where(~codec.is_json_object(codec.payload_text("value"))).count()


def test_sentiment_stream_scores_decoded_text(spark, sf001, tmp_path):
    model_path = sq.fitted_model_path(spark, sf001)
    src = str(tmp_path / "posts")
    _split_topic(sf001, "post_messages", src, 2)
    table, ck = str(tmp_path / "tweets"), str(tmp_path / "ck")
    for _ in range(2):
        jobs.start_post_sentiment_stream(spark, _source(spark, src), model_path, table, ck,
                                         available_now=True).awaitTermination()
    got = spark.read.parquet(table)
    batch = sq.post_sentiment_batch(spark, sf001).select(F.col("text").alias("message"), "prediction")
    assert _rows(got) == _rows(batch)
    assert got.where(F.col("message").startswith('{"message"')).count() == 0


def test_publish_stream_round_trips(spark, sf001, tmp_path):
    env = topic_source(spark, "e", fmt="parquet", path=os.path.join(sf001, "post_envelopes.parquet"),
                       schema=spark.read.parquet(os.path.join(sf001, "post_envelopes.parquet")).schema)
    out, ck = str(tmp_path / "topic"), str(tmp_path / "ck")
    for _ in range(2):
        jobs.start_post_publish_stream(env, "twitter", ck, fmt="parquet", path=out, available_now=True).awaitTermination()
    got = spark.read.parquet(out)
    stored = spark.read.parquet(os.path.join(sf001, "post_envelopes.parquet"))
    assert got.count() == stored.where(F.col("data").isNotNull() & F.col("data.text").isNotNull()).count()
    assert got.where(F.col("message").contains(",")).count() == 0
    back = got.select("message", codec.message_text("value").alias("parsed"))
    assert back.where(~F.col("message").eqNullSafe(F.col("parsed"))).count() == 0


def test_console_sink_and_named_table(spark, sf001, tmp_path):
    from quotelens.streaming.topics import console_sink
    src = _source(spark, os.path.join(sf001, "post_messages.parquet"))
    # Nothing is printed (every row filtered out), but the progress still counts the input rows.
    q = console_sink(jobs.clean_post_frame(src).where("false"), checkpoint=str(tmp_path / "ck0"))
    q.processAllAvailable()
    progress = q.recentProgress
    q.stop()
    assert sum(p["numInputRows"] for p in progress) > 0
    model_path = sq.fitted_model_path(spark, sf001)
    q2 = jobs.start_post_sentiment_stream(spark, _source(spark, os.path.join(sf001, "post_messages.parquet")),
                                          model_path, "tweets", str(tmp_path / "ck1"), available_now=True)
    q2.awaitTermination()
    assert q2.name == "tweets"
    assert spark.table("tweets").count() == sq.post_sentiment_batch(spark, sf001).count()


def test_drop_empty_tokens(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    kept = jobs.clean_post_frame(msgs)
    dropped = jobs.clean_post_frame(msgs, drop_empty=True)
    assert dropped.where(F.array_contains("cleaned_data", "")).count() == 0
    assert kept.count() - dropped.count() == kept.where(F.col("trimmed") == "").count()


def test_sentiment_text_choice(spark, sf001):
    from quotelens.operators import sentiment as se
    model = se.load_model(sq.fitted_model_path(spark, sf001))
    msgs = spark.read.parquet(os.path.join(sf001, "post_messages.parquet"))
    decoded = jobs.sentiment_frame(msgs, model)
    for choice in ("payload", "trimmed"):
        other = jobs.sentiment_frame(msgs, model, choice)
        assert other.count() == decoded.count()
        assert other.select("message").exceptAll(decoded.select("message")).count() == 0
    with pytest.raises(ValueError):
        jobs.sentiment_frame(msgs, model, "words")
