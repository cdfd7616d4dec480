"""Streaming jobs over the tick and post topics.

Each job is split into a frame builder (a pure DataFrame transformation, usable on
a batch table too) and a ``start_*`` function that wires the source, the sink, the
checkpoint and the trigger. Per-tick and per-post paths are narrow (no shuffle);
aggregating jobs are running tables, whose batches add up on read (see ``running``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.functions import codec, factors as fx, text as tx
from quotelens.functions import calendar as cal
from quotelens.operators import posts as ps
from quotelens.operators import sentiment as se
from quotelens.operators import store as st
from quotelens.operators.mentions import mentioned_stocks
from quotelens.schemas import FACTOR_COLUMNS, TICK_COLUMNS
from quotelens.streaming.running import RunningTable


def _start(writer, checkpoint: str, available_now: bool, query_name: str | None = None,
           path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


# ---- ticks -------------------------------------------------------------------

def _valid_decoded(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return codec.decode_ticks(messages, keep=keep).where(fx.valid_price("lastPrice"))


def tick_factor_frame(messages: DataFrame) -> DataFrame:
    """Decoded valid ticks with depth totals, imbalance and micro-price."""
    return fx.with_factors(_valid_decoded(messages)).select(*TICK_COLUMNS, *FACTOR_COLUMNS)


def start_tick_factor_stream(messages: DataFrame, table_path: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Append one factor row per valid tick message to a Parquet table (exactly once)."""
    w = tick_factor_frame(messages).writeStream.format("parquet").outputMode("append")
    return _start(w, checkpoint, available_now, path=table_path)


def signal_frame(messages: DataFrame, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """stock_code, time, _id, OBI and BUY / SELL / HOLD signal per valid tick message."""
    fx.check_thresholds(buy_below, sell_above)
    return (_valid_decoded(messages)
            .select("stock_code", "time", "_id", fx.obi_of_ladders().alias("OBI"))
            .withColumn("signal", fx.imbalance_signal("OBI", buy_below, sell_above)))


def start_signal_stream(messages: DataFrame, table_path: str, checkpoint: str, buy_below: float = -0.3,
                        sell_above: float = 0.3, available_now: bool = False) -> StreamingQuery:
    """Append signals to a Parquet table; thresholds are checked before the query starts."""
    w = signal_frame(messages, buy_below, sell_above).writeStream.format("parquet").outputMode("append")
    return _start(w, checkpoint, available_now, path=table_path)


def _factor_minute_partial(messages: DataFrame) -> DataFrame:
    t = (_valid_decoded(messages)
         .select("stock_code", cal.minute_start("time").alias("window_start"),
                 fx.obi_of_ladders().alias("obi"), fx.micro_price().alias("micro"))
         .where(F.col("window_start").isNotNull() & F.col("stock_code").isNotNull()))
    return (t.groupBy("stock_code", "window_start")
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.sum("obi").alias("obi_sum"), F.count("obi").alias("obi_n"),
                 F.sum("micro").alias("micro_sum"), F.count("micro").alias("micro_n")))


def factor_minutes() -> RunningTable:
    """Per symbol and event-time minute: tick count, mean imbalance, mean micro-price.

    A time that no calendar minute holds (such as nanoseconds sent for milliseconds) counts nowhere.
    """
    return RunningTable(("stock_code", "window_start"), _factor_minute_partial, F.sum, lambda t: t.select(
        "stock_code", "window_start", "n_ticks", F.try_divide("obi_sum", "obi_n").alias("avg_obi"),
        F.try_divide("micro_sum", "micro_n").alias("avg_micro_price")))


def _latest_factor_partial(messages: DataFrame) -> DataFrame:
    t = (_valid_decoded(messages, keep=["timestamp", "partition", "offset"])
         .where(F.col("time").isNotNull() & F.col("stock_code").isNotNull())
         .select("stock_code", F.struct("time", "_id", "timestamp", "partition", "offset", "lastPrice",
                                        fx.obi_of_ladders().alias("OBI"), fx.micro_price().alias("MicroPrice"))
                 .alias("t")))
    return t.groupBy("stock_code").agg(F.max("t").alias("t"))


def latest_factors() -> RunningTable:
    """Per symbol, the newest valid tick (time, then _id, timestamp, partition, offset) with its factors."""
    return RunningTable(("stock_code",), _latest_factor_partial, F.max, lambda t: t.select(
        "stock_code", "t.time", "t._id", "t.lastPrice", "t.OBI", "t.MicroPrice"))


def start_running_table(messages: DataFrame, table: RunningTable, table_path: str, checkpoint: str,
                        available_now: bool = False) -> StreamingQuery:
    """Add each micro-batch of messages to a running table."""
    return _start(messages.writeStream.foreachBatch(table.writer(table_path)), checkpoint, available_now)


def ingest_batch_writer(store_path: str, quarantine_path: str):
    """``foreachBatch`` function landing decoded tick messages, each _id once per batch.

    Non-object payloads go to the quarantine folder. Every batch has a folder of its
    own, partitioned by trade date, which a replay overwrites; an _id that several
    batches hold is settled on read (``st.landed_ticks``), so no batch reads the store.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = codec.decode_ticks(batch, keep=["partition", "offset", "timestamp", "value"],
                                     with_object_flag=True).persist()
        try:
            (decoded.where(~F.col("is_object")).select("partition", "offset", "timestamp", "value")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
            keyed = (decoded.where(F.col("is_object") & F.col("_id").isNotNull() & F.col("time").isNotNull())
                     .select(F.struct("timestamp", "partition", "offset").alias("arrival"), *TICK_COLUMNS))
            st.write_store(st.first_arrivals(keyed).withColumn("trade_date", cal.trade_date("time")),
                           f"{store_path}/batch_id={batch_id}", mode="overwrite")
        finally:
            decoded.unpersist()
    return write


def start_tick_stream_ingest(messages: DataFrame, store_path: str, quarantine_path: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Land tick messages by batch and trade date, surviving restarts; read them with ``st.landed_ticks``."""
    w = messages.writeStream.foreachBatch(ingest_batch_writer(store_path, quarantine_path))
    return _start(w, checkpoint, available_now)


# ---- posts -------------------------------------------------------------------

def clean_post_frame(messages: DataFrame, drop_empty: bool = False) -> DataFrame:
    """message, decoded value and the five cleaning columns of every post message with text.

    Text that cleans to nothing keeps its row with tokens ``[""]`` unless ``drop_empty``.
    """
    staged = (messages.select(codec.payload_text("value").alias("message"))
              .select("message", codec.parsed_once(codec.decode_message("message")).alias("value")))
    out = tx.clean_text(staged.where(F.col("value.message").isNotNull()), F.col("value.message"))
    return out.where(F.col("trimmed") != F.lit("")) if drop_empty else out


def start_post_clean_stream(messages: DataFrame, table_path: str, checkpoint: str,
                            available_now: bool = False, drop_empty: bool = False) -> StreamingQuery:
    """Append cleaned posts to a Parquet table (exactly once)."""
    w = clean_post_frame(messages, drop_empty).writeStream.format("parquet").outputMode("append")
    return _start(w, checkpoint, available_now, path=table_path)


def post_text_frame(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded post text of every message that carries one."""
    keep = keep or []
    return (messages.select(*keep, codec.parsed_once(codec.message_text("value")).alias("message"))
            .where(F.col("message").isNotNull()))


SCORED_TEXTS = ("message", "payload", "trimmed")


def sentiment_frame(messages: DataFrame, model: PipelineModel, text_col: str = "message") -> DataFrame:
    """message (the decoded text) and the predicted class of the chosen text.

    ``text_col`` picks what the model reads: "message" (decoded text, prepared as in
    training), "payload" (the raw JSON payload string) or "trimmed" (the cleaned,
    letter-only text). Rows are those with decoded text in every case.
    """
    if text_col not in SCORED_TEXTS:
        raise ValueError(f"text_col must be one of {SCORED_TEXTS}")
    if text_col == "message":
        return se.score(model, post_text_frame(messages), "message", keep=["message"])
    cleaned = clean_post_frame(messages).select(F.col("value.message").alias("decoded"),
                                                F.col("message").alias("payload"), "trimmed")
    return se.score(model, cleaned, text_col, keep=["decoded"]).withColumnRenamed("decoded", "message")


def start_post_sentiment_stream(spark: SparkSession, messages: DataFrame, model_path: str, table: str,
                                checkpoint: str, available_now: bool = False,
                                text_col: str = "message") -> StreamingQuery:
    """Score each post with the saved model (loaded once) into a named table.

    ``table`` is a catalog table name, or a folder path for a path-based table.
    """
    model = se.load_model(model_path)
    w = sentiment_frame(messages, model, text_col).writeStream.outputMode("append")
    name = table.rstrip("/").split("/")[-1]
    if "/" in table:
        return _start(w.format("parquet"), checkpoint, available_now, query_name=name, path=table)
    w = w.option("checkpointLocation", checkpoint).queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.toTable(table)


def _arrival_window() -> Column:
    return F.window("timestamp", "10 minutes")["start"].alias("window_start")


def post_rates() -> RunningTable:
    """Messages and messages with text per ten-minute window of arrival time."""
    def partial(messages: DataFrame) -> DataFrame:
        return (messages.select(_arrival_window(), codec.message_text("value").alias("text")).groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("n_messages"), F.count("text").alias("n_text")))
    return RunningTable(("window_start",), partial, F.sum, lambda t: t)


def sentiment_windows(model: PipelineModel) -> RunningTable:
    """Kept messages, positive predictions and positive share per ten-minute arrival window."""
    def partial(messages: DataFrame) -> DataFrame:
        scored = se.score(model, post_text_frame(messages, keep=["timestamp"]), "message", keep=["timestamp"])
        return (scored.select(_arrival_window(), "prediction").groupBy("window_start")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == 1.0).alias("n_positive")))
    return RunningTable(("window_start",), partial, F.sum, lambda t: t.withColumn(
        "positive_share", F.col("n_positive") / F.col("n")))


HOUR_MS = 60 * cal.MINUTE_MS


def factor_sentiment_hours(model: PipelineModel, aliases: DataFrame) -> RunningTable:
    """Per stock and hour, mean imbalance of its ticks and sentiment of the posts that name it.

    Takes the messages of both topics together, told apart by ``is_tick``. A post counts once for every stock that its text mentions.
    """
    def partial(messages: DataFrame) -> DataFrame:
        none = F.lit(0).cast("long")
        ticks = (_valid_decoded(messages.where("is_tick"))
                 .select("stock_code", cal.minute_start("time", HOUR_MS).alias("window_start"), fx.obi_of_ladders().alias("obi"))
                 .where(F.col("window_start").isNotNull() & F.col("stock_code").isNotNull())
                 .groupBy("stock_code", "window_start")
                 .agg(F.count(F.lit(1)).alias("n_ticks"), F.sum("obi").alias("obi_sum"), F.count("obi").alias("obi_n")))
        place = ["partition", "offset", "timestamp"]
        scored = se.score(model, post_text_frame(messages.where("NOT is_tick"), keep=place), "message", keep=[*place, "message"])
        named = mentioned_stocks(scored, aliases, "message").distinct()
        posts = (named.groupBy("stock_code", F.window("timestamp", "1 hour")["start"].alias("window_start"))
                 .agg(F.count(F.lit(1)).alias("n_posts"), F.count_if(F.col("prediction") == 1.0).alias("n_positive")))
        return ticks.select("*", none.alias("n_posts"), none.alias("n_positive")).unionByName(
            posts.select("*", none.alias("n_ticks"), F.lit(0.0).alias("obi_sum"), none.alias("obi_n")))

    return RunningTable(("stock_code", "window_start"), partial, F.sum, lambda t: t.select(
        "stock_code", "window_start", "n_ticks", F.try_divide("obi_sum", "obi_n").alias("avg_obi"), "n_posts", "n_positive",
        F.try_divide("n_positive", "n_posts").alias("positive_share")))


def both_topics(ticks: DataFrame, posts: DataFrame) -> DataFrame:
    """Messages of the tick and the post topic in one stream, with ``is_tick``; one checkpoint then covers both."""
    columns = ["value", "partition", "offset", "timestamp"]
    return ticks.select(*columns, F.lit(True).alias("is_tick")).unionByName(posts.select(*columns, F.lit(False).alias("is_tick")))


def publish_frame(envelopes: DataFrame) -> DataFrame:
    """Comma-free message text and its JSON payload for each envelope with text."""
    return ps.publishable_messages(envelopes)


def start_post_publish_stream(envelopes: DataFrame, topic: str, checkpoint: str, fmt: str = "kafka",
                              path: str | None = None, options: dict[str, str] | None = None,
                              available_now: bool = False) -> StreamingQuery:
    """Publish envelope texts to the post topic; the checkpoint makes a restart resume where it stopped."""
    out = publish_frame(envelopes)
    if fmt == "kafka":
        w = out.select("value").writeStream.format("kafka").option("topic", topic)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        return _start(w, checkpoint, available_now)
    w = out.writeStream.format(fmt).outputMode("append")
    return _start(w, checkpoint, available_now, path=path)
