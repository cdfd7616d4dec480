"""Streaming jobs run over recorded topic history in a table folder.

Each function replays the recorded topic as a file stream with an ``availableNow``
trigger into fresh sink and checkpoint folders under the shared work folder, waits
for it to drain, and returns the sink table. The same ``start_*`` functions run
against Kafka in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotelens.config import fresh_dir, table_path
from quotelens.operators import sentiment as se
from quotelens.operators import store as st
from quotelens.plans.sentiment_queries import fitted_model_path
from quotelens.schemas import ENVELOPE_SCHEMA
from quotelens.sources.tables import read_table
from quotelens.streaming import jobs
from quotelens.streaming.running import RunningTable
from quotelens.streaming.silences import current_alerts, start_stale_symbol_alerts
from quotelens.streaming.topics import topic_source


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _topic(spark: SparkSession, base: str, table: str, topic: str) -> DataFrame:
    return topic_source(spark, topic, fmt="parquet", path=table_path(base, table))


def _running(spark: SparkSession, messages: DataFrame, table: RunningTable, run: str) -> DataFrame:
    _drain(jobs.start_running_table(messages, table, f"{run}/table", f"{run}/checkpoint", available_now=True))
    return table.read(spark, f"{run}/table")


def tick_factor_stream(spark: SparkSession, base: str) -> DataFrame:
    """Factor rows of every valid tick message, appended by the streaming job."""
    run = fresh_dir(spark, "tick-factor-stream")
    _drain(jobs.start_tick_factor_stream(_topic(spark, base, "tick_messages", "stock"), f"{run}/table",
                                         f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/table")


def signal_stream(spark: SparkSession, base: str, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """Imbalance signal of every valid tick message, appended by the streaming job."""
    run = fresh_dir(spark, "signal-stream")
    _drain(jobs.start_signal_stream(_topic(spark, base, "tick_messages", "stock"), f"{run}/table",
                                    f"{run}/checkpoint", buy_below, sell_above, available_now=True))
    return spark.read.parquet(f"{run}/table")


def factor_minute_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol and event-time minute factor averages, added up over the batches of the stream."""
    run = fresh_dir(spark, "factor-minute-stream")
    return _running(spark, _topic(spark, base, "tick_messages", "stock"), jobs.factor_minutes(), run)


def latest_factor_per_symbol_stream(spark: SparkSession, base: str) -> DataFrame:
    """Newest valid tick per symbol with its factors, added up over the batches of the stream."""
    run = fresh_dir(spark, "latest-factor-stream")
    return _running(spark, _topic(spark, base, "tick_messages", "stock"), jobs.latest_factors(), run)


def tick_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Tick messages landed in a store once per record id."""
    run = fresh_dir(spark, "tick-stream-ingest")
    _drain(jobs.start_tick_stream_ingest(_topic(spark, base, "tick_messages", "stock"), f"{run}/store",
                                         f"{run}/quarantine", f"{run}/checkpoint", available_now=True))
    return st.landed_ticks(spark, f"{run}/store")


def post_clean_stream(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned post messages appended by the streaming cleaner."""
    run = fresh_dir(spark, "post-clean-stream")
    _drain(jobs.start_post_clean_stream(_topic(spark, base, "post_messages", "twitter"), f"{run}/table",
                                        f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/table")


def post_sentiment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Predicted sentiment of each post message, written by the streaming scorer."""
    run = fresh_dir(spark, "post-sentiment-stream")
    model_path = fitted_model_path(spark, base)
    _drain(jobs.start_post_sentiment_stream(spark, _topic(spark, base, "post_messages", "twitter"), model_path,
                                            f"{run}/tweets", f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/tweets")


def post_rate_stream(spark: SparkSession, base: str) -> DataFrame:
    """Messages and messages with text per ten-minute arrival window, added up over the batches of the stream."""
    run = fresh_dir(spark, "post-rate-stream")
    return _running(spark, _topic(spark, base, "post_messages", "twitter"), jobs.post_rates(), run)


def sentiment_window_stream(spark: SparkSession, base: str) -> DataFrame:
    """Positive share of posts per ten-minute arrival window, added up over the batches of the stream."""
    run = fresh_dir(spark, "sentiment-window-stream")
    model = se.load_model(fitted_model_path(spark, base))
    return _running(spark, _topic(spark, base, "post_messages", "twitter"), jobs.sentiment_windows(model), run)


def factor_sentiment_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per stock and hour, order-book imbalance from the tick topic next to post sentiment from the post topic."""
    run = fresh_dir(spark, "factor-sentiment-stream")
    table = jobs.factor_sentiment_hours(se.load_model(fitted_model_path(spark, base)), read_table(spark, base, "stock_aliases"))
    messages = jobs.both_topics(_topic(spark, base, "tick_messages", "stock"), _topic(spark, base, "post_messages", "twitter"))
    return _running(spark, messages, table, run)


def stale_symbol_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Stocks that fell silent for half an hour of trading, as the stream's alerts stand after its last message."""
    run = fresh_dir(spark, "stale-symbol-alerts")
    _drain(start_stale_symbol_alerts(_topic(spark, base, "tick_messages", "stock"), f"{run}/summary", f"{run}/alerts", f"{run}/checkpoint", available_now=True))
    return current_alerts(spark, f"{run}/alerts")


def post_publish_stream(spark: SparkSession, base: str) -> DataFrame:
    """Comma-free JSON messages produced from the stored envelopes by the publishing stream."""
    run = fresh_dir(spark, "post-publish-stream")
    envelopes = topic_source(spark, "envelopes", fmt="parquet", path=table_path(base, "post_envelopes"),
                             schema=ENVELOPE_SCHEMA)
    _drain(jobs.start_post_publish_stream(envelopes, "twitter", f"{run}/checkpoint", fmt="parquet",
                                          path=f"{run}/topic", available_now=True))
    return spark.read.parquet(f"{run}/topic")
