"""Tick replay: every stored tick as a JSON message keyed by symbol, in time order per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.config import fresh_dir
from quotelens.functions import calendar as cal
from quotelens.functions.codec import encode_tick
from quotelens.operators.numbering import sequence_within
from quotelens.sources.tables import write_topic


MESSAGE = ["stock_code", "seq", "_id", "key_bytes", "payload"]


def _messages(ticks: DataFrame) -> DataFrame:
    numbered = sequence_within(ticks, "stock_code", F.floor(F.col("time") / cal.MINUTE_MS), [F.col("time"), F.col("_id")])
    return numbered.select(cal.trade_date("time").alias("trade_date"), "stock_code", "seq", "_id",
                           F.encode(F.col("stock_code"), "UTF-8").alias("key_bytes"), encode_tick().alias("payload"))


def replay_messages(ticks: DataFrame) -> DataFrame:
    """stock_code, seq (1-based position per symbol by time then _id), _id, key_bytes and JSON payload.

    Positions are numbered inside (symbol, minute) groups and offset by earlier minutes' counts, so
    the busiest symbol is numbered in parallel.
    """
    return _messages(ticks).select(*MESSAGE)


def publish_replay(ticks: DataFrame, topic: str, fmt: str = "kafka", path: str | None = None,
                   options: dict[str, str] | None = None) -> None:
    """Publish the replay to a topic keyed by symbol, each symbol's messages in order.

    A key's messages must come from one writer at a time to stay ordered on the broker. Trade dates are therefore published one
    after another, and within a date each symbol by one task, which never holds more than a day of it. The numbered
    messages are kept under the work folder meanwhile.
    """
    spark, staged = ticks.sparkSession, fresh_dir(ticks.sparkSession, "replay")
    messages = _messages(ticks)
    messages.repartition("trade_date", "stock_code").write.partitionBy("trade_date").parquet(staged)
    stored = spark.read.schema(messages.schema).parquet(staged)
    days = sorted((r["trade_date"] for r in stored.select("trade_date").distinct().collect()), key=lambda d: (d is not None, d))
    for number, day in enumerate(days):
        ordered = (stored.where(F.col("trade_date").eqNullSafe(F.lit(day))).select(*MESSAGE)
                   .repartition("stock_code").sortWithinPartitions("stock_code", "seq"))
        if fmt == "kafka":
            ordered = ordered.select(F.col("key_bytes").alias("key"), F.col("payload").alias("value"))
        write_topic(ordered, topic, fmt, path, options, mode="append" if number else "errorifexists")
