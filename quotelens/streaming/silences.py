"""Alerts for stocks that fall silent on the tick topic during trading hours.

A silence is a gap between neighbouring ticks, so in principle every tick time matters. Within a stretch no longer than the
limit, though, no two ticks can be the limit apart: the first and last tick of each such stretch say everything. These
few rows per stock and session add up over the stream whatever the order of the messages, and resent ones change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.config import EXCHANGE_UTC_OFFSET_MS
from quotelens.functions import calendar as cal
from quotelens.functions import codec
from quotelens.functions import factors as fx
from quotelens.streaming.running import RunningTable

#: Continuous trading on the exchange clock: start included, end excluded.
SESSIONS = (("09:30", "11:30"), ("13:00", "15:00"))
ALERT_SCHEMA = "stock_code string, silent_since long, alert_time long, resumed_at long"


def _clock_ms(text: str) -> int:
    hours, minutes = text.split(":")
    return (int(hours) * 60 + int(minutes)) * cal.MINUTE_MS


def silences(limit_ms: int = 30 * cal.MINUTE_MS, sessions=SESSIONS) -> RunningTable:
    """stock_code, silent_since (time of its last tick), alert_time and resumed_at (null while it lasts) of every silence in a session.

    A silence counts once the clock, which is the latest tick of any stock, and the session have gone on for ``limit_ms``.
    """
    if limit_ms <= 0:
        raise ValueError("the limit must be positive")

    def partial(messages: DataFrame) -> DataFrame:
        ticks = (codec.decode_ticks(messages).where(fx.valid_price("lastPrice") & cal.on_calendar("time").isNotNull() & F.col("stock_code").isNotNull())
                 .select("stock_code", "time", (cal.floor_ms(F.col("time") + EXCHANGE_UTC_OFFSET_MS, cal.DAY_MS) - EXCHANGE_UTC_OFFSET_MS).alias("day")))
        start, end = F.lit(None).cast("long"), F.lit(None).cast("long")
        for a, b in sessions:
            opens, closes = F.col("day") + _clock_ms(a), F.col("day") + _clock_ms(b)
            inside = (F.col("time") >= opens) & (F.col("time") < closes)
            start, end = F.when(inside, opens).otherwise(start), F.when(inside, closes).otherwise(end)
        # Ticks outside the sessions only move the clock on.
        placed = ticks.select(F.when(start.isNotNull(), F.col("stock_code")).alias("stock_code"), start.alias("session_start"), end.alias("session_end"), "time")
        return (placed.groupBy("stock_code", "session_start", F.floor((F.col("time") - F.col("session_start")) / limit_ms).alias("stretch"))
                .agg(F.min("time").alias("first"), F.max("time").alias("last"), F.max("session_end").alias("session_end")))

    def combine(column: str) -> Column:
        return F.min(column) if column == "first" else F.max(column)

    def finish(table: DataFrame) -> DataFrame:
        clock = table.agg(F.max("last")).scalar()
        session = Window.partitionBy("stock_code", "session_start").orderBy("stretch")
        gaps = table.where(F.col("session_start").isNotNull()).select("stock_code", "session_end", "last", F.lead("first").over(session).alias("next"), clock.alias("clock"))
        until = F.coalesce("next", F.least("session_end", "clock"))
        return gaps.where(until - F.col("last") >= limit_ms).select(
            "stock_code", F.col("last").alias("silent_since"), (F.col("last") + limit_ms).alias("alert_time"), F.col("next").alias("resumed_at"))

    return RunningTable(("stock_code", "session_start", "stretch"), partial, combine, finish)


def start_stale_symbol_alerts(messages: DataFrame, summary_path: str, alerts_path: str, checkpoint: str, limit_ms: int = 30 * cal.MINUTE_MS,
                              sessions=SESSIONS, available_now: bool = False) -> StreamingQuery:
    """After each micro-batch, write the alerts as they then stand; read them with ``current_alerts``.

    An alert is there while the silence lasts. A late tick that shows there was none takes it away again. All state is in
    ``summary_path``, and a batch replayed after a restart overwrites what it wrote.
    """
    table = silences(limit_ms, sessions)
    record = table.writer(summary_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        record(batch, batch_id)
        spark = batch.sparkSession
        # A row without a stock marks the batch also when there are no alerts.
        mark = spark.createDataFrame([(None, None, None, None)], ALERT_SCHEMA)
        table.read(spark, summary_path).unionByName(mark).coalesce(1).write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    writer = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """The alerts as they stood after the latest micro-batch."""
    alerts = spark.read.parquet(alerts_path)
    return alerts.where((F.col("batch_id") == alerts.agg(F.max("batch_id")).scalar()) & F.col("stock_code").isNotNull()).drop("batch_id")
