"""Time bars over valid ticks: one-minute OHLCV bars, gap filling and day bars.

Bars are hash aggregates (partial aggregation on the map side). Volume and
turnover come from cumulative day counters, so a bar's traded volume is its
maximum counter minus the running maximum of the day's earlier bars; that running
maximum is a window over the bar table (at most one row per minute and symbol),
never over the ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx

BAR_COLUMNS = ["stock_code", "bar_start", "open", "high", "low", "close", "volume", "amount", "ticks"]


def _bar_aggregates(ticks: DataFrame, period_ms: int) -> DataFrame:
    k = F.struct("time", "_id")
    return (ticks.where(fx.valid_price("lastPrice") & cal.on_calendar("time").isNotNull())
            .select("stock_code", "lastPrice", "volume", "amount", k.alias("_k"),
                    (cal.floor_ms(F.col("time") + cal.EXCHANGE_UTC_OFFSET_MS, period_ms) - cal.EXCHANGE_UTC_OFFSET_MS).alias("_bar_ms"),
                    cal.trade_date("time").alias("trade_date"))
            .groupBy("stock_code", "trade_date", "_bar_ms")
            .agg(F.min_by("lastPrice", "_k").alias("open"), F.max("lastPrice").alias("high"),
                 F.min("lastPrice").alias("low"), F.max_by("lastPrice", "_k").alias("close"),
                 F.max("volume").alias("_vmax"), F.max("amount").alias("_amax"),
                 F.count(F.lit(1)).alias("ticks")))


def period_bars(ticks: DataFrame, period_ms: int = cal.MINUTE_MS, keep_day: bool = False) -> DataFrame:
    """OHLC, traded volume, turnover and tick count per symbol and bar (default one minute).

    Bars are labelled by their UTC start and aligned to 00:00 on the exchange clock, so a bar
    never spans two trade dates as long as the period divides a day. Ticks with a time off the calendar are in no bar.
    """
    bars = _bar_aggregates(ticks, period_ms)
    earlier = (Window.partitionBy("stock_code", "trade_date").orderBy("_bar_ms")
               .rowsBetween(Window.unboundedPreceding, -1))
    out = (bars
           .withColumn("volume", F.col("_vmax") - F.coalesce(F.max("_vmax").over(earlier), F.lit(0)))
           .withColumn("amount", F.col("_amax") - F.coalesce(F.max("_amax").over(earlier), F.lit(0.0)))
           .withColumn("bar_start", F.timestamp_millis("_bar_ms")))
    cols = BAR_COLUMNS + (["trade_date", "_bar_ms"] if keep_day else [])
    return out.select(*cols)


def gap_filled_bars(ticks: DataFrame, period_ms: int = cal.MINUTE_MS) -> DataFrame:
    """Bars with every missing period between a symbol's first and last bar of a day added.

    A filled bar takes the previous bar's close as open, high, low and close, with
    zero volume, turnover and ticks. Each bar emits itself followed by the empty
    periods up to the day's next bar (found with ``lead``), in one array that is
    exploded, so the bars are computed once and no join is needed.
    """
    bars = period_bars(ticks, period_ms, keep_day=True)
    nxt = Window.partitionBy("stock_code", "trade_date").orderBy("_bar_ms")
    with_next = bars.withColumn("_next_ms", F.lead("_bar_ms").over(nxt))
    fields = ["_ms", "open", "high", "low", "close", "volume", "amount", "ticks", "filled"]
    real = F.struct(F.col("_bar_ms").alias("_ms"), "open", "high", "low", "close", "volume", "amount", "ticks",
                    F.lit(False).alias("filled"))
    gap_ms = F.when(F.col("_next_ms") > F.col("_bar_ms") + period_ms,
                    F.sequence(F.col("_bar_ms") + period_ms, F.col("_next_ms") - period_ms,
                               F.lit(period_ms).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    gaps = F.transform(gap_ms, lambda ms: F.struct(
        ms.alias("_ms"), F.col("close").alias("open"), F.col("close").alias("high"), F.col("close").alias("low"),
        F.col("close").alias("close"), F.lit(0).cast("long").alias("volume"), F.lit(0.0).alias("amount"),
        F.lit(0).cast("long").alias("ticks"), F.lit(True).alias("filled")))
    rows = with_next.select("stock_code", F.explode(F.concat(F.array(real), gaps)).alias("_b"))
    return rows.select("stock_code", F.timestamp_millis("_b._ms").alias("bar_start"),
                       *[F.col(f"_b.{f}").alias(f) for f in fields[1:]])


def day_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close of the valid ticks per symbol and trade date."""
    k = F.struct("time", "_id")
    return (ticks.where(fx.valid_price("lastPrice"))
            .select("stock_code", "lastPrice", k.alias("_k"), cal.trade_date("time").alias("trade_date"))
            .groupBy("stock_code", "trade_date")
            .agg(F.min_by("lastPrice", "_k").alias("open"), F.max("lastPrice").alias("high"),
                 F.min("lastPrice").alias("low"), F.max_by("lastPrice", "_k").alias("close")))
