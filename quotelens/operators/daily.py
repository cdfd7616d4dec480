"""Per-symbol and per-sector daily aggregates over the tick store.

All of these are hash aggregations with map-side partial aggregation, so a symbol
holding a large share of the ticks is pre-reduced in every input task before the
shuffle. Sector rollups aggregate per (symbol, day) first and only then join the
small members table (bounded by the symbol universe, so the planner broadcasts it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx

KEY = ["stock_code", "trade_date"]


def _order_key() -> F.Column:
    return F.struct("time", "_id")


def daily_symbol_summary(ticks: DataFrame) -> DataFrame:
    """Daily open, high, low, close, last close, volume, turnover and VWAP per symbol.

    Open and close are chosen by (time, _id). The string in that ordering key makes
    Spark aggregate by sorting each input partition rather than hashing; the exact
    hash-only alternative would join the whole tick table back to per-day minimum
    and maximum times, a second shuffle of the big side, which costs more than the
    local sort.
    """
    valid = fx.valid_price("lastPrice")
    vkey = F.when(valid, _order_key())
    vprice = F.when(valid, F.col("lastPrice"))
    return (ticks.withColumn("trade_date", cal.trade_date("time"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(valid).alias("n_valid"),
                 F.min_by(vprice, vkey).alias("open_price"),
                 F.max(vprice).alias("high_price"),
                 F.min(vprice).alias("low_price"),
                 F.max_by(vprice, vkey).alias("close_price"),
                 F.max_by(F.when(valid, F.col("lastClose")), vkey).alias("last_close"),
                 F.max("volume").alias("day_volume"),
                 F.max("amount").alias("day_amount"))
            .withColumn("vwap", F.try_divide(F.col("day_amount"), F.col("day_volume")))
            .select(*KEY, "n_rows", "n_valid", "open_price", "high_price", "low_price", "close_price",
                    "last_close", "day_volume", "day_amount", "vwap"))


def daily_factor_profile(ticks: DataFrame) -> DataFrame:
    """Daily imbalance distribution (count, mean, min, max) and mean micro-price per symbol."""
    return (ticks.where(fx.valid_price("lastPrice"))
            .select("stock_code", cal.trade_date("time").alias("trade_date"),
                    fx.obi_of_ladders().alias("OBI"), fx.micro_price().alias("MicroPrice"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.count("OBI").alias("n_obi"),
                 F.avg("OBI").alias("avg_obi"), F.min("OBI").alias("min_obi"), F.max("OBI").alias("max_obi"),
                 F.avg("MicroPrice").alias("avg_micro_price")))


def signal_counts_daily(ticks: DataFrame, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """Number of BUY, SELL and HOLD imbalance signals per symbol and trading day."""
    sig = fx.imbalance_signal(fx.obi_of_ladders(), buy_below, sell_above)
    return (ticks.where(fx.valid_price("lastPrice"))
            .select("stock_code", cal.trade_date("time").alias("trade_date"), sig.alias("signal"))
            .groupBy(*KEY)
            .agg(F.count_if(F.col("signal") == "BUY").alias("n_buy"),
                 F.count_if(F.col("signal") == "SELL").alias("n_sell"),
                 F.count_if(F.col("signal") == "HOLD").alias("n_hold")))


def spread_statistics(ticks: DataFrame) -> DataFrame:
    """Mean absolute and relative best-level spread, and the widest spread, per symbol and day."""
    ap, bp = F.get(F.col("askPrice"), 0), F.get(F.col("bidPrice"), 0)
    quoted = fx.valid_price("lastPrice") & (ap > 0) & (bp > 0)
    spread = ap - bp
    return (ticks.where(quoted)
            .select("stock_code", cal.trade_date("time").alias("trade_date"), spread.alias("spread"),
                    (spread / ((ap + bp) / F.lit(2.0))).alias("rel_spread"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n"), F.avg("spread").alias("avg_spread"),
                 F.avg("rel_spread").alias("avg_rel_spread"), F.max("spread").alias("max_spread")))


def _has_null(ladder: str) -> F.Column:
    c = F.col(ladder)
    return c.isNull() | F.exists(c, lambda x: x.isNull())


def tick_quality_report(ticks: DataFrame) -> DataFrame:
    """Daily data-quality counts per symbol: bad prices, NULL or empty ladders, zero and crossed books."""
    bad_price = ~fx.valid_price("lastPrice")
    null_ladder = _has_null("askPrice") | _has_null("bidPrice") | _has_null("askVol") | _has_null("bidVol")
    empty_side = ((F.col("askVol").isNotNull() & (F.size("askVol") == 0))
                  | (F.col("bidVol").isNotNull() & (F.size("bidVol") == 0)))
    a, b = fx.ladder_total("askVol"), fx.ladder_total("bidVol")
    zero_book = a.isNotNull() & b.isNotNull() & (F.try_add(a, b) == 0)
    ap, bp = F.get(F.col("askPrice"), 0), F.get(F.col("bidPrice"), 0)
    crossed = (ap > 0) & (bp > 0) & (ap <= bp)
    return (ticks.withColumn("trade_date", cal.trade_date("time"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(bad_price).alias("n_bad_price"),
                 F.count_if(null_ladder).alias("n_null_ladder"),
                 F.count_if(empty_side).alias("n_empty_side"),
                 F.count_if(zero_book).alias("n_zero_book"),
                 F.count_if(F.coalesce(crossed, F.lit(False))).alias("n_crossed")))


def symbol_activity_ranking(ticks: DataFrame) -> DataFrame:
    """Tick count, active days, share of all ticks and rank per symbol.

    The share and the rank are windows over the per-symbol result, whose size is
    bounded by the symbol universe.
    """
    per = (ticks.select("stock_code", cal.trade_date("time").alias("trade_date"))
           .groupBy("stock_code")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("trade_date").alias("n_days")))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("n_rows").desc(), F.col("stock_code").asc())
    return per.select("stock_code", "n_rows", "n_days",
                      (F.col("n_rows") / F.sum("n_rows").over(everything)).alias("share"),
                      F.row_number().over(order).alias("rank"))


def tick_duplicate_report(ticks: DataFrame) -> DataFrame:
    """Rows, distinct contents and extra copies per symbol; content is every column but _id.

    Grouping compares NULLs and NaNs as equal and lists element by element.
    """
    content = [c for c in ticks.columns if c != "_id"]
    per_content = ticks.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    return (per_content.groupBy("stock_code")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
            .withColumn("n_extra", F.col("n_rows") - F.col("n_distinct")))


def _members(members: DataFrame) -> DataFrame:
    # Membership rows repeated in (sector, stock_code) count once.
    return members.select("sector", "stock_code").distinct()


def sector_daily_imbalance(ticks: DataFrame, members: DataFrame) -> DataFrame:
    """Tick count, member symbols with ticks and mean imbalance per sector and trading day.

    The members join is a map-side broadcast join, so ticks are never shuffled for it;
    the aggregation then pre-reduces on the map side as usual.
    """
    valid = (ticks.where(fx.valid_price("lastPrice"))
             .select("stock_code", cal.trade_date("time").alias("trade_date"), fx.obi_of_ladders().alias("OBI")))
    return (valid.join(_members(members), "stock_code")
            .groupBy("sector", "trade_date")
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.count_distinct("stock_code").alias("n_symbols"),
                 F.avg("OBI").alias("avg_obi")))


def sector_daily_turnover(ticks: DataFrame, members: DataFrame) -> DataFrame:
    """Sum of member symbols' day turnover and day volume per sector and trading day."""
    per_symbol = (ticks.where(fx.valid_price("lastPrice"))
                  .select("stock_code", cal.trade_date("time").alias("trade_date"), "amount", "volume")
                  .groupBy(*KEY)
                  .agg(F.max("amount").alias("day_amount"), F.max("volume").alias("day_volume")))
    return (per_symbol.join(_members(members), "stock_code")
            .groupBy("sector", "trade_date")
            .agg(F.sum("day_amount").alias("turnover"), F.sum("day_volume").alias("volume"),
                 F.count(F.lit(1)).alias("n_symbols")))


def intraday_volume_profile(ticks: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Traded volume and tick count per symbol and half-hour slot of the exchange clock, over all days.

    A tick's traded volume is its cumulative volume minus the previous tick's that
    day, so a slot's traded volume telescopes to (last volume in the slot) minus
    (last volume of the day's previous non-empty slot). Only the per-(symbol, day,
    slot) last volumes are ordered, never the ticks themselves.
    """
    per_slot = (ticks.where(fx.valid_price("lastPrice") & F.col("volume").isNotNull())
                .select("stock_code", cal.trade_date("time").alias("trade_date"),
                        cal.exchange_clock_slot("time", slot_minutes).alias("slot"),
                        "volume", _order_key().alias("_k"))
                .groupBy("stock_code", "trade_date", "slot")
                .agg(F.max_by("volume", "_k").alias("_last"), F.count(F.lit(1)).alias("n"),
                     F.max("_k").alias("_last_k")))
    day = Window.partitionBy("stock_code", "trade_date").orderBy("_last_k")
    traded = per_slot.withColumn("traded", F.col("_last") - F.coalesce(F.lag("_last").over(day), F.lit(0)))
    return (traded.groupBy("stock_code", "slot")
            .agg(F.sum("traded").alias("volume"), F.sum("n").alias("n_ticks")))
