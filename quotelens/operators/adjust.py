"""Price adjustment for corporate actions (splits, bonus shares, dividends as ratios).

The actions table holds a few rows per symbol and does not grow with tick volume,
so it is turned into per-symbol segments [from, to) with their cumulative backward
and forward factors and looked up with a range join keyed on the symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal

_LONG_MIN = -(2 ** 63)
_LONG_MAX = 2 ** 63 - 1


def _product(values: F.Column) -> F.Column:
    """Exact left-to-right product of an array of doubles (1.0 when empty)."""
    return F.aggregate(values, F.lit(1.0), lambda acc, x: acc * x)


def action_segments(actions: DataFrame) -> DataFrame:
    """Per symbol, the time segments between ex-dates with their adjustment factors.

    Columns: stock_code, seg_from (inclusive), seg_to (exclusive), back_factor (product
    of the ratios with ex_time <= any time in the segment) and fwd_factor (product of
    the ratios after it). Actions repeated in (stock_code, ex_time) count once.
    """
    acts = actions.dropDuplicates(["stock_code", "ex_time"]).select("stock_code", "ex_time", "ratio")
    upto = Window.partitionBy("stock_code").orderBy("ex_time").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("stock_code").orderBy("ex_time").rowsBetween(1, Window.unboundedFollowing)
    nxt = Window.partitionBy("stock_code").orderBy("ex_time")
    whole = Window.partitionBy("stock_code").orderBy("ex_time").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    staged = (acts
              .withColumn("back_factor", _product(F.collect_list("ratio").over(upto)))
              .withColumn("fwd_factor", _product(F.collect_list("ratio").over(after)))
              .withColumn("_all", _product(F.collect_list("ratio").over(whole)))
              .withColumn("seg_to", F.coalesce(F.lead("ex_time").over(nxt), F.lit(_LONG_MAX)))
              .withColumn("_rn", F.row_number().over(nxt)))
    from_each = staged.select("stock_code", F.col("ex_time").alias("seg_from"), "seg_to",
                              "back_factor", "fwd_factor")
    # Before the first ex-date nothing is applied backward and everything forward.
    first = staged.where(F.col("_rn") == 1).select(
        "stock_code", F.lit(_LONG_MIN).alias("seg_from"), F.col("ex_time").alias("seg_to"),
        F.lit(1.0).alias("back_factor"), F.col("_all").alias("fwd_factor"))
    return from_each.unionByName(first)


def with_adjustment_factors(df: DataFrame, actions: DataFrame, time_col: str = "time") -> DataFrame:
    """Add back_factor and fwd_factor for the time in ``time_col`` (1.0 for symbols without actions)."""
    seg = action_segments(actions).withColumnRenamed("stock_code", "_seg_code")
    cond = ((F.col("stock_code") == F.col("_seg_code"))
            & (F.col(time_col) >= F.col("seg_from")) & (F.col(time_col) < F.col("seg_to")))
    return (df.join(seg, cond, "left")
            .withColumn("back_factor", F.coalesce("back_factor", F.lit(1.0)))
            .withColumn("fwd_factor", F.coalesce("fwd_factor", F.lit(1.0)))
            .drop("_seg_code", "seg_from", "seg_to"))


def price_adjusted_ticks(ticks: DataFrame, actions: DataFrame) -> DataFrame:
    """Each tick's last price adjusted backward (x ratios up to it) and forward (/ ratios after it)."""
    base = ticks.select("_id", "stock_code", "time", "lastPrice")
    return (with_adjustment_factors(base, actions)
            .select("_id", "stock_code", "time", "back_factor", "fwd_factor",
                    (F.col("lastPrice") * F.col("back_factor")).alias("lastPrice_back"),
                    F.try_divide(F.col("lastPrice"), F.col("fwd_factor")).alias("lastPrice_fwd")))


def adjusted_daily_bars(day_bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Day bars with prices adjusted by the factors in force at the day's 00:00 exchange time."""
    staged = day_bars.withColumn("_d0", cal.trade_date_start_ms("trade_date"))
    adj = with_adjustment_factors(staged, actions, "_d0")
    return adj.select("stock_code", "trade_date", "back_factor",
                      (F.col("open") * F.col("back_factor")).alias("open_back"),
                      (F.col("high") * F.col("back_factor")).alias("high_back"),
                      (F.col("low") * F.col("back_factor")).alias("low_back"),
                      (F.col("close") * F.col("back_factor")).alias("close_back"),
                      F.try_divide(F.col("close"), F.col("fwd_factor")).alias("close_fwd"))
