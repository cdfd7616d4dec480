"""How stocks move together although their ticks rarely coincide.

Returns between neighbouring ticks are multiplied wherever their intervals overlap (the Hayashi-Yoshida estimator), so no
price is carried forward to a common clock, which would pull correlations of rarely traded stocks towards zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx


def tick_returns(ticks: DataFrame) -> DataFrame:
    """Log returns between neighbouring distinct tick times of a stock within a trade date: stock_code, start, end (epoch ms), ret.

    Of several valid ticks at one time the one with the largest _id counts.
    """
    # The time is named end before the shuffles: a later renaming would make them differ between uses of the returns, so that none is shared.
    prices = (ticks.where(fx.valid_price("lastPrice") & (F.col("lastPrice") < float("inf")) & cal.on_calendar("time").isNotNull())
              .groupBy("stock_code", F.col("time").alias("end")).agg(F.max_by("lastPrice", "_id").alias("price")))
    day = Window.partitionBy("stock_code", cal.exchange_day_number("end")).orderBy("end")
    return prices.select("stock_code", F.lag("end").over(day).alias("start"), "end",
                         F.log(F.col("price") / F.lag("price").over(day)).alias("ret")).where(F.col("start").isNotNull())


def async_correlation(ticks: DataFrame, bucket_ms: int = cal.MINUTE_MS) -> DataFrame:
    """stock_a < stock_b, n_overlaps and correlation of every two stocks with overlapping return intervals.

    Of two overlapping intervals the one that starts later (of equal ones, that of stock_a) starts while the other is open.
    Each interval therefore meets, in the time bucket of its start, the intervals open there: every overlap comes up once, and
    only intervals close in time are compared. The correlation is null if a stock's price never changes.
    """
    returns = tick_returns(ticks)
    starts = returns.select(F.floor(F.col("start") / bucket_ms).alias("bucket"), F.col("stock_code").alias("late"), F.col("start").alias("at"), F.col("ret").alias("late_ret"))
    held = returns.select(F.explode(F.sequence(F.floor(F.col("start") / bucket_ms), F.floor((F.col("end") - 1) / bucket_ms))).alias("bucket"),
                          F.col("stock_code").alias("early"), "start", "end", "ret")
    overlaps = starts.join(held, "bucket").where(
        (F.col("at") < F.col("end")) & ((F.col("start") < F.col("at")) | ((F.col("start") == F.col("at")) & (F.col("late") < F.col("early")))) & (F.col("late") != F.col("early")))
    pairs = overlaps.groupBy(F.least("late", "early").alias("stock_a"), F.greatest("late", "early").alias("stock_b")).agg(
        F.count(F.lit(1)).alias("n_overlaps"), F.sum(F.col("late_ret") * F.col("ret")).alias("covariance"))
    squares = returns.groupBy("stock_code").agg(F.sum(F.col("ret") * F.col("ret")).alias("squares"))
    for side in "ab":
        pairs = pairs.join(squares.select(F.col("stock_code").alias(f"stock_{side}"), F.col("squares").alias(f"squares_{side}")), f"stock_{side}")
    return pairs.select("stock_a", "stock_b", "n_overlaps", F.try_divide("covariance", F.sqrt("squares_a") * F.sqrt("squares_b")).alias("correlation"))
