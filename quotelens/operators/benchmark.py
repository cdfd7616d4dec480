"""Sector price indices: the benchmark against which a stock or a strategy is measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx
from quotelens.operators.adjust import with_adjustment_factors

BASE_LEVEL = 1000.0


def sector_price_index(ticks: DataFrame, members: DataFrame, actions: DataFrame) -> DataFrame:
    """Equally weighted price index per sector and minute, from prices adjusted backward for corporate actions.

    A sector has a row for each minute in which a member trades. The level starts at 1000 and moves by the mean price change of the
    members that had a price before; a member without a new tick keeps its price, and its first price moves nothing. n_priced counts
    members with a price so far, n_traded those with a valid tick in the minute. Ticks with a time off the calendar are left out.

    Prices are never carried forward row by row: members that don't trade add a change of 0 to the mean, so only their number is
    needed. Ticks shrink to one row per stock and minute before the shuffle, and all windows run over minutes.
    """
    last = F.max(F.struct("time", "_id", "lastPrice"))
    minutes = (ticks.where(fx.valid_price("lastPrice") & (F.col("lastPrice") < float("inf")) & cal.on_calendar("time").isNotNull())
               .groupBy("stock_code", cal.floor_ms("time", cal.MINUTE_MS).alias("minute")).agg(last.alias("tick"))
               .select("stock_code", "minute", "tick.time", "tick.lastPrice"))
    price = F.col("lastPrice") * F.col("back_factor")
    before = F.lag("price").over(Window.partitionBy("stock_code").orderBy("minute"))
    changes = (with_adjustment_factors(minutes, actions).select("stock_code", "minute", price.alias("price"))
               .select("stock_code", "minute", before.isNull().cast("long").alias("is_new"), (F.try_divide("price", before) - 1).alias("change")))

    sectors = (changes.join(members.select("sector", "stock_code").distinct(), "stock_code").groupBy("sector", "minute")
               .agg(F.count(F.lit(1)).alias("n_traded"), F.sum("is_new").alias("n_new"), F.coalesce(F.sum("change"), F.lit(0.0)).alias("change")))
    so_far = Window.partitionBy("sector").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    priced = sectors.withColumn("n_priced", F.sum("n_new").over(so_far))
    step = 1 + F.coalesce(F.try_divide("change", F.col("n_priced") - F.col("n_new")), F.lit(0.0))
    return priced.select("sector", F.timestamp_millis("minute").alias("minute_start"), (BASE_LEVEL * F.product(step).over(so_far)).alias("index_level"),
                         "n_priced", "n_traded")
