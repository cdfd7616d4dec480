"""Order-flow imbalance: how the best bid and ask sizes change from tick to tick."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx


def _mid(book: Column) -> Column:
    return (book["ask"] + book["bid"]) / 2


def book_flow(now: Column, before: Column) -> Column:
    """Buying pressure between two best-level books (ask, bid, ask_size, bid_size); NULL without an earlier book.

    A better price brings its whole size, a worse one takes the earlier size away, and an unchanged price counts the change in size.
    """
    def side(better: Column, worse: Column, size: Column, earlier: Column) -> Column:
        return F.when(better, size).when(worse, F.try_subtract(F.lit(0).cast("long"), earlier)).otherwise(F.try_subtract(size, earlier))

    bid = side(now["bid"] > before["bid"], now["bid"] < before["bid"], now["bid_size"], before["bid_size"])
    ask = side(now["ask"] < before["ask"], now["ask"] > before["ask"], now["ask_size"], before["ask_size"])
    return F.when(before.isNotNull(), F.try_subtract(bid, ask))


def minute_flows(ticks: DataFrame) -> DataFrame:
    """stock_code, minute (epoch ms), n_flows, ofi and mid_change: number and sum of the flows between consecutive valid ticks, and the change of the mid price over them.

    Only ticks with all four best levels take part, and a day's first tick has no flow. Ticks are ordered within a
    minute; the flow into a minute's first tick comes from the books that the minutes open and close with.
    """
    best = F.struct("time", "_id", *[F.get(F.col(c), 0).alias(n) for c, n in (
        ("askPrice", "ask"), ("bidPrice", "bid"), ("askVol", "ask_size"), ("bidVol", "bid_size"))])
    books = (ticks.where(fx.valid_price("lastPrice") & cal.on_calendar("time").isNotNull())
             .select("stock_code", cal.floor_ms("time", cal.MINUTE_MS).alias("minute"), best.alias("book"))
             .where(F.col("book.ask").isNotNull() & ~F.isnan("book.ask") & F.col("book.bid").isNotNull() & ~F.isnan("book.bid")
                    & F.col("book.ask_size").isNotNull() & F.col("book.bid_size").isNotNull()))
    within = Window.partitionBy("stock_code", "minute").orderBy("book")
    minutes = (books.withColumn("before", F.lag("book").over(within))
               .groupBy("stock_code", "minute")
               .agg(F.count("before").alias("n"), F.try_sum(book_flow(F.col("book"), F.col("before"))).alias("inside"),
                    F.min("book").alias("first"), F.max("book").alias("last")))
    day = Window.partitionBy("stock_code", cal.trade_date("minute")).orderBy("minute")
    entered = minutes.withColumn("before", F.lag("last").over(day))
    # The first flow of a day's first minute starts from that minute's first book.
    origin = F.coalesce("before", "first")
    return (entered.select("stock_code", "minute",
                           (F.col("n") + F.col("before").isNotNull().cast("long")).alias("n_flows"),
                           F.when(F.col("before").isNull(), F.col("inside")).when(F.col("n") == 0, book_flow(F.col("first"), F.col("before")))
                           .otherwise(F.try_add("inside", book_flow(F.col("first"), F.col("before")))).alias("ofi"),
                           (_mid(F.col("last")) - _mid(origin)).alias("mid_change"))
            .where(F.col("n_flows") > 0))


def order_flow_imbalance(ticks: DataFrame) -> DataFrame:
    """Number and sum of the flows between consecutive valid ticks per symbol and minute; positive means buying pressure."""
    return minute_flows(ticks).select("stock_code", F.timestamp_millis("minute").alias("minute_start"), "n_flows", "ofi")


def price_impact(ticks: DataFrame) -> DataFrame:
    """How far net buying pressure moves the price: per symbol and trade date, the mid price's change per minute fitted to the minute's order flow.

    impact is the least-squares slope and r_squared the share of the changes that the flow explains. Both are null where the flow is
    the same in all minutes; r_squared also where the price change is. All sums merge before the shuffle. Minutes whose flow exceeds 64 bits are left out.
    """
    x, y = F.col("ofi").cast("double"), F.col("mid_change")
    sums = (minute_flows(ticks).where(F.col("ofi").isNotNull()).groupBy("stock_code", cal.trade_date("minute").alias("trade_date"))
            .agg(F.count(F.lit(1)).alias("n_minutes"), (F.min(x) < F.max(x)).alias("flows_vary"), (F.min(y) < F.max(y)).alias("prices_vary"),
                 F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx"), F.var_pop(y).alias("yy")))
    return sums.select("stock_code", "trade_date", "n_minutes", F.when(F.col("flows_vary"), F.try_divide("xy", "xx")).alias("impact"),
                       F.when(F.col("flows_vary") & F.col("prices_vary"), F.try_divide(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy"))).alias("r_squared"))
