"""Back-test of imbalance signals: the positions that they would have opened and closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx
from quotelens.functions.once import once
from quotelens.operators.adjust import with_adjustment_factors

KEY = ["stock_code", "minute"]
PAIR = ["buy_below", "sell_above"]
#: Mean returns this close together count as equal.
EQUAL_RETURNS = 1e-9


def signal_positions(ticks: DataFrame, actions: DataFrame, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """One row per position: a BUY tick opens it where none is open, the next SELL tick closes it.

    Prices are adjusted backward for corporate actions; a position that never closes has NULL sell columns and return.

    A BUY opens a position exactly when the signal before it (holds aside) is a SELL or absent. Signals are therefore compared
    within a minute of one symbol, and minutes hand on only their last signal and first SELL, so a busy symbol is not one task.
    """
    fx.check_thresholds(buy_below, sell_above)
    signals = (ticks.where(fx.valid_price("lastPrice"))
               .select("stock_code", "time", "_id", "lastPrice", fx.imbalance_signal(fx.obi_of_ladders(), buy_below, sell_above).alias("signal"))
               .where(F.col("signal") != "HOLD"))
    signals = with_adjustment_factors(signals, actions).select(
        "stock_code", F.floor(F.col("time") / cal.MINUTE_MS).alias("minute"), (F.col("signal") == "BUY").alias("buy"),
        F.struct("time", F.col("_id").alias("id"), (F.col("lastPrice") * F.col("back_factor")).alias("price")).alias("tick"))
    order = Window.partitionBy(*KEY).orderBy("tick")
    # Of signals that repeat, the first decides.
    turns = signals.withColumn("before", F.lag("buy").over(order)).where(F.col("before").isNull() | (F.col("before") != F.col("buy")))
    turns = turns.withColumn("next", F.lead("tick").over(order))
    minutes = turns.groupBy(*KEY).agg(F.max_by("buy", "tick").alias("last_buy"), F.min(F.when(~F.col("buy"), F.col("tick"))).alias("first_sell"))
    onward, backward = (Window.partitionBy("stock_code").orderBy(o) for o in (F.col("minute"), F.col("minute").desc()))
    around = minutes.select(*KEY, F.lag("last_buy").over(onward).alias("held"),
                            F.last("first_sell", ignorenulls=True).over(backward.rowsBetween(Window.unboundedPreceding, -1)).alias("later_sell"))
    opened = (turns.where("buy").join(around, KEY)
              .where(F.col("before").isNotNull() | ~F.coalesce("held", F.lit(False)))
              .select("stock_code", "tick", F.coalesce("next", "later_sell").alias("sell")))
    return _as_positions(opened, ["stock_code"])


def _as_positions(opened: DataFrame, series: list[str]) -> DataFrame:
    return opened.select(
        *series, F.col("tick.id").alias("buy_id"), F.col("tick.time").alias("buy_time"), F.col("tick.price").alias("buy_price"),
        F.col("sell.id").alias("sell_id"), F.col("sell.time").alias("sell_time"), F.col("sell.price").alias("sell_price"),
        (F.try_divide("sell.price", "tick.price") - 1).alias("ret"))


def positions_by_thresholds(ticks: DataFrame, actions: DataFrame, pairs: Sequence[tuple[float, float]]) -> DataFrame:
    """The positions of ``signal_positions`` for many pairs (buy_below, sell_above) at once.

    A pair's signal before a tick follows from the last BUY under its one threshold and the last SELL under its other, so ticks
    are compared per threshold, not per pair. They are repeated only where a pair opens a position, which is then complete:
    nothing is sorted or shuffled after that, and memory doesn't grow with the number of pairs.
    """
    for pair in pairs:
        fx.check_thresholds(*pair)
    buys, sells = sorted({b for b, _ in pairs}), sorted({s for _, s in pairs})
    obi = (ticks.where(fx.valid_price("lastPrice")).select("stock_code", "time", "_id", "lastPrice", once(fx.obi_of_ladders()).alias("obi"))
           .where((F.col("obi") < buys[-1]) | (F.col("obi") > sells[0])))
    priced = with_adjustment_factors(obi, actions).select(
        "stock_code", F.floor(F.col("time") / cal.MINUTE_MS).alias("minute"), "obi",
        F.struct("time", F.col("_id").alias("id"), (F.col("lastPrice") * F.col("back_factor")).alias("price")).alias("tick"))
    numbered = priced.withColumn("n", F.row_number().over(Window.partitionBy(*KEY).orderBy("tick")))

    def per_threshold(column: str) -> dict[str, Column]:
        """``column`` where the tick is a BUY or SELL under each threshold, else NULL."""
        return ({f"buy_{i}": F.when(F.col("obi") < b, F.col(column)) for i, b in enumerate(buys)}
                | {f"sell_{i}": F.when(F.col("obi") > s, F.col(column)) for i, s in enumerate(sells)})

    def nearest(column: Column, series: list[str], order: Column) -> Column:
        """The last value before the row."""
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*series).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    def is_buy(buy: Column, sell: Column) -> Column:
        """Whether the later of the two signals is the BUY."""
        return F.coalesce(buy > sell, buy.isNotNull())

    n, tick, minute = per_threshold("n"), per_threshold("tick"), F.col("minute")
    next_sells = [f"sell_{i}" for i in range(len(sells))]
    places = [(f"buy_{buys.index(b)}", f"sell_{sells.index(s)}") for b, s in pairs]
    # What minutes hand on: the last signals before them and the first SELL after them.
    minutes = numbered.groupBy(*KEY).agg(*[F.max(v).alias(c) for c, v in n.items()], *[F.min(tick[c]).alias(f"first_{c}") for c in next_sells])
    before = minutes.select(*KEY, *[nearest(F.when(F.col(c).isNotNull(), F.struct("minute", c)), ["stock_code"], minute).alias(c) for c in n],
                            *[nearest(F.col(f"first_{c}"), ["stock_code"], minute.desc()).alias(f"later_{c}") for c in next_sells])
    around = before.select(*KEY, F.array(*[is_buy(F.col(b), F.col(s)) for b, s in places]).alias("held"), *[f"later_{c}" for c in next_sells])

    # Sorted backward before the windows copy SELL ticks for each threshold, so that the copies are not sorted with them.
    signals = (numbered.select("*", *[nearest(v, KEY, F.col("tick")).alias(c) for c, v in n.items()])
               .sortWithinPartitions(*KEY, F.col("n").desc())
               .select("*", *[nearest(tick[c], KEY, F.col("n").desc()).alias(f"next_{c}") for c in next_sells])
               .where(F.col("obi") < buys[-1]).join(around, KEY))

    def opens(number: int) -> Column:
        buy, sell = map(F.col, places[number])
        open_before = F.when(buy.isNull() & sell.isNull(), F.get("held", F.lit(number))).otherwise(is_buy(buy, sell))
        return F.when((F.col("obi") < pairs[number][0]) & ~open_before, F.lit(number))

    opened = (signals.select("stock_code", "tick", F.array(*[F.coalesce(f"next_{c}", f"later_{c}") for c in next_sells]).alias("sells"),
                             F.explode(F.array(*map(opens, range(len(pairs))))).alias("pair"))
              .where(F.col("pair").isNotNull()))

    def of_pair(values: list) -> Column:
        return F.get(F.array(*map(F.lit, values)), F.col("pair"))

    return _as_positions(opened.select(
        of_pair([float(b) for b, _ in pairs]).alias("buy_below"), of_pair([float(s) for _, s in pairs]).alias("sell_above"), "stock_code", "tick",
        F.get("sells", of_pair([sells.index(s) for _, s in pairs])).alias("sell")), [*PAIR, "stock_code"])


def walk_forward_thresholds(ticks: DataFrame, actions: DataFrame, buy_below: Sequence[float], sell_above: Sequence[float]) -> DataFrame:
    """Per trade date, the pair of thresholds that earned most until the day before, and what its positions of that date return.

    Candidates are all pairs of the given thresholds. past_ret is the mean return of the chosen pair's n_past positions sold on
    earlier dates; of equal means the smallest thresholds win. ret is the mean return of the n_positions that the pair opens on
    the date. Until a first position is sold, nothing is chosen. Ticks with a time off the calendar are left out.
    """
    pairs = [(float(b), float(s)) for b in buy_below for s in sell_above]
    ticks = ticks.where(fx.valid_price("lastPrice") & cal.on_calendar("time").isNotNull())

    def event(time: str, bought: bool):
        return F.struct(cal.trade_date(time).alias("trade_date"), F.lit(bought).alias("bought"), "ret")

    bought = F.col("bought")
    days = (positions_by_thresholds(ticks, actions, pairs)
            .select(*PAIR, F.inline(F.array(event("buy_time", True), event("sell_time", False)))).where(F.col("trade_date").isNotNull())
            .groupBy("trade_date", *PAIR)
            .agg(F.count_if(bought).alias("n_positions"), F.avg(F.when(bought, F.col("ret"))).alias("ret"), F.count_if(~bought).alias("n_sold"),
                 F.count(F.when(~bought, F.col("ret"))).alias("n_returns"), F.sum(F.when(~bought, F.col("ret"))).alias("returns")))
    candidates = F.array(*[F.struct(F.lit(b).alias("buy_below"), F.lit(s).alias("sell_above")) for b, s in pairs])
    dates = ticks.select(cal.trade_date("time").alias("trade_date")).distinct().select("trade_date", F.inline(candidates))

    earlier = Window.partitionBy(*PAIR).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    known = (dates.join(days, ["trade_date", *PAIR], "left")
             .withColumns({"n_past": F.sum("n_sold").over(earlier),
                           "past_ret": F.try_divide(F.sum("returns").over(earlier), F.sum("n_returns").over(earlier))})
             .withColumn("best", F.max("past_ret").over(Window.partitionBy("trade_date"))))
    choice = F.min(F.when(F.col("past_ret") >= F.col("best") - EQUAL_RETURNS, F.struct(*PAIR, "n_past", "past_ret", "n_positions", "ret")))
    return known.groupBy("trade_date").agg(choice.alias("c")).select(
        "trade_date", "c.buy_below", "c.sell_above", F.coalesce("c.n_past", F.lit(0)).alias("n_past"), "c.past_ret",
        F.coalesce("c.n_positions", F.lit(0)).alias("n_positions"), "c.ret")
