"""Selections and per-tick computations over the tick store.

Every function takes and returns DataFrames. Filters are plain column predicates
so they reach the Parquet scan; the members table is bounded by the number of listed
symbols, so the planner broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx
from quotelens.operators.numbering import latest
from quotelens.schemas import TICK_COLUMNS


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks with a usable last price (not NULL, not NaN, above 0)."""
    return ticks.where(fx.valid_price("lastPrice"))


def tick_factors(ticks: DataFrame) -> DataFrame:
    """Valid ticks with depth totals, order-book imbalance and micro-price appended."""
    return fx.with_factors(valid_ticks(ticks))


def depth_totals(ticks: DataFrame) -> DataFrame:
    """_id with the summed ask and bid size ladders of every tick."""
    return ticks.select("_id", fx.ladder_total("askVol").alias("total_askVol"),
                        fx.ladder_total("bidVol").alias("total_bidVol"))


def imbalance(ticks: DataFrame) -> DataFrame:
    """_id with the order-book imbalance of every tick."""
    return ticks.select("_id", fx.obi_of_ladders().alias("OBI"))


def micro_prices(ticks: DataFrame) -> DataFrame:
    """_id with the best-level micro-price of every tick."""
    return ticks.select("_id", fx.micro_price().alias("MicroPrice"))


def factor_signals(ticks: DataFrame, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """BUY / SELL / HOLD per valid tick from its imbalance and the two thresholds."""
    fx.check_thresholds(buy_below, sell_above)
    obi = fx.obi_of_ladders()
    return (valid_ticks(ticks)
            .select("_id", "stock_code", "time", obi.alias("OBI"))
            .withColumn("signal", fx.imbalance_signal("OBI", buy_below, sell_above)))


def distinct_times(ticks: DataFrame) -> DataFrame:
    """Every distinct non-NULL tick time: the replay clock."""
    return ticks.select("time").where(F.col("time").isNotNull()).distinct()


def symbol_filter(ticks: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Restrict to listed symbols; an empty or missing list keeps all."""
    return ticks if not symbols else ticks.where(F.col("stock_code").isin(list(symbols)))


def date_range_filter(ticks: DataFrame, start: str | None = None, end: str | None = None,
                      date_col: str | None = "trade_date") -> DataFrame:
    """Keep ticks whose exchange trade date lies in [start, end] (yyyyMMdd, both included).

    An empty bound is open. With a ``trade_date`` partition column the filter prunes
    partitions; otherwise it becomes a range on ``time`` that Parquet statistics can
    skip on.
    """
    out = ticks
    if date_col and date_col in ticks.columns:
        if start:
            out = out.where(F.col(date_col) >= F.to_date(F.lit(cal.date_key(start))))
        if end:
            out = out.where(F.col(date_col) <= F.to_date(F.lit(cal.date_key(end))))
        return out
    if start:
        lo = cal.trade_date_start_ms(F.to_date(F.lit(cal.date_key(start))))
        out = out.where(F.col("time") >= lo)
    if end:
        hi = cal.trade_date_start_ms(F.date_add(F.to_date(F.lit(cal.date_key(end))), 1))
        out = out.where(F.col("time") < hi)
    return out


def field_projection(ticks: DataFrame, fields: list[str] | None) -> DataFrame:
    """Choose columns, always keeping stock_code and time first; an empty list keeps all."""
    if not fields:
        return ticks
    rest = [f for f in fields if f not in ("stock_code", "time")]
    return ticks.select("stock_code", "time", *rest)


def range_select(ticks: DataFrame, symbols: list[str] | None, start: str | None, end: str | None,
                 fields: list[str] | None) -> DataFrame:
    """Chosen fields of the listed symbols between two trade dates, both included."""
    return field_projection(date_range_filter(symbol_filter(ticks, symbols), start, end), fields)


def sector_members(members: DataFrame, sector: str) -> DataFrame:
    """Distinct symbols listed for one sector (exact text match)."""
    return members.where(F.col("sector") == F.lit(sector)).select("stock_code").distinct()


def sector_ticks(ticks: DataFrame, members: DataFrame, sector: str) -> DataFrame:
    """Stored ticks of every member symbol of a sector, each tick once.

    The members side is bounded by the symbol universe, so the planner broadcasts it and the
    tick table is not shuffled.
    """
    return ticks.join(sector_members(members, sector), "stock_code", "left_semi") \
        .select(*ticks.columns)


def ticks_at_times(ticks: DataFrame, symbol: str) -> DataFrame:
    """Every stored tick, of any symbol, at a time when ``symbol`` has a tick.

    The set of times grows with the history, so this is a shuffled semi-join (AQE
    may still turn it into a broadcast when the times turn out small).
    """
    times = ticks.where(F.col("stock_code") == F.lit(symbol)).select("time").distinct()
    return ticks.join(times, "time", "left_semi").select(*ticks.columns)


def latest_per_symbol(ticks: DataFrame, n: int = 100) -> DataFrame:
    """The latest ``n`` ticks of each symbol by time then _id, with rank (1 = latest); -1 keeps all.

    See ``numbering.latest`` for how the busiest symbol is kept from being one task.
    """
    ranked = latest(ticks, n, [F.col("time").desc(), F.col("_id").desc()], "rank")
    return ranked.select(*[c for c in TICK_COLUMNS if c in ticks.columns], "rank")


def with_trade_date(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Add trade_date, the exchange-clock calendar date of the tick time."""
    return df.withColumn("trade_date", cal.trade_date(time_col))
