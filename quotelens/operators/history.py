"""Stored-history query with every option of a market-data history read.

Options: fields, symbols, date bounds (yyyyMMdd, inclusive), price adjustment
('none', 'back', 'front'), period ('tick' or bars such as '1m', '5m', '1d'), a
last-N count per symbol and gap filling of bars. Filters come first so they reach
the scan; adjustment is applied to tick prices before any bar is built.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.operators import adjust, bars, ticks as tk
from quotelens.operators.numbering import latest

PRICE_COLUMNS = ["lastPrice", "open", "high", "low", "lastClose"]
_UNITS_MS = {"s": 1000, "m": cal.MINUTE_MS, "h": 3_600_000, "d": cal.DAY_MS}


def period_ms(period: str) -> int | None:
    """'tick' -> None; '1m' -> 60000; '5m', '1h', '1d' likewise."""
    if period in (None, "", "tick"):
        return None
    m = re.fullmatch(r"(\d+)([smhd])", period)
    if not m:
        raise ValueError(f"unknown period {period!r}")
    return int(m.group(1)) * _UNITS_MS[m.group(2)]


def adjust_prices(ticks: DataFrame, actions: DataFrame, dividend_type: str) -> DataFrame:
    """Multiply prices by the backward factor ('back') or divide by the forward factor ('front')."""
    if dividend_type in (None, "", "none"):
        return ticks
    if dividend_type not in ("back", "front"):
        raise ValueError(f"unknown dividend_type {dividend_type!r}")
    staged = adjust.with_adjustment_factors(ticks, actions)
    for c in PRICE_COLUMNS:
        if c in ticks.columns:
            adj = (F.col(c) * F.col("back_factor") if dividend_type == "back"
                   else F.try_divide(F.col(c), F.col("fwd_factor")))
            staged = staged.withColumn(c, adj)
    return staged.drop("back_factor", "fwd_factor")


def _day_aligned_bars(ticks: DataFrame, step: int) -> DataFrame:
    """Bars of a period that divides a day, labelled in epoch ms as ``time``."""
    return (bars.period_bars(ticks, step, keep_day=True)
            .withColumn("time", F.col("_bar_ms")).drop("_bar_ms"))


def history_query(ticks: DataFrame, actions: DataFrame, fields: list[str] | None = None,
                  symbols: list[str] | DataFrame | None = None, start: str | None = None, end: str | None = None,
                  dividend_type: str = "none", period: str = "tick", count: int = -1,
                  fill_data: bool = False) -> DataFrame:
    """Query stored history; returns stock_code, time and the chosen fields.

    ``symbols`` is a list, or a DataFrame with a ``stock_code`` column (for example a
    sector's members), applied as a semi-join. Bars start at multiples of the period after
    00:00 exchange time; a period that does not divide a day is refused.
    """
    if isinstance(symbols, DataFrame):
        rows = tk.date_range_filter(
            ticks.join(symbols.select("stock_code").distinct(), "stock_code", "left_semi"), start, end)
    else:
        rows = tk.range_select(ticks, symbols, start, end, None)
    rows = adjust_prices(rows, actions, dividend_type)
    step = period_ms(period)
    if step is not None:
        if step == 0 or cal.DAY_MS % step:
            raise ValueError("a bar period must divide a day")
        if fill_data and step < cal.DAY_MS:
            out = bars.gap_filled_bars(rows, step).withColumn("time", F.unix_millis("bar_start"))
        else:
            out = _day_aligned_bars(rows, step)
        order = [F.col("time").desc()]
    else:
        out = rows
        order = [F.col("time").desc(), F.col("_id").desc()]
    if count is not None and count >= 0:
        out = latest(out, count, order, "_n").drop("_n")
    if fields:
        return out.select("stock_code", "time", *[f for f in fields if f not in ("stock_code", "time")])
    return out
