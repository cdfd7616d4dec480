"""Order-book factors and price validity, as Column expressions.

The same expressions serve batch tables and streams. They use ``try_divide`` and
``get`` so that an empty or zero-size book yields NULL instead of an ANSI error,
and they sum size ladders in 64-bit so that sizes past 2^31 cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_price(price: str | Column = "lastPrice") -> Column:
    """True for a usable last price: not NULL, not NaN and above 0.

    Spark orders NaN above every number, so ``NaN > 0`` is true; the explicit
    NaN test keeps such ticks out.
    """
    p = _col(price)
    return p.isNotNull() & ~F.isnan(p) & (p > F.lit(0.0))


def ladder_total(ladder: str | Column) -> Column:
    """Sum of all levels of a size ladder as a 64-bit integer.

    Empty ladder -> 0; NULL ladder, any NULL level or a sum beyond 64 bits -> NULL.
    """
    return F.aggregate(_col(ladder), F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def order_book_imbalance(total_ask: str | Column, total_bid: str | Column) -> Column:
    """(ask - bid) / (ask + bid); positive when more is offered than bid. NULL on a zero book or beyond 64 bits."""
    a, b = _col(total_ask), _col(total_bid)
    return F.try_divide(F.try_subtract(a, b), F.try_add(a, b))


def micro_price(ask_price: str | Column = "askPrice", bid_price: str | Column = "bidPrice",
                ask_vol: str | Column = "askVol", bid_vol: str | Column = "bidVol") -> Column:
    """Size-weighted mid at the best level: (ask0*bidVol0 + bid0*askVol0) / (askVol0 + bidVol0).

    NULL when any best level is missing or NULL, or the best sizes add up to 0 or beyond 64 bits.
    """
    ap, bp = F.get(_col(ask_price), 0), F.get(_col(bid_price), 0)
    av, bv = F.get(_col(ask_vol), 0), F.get(_col(bid_vol), 0)
    return F.try_divide(ap * bv + bp * av, F.try_add(av, bv))


def obi_of_ladders(ask_vol: str | Column = "askVol", bid_vol: str | Column = "bidVol") -> Column:
    """Order-book imbalance straight from the two size ladders."""
    return order_book_imbalance(ladder_total(ask_vol), ladder_total(bid_vol))


def with_factors(df):
    """Append total_askVol, total_bidVol, OBI and MicroPrice to a tick DataFrame.

    The totals are computed once and reused by OBI, so the ladder folds are not
    evaluated twice.
    """
    return (df
            .withColumn("total_askVol", ladder_total("askVol"))
            .withColumn("total_bidVol", ladder_total("bidVol"))
            .withColumn("OBI", order_book_imbalance("total_askVol", "total_bidVol"))
            .withColumn("MicroPrice", micro_price()))


def check_thresholds(buy_below: float, sell_above: float) -> None:
    """Reject overlapping signal thresholds before any data is read."""
    if buy_below is None or sell_above is None:
        raise ValueError("both signal thresholds are required")
    if buy_below >= sell_above:
        raise ValueError(f"buy_below ({buy_below}) must be below sell_above ({sell_above})")


def imbalance_signal(obi: str | Column, buy_below: float = -0.3, sell_above: float = 0.3) -> Column:
    """'BUY' when OBI < buy_below, 'SELL' when OBI > sell_above, else 'HOLD' (NULL OBI holds).

    OBI is ask minus bid, so heavy bids (a buying opportunity) make it negative.
    """
    check_thresholds(buy_below, sell_above)
    o = _col(obi)
    return (F.when(o < F.lit(float(buy_below)), F.lit("BUY"))
            .when(o > F.lit(float(sell_above)), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))
