"""Queries over the tick store (``quote_ticks``) and its reference tables.

Each function takes ``(spark, base)`` where ``base`` is the folder holding the
Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.functions import factors as fx
from quotelens.functions.once import once
from quotelens.operators import adjust, backtest, bars, benchmark, comovement, daily, flow, ticks as tk
from quotelens.operators.forward import first_at_or_after
from quotelens.operators.replay import replay_messages
from quotelens.schemas import TICK_COLUMNS, FACTOR_COLUMNS
from quotelens.sources.tables import equality_filter, read_table

HOT_SYMBOL_EXAMPLE = "607100.SH"
MAIN_BOARD_SECTOR = "沪深A股"


def _ticks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "quote_ticks")


def valid_price_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Stored ticks with a usable last price, all columns unchanged."""
    return tk.valid_ticks(_ticks(spark, base))


def depth_totals(spark: SparkSession, base: str) -> DataFrame:
    """Summed ask and bid size ladders of every stored tick."""
    return tk.depth_totals(_ticks(spark, base))


def order_book_imbalance(spark: SparkSession, base: str) -> DataFrame:
    """Order-book imbalance of every stored tick over all ladder levels."""
    return tk.imbalance(_ticks(spark, base))


def micro_price(spark: SparkSession, base: str) -> DataFrame:
    """Best-level size-weighted mid price of every stored tick."""
    return tk.micro_prices(_ticks(spark, base))


def tick_factors_batch(spark: SparkSession, base: str) -> DataFrame:
    """Every valid stored tick with depth totals, imbalance and micro-price."""
    return tk.tick_factors(_ticks(spark, base)).select(*TICK_COLUMNS, *FACTOR_COLUMNS)


def factor_signals(spark: SparkSession, base: str, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """BUY / SELL / HOLD imbalance signal of every valid stored tick."""
    fx.check_thresholds(buy_below, sell_above)
    return tk.factor_signals(_ticks(spark, base), buy_below, sell_above)


def distinct_tick_times(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct tick time in the store: the replay clock."""
    return tk.distinct_times(_ticks(spark, base))


def tick_range_select(spark: SparkSession, base: str,
                      symbols=("607100.SH", "004001.SZ", "689999.SH"),
                      start: str = "20250310", end: str = "20250314",
                      fields=("lastPrice", "volume")) -> DataFrame:
    """Chosen fields of listed symbols between two trade dates, both included."""
    return tk.range_select(_ticks(spark, base), list(symbols), start, end, list(fields))


def tick_collection_find(spark: SparkSession, base: str, query: dict | None = None) -> DataFrame:
    """Stored ticks equal to a set of field values (default: the busiest symbol in continuous trading)."""
    query = query or {"stock_code": HOT_SYMBOL_EXAMPLE, "stockStatus": 3}
    return equality_filter(_ticks(spark, base), query)


def sector_ticks(spark: SparkSession, base: str, sector: str = MAIN_BOARD_SECTOR) -> DataFrame:
    """Stored ticks of every member symbol of a sector."""
    return tk.sector_ticks(_ticks(spark, base), read_table(spark, base, "sector_members"), sector)


def ticks_at_times(spark: SparkSession, base: str, symbol: str = HOT_SYMBOL_EXAMPLE) -> DataFrame:
    """Stored ticks of all symbols at the times when ``symbol`` has a tick."""
    return tk.ticks_at_times(_ticks(spark, base), symbol)


def latest_ticks_per_symbol(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """Latest ``n`` stored ticks of each symbol with their rank."""
    return tk.latest_per_symbol(_ticks(spark, base), n)


def daily_symbol_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily OHLC, volume, turnover and VWAP per symbol."""
    return daily.daily_symbol_summary(_ticks(spark, base))


def daily_factor_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily imbalance distribution and mean micro-price per symbol."""
    return daily.daily_factor_profile(_ticks(spark, base))


def signal_counts_daily(spark: SparkSession, base: str) -> DataFrame:
    """BUY, SELL and HOLD counts per symbol and trading day."""
    return daily.signal_counts_daily(_ticks(spark, base))


def spread_statistics(spark: SparkSession, base: str) -> DataFrame:
    """Mean and widest best-level spread per symbol and trading day."""
    return daily.spread_statistics(_ticks(spark, base))


def tick_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily data-quality counts per symbol."""
    return daily.tick_quality_report(_ticks(spark, base))


def tick_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """History stored more than once, per symbol."""
    return daily.tick_duplicate_report(_ticks(spark, base))


def symbol_activity_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Symbols ranked by stored tick count, with their share of the store."""
    return daily.symbol_activity_ranking(_ticks(spark, base))


def sector_daily_imbalance(spark: SparkSession, base: str) -> DataFrame:
    """Mean imbalance per sector and trading day."""
    return daily.sector_daily_imbalance(_ticks(spark, base), read_table(spark, base, "sector_members"))


def sector_daily_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Traded turnover and volume per sector and trading day."""
    return daily.sector_daily_turnover(_ticks(spark, base), read_table(spark, base, "sector_members"))


def intraday_volume_profile(spark: SparkSession, base: str) -> DataFrame:
    """Traded volume per symbol and half-hour of the exchange session."""
    return daily.intraday_volume_profile(_ticks(spark, base))


def period_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute price and volume bars per symbol."""
    return bars.period_bars(_ticks(spark, base))


def gap_filled_bars(spark: SparkSession, base: str) -> DataFrame:
    """One-minute bars with missing minutes filled from the previous close."""
    return bars.gap_filled_bars(_ticks(spark, base))


def price_adjusted_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Tick prices adjusted backward and forward for corporate actions."""
    return adjust.price_adjusted_ticks(_ticks(spark, base), read_table(spark, base, "corporate_actions"))


def adjusted_daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Day bars adjusted for corporate actions."""
    return adjust.adjusted_daily_bars(bars.day_bars(_ticks(spark, base)),
                                      read_table(spark, base, "corporate_actions"))


def obi_forward_returns(spark: SparkSession, base: str, horizon_ms: int = 60_000) -> DataFrame:
    """Mean forward return one minute ahead per imbalance decile."""
    valid = tk.valid_ticks(_ticks(spark, base)).select(
        "stock_code", cal.trade_date("time").alias("trade_date"), "time", "_id", "lastPrice", "askVol", "bidVol")
    # Only the query side needs the imbalance; candidates stay narrow.
    queries = (valid.select("stock_code", "trade_date", F.col("_id").alias("qid"),
                            (F.col("time") + horizon_ms).alias("target"), "lastPrice",
                            once(fx.obi_of_ladders()).alias("OBI"))
               .where(F.col("OBI").isNotNull()))
    candidates = valid.select("stock_code", "trade_date", "time", "_id", "lastPrice")
    fwd = first_at_or_after(queries, candidates, "lastPrice").where(F.col("fwd_value").isNotNull())
    bucket = F.least(F.floor((F.col("OBI") + 1) * 5).cast("int"), F.lit(9))
    return (fwd.select(bucket.alias("bucket"), (F.col("fwd_value") / F.col("lastPrice") - 1).alias("ret"), "OBI")
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("ret").alias("avg_ret"), F.avg("OBI").alias("avg_obi")))


def order_flow_imbalance(spark: SparkSession, base: str) -> DataFrame:
    """Net change of best bid size minus best ask size between consecutive ticks, per symbol and minute."""
    return flow.order_flow_imbalance(_ticks(spark, base))


def price_impact_daily(spark: SparkSession, base: str) -> DataFrame:
    """Price change per share of net buying pressure, per symbol and trading day."""
    return flow.price_impact(_ticks(spark, base))


def async_return_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Correlation of returns between every two stocks, from their own tick times."""
    return comovement.async_correlation(_ticks(spark, base))


def signal_backtest(spark: SparkSession, base: str, buy_below: float = -0.3, sell_above: float = 0.3) -> DataFrame:
    """Every position that the buy and sell signals would have opened on stored history, with its return."""
    fx.check_thresholds(buy_below, sell_above)
    return backtest.signal_positions(_ticks(spark, base), read_table(spark, base, "corporate_actions"), buy_below, sell_above)


def signal_threshold_tuning(spark: SparkSession, base: str, buy_below=(-0.5, -0.4, -0.3, -0.2, -0.1),
                            sell_above=(0.1, 0.2, 0.3, 0.4, 0.5)) -> DataFrame:
    """Each day's buy and sell thresholds, chosen by earlier back-tests alone, and what they then earn."""
    return backtest.walk_forward_thresholds(_ticks(spark, base), read_table(spark, base, "corporate_actions"), buy_below, sell_above)


def sector_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Price index per sector and minute, 1000 in the sector's first minute."""
    return benchmark.sector_price_index(_ticks(spark, base), read_table(spark, base, "sector_members"), read_table(spark, base, "corporate_actions"))


def approx_obi_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of imbalance per symbol (mergeable sketches)."""
    obi = tk.valid_ticks(_ticks(spark, base)).select("stock_code", once(fx.obi_of_ladders()).alias("OBI")) \
        .where(F.col("OBI").isNotNull())
    q = F.percentile_approx("OBI", [0.5, 0.9], accuracy)
    return (obi.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("stock_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_active_symbols_per_minute(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Tick count and approximate distinct trading symbols per minute (HyperLogLog++)."""
    return (tk.valid_ticks(_ticks(spark, base))
            .select(cal.minute_start("time").alias("minute_start"), "stock_code").where(F.col("minute_start").isNotNull())
            .groupBy("minute_start")
            .agg(F.count(F.lit(1)).alias("n_ticks"),
                 F.approx_count_distinct("stock_code", rsd).alias("approx_symbols")))


def tick_replay_export(spark: SparkSession, base: str) -> DataFrame:
    """Every stored tick as a JSON payload keyed by symbol, with its replay position per symbol."""
    return replay_messages(_ticks(spark, base))


def tick_history_query(spark: SparkSession, base: str, fields=("open", "high", "low", "close", "volume"),
                       sector: str = MAIN_BOARD_SECTOR, start: str = "20250303", end: str = "20250325",
                       dividend_type: str = "back", period: str = "1m", count: int = 1000,
                       fill_data: bool = True) -> DataFrame:
    """Stored history with every option at once: fields, the symbols of a sector, dates, backward
    adjustment, one-minute bars, the latest ``count`` bars per symbol and gap filling."""
    from quotelens.operators.history import history_query
    members = tk.sector_members(read_table(spark, base, "sector_members"), sector)
    return history_query(_ticks(spark, base), read_table(spark, base, "corporate_actions"),
                         fields=list(fields), symbols=members, start=start, end=end,
                         dividend_type=dividend_type, period=period, count=count, fill_data=fill_data)
