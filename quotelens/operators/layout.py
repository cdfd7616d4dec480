"""A layout of the tick store that serves lookups by stock, by time and by record id alike.

Rows follow a space-filling curve over two axes, stock and time, each cut into steps that hold equal shares of the
ticks. A file then covers a small part of both axes, and the value ranges that Parquet keeps let a lookup on either
skip most files. Bloom filters on the record id do the same for single ticks, whose ids are spread over all files.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal
from quotelens.operators.store import STORE_COLUMNS

#: Ticks per file, about 128 MB; a small store still gets LEAST_FILES.
FILE_ROWS, LEAST_FILES = 2_000_000, 64
SLOT_MS = 10 * cal.MINUTE_MS


def _steps(ticks: DataFrame, key: str, steps: int) -> DataFrame:
    """The step of each value of ``key``, in order; a step holds about the same number of ticks. One row per value: few, as stocks and ten-minute slots are."""
    counts = ticks.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select(F.col(key).alias(f"{key}_key"), F.floor(before * steps / F.sum("n").over(Window.partitionBy())).alias(f"{key}_step"))


def _interleaved(a: str, b: str, bits: int) -> Column:
    """The bits of two numbers in turn: near values of both lie near each other on the curve."""
    def bit(c: str, i: int, to: int) -> Column:
        return F.shiftleft(F.shiftright(F.col(c), i).bitwiseAND(1), to)

    return sum((bit(a, i, 2 * i + 1) + bit(b, i, 2 * i) for i in range(bits)), F.lit(0))


def cluster_store(ticks: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write every tick, unchanged but for its trade_date, to a new store at ``path`` clustered by stock and time; returns that store."""
    total = ticks.count()
    files = files or max(LEAST_FILES, total // FILE_ROWS)
    bits = math.ceil(math.log2(max(files, 2)) / 2) + 1
    slotted = ticks.withColumn("slot", F.floor(F.col("time") / SLOT_MS))
    stocks, slots = (_steps(slotted, key, 1 << bits) for key in ("stock_code", "slot"))
    placed = (slotted.join(stocks, F.col("stock_code").eqNullSafe(F.col("stock_code_key")), "left").join(slots, F.col("slot").eqNullSafe(F.col("slot_key")), "left")
              .withColumn("place", _interleaved("stock_code_step", "slot_step", bits)).withColumn("trade_date", cal.trade_date("time")))
    # The sample that finds the ranges is larger than usual, so that files come out about equal.
    spark, setting = ticks.sparkSession, "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        (placed.repartitionByRange(files, "place", "stock_code", "time").sortWithinPartitions("stock_code", "time").select(*STORE_COLUMNS)
         .write.mode("errorifexists").option("parquet.bloom.filter.enabled#_id", "true")
         .option("parquet.bloom.filter.expected.ndv#_id", str(max(1000, 2 * total // files))).parquet(path))
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)


def ticks_by_id(store: DataFrame, ids: list[str]) -> DataFrame:
    """The ticks with these record ids. Up to ten ids, files without any of them are skipped by their Bloom filters."""
    return store.where(F.col("_id").isin(list(ids)))


def write_factor_sketches(ticks: DataFrame, path: str) -> None:
    """Write one small row per trade date from which distinct counts over any range of dates follow: trade_date, n_ticks, times and symbols (sketches)."""
    (ticks.where(cal.on_calendar("time").isNotNull()).groupBy(cal.trade_date("time").alias("trade_date"))
     .agg(F.count(F.lit(1)).alias("n_ticks"), F.hll_sketch_agg("time", 14).alias("times"), F.hll_sketch_agg("stock_code", 14).alias("symbols"))
     .write.mode("errorifexists").parquet(path))


def distinct_in_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """Ticks, distinct tick times and distinct symbols (both within about 2%) of each range of dates, from stored sketches.

    ``ranges`` has first_date and last_date, both included; a range without ticks has no row.
    """
    days = ranges.distinct().select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("trade_date"))
    return days.join(spark.read.parquet(path), "trade_date").groupBy("first_date", "last_date").agg(
        F.sum("n_ticks").alias("n_ticks"), F.hll_sketch_estimate(F.hll_union_agg("times")).alias("approx_times"), F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"))
