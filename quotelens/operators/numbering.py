"""Ordered numbering within a key that stays parallel when one key is huge.

A plain ``row_number()`` over ``partitionBy(key)`` sends every row of a key to one
task; with a symbol holding a large share of all ticks that task becomes the whole
job. Here rows are numbered inside small (key, bucket) groups, and each group is
offset by the row count of the key's earlier buckets, taken from a per-bucket count
table that is tiny next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal

#: Up to this rank, Spark drops rows before the shuffle (its default for spark.sql.optimizer.windowGroupLimitThreshold).
EARLY_LIMIT = 1000


def sequence_within(df: DataFrame, key: str, bucket: Column, order: list[Column], out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row within ``key`` ordered by ``order``.

    ``bucket`` must be monotone in the order (for ticks ordered by time: the time
    floored to a minute), so that every row of an earlier bucket precedes every
    row of a later one.
    """
    b = "_seq_bucket"
    staged = df.withColumn(b, bucket)
    counts = staged.groupBy(key, b).agg(F.count(F.lit(1)).alias("_seq_n"))
    before = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, b, F.coalesce(F.sum("_seq_n").over(before), F.lit(0)).alias("_seq_base"))
    local = Window.partitionBy(key, b).orderBy(*order)
    numbered = staged.withColumn("_seq_local", F.row_number().over(local))
    return (numbered.join(offsets, [key, b], "inner")
            .withColumn(out, (F.col("_seq_base") + F.col("_seq_local")).cast("long"))
            .drop(b, "_seq_local", "_seq_base"))


def latest(df: DataFrame, n: int | None, order: list[Column], out: str) -> DataFrame:
    """Rows with their rank ``out`` within stock_code by ``order``, which starts with descending time; the first ``n``, or all for None or -1.

    With a small ``n`` every input partition ships at most ``n`` rows of a symbol; otherwise ranks are built from the minutes' counts.
    """
    if n is not None and 0 <= n <= EARLY_LIMIT:
        ranked = df.withColumn(out, F.row_number().over(Window.partitionBy("stock_code").orderBy(*order)))
    else:
        ranked = sequence_within(df, "stock_code", -F.floor(F.col("time") / cal.MINUTE_MS), order, out)
    return ranked if n is None or n < 0 else ranked.where(F.col(out) <= n)
