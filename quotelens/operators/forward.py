"""Forward-looking as-of lookup: the first tick at or after a target time.

For every query tick the forward tick is the first valid tick of the same symbol
and trade date with time >= target (ties by smaller _id). Spark has no as-of join,
and a window over a whole (symbol, day) would put a busy symbol's day in one task,
so the lookup runs in two levels:

1. Queries and candidate ticks are unioned and ordered inside small
   (symbol, day, minute-of-key) groups; a query takes the first candidate after it.
2. Queries whose minute holds no later candidate look up a dense per-minute table
   "first tick of the next non-empty minute", built from per-minute aggregates
   (at most 1,440 rows per symbol and day), with an equi-join.

Nothing pairs queries with candidates, so the cost is linear in the ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.functions import calendar as cal

_M = cal.MINUTE_MS


def first_at_or_after(queries: DataFrame, candidates: DataFrame, value_col: str) -> DataFrame:
    """Attach ``fwd_value``: ``value_col`` of the first candidate with time >= the query's target.

    ``queries``: stock_code, trade_date, qid (unique), target (epoch ms) plus payload columns,
    all carried through. ``candidates``: stock_code, trade_date, time, _id, ``value_col``.
    Queries without a forward candidate the same day get NULL.
    """
    key = ["stock_code", "trade_date"]
    payload = [c for c in queries.columns if c not in key]
    q = queries.withColumn("_minute", F.floor(F.col("target") / _M).cast("long"))
    c = (candidates.select(*key, "time", "_id", F.col(value_col).cast("double").alias("_v"))
         .withColumn("_minute", F.floor(F.col("time") / _M).cast("long")))
    cand_type = "struct<t:bigint,i:string,v:double>"
    q_type = q.select(F.struct(*payload).alias("_q")).schema["_q"].dataType.simpleString()

    # Level 1: a window inside the query's own minute, candidates ordered after queries at equal key.
    both = (q.select(*key, "_minute", F.col("target").alias("_key"), F.lit(0).alias("_kind"),
                     F.col("qid").cast("string").alias("_tie"), F.struct(*payload).alias("_q"),
                     F.lit(None).cast(cand_type).alias("_cand"))
            .unionByName(c.select(*key, "_minute", F.col("time").alias("_key"), F.lit(1).alias("_kind"),
                                  F.col("_id").alias("_tie"), F.lit(None).cast(q_type).alias("_q"),
                                  F.struct(F.col("time").alias("t"), F.col("_id").alias("i"),
                                           F.col("_v").alias("v")).alias("_cand"))))
    # Walking the group in descending order, the first candidate at or after a query is the
    # last candidate seen so far: a running frame, linear in the group size (a frame reaching
    # to the end of the group would be recomputed for every row).
    seen = (Window.partitionBy(*key, "_minute")
            .orderBy(F.col("_key").desc(), F.col("_kind").desc(), F.col("_tie").desc())
            .rowsBetween(Window.unboundedPreceding, 0))
    level1 = (both.withColumn("_hit", F.last("_cand", ignorenulls=True).over(seen))
              .where(F.col("_kind") == 0)
              .select(*key, "_minute", "_q", "_hit"))

    # Level 2: for every minute of a day, the first candidate of the next non-empty minute.
    per_minute = (c.groupBy(*key, "_minute")
                  .agg(F.min_by("_v", F.struct("time", "_id")).alias("_first_v")))
    nxt = Window.partitionBy(*key).orderBy("_minute")
    dense = (per_minute
             .withColumn("_next_minute", F.lead("_minute").over(nxt))
             .withColumn("_next_v", F.lead("_first_v").over(nxt))
             .where(F.col("_next_minute").isNotNull())
             .select(*key, F.explode(F.sequence("_minute", F.col("_next_minute") - 1)).alias("_minute"),
                     F.col("_next_v").alias("_v2")))

    return (level1.join(dense, key + ["_minute"], "left")
            .select(*key, "_q.*",
                    F.when(F.col("_hit").isNotNull(), F.col("_hit.v")).otherwise(F.col("_v2")).alias("fwd_value")))
