"""Operators over recorded topic messages: decoding with quarantine and arrival-order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.config import work_dir
from quotelens.functions import codec
from quotelens.schemas import TICK_COLUMNS


def decode_tick_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, is_object and the 20 tick fields of every message."""
    return codec.decode_ticks(messages, keep=["partition", "offset"], with_object_flag=True) \
        .select("partition", "offset", "is_object", *TICK_COLUMNS)


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, with partition, offset and the raw value.

    The schema parse decides most rows; only payloads it flags as corrupt get the
    structural object check.
    """
    flagged = codec.decode_ticks(messages, keep=["partition", "offset", "value"], with_object_flag=True)
    return flagged.where(~F.col("is_object")).select("partition", "offset", "value")


def late_tick_report(messages: DataFrame, block: int = 4096) -> DataFrame:
    """Per topic partition: messages considered, late messages and the largest lateness in ms.

    A message is late when its event time is below the largest event time of earlier
    offsets in its partition. The running maximum is computed in offset blocks:
    a window inside each (partition, block) plus the maximum of all earlier blocks
    taken from a per-block table, so one partition's history never lands in a
    single task.
    """
    # Parse payloads once: the narrow decoded projection is checkpointed to the shared
    # checkpoint folder and both branches below read it.
    work_dir(messages.sparkSession)
    t = (codec.decode_ticks(messages, keep=["partition", "offset"])
         .where(F.col("time").isNotNull())
         .select("partition", "offset", "time", F.floor(F.col("offset") / block).alias("_block"))
         .checkpoint())
    per_block = t.groupBy("partition", "_block").agg(F.max("time").alias("_bmax"))
    earlier_blocks = (Window.partitionBy("partition").orderBy("_block")
                      .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_block.select("partition", "_block", F.max("_bmax").over(earlier_blocks).alias("_prev_blocks"))
    earlier_rows = (Window.partitionBy("partition", "_block").orderBy("offset")
                    .rowsBetween(Window.unboundedPreceding, -1))
    within = t.withColumn("_prev_rows", F.max("time").over(earlier_rows))
    seen = within.join(prefix, ["partition", "_block"], "left") \
        .withColumn("_prev", F.greatest("_prev_blocks", "_prev_rows"))
    late = F.col("time") < F.col("_prev")
    return (seen.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
                 F.coalesce(F.max(F.when(late, F.col("_prev") - F.col("time"))), F.lit(0)).cast("long")
                 .alias("max_lateness_ms")))


def decode_with_quarantine(messages: DataFrame, out_path: str) -> str:
    """Decode every tick message in one pass into a table partitioned by ``is_object``.

    Rows that are not JSON objects keep their raw ``value``, so the folder
    ``is_object=false`` is the quarantine (partition, offset and raw value); the
    ``is_object=true`` folder holds the decoded ticks. Returns ``out_path``.
    """
    decoded = codec.decode_ticks(messages, keep=["partition", "offset", "value"], with_object_flag=True)
    (decoded.withColumn("value", F.when(~F.col("is_object"), F.col("value")))
     .write.mode("errorifexists").partitionBy("is_object").parquet(out_path))
    return out_path
