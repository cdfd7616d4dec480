"""Queries over recorded topic messages (the tick topic history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.config import fresh_dir
from quotelens.operators import messages as ms
from quotelens.schemas import TICK_COLUMNS
from quotelens.sources.tables import read_table


def tick_payload_decode(spark: SparkSession, base: str, out_path: str | None = None) -> DataFrame:
    """Decode every tick message in one pass; payloads that are not JSON objects land in quarantine.

    The decoded table is written partitioned by ``is_object``; its ``is_object=false``
    folder is the quarantine with partition, offset and the raw value.
    """
    path = ms.decode_with_quarantine(read_table(spark, base, "tick_messages"),
                                     out_path or fresh_dir(spark, "tick-decode"))
    decoded = spark.read.parquet(path)
    return decoded.select("partition", "offset", F.col("is_object").cast("boolean").alias("is_object"), *TICK_COLUMNS)


def late_tick_report(spark: SparkSession, base: str) -> DataFrame:
    """Out-of-order tick messages per topic partition."""
    return ms.late_tick_report(read_table(spark, base, "tick_messages"))
