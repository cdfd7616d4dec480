"""Helpers shared by the corpus operators: written intermediates and input columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.config import fresh_dir


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and return that table.

    Cuts the lineage: what follows reads files that any executor can reach, so a
    lost executor costs a re-read and nothing upstream runs twice. The shuffle files of
    the write are removed as soon as the table stands.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents")


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in smaller batches than Spark's default, which is meant for narrow rows. A size set by the user stays."""
    if spark.conf.get(BATCH) == "10000":
        spark.conf.set(BATCH, "1000")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))
