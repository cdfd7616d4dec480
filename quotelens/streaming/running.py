"""Keyed results that add up over a stream, whatever the order of its messages.

Each micro-batch writes its own counts, sums or extremes per key to a ``batch_id=N``
folder, and readers combine them. A batch replayed after a restart overwrites its
folder, so nothing counts twice, and a message counts however late it arrives: no
state is kept between batches that would have to expire.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunningTable:
    """How a result is built from batches.

    ``partial`` turns messages into one row per key, ``combine`` merges a column of
    such rows (``F.sum``, ``F.max``), and ``finish`` derives the result from the merged rows.
    """

    keys: tuple[str, ...]
    partial: Callable[[DataFrame], DataFrame]
    combine: Callable[[str], Column]
    finish: Callable[[DataFrame], DataFrame]

    def merged(self, parts: DataFrame) -> DataFrame:
        """One row per key from the partial rows of any number of batches."""
        values = [c for c in parts.columns if c not in (*self.keys, "batch_id")]
        return parts.groupBy(*self.keys).agg(*[self.combine(c).alias(c) for c in values])

    def of(self, messages: DataFrame) -> DataFrame:
        """The result over a batch table of messages."""
        return self.finish(self.partial(messages))

    def writer(self, path: str) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that records a micro-batch's partial rows under ``path``."""
        def write(batch: DataFrame, batch_id: int) -> None:
            self.partial(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        return write

    def read(self, spark: SparkSession, path: str, folded: str | None = None) -> DataFrame:
        """The result over all batches so far; ``folded`` names an output of ``fold`` to read in place of old batches."""
        return self.finish(self.merged(_parts(spark, path, folded)))

    def fold(self, spark: SparkSession, path: str, out: str, folded: str | None = None) -> None:
        """Merge all batches but the newest into the new folder ``out``, so that readers open fewer files.

        The newest batch may be replayed and stays apart. ``out`` may be used once this
        has returned; the batch folders are left as they are.
        """
        parts = _parts(spark, path, folded)
        newest = parts.agg(F.max("batch_id")).first()[0]
        if newest is None:
            raise ValueError(f"no batches to fold in {path}")
        old = self.merged(parts.where(F.col("batch_id") < newest))
        old.withColumn("batch_id", F.lit(newest - 1).cast("long")).write.mode("errorifexists").parquet(out)


def _parts(spark: SparkSession, path: str, folded: str | None) -> DataFrame:
    live = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("long"))
    if folded is None:
        return live
    done = spark.read.parquet(folded)
    through = done.agg(F.max("batch_id")).first()[0]
    return live if through is None else live.where(F.col("batch_id") > through).unionByName(done)
