"""Tick-store jobs run against a table folder: append, incremental ingest and sector catch-up.

The store in the table folder is read-only here, so each run appends into a fresh
folder under the shared work folder and returns the rows it added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.config import fresh_dir, table_path
from quotelens.operators import layout as ly
from quotelens.operators import store as st
from quotelens.plans.tick_queries import MAIN_BOARD_SECTOR
from quotelens.sources.tables import read_table


def tick_store_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the downloaded batch to a tick store as is, with new ids and trade dates."""
    return st.append_ticks(spark, table_path(base, "tick_landing"), fresh_dir(spark, "tick-store"))


def tick_incremental_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Load only the downloaded ticks that the store does not hold yet."""
    landing = read_table(spark, base, "tick_landing")
    return st.ingest_new_ticks(spark, landing, [table_path(base, "quote_ticks")], fresh_dir(spark, "tick-store"))


def tick_store_repair(spark: SparkSession, base: str) -> DataFrame:
    """The tick store with each tick once; surplus copies go to a quarantine table next to it."""
    run = fresh_dir(spark, "tick-store-repair")
    return st.repair_store(read_table(spark, base, "quote_ticks"), f"{run}/store", f"{run}/quarantine")


def tick_day_restate(spark: SparkSession, base: str) -> DataFrame:
    """What changes when the downloaded stock days replace the stored ones; the restated store and an archive of dropped ticks are written."""
    run = fresh_dir(spark, "tick-store-restated")
    return st.restate_days(read_table(spark, base, "quote_ticks"), read_table(spark, base, "tick_landing"), f"{run}/store", f"{run}/archive")


def tick_store_cluster(spark: SparkSession, base: str) -> DataFrame:
    """The tick store rewritten so that a lookup by stock or by time reads a small part of its files."""
    return ly.cluster_store(read_table(spark, base, "quote_ticks"), fresh_dir(spark, "tick-store-clustered"))


def tick_lookup_by_id(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Single ticks by record id (default: the store's smallest and largest id), found in a clustered store through its Bloom filters."""
    store = tick_store_cluster(spark, base)
    return ly.ticks_by_id(store, ids or [i for i in store.agg(F.min("_id"), F.max("_id")).first() if i is not None])


def factor_sketch_store(spark: SparkSession, base: str) -> DataFrame:
    """Ticks, distinct tick times and distinct symbols of each calendar week, from stored daily sketches."""
    path = fresh_dir(spark, "factor-sketches")
    ly.write_factor_sketches(read_table(spark, base, "quote_ticks"), path)
    monday = F.date_trunc("week", "trade_date").cast("date")
    weeks = spark.read.parquet(path).select(monday.alias("first_date"), F.date_add(monday, 6).alias("last_date"))
    return ly.distinct_in_ranges(spark, path, weeks)


def sector_incremental_ingest(spark: SparkSession, base: str, sector: str = MAIN_BOARD_SECTOR) -> DataFrame:
    """Bring a whole sector's history up to date from the downloaded batch."""
    landing = st.member_landing(read_table(spark, base, "tick_landing"),
                                read_table(spark, base, "sector_members"), sector)
    return st.ingest_new_ticks(spark, landing, [table_path(base, "quote_ticks")], fresh_dir(spark, "tick-store"))
