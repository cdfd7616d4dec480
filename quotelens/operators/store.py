"""The tick store: append, idempotent incremental ingest and replay layout.

The store is a Parquet folder partitioned by ``trade_date`` (exchange-clock date),
with rows range-clustered by time so that each file covers a narrow time span and
Parquet min/max statistics skip files for time-range queries.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelens.config import work_dir
from quotelens.functions import calendar as cal
from quotelens.schemas import LANDING_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from quotelens.sources.tables import read_if_exists

STORE_COLUMNS = TICK_COLUMNS + ["trade_date"]


def content_id(cols: list[str] = LANDING_COLUMNS) -> Column:
    """A 24-hex-digit record id derived from the full tick content (equal content, equal id)."""
    content = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return F.substring(F.sha2(content, 256), 1, 24)


def run_ids(df: DataFrame, run_id: str) -> Column:
    """A 24-hex-digit id unique to this run and input row.

    For a Parquet input the row is identified by its file and row index, which stay
    the same when a task is retried; other inputs fall back to a per-partition counter.
    """
    if "_metadata" in df.columns:
        row = F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
    else:
        row = F.monotonically_increasing_id().cast("string")
    return F.substring(F.sha2(F.concat_ws("|", F.lit(run_id), row), 256), 1, 24)


def stamp_for_store(df: DataFrame, id_col: Column) -> DataFrame:
    """Landing rows with a record id and trade date, in store column order."""
    return df.withColumn("_id", id_col).withColumn("trade_date", cal.trade_date("time")).select(*STORE_COLUMNS)


def in_time_ranges(df: DataFrame) -> DataFrame:
    """Rows dealt out to tasks by ranges of time, as the store's files hold them; those of one time stay together."""
    return df.repartitionByRange("trade_date", "time")


def write_store(df: DataFrame, store_path: str, mode: str = "append", in_ranges: bool = False) -> None:
    """Write rows into the store partitioned by trade_date, clustered by time within each date.

    Rows that ``in_time_ranges`` has dealt out already are written where they are, with ``in_ranges=True``.
    """
    ((df if in_ranges else in_time_ranges(df))
     .sortWithinPartitions("trade_date", "time")
     .write.mode(mode).partitionBy("trade_date").parquet(store_path))


def first_arrivals(ticks: DataFrame) -> DataFrame:
    """Of ticks that share an _id, the one that arrived first (``arrival``: timestamp, partition, offset)."""
    rest = [c for c in TICK_COLUMNS if c != "_id"]
    return (ticks.groupBy("_id").agg(F.min(F.struct("arrival", *rest)).alias("t"))
            .select("t.arrival", "_id", *[f"t.{c}" for c in rest]))


def landed_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The ticks a stream has landed under ``path``, one per _id, in store column order.

    Resends in later batches, also under another symbol or trade date, give way to the first arrival.
    """
    arrival = T.StructType().add("timestamp", "timestamp").add("partition", "integer").add("offset", "long")
    parts = spark.read.schema(T.StructType([T.StructField("arrival", arrival), *TICK_SCHEMA.fields])).parquet(path)
    return first_arrivals(parts).withColumn("trade_date", cal.trade_date("time")).select(*STORE_COLUMNS)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A downloaded tick batch (Parquet) with its file metadata available for stable ids."""
    return spark.read.parquet(path).select(*LANDING_COLUMNS, "_metadata")


def append_ticks(spark: SparkSession, landing_path: str, store_path: str, run_id: str | None = None) -> DataFrame:
    """Append every landing row to the store as is, with a new id and its trade date.

    Storing the same history twice keeps both copies (use ``ingest_new_ticks`` to
    avoid that). Returns the appended rows, recomputable from the run id.
    """
    run_id = run_id or uuid.uuid4().hex
    landing = read_landing(spark, landing_path)
    rows = stamp_for_store(landing, run_ids(landing, run_id))
    write_store(rows, store_path)
    return spark.read.parquet(landing_path).select(*LANDING_COLUMNS, "_metadata") \
        .transform(lambda d: stamp_for_store(d, run_ids(d, run_id)))


def _null_safe_key(cols: list[str], left: DataFrame, right: DataFrame) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def store_slice_for(store: DataFrame, landing: DataFrame) -> DataFrame:
    """The part of the store that can hold the landing rows: only their trade dates and symbols.

    With a ``trade_date`` partition column the distinct landing dates (a handful per
    batch) prune partitions; otherwise the landing time span becomes a ``time`` range
    that Parquet statistics can skip on.
    """
    symbols = landing.select("stock_code").distinct()
    if "trade_date" in store.columns:
        dates = [r[0] for r in landing.select(cal.trade_date("time").alias("d")).distinct().collect()]
        return store.where(F.col("trade_date").isin(dates)).join(symbols, "stock_code", "left_semi")
    lo, hi = landing.agg(F.min("time"), F.max("time")).first()
    if lo is None:
        return store.limit(0)
    lo_ms = (lo + cal.EXCHANGE_UTC_OFFSET_MS) // cal.DAY_MS * cal.DAY_MS - cal.EXCHANGE_UTC_OFFSET_MS
    hi_ms = ((hi + cal.EXCHANGE_UTC_OFFSET_MS) // cal.DAY_MS + 1) * cal.DAY_MS - cal.EXCHANGE_UTC_OFFSET_MS
    return (store.where((F.col("time") >= F.lit(lo_ms)) & (F.col("time") < F.lit(hi_ms)))
            .join(symbols, "stock_code", "left_semi"))


def new_ticks(landing: DataFrame, stores: list[DataFrame]) -> DataFrame:
    """Distinct landing rows that no store row equals in every landing column.

    NULLs equal NULLs and NaN equals NaN (Spark normalises NaN in join and grouping
    keys). Ids are content hashes, so a rerun or a restarted run yields the same ids.
    """
    fresh = landing.select(*LANDING_COLUMNS).dropDuplicates()
    for store in stores:
        held = store_slice_for(store, landing).select(*LANDING_COLUMNS)
        fresh = fresh.join(held, _null_safe_key(LANDING_COLUMNS, fresh, held), "left_anti")
    return stamp_for_store(fresh, content_id())


def ingest_new_ticks(spark: SparkSession, landing: DataFrame, store_paths: list[str], target_path: str) -> DataFrame:
    """Append to ``target_path`` only the landing rows not held in any of ``store_paths``.

    Usually the target is the store itself. Returns the rows this run added. The
    new rows are checkpointed first, so the write and the returned frame agree and
    the store is not re-read after it changed.
    """
    work_dir(spark)
    stores = [df for df in (read_if_exists(spark, p) for p in store_paths) if df is not None]
    rows = new_ticks(landing, stores).checkpoint()
    write_store(rows, target_path)
    return rows


def with_kept_ids(ticks: DataFrame) -> DataFrame:
    """Ticks in time ranges with their trade_date and ``kept_id``, the smallest _id among those equal in every other column."""
    rest = [c for c in LANDING_COLUMNS if c != "time"]
    # Copies share their time, so they meet inside a range. There, the hash spares most rows a comparison of their whole content.
    same = Window.partitionBy("trade_date", "time", F.xxhash64(*rest), *rest)
    ranges = in_time_ranges(ticks.select(*TICK_COLUMNS, cal.trade_date("time").alias("trade_date")))
    return ranges.withColumn("kept_id", F.min("_id").over(same))


def repair_store(ticks: DataFrame, store_path: str, quarantine_path: str) -> DataFrame:
    """Write a store that holds each tick once, and the surplus copies to a quarantine table; returns the new store.

    Copies agree in every column but _id, and the smallest _id stays. A removed row carries the _id kept in its place as
    ``kept_id``. The old store is only read, so a run that breaks off loses nothing: start again with new paths.
    """
    ticks = with_kept_ids(ticks)
    ticks.where(F.col("_id") != F.col("kept_id")).select(*TICK_COLUMNS, "kept_id").write.mode("errorifexists").parquet(quarantine_path)
    write_store(ticks.where(F.col("_id") == F.col("kept_id")).select(*STORE_COLUMNS), store_path, mode="errorifexists", in_ranges=True)
    schema = T.StructType([*TICK_SCHEMA.fields, T.StructField("trade_date", T.DateType())])
    return ticks.sparkSession.read.schema(schema).parquet(store_path)


def restate_days(ticks: DataFrame, landing: DataFrame, store_path: str, archive_path: str) -> DataFrame:
    """Write a store in which each downloaded stock day replaces the stored one; returns a report per stock day.

    A stock day is a symbol's ticks of one trade date. Each distinct downloaded tick is stored once: under the smallest _id of the
    replaced ticks equal to it in every other column, else under an id made from its content, so that repeating a download changes
    nothing. Replaced ticks that are not stored again go to the archive with their _id; ``kept_id`` is the one that their
    content is stored under, null where the download no longer holds it. Other stock days stay as they are.

    The old store is only read, and the archive is complete before the new store is begun. A run that breaks off therefore loses
    nothing: start again with new paths. Only the downloaded stock days are compared.
    """
    spark = ticks.sparkSession
    work_dir(spark)
    day = ["stock_code", "trade_date"]
    ticks, landing = (df.select(*cols, cal.trade_date("time").alias("trade_date")) for df, cols in ((ticks, TICK_COLUMNS), (landing, LANDING_COLUMNS)))
    days = landing.select(*[F.col(c).alias(f"new_{c}") for c in day]).distinct().persist()
    downloaded = F.col("stock_code").eqNullSafe(F.col("new_stock_code")) & F.col("trade_date").eqNullSafe(F.col("new_trade_date"))

    # The hash comes first, so that rows are sorted by one number and by their content only where copies meet.
    same = Window.partitionBy(F.xxhash64(*LANDING_COLUMNS), *LANDING_COLUMNS)
    try:
        # Counting them first gives the planner their true size: ticks are shuffled for the joins only if the stock days are too many to broadcast.
        days.count()
        rows = (ticks.join(days, downloaded, "left_semi").withColumn("is_new", F.lit(False))
                .unionByName(landing.withColumns({"_id": F.lit(None).cast("string"), "is_new": F.lit(True)}))
                .select("*", F.min("_id").over(same).alias("old_id"), F.max("is_new").over(same).alias("stays"), F.min("is_new").over(same).alias("added"),
                        (F.row_number().over(same.orderBy(F.asc_nulls_last("_id"))) == 1).alias("first"))
                .checkpoint())

        kept = F.col("first") & F.col("stays")
        (rows.where(~F.col("is_new") & ~kept).select(*STORE_COLUMNS, F.when(F.col("stays"), F.col("old_id")).alias("kept_id"))
         .write.mode("errorifexists").parquet(archive_path))
        restated = rows.where(kept).withColumn("_id", F.coalesce("_id", content_id()))
        write_store(ticks.join(days, downloaded, "left_anti").select(*STORE_COLUMNS).unionByName(restated.select(*STORE_COLUMNS)), store_path, "errorifexists")
    finally:
        days.unpersist()
    return rows.groupBy(*day).agg(
        F.count_if(~F.col("is_new")).alias("n_before"), F.count_if(kept).alias("n_after"), F.count_if(kept & ~F.col("added")).alias("n_kept"),
        F.count_if(kept & F.col("added")).alias("n_added"), F.count_if(F.col("first") & ~F.col("stays")).alias("n_dropped"))


def member_landing(landing: DataFrame, members: DataFrame, sector: str) -> DataFrame:
    """Landing rows of the member symbols of a sector."""
    syms = members.where(F.col("sector") == F.lit(sector)).select("stock_code").distinct()
    return landing.join(syms, "stock_code", "left_semi")


def symbol_tag(df: DataFrame, stock_code: str) -> DataFrame:
    """Stamp every row with a symbol, replacing any existing stock_code."""
    return df.withColumn("stock_code", F.lit(stock_code))


def union_symbols(frames: dict[str, DataFrame]) -> DataFrame | None:
    """UNION ALL of per-symbol frames, each stamped with its symbol; columns may differ.

    Empty frames add nothing; missing columns become NULL. For many symbols stored
    as one file each, prefer ``read_symbol_files``, which is a single scan.
    """
    out = None
    for code, df in frames.items():
        tagged = symbol_tag(df, code)
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def read_symbol_files(spark: SparkSession, paths: list[str],
                      pattern: str = r"([0-9]{6}\.[A-Z]{2})(?!.*[0-9]{6}\.[A-Z]{2})") -> DataFrame:
    """One Parquet scan over many per-symbol files, each row stamped with the symbol in its path.

    The default pattern takes the last symbol-shaped name (such as 600036.SH) in the file path.
    """
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    return df.withColumn("stock_code", F.regexp_extract(F.col("_metadata.file_path"), pattern, 1))
