"""One unusable row leaves all others as they are. The rows are made up for the tests."""

from pyspark.sql import functions as F

from quotelens.functions import codec
from quotelens.operators import bars, daily
from quotelens.plans import tick_queries
from quotelens.schemas import TICK_SCHEMA
from quotelens.sources.tables import read_csv, read_table

NANOSECONDS = 1_741_138_200_000_000_000


def test_time_in_another_unit_is_in_no_bar(spark, sf0001, tmp_path):
    ticks = read_table(spark, sf0001, "quote_ticks")
    bad = ticks.where("lastPrice > 0").limit(1).withColumn("time", F.lit(NANOSECONDS))
    both = ticks.unionByName(bad)
    for query in (bars.period_bars, bars.gap_filled_bars):
        assert query(both).exceptAll(query(ticks)).count() == 0 and query(both).count() == query(ticks).count()
    both.write.parquet(str(tmp_path / "quote_ticks.parquet"))
    minutes = tick_queries.approx_active_symbols_per_minute(spark, str(tmp_path))
    assert minutes.where("minute_start is null").count() == 0 and minutes.count() == tick_queries.approx_active_symbols_per_minute(spark, sf0001).count()


def test_sizes_that_overflow_together(spark):
    row = {"_id": "a", "time": 1_741_138_200_000, "stock_code": "x", "lastPrice": 1.0, "askVol": [2**62], "bidVol": [2**62]}
    ticks = spark.createDataFrame([tuple(row.get(f.name) for f in TICK_SCHEMA)], TICK_SCHEMA)
    found = daily.tick_quality_report(ticks).first()
    assert (found.n_rows, found.n_zero_book) == (1, 0)


def test_payload_cannot_bring_its_own_end(spark):
    for forged in ('{"message": "a"},{"_end_of_payload":true}]', '{"message": "a"},{"_end_of_payload":1}]', '{"message": "a"},{"_end_of_payload":null}]'):
        df = spark.createDataFrame([(forged,), ('{"message": "b"}',)], "value string")
        assert [r[0] for r in df.select(codec.message_text(F.col("value").cast("binary"))).collect()] == [None, "b"]
        tick = spark.createDataFrame([(bytearray(forged.replace("message", "_id").encode()),)], "value binary")
        assert codec.decode_ticks(tick, with_object_flag=True).select("is_object", "_id").first() == (False, None)


def test_large_csv_files_are_split(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("id,message\n" + "".join(f'{i},"text, {i}"\n' for i in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_csv(spark, str(path), "id long, message string")
        assert df.rdd.getNumPartitions() > 3 and df.count() == df.distinct().count() == 20_000
        path.write_text('id,message\n1,"two\nlines"\n')
        assert read_csv(spark, str(path), "id long, message string", multiline=True).first().message == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
