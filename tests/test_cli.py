"""Command-line jobs, run in-process against temporary stores and tables."""

import os

from pyspark.sql import functions as F

from quotelens.cli import run


def test_store_jobs(spark, sf0001, tmp_path):
    landing = os.path.join(sf0001, "tick_landing.parquet")
    store = str(tmp_path / "store")
    run(spark, ["store-append", "--landing", landing, "--store", store])
    n = spark.read.parquet(landing).count()
    assert spark.read.parquet(store).count() == n
    run(spark, ["ingest", "--landing", landing, "--store", store])
    assert spark.read.parquet(store).count() == n
    out = str(tmp_path / "replay")
    run(spark, ["replay", "--store", store, "--out", out])
    replay = spark.read.parquet(out)
    assert replay.count() == n and replay.select("_id").distinct().count() == n


def test_stream_and_training_jobs(spark, sf0001, tmp_path):
    ticks = os.path.join(sf0001, "tick_messages.parquet")
    table = str(tmp_path / "factors")
    run(spark, ["tick-factors", "--topic", "stock", "--source", ticks, "--table", table,
                "--checkpoint", str(tmp_path / "ck"), "--once"])
    assert spark.read.parquet(table).where(F.col("OBI").isNotNull()).count() > 0
    csv = tmp_path / "train.csv"
    rows = spark.read.parquet(os.path.join(sf0001, "sentiment_training.parquet")).toPandas()
    rows.to_csv(csv, index=False)
    model = str(tmp_path / "model")
    run(spark, ["train", "--training", str(csv), "--model", model])
    assert os.path.isdir(os.path.join(model, "stages"))
